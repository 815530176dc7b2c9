"""Lineage jobs: invented graphs with every kind of fault, checked against recursive SQL,
plus the same comparison over the shared test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelops.plans import lineage as jobs
from panelops.plans import lineage_sql as sql
from tests.conftest import assert_same, data_dir, duck


def _nodes(*ids):
    return json.dumps([{"task_id": t, "x": 10.0 * i, "y": 5.0} for i, t in enumerate(ids)])


def _edges(*pairs):
    return json.dumps([{"from": a, "to": b} for a, b in pairs])


# Invented job chains: a diamond with two roots, a cycle with a node below it, self-loops and
# repeats, an edge-only graph with explicit entries, unreadable JSON and a dangling edge.
PIPELINES = [
    ("pl_diamond", True, _nodes("a", "b", "c", "d", "e", "f", "g"),
     _edges(("a", "c"), ("b", "c"), ("c", "d"), ("c", "e"), ("d", "f"), ("e", "f"), ("f", "g")), "[]"),
    ("pl_cycle", True, _nodes("x", "y", "z", "w"), _edges(("x", "y"), ("y", "z"), ("z", "y"), ("z", "w")), "[]"),
    ("pl_self", True, _nodes("s", "t", "t", "ghost"), _edges(("s", "s"), ("s", "t"), ("s", "t"), ("t", "ghost")), "[]"),
    ("pl_edges_only", True, "[]", _edges(("p", "q"), ("q", "r")), '["q", "q"]'),
    ("pl_bad", True, '[{"task_id":"a"', "not json", "[]"),
    ("pl_dangling", False, _nodes("m"), _edges(("m", "n"), ("a", "m")), "oops"),
]
TASKS = {t: t not in ("e", "z") for t in "abcdefgxyzwstpqrmn"}
DAYS = [dt.date(2024, 6, d) for d in (20, 21, 24, 25, 26, 27, 28)]


def _runs():
    rows = []
    ts = dt.datetime

    def add(i, task, status, start, end):
        rows.append((f"r{i:03d}", task, "node-1", status, start, end))

    add(1, "a", -1, ts(2024, 6, 28, 9), ts(2024, 6, 28, 9, 5))
    add(2, "x", -1, ts(2024, 6, 28, 10), None)
    add(3, "a", 1, ts(2024, 6, 27, 9), ts(2024, 6, 27, 9, 1, 30))
    add(4, "a", -1, ts(2024, 6, 27, 11), ts(2024, 6, 27, 11, 2))
    add(5, "c", 0, ts(2024, 6, 26, 8), None)
    add(6, "c", -2, ts(2024, 6, 26, 8), ts(2024, 6, 26, 7))  # tied start, reversed end
    add(7, "q", 1, ts(2024, 6, 24, 8), ts(2024, 6, 24, 9))
    add(8, "q", 1, ts(2024, 6, 24, 8), ts(2024, 6, 24, 8, 30))  # tie broken by exec_id
    add(9, "g", 1, ts(2024, 6, 28, 23, 59, 59), ts(2024, 6, 29, 0, 0, 1))
    return rows


@pytest.fixture(scope="module")
def graph_dir():
    root = tempfile.mkdtemp(prefix="lineage-")
    pq.write_table(
        pa.Table.from_pandas(pd.DataFrame(PIPELINES, columns=["pipeline_id", "enabled", "nodes", "edges", "entry_task_ids"]).assign(name="chain"), preserve_index=False),
        os.path.join(root, "dag_defs.parquet"),
    )
    pq.write_table(
        pa.Table.from_pandas(pd.DataFrame([(t, t, e) for t, e in TASKS.items()], columns=["task_id", "name", "enabled"]), preserve_index=False),
        os.path.join(root, "task_defs.parquet"),
    )
    runs = pa.table(
        {
            "exec_id": [r[0] for r in _runs()],
            "task_id": [r[1] for r in _runs()],
            "node_id": [r[2] for r in _runs()],
            "status": pa.array([r[3] for r in _runs()], pa.int32()),
            "start_time": pa.array([r[4] for r in _runs()], pa.timestamp("us")),
            "end_time": pa.array([r[5] for r in _runs()], pa.timestamp("us")),
            "params": pa.nulls(len(_runs()), pa.string()),
            "pipeline_id": pa.array([None if i % 3 else "pl_diamond" for i in range(len(_runs()))], pa.string()),
        }
    )
    pq.write_table(runs, os.path.join(root, "task_runs.parquet"))
    pq.write_table(pa.table({"trade_date": pa.array(DAYS, pa.date32())}), os.path.join(root, "trade_days.parquet"))
    return root


CASES = [
    ("pipeline_readiness", jobs.pipeline_readiness, sql.PIPELINE_READINESS_SQL),
    ("backfill_plan", jobs.backfill_plan, sql.BACKFILL_PLAN_SQL),
    ("stale_downstream_outputs", jobs.stale_downstream_outputs, sql.STALE_DOWNSTREAM_OUTPUTS_SQL),
    ("graph_tables", jobs.graph_tables, sql.GRAPH_TABLES_SQL),
    ("graph_entries", jobs.graph_entries, sql.GRAPH_ENTRIES_SQL),
    ("run_pipelines", jobs.run_pipelines, sql.RUN_PIPELINES_SQL),
    ("graph_violations", jobs.graph_violations, sql.GRAPH_VIOLATIONS_SQL),
    ("graph_levels", jobs.graph_levels, sql.GRAPH_LEVELS_SQL),
    ("graph_downstream", jobs.graph_downstream, sql.GRAPH_DOWNSTREAM_SQL),
    ("dag_day_status", jobs.dag_day_status, sql.DAG_DAY_STATUS_SQL),
    ("delete_cascade", jobs.delete_cascade, sql.DELETE_CASCADE_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_invented_graphs_match_reference_sql(spark, graph_dir, name, job, query):
    assert_same(job(spark, graph_dir), duck(graph_dir), query)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, query):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), query)


def test_diamond_levels(spark, graph_dir):
    got = {r.task_id: (r.level, r.position) for r in jobs.graph_levels(spark, graph_dir).where("pipeline_id = 'pl_diamond'").collect()}
    assert got == {"a": (0, 0), "b": (0, 1), "c": (1, 0), "d": (2, 0), "e": (2, 1), "f": (3, 0), "g": (4, 0)}


def test_cycle_leaves_nodes_below_it_unlevelled(spark, graph_dir):
    got = {r.task_id: r.level for r in jobs.graph_levels(spark, graph_dir).where("pipeline_id = 'pl_cycle'").collect()}
    assert got == {"x": 0, "y": None, "z": None, "w": None}


def test_violation_kinds(spark, graph_dir):
    got = {(r.pipeline_id, r.kind, r.detail) for r in jobs.graph_violations(spark, graph_dir).collect()}
    assert ("pl_cycle", "cycle", "y") in got and ("pl_cycle", "cycle", "z") in got
    assert ("pl_cycle", "cycle", "x") not in got
    assert {("pl_self", "self_loop", "s"), ("pl_self", "cycle", "s"), ("pl_self", "repeated_edge", "s>t"),
            ("pl_self", "repeated_node", "t"), ("pl_self", "unknown_task", "ghost")} <= got
    assert {("pl_bad", "bad_json", "nodes"), ("pl_bad", "bad_json", "edges"), ("pl_dangling", "dangling_edge", "m>n"),
            ("pl_dangling", "dangling_edge", "a>m")} <= got


def test_downstream_goes_through_enabled_children_only(spark, graph_dir):
    got = {(r.pipeline_id, r.seed_task_id, r.task_id) for r in jobs.graph_downstream(spark, graph_dir).collect()}
    # e is disabled, but f is still reached through d; y is reached, z (disabled) stops the walk;
    # a disabled pipeline still carries its edges.
    assert got == {("pl_diamond", "a", t) for t in "cdfg"} | {("pl_cycle", "x", "y")} | {("pl_dangling", "a", t) for t in "mn"}


def test_graph_tables_writes_node_and_edge_tables(spark, graph_dir):
    counts = {r.pipeline_id: (r.n_nodes, r.n_edges) for r in jobs.graph_tables(spark, graph_dir).collect()}
    assert counts["pl_bad"] == (0, 0) and counts["pl_self"] == (4, 4) and counts["pl_edges_only"] == (0, 2)


def test_cascade_rewrites_all_three_tables_in_one_switch(spark, graph_dir):
    from panelops.operators import cascade
    from panelops.session import fresh_folder
    from panelops.sources import sinks

    tasks, runs, pipes = (spark.read.parquet(f"{graph_dir}/{t}.parquet") for t in ("task_defs", "task_runs", "dag_defs"))
    doomed = tasks.where("task_id IN ('a', 'q', 'b')").select("task_id")
    removed = cascade.cascade_plan(tasks, runs, pipes, doomed).checkpoint(eager=True)
    store = fresh_folder(spark, "cascade-test")
    version = sinks.publish_together(cascade.apply_cascade(tasks, runs, pipes, removed), store)
    assert version == 1
    left = {n: sinks.read_current_table(spark, store, n) for n in ("task_defs", "task_runs", "dag_defs")}
    assert {r.task_id for r in left["task_defs"].collect()} == set(TASKS) - {"a", "q", "b"}
    assert {r.task_id for r in left["task_runs"].collect()} == {"x", "c", "g"}
    edges = {r.pipeline_id: json.loads(r.edges) for r in left["dag_defs"].collect() if r.pipeline_id != "pl_bad"}
    assert edges["pl_diamond"][0] == {"from": "c", "to": "d"} and len(edges["pl_diamond"]) == 5
    assert edges["pl_edges_only"] == []  # both edges touch q
    assert [e for e in edges["pl_dangling"]] == [{"from": "m", "to": "n"}]
    assert {r.pipeline_id: r.edges for r in left["dag_defs"].collect()}["pl_bad"] == "not json"


def test_restrict_refuses_tasks_with_runs_or_edges(spark, graph_dir):
    from panelops.operators import cascade

    tasks, runs, pipes = (spark.read.parquet(f"{graph_dir}/{t}.parquet") for t in ("task_defs", "task_runs", "dag_defs"))
    doomed = tasks.where("task_id IN ('a', 'r', 'b', 'n')").select("task_id")
    got = {r.row_id for r in cascade.cascade_plan(tasks, runs, pipes, doomed, cascade.RESTRICT).collect()}
    # a has runs; r, b and n have edges: nothing may go.
    assert got == set()
    doomed = tasks.where("task_id IN ('a', 'w')").select("task_id")
    pipes_without_w = pipes.where("pipeline_id != 'pl_cycle'")
    got = {r.row_id for r in cascade.cascade_plan(tasks, runs, pipes_without_w, doomed, cascade.RESTRICT).collect()}
    assert got == {"w"}


def test_cascade_tells_pipelines_with_similar_names_apart(spark):
    from panelops.operators import cascade

    # both edges read a:b:x>y when written as one text
    pipes = spark.createDataFrame(
        [("a", "[]", '[{"from":"b:x","to":"y"}]'), ("a:b", "[]", '[{"from":"x","to":"y"}]')], "pipeline_id string, nodes string, edges string"
    )
    tasks = spark.createDataFrame([("x",), ("y",), ("b:x",)], "task_id string")
    runs = spark.createDataFrame([], "exec_id string, task_id string")
    removed = cascade.cascade_plan(tasks, runs, pipes, tasks.where("task_id = 'x'"))
    left = cascade.apply_cascade(tasks, runs, pipes, removed)["dag_defs"]
    assert {r.pipeline_id: r.edges for r in left.collect()} == {"a": '[{"from":"b:x","to":"y"}]', "a:b": "[]"}
