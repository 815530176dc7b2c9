"""Cascading deletes of tasks with their runs and the pipeline edges that touch them.

Everything is keyed set algebra: doomed keys are joined (``left_semi``/``left_anti``)
against each dependent table, so the work is a few distributed joins whatever the size of
the run history.  No side is hinted for broadcast: AQE broadcasts the doomed keys at run time
when their measured size allows and keeps a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelops.operators.lineage import edge_rows

CASCADE = "cascade"
RESTRICT = "restrict"


def _edge_id() -> F.Column:
    return F.concat(F.col("pipeline_id"), F.lit(":"), F.col("parent"), F.lit(">"), F.col("child"))


def touching_edges(pipelines: DataFrame, doomed: DataFrame) -> DataFrame:
    """Distinct ``(pipeline_id, parent, child)`` edges of readable edge arrays with a doomed end."""
    d = doomed.select(F.col("task_id").alias("_t")).distinct()
    e = edge_rows(pipelines).where(F.col("parent").isNotNull() & F.col("child").isNotNull()).select("pipeline_id", "parent", "child").distinct()
    hit_parent = e.join(d, e["parent"] == d["_t"], "left_semi")
    hit_child = e.join(d, e["child"] == d["_t"], "left_semi")
    return hit_parent.unionByName(hit_child).distinct()


def blockers(runs: DataFrame, pipelines: DataFrame, doomed: DataFrame) -> DataFrame:
    """Doomed task ids that still have runs or edges."""
    d = doomed.select("task_id").distinct()
    with_runs = d.join(runs.select("task_id"), "task_id", "left_semi")
    e = touching_edges(pipelines, d)
    ends = e.select(F.col("parent").alias("task_id")).unionByName(e.select(F.col("child").alias("task_id")))
    with_edges = d.join(ends, "task_id", "left_semi")
    return with_runs.unionByName(with_edges).distinct()


def cascade_plan(tasks: DataFrame, runs: DataFrame, pipelines: DataFrame, doomed: DataFrame, mode: str = CASCADE) -> DataFrame:
    """What a delete removes: ``(table_name, row_id)``.

    ``cascade`` removes the doomed tasks, all their runs and every edge touching them.
    ``restrict`` removes only doomed tasks without runs or edges; the others are refused.
    """
    d = tasks.select("task_id").join(doomed.select("task_id").distinct(), "task_id", "left_semi")
    if mode == RESTRICT:
        d = d.join(blockers(runs, pipelines, d), "task_id", "left_anti")
        return d.select(F.lit("task_defs").alias("table_name"), F.col("task_id").alias("row_id"))
    if mode != CASCADE:
        raise ValueError(f"unknown delete mode {mode!r}")
    out_tasks = d.select(F.lit("task_defs").alias("table_name"), F.col("task_id").alias("row_id"))
    out_runs = runs.join(d, "task_id", "left_semi").select(F.lit("task_runs").alias("table_name"), F.col("exec_id").alias("row_id"))
    out_edges = touching_edges(pipelines, d).select(F.lit("edges").alias("table_name"), _edge_id().alias("row_id"))
    return out_tasks.unionByName(out_runs).unionByName(out_edges)


def apply_cascade(tasks: DataFrame, runs: DataFrame, pipelines: DataFrame, removed: DataFrame) -> dict[str, DataFrame]:
    """The three tables without the removed rows.  Edge arrays are rewritten without the
    removed edges; an unreadable edge column is left as it was."""
    gone_tasks = removed.where(F.col("table_name") == "task_defs").select(F.col("row_id").alias("task_id"))
    gone_runs = removed.where(F.col("table_name") == "task_runs").select(F.col("row_id").alias("exec_id"))
    ends = ["pipeline_id", "parent", "child"]
    gone_edges = touching_edges(pipelines, gone_tasks)  # none in restrict mode, which keeps tasks with edges
    new_tasks = tasks.join(gone_tasks, "task_id", "left_anti")
    new_runs = runs.join(gone_runs, "exec_id", "left_anti")
    # Pipelines that lose an edge get their edge array rebuilt in element order; others pass through.
    every = edge_rows(pipelines)
    touched = every.join(gone_edges, ends, "left_semi").select("pipeline_id").distinct()
    elems = every.join(touched, "pipeline_id", "left_semi")
    kept = elems.join(gone_edges, ends, "left_anti")
    rebuilt = kept.groupBy("pipeline_id").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("pos", "parent", "child"))), lambda s: F.struct(s["parent"].alias("from"), s["child"].alias("to")))).alias("_edges")
    )
    cols = pipelines.columns
    p = pipelines.join(rebuilt, "pipeline_id", "left").join(touched.withColumn("_touched", F.lit(True)), "pipeline_id", "left")
    new_edges = F.when(F.col("_touched"), F.coalesce(F.col("_edges"), F.lit("[]"))).otherwise(F.col("edges"))
    new_pipelines = p.select(*[(new_edges.alias("edges") if c == "edges" else F.col(c)) for c in cols])
    return {"task_defs": new_tasks, "task_runs": new_runs, "dag_defs": new_pipelines}

