"""Dates, agent times, node registry, log search and the tasks behind empty days, on written-out examples."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from panelops.functions import dates
from panelops.operators import logs
from panelops.plans import runs, runs_sql
from tests.conftest import assert_same, data_dir, duck

MESSAGES = "msg_id long, kind string, node_id string, exec_id string, sent_at timestamp_ntz, received_at timestamp_ntz, body string"
RUNS = "exec_id string, task_id string, status int, start_time timestamp_ntz, end_time timestamp_ntz, params string"


def at(second: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 12) + dt.timedelta(seconds=second)


@pytest.fixture
def tables(spark, tmp_path):
    """A folder of invented messages, runs and tasks."""

    def beat(i, node, received, **body):
        return i, "heartbeat", node, None, at(0), at(received), json.dumps({"node_id": node, **body})

    def log(i, run, text):
        return i, "log", "n1", run, at(i), at(i), json.dumps({"exec_id": run, "logs": [{"type": "stderr", "content": text}]})

    messages = [
        beat(1, "n1", 5, ip="new", last_heartbeat=1704067200.5), beat(2, "n1", 3, ip="old", last_heartbeat=1704067260), beat(3, "n2", 9, ip="first"), beat(4, "n2", 9, ip="tie", last_heartbeat=0.1234567),
        log(5, "r1", "a TraceBack (most recent"), log(6, "r2", "fine"), log(7, "r3", "trace back"), log(8, "traceback-r4", "fine"),
    ]
    params = ['{"trade_date": "20240229", "start_date": "2024-3-1", "end_date": "2024.12.31"}', '{"trade_date": "20240230", "start_date": 20240101}', "not json", '{"end_date": "2024/1/7T10:00:00"}']
    rows = [(run, "t1" if run != "r2" else "t2", 1, at(0), at(9), p) for run, p in zip(["r1", "r2", "r3", "traceback-r4"], params)]
    for name, data, schema in (("agent_messages", messages, MESSAGES), ("task_runs", rows, RUNS), ("task_defs", [("t1", "One"), ("t2", "Find the TRACEBACK")], "task_id string, name string")):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_date_text_in_all_layouts(spark, tables):
    found = {(r.exec_id, r.key): tuple(r)[3:] for r in runs.normalize_date_text(spark, tables).collect()}
    assert found == {
        ("r1", "trade_date"): ("2024-02-29", "20240229", "2024.02.29", "02-29", 3),
        ("r1", "start_date"): ("2024-03-01", "20240301", "2024.03.01", "03-01", 4),
        ("r1", "end_date"): ("2024-12-31", "20241231", "2024.12.31", "12-31", 1),
        ("r2", "trade_date"): (None,) * 5,
        ("traceback-r4", "end_date"): ("2024-01-07", "20240107", "2024.01.07", "01-07", 6),
    }


def test_agent_times_are_wall_clock(spark, tables):
    found = {r.msg_id: (r.heartbeat_at, r.iso) for r in runs.normalize_agent_times(spark, tables).collect()}
    assert found == {
        1: (dt.datetime(2024, 1, 1, 8, 0, 0, 500000), "2024-01-01T08:00:00"), 2: (dt.datetime(2024, 1, 1, 8, 1), "2024-01-01T08:01:00"),
        3: (None, None), 4: (dt.datetime(1970, 1, 1, 8, 0, 0, 123456), "1970-01-01T08:00:00"),
    }


def test_the_registry_keeps_what_was_received_last(spark, tables):
    assert {r.node_id: r.ip for r in runs.upsert_node_registry(spark, tables).collect()} == {"n1": "new", "n2": "tie"}


def test_log_search_looks_at_texts_ids_and_names(spark, tables):
    assert {r.exec_id for r in runs.search_log_text(spark, tables).collect()} == {"r1", "r2", "traceback-r4"}


def test_log_files_name_the_run_and_show_empty_streams(spark):
    messages = [(1, "log", "n1", run, at(1), at(1), json.dumps({"exec_id": run, "logs": [{"type": "stdout", "content": "a"}, {"type": "stdout", "content": "b"}]})) for run in ("r1", "gone")]
    history = [("r1", "t1", "n1", -1, at(0), at(9))]
    got = logs.log_files(
        spark.createDataFrame(messages, MESSAGES),
        spark.createDataFrame(history, "exec_id string, task_id string, node_id string, status int, start_time timestamp_ntz, end_time timestamp_ntz"),
        spark.createDataFrame([("t1", "One")], "task_id string, name string"),
    )
    text = {r.exec_id: r.content for r in got.collect()}
    assert text["r1"] == "exec_id=r1\ntask=One\nagent=n1\nstatus=failed\ntime=2024-01-01 12:00:09\n\n[stdout]\na\nb\n\n[stderr]\n(empty)"
    assert text["gone"].startswith("exec_id=gone\ntask=\nagent=\nstatus=") and "\ntime=\n\n[stdout]\na\nb\n" in text["gone"]


def test_times_in_other_units(spark):
    df = spark.createDataFrame([(1704067200123, "2024-01-01T00:00:00.5"), (0, "no time"), (None, None)], "ms long, text string")
    got = [tuple(r) for r in df.select(dates.wall_clock(F.col("ms"), "milliseconds"), dates.wall_clock(F.col("text"), "utc"), dates.wall_clock(F.col("ms") * 0, "seconds", 0)).collect()]
    assert got == [
        (dt.datetime(2024, 1, 1, 8, 0, 0, 123000), dt.datetime(2024, 1, 1, 8, 0, 0, 500000), dt.datetime(1970, 1, 1)),
        (dt.datetime(1970, 1, 1, 8), None, dt.datetime(1970, 1, 1)), (None, None, None),
    ]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_tasks_behind_empty_days(spark, scale):
    assert_same(runs.zero_day_task_status(spark, data_dir(scale)), duck(data_dir(scale)), runs_sql.ZERO_DAY_TASK_STATUS_SQL)
