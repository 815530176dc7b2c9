"""Run-history jobs against their reference SQL, plus the worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelops.functions import runs as rf
from panelops.operators import runs as ro
from panelops.plans import runs as jobs
from panelops.plans import runs_sql as sql
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("run_covered_days", jobs.run_covered_days, sql.RUN_COVERED_DAYS_SQL),
    ("task_day_coverage", jobs.task_day_coverage, sql.TASK_DAY_COVERAGE_SQL),
    ("run_kpis", jobs.run_kpis, sql.RUN_KPIS_SQL),
    ("run_trend", jobs.run_trend, sql.RUN_TREND_SQL),
    ("run_status_counts", jobs.run_status_counts, sql.RUN_STATUS_COUNTS_SQL),
    ("recent_errors", jobs.recent_errors, sql.RECENT_ERRORS_SQL),
    ("search_runs", jobs.search_runs, sql.SEARCH_RUNS_SQL),
    ("run_history_page", jobs.run_history_page, sql.RUN_HISTORY_PAGE_SQL),
    ("run_durations", jobs.run_durations, sql.RUN_DURATIONS_SQL),
    ("node_status", jobs.node_status, sql.NODE_STATUS_SQL),
    ("fleet_health", jobs.fleet_health, sql.FLEET_HEALTH_SQL),
    ("find_stale_runs", jobs.find_stale_runs, sql.FIND_STALE_RUNS_SQL),
    ("orphan_references", jobs.orphan_references, sql.ORPHAN_REFERENCES_SQL),
    ("task_overview", jobs.task_overview, sql.TASK_OVERVIEW_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, query):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), query)


def test_covered_days_examples(spark):
    rows = [
        ("a", '{"start_date":"20240517","end_date":"20240520"}', dt.datetime(2024, 6, 1, 9)),
        ("b", '{"start_date":"20240518","end_date":"20240519"}', dt.datetime(2024, 6, 1, 9)),
        ("c", '{"trade_date":20240517}', dt.datetime(2024, 6, 2, 9)),
        ("d", '{"trade_date":"2024', dt.datetime(2024, 6, 3, 9)),
        ("e", '{"start_date":"20240520","end_date":"20240517"}', dt.datetime(2024, 6, 4, 9)),
        ("f", "{}", None),
        ("g", '{"start_date":"20240101","end_date":"20241231"}', None),
    ]
    df = ro.run_covered_days(spark.createDataFrame(rows, "exec_id string, params string, start_time timestamp_ntz"))
    got = {}
    for r in df.collect():
        got.setdefault(r.exec_id, []).append(r.day)
    assert sorted(got["a"]) == [dt.date(2024, 5, 17), dt.date(2024, 5, 20)]
    assert got["b"] == [dt.date(2024, 6, 1)]
    assert got["c"] == [dt.date(2024, 6, 2)]
    assert got["d"] == [dt.date(2024, 6, 3)]
    assert got["e"] == [dt.date(2024, 6, 4)]
    assert "f" not in got
    assert len(got["g"]) == 120 and max(got["g"]) == dt.date(2024, 6, 14)


def test_duration_text(spark):
    df = spark.createDataFrame([(3605,), (3905,), (120,), (93603,), (0,), (None,)], "s bigint")
    got = [r[0] for r in df.select(rf.duration_text(F.col("s"))).collect()]
    assert got == ["1h5s", "1h5m5s", "2m", "26h3s", "0s", None]


def test_kpis_worked_example(spark):
    t0 = dt.datetime(2024, 5, 21, 8)
    rows = [
        ("r1", 1, t0, t0 + dt.timedelta(seconds=1320)),
        ("r2", 1, t0, t0 + dt.timedelta(seconds=720)),
        ("r3", -1, t0, t0 + dt.timedelta(seconds=1800)),
        ("r4", 0, t0, None),
    ]
    df = spark.createDataFrame(rows, "exec_id string, status int, start_time timestamp_ntz, end_time timestamp_ntz")
    r = ro.run_kpis(df).first()
    assert (r.total, r.running, r.succeeded, r.success_rate, r.avg_duration_s) == (4, 1, 2, 50, 1280)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_search_filters_assembled_runs(spark, scale):
    root = data_dir(scale)
    runs = {r.exec_id: r for r in spark.read.parquet(f"{root}/task_runs.parquet").collect()}

    def matches(log):
        run = runs.get(log.exec_id)
        time = run and (run.end_time or run.start_time)
        if not time or run.status != -1 or not log.stderr or not str(time.date()) >= "2024-06-29" or str(time.date()) > "2024-06-30":
            return False
        texts = [log.exec_id, log.task_id, log.task_name, run.node_id, log.stdout, log.stderr]
        return "node-" in (run.node_id or "") and any("o" in (t or "") for t in texts[1:3]) and any("line 1" in (t or "").lower() for t in texts)

    want = {log.exec_id for log in jobs.assemble_logs(spark, root).collect() if matches(log)}
    assert sorted(r.exec_id for r in jobs.search_log_records(spark, root).collect()) == sorted(want)
    everything = jobs.search_log_records(spark, root, keyword="")
    assert everything.count() == jobs.assemble_logs(spark, root).count()
