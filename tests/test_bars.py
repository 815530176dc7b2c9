"""Bar jobs against their reference SQL, plus load idempotence and staging behaviour."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelops.operators import bars
from panelops.plans import bars as jobs
from panelops.plans import bars_sql as sql
from panelops.sources import scans, sinks, staging
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

CASES = [
    ("ingest_daily_bars", jobs.ingest_daily_bars, sql.INGEST_DAILY_BARS_SQL),
    ("ingest_minute_bars", jobs.ingest_minute_bars, sql.INGEST_MINUTE_BARS_SQL),
    ("weekly_bars", jobs.weekly_bars, sql.WEEKLY_BARS_SQL),
    ("resample_minute_bars", jobs.resample_minute_bars, sql.RESAMPLE_MINUTE_BARS_SQL),
    ("daily_vwap_from_minutes", jobs.daily_vwap_from_minutes, sql.DAILY_VWAP_FROM_MINUTES_SQL),
    ("duplicate_bar_keys", jobs.duplicate_bar_keys, sql.DUPLICATE_BAR_KEYS_SQL),
    ("scan_day", jobs.scan_day, sql.SCAN_DAY_SQL),
    ("scan_panel", jobs.scan_panel, sql.SCAN_PANEL_SQL),
    ("stage_by_day", jobs.stage_by_day, sql.INGEST_DAILY_BARS_SQL),
    ("read_staged_days", jobs.read_staged_days, sql.READ_STAGED_DAYS_SQL),
    ("write_shadow_table", jobs.write_shadow_table, sql.INGEST_DAILY_BARS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, query):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), query)


def test_reload_is_idempotent_and_keeps_other_days(spark, sf_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="bars-"), "daily")
    clean = jobs.clean_daily(spark, sf_dir)
    sinks.replace_partitions(clean, target, "date")
    first = rows_of_spark(spark.read.parquet(target))
    # Reload a subset of days: stored rows must not change, other days must survive.
    some = clean.where(F.dayofmonth("date") < 10)
    sinks.replace_partitions(some, target, "date")
    assert rows_of_spark(spark.read.parquet(target)) == first
    # An empty input changes nothing.
    sinks.replace_partitions(clean.limit(0), target, "date")
    assert rows_of_spark(spark.read.parquet(target)) == first


def test_shadow_refuses_other_destinations(spark, sf_dir):
    clean = jobs.clean_daily(spark, sf_dir)
    base = tempfile.mkdtemp(prefix="shadow-")
    target = os.path.join(base, "bars")
    clean.limit(0).write.parquet(target)
    with pytest.raises(ValueError):
        sinks.write_shadow(clean, target, target)
    with pytest.raises(ValueError):
        sinks.write_shadow(clean, target, os.path.join(base, "bars_copy"))


def test_stage_modes(spark, sf_dir):
    clean = jobs.clean_daily(spark, sf_dir).where(F.col("date") <= dt.date(2024, 1, 10))
    root = os.path.join(tempfile.mkdtemp(prefix="stage-"), "root")
    written = staging.stage_by_day(clean, root)
    assert written and all(len(s) == 8 for s in written)
    assert staging.stage_by_day(clean, root, if_exists="skip") == []
    with pytest.raises(FileExistsError):
        staging.stage_by_day(clean, root, if_exists="error")
    assert staging.stage_by_day(clean, root, if_exists="overwrite") == written
    assert rows_of_spark(staging.read_staged(spark, root).select(*clean.columns)) == rows_of_spark(clean)
    with pytest.raises(FileNotFoundError):
        scans.scan_staged_range(spark, root, "2023-01-01", "2023-01-31")


def test_resample_bucket_edges(spark):
    day = dt.date(2024, 6, 24)
    stamps = [(9, 31), (9, 35), (9, 36), (11, 30), (13, 1), (14, 0), (14, 1), (15, 0)]
    rows = [("X", dt.datetime.combine(day, dt.time(h, m)), 1.0, 2.0, 0.5, 1.5, 10.0, 15.0) for h, m in stamps]
    df = spark.createDataFrame(rows, "code string, datetime timestamp_ntz, open double, high double, low double, close double, volume double, total_turnover double")
    out = {(r.frequency, r.datetime.time()): r.volume for r in bars.resample_bars(df).collect()}
    assert out[("5m", dt.time(9, 35))] == 20.0
    assert out[("5m", dt.time(9, 40))] == 10.0
    assert out[("60m", dt.time(14, 0))] == 20.0
    assert out[("60m", dt.time(15, 0))] == 20.0
    assert out[("60m", dt.time(11, 30))] == 10.0
