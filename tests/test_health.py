"""Health jobs against their reference SQL, plus the worked anomaly cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelops.operators import health
from panelops.plans import health as jobs
from panelops.plans import health_sql as sql
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("table_health", jobs.table_health, sql.TABLE_HEALTH_SQL),
    ("monitor_catalog_removals", jobs.monitor_catalog_removals, sql.MONITOR_CATALOG_REMOVALS_SQL),
    ("count_baselines", jobs.count_baselines, sql.COUNT_BASELINES_SQL),
    ("expected_data_days", jobs.expected_data_days, sql.EXPECTED_DATA_DAYS_SQL),
    ("group_health_summary", jobs.group_health_summary, sql.GROUP_HEALTH_SUMMARY_SQL),
    ("active_monitors", jobs.active_monitors, sql.ACTIVE_MONITORS_SQL),
    ("group_monitor_counts", jobs.group_monitor_counts, sql.GROUP_MONITOR_COUNTS_SQL),
    ("search_monitors", jobs.search_monitors, sql.SEARCH_MONITORS_SQL),
    ("normalize_monitor_labels", jobs.normalize_monitor_labels, sql.NORMALIZE_MONITOR_LABELS_SQL),
    ("previous_trading_day", jobs.previous_trading_day, sql.PREVIOUS_TRADING_DAY_SQL),
    ("recent_trading_days", jobs.recent_trading_days, sql.RECENT_TRADING_DAYS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, query):
    from tests.conftest import data_dir

    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), query)


MONITOR_COLS = (
    "monitor_id string, database string, table_name string, date_column string, date_format string, "
    "frequency string, where_extra string, group_id string, related_task_ids array<string>, enabled boolean, "
    "anomaly_check_enabled boolean, anomaly_threshold_pct decimal(8,4), anomaly_window_size int, anomaly_min_samples int"
)
SNAP_COLS = "monitor_id string, date date, row_count bigint, status string, checked_at timestamp_ntz"

# (earlier successful counts, count, frequency, expected baseline, expected anomaly)
ANOMALY_CASES = [
    ([1000] * 5, 1300, "daily", 1000, True),
    ([1000] * 5, 1299, "daily", 1000, False),
    ([1000] * 5, 1399, "weekly", 1000, False),
    ([999] * 5, 1400, "daily", 999, False),
    ([100] * 5, 199, "daily", 100, False),
    ([100] * 5, 200, "daily", 100, True),
    ([1000, 1001, 1002, 1003, 1004, 1005], 1002, "daily", 1002, False),
    ([1000] * 4, 9000, "daily", None, False),
]


@pytest.mark.parametrize("history,count,freq,base,anomaly", ANOMALY_CASES)
def test_anomaly_rules(spark, history, count, freq, base, anomaly):
    start = dt.date(2024, 3, 4)
    mon = [("m1", "db", "t", "date", "date", freq, None, "grp_bars", [], True, True, None, 0, 0)]
    snaps = [("m1", start + dt.timedelta(days=i), c, "success", None) for i, c in enumerate(history)]
    # A zero day and a failed day in between must not count as samples.
    snaps.insert(1, ("m1", start - dt.timedelta(days=1), 0, "zero", None))
    snaps.insert(2, ("m1", start - dt.timedelta(days=2), -1, "failed", None))
    day = start + dt.timedelta(days=len(history))
    snaps.append(("m1", day, count, "success", None))
    monitors = spark.createDataFrame(mon, MONITOR_COLS)
    snapshots = spark.createDataFrame(snaps, SNAP_COLS)
    calendar = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(-10, 30)], "trade_date date")
    m = health.health_matrix(snapshots, monitors, calendar).where(F.col("date") == day).first()
    assert m["baseline"] == base
    assert m["anomaly"] is anomaly


COUNTED_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
c AS (
  SELECT 'bar_feed' AS table_name, CAST(datetime AS DATE) AS date, count(*) AS n FROM bar_feed GROUP BY 2
  UNION ALL SELECT 'panel_feed', date, count(*) FROM panel_feed GROUP BY 2
  UNION ALL SELECT 'member_feed', date, count(*) FROM member_feed GROUP BY 2
  UNION ALL SELECT 'code_map', date, count(*) FROM code_map GROUP BY 2
  UNION ALL SELECT 'feed_batches', request_date, count(*) FROM feed_batches GROUP BY 2
),
t AS (SELECT * FROM (VALUES ('bar_feed'), ('panel_feed'), ('member_feed'), ('code_map'), ('feed_batches')) v(table_name))
SELECT t.table_name, days.date, coalesce(c.n, 0) AS row_count,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'success' ELSE 'zero' END AS status
FROM t CROSS JOIN days LEFT JOIN c ON c.table_name = t.table_name AND c.date = days.date
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_row_counts(spark, scale):
    root = data_dir(scale)
    got = jobs.daily_row_counts(spark, root)
    assert_same(got.where("status != 'failed'").drop("error_message"), duck(root), COUNTED_SQL)
    failed = got.where("table_name = 'bar_archive'").collect()
    assert len(failed) == 182
    assert all(r.status == "failed" and r.row_count == -1 and 0 < len(r.error_message) <= 4000 for r in failed)


def test_row_count_upsert_is_idempotent(spark, small_dir):
    from panelops.operators import counts
    from panelops.session import fresh_folder
    from panelops.sources import sinks

    t = [counts.CountedTable("code_map", lambda: spark.read.parquet(f"{small_dir}/code_map.parquet"), "date")]
    result = counts.daily_row_counts(spark, t, "2024-01-01", "2024-01-31")
    target = fresh_folder(spark, "count-upsert")
    first = sinks.upsert(spark, target, result, ["table_name", "date"])
    second = sinks.upsert(spark, target, result, ["table_name", "date"])
    assert first.count() == second.count() == 31
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_monitor_catalog(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.sync_monitor_catalog(spark, root), duck(root), sql.SYNC_MONITOR_CATALOG_SQL)


def test_catalog_picks_and_sync_keeps_user_settings(spark):
    from panelops.operators import catalog as mcat

    # Invented catalog: preference order, a name fallback, a type fallback, a skipped table.
    cols = spark.createDataFrame(
        [
            ("db/x", "t1", "DateTime", "timestamp_ntz", 1), ("db/x", "t1", "Trade_Date", "int", 2),
            ("db/x", "t2", "value", "double", 1), ("db/x", "t2", "asof_date_txt", "string", 2),
            ("db/x", "t3", "stamp", "timestamp", 1), ("db/x", "t4", "value", "double", 1),
            ("db/x", "a very-long.name" * 5, "date", "date", 1),
        ],
        "database string, table_name string, column_name string, data_type string, ordinal int",
    )
    got = {r.table_name: (r.monitor_id, r.date_column, r.date_format) for r in mcat.derive_monitors(cols).collect()}
    assert got["t1"] == ("mon_db_x_t1", "Trade_Date", "yyyymmdd")
    assert got["t2"] == ("mon_db_x_t2", "asof_date_txt", "iso_text")
    assert got["t3"] == ("mon_db_x_t3", "stamp", "timestamp")
    assert "t4" not in got
    long_id = got["a very-long.name" * 5][0]
    assert len(long_id) == 64 and "__" not in long_id
    stored = spark.createDataFrame(
        [("mon_db_x_t1", "db/x", "t1", "old", "date", False, 0.9), ("mon_db_x_gone", "db/x", "gone", "date", "date", True, None),
         ("mon_db_y_t9", "db/y", "t9", "date", "date", True, None)],
        "monitor_id string, database string, table_name string, date_column string, date_format string, enabled boolean, anomaly_threshold_pct double",
    )
    after = {r.monitor_id: r for r in mcat.sync_monitors(mcat.derive_monitors(cols), stored, ["db/x"]).collect()}
    assert after["mon_db_x_t1"].date_column == "Trade_Date" and after["mon_db_x_t1"].enabled is False
    assert after["mon_db_x_t1"].anomaly_threshold_pct == 0.9
    assert "mon_db_x_gone" not in after and "mon_db_y_t9" in after and after["mon_db_x_t2"].enabled is True
