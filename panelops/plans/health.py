"""Table-health jobs over a folder of tables.

Each job reads the tables it needs from ``root`` and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.functions import labels
from panelops.operators import calendar as cal
from panelops.operators import catalog as mcat
from panelops.operators import counts, health, monitor_counts
from panelops.session import fresh_folder
from panelops.sources import catalog, sinks
from panelops.sources.tables import read_table

# Monitor groups known to the monitoring service, in display order (sort order 1 to 5).
KNOWN_GROUPS = ["grp_bars", "grp_fin", "grp_factor", "grp_index", "grp_misc"]

# Databases whose tables are never counted.
EXCLUDED_DATABASES = ["dfs://wsd_long"]


def groups_frame(spark: SparkSession) -> DataFrame:
    rows = [(g, i + 1) for i, g in enumerate(KNOWN_GROUPS)]
    return spark.createDataFrame(rows, "group_id string, sort_order int")


def table_health(spark: SparkSession, root: str) -> DataFrame:
    """Monitor-by-day health matrix of enabled monitors (the flagship report)."""
    return health.health_matrix(
        read_table(spark, root, "row_snapshots"), read_table(spark, root, "monitors"), read_table(spark, root, "trade_days")
    )


def count_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-median baseline and sample count of every snapshot of a known monitor."""
    return health.count_baselines(read_table(spark, root, "row_snapshots"), read_table(spark, root, "monitors"))


def expected_data_days(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Whether data is due per frequency and calendar day from ``start`` to ``end``."""
    return cal.expected_days(read_table(spark, root, "trade_days"), start, end)


def group_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per group and day, counts of zero, failed, anomalous and expected-but-empty tables."""
    monitors = read_table(spark, root, "monitors")
    matrix = table_health(spark, root)
    return health.group_day_summary(matrix, monitors)


def active_monitors(spark: SparkSession, root: str) -> DataFrame:
    """Monitors eligible for counting, with normalised frequency."""
    return health.active_monitors(read_table(spark, root, "monitors"), KNOWN_GROUPS, EXCLUDED_DATABASES)


def group_monitor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Monitors and enabled monitors per group, known groups with none kept."""
    return health.group_monitor_counts(groups_frame(spark), read_table(spark, root, "monitors"))


def search_monitors(spark: SparkSession, root: str, keyword: str = "Bars") -> DataFrame:
    """Enabled monitors whose database, table or id contains ``keyword`` (case ignored)."""
    m = read_table(spark, root, "monitors")
    hits = health.search_catalog(m, keyword, ["database", "table_name", "monitor_id"], enabled=True)
    return hits.select("monitor_id", "database", "table_name")


def normalize_monitor_labels(spark: SparkSession, root: str) -> DataFrame:
    """Canonical frequency word of every monitor."""
    m = read_table(spark, root, "monitors")
    return m.select("monitor_id", labels.monitor_frequency(F.col("frequency")).alias("frequency"))


def previous_trading_day(spark: SparkSession, root: str) -> DataFrame:
    """Latest trading day strictly before each snapshot date (else the day before)."""
    return cal.previous_trading_day(read_table(spark, root, "row_snapshots"), read_table(spark, root, "trade_days"))


def recent_trading_days(spark: SparkSession, root: str, as_of: str = "2024-06-28", n: int = 30) -> DataFrame:
    """The last ``n`` trading days on or before ``as_of``."""
    return cal.recent_trading_days(read_table(spark, root, "trade_days"), as_of, n)


# Monitored tables of the raw feeds and their date columns; ``bar_archive`` is listed on
# purpose although it is not delivered, so the job always shows how a failed read looks.
COUNTED_TABLES = [
    ("bar_feed", "datetime", "timestamp"),
    ("panel_feed", "date", "date"),
    ("member_feed", "date", "date"),
    ("code_map", "date", "date"),
    ("feed_batches", "request_date", "date"),
    ("bar_archive", "date", "date"),
]
COUNT_START = "2024-01-01"
COUNT_END = "2024-06-30"


def daily_row_counts(spark: SparkSession, root: str, start: str = COUNT_START, end: str = COUNT_END) -> DataFrame:
    """Per monitored table and calendar day: row count and status, then upserted into the
    snapshot table by ``(table_name, date)``; returns the upserted rows read back."""
    tables = [
        counts.CountedTable(name, (lambda n=name: read_table(spark, root, n)), col, enc) for name, col, enc in COUNTED_TABLES
    ]
    result = counts.daily_row_counts(spark, tables, start, end)
    target = fresh_folder(spark, "row_count_snapshots")
    stored = sinks.upsert(spark, target, result, ["table_name", "date"])
    names = [t[0] for t in COUNTED_TABLES]
    return stored.where(F.col("table_name").isin(names) & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def count_monitors(monitors: DataFrame, tables: list[counts.CountedTable], calendar: DataFrame, target: str, start: str = COUNT_START, end: str = COUNT_END) -> DataFrame:
    """Count every monitor's rows per day under its own condition and upsert them into the snapshots at ``target``.

    ``monitors`` and ``tables`` are those of ``monitor_counts.monitor_row_counts``.  Returns the days as they are stored.
    """
    spark = monitors.sparkSession
    found = monitor_counts.monitor_row_counts(spark, monitors, tables, calendar, start, end)
    # One partition a month: a day's counts are a row per monitor, too few for files of their own.
    sinks.upsert_days(target, found.withColumn("month", F.trunc("date", "month")), ["month", "monitor_id", "date"], "month")
    stored = spark.read.parquet(target).where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return stored.select("monitor_id", "date", "row_count", "status", "error_message")


def monitor_catalog_removals(spark: SparkSession, root: str) -> DataFrame:
    """Stored monitors that a catalog sync by each date's listing would remove, and why."""
    tables = [read_table(spark, root, name) for name in ("store_listing", "monitors", "row_snapshots")]
    return mcat.removed_monitors(*tables, EXCLUDED_DATABASES)


CATALOG_DATABASE = "dfs://ops_test"
CATALOG_TABLES = [
    "trade_days", "code_map", "bar_feed", "panel_feed", "feed_batches", "member_feed",
    "monitors", "row_snapshots", "task_defs", "task_runs", "dag_defs", "agent_messages",
]


def sync_monitor_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Monitors derived from the column catalog of the folder's tables, merged into the
    stored monitors (user settings kept, vanished tables removed from databases that were
    listed in full); returns the derived monitors."""
    columns, failed_tables = catalog.column_catalog(spark, root, CATALOG_TABLES, CATALOG_DATABASE)
    derived = mcat.derive_monitors(columns)
    listed = [] if failed_tables else [CATALOG_DATABASE]
    target = fresh_folder(spark, "monitors")
    sinks.publish(mcat.sync_monitors(derived, read_table(spark, root, "monitors"), listed), target)
    return derived
