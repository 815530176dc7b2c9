"""Bar jobs: idempotent daily and minute loads, roll-ups, staging, scans and shadow loads.

Loads write under the session's store folder (see :mod:`panelops.session`) and return the
table read back, so what is returned is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.operators import bars
from panelops.session import fresh_folder
from panelops.sources import scans, sinks, staging
from panelops.sources.tables import read_table

DAILY_COLUMNS = ["code", "date", "kind", *bars.DAILY_VALUES]
MINUTE_COLUMNS = ["code", "datetime", "kind", *bars.MINUTE_VALUES]


def _inputs(spark, root):
    return read_table(spark, root, "bar_feed"), read_table(spark, root, "code_map"), read_table(spark, root, "trade_days")


def clean_daily(spark: SparkSession, root: str) -> DataFrame:
    raw, code_map, calendar = _inputs(spark, root)
    return bars.clean_bars(raw, code_map, calendar, "1d")


def clean_minutes(spark: SparkSession, root: str) -> DataFrame:
    raw, code_map, calendar = _inputs(spark, root)
    return bars.clean_bars(raw, code_map, calendar, "1m")


def load_daily_bars(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Clean daily bars and replace their days in ``target`` (partitioned by date)."""
    return sinks.replace_partitions(clean_daily(spark, root), target, "date")


def ingest_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean vendor daily bars into a ``(code, date)`` table loaded idempotently by day."""
    target = fresh_folder(spark, "bars_daily")
    load_daily_bars(spark, root, target)
    return spark.read.parquet(target).select(*DAILY_COLUMNS)


def ingest_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean vendor one-minute bars into a ``(code, datetime)`` table loaded by day."""
    target = fresh_folder(spark, "bars_1m")
    sinks.replace_partitions(clean_minutes(spark, root), target, "date")
    return spark.read.parquet(target).select(*MINUTE_COLUMNS)


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monday-to-Sunday weekly bars labelled with the week's last trading day."""
    return bars.weekly_bars(clean_daily(spark, root), read_table(spark, root, "trade_days"))


def resample_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """5, 15, 30 and 60 minute bars from clean one-minute bars."""
    return bars.resample_bars(clean_minutes(spark, root))


def daily_vwap_from_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Daily VWAP per code from its clean one-minute bars."""
    return bars.daily_vwap(clean_minutes(spark, root))


def duplicate_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw bar rows whose ``(order_book_id, frequency, datetime)`` repeats, with the count."""
    raw = read_table(spark, root, "bar_feed")
    return bars.duplicate_keys(raw, ["order_book_id", "frequency", "datetime"], "n")


def scan_day(spark: SparkSession, root: str, day: str = "2024-03-15") -> DataFrame:
    """One day of the raw bar feed by its timestamp, daily bars only."""
    return scans.scan_day(read_table(spark, root, "bar_feed"), "datetime", day, where="frequency = '1d'")


def scan_panel(spark: SparkSession, root: str, start: str = "2024-02-01", end: str = "2024-02-29") -> DataFrame:
    """Two statement fields for the Shanghai codes of the panel over a date range."""
    panel = read_table(spark, root, "panel_feed").where(F.col("order_book_id").endswith(".XSHG"))
    return scans.scan_panel(panel, None, start, end, ["total_assets", "net_profit"])


def stage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Stage clean daily bars as one file per day, then read every staged file back."""
    folder = fresh_folder(spark, "staged_bars")
    staging.stage_by_day(clean_daily(spark, root), folder, "date", "skip")
    return staging.read_staged(spark, folder).select(*DAILY_COLUMNS)


def read_staged_days(spark: SparkSession, root: str, start: str = "2024-03-01", end: str = "2024-03-31") -> DataFrame:
    """Stage clean daily bars, then read only the day files inside ``[start, end]``."""
    folder = fresh_folder(spark, "staged_bars")
    staging.stage_by_day(clean_daily(spark, root), folder, "date", "skip")
    return scans.scan_staged_range(spark, folder, start, end).select(*DAILY_COLUMNS)


def write_shadow_table(spark: SparkSession, root: str) -> DataFrame:
    """Load clean daily bars into ``<target>_test`` only, created from the target's schema."""
    target = fresh_folder(spark, "bars_daily")
    clean = clean_daily(spark, root)
    # The target exists with its schema; the shadow load never writes to it.
    clean.limit(0).write.mode("errorifexists").parquet(target)
    return sinks.write_shadow(clean, target, target + sinks.SHADOW_SUFFIX, "date")
