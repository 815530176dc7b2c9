"""Statement-panel and vendor-feed jobs: panels, long indicators, cross-sections, failures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.operators import feeds, panels
from panelops.session import fresh_folder
from panelops.sources import sinks
from panelops.sources.tables import read_table

INDICATOR_RULE = "wsd_px_adj"
CROSS_SECTION_RULE = "ah_premium"
# Vendor field names and the names the long indicator table uses for them.
INDICATOR_RENAMES = {"CLOSE_ADJ": "close_adj", "TURN": "turn_rate"}
PANEL_METRICS = [m for cols in panels.PANELS.values() for m in cols]


def ingest_metric_panels(spark: SparkSession, root: str) -> DataFrame:
    """Split the statement feed into balance, income and cash-flow panels, load each by day."""
    rows = panels.conform_panel(
        read_table(spark, root, "panel_feed"), read_table(spark, root, "code_map"), read_table(spark, root, "trade_days"), PANEL_METRICS
    )
    wide = panels.split_panels(rows)
    base = fresh_folder(spark, "panels")
    stored = {}
    for name, df in wide.items():
        path = f"{base}/{name}"
        sinks.replace_partitions(df, path, "date")
        stored[name] = spark.read.parquet(path)
    return panels.panels_as_maps(stored)


def panel_to_long(spark: SparkSession, root: str) -> DataFrame:
    """The statement feed as ``(date, code, field, data)`` rows without missing values."""
    feed = read_table(spark, root, "panel_feed")
    long = panels.unpivot_indicators(feed, ["date", "order_book_id"], PANEL_METRICS)
    return long.select("date", F.col("order_book_id").alias("code"), "field", "data")


def _indicator_batches(spark, root):
    batches = read_table(spark, root, "feed_batches").where(F.col("rule") == INDICATOR_RULE)
    batches = feeds.batch_start(batches, read_table(spark, root, "trade_days"), read_table(spark, root, "code_map"))
    return feeds.classify_batches(batches)


def indicator_feed_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol batches that failed, with the vendor error code or a failure marker."""
    failed = _indicator_batches(spark, root).where(F.col("outcome") == "failed")
    return failed.select("seq", "rule", "symbol", "request_date", "error_code")


@dataclass(frozen=True)
class IndicatorTarget:
    """Where a feed rule sends its values: a table, its columns by vendor field, and whether it is wide (a column per field) or long."""

    table: str
    columns: dict[str, str]
    wide: bool = False


def load_indicators(spark: SparkSession, root: str, target: IndicatorTarget, base: str) -> DataFrame:
    """Upsert the accepted batches into the rule's table below ``base``, and failed ones into ``<table>_failed``.

    Overlapping lookbacks replace what they bring again and leave other rows; returns the stored table.
    """
    path = f"{base}/{target.table}"
    sinks.append_rows(indicator_feed_failures(spark, root), f"{path}_failed")
    good = _indicator_batches(spark, root).where(F.col("outcome") == "good")
    calendar = read_table(spark, root, "trade_days")
    if target.wide:
        keys, rows = ["code", "date"], feeds.in_trading_days(feeds.decode_wide(good, target.columns), calendar)
    else:
        keys, decoded = ["date", "code", "field"], feeds.in_trading_days(feeds.decode_time_series(good, target.columns), calendar)
        rows = feeds.latest_by_seq(decoded, keys, ["data"])
    # A day has a row or two per code: a month makes a file worth opening.
    sinks.upsert_days(path, rows.withColumn("month", F.trunc("date", "month")), ["month", *keys], "month")
    stored = sinks.read_parquet_or_none(spark, path)
    return (rows.limit(0) if stored is None else stored).select(*rows.columns)


def ingest_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The per-symbol indicator feed as a long table."""
    return load_indicators(spark, root, IndicatorTarget("indicator_long", INDICATOR_RENAMES), fresh_folder(spark, "indicators"))


def ingest_wide_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The per-symbol indicator feed as a wide table with one column per field."""
    return load_indicators(spark, root, IndicatorTarget("price_indicators", INDICATOR_RENAMES, wide=True), fresh_folder(spark, "indicators"))


def ingest_cross_sections(spark: SparkSession, root: str) -> DataFrame:
    """Decode one-day cross-section batches of the dual-listing premium, loaded by day."""
    batches = read_table(spark, root, "feed_batches").where((F.col("rule") == CROSS_SECTION_RULE) & (F.col("ErrorCode") == 0))
    rows = feeds.decode_cross_section(batches)
    rows = feeds.in_trading_days(rows, read_table(spark, root, "trade_days"))
    rows = feeds.latest_by_seq(rows, ["code", "date"], ["value"]).withColumnRenamed("value", "ah_premium_rate")
    target = fresh_folder(spark, "ah_premium")
    sinks.replace_partitions(rows, target, "date")
    return spark.read.parquet(target).select("code", "date", "ah_premium_rate")
