"""Monitor catalog: derive one row-count monitor per table from a table of catalog columns
and merge it into the stored monitors.

The catalog is one row per column ``(database, table_name, column_name, data_type,
ordinal)``.  The date column is picked per table by one grouped ``min`` over a priority, so
the job is a single aggregation however many tables the catalog lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelops.operators.calendar import attach_days
from panelops.sources.sinks import merge_upsert

# Preferred date-column names, in order of preference (compared ignoring case).
DATE_COLUMN_NAMES = ["date", "trade_date", "report_date", "update_date", "end_date", "datetime", "time"]
MONITOR_ID_MAX = 64
INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]
TEXT_TYPES = ["string"]


def _date_format(data_type: F.Column) -> F.Column:
    t = F.lower(data_type)
    return (
        F.when(t.isin(TEXT_TYPES) | t.startswith("varchar") | t.startswith("char"), F.lit("iso_text"))
        .when(t.isin(INTEGER_TYPES), F.lit("yyyymmdd"))
        .when(t.startswith("timestamp"), F.lit("timestamp"))
        .otherwise(F.lit("date"))
    )


def monitor_id(database: F.Column, table: F.Column) -> F.Column:
    """``mon_<database>_<table>`` with each run of non-alphanumerics made one ``_``, cut to 64."""
    raw = F.concat(F.lit("mon_"), database, F.lit("_"), table)
    return F.substring(F.regexp_replace(raw, "[^A-Za-z0-9]+", "_"), 1, MONITOR_ID_MAX)


def derive_monitors(catalog: DataFrame) -> DataFrame:
    """``(monitor_id, database, table_name, date_column, date_format)`` per table with a date
    column: a preferred name first, else the first column named like ``date`` or typed as a
    date or timestamp; tables with neither are skipped."""
    name = F.lower(F.col("column_name"))
    t = F.lower(F.col("data_type"))
    named = F.array_position(F.array(*[F.lit(n) for n in DATE_COLUMN_NAMES]), name)
    fallback = name.contains("date") | (t == "date") | t.startswith("timestamp")
    priority = F.when(named > 0, named).when(fallback, F.lit(len(DATE_COLUMN_NAMES) + 1) + F.col("ordinal"))
    ranked = catalog.where(priority.isNotNull()).groupBy("database", "table_name").agg(
        F.min(F.struct(priority.alias("p"), F.col("column_name"), F.col("data_type"))).alias("_pick")
    )
    return ranked.select(
        monitor_id(F.col("database"), F.col("table_name")).alias("monitor_id"),
        "database",
        "table_name",
        F.col("_pick.column_name").alias("date_column"),
        _date_format(F.col("_pick.data_type")).alias("date_format"),
    )


def sync_monitors(derived: DataFrame, monitors: DataFrame, listed_databases: list[str]) -> DataFrame:
    """Stored monitors after a catalog sync.

    New tables get a monitor with default settings; a known monitor takes the new date
    column and encoding and keeps its user settings; monitors of tables no longer in the
    catalog are removed, but only in ``listed_databases``, those whose tables were all listed.
    """
    updates = derived.select(*[F.col(c) for c in derived.columns])
    for c in monitors.columns:
        if c not in updates.columns:
            updates = updates.withColumn(c, F.lit(None).cast(monitors.schema[c].dataType))
    updates = updates.withColumn("enabled", F.lit(True)).withColumn("anomaly_check_enabled", F.lit(True))
    merged = merge_upsert(monitors, updates.select(*monitors.columns), ["monitor_id"], ["database", "table_name", "date_column", "date_format"])
    present = derived.select("database", "table_name").distinct()
    vanished = merged.join(present, ["database", "table_name"], "left_anti")
    doomed = vanished.where(F.col("database").isin(list(listed_databases))).select("monitor_id")
    return merged.join(doomed, "monitor_id", "left_anti")


def removed_monitors(listing: DataFrame, monitors: DataFrame, snapshots: DataFrame, excluded_databases: list[str]) -> DataFrame:
    """``date, monitor_id, database, table_name, reason, snapshots``: what a sync by each date's listing would remove.

    ``listing`` has a row per date and reported database (``table_name`` null) or table.  A database that reports an
    error failed to list, and its monitors stay.  ``snapshots`` counts the stored counts that would go as well.
    """
    databases = listing.groupBy("date", "database").agg(F.bool_or(F.col("error_message").isNotNull()).alias("_failed"))
    tables = listing.where("table_name is not null").select("date", "database", "table_name", F.lit(True).alias("_listed")).distinct()
    watched = monitors.where(~F.col("database").isin(excluded_databases)).select("monitor_id", "database", "table_name")
    judged = attach_days(watched, listing.select("date"), "date").join(databases, ["date", "database"], "left").join(tables, ["date", "database", "table_name"], "left")
    gone = judged.where("_listed is null and not coalesce(_failed, false)")
    stored = snapshots.groupBy("monitor_id").agg(F.count("*").alias("snapshots"))
    reason = F.when(F.col("_failed").isNull(), "database missing").otherwise("table missing")
    return gone.join(stored, "monitor_id", "left").select("date", "monitor_id", "database", "table_name", reason.alias("reason"), F.coalesce("snapshots", F.lit(0)).alias("snapshots"))
