"""Per-day row counts of monitored tables, with failure isolation.

Each table is counted by one aggregation on its day: partial counts are combined on the
map side, so the shuffle carries at most one row per task and day whatever the table size.
The date filter is written on the bare stored column, so it reaches the Parquet scan.
Each table's small count result is materialised on its own; a table that cannot be read
turns into ``failed`` rows and the other tables are still counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.operators.calendar import day_spine
from panelops.session import checkpoint_root

MAX_ERROR_CHARS = 4000


@dataclass(frozen=True)
class CountedTable:
    """A monitored table: its name, how to read it, its date column and the column's encoding
    (``date``, ``yyyymmdd``, ``iso_text`` or ``timestamp``)."""

    name: str
    read: Callable[[], DataFrame]
    date_column: str
    encoding: str = "date"


def as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def day_of(col: Column, encoding: str) -> Column:
    """The calendar day a stored time value falls on, by the column's encoding."""
    if encoding == "timestamp":
        return F.to_date(col)
    if encoding == "yyyymmdd":
        return F.try_to_date(col.cast("string"), "yyyyMMdd")
    if encoding == "iso_text":
        return F.try_to_date(F.substring(col, 1, 10))
    return col.cast("date")


def range_filter(df: DataFrame, col: str, encoding: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose day lies in ``[start, end]``, written on the raw column for pushdown."""
    c = F.col(col)
    if encoding == "timestamp":
        typ = df.schema[col].dataType.simpleString()
        lo = F.lit(dt.datetime.combine(start, dt.time())).cast(typ)
        hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast(typ)
        return df.where((c >= lo) & (c < hi))
    if encoding == "yyyymmdd":
        return df.where(c.between(int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))))
    if encoding == "iso_text":
        return df.where((c >= F.lit(start.isoformat())) & (c < F.lit((end + dt.timedelta(days=1)).isoformat())))
    return df.where(c.between(F.lit(start), F.lit(end)))


def table_day_counts(df: DataFrame, col: str, encoding: str, start, end) -> DataFrame:
    """``(date, row_count)`` for the days of ``[start, end]`` that hold rows."""
    start, end = as_date(start), as_date(end)
    rows = range_filter(df.select(col), col, encoding, start, end)
    return rows.groupBy(day_of(F.col(col), encoding).alias("date")).agg(F.count("*").alias("row_count")).where(F.col("date").isNotNull())


def daily_row_counts(spark: SparkSession, tables: list[CountedTable], start, end) -> DataFrame:
    """One row per table and calendar day of ``[start, end]``:
    ``(table_name, date, row_count, status, error_message)``.

    ``success`` when the day has rows, ``zero`` when it has none; a table that cannot be read
    gives ``failed`` with ``row_count`` -1 on every day and the error text cut to 4000
    characters.
    """
    checkpoint_root(spark)
    days = day_spine(as_date(start), as_date(end), "date")
    parts = []
    for t in tables:
        try:
            counts = table_day_counts(t.read(), t.date_column, t.encoding, start, end).checkpoint(eager=True)
            grid = days.join(F.broadcast(counts), "date", "left")  # at most one count per day
            n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
            part = grid.select(
                F.lit(t.name).alias("table_name"),
                "date",
                n.alias("row_count"),
                F.when(n > 0, F.lit("success")).otherwise(F.lit("zero")).alias("status"),
                F.lit(None).cast("string").alias("error_message"),
            )
        except Exception as exc:  # one unreadable table must not stop the others
            message = f"{type(exc).__name__}: {exc}"[:MAX_ERROR_CHARS]
            part = days.select(
                F.lit(t.name).alias("table_name"),
                "date",
                F.lit(-1).cast("bigint").alias("row_count"),
                F.lit("failed").alias("status"),
                F.lit(message).alias("error_message"),
            )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
