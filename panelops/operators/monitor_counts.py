"""Row counts per monitor: every monitor counts its table's rows under a condition of its own.

All conditions on one table are evaluated in a single scan, as conditional counts per day, so the
work does not grow with the number of monitors.  A condition that cannot be evaluated fails only the
monitors that use it.
"""

from __future__ import annotations

import re

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    ParseException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from panelops.operators.calendar import attach_days, day_spine, flag_expected
from panelops.operators.counts import MAX_ERROR_CHARS, CountedTable, as_date, day_of, range_filter
from panelops.session import checkpoint_root

# A condition may only test rows: no second statement, no comment, nothing that writes.
FORBIDDEN = re.compile(r";|--|/\*|\*/|//|\b(?:insert|update|delete|drop|alter|create|truncate|merge|grant|revoke)\b", re.IGNORECASE)

# What an expression raises when it fails on a row; a lost executor raises something else.
ROW_ERRORS = (ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException, IllegalArgumentException, NumberFormatException, SparkRuntimeException)

CONDITIONS_IN_A_SCAN = 200  # conditional counts of one aggregate; more take another scan


def _text(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"[:MAX_ERROR_CHARS]


def refuse(rows: DataFrame, condition: str) -> str | None:
    """Why ``condition`` cannot be used on ``rows``, or None."""
    if FORBIDDEN.search(condition):
        return f"refused condition: {condition}"[:MAX_ERROR_CHARS]
    try:
        rows.where(condition)
        tested = rows.select(F.expr(f"({condition})"))
    except (AnalysisException, ParseException) as error:
        return _text(error)
    return None if [f.dataType for f in tested.schema] == [BooleanType()] else f"not a condition: {condition}"[:MAX_ERROR_CHARS]


def count_conditions(table: CountedTable, conditions: list[str], start, end) -> tuple[list[DataFrame], dict[str, str]]:
    """``(condition, date, row_count)`` for the days with rows, and the error of each failed condition.

    A row counts if the condition is true.  Should one fail on a row while counting, the conditions are counted
    in halves, until only the failing ones are left out.
    """
    rows = range_filter(table.read(), table.date_column, table.encoding, as_date(start), as_date(end))
    errors = {c: why for c in conditions if (why := refuse(rows, c))}
    day = day_of(F.col(table.date_column), table.encoding).alias("date")

    def count(part: list[str]) -> list[DataFrame]:
        if not part:
            return []
        try:
            counted = rows.groupBy(day).agg(*[F.count_if(F.expr(f"({c})")).alias(f"_n{i}") for i, c in enumerate(part)]).where("date is not null")
            pairs = F.array(*[F.struct(F.lit(c).alias("condition"), F.col(f"_n{i}").alias("row_count")) for i, c in enumerate(part)])
            return [counted.select("date", F.inline(pairs)).checkpoint(eager=True)]
        except ROW_ERRORS as error:
            if len(part) == 1:
                errors[part[0]] = _text(error)
                return []
            half = len(part) // 2
            return count(part[:half]) + count(part[half:])

    sound = [c for c in conditions if c not in errors]
    return [df for i in range(0, len(sound), CONDITIONS_IN_A_SCAN) for df in count(sound[i : i + CONDITIONS_IN_A_SCAN])], errors


def monitor_row_counts(spark: SparkSession, monitors: DataFrame, tables: list[CountedTable], calendar: DataFrame, start, end) -> DataFrame:
    """``monitor_id, date, row_count, status, error_message`` for every monitor and calendar day.

    ``monitors`` has ``monitor_id``, ``source`` (the name of one of ``tables``), ``frequency`` and ``condition``
    (null or blank: all rows).  ``zero`` marks a day without rows on which data is due.  A monitor without a readable
    table, or whose condition fails, has ``failed`` and -1 on every day; the others are counted all the same.
    """
    checkpoint_root(spark)
    plain = F.coalesce(F.nullif(F.trim("condition"), F.lit("")), F.lit("true"))
    asked = monitors.select("monitor_id", "source", "frequency", plain.alias("condition"))
    wanted: dict[str, list[str]] = {}
    for source, condition in asked.select("source", "condition").distinct().collect():  # different conditions, not monitors
        wanted.setdefault(source, []).append(condition)
    known = {t.name: t for t in tables}
    counts = spark.createDataFrame([], "source string, condition string, date date, row_count long")
    failed = []
    for source, conditions in wanted.items():
        try:
            if source not in known:
                raise LookupError(f"no table for {source}")
            parts, errors = count_conditions(known[source], sorted(conditions), start, end)
        except Exception as error:  # one unreadable table must not stop the others
            parts, errors = [], dict.fromkeys(conditions, _text(error))
        for part in parts:
            counts = counts.unionByName(part.withColumn("source", F.lit(source)))
        failed += [(source, c, why) for c, why in errors.items()]
    faults = spark.createDataFrame(failed, "source string, condition string, error_message string")

    keys = ["source", "condition"]
    grid = attach_days(asked.join(faults, keys, "left"), day_spine(start, end), "date").join(counts, [*keys, "date"], "left")
    due = flag_expected(grid, calendar, "date", "frequency")
    bad, n = F.col("error_message").isNotNull(), F.coalesce("row_count", F.lit(0))
    status = F.when(bad, "failed").when((n > 0) | ~F.col("expected"), "success").otherwise("zero")
    return due.select("monitor_id", "date", F.when(bad, -1).otherwise(n).cast("long").alias("row_count"), status.alias("status"), "error_message")
