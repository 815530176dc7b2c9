"""Run-record expressions: covered data days from JSON parameters and run durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelops.functions.dates import whole_seconds_between

MAX_RANGE_WEEKDAYS = 120
# 120 weekdays always fit in 24 whole weeks, so a range never needs more calendar days.
MAX_RANGE_SPAN_DAYS = 7 * (MAX_RANGE_WEEKDAYS // 5)


def json_string_field(params: Column, key: str) -> Column:
    """The value of ``key`` when ``params`` is a JSON object and the value is a string, else null.

    Bad JSON counts as an empty object; numbers, booleans and nested values are ignored.
    """
    v = F.try_parse_json(params)
    field = F.try_variant_get(v, f"$.{key}", "variant")
    is_string = F.schema_of_variant(field) == F.lit("STRING")
    return F.when(is_string, F.try_variant_get(v, f"$.{key}", "string"))


def covered_days(params: Column, start_time: Column) -> Column:
    """Array of data days a run covers.

    A string ``trade_date`` (YYYYMMDD) gives that day; else string ``start_date`` and
    ``end_date`` give the weekdays from start to end inclusive, at most the first 120; if that
    gives none (weekend-only or reversed range) or neither applies, the date of
    ``start_time``.  A run without ``start_time`` and without a day from params covers nothing.
    """
    td = F.try_to_date(json_string_field(params, "trade_date"), "yyyyMMdd")
    sd = F.try_to_date(json_string_field(params, "start_date"), "yyyyMMdd")
    ed = F.try_to_date(json_string_field(params, "end_date"), "yyyyMMdd")
    bounded_end = F.least(ed, F.date_add(sd, MAX_RANGE_SPAN_DAYS))
    span = F.when(sd.isNotNull() & ed.isNotNull() & (sd <= ed), F.sequence(sd, bounded_end))
    weekdays = F.slice(F.filter(span, lambda d: F.weekday(d) < 5), 1, MAX_RANGE_WEEKDAYS)
    start_day = F.when(start_time.isNotNull(), F.array(F.to_date(start_time))).otherwise(F.array().cast("array<date>"))
    return (
        F.when(td.isNotNull(), F.array(td))
        .when(F.coalesce(F.size(weekdays), F.lit(0)) > 0, weekdays)
        .otherwise(start_day)
    )


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end; null when either is missing or they are reversed."""
    secs = whole_seconds_between(start, end)
    return F.when(start.isNotNull() & end.isNotNull() & (end >= start), secs).cast("bigint")


def duration_text(seconds: Column) -> Column:
    """Compact text such as ``1h5s``, ``2m``, ``26h3s`` or ``0s``; hours are not folded into days."""
    h = F.floor(seconds / 3600)
    m = F.floor((seconds % 3600) / 60)
    s = seconds % 60
    part_h = F.when(h > 0, F.concat(h.cast("string"), F.lit("h"))).otherwise(F.lit(""))
    part_m = F.when(m > 0, F.concat(m.cast("string"), F.lit("m"))).otherwise(F.lit(""))
    part_s = F.when((s > 0) | ((h == 0) & (m == 0)), F.concat(s.cast("string"), F.lit("s"))).otherwise(F.lit(""))
    return F.when(seconds.isNotNull(), F.concat(part_h, part_m, part_s))
