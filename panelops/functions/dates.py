"""Date and time normalisation as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: 8 digits, or year-month-day with one of '-', '.', '/' as separator,
# month and day of one or two digits; either may be followed by 'T' and a time.
COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})(T.*)?$"
SEPARATED_DATE = r"^(\d{4})([-./])(\d{1,2})\2(\d{1,2})(T.*)?$"

WALL_CLOCK_ZONE_HOURS = 8  # control data is kept as wall clock at UTC+8

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_date_text(c: Column) -> Column:
    """Date from text in the accepted layouts; impossible dates and other text give null."""
    y1, m1, d1 = (F.regexp_extract(c, COMPACT_DATE, i) for i in (1, 2, 3))
    y2, m2, d2 = (F.regexp_extract(c, SEPARATED_DATE, i) for i in (1, 3, 4))
    compact = F.concat_ws("-", y1, m1, d1)
    separated = F.concat_ws("-", y2, F.lpad(m2, 2, "0"), F.lpad(d2, 2, "0"))
    text = F.when(c.rlike(COMPACT_DATE), compact).when(c.rlike(SEPARATED_DATE), separated)
    return F.try_to_date(text, "yyyy-MM-dd")


def date_forms(d: Column) -> dict[str, Column]:
    """ISO, compact, dotted and month-day text plus weekday (0 is Monday) of a date."""
    return {
        "iso": F.date_format(d, "yyyy-MM-dd"),
        "compact": F.date_format(d, "yyyyMMdd"),
        "dotted": F.date_format(d, "yyyy.MM.dd"),
        "mmdd": F.date_format(d, "MM-dd"),
        "weekday": F.weekday(d).cast("int"),
    }


def epoch_seconds_to_wall_clock(seconds: Column, zone_hours: int = WALL_CLOCK_ZONE_HOURS) -> Column:
    """Epoch seconds (a number) as wall-clock ``timestamp_ntz`` at a fixed UTC offset.

    The number is read as written (decimal, six places) and truncated to microseconds, so
    the result does not depend on the session time zone.
    """
    micros = F.floor(seconds.cast("decimal(38,9)") * F.lit(1_000_000)).cast("bigint")
    micros = micros + F.lit(zone_hours * 3600 * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def wall_clock(c: Column, unit: str, zone_hours: int = WALL_CLOCK_ZONE_HOURS) -> Column:
    """Wall-clock ``timestamp_ntz`` at a fixed UTC offset from epoch ``seconds``, epoch
    ``milliseconds``, or a ``utc`` wall clock (a timestamp without zone or its ISO text).

    Null and text that is no time give null."""
    if unit == "seconds":
        return epoch_seconds_to_wall_clock(c, zone_hours)
    if unit == "milliseconds":
        return epoch_seconds_to_wall_clock(c.cast("decimal(38,9)") / 1000, zone_hours)
    if unit == "utc":
        return F.timestamp_add("HOUR", F.lit(zone_hours), c.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown unit of time {unit!r}")


def iso_seconds(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text, fraction dropped."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, both first truncated to whole seconds."""
    return F.timestamp_diff("SECOND", F.date_trunc("second", start), F.date_trunc("second", end))
