"""Trading-calendar operators: membership, as-of lookups, range expansion and expected days.

The calendar holds one row per trading day, so its size is bounded by the number of days
in the span (about 250 per year) whatever the size of the fact tables.  That bound is what
makes the explicit ``broadcast`` hints below safe: the broadcast side never grows with data.
"""

from __future__ import annotations

import datetime
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FREQUENCIES = ("daily", "weekly", "monthly")


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def trading_days(calendar: DataFrame, col: str = "trade_date") -> DataFrame:
    """Distinct trading days as a one-column frame ``trade_date``."""
    return calendar.select(F.col(col).cast("date").alias("trade_date")).where(F.col("trade_date").isNotNull()).distinct()


def filter_trading_days(df: DataFrame, calendar: DataFrame, date_col: Column | str) -> DataFrame:
    """Keep rows dated on a calendar day (no weekday fallback)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    cal = F.broadcast(trading_days(calendar))
    return df.join(cal, d == cal["trade_date"], "left_semi")


def day_spine(start, end, name: str = "date") -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive (a bounded, generated frame)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.range(1).select(F.explode(F.sequence(_as_date(start), _as_date(end))).alias(name))


EPOCH = datetime.date(1970, 1, 1)
DAYS_IN_A_PART = 2000  # dates that one literal of a day grid holds


def attach_days(df: DataFrame, days: DataFrame, name: str = "day") -> DataFrame:
    """Pair every row of ``df`` with every day of a list of days.

    Grids such as task x day or node x day are the product of an entity table and a window
    of the calendar.  The distinct days (a few kilobytes for a century) are brought to the driver
    and exploded from literal arrays, so the grid is a narrow projection of ``df`` that keeps its
    partitioning: no cross join and no shuffle.
    """
    col = days.columns[0]
    picked = days.select(F.col(col).cast("date").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    values = sorted(r[0] for r in picked.collect())
    parts = [F.expr(f"cast(array({', '.join(f'{(v - EPOCH).days}' for v in values[i : i + DAYS_IN_A_PART])}) as array<int>)") for i in range(0, len(values), DAYS_IN_A_PART)]
    numbers = F.concat(*parts) if parts else F.array().cast("array<int>")
    return df.withColumn(name, F.explode(F.transform(numbers, lambda n: F.date_from_unix_date(n))))


def previous_trading_day(dates: DataFrame, calendar: DataFrame, date_col: str = "date", out_col: str = "prev_trade_date") -> DataFrame:
    """Backward as-of lookup: greatest trading day on or before ``date - 1``, else ``date - 1``.

    The calendar is turned into half-open intervals ``[day, next day)`` and joined with a
    range condition; each date matches at most one interval.
    """
    cal = trading_days(calendar)
    w = Window.orderBy("trade_date")
    # The calendar is a bounded dimension, so an unpartitioned window over it is cheap.
    intervals = cal.select("trade_date", F.lead("trade_date").over(w).alias("next_day"))
    probe = dates.select(F.col(date_col).alias("_d")).distinct().withColumn("_target", F.date_sub("_d", 1))
    iv = F.broadcast(intervals)
    joined = probe.join(
        iv,
        (probe["_target"] >= iv["trade_date"]) & (iv["next_day"].isNull() | (probe["_target"] < iv["next_day"])),
        "left",
    )
    return joined.select(
        F.col("_d").alias(date_col), F.coalesce(F.col("trade_date"), F.col("_target")).alias(out_col)
    )


def recent_trading_days(calendar: DataFrame, as_of, n: int = 30) -> DataFrame:
    """The last ``n`` (1 to 120) trading days on or before ``as_of``; weekdays if there are none.

    Returns ``rank`` (1 is the latest) and ``trade_date``.
    """
    if not 1 <= n <= 120:
        raise ValueError("n must be between 1 and 120")
    as_of_c = _as_date(as_of)
    cal = trading_days(calendar).where(F.col("trade_date") <= as_of_c)
    w = Window.orderBy(F.col("trade_date").desc())
    ranked = cal.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    # Fallback: the n latest weekdays; 2 * n + 7 calendar days always hold n weekdays.
    weekdays = (
        day_spine(F.date_sub(as_of_c, 2 * n + 7), as_of_c, "trade_date")
        .where(F.weekday("trade_date") < 5)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )
    has_any = cal.limit(1).count() > 0
    out = ranked if has_any else weekdays
    return out.select(F.col("rank").cast("int"), "trade_date")


def period_ends(calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Last trading day per Monday-based week and per calendar month."""
    cal = trading_days(calendar)
    weeks = cal.groupBy(F.trunc("trade_date", "week").alias("period")).agg(F.max("trade_date").alias("last_day"))
    months = cal.groupBy(F.trunc("trade_date", "month").alias("period")).agg(F.max("trade_date").alias("last_day"))
    return weeks, months


def _last_weekday_of_month(d: Column) -> Column:
    end = F.last_day(d)
    wd = F.weekday(end)
    return F.when(wd == 5, F.date_sub(end, 1)).when(wd == 6, F.date_sub(end, 2)).otherwise(end)


def flag_expected(df: DataFrame, calendar: DataFrame, date_col: str, freq_col: str, out_col: str = "expected") -> DataFrame:
    """Add whether data is due on each row's date under its frequency.

    Daily: always.  Weekly or monthly: the date is the last trading day of its Monday-based
    week or calendar month.  A period with no trading day at all expects its Friday (weekly)
    or its last weekday (monthly).
    """
    weeks, months = period_ends(calendar)
    d = F.col(date_col)
    wk = F.broadcast(weeks.select(F.col("period").alias("_wk"), F.col("last_day").alias("_wk_last")))
    mo = F.broadcast(months.select(F.col("period").alias("_mo"), F.col("last_day").alias("_mo_last")))
    out = (
        df.withColumn("_wk", F.trunc(d, "week"))
        .withColumn("_mo", F.trunc(d, "month"))
        .join(wk, "_wk", "left")
        .join(mo, "_mo", "left")
    )
    freq = F.col(freq_col)
    weekly = F.when(F.col("_wk_last").isNotNull(), d == F.col("_wk_last")).otherwise(F.weekday(d) == 4)
    monthly = F.when(F.col("_mo_last").isNotNull(), d == F.col("_mo_last")).otherwise(d == _last_weekday_of_month(d))
    expected = F.when(freq == "weekly", weekly).when(freq == "monthly", monthly).otherwise(F.lit(True))
    return out.withColumn(out_col, expected).drop("_wk", "_mo", "_wk_last", "_mo_last")


def expected_days(calendar: DataFrame, start, end) -> DataFrame:
    """``(frequency, date, expected)`` for every frequency and calendar day in ``[start, end]``."""
    grid = day_spine(start, end).withColumn("frequency", F.explode(F.array(*[F.lit(f) for f in FREQUENCIES])))
    return flag_expected(grid, calendar, "date", "frequency").select("frequency", "date", "expected")


def expand_trading_days(ranges: DataFrame, calendar: DataFrame, key: str, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """``(key, trade_date, from_calendar)``: the trading days in each range, both ends included.

    A range that holds no calendar day at all yields its Mondays to Fridays, with ``from_calendar``
    false.  A range whose start is after its end yields nothing.
    """
    r = ranges.select(key, F.col(start_col).alias("_start"), F.col(end_col).alias("_end")).where("_start <= _end").distinct()
    cal = F.broadcast(trading_days(calendar))  # about 250 days a year
    inside = r.join(cal, cal["trade_date"].between(r["_start"], r["_end"])).select(key, "trade_date")
    empty = r.join(inside.select(key).distinct(), key, "left_anti")
    weekdays = empty.select(key, F.explode(F.sequence("_start", "_end")).alias("trade_date")).where(F.weekday("trade_date") < 5)
    return inside.withColumn("from_calendar", F.lit(True)).unionByName(weekdays.withColumn("from_calendar", F.lit(False)))


def nth_trading_day_before(dates: DataFrame, calendar: DataFrame, n: int, date_col: str = "date", out_col: str = "nth_before") -> DataFrame:
    """For each distinct date, the ``n``-th latest trading day strictly before it (null if
    the calendar has fewer).  The calendar is numbered once; each date finds its previous
    trading day by interval and steps back ``n - 1`` positions by an equi-join."""
    cal = trading_days(calendar)
    # The calendar is a bounded dimension, so numbering it with one window is cheap.
    numbered = cal.withColumn("_i", F.row_number().over(Window.orderBy("trade_date")))
    intervals = numbered.withColumn("_next", F.lead("trade_date").over(Window.orderBy("trade_date")))
    probe = dates.select(F.col(date_col).alias("_d")).distinct()
    iv = F.broadcast(intervals)
    prev = probe.join(iv, (F.date_sub(probe["_d"], 1) >= iv["trade_date"]) & (iv["_next"].isNull() | (F.date_sub(probe["_d"], 1) < iv["_next"])), "left")
    prev = prev.select("_d", (F.col("_i") - (n - 1)).alias("_j"))
    back = F.broadcast(numbered.select(F.col("_i").alias("_j"), F.col("trade_date").alias(out_col)))
    return prev.join(back, "_j", "left").select(F.col("_d").alias(date_col), out_col)
