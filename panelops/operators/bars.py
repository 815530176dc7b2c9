"""Bars: cleaning vendor bars, keep-last deduplication, resampling and weekly roll-ups.

Keep-last deduplication is an aggregate, ``max(struct(seq, values...))`` per key, which
combines map-side before the shuffle; a resent key, however often it repeats, never lands
as a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelops.operators.calendar import filter_trading_days, trading_days

DAILY_VALUES = ["prev_close", "open", "high", "low", "close", "volume", "total_turnover", "vwap"]
MINUTE_VALUES = ["open", "high", "low", "close", "volume", "total_turnover", "vwap"]
OHLCV = ["open", "high", "low", "close", "volume", "total_turnover"]

# Trading sessions (minutes after midnight): morning 09:30-11:30, afternoon 13:00-15:00.
MORNING_OPEN, MORNING_CLOSE, AFTERNOON_OPEN = 9 * 60 + 30, 11 * 60 + 30, 13 * 60
RESAMPLE_MINUTES = [5, 15, 30, 60]


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def drop_empty_rows(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Drop a row only when all value columns are null or NaN."""
    return df.dropna(how="all", subset=list(value_cols))


def keep_last(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (e.g. arrival ``seq``), with ``cols``."""
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])
    agg = df.groupBy(*keys).agg(F.max(payload).alias("_last"))
    return agg.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def daily_code_map(code_map: DataFrame) -> DataFrame:
    """One ``(date, order_book_id) -> (code, kind)`` row; repeated copies collapse."""
    m = code_map.groupBy("date", "order_book_id").agg(F.min(F.struct("code", "kind")).alias("_m"))
    return m.select("date", "order_book_id", F.col("_m.code").alias("code"), F.col("_m.kind").alias("kind"))


def restrict_to_universe(df: DataFrame, code_map: DataFrame, kinds: list[str] | None = None, date_col: str = "date") -> DataFrame:
    """Rows whose instrument is listed on the row's day (optionally of some kinds), with code and kind."""
    m = daily_code_map(code_map)
    if kinds:
        m = m.where(F.col("kind").isin(list(kinds)))
    return df.join(m.withColumnRenamed("date", date_col), [date_col, "order_book_id"], "inner")


def clean_bars(raw: DataFrame, code_map: DataFrame, calendar: DataFrame, frequency: str = "1d") -> DataFrame:
    """Clean vendor bars of one frequency ('1d' or '1m').

    Keeps rows dated on a trading day whose instrument is listed that day, keeps the
    greatest ``seq`` per key (``(id, date)`` daily, ``(id, datetime)`` minute), turns NaN
    into null, drops rows with every value missing, and nulls ``vwap`` for indices on
    daily bars.  Minute bars carry no ``prev_close``.
    """
    daily = frequency == "1d"
    values = DAILY_VALUES if daily else MINUTE_VALUES
    bars = raw.where(F.col("frequency") == frequency).withColumn("date", F.to_date("datetime"))
    bars = filter_trading_days(bars, calendar, "date")
    bars = restrict_to_universe(bars, code_map)
    keys = ["order_book_id", "date"] if daily else ["order_book_id", "datetime"]
    cols = ["date", "datetime", "code", "kind", *values] if daily else ["date", "code", "kind", *values]
    bars = keep_last(bars, keys, ["seq"], [c for c in cols if c not in keys])
    bars = bars.select(*[c for c in bars.columns if c not in values], *[nan_to_null(F.col(v)).alias(v) for v in values])
    bars = drop_empty_rows(bars, values)
    if daily:
        bars = bars.withColumn("vwap", F.when(F.col("kind") == "INDX", F.lit(None).cast("double")).otherwise(F.col("vwap")))
        return bars.select("code", "date", "kind", *values)
    return bars.select("code", "datetime", "kind", *values, "date")


def _first_last(df_cols_time: str):
    first_open = F.min(F.when(F.col("open").isNotNull(), F.struct(F.col(df_cols_time), F.col("open")))).getField("open")
    last_close = F.max(F.when(F.col("close").isNotNull(), F.struct(F.col(df_cols_time), F.col("close")))).getField("close")
    return first_open, last_close


def ohlcv_aggregates(time_col: str) -> list[Column]:
    """Roll-up aggregates: first non-null open, last non-null close, max high, min low, sums."""
    first_open, last_close = _first_last(time_col)
    return [
        first_open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_close.alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("total_turnover").alias("total_turnover"),
    ]


def bucket_end(ts: Column, minutes) -> Column:
    """End of the right-closed ``minutes`` bucket holding ``ts``, counted from the session open.

    A bar stamped ``t`` belongs to the first bucket end at or after ``t``.
    """
    minutes = minutes if isinstance(minutes, Column) else F.lit(minutes)
    tm = F.hour(ts) * 60 + F.minute(ts) + F.second(ts) / 60.0
    open_min = F.when(tm <= MORNING_CLOSE, F.lit(MORNING_OPEN)).otherwise(F.lit(AFTERNOON_OPEN))
    offset = F.greatest(tm - open_min, F.lit(1e-9))
    end_min = open_min + F.ceil(offset / minutes) * minutes
    return F.timestamp_add("MINUTE", end_min.cast("int"), F.date_trunc("day", ts).cast("timestamp_ntz"))


def resample_bars(minute_bars: DataFrame, sizes: list[int] = RESAMPLE_MINUTES) -> DataFrame:
    """Bars of the given minute sizes from one-minute bars, right-closed from each session open.

    The smallest size is built from the minute bars; larger sizes that are multiples of it
    are rolled up from those buckets, so the minute table is shuffled only once.
    """
    sizes = sorted(sizes)
    base = sizes[0]
    cols = ["code", "datetime", *OHLCV]
    first = minute_bars.select(*cols).groupBy("code", bucket_end(F.col("datetime"), base).alias("bucket")).agg(
        *ohlcv_aggregates("datetime")
    )
    first = first.withColumnRenamed("bucket", "datetime")
    out = first.withColumn("frequency", F.lit(f"{base}m"))
    nested = [s for s in sizes[1:] if s % base == 0]
    if nested:
        rolled = first.withColumn("_k", F.explode(F.array(*[F.lit(s) for s in nested])))
        rolled = rolled.groupBy("code", "_k", bucket_end(F.col("datetime"), F.col("_k")).alias("bucket")).agg(
            *ohlcv_aggregates("datetime")
        )
        rolled = rolled.select("code", F.concat(F.col("_k").cast("string"), F.lit("m")).alias("frequency"), F.col("bucket").alias("datetime"), *OHLCV)
        out = out.unionByName(rolled)
    for s in sizes[1:]:
        if s % base:
            direct = minute_bars.groupBy("code", bucket_end(F.col("datetime"), s).alias("datetime")).agg(*ohlcv_aggregates("datetime"))
            out = out.unionByName(direct.withColumn("frequency", F.lit(f"{s}m")))
    return out.select("code", "frequency", "datetime", *OHLCV)


def daily_vwap(minute_bars: DataFrame) -> DataFrame:
    """Per code and day: summed volume and turnover, and VWAP (null at zero or null volume)."""
    agg = minute_bars.groupBy("code", F.to_date("datetime").alias("date")).agg(
        F.sum("volume").alias("volume"), F.sum("total_turnover").alias("total_turnover")
    )
    vwap = F.when(F.col("volume") != 0, F.col("total_turnover") / F.col("volume"))
    return agg.withColumn("vwap", vwap)


def attach_vwap(bars: DataFrame, vwap: DataFrame | None = None, keys: list[str] = ("code", "date")) -> DataFrame:
    """Outer-align a VWAP series with bars on ``keys``; where it has no price, turnover / volume."""
    keys = list(keys)
    computed = F.when(F.col("volume") != 0, F.col("total_turnover") / F.col("volume"))
    if vwap is None:
        return bars.withColumn("vwap", computed)
    return bars.drop("vwap").join(vwap.select(*keys, "vwap"), keys, "full_outer").withColumn("vwap", F.coalesce("vwap", computed))


def weekly_bars(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monday-to-Sunday weekly bars labelled with the week's last trading day.

    Weeks without a trading day yield nothing; the label is the calendar's last trading day
    of the week even when the code has no bar that day.
    """
    weeks = trading_days(calendar).groupBy(F.trunc("trade_date", "week").alias("_wk")).agg(F.max("trade_date").alias("_label"))
    agg = daily.groupBy("code", F.trunc("date", "week").alias("_wk")).agg(*ohlcv_aggregates("date"))
    # One row per calendar week: bounded by the span, so broadcasting it is safe.
    out = agg.join(F.broadcast(weeks), "_wk", "inner")
    return out.select("code", F.col("_label").alias("date"), *OHLCV)


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """All rows of every key occurring more than once, with the key's row count.

    Counting is a partial aggregate; the join back compares nulls as values.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias(count_col)).where(F.col(count_col) > 1)
    c = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], count_col)
    cond = None
    for k in keys:
        e = df[k].eqNullSafe(c[f"_k_{k}"])
        cond = e if cond is None else cond & e
    return df.join(c, cond, "inner").drop(*[f"_k_{k}" for k in keys])
