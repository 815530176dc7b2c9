"""Price factors and as-of values, in windows over one instrument's own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from panelops.operators.calendar import trading_days

MOMENTUM_ROWS = 20
CORRELATION_ROWS = 10


def correlation(x: str, y: str, window: WindowSpec | None = None) -> Column:
    """Pearson correlation of two columns without nulls; null where one of them does not vary.

    ``corr`` divides by zero there, also inside a ``when`` that leaves such rows out.
    """
    parts = [F.covar_pop(x, y), F.stddev_pop(x), F.stddev_pop(y)]
    both, one, other = parts if window is None else [p.over(window) for p in parts]
    return F.try_divide(both, one * other)


def price_factors(daily: DataFrame) -> DataFrame:
    """``code, date, overnight_mom20, corr_price_volume_prior10`` per daily bar.

    Windows count a code's rows, not calendar days.  Momentum is the product of ``open / prev_close``
    over the last 20 rows, less 1; the correlation of close and volume takes the 10 rows before this
    one.  Both are null where a window is short or holds a missing or unusable value, and the
    correlation also where closes or volumes do not vary.
    """
    history = Window.partitionBy("code").orderBy("date")
    last = history.rowsBetween(1 - MOMENTUM_ROWS, 0)
    prior = history.rowsBetween(-CORRELATION_ROWS, -1)
    step = F.when((F.col("open") > 0) & (F.col("prev_close") > 0), F.col("open") / F.col("prev_close"))
    rows = daily.select("code", "date", "close", "volume", step.alias("_step"))

    def varies(c: str):
        return (F.count(c).over(prior) == CORRELATION_ROWS) & (F.min(c).over(prior) < F.max(c).over(prior))

    return rows.select(
        "code",
        "date",
        F.when(F.count("_step").over(last) == MOMENTUM_ROWS, F.product("_step").over(last) - 1).alias("overnight_mom20"),
        F.when(varies("close") & varies("volume"), correlation("close", "volume", prior)).alias("corr_price_volume_prior10"),
    )


def latest_known(rows: DataFrame, facts: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """``rows`` with the latest value of each column of ``facts`` dated on or before the row's day.

    Null and NaN are no values; each column looks back on its own.  Of several values on one day the
    greatest counts.  ``rows`` has one row per key and day.
    """
    best = facts.groupBy(key, day).agg(*[F.max(F.when(~F.isnan(v), F.col(v))).alias(v) for v in values])
    history = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    both = rows.withColumn("_asked", F.lit(True)).join(best, [key, day], "full_outer")
    known = both.select("_asked", *rows.columns, *[F.last(v, ignorenulls=True).over(history).alias(v) for v in values])
    return known.where("_asked").drop("_asked")


FORWARD_DAYS = 5
RANKED_DECIMALS = 8  # values that differ by less are ties


def forward_returns(closes: DataFrame, calendar: DataFrame, days: int = FORWARD_DAYS) -> DataFrame:
    """``code, date, forward_return``: the close ``days`` trading days later against the day's own, less 1."""
    later = trading_days(calendar).select(F.col("trade_date").alias("date"), F.lead("trade_date", days).over(Window.orderBy("trade_date")).alias("_later"))
    priced = closes.where("close > 0 and not isnan(close)").select("code", "date", "close")
    ahead = priced.select("code", F.col("date").alias("_later"), F.col("close").alias("_next"))
    both = priced.join(F.broadcast(later), "date").join(ahead, ["code", "_later"])  # one row a trading day
    return both.select("code", "date", (F.col("_next") / F.col("close") - 1).alias("forward_return"))


def rank_correlations(factors: DataFrame, names: list[str], returns: DataFrame) -> DataFrame:
    """``date, factor, pairs, rank_ic``: Spearman correlation across codes of each factor and the return that follows.

    Equal values share their mean rank.  The correlation is null with fewer than two pairs or where one side does not vary.
    A day's codes are ranked together, some thousands of rows.
    """
    long = factors.join(returns, ["code", "date"], "left").select("date", "forward_return", F.inline(F.array(*[F.struct(F.lit(n).alias("factor"), F.col(n).alias("value")) for n in names])))
    x, y = (F.round(F.col(c), RANKED_DECIMALS) + F.lit(0.0) for c in ("value", "forward_return"))
    rows = long.select("date", "factor", F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y"))).alias("p"))
    pairs = rows.where("p is not null").select("date", "factor", "p.x", "p.y")
    for c in ("x", "y"):
        below = F.rank().over(Window.partitionBy("date", "factor").orderBy(c))
        pairs = pairs.withColumn(f"rank_{c}", below + (F.count("*").over(Window.partitionBy("date", "factor", c)) - 1) / 2)
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = pairs.groupBy("date", "factor").agg(F.count("*").alias("pairs"), F.when(varies, F.round(correlation("rank_x", "rank_y"), 6)).alias("rank_ic"))
    days = long.select("date", "factor").distinct()
    return days.join(found, ["date", "factor"], "left").select("date", "factor", F.coalesce("pairs", F.lit(0)).alias("pairs"), "rank_ic")


def weighted_returns(members: DataFrame, daily: DataFrame) -> DataFrame:
    """``code, date, members, priced, priced_weight, weighted_return`` per index and day.

    Members without a price or weight are left out of the return, not counted as unchanged.
    """
    usable = (F.col("close") > 0) & (F.col("prev_close") > 0) & ~F.isnan("close") & ~F.isnan("prev_close")
    moves = daily.where(usable).select("date", F.col("code").alias("stock_code"), (F.col("close") / F.col("prev_close") - 1).alias("_r"))
    rows = members.join(moves, ["date", "stock_code"], "left").withColumn("_w", F.when(F.col("_r").isNotNull() & ~F.isnan("weight"), F.col("weight")))
    total = F.coalesce(F.sum("_w"), F.lit(0.0))
    found = rows.groupBy("code", "date").agg(F.count("*").alias("members"), F.count("_w").alias("priced"), total.alias("priced_weight"), F.sum(F.col("_w") * F.col("_r")).alias("_s"))
    return found.select("code", "date", "members", "priced", "priced_weight", F.when(F.col("priced_weight") != 0, F.col("_s") / F.col("priced_weight")).alias("weighted_return"))
