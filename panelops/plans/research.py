"""Research inputs: price series with VWAP, price factors and a point-in-time panel.

Nothing dated after a row's own day ever changes that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.operators import bars, factors, gaps, members
from panelops.operators.calendar import filter_trading_days
from panelops.plans.bars import clean_daily, clean_minutes
from panelops.plans.feeds import PANEL_METRICS
from panelops.plans.members import index_members
from panelops.sources.tables import read_table

PRICED_KINDS = ["CS", "ETF"]


def attach_vwap_series(spark: SparkSession, root: str) -> DataFrame:
    """Stock and ETF bars aligned with the vendor's VWAP series, computed where the series has no price."""
    columns = ["code", "frequency", "datetime", *[c for c in bars.MINUTE_VALUES if c != "vwap"]]
    daily = clean_daily(spark, root).withColumn("frequency", F.lit("1d")).withColumn("datetime", F.col("date").cast("timestamp_ntz"))
    minutes = clean_minutes(spark, root).withColumn("frequency", F.lit("1m"))
    known = daily.where(F.col("kind").isin(PRICED_KINDS)).select(*columns).unionByName(minutes.where(F.col("kind").isin(PRICED_KINDS)).select(*columns))
    feed = read_table(spark, root, "vwap_feed").withColumn("date", F.to_date("datetime"))
    listed = bars.restrict_to_universe(filter_trading_days(feed, read_table(spark, root, "trade_days"), "date"), read_table(spark, root, "code_map"), PRICED_KINDS)
    series = bars.keep_last(listed, ["order_book_id", "frequency", "datetime"], ["seq"], ["code", "vwap"])
    priced = series.where(F.col("vwap").isNotNull() & ~F.isnan("vwap"))
    return bars.attach_vwap(known, priced, ["code", "frequency", "datetime"]).select(*columns, "vwap")


def daily_price_factors(spark: SparkSession, root: str) -> DataFrame:
    """Overnight momentum and price-volume correlation of every stock and day with a bar."""
    return factors.price_factors(clean_daily(spark, root).where("kind = 'CS'"))


def point_in_time_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per stock and trading day: bar, suspension, special-treatment flag and the statement values known by then."""
    keys = ["date", "order_book_id"]
    listed = bars.daily_code_map(read_table(spark, root, "code_map").where("kind = 'CS'")).drop("kind")
    listed = filter_trading_days(listed, read_table(spark, root, "trade_days"), "date")
    traded = clean_daily(spark, root).select("code", "date", "close", "volume", F.lit(True).alias("_traded"))

    sectors = read_table(spark, root, "member_feed").where("set_kind = 'sector'").select("date", "wind_code").distinct()
    names = members.normalize_codes(sectors, "wind_code").select("wind_code", "order_book_id")
    flagged = sectors.join(names, "wind_code").where("order_book_id is not null").select(*keys).distinct().withColumn("_flagged", F.lit(True))

    panel = factors.latest_known(listed, read_table(spark, root, "panel_feed"), "order_book_id", "date", ["total_equity", "net_profit_parent"])
    return panel.join(traded, ["code", "date"], "left").join(flagged, keys, "left").select(
        *keys,
        "code",
        "close",
        "volume",
        F.col("_traded").isNull().alias("suspended"),
        F.col("_flagged").isNotNull().alias("special_treatment"),
        "total_equity",
        "net_profit_parent",
    )


# Datasets that the vendor owes per trading day, by kind of instrument.
OWED = {"bars": ["CS", "ETF", "INDX"], "vwap": PRICED_KINDS, "statements": ["CS"]}


def vendor_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges without bars, average prices or statements of a listed instrument."""
    daily = F.col("frequency") == "1d"
    delivered = gaps.delivered_days(read_table(spark, root, "bar_feed").where(daily), "bars", "datetime", bars.DAILY_VALUES)
    delivered = delivered.unionByName(gaps.delivered_days(read_table(spark, root, "vwap_feed").where(daily), "vwap", "datetime", ["vwap"]))
    delivered = delivered.unionByName(gaps.delivered_days(read_table(spark, root, "panel_feed"), "statements", "date", PANEL_METRICS))
    owed = F.array_compact(F.array(*[F.when(F.col("kind").isin(kinds), name) for name, kinds in OWED.items()]))
    due = read_table(spark, root, "code_map").select(F.explode(owed).alias("dataset"), "order_book_id", "date")
    return gaps.data_gaps(due, delivered, read_table(spark, root, "trade_days"))


def factor_rank_ic(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of each daily price factor with the return of the next five trading days."""
    returns = factors.forward_returns(clean_daily(spark, root), read_table(spark, root, "trade_days"))
    return factors.rank_correlations(daily_price_factors(spark, root), ["overnight_mom20", "corr_price_volume_prior10"], returns)


def index_member_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily return of each index from its weighted constituents, and how much of it had a price."""
    return factors.weighted_returns(index_members(spark, root), clean_daily(spark, root))
