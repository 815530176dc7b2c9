"""Missing deliveries: stretches of trading days for which a listed instrument has no data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.operators.calendar import trading_days


def delivered_days(rows: DataFrame, dataset: str, day: str, values: list[str]) -> DataFrame:
    """``dataset, order_book_id, date, filled``: the days that came, and whether with any value that is neither null nor NaN."""
    usable = [F.col(v).isNotNull() & ~F.isnan(v) for v in values]
    any_value = F.exists(F.array(*usable), lambda x: x)
    return rows.groupBy(F.lit(dataset).alias("dataset"), "order_book_id", F.to_date(day).alias("date")).agg(F.bool_or(any_value).alias("filled"))


def data_gaps(due: DataFrame, delivered: DataFrame, calendar: DataFrame) -> DataFrame:
    """``dataset, order_book_id, start_date, end_date, days, empty_days`` per unbroken run of missing trading days.

    ``due`` has a row per dataset, instrument and day on which data must come.  A trading day that was delivered or not due
    ends a run.  ``empty_days`` are those for which rows came without any value.
    """
    keys = ["dataset", "order_book_id"]
    days = trading_days(calendar).select(F.col("trade_date").alias("date"), F.row_number().over(Window.orderBy("trade_date")).alias("_k"))
    # One row a trading day, about 250 a year.
    expected = due.distinct().join(F.broadcast(days), "date").join(delivered, [*keys, "date"], "left")
    missing = expected.where(~F.coalesce("filled", F.lit(False)))
    # Numbers of consecutive trading days less their rank are equal.
    run = F.col("_k") - F.row_number().over(Window.partitionBy(*keys).orderBy("_k"))
    spans = missing.withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"), F.count("filled").alias("empty_days")
    )
    return spans.drop("_run")
