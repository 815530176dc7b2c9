"""Row counts per day of an arriving bar feed, kept in a snapshot table.

Rows of recent days are added to the snapshot batch by batch.  Days further back than the delay are past the watermark:
their late rows are only noted, and :func:`repair_late_days` counts these days again from the source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelops.sources import files, sinks
from panelops.streaming.feeds import BATCH, claim_store, read_stream, run_batches, write_batch

KEYS = ["month", "frequency", "date"]
DELAY_DAYS = 7


def daily_bar_counts(rows: DataFrame) -> DataFrame:
    """Rows per frequency and day, repeats counted, with the month that the snapshot is partitioned by."""
    day = F.to_date("datetime")
    return rows.groupBy(F.trunc(day, "month").alias("month"), "frequency", day.alias("date")).agg(F.count("*").alias("row_count"))


def add_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Add a batch's counts to the stored ones; a row that this batch has already changed stays as it is."""
    old = stored.select(*KEYS, F.col("row_count").alias("_n"), F.col("batch_id").alias("_b"))
    both = fresh.join(old, KEYS, "full_outer")
    again = F.col("_b") >= F.col("batch_id")
    total = F.when(again, F.col("_n")).otherwise(F.coalesce("_n", F.lit(0)) + F.coalesce("row_count", F.lit(0)))
    return both.select(*KEYS, total.alias("row_count"), F.greatest("_b", "batch_id").alias("batch_id"))


def stream_daily_counts(spark: SparkSession, source_dir: str, schema, checkpoint: str, store: str, delay_days: int = DELAY_DAYS) -> StreamingQuery:
    """Merge each batch's counts into ``<store>/snapshot`` and note late days in ``<store>/late``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        claim_store(session, store, checkpoint)
        counts = sinks.stored_copy(daily_bar_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), "batch-counts")
        sinks.finish_upsert(session, f"{store}/snapshot")
        snapshot = sinks.read_parquet_or_none(session, f"{store}/snapshot")
        latest = None if snapshot is None else snapshot.agg(F.max("date")).first()[0]
        late = F.lit(False) if latest is None else F.col("date") < F.date_sub(F.lit(latest), delay_days)
        write_batch(counts.where(late).select("date").distinct(), f"{store}/late", batch_id)
        sinks.upsert_days(f"{store}/snapshot", counts.where(~late), KEYS, "month", add_counts)

    return run_batches(read_stream(spark, source_dir, schema).select("frequency", "datetime"), checkpoint, handle)


def recount_days(store: str, source: DataFrame, days: DataFrame, batch_id: int = -1) -> None:
    """Replace the counts of ``days`` by those of ``source``; days without rows lose theirs."""
    wanted = F.broadcast(days.select("date").distinct())  # one row a day
    counts = daily_bar_counts(source.join(wanted, F.to_date("datetime") == wanted["date"], "left_semi"))
    months = days.select(F.trunc("date", "month").alias("month"), F.lit(None).cast("string").alias("frequency"), "date").distinct()
    fresh = counts.unionByName(months, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("long"))

    def replace(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return stored.join(F.broadcast(fresh.select("date").distinct()), "date", "left_anti").unionByName(fresh.where("row_count > 0"))

    sinks.upsert_days(f"{store}/snapshot", fresh, KEYS, "month", replace)


def repair_late_days(spark: SparkSession, store: str, source: DataFrame) -> None:
    """Count the days with late rows again that were noted since the last repair."""
    done = json.loads(files.read_text(spark, f"{store}/_REPAIRED") or "-1")
    noted = sinks.read_parquet_or_none(spark, f"{store}/late")
    last = None if noted is None else noted.agg(F.max(BATCH)).first()[0]
    if last is not None and last > done:
        recount_days(store, source, noted.where(F.col(BATCH) > done), last)
        files.write_text(spark, f"{store}/_REPAIRED", json.dumps(last))


def read_daily_counts(spark: SparkSession, store: str) -> DataFrame:
    """``frequency, date, row_count`` of the snapshot."""
    return spark.read.parquet(f"{store}/snapshot").select("frequency", "date", "row_count")
