"""Node liveness from a stream of heartbeats: online intervals, closed as event time passes, and outages.

The store of a stream holds

* ``beats``: the heartbeats, appended by day;
* ``segments``: online stretches per node and day, computed again for the days that a batch touches;
* ``closed``: every interval once its end has passed, and a correction when late heartbeats change it.

A node is worked on day by day, so one that sends a large share of all heartbeats is spread over as many
tasks as it has days.  Only segments, a few a day and node, are joined across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from panelops.operators.runs import heartbeats
from panelops.sources import sinks
from panelops.streaming.feeds import BATCH, DAY, append_batch, claim_store, keep_first, read_stream, run_batches, write_batch

TTL = "INTERVAL 90 SECONDS"  # how long a heartbeat keeps its node online
INTERVAL_COLUMNS = ["node_id", "start", "end", "n_heartbeats", "cpu_load", "mem_usage"]


def heartbeat_events(messages: DataFrame) -> DataFrame:
    """``node_id, sent_at, msg_id, cpu_load, mem_usage`` of the heartbeats of a message feed, or of a feed that holds nothing else."""
    if "kind" in messages.columns:
        return heartbeats(messages).select("node_id", "sent_at", "msg_id", "cpu_load", "mem_usage")
    return messages.select("node_id", "sent_at", F.col("beat_id").alias("msg_id"), "cpu_load", "mem_usage")


def day_segments(events: DataFrame) -> DataFrame:
    """Online stretches ``node_id, _day, start, last, n, load`` within each day; copies of a heartbeat count once."""
    beats = keep_first(events.select("node_id", "sent_at", "msg_id", "cpu_load", "mem_usage"), ["node_id", "sent_at"], ["msg_id"])
    session = F.session_window(F.col("sent_at").cast("timestamp"), "90 seconds")
    found = beats.groupBy("node_id", F.to_date("sent_at").alias(DAY), session.alias("_s")).agg(
        F.min("sent_at").alias("start"), F.max("sent_at").alias("last"), F.count("*").alias("n"), F.max_by(F.struct("cpu_load", "mem_usage"), "sent_at").alias("load")
    )
    return found.drop("_s")


def joined_intervals(segments: DataFrame) -> DataFrame:
    """Intervals of each node: segments with at most 90 seconds between them, across midnight, belong together."""
    by_start = Window.partitionBy("node_id").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("last").over(by_start) + F.expr(TTL), F.lit(True))
    numbered = segments.withColumn("_new", apart.cast("int")).withColumn("_i", F.sum("_new").over(by_start))
    whole = numbered.groupBy("node_id", "_i").agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n_heartbeats"), F.max_by("load", "last").alias("load"))
    return whole.select("node_id", "start", (F.col("last") + F.expr(TTL)).alias("end"), "n_heartbeats", "load.cpu_load", "load.mem_usage")


def interval_outages(intervals: DataFrame) -> DataFrame:
    """``node_id, offline_from, back_at, offline_s`` between the intervals of each node.

    A node silent for more than 90 seconds before the latest heartbeat of all has an outage without end.
    """
    latest = intervals.agg(F.max(F.col("end") - F.expr(TTL)).alias("latest"))
    following = F.lead("start").over(Window.partitionBy("node_id").orderBy("start"))
    gaps = intervals.select("node_id", F.col("end").alias("offline_from"), following.alias("back_at"))
    gaps = gaps.join(F.broadcast(latest), F.col("offline_from") < F.coalesce("back_at", "latest"))  # one row
    seconds = (F.unix_micros(F.col("back_at").cast("timestamp")) - F.unix_micros(F.col("offline_from").cast("timestamp"))) / 1e6
    return gaps.select("node_id", "offline_from", "back_at", seconds.alias("offline_s"))


def closed_intervals(spark: SparkSession, store: str, before_batch: int | None = None) -> DataFrame | None:
    """Intervals reported as closed, as last corrected; None if there are none yet."""
    log = sinks.read_parquet_or_none(spark, f"{store}/closed")
    if log is None:
        return None
    if before_batch is not None:
        log = log.where(F.col(BATCH) < before_batch)
    latest = log.groupBy("node_id", "start").agg(F.max_by(F.struct("change", *INTERVAL_COLUMNS[2:]), BATCH).alias("_l"))
    return latest.select("node_id", "start", "_l.*").where("change != 'removed'").select(*INTERVAL_COLUMNS)


def changed_intervals(now: DataFrame, reported: DataFrame | None) -> DataFrame:
    """What to report: ``closed`` for a new interval, ``corrected`` for another content, ``removed`` for one that late heartbeats joined to another."""
    if reported is None:
        return now.select(F.lit("closed").alias("change"), *INTERVAL_COLUMNS)
    rest = INTERVAL_COLUMNS[2:]
    old = reported.select("node_id", "start", F.struct(*rest).alias("_old"))
    both = now.select("node_id", "start", F.struct(*rest).alias("_now")).join(old, ["node_id", "start"], "full_outer")
    change = F.when(F.col("_old").isNull(), "closed").when(F.col("_now").isNull(), "removed").otherwise("corrected")
    return both.where(~F.col("_now").eqNullSafe(F.col("_old"))).select(change.alias("change"), "node_id", "start", F.coalesce("_now", "_old").alias("_r")).select("change", "node_id", "start", "_r.*")


def stream_heartbeats(spark: SparkSession, source_dir: str, schema, checkpoint: str, store: str) -> StreamingQuery:
    """Keep intervals and their closing reports current as heartbeats stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        claim_store(session, store, checkpoint)
        events = heartbeat_events(batch).withColumn(DAY, F.to_date("sent_at"))
        days = [F.lit(r[0]) for r in events.select(DAY).distinct().collect()]  # days of one batch
        if not days:
            return
        append_batch(events.drop(DAY), f"{store}/beats", F.col("sent_at"))
        touched = session.read.parquet(f"{store}/beats").where(F.col(DAY).isin(days))
        sinks.replace_partitions(day_segments(touched), f"{store}/segments", DAY)
        intervals = joined_intervals(session.read.parquet(f"{store}/segments"))
        clock = session.read.parquet(f"{store}/segments").agg(F.max("last")).first()[0]
        ended = intervals.where(F.col("end") < F.lit(clock).cast("timestamp_ntz"))
        write_batch(changed_intervals(ended, closed_intervals(session, store, batch_id)), f"{store}/closed", batch_id)

    return run_batches(read_stream(spark, source_dir, schema), checkpoint, handle)


def read_node_liveness(spark: SparkSession, store: str) -> DataFrame:
    """All intervals: those reported as closed, and those still open at the latest heartbeat."""
    segments = spark.read.parquet(f"{store}/segments")
    clock = segments.agg(F.max("last").alias("_clock"))
    still_open = joined_intervals(segments).join(F.broadcast(clock), F.col("end") >= F.col("_clock")).select(*INTERVAL_COLUMNS)
    closed = closed_intervals(spark, store)
    return still_open if closed is None else closed.unionByName(still_open)


def read_node_outages(spark: SparkSession, store: str) -> DataFrame:
    """Outages as known from all heartbeats so far."""
    return interval_outages(joined_intervals(spark.read.parquet(f"{store}/segments")))
