"""Lineage jobs over the job-chain definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.functions import labels
from panelops.functions.runs import duration_seconds
from panelops.operators import cascade, lineage
from panelops.operators.calendar import attach_days, recent_trading_days
from panelops.operators.runs import successful_days
from panelops.session import checkpoint_root, fresh_folder
from panelops.sources import sinks
from panelops.sources.tables import read_table

IMPACT_DAY = "2024-06-28"
STATUS_AS_OF = "2024-06-28"
PLAN_SPAN = ("2024-01-01", "2024-06-28")


def graph_tables(spark: SparkSession, root: str) -> DataFrame:
    """Node and edge counts per pipeline; writes the flattened node and edge tables."""
    pipelines = read_table(spark, root, "dag_defs")
    base = fresh_folder(spark, "graph")
    lineage.node_rows(pipelines).select("pipeline_id", "task_id", "x", "y").write.parquet(f"{base}/nodes")
    lineage.edge_rows(pipelines).select("pipeline_id", "parent", "child").write.parquet(f"{base}/edges")
    return lineage.graph_counts(pipelines)


def graph_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entry tasks of each enabled pipeline."""
    return lineage.graph_entries(read_table(spark, root, "dag_defs"))


def run_pipelines(spark: SparkSession, root: str) -> DataFrame:
    """The pipeline of every run, also of runs started by hand for a task of a single pipeline."""
    return lineage.run_pipelines(read_table(spark, root, "task_runs"), read_table(spark, root, "dag_defs"))


def graph_violations(spark: SparkSession, root: str) -> DataFrame:
    """All structural faults of every pipeline graph."""
    return lineage.graph_violations(read_table(spark, root, "dag_defs"), read_table(spark, root, "task_defs"))


def graph_levels(spark: SparkSession, root: str) -> DataFrame:
    """Longest-path level and in-level position of every pipeline node."""
    nodes, edges = lineage.graph(read_table(spark, root, "dag_defs"))
    return lineage.graph_levels(nodes, edges)


def graph_downstream(spark: SparkSession, root: str, day: str = IMPACT_DAY) -> DataFrame:
    """Tasks a rerun of the day's failed tasks would reach through enabled children."""
    runs = read_table(spark, root, "task_runs")
    seeds = runs.where((F.col("status") == -1) & (F.to_date("start_time") == F.lit(day).cast("date"))).select("task_id")
    _, edges = lineage.graph(read_table(spark, root, "dag_defs"))
    return lineage.graph_downstream(edges, read_table(spark, root, "task_defs"), seeds)


def dag_day_status(spark: SparkSession, root: str, as_of: str = STATUS_AS_OF, n_days: int = 5) -> DataFrame:
    """Per enabled pipeline node and recent trading day: latest successful run, else the
    latest run, else ``missing``."""
    pipelines = read_table(spark, root, "dag_defs").where(F.col("enabled"))
    nodes, _ = lineage.graph(pipelines)
    days = recent_trading_days(read_table(spark, root, "trade_days"), as_of, n_days).select(F.col("trade_date").alias("day"))
    bounds = days.agg(F.min("day").alias("a"), F.max("day").alias("z")).first()
    runs = read_table(spark, root, "task_runs")
    # Coarse range filter on the raw column reaches the scan; the exact day match follows.
    runs = runs.where((F.col("start_time") >= F.lit(bounds["a"]).cast("timestamp_ntz")) & (F.col("start_time") < F.date_add(F.lit(bounds["z"]), 1).cast("timestamp_ntz")))
    runs = runs.withColumn("day", F.to_date("start_time")).join(F.broadcast(days), "day", "left_semi")
    pick = F.max(F.struct((F.col("status") == 1).alias("ok"), "start_time", "exec_id", "status", "end_time"))
    best = runs.groupBy("task_id", "day").agg(pick.alias("_b"))
    grid = attach_days(nodes, days, "day")
    j = grid.join(best, ["task_id", "day"], "left")
    return j.select(
        "pipeline_id",
        "task_id",
        "day",
        F.col("_b.exec_id").alias("exec_id"),
        F.coalesce(labels.run_status_label(F.col("_b.status")), F.lit("missing")).alias("status"),
        F.col("_b.start_time").alias("start_time"),
        F.col("_b.end_time").alias("end_time"),
        duration_seconds(F.col("_b.start_time"), F.col("_b.end_time")).alias("duration_s"),
    )


def _days(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    return read_table(spark, root, "trade_days").where(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(F.col("trade_date").alias("day")).distinct()


def backfill_plan(spark: SparkSession, root: str, start: str = PLAN_SPAN[0], end: str = PLAN_SPAN[1]) -> DataFrame:
    """Per enabled pipeline and trading day: tasks without a successful run and all that depends on them."""
    nodes, edges = lineage.graph(read_table(spark, root, "dag_defs").where("enabled"))
    done = successful_days(read_table(spark, root, "task_runs"))
    return lineage.backfill_plan(nodes, edges, read_table(spark, root, "task_defs"), _days(spark, root, start, end), done)


def stale_downstream_outputs(spark: SparkSession, root: str, start: str = PLAN_SPAN[0], end: str = PLAN_SPAN[1]) -> DataFrame:
    """Per enabled pipeline and trading day: results older than those they were computed from."""
    nodes, edges = lineage.graph(read_table(spark, root, "dag_defs").where("enabled"))
    for side in ("parent", "child"):
        edges = edges.join(nodes.withColumnRenamed("task_id", side), ["pipeline_id", side], "left_semi")
    return lineage.stale_outputs(edges, _days(spark, root, start, end), successful_days(read_table(spark, root, "task_runs")))


def pipeline_readiness(spark: SparkSession, root: str, start: str = PLAN_SPAN[0], end: str = PLAN_SPAN[1]) -> DataFrame:
    """Per enabled pipeline and trading day: tasks done, when the last was, and which."""
    finished = successful_days(read_table(spark, root, "task_runs").where("end_time is not null"))
    pipelines = read_table(spark, root, "dag_defs").where("enabled")
    return lineage.pipeline_readiness(pipelines, read_table(spark, root, "task_defs"), _days(spark, root, start, end), finished)


def delete_cascade(spark: SparkSession, root: str, mode: str = cascade.CASCADE) -> DataFrame:
    """Delete disabled tasks with their runs and every pipeline edge touching them.

    The three tables are written to a versioned store without the removed rows and published
    together in one switch; returns the list of removed rows."""
    tasks = read_table(spark, root, "task_defs")
    runs = read_table(spark, root, "task_runs")
    pipelines = read_table(spark, root, "dag_defs")
    doomed = tasks.where(~F.col("enabled")).select("task_id")
    checkpoint_root(spark)
    removed = cascade.cascade_plan(tasks, runs, pipelines, doomed, mode).checkpoint(eager=True)  # read by each table's rewrite
    sinks.publish_together(cascade.apply_cascade(tasks, runs, pipelines, removed), fresh_folder(spark, "control_tables"))
    return removed
