"""Run-history, node and log jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelops.functions import dates
from panelops.functions.runs import json_string_field
from panelops.operators import calendar as cal
from panelops.operators import health, logs
from panelops.operators import runs as ro
from panelops.plans.health import table_health
from panelops.session import fresh_folder
from panelops.sources.tables import read_table

AS_OF = "2024-06-30 23:00:00"
COVERAGE_AS_OF = "2024-06-28"
SPAN = ("2024-01-01", "2024-06-30")


def _t(spark, root, name):
    return read_table(spark, root, name)


def run_covered_days(spark: SparkSession, root: str) -> DataFrame:
    """Data days each run covers, from its JSON parameters or else its start day."""
    return ro.run_covered_days(_t(spark, root, "task_runs"))


def task_day_coverage(spark: SparkSession, root: str, as_of: str = COVERAGE_AS_OF, n_days: int = 30) -> DataFrame:
    """Task-by-day coverage grid over the last ``n_days`` trading days."""
    days = cal.recent_trading_days(_t(spark, root, "trade_days"), as_of, n_days).select("trade_date")
    return ro.task_day_coverage(_t(spark, root, "task_runs"), _t(spark, root, "task_defs"), days)


def zero_day_task_status(spark: SparkSession, root: str) -> DataFrame:
    """For expected days a monitored table came up empty, the related tasks' coverage."""
    matrix = table_health(spark, root).where(F.col("expected") & (F.col("raw_status") == "zero"))
    monitors = _t(spark, root, "monitors").select("monitor_id", F.explode(F.array_distinct("related_task_ids")).alias("task_id"))
    cells = matrix.select("monitor_id", F.col("date").alias("day")).join(monitors, "monitor_id")
    cov = ro.coverage_status(_t(spark, root, "task_runs"), cells)
    return cells.join(cov, ["task_id", "day"], "left").select(
        "monitor_id", F.col("day").alias("date"), "task_id", F.coalesce("status", F.lit("not_downloaded")).alias("status")
    )


def run_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily run KPIs by start day."""
    return ro.run_kpis(_t(spark, root, "task_runs"))


def run_trend(spark: SparkSession, root: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Runs started and succeeded per calendar day of the span, zero-filled."""
    return ro.run_trend(_t(spark, root, "task_runs"), cal.day_spine(start, end, "day"))


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per task, run counts by status bucket."""
    return ro.status_counts(_t(spark, root, "task_runs"), _t(spark, root, "task_defs"))


def recent_errors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest failed or timed-out runs."""
    return ro.recent_errors(_t(spark, root, "task_runs"), _t(spark, root, "task_defs"), k)


def search_runs(spark: SparkSession, root: str, keyword: str = "BAR_1D", status: str = "failed", start: str = "2024-03-01", end: str = "2024-03-31") -> DataFrame:
    """Run search by keyword, status word and inclusive day range."""
    return ro.search_runs(_t(spark, root, "task_runs"), _t(spark, root, "task_defs"), keyword=keyword, status=status, start=start, end=end)


def run_history_page(spark: SparkSession, root: str, page_no: int = 3, size: int = 50) -> DataFrame:
    """One page of run history, newest first."""
    runs = _t(spark, root, "task_runs").select("exec_id", "start_time")
    order = [F.col("start_time").desc_nulls_last(), F.col("exec_id").desc()]
    return ro.page(runs, order, page_no, size).select("position", "exec_id", "total")


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per run, duration in seconds and as compact text."""
    return ro.run_durations(_t(spark, root, "task_runs"))


def task_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per task: latest run status, parents and trigger type."""
    return ro.task_overview(_t(spark, root, "task_defs"), _t(spark, root, "task_runs"), _t(spark, root, "dag_defs"))


def node_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Worker status per node at ``as_of``."""
    return ro.node_status(_t(spark, root, "agent_messages"), _t(spark, root, "task_defs"), _t(spark, root, "task_runs"), as_of)


def fleet_health(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Task-target nodes by status and OS family."""
    status = node_status(spark, root, as_of)
    return ro.fleet_health(status, _t(spark, root, "task_defs"))


def find_stale_runs(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Audit of running jobs past their timeout or on a silent node."""
    return ro.find_stale_runs(_t(spark, root, "task_runs"), _t(spark, root, "task_defs"), _t(spark, root, "agent_messages"), as_of)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to tasks or nodes that do not exist."""
    return ro.find_orphans(
        _t(spark, root, "task_runs"), _t(spark, root, "task_defs"), _t(spark, root, "monitors"), _t(spark, root, "dag_defs"), _t(spark, root, "agent_messages")
    )


def upsert_node_registry(spark: SparkSession, root: str) -> DataFrame:
    """Node registry holding each node's latest reported heartbeat state."""
    return ro.upsert_node_registry(_t(spark, root, "agent_messages"))


def assemble_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per run, ordered stdout and stderr with run and task metadata."""
    return logs.assemble_logs(_t(spark, root, "agent_messages"), _t(spark, root, "task_runs"), _t(spark, root, "task_defs"))


def log_files(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its log as one text to be saved or sent on."""
    return logs.log_files(_t(spark, root, "agent_messages"), _t(spark, root, "task_runs"), _t(spark, root, "task_defs"))


def search_log_text(spark: SparkSession, root: str, keyword: str = "TRACEBACK") -> DataFrame:
    """Runs whose ids, task name or log text contain ``keyword``."""
    return logs.search_log_text(_t(spark, root, "agent_messages"), _t(spark, root, "task_runs"), _t(spark, root, "task_defs"), keyword)


def search_log_records(spark: SparkSession, root: str, **filters: str) -> DataFrame:
    """Failed runs of the last two days with errors in their logs; other filters may be given instead."""
    wanted = {"keyword": "LINE 1", "task": "o", "node": "node-", "level": "ERROR", "status": "failed", "start": "2024-06-29", "end": "2024-06-30"}
    return logs.search_log_records(_t(spark, root, "agent_messages"), _t(spark, root, "task_runs"), _t(spark, root, "task_defs"), **(filters or wanted))


def normalize_date_text(spark: SparkSession, root: str) -> DataFrame:
    """Date text of run parameters in ISO, compact, dotted and month-day forms with weekday."""
    runs = _t(spark, root, "task_runs")
    keys = ["trade_date", "start_date", "end_date"]
    vals = runs.select(
        "exec_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("key"), json_string_field(F.col("params"), k).alias("raw")) for k in keys])).alias("kv"),
    ).select("exec_id", "kv.key", "kv.raw").where(F.col("raw").isNotNull())
    d = dates.parse_date_text(F.col("raw"))
    forms = dates.date_forms(F.col("_d"))
    return vals.withColumn("_d", d).select("exec_id", "key", "raw", *[forms[k].alias(k) for k in ("iso", "compact", "dotted", "mmdd", "weekday")])


def normalize_agent_times(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeat epoch seconds as UTC+8 wall-clock timestamps and ISO text."""
    hb = ro.heartbeats(_t(spark, root, "agent_messages"))
    ts = dates.epoch_seconds_to_wall_clock(F.col("epoch"))
    return hb.select("msg_id", ts.alias("heartbeat_at")).withColumn("iso", dates.iso_seconds(F.col("heartbeat_at")))


def expand_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """The trading days that each run's date range asks it to load.

    Runs whose range starts after its end are reported in a table of the job's own folder.
    """
    bounds = [dates.parse_date_text(json_string_field(F.col("params"), k)).alias(name) for k, name in (("start_date", "start"), ("end_date", "end"))]
    ranges = _t(spark, root, "task_runs").select("exec_id", *bounds).where("start is not null and end is not null")
    ranges.where("start > end").write.parquet(fresh_folder(spark, "reversed-ranges"))
    return cal.expand_trading_days(ranges, _t(spark, root, "trade_days"), "exec_id")
