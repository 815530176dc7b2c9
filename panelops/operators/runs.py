"""Run-history analytics: coverage, KPIs, searches, node status and audits.

``task_runs`` is the largest control table and one task may hold a large share of it (a
probe that runs every few minutes).  Latest-run lookups are therefore written as
``max(struct(order..., payload...))`` aggregates, which combine map-side before the shuffle,
instead of ranking windows that would put a whole task's history into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.functions import labels
from panelops.functions import runs as rf
from panelops.functions.dates import epoch_seconds_to_wall_clock, whole_seconds_between
from panelops.operators.calendar import attach_days

HEARTBEAT_TTL_SECONDS = 90
DEFAULT_TIMEOUT_SECONDS = 3600
PAGE_SIZE_LIMITS = (1, 500)

HEARTBEAT_SCHEMA = (
    "node_id string, ip string, os_type string, version string, last_heartbeat double, "
    "tags array<string>, cpu_load double, mem_usage double"
)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def task_names(tasks: DataFrame) -> DataFrame:
    return tasks.select("task_id", F.col("name").alias("_task_name"))


def with_task_name(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add ``task_name``: the task's name, else its id.  ``task_defs`` has one row per task."""
    return runs.join(task_names(tasks), "task_id", "left").withColumn(
        "task_name", F.coalesce(F.col("_task_name"), F.col("task_id"))
    ).drop("_task_name")


def run_covered_days(runs: DataFrame) -> DataFrame:
    """``(exec_id, day)`` for every data day each run covers (one row per run and day)."""
    return runs.select("exec_id", F.explode(F.array_distinct(rf.covered_days(F.col("params"), F.col("start_time")))).alias("day"))


def _covered(runs: DataFrame) -> DataFrame:
    return runs.select(
        "exec_id",
        "task_id",
        "status",
        F.coalesce("end_time", "start_time").alias("_t"),
        F.explode(F.array_distinct(rf.covered_days(F.col("params"), F.col("start_time")))).alias("day"),
    )


def successful_days(runs: DataFrame) -> DataFrame:
    """``task_id, day, exec_id, start_time, end_time`` for every day that a successful run covers."""
    days = F.explode(F.array_distinct(rf.covered_days(F.col("params"), F.col("start_time")))).alias("day")
    return runs.where("status = 1").select("task_id", "pipeline_id", days, "exec_id", "start_time", "end_time")


def coverage_status(runs: DataFrame, cells: DataFrame | None = None, days: DataFrame | None = None) -> DataFrame:
    """Per ``(task_id, day)`` covered by some run: status, latest and latest successful run.

    ``status`` is ``success`` if a covering run succeeded, else the label of the latest
    covering run by ``coalesce(end_time, start_time)`` (ties: greater ``exec_id``).
    ``cells`` (``task_id, day``) or a short list of ``days`` restricts the work before it is grouped.
    """
    cov = _covered(runs)
    if days is not None:
        cov = cov.join(F.broadcast(days), "day", "left_semi")
    if cells is not None:
        cov = cov.join(cells.select("task_id", "day").distinct(), ["task_id", "day"], "left_semi")
    latest = F.max(F.struct(F.col("_t"), F.col("exec_id"), F.col("status")))
    latest_ok = F.max(F.when(F.col("status") == 1, F.struct(F.col("_t"), F.col("exec_id"))))
    agg = cov.groupBy("task_id", "day").agg(latest.alias("_l"), latest_ok.alias("_ok"))
    return agg.select(
        "task_id",
        "day",
        F.when(F.col("_ok").isNotNull(), F.lit("success")).otherwise(labels.run_status_label(F.col("_l.status"))).alias("status"),
        F.col("_l.exec_id").alias("latest_exec_id"),
        F.col("_ok.exec_id").alias("latest_success_exec_id"),
    )


def task_day_coverage(runs: DataFrame, tasks: DataFrame, days: DataFrame) -> DataFrame:
    """Task-by-day grid: coverage status, or ``not_downloaded`` when no run covers the day."""
    d = F.broadcast(days.select(F.col(days.columns[0]).alias("day")))  # a short list of days
    grid = attach_days(tasks.select("task_id").distinct(), d, "day")
    cov = coverage_status(runs.join(tasks.select("task_id"), "task_id", "left_semi"), days=d)
    return grid.join(cov, ["task_id", "day"], "left").select(
        "task_id",
        "day",
        F.coalesce("status", F.lit("not_downloaded")).alias("status"),
        "latest_exec_id",
        "latest_success_exec_id",
    )


def run_durations(runs: DataFrame) -> DataFrame:
    secs = rf.duration_seconds(F.col("start_time"), F.col("end_time"))
    return runs.select("exec_id", secs.alias("seconds"), rf.duration_text(secs).alias("text"))


def run_kpis(runs: DataFrame) -> DataFrame:
    """Per start day: total, running, succeeded, truncated success percent and mean duration."""
    secs = rf.duration_seconds(F.col("start_time"), F.col("end_time"))
    finished = F.col("status").isin(1, -1, -2) & secs.isNotNull()
    agg = runs.where(F.col("start_time").isNotNull()).groupBy(F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == 0).alias("running"),
        F.count_if(F.col("status") == 1).alias("succeeded"),
        F.sum(F.when(finished, secs)).alias("_dur_sum"),
        F.count_if(finished).alias("_dur_n"),
    )
    return agg.select(
        "day",
        "total",
        "running",
        "succeeded",
        F.floor(F.col("succeeded") * 100 / F.col("total")).cast("int").alias("success_rate"),
        F.when(F.col("_dur_n") > 0, F.floor(F.col("_dur_sum") / F.col("_dur_n"))).cast("bigint").alias("avg_duration_s"),
    )


def run_trend(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Runs started and succeeded per day of ``days``, zero-filled."""
    agg = runs.where(F.col("start_time").isNotNull()).groupBy(F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("total"), F.count_if(F.col("status") == 1).alias("succeeded")
    )
    spine = days.select(F.col(days.columns[0]).alias("day"))
    return spine.join(agg, "day", "left").select(
        "day", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("succeeded", F.lit(0)).alias("succeeded")
    )


def status_counts(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task of ``task_defs`` or ``task_runs``: counts by status bucket, zeros kept."""
    agg = runs.groupBy("task_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == 1).alias("success"),
        F.count_if(F.col("status") == 0).alias("running"),
        F.count_if(F.col("status") == 2).alias("waiting"),
        F.count_if(F.col("status").isin(-1, -2)).alias("errors"),
    )
    ids = tasks.select("task_id").unionByName(agg.select("task_id")).distinct()
    cols = ["total", "success", "running", "waiting", "errors"]
    return ids.join(agg, "task_id", "left").select("task_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def recent_errors(runs: DataFrame, tasks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest failed or timed-out runs by start time (ties: greater ``exec_id``)."""
    order = [F.col("start_time").desc(), F.col("exec_id").desc()]
    top = runs.where(F.col("status").isin(-1, -2) & F.col("start_time").isNotNull()).orderBy(*order).limit(k)
    top = with_task_name(top, tasks)
    # The window runs over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "exec_id", "task_id", "task_name", "status", "start_time", "end_time")


STATUS_WORDS = {"success": [1], "running": [0], "waiting": [2], "failed": [-1], "timeout": [-2]}


def search_runs(runs: DataFrame, tasks: DataFrame, keyword: str | None = None, node: str | None = None, status: str | None = None, start=None, end=None) -> DataFrame:
    """Runs whose task id or name contains ``keyword`` (case ignored), with optional node,
    status word and inclusive day range on ``coalesce(end_time, start_time)``.  An unknown
    status word applies no status filter."""
    r = with_task_name(runs, tasks)
    if keyword:
        kw = F.lit(keyword.lower())
        r = r.where(F.lower("task_id").contains(kw) | F.coalesce(F.lower("task_name").contains(kw), F.lit(False)))
    if node:
        r = r.where(F.col("node_id") == node)
    if status in STATUS_WORDS:
        r = r.where(F.col("status").isin(STATUS_WORDS[status]))
    day = F.to_date(F.coalesce("end_time", "start_time"))
    if start is not None:
        r = r.where(day >= F.lit(start).cast("date"))
    if end is not None:
        r = r.where(day <= F.lit(end).cast("date"))
    return r.select("exec_id", "task_id", "task_name", "status", "start_time", "end_time")


def page(df: DataFrame, order: list[Column], page_no: int, size: int, limits: tuple[int, int] = PAGE_SIZE_LIMITS) -> DataFrame:
    """One 1-based page of a sorted frame with ``position`` and ``total``.

    The page is cut with ``offset``/``limit`` (each partition keeps only its top rows), so
    no global window sorts the whole table.
    """
    size = max(limits[0], min(limits[1], int(size)))
    page_no = max(1, int(page_no))
    skip = (page_no - 1) * size
    rows = df.orderBy(*order).offset(skip).limit(size)
    ranked = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint"))
    total = df.count()
    return ranked.withColumn("total", F.lit(total).cast("bigint"))


def heartbeats(messages: DataFrame) -> DataFrame:
    """Heartbeat messages with their parsed payload."""
    hb = messages.where(F.col("kind") == "heartbeat")
    body = F.from_json(F.col("body"), HEARTBEAT_SCHEMA)
    return hb.withColumn("_b", body).select(
        "msg_id",
        "node_id",
        "sent_at",
        "received_at",
        F.col("_b.node_id").alias("body_node_id"),
        F.col("_b.ip").alias("ip"),
        F.col("_b.os_type").alias("os_type"),
        F.col("_b.version").alias("version"),
        F.col("_b.last_heartbeat").alias("epoch"),
        F.col("_b.cpu_load").alias("cpu_load"),
        F.col("_b.mem_usage").alias("mem_usage"),
    )


def node_status(messages: DataFrame, tasks: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """Per node: ``busy`` with a running job, else ``online`` if the newest heartbeat at or
    before ``as_of`` is under 90 s old, else ``offline``; with that heartbeat's payload."""
    t = _ts(as_of)
    hb = heartbeats(messages)
    newest = (
        hb.where(F.col("sent_at") <= t)
        .groupBy("node_id")
        .agg(F.max(F.struct("sent_at", "msg_id", "ip", "os_type", "cpu_load", "mem_usage")).alias("_h"))
    )
    nodes = (
        hb.select("node_id")
        .unionByName(tasks.where(F.col("target_node_id").isNotNull()).select(F.col("target_node_id").alias("node_id")))
        .distinct()
    )
    busy = runs.where(F.col("status") == 0).select("node_id").distinct().withColumn("_busy", F.lit(True))
    j = nodes.join(newest, "node_id", "left").join(busy, "node_id", "left")
    age_ok = F.col("_h.sent_at") > t - F.expr(f"INTERVAL {HEARTBEAT_TTL_SECONDS} SECONDS")
    status = F.when(F.col("_busy"), F.lit("busy")).when(F.coalesce(age_ok, F.lit(False)), F.lit("online")).otherwise(F.lit("offline"))
    return j.select(
        "node_id",
        status.alias("status"),
        F.col("_h.sent_at").alias("last_heartbeat"),
        F.col("_h.ip").alias("ip"),
        F.col("_h.os_type").alias("os_type"),
        F.col("_h.cpu_load").alias("cpu_load"),
        F.col("_h.mem_usage").alias("mem_usage"),
    )


def fleet_health(status: DataFrame, tasks: DataFrame) -> DataFrame:
    """Task-target nodes counted by status, per OS family."""
    targets = tasks.where(F.col("target_node_id").isNotNull()).select(F.col("target_node_id").alias("node_id")).distinct()
    s = status.join(targets, "node_id", "left_semi").withColumn("os", labels.os_family(F.col("os_type")))
    return s.groupBy("os").agg(
        F.count_if(F.col("status") == "busy").alias("n_busy"),
        F.count_if(F.col("status") == "online").alias("n_online"),
        F.count_if(F.col("status") == "offline").alias("n_offline"),
    )


def find_stale_runs(runs: DataFrame, tasks: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Running jobs past their task timeout (``timeout``) or on a silent node (``failed``).

    An audit only: nothing is changed."""
    t = _ts(as_of)
    cand = runs.where((F.col("status") == 0) & (F.col("start_time") <= t))
    limits = tasks.select("task_id", F.col("timeout_sec").alias("_limit"))
    hb = heartbeats(messages)
    live = (
        hb.where((F.col("sent_at") <= t) & (F.col("sent_at") > t - F.expr(f"INTERVAL {HEARTBEAT_TTL_SECONDS} SECONDS")))
        .select("node_id")
        .distinct()
        .withColumn("_live", F.lit(True))
    )
    j = cand.join(limits, "task_id", "left").join(live, "node_id", "left")
    elapsed = F.timestamp_diff("SECOND", F.col("start_time"), t)
    limit = F.when(F.col("_limit") > 0, F.col("_limit")).otherwise(F.lit(DEFAULT_TIMEOUT_SECONDS))
    verdict = F.when(elapsed > limit, F.lit("timeout")).when(F.col("_live").isNull(), F.lit("failed"))
    return j.select("exec_id", "task_id", "node_id", elapsed.cast("bigint").alias("elapsed_s"), verdict.alias("verdict")).where(
        F.col("verdict").isNotNull()
    )


def upsert_node_registry(messages: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Latest reported state per node: heartbeats applied in ``received_at`` order (ties by
    ``msg_id``), a new node inserted and a known one overwritten."""
    hb = heartbeats(messages).withColumn("node_key", F.coalesce("body_node_id", "node_id"))
    state = F.struct(
        F.col("received_at"),
        F.col("msg_id"),
        F.col("ip"),
        F.col("os_type"),
        F.col("version"),
        epoch_seconds_to_wall_clock(F.col("epoch")).alias("last_heartbeat"),
        F.col("cpu_load"),
        F.col("mem_usage"),
    )
    latest = hb.groupBy(F.col("node_key").alias("node_id")).agg(F.max(state).alias("_s"))
    fresh = latest.select("node_id", *[F.col(f"_s.{c}").alias(c) for c in ("ip", "os_type", "version", "last_heartbeat", "cpu_load", "mem_usage")])
    if registry is None:
        return fresh
    kept = registry.join(fresh.select("node_id"), "node_id", "left_anti")
    return kept.unionByName(fresh)


def run_status_labels(runs: DataFrame) -> DataFrame:
    return runs.withColumn("status_label", labels.run_status_label(F.col("status")))


EDGE_SCHEMA = "array<struct<`from`:string,`to`:string>>"
NODE_SCHEMA = "array<struct<task_id:string,x:double,y:double>>"


def json_elements(column: str, schema: str) -> Column:
    """The elements of a JSON array; null for any other JSON, which ``from_json`` would wrap."""
    return F.when(F.json_array_length(column).isNotNull(), F.from_json(column, schema))


def task_overview(tasks: DataFrame, runs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Per task: latest run and its status (``waiting`` without runs), parents across all
    pipelines, trigger type (``dag``, ``cron`` or ``manual``) and category."""
    latest = runs.groupBy("task_id").agg(F.max(F.struct("start_time", "exec_id", "status")).alias("_l"))
    edges = pipelines.select(F.explode(json_elements("edges", EDGE_SCHEMA)).alias("e")).select(
        F.col("e.from").alias("parent"), F.col("e.to").alias("task_id")
    )
    parents = edges.where(F.col("task_id").isNotNull() & F.col("parent").isNotNull()).groupBy("task_id").agg(
        F.array_sort(F.collect_set("parent")).alias("parents")
    )
    j = tasks.join(latest, "task_id", "left").join(parents, "task_id", "left")
    par = F.coalesce(F.col("parents"), F.array().cast("array<string>"))
    return j.select(
        "task_id",
        labels.task_category(F.col("task_category")).alias("category"),
        F.col("_l.exec_id").alias("latest_exec_id"),
        F.coalesce(labels.run_status_label(F.col("_l.status")), F.lit("waiting")).alias("latest_status"),
        par.alias("parents"),
        labels.trigger_mode(F.size(par) > 0, F.col("cron_expr")).alias("trigger"),
    )


def find_orphans(runs: DataFrame, tasks: DataFrame, monitors: DataFrame, pipelines: DataFrame, messages: DataFrame) -> DataFrame:
    """References to tasks or nodes that do not exist, one row per distinct reference."""
    task_ids = tasks.select(F.col("task_id").alias("ref_value"))
    refs = [
        runs.select(F.lit("task_runs").alias("source"), F.col("exec_id").alias("source_id"), F.col("task_id").alias("ref_value")),
        monitors.select(F.lit("monitors").alias("source"), F.col("monitor_id").alias("source_id"), F.explode("related_task_ids").alias("ref_value")),
        pipelines.select(
            F.lit("dag_defs").alias("source"), F.col("pipeline_id").alias("source_id"), F.explode(json_elements("nodes", NODE_SCHEMA)).alias("n")
        ).select("source", "source_id", F.col("n.task_id").alias("ref_value")),
    ]
    task_refs = refs[0].unionByName(refs[1]).unionByName(refs[2]).where(F.col("ref_value").isNotNull())
    missing_tasks = task_refs.join(task_ids, "ref_value", "left_anti")
    nodes = heartbeats(messages).select(F.col("node_id").alias("ref_value")).distinct()
    node_refs = tasks.where(F.col("target_node_id").isNotNull()).select(
        F.lit("task_defs").alias("source"), F.col("task_id").alias("source_id"), F.col("target_node_id").alias("ref_value")
    )
    missing_nodes = node_refs.join(nodes, "ref_value", "left_anti")
    return missing_tasks.unionByName(missing_nodes).select("source", "source_id", "ref_value").distinct()
