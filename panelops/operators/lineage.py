"""Lineage graphs of job chains: node and edge tables, entries, structural faults, levels,
cycles and downstream impact.

All pipelines are processed at once as node rows ``(pipeline_id, task_id)`` and edge rows
``(pipeline_id, parent, child)``.  Graph walks are frontier loops of joins: each step is a
distributed join, the loop stops when a step changes nothing, and ``checkpoint()`` cuts the
plan and lineage at every step (never a machine-local checkpoint).  The number of steps is bounded
by the longest path of any pipeline, not by the number of pipelines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.operators.calendar import attach_days
from panelops.session import checkpoint_root

NODE_SCHEMA = "array<struct<task_id:string,x:double,y:double>>"
EDGE_SCHEMA = "array<struct<`from`:string,`to`:string>>"


def _is_array(c: str) -> Column:
    return F.json_array_length(F.col(c)).isNotNull()


def _elements(c: str, schema: str) -> Column:
    return F.when(_is_array(c), F.from_json(F.col(c), schema))


def graph_counts(pipelines: DataFrame) -> DataFrame:
    """Per pipeline: node and edge elements (repeats counted), 0 when the JSON is not an array."""
    return pipelines.select(
        "pipeline_id",
        F.coalesce(F.json_array_length("nodes"), F.lit(0)).cast("int").alias("n_nodes"),
        F.coalesce(F.json_array_length("edges"), F.lit(0)).cast("int").alias("n_edges"),
    )


def node_rows(pipelines: DataFrame) -> DataFrame:
    """``(pipeline_id, task_id, x, y, pos)`` for every element of the nodes JSON array."""
    return pipelines.select("pipeline_id", F.posexplode(_elements("nodes", NODE_SCHEMA)).alias("pos", "n")).select(
        "pipeline_id", F.col("n.task_id").alias("task_id"), F.col("n.x").alias("x"), F.col("n.y").alias("y"), "pos"
    )


def edge_rows(pipelines: DataFrame) -> DataFrame:
    """``(pipeline_id, parent, child, pos)`` for every element of the edges JSON array."""
    return pipelines.select("pipeline_id", F.posexplode(_elements("edges", EDGE_SCHEMA)).alias("pos", "e")).select(
        "pipeline_id", F.col("e.from").alias("parent"), F.col("e.to").alias("child"), "pos"
    )


def graph(pipelines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and edges per pipeline.  Nodes are the nodes JSON task ids, or the
    edge ends when that array is empty or unreadable."""
    edges = edge_rows(pipelines).select("pipeline_id", "parent", "child").where(F.col("parent").isNotNull() & F.col("child").isNotNull()).distinct()
    listed = node_rows(pipelines).select("pipeline_id", "task_id").where(F.col("task_id").isNotNull()).distinct()
    ends = edges.select("pipeline_id", F.col("parent").alias("task_id")).unionByName(edges.select("pipeline_id", F.col("child").alias("task_id"))).distinct()
    has_listed = listed.select("pipeline_id").distinct()
    nodes = listed.unionByName(ends.join(has_listed, "pipeline_id", "left_anti"))
    return nodes, edges


def graph_entries(pipelines: DataFrame) -> DataFrame:
    """Entry tasks of enabled pipelines: the explicit list if it is a non-empty array, else
    the nodes that are no edge's child (a self-loop counts as incoming)."""
    enabled = pipelines.where(F.col("enabled"))
    explicit = enabled.where(F.coalesce(F.json_array_length("entry_task_ids"), F.lit(0)) > 0).select(
        "pipeline_id", F.explode(F.from_json("entry_task_ids", "array<string>")).alias("task_id")
    ).where(F.col("task_id").isNotNull()).distinct()
    nodes, edges = graph(enabled.join(explicit.select("pipeline_id").distinct(), "pipeline_id", "left_anti"))
    roots = nodes.join(edges.select("pipeline_id", F.col("child").alias("task_id")), ["pipeline_id", "task_id"], "left_anti")
    return explicit.unionByName(roots)


def run_pipelines(runs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """``exec_id, pipeline_id, source`` of every run.

    A run that was started without a pipeline (null or empty) belongs to the only enabled pipeline
    that has its task as a node; with none or several it has no pipeline.  ``source`` says where the
    pipeline is from: ``recorded``, ``task`` or null."""
    nodes, _ = graph(pipelines.where("enabled"))
    only = nodes.groupBy("task_id").agg(F.min("pipeline_id").alias("_only"), F.count("*").alias("_n")).where("_n = 1").drop("_n")
    recorded = F.when(F.col("pipeline_id") != "", F.col("pipeline_id"))
    source = F.when(recorded.isNotNull(), "recorded").when(F.col("_only").isNotNull(), "task")
    joined = runs.select("exec_id", "task_id", "pipeline_id").join(only, "task_id", "left")
    return joined.select("exec_id", F.coalesce(recorded, "_only").alias("pipeline_id"), source.alias("source"))


def _checkpointed(df: DataFrame) -> DataFrame:
    """Keep a loop's state between steps: written to the shared checkpoint folder, which
    cuts both the plan and the lineage (so neither grows with the number of steps) and
    survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def graph_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Longest-path depth from a root (Kahn layering by repeated anti-join peeling) and the
    0-based position by task id within the level.  Nodes on or below a cycle are never
    freed and keep a null level."""
    keys = ["pipeline_id", "task_id"]
    e = edges.join(nodes.withColumnRenamed("task_id", "parent"), ["pipeline_id", "parent"], "left_semi")
    e = e.join(nodes.withColumnRenamed("task_id", "child"), ["pipeline_id", "child"], "left_semi")
    remaining = nodes.select(*keys).distinct()
    levelled = None
    level = 0
    while True:
        targets = e.select("pipeline_id", F.col("child").alias("task_id"))
        free = _checkpointed(remaining.join(targets, keys, "left_anti").withColumn("level", F.lit(level)))
        if free.limit(1).count() == 0:
            break
        levelled = free if levelled is None else levelled.unionByName(free)
        remaining = _checkpointed(remaining.join(free.select(*keys), keys, "left_anti"))
        e = _checkpointed(e.join(free.select("pipeline_id", F.col("task_id").alias("parent")), ["pipeline_id", "parent"], "left_anti"))
        level += 1
    all_nodes = nodes.select(*keys).distinct()
    out = all_nodes.join(levelled, keys, "left") if levelled is not None else all_nodes.withColumn("level", F.lit(None).cast("int"))
    w = Window.partitionBy("pipeline_id", "level").orderBy("task_id")
    pos = F.when(F.col("level").isNotNull(), F.row_number().over(w) - 1)
    return out.select(*keys, F.col("level").cast("int"), pos.cast("int").alias("position"))


def _trim(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeatedly drop nodes without an incoming or without an outgoing edge: they can lie
    on no cycle."""
    keys = ["pipeline_id", "task_id"]
    step = 0
    n_nodes = nodes.count()
    while True:
        has_in = edges.select("pipeline_id", F.col("child").alias("task_id"))
        has_out = edges.select("pipeline_id", F.col("parent").alias("task_id"))
        kept = _checkpointed(nodes.join(has_in, keys, "left_semi").join(has_out, keys, "left_semi"))
        n_kept = kept.count()
        if n_kept == n_nodes:
            return nodes, edges
        nodes, n_nodes = kept, n_kept
        edges = edges.join(kept.withColumnRenamed("task_id", "parent"), ["pipeline_id", "parent"], "left_semi").join(
            kept.withColumnRenamed("task_id", "child"), ["pipeline_id", "child"], "left_semi"
        )
        edges = _checkpointed(edges)
        step += 1


def _propagate_min(labels: DataFrame, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Fixed point of ``label(dst) = min(label(dst), label(src))`` along edges whose two ends
    carry the same ``group``.  ``labels`` is ``(pipeline_id, task_id, group, label)``."""
    keys = ["pipeline_id", "task_id"]
    step = 0
    while True:
        sent = edges.join(labels.select("pipeline_id", F.col("task_id").alias(src), F.col("group").alias("_g1"), F.col("label").alias("_l")), ["pipeline_id", src])
        sent = sent.join(labels.select("pipeline_id", F.col("task_id").alias(dst), F.col("group").alias("_g2")), ["pipeline_id", dst])
        sent = sent.where(F.col("_g1") == F.col("_g2")).select("pipeline_id", F.col(dst).alias("task_id"), "_l")
        best = sent.groupBy(*keys).agg(F.min("_l").alias("_m"))
        new = _checkpointed(labels.join(best, keys, "left").withColumn("_new", F.least("label", F.coalesce("_m", "label"))))
        changed = new.where(F.col("_new") < F.col("label")).limit(1).count()
        labels = new.select(*keys, "group", F.col("_new").alias("label"))
        if not changed:
            return labels
        step += 1


def cycle_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(pipeline_id, task_id)`` of every node lying on a directed cycle (self-loops included).

    After trimming, strongly connected components are found by min-label propagation:
    forward labels give each node the least id that reaches it; each label's root then
    collects, backwards within the label, the nodes that reach it - that is its component.
    Components are removed and the rest repeats with edges kept inside one forward label.
    """
    keys = ["pipeline_id", "task_id"]
    self_loops = edges.where(F.col("parent") == F.col("child")).select("pipeline_id", F.col("parent").alias("task_id")).distinct()
    nodes, edges = _trim(nodes.select(*keys).distinct(), edges.select("pipeline_id", "parent", "child").distinct())
    found = None
    group = F.lit("")
    current = nodes.withColumn("group", group)
    while current.limit(1).count():
        fwd = _propagate_min(current.withColumn("label", F.col("task_id")), edges, "parent", "child")
        fwd = fwd.withColumn("group", F.concat_ws("\u0001", "group", "label")).drop("label")
        roots = fwd.withColumn("label", F.when(F.col("task_id") == F.regexp_extract("group", "\u0001([^\u0001]*)$", 1), F.lit("")).otherwise(F.lit("\uffff")))
        bwd = _propagate_min(roots, edges, "child", "parent")
        comp = bwd.where(F.col("label") == "")
        sizes = comp.groupBy("pipeline_id", "group").agg(F.count("*").alias("_size"))
        members = comp.join(sizes, ["pipeline_id", "group"]).where(F.col("_size") > 1).select(*keys)
        found = members if found is None else found.unionByName(members)
        current = _checkpointed(bwd.where(F.col("label") != "").select(*keys, "group"))
    out = self_loops if found is None else found.unionByName(self_loops)
    return out.distinct()


def graph_violations(pipelines: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every structural fault of every pipeline: ``(pipeline_id, kind, detail)``."""
    bad = pipelines.select(
        "pipeline_id",
        F.explode(F.array(F.when(~_is_array("nodes"), F.lit("nodes")), F.when(~_is_array("edges"), F.lit("edges")))).alias("detail"),
    ).where(F.col("detail").isNotNull()).withColumn("kind", F.lit("bad_json"))
    listed = node_rows(pipelines).where(F.col("task_id").isNotNull())
    unknown = listed.join(tasks.select("task_id"), "task_id", "left_anti").select("pipeline_id", F.lit("unknown_task").alias("kind"), F.col("task_id").alias("detail"))
    repeated = listed.groupBy("pipeline_id", "task_id").count().where(F.col("count") > 1).select("pipeline_id", F.lit("repeated_node").alias("kind"), F.col("task_id").alias("detail"))
    er = edge_rows(pipelines).where(F.col("parent").isNotNull() & F.col("child").isNotNull())
    label = F.concat(F.col("parent"), F.lit(">"), F.col("child"))
    loops = er.where(F.col("parent") == F.col("child")).select("pipeline_id", F.lit("self_loop").alias("kind"), F.col("parent").alias("detail"))
    ids = listed.select("pipeline_id", "task_id").distinct()
    dangling = (
        er.join(ids.withColumnRenamed("task_id", "parent").withColumn("_a", F.lit(True)), ["pipeline_id", "parent"], "left")
        .join(ids.withColumnRenamed("task_id", "child").withColumn("_b", F.lit(True)), ["pipeline_id", "child"], "left")
        .join(ids.select("pipeline_id").distinct(), "pipeline_id", "left_semi")
        .where(F.col("_a").isNull() | F.col("_b").isNull())
        .select("pipeline_id", F.lit("dangling_edge").alias("kind"), label.alias("detail"))
    )
    rep_edges = er.groupBy("pipeline_id", "parent", "child").count().where(F.col("count") > 1).select(
        "pipeline_id", F.lit("repeated_edge").alias("kind"), label.alias("detail")
    )
    _, edges = graph(pipelines)
    all_ends = edges.select("pipeline_id", F.col("parent").alias("task_id")).unionByName(edges.select("pipeline_id", F.col("child").alias("task_id")))
    cyc = cycle_nodes(all_ends.distinct(), edges).select("pipeline_id", F.lit("cycle").alias("kind"), F.col("task_id").alias("detail"))
    parts = [bad, unknown, repeated, loops, dangling, rep_edges, cyc]
    out = parts[0].select("pipeline_id", "kind", "detail")
    for p in parts[1:]:
        out = out.unionByName(p.select("pipeline_id", "kind", "detail"))
    return out.distinct()


def graph_downstream(edges: DataFrame, tasks: DataFrame, seeds: DataFrame) -> DataFrame:
    """Tasks reachable from each seed within the same pipeline through enabled children
    (unknown tasks count as disabled); one enabled path is enough.

    A frontier loop: each step joins the frontier to the edges, keeps enabled children and
    removes what was already reached."""
    enabled = tasks.where(F.col("enabled")).select(F.col("task_id").alias("child")).distinct()
    e = edges.select("pipeline_id", "parent", "child").distinct().join(enabled, "child", "left_semi")
    s = seeds.select(F.col(seeds.columns[0]).alias("seed_task_id")).distinct()
    start = edges.select("pipeline_id", F.col("parent").alias("seed_task_id")).distinct().join(s, "seed_task_id", "left_semi")
    frontier = start.withColumn("task_id", F.col("seed_task_id"))
    reached = None
    step = 0
    keys = ["pipeline_id", "seed_task_id", "task_id"]
    while True:
        nxt = frontier.join(e.withColumnRenamed("parent", "task_id"), ["pipeline_id", "task_id"]).select("pipeline_id", "seed_task_id", F.col("child").alias("task_id")).distinct()
        nxt = nxt.where(F.col("task_id") != F.col("seed_task_id"))
        if reached is not None:
            nxt = nxt.join(reached, keys, "left_anti")
        nxt = _checkpointed(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = nxt if reached is None else _checkpointed(reached.unionByName(nxt))
        frontier = nxt
        step += 1
    if reached is None:
        return start.limit(0).withColumn("task_id", F.col("seed_task_id")).select(*keys)
    return reached.select(*keys)


def backfill_plan(nodes: DataFrame, edges: DataFrame, tasks: DataFrame, days: DataFrame, done: DataFrame) -> DataFrame:
    """``pipeline_id, day, task_id, reason, step``: what to run again, lower steps first.

    A task is ``missing`` on a day that ``done`` (``task_id``, ``day``) lacks, and ``downstream`` if a path
    of enabled tasks leads to it from a missing one.  Disabled and unknown tasks are left out.
    ``step`` is the level in the whole graph, null on or below a cycle.
    """
    keys, cell = ["pipeline_id", "task_id"], ["pipeline_id", "day", "task_id"]
    enabled = nodes.join(tasks.where("enabled").select("task_id"), "task_id", "left_semi").select(*keys).distinct()
    ends = [enabled.withColumnRenamed("task_id", end) for end in ("parent", "child")]
    steps = _checkpointed(edges.join(ends[0], ["pipeline_id", "parent"], "left_semi").join(ends[1], ["pipeline_id", "child"], "left_semi").select("pipeline_id", "parent", "child"))
    missing = attach_days(enabled, days).join(done.select("task_id", "day").distinct(), ["task_id", "day"], "left_anti").select(*cell)
    frontier = _checkpointed(missing)
    found = frontier.withColumn("reason", F.lit("missing"))
    while not frontier.isEmpty():
        reached = frontier.withColumnRenamed("task_id", "parent").join(steps, ["pipeline_id", "parent"])
        frontier = _checkpointed(reached.select("pipeline_id", "day", F.col("child").alias("task_id")).distinct().join(found, cell, "left_anti"))
        found = _checkpointed(found.unionByName(frontier.withColumn("reason", F.lit("downstream"))))
    levels = graph_levels(nodes, edges).select(*keys, F.col("level").alias("step"))
    return found.join(levels, keys).select(*cell, "reason", "step")


def stale_outputs(edges: DataFrame, days: DataFrame, done: DataFrame) -> DataFrame:
    """Edges and days whose child's last successful run started before the parent's last one had ended.

    ``done`` has the successful runs by ``task_id`` and ``day``; those without start or end don't count.
    """
    timed = done.where("start_time is not null and end_time is not null").join(F.broadcast(days), "day", "left_semi")
    last = timed.groupBy("task_id", "day").agg(F.max(F.struct("end_time", "exec_id", "start_time")).alias("run"))
    parents, children = (last.select(F.col("task_id").alias(end), "day", F.col("run").alias(f"{end}_run")) for end in ("parent", "child"))
    both = edges.where("parent != child").join(parents, "parent").join(children, ["child", "day"])
    return both.where(F.col("child_run.start_time") < F.col("parent_run.end_time")).select(
        "pipeline_id",
        "day",
        F.col("parent").alias("parent_task_id"),
        F.col("child").alias("child_task_id"),
        F.col("parent_run.exec_id").alias("parent_exec_id"),
        F.col("child_run.exec_id").alias("child_exec_id"),
    )


def sole_pipelines(pipelines: DataFrame) -> DataFrame:
    """``task_id, pipeline_id`` for tasks that the nodes of exactly one of ``pipelines`` name: their runs belong to it."""
    named = node_rows(pipelines).where("task_id is not null").select("pipeline_id", "task_id").distinct()
    return named.groupBy("task_id").agg(F.min("pipeline_id").alias("pipeline_id"), F.count("*").alias("_n")).where("_n = 1").drop("_n")


def pipeline_readiness(pipelines: DataFrame, tasks: DataFrame, days: DataFrame, finished: DataFrame) -> DataFrame:
    """``pipeline_id, day, tasks, done, ready_at, last_task_id``: when each pipeline had all its tasks done for a day.

    ``finished`` has ``task_id, pipeline_id, day, end_time`` of successful runs.  A run without a pipeline counts for the only
    one of ``pipelines`` that names its task.  The last task is the smallest of those done at ``ready_at``.
    """
    nodes = graph(pipelines)[0].join(tasks.where("enabled").select("task_id").distinct(), "task_id", "left_semi")
    # Runs are reduced to one row per task, pipeline and day before anything is joined.
    earliest = finished.groupBy("task_id", "pipeline_id", "day").agg(F.min("end_time").alias("end_time"))
    owner = sole_pipelines(pipelines).withColumnRenamed("pipeline_id", "_sole")
    placed = earliest.join(owner, "task_id", "left").withColumn("pipeline_id", F.coalesce("pipeline_id", "_sole"))
    done_at = placed.join(nodes, ["pipeline_id", "task_id"], "left_semi").groupBy("pipeline_id", "day", "task_id").agg(F.min("end_time").alias("at"))
    last = F.max("at").alias("_at"), F.min(F.struct(-F.unix_micros(F.col("at").cast("timestamp")), "task_id"))["task_id"].alias("_last")
    per_day = done_at.groupBy("pipeline_id", "day").agg(F.count("*").alias("done"), *last)
    sizes = nodes.groupBy("pipeline_id").agg(F.count("*").alias("tasks"))
    grid = attach_days(sizes, days, "day").join(per_day, ["pipeline_id", "day"], "left")
    ready = F.col("done") == F.col("tasks")
    return grid.select("pipeline_id", "day", "tasks", F.coalesce("done", F.lit(0)).alias("done"), F.when(ready, F.col("_at")).alias("ready_at"), F.when(ready, F.col("_last")).alias("last_task_id"))
