"""Run logs: effective log lines per run, assembled transcripts and text search.

A run's lines are the entries of its live log messages, ordered by ``sent_at``, then
``msg_id``, then position in the batch.  When the run reports a final transcript (a result
message whose stdout or stderr is not empty) the transcript replaces the live lines:
stdout split on newline, then stderr.

Line numbers come from a running sum of batch sizes over the run's *messages*, never from
a window over individual lines, so a very long log does not have to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.functions.labels import run_status_label
from panelops.operators.runs import with_task_name

LOG_BODY_SCHEMA = "exec_id string, logs array<struct<type:string,content:string>>"
RESULT_BODY_SCHEMA = "exec_id string, exit_code int, stdout string, stderr string"


def log_batches(messages: DataFrame) -> DataFrame:
    """Log messages with parsed entries; copies with the same exec_id, sent_at and body count once."""
    logs = messages.where(F.col("kind") == "log")
    logs = logs.withColumn("_b", F.from_json("body", LOG_BODY_SCHEMA)).withColumn(
        "run_id", F.coalesce(F.col("_b.exec_id"), F.col("exec_id"))
    )
    first = logs.groupBy("run_id", "sent_at", "body").agg(F.min("msg_id").alias("msg_id"), F.first("_b").alias("_b"))
    return first.select("run_id", "sent_at", "msg_id", F.col("_b.logs").alias("entries"))


def transcripts(messages: DataFrame) -> DataFrame:
    """Per run, its first final transcript by ``received_at`` with a non-empty stream."""
    res = messages.where(F.col("kind") == "result").withColumn("_b", F.from_json("body", RESULT_BODY_SCHEMA))
    res = res.withColumn("run_id", F.coalesce(F.col("_b.exec_id"), F.col("exec_id")))
    nonempty = (F.coalesce(F.col("_b.stdout"), F.lit("")) != "") | (F.coalesce(F.col("_b.stderr"), F.lit("")) != "")
    res = res.where(nonempty)
    first = res.groupBy("run_id").agg(F.min(F.struct("received_at", "msg_id", "_b")).alias("_f"))
    return first.select(
        "run_id",
        F.coalesce(F.col("_f._b.stdout"), F.lit("")).alias("stdout"),
        F.coalesce(F.col("_f._b.stderr"), F.lit("")).alias("stderr"),
    )


def _split_lines(text):
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n", -1))


def effective_lines(messages: DataFrame) -> DataFrame:
    """``(exec_id, line_no, stream, text)``: live lines, or the transcript where one exists."""
    tr = transcripts(messages)
    batches = log_batches(messages).join(tr.select("run_id"), "run_id", "left_anti")
    w = Window.partitionBy("run_id").orderBy("sent_at", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    batches = batches.withColumn("_offset", F.coalesce(F.sum(F.size("entries")).over(w), F.lit(0)))
    live = batches.select("run_id", "_offset", F.posexplode("entries").alias("pos", "e")).select(
        F.col("run_id").alias("exec_id"),
        (F.col("_offset") + F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("e.type").alias("stream"),
        F.col("e.content").alias("text"),
    )
    out_lines = _split_lines(F.col("stdout"))
    err_lines = _split_lines(F.col("stderr"))
    tr = tr.select("run_id", out_lines.alias("o"), err_lines.alias("e"))
    std_out = tr.select("run_id", F.posexplode("o").alias("pos", "text")).select(
        F.col("run_id").alias("exec_id"), (F.col("pos") + 1).cast("int").alias("line_no"), F.lit("stdout").alias("stream"), "text"
    )
    std_err = tr.select("run_id", F.size("o").alias("_n"), F.posexplode("e").alias("pos", "text")).select(
        F.col("run_id").alias("exec_id"), (F.col("_n") + F.col("pos") + 1).cast("int").alias("line_no"), F.lit("stderr").alias("stream"), "text"
    )
    return live.unionByName(std_out).unionByName(std_err)


def assemble_logs(messages: DataFrame, runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per run with at least one line: ordered stdout and stderr text with run metadata.

    The output row holds the whole text of a run, so one run's lines meet in one task.
    """
    lines = effective_lines(messages)

    def joined(stream: str):
        picked = F.filter(F.col("_l"), lambda x: x["stream"] == stream)
        return F.array_join(F.transform(picked, lambda x: x["text"]), "\n")

    per_run = lines.groupBy("exec_id").agg(F.array_sort(F.collect_list(F.struct("line_no", "stream", "text"))).alias("_l"))
    per_run = per_run.select("exec_id", joined("stdout").alias("stdout"), joined("stderr").alias("stderr"))
    meta = with_task_name(runs.select("exec_id", "task_id", "status"), tasks)
    out = per_run.join(meta, "exec_id", "left")
    return out.select("exec_id", "task_id", "task_name", "status", "stdout", "stderr")


def log_files(messages: DataFrame, runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """``exec_id, content``: each run's log as one readable text, its metadata first.

    A stream without text is shown as ``(empty)``; unknown metadata is left blank."""
    facts = runs.select("exec_id", "node_id", F.coalesce("end_time", "start_time").alias("time"))
    r = assemble_logs(messages, runs, tasks).join(facts, "exec_id", "left")
    time = F.date_format("time", "yyyy-MM-dd HH:mm:ss")
    head = [("exec_id", F.col("exec_id")), ("task", F.col("task_name")), ("agent", F.col("node_id")), ("status", run_status_label(F.col("status"))), ("time", time)]
    lines = [F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(""))) for name, value in head]
    streams = [F.concat(F.lit(f"\n[{s}]\n"), F.when(F.col(s) == "", "(empty)").otherwise(F.col(s))) for s in ("stdout", "stderr")]
    return r.select("exec_id", F.concat_ws("\n", *lines, *streams).alias("content"))


def search_log_text(messages: DataFrame, runs: DataFrame, tasks: DataFrame, keyword: str) -> DataFrame:
    """Runs with lines whose ids, task name, stdout or stderr contain ``keyword`` (case ignored).

    A keyword without a newline can only match inside one line, so matching lines are
    found directly and no transcript is assembled.
    """
    kw = F.lit(keyword.lower())
    lines = effective_lines(messages)
    runs_with_lines = lines.select("exec_id").distinct()
    by_text = lines.where(F.lower("text").contains(kw)).select("exec_id")
    meta = with_task_name(runs.select("exec_id", "task_id"), tasks)
    by_meta = runs_with_lines.join(meta, "exec_id", "left").where(
        F.lower("exec_id").contains(kw)
        | F.coalesce(F.lower("task_id").contains(kw), F.lit(False))
        | F.coalesce(F.lower("task_name").contains(kw), F.lit(False))
    ).select("exec_id")
    return by_text.unionByName(by_meta).distinct()


def search_log_records(
    messages: DataFrame,
    runs: DataFrame,
    tasks: DataFrame,
    keyword: str | None = None,
    task: str | None = None,
    node: str | None = None,
    level: str | None = None,
    status: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """``exec_id, task_id, task_name, node_id, level, time, status`` of the runs with logs that pass all filters.

    ``keyword`` may stand in ids, names or log text, whatever its case; ``task`` and ``node`` are parts of
    a name or id, case included; ``start`` and ``end`` are days, both included.  A filter that is not
    given lets everything pass, and a null value passes no filter.  Runs that wrote to stderr have level
    ERROR, others INFO.
    """
    lines = effective_lines(messages)
    wrote = (F.col("stream") == "stderr") & F.col("text").isNotNull()
    # two empty lines are text too: the line break between them
    failed = F.coalesce(F.bool_or(wrote & (F.col("text") != "")), F.lit(False)) | (F.count_if(wrote) > 1)
    found = F.lit(True) if keyword is None else F.coalesce(F.bool_or(F.lower("text").contains(keyword.lower())), F.lit(False))
    logged = lines.groupBy("exec_id").agg(F.when(failed, "ERROR").otherwise("INFO").alias("level"), found.alias("_found"))
    if keyword is not None and "\n" in keyword:  # only whole texts can hold it
        whole = assemble_logs(messages, runs, tasks).where(F.lower("stdout").contains(keyword.lower()) | F.lower("stderr").contains(keyword.lower()))
        logged = logged.drop("_found").join(whole.select("exec_id", F.lit(True).alias("_found")), "exec_id", "left")

    meta = with_task_name(runs.select("exec_id", "task_id", "node_id", F.coalesce("end_time", "start_time").alias("time"), run_status_label(F.col("status")).alias("status")), tasks)
    out = logged.join(meta, "exec_id", "left")
    if keyword is not None:
        named = [F.coalesce(F.lower(c).contains(keyword.lower()), F.lit(False)) for c in ("exec_id", "task_id", "task_name", "node_id")]
        out = out.where(F.coalesce("_found", F.lit(False)) | named[0] | named[1] | named[2] | named[3])
    if task is not None:
        out = out.where(F.col("task_name").contains(task) | F.col("task_id").contains(task))
    if node is not None:
        out = out.where(F.col("node_id").contains(node))
    for column, wanted in (("level", level), ("status", status)):
        if wanted is not None:
            out = out.where(F.col(column) == wanted)
    if start is not None:
        out = out.where(F.to_date("time") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.to_date("time") <= F.lit(end).cast("date"))
    return out.select("exec_id", "task_id", "task_name", "node_id", "level", "time", "status")
