"""Scans: one day of a table, panel slices, staged day files, log files and JDBC lists.

Filters are written on the bare stored column with a literal of the column's own type, so
they reach the Parquet scan as pushed filters and prune partitions.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from panelops.sources import files
from panelops.sources.sinks import append_rows, read_parquet_or_none, stored_copy

RANGE_COLUMN_NAMES = ("datetime", "timestamp", "time")
STAGED_NAME = re.compile(r"^(\d+)\.parquet$")


def _day(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def scan_day(df: DataFrame, time_col: str, day, encoding: str | None = None, where: str | None = None) -> DataFrame:
    """Rows of one day by the table's time column, with an extra predicate ANDed.

    ``encoding`` is ``date``, ``yyyymmdd`` (an integer), ``compact`` (``YYYYMMDD`` text),
    ``iso_text`` or ``timestamp``.  Timestamps, and any column named ``datetime``,
    ``timestamp`` or ``time``, use the half-open range ``[day, day + 1)``.
    """
    d = _day(day)
    col = F.col(time_col)
    if encoding is None:
        dtype = df.schema[time_col].dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            encoding = "timestamp"
        elif isinstance(dtype, (T.IntegerType, T.LongType)):
            encoding = "yyyymmdd"
        elif isinstance(dtype, T.StringType):
            encoding = "iso_text"
        else:
            encoding = "date"
    if encoding == "timestamp" or time_col.lower() in RANGE_COLUMN_NAMES:
        dtype = df.schema[time_col].dataType
        start = dt.datetime.combine(d, dt.time())
        end = start + dt.timedelta(days=1)
        typ = "timestamp_ntz" if isinstance(dtype, T.TimestampNTZType) else "timestamp"
        cond = (col >= F.lit(start).cast(typ)) & (col < F.lit(end).cast(typ))
    elif encoding == "yyyymmdd":
        cond = col == F.lit(int(d.strftime("%Y%m%d")))
    elif encoding == "compact":
        cond = col == F.lit(d.strftime("%Y%m%d"))
    elif encoding == "iso_text":
        cond = col == F.lit(d.isoformat())
    else:
        cond = col == F.lit(d)
    out = df.where(cond)
    if where:
        out = out.where(F.expr(where))
    return out


def scan_panel(df: DataFrame, codes, start, end, fields: list[str] | None = None, code_col: str = "order_book_id", date_col: str = "date") -> DataFrame:
    """A code list and inclusive date range of a panel; no fields means all fields.

    ``codes`` is a Python list (an ``IN`` filter pushed to the scan) or a one-column
    DataFrame (a semi join, for lists too long to inline).
    """
    out = df.where(F.col(date_col).between(F.lit(_day(start)), F.lit(_day(end))))
    if isinstance(codes, DataFrame):
        c = codes.select(F.col(codes.columns[0]).alias(code_col)).distinct()
        out = out.join(c, code_col, "left_semi")
    elif codes is not None:
        out = out.where(F.col(code_col).isin(list(codes)))
    cols = [code_col, date_col] + (list(fields) if fields else [c for c in df.columns if c not in (code_col, date_col)])
    return out.select(*cols)


def staged_files(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(stem, path)`` of staged day files ``<root>/<YYYY>/<stem>.parquet``."""
    out = []
    for name, full, is_dir, _ in files.list_dir(spark, root):
        if not is_dir:
            continue
        for fname, fpath, _, _ in files.list_dir(spark, full):
            m = STAGED_NAME.match(fname)
            if m:
                out.append((m.group(1), fpath))
    return out


def scan_staged_range(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Read the staged files whose all-digit stem, read as ``YYYYMMDD``, lies in ``[start, end]``.

    The file listing is pruned on the driver from names alone, so only files in range are
    opened.  No file in range is an error.
    """
    lo = int(_day(start).strftime("%Y%m%d"))
    hi = int(_day(end).strftime("%Y%m%d"))
    paths = [p for stem, p in staged_files(spark, root) if lo <= int(stem) <= hi]
    if not paths:
        raise FileNotFoundError(f"no staged file between {lo} and {hi} under {root}")
    return spark.read.parquet(*sorted(paths))


def _plain_path(p: str) -> str:
    return re.sub(r"^[a-z]+:/+", "/", p)


def _is_read_error(error: Exception) -> bool:
    """Whether a file could not be read, as opposed to a lost executor or a full disk."""
    return any(mark in str(error) for mark in ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA"))


def file_columns(spark: SparkSession, paths: list[str]) -> dict[str, dict[str, T.DataType] | None]:
    """Column types of each Parquet file from its footer; None if the file has no readable one."""

    def columns(path: str) -> dict[str, T.DataType] | None:
        try:
            return {f.name: f.dataType for f in spark.read.parquet(path).schema}
        except Exception as error:
            if _is_read_error(error):
                return None
            raise

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(paths, pool.map(columns, paths)))


def misfit(columns: dict[str, T.DataType] | None, target: T.StructType) -> str | None:
    """Why a file of these columns cannot be appended whole, or None.  Columns that it lacks are filled with nulls."""
    if columns is None:
        return "not a readable Parquet file"
    known = {f.name: f.dataType for f in target}
    if extra := [c for c in columns if c not in known]:
        return f"columns that the table lacks: {', '.join(extra)}"
    if other := [c for c in columns if columns[c] != known[c]]:
        return f"columns of another type: {', '.join(other)}"
    return None


def bulk_load_folder(spark: SparkSession, folder: str, target: str, recursive: bool = False) -> DataFrame:
    """Append every Parquet file of ``folder`` that fits to ``target``; a file is loaded whole or not at all.

    Footers are checked against the table's columns first, or, for a new table, against those that most files have.
    Files that fit are read once, while they are appended; if one proves to be damaged, the list is halved to find it.
    Returns one row per file, ``(file, rows, status, reason)`` with status ``loaded`` or ``skipped``.
    """
    listed = [p for n, p, _ in files.list_files(spark, folder, recursive) if n.endswith(".parquet")]
    columns = file_columns(spark, listed)
    stored = read_parquet_or_none(spark, target)
    shapes = Counter(T.StructType([T.StructField(n, t) for n, t in c.items()]).json() for c in columns.values() if c)
    usual = T.StructType.fromJson(json.loads(shapes.most_common(1)[0][0])) if shapes else T.StructType()
    schema = usual if stored is None else stored.schema
    reasons = {p: misfit(c, schema) for p, c in columns.items()}

    def load(paths: list[str]) -> list[str]:
        if not paths:
            return []
        try:
            append_rows(spark.read.schema(schema).parquet(*paths), target)  # a failed append leaves nothing behind
            return paths
        except Exception as error:
            if not _is_read_error(error):
                raise
            if len(paths) == 1:
                reasons[paths[0]] = "damaged"
                return []
            half = len(paths) // 2
            return load(paths[:half]) + load(paths[half:])

    loaded = load([p for p in listed if reasons[p] is None])
    listing = spark.createDataFrame([(p, _plain_path(p), reasons[p]) for p in listed], "file string, _key string, reason string")
    counted = spark.createDataFrame([], "_key string, rows long")
    if loaded:  # counted from the footers
        key = F.regexp_replace(F.col("_metadata.file_path"), r"^[a-z]+:/+", "/").alias("_key")
        counted = spark.read.schema(schema).parquet(*loaded).groupBy(key).agg(F.count("*").alias("rows"))
    rows = F.coalesce("rows", F.lit(0))
    return listing.join(counted, "_key", "left").select(
        "file", rows.alias("rows"), F.when(rows > 0, "loaded").otherwise("skipped").alias("status"), F.when(rows == 0, F.coalesce("reason", F.lit("empty"))).alias("reason")
    )


def scan_jdbc_snapshot(spark: SparkSession, url: str, table: str, keys: list[str], properties: dict | None = None, partition_column: str | None = None, lower: int | None = None, upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a current-state table over JDBC: nulls become '', text is stripped, the exchange
    is upper-cased and one row is kept per key."""
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return clean_flag_list(df, keys)


def clean_flag_list(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.regexp_replace(F.coalesce(c, F.lit("")), r"^\s+|\s+$", "")
            if f.name == "exchange_id":
                c = F.upper(c)
        cols.append(c.alias(f.name))
    return df.select(*cols).dropDuplicates(keys)


def scan_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``<exec_id>.log`` files → ``(exec_id, line_no, stream, text)``.

    A leading ``[stderr]`` or ``[stdout]`` tag is cut (8 characters, so a following space
    stays); untagged lines are stdout.  A large file is read by several tasks: lines are stored once with their place in
    their split, and numbered by adding the lines of the file's splits before it.
    """
    # a filter on names lists the folder once; a glob in the path would look up each file in a task of its own
    raw = spark.read.schema("value string").option("lineSep", "\n").option("pathGlobFilter", "*.log").text(folder)
    split = [F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.log$", 1).alias("exec_id"), F.col("_metadata.file_block_start").alias("_split")]
    # The ids rise by one within a split, as a task reads it in one go.
    lines = stored_copy(raw.select(*split, F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")), "log-lines")
    splits = lines.groupBy("exec_id", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("exec_id").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = lines.join(splits, ["exec_id", "_split"])
    tagged = F.substring("line", 1, 8).isin("[stderr]", "[stdout]")
    stream = F.when(F.startswith("line", F.lit("[stderr]")), "stderr").otherwise("stdout")
    text = F.when(tagged, F.expr("substring(line, 9)")).otherwise(F.col("line"))
    return numbered.select("exec_id", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), stream.alias("stream"), text.alias("text"))


def text_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
