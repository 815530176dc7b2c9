"""Staging clean data as one compressed Parquet file per day: ``<root>/<YYYY>/<YYYYMMDD>.parquet``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelops.sources import files
from panelops.sources.scans import staged_files

MODES = ("skip", "overwrite", "error")


def stage_by_day(df: DataFrame, root: str, date_col: str = "date", if_exists: str = "skip", scratch: str | None = None) -> list[str]:
    """Write each day of ``df`` as one Snappy Parquet file named by the day.

    A day whose file already exists is skipped, overwritten or an error, as chosen.  Rows
    are shuffled by day so each day is written by exactly one task, then the task output is
    moved into place.  Returns the day stems written.
    """
    if if_exists not in MODES:
        raise ValueError(f"if_exists must be one of {MODES}")
    spark = df.sparkSession
    existing = {stem for stem, _ in staged_files(spark, root)}
    stems = F.date_format(F.col(date_col), "yyyyMMdd")
    if existing and if_exists == "error":
        clash = df.where(stems.isin(sorted(existing))).limit(1).collect()
        if clash:
            raise FileExistsError(f"day {clash[0][date_col]} is already staged under {root}")
    todo = df.where(~stems.isin(sorted(existing))) if (existing and if_exists == "skip") else df
    # A new, uniquely named folder of this run (below ``scratch`` when one is given): the
    # only thing this function ever deletes.
    work = f"{(scratch or root).rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    staged = todo.withColumn("_stem", stems)
    (
        staged.repartition("_stem")
        .write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy("_stem")
        .parquet(work)
    )
    written = []
    for name, full, is_dir, _ in files.list_dir(spark, work):
        if not is_dir or not name.startswith("_stem="):
            continue
        stem = name.split("=", 1)[1]
        parts = [p for n, p, _ in files.list_files(spark, full) if n.endswith(".parquet")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for day {stem}, found {len(parts)}")
        dest = f"{root.rstrip('/')}/{stem[:4]}/{stem}.parquet"
        files.replace_file(spark, parts[0], dest)
        written.append(stem)
    files.delete_own(spark, work)
    return sorted(written)


def read_staged(spark, root: str) -> DataFrame:
    """All staged day files under ``root``."""
    paths = [p for _, p in staged_files(spark, root)]
    return spark.read.parquet(*sorted(paths))
