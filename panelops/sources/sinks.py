"""Sinks: idempotent day loads, shadow writes, staged day files and versioned tables.

Parquet has no transactions, so:

* day loads use dynamic partition overwrite: only the days present in the input are
  replaced, other days are left alone, and an empty input changes nothing;
* upserts into a table partitioned by day rewrite only the days they touch;
* other keyed changes (upserts of small tables, diffs, cascading deletes) write a complete new
  *version* of the table and then publish it by writing a small pointer file.  Readers always see
  either the old or the new version.

There is a single writer per table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelops.session import checkpoint_root, fresh_folder
from panelops.sources import files

CURRENT_POINTER = "_CURRENT"


class LoadCheckError(RuntimeError):
    """Stored row counts differ from the input after a load."""


def day_counts(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.count("*").alias("rows"))


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared store and read back, so that it is computed once."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str = "date", write: bool = True) -> DataFrame:
    """Delete-then-insert of every ``by`` value present in ``df``, then a count check.

    The input is computed once: its rows are counted while they are written, and must be as many as
    the written partitions hold.  Returns ``(by, incoming_rows, stored_rows)`` per partition.  With
    ``write=False`` (a dry run) only the per-partition input counts are returned.  Empty input
    writes nothing and leaves every stored partition in place.
    """
    if not write:
        return day_counts(df, by).withColumnRenamed("rows", "incoming_rows")
    spark = df.sparkSession
    seen = Observation()
    # Observed behind the shuffle: tasks that write are counted once, however often they are tried.
    counted = df.hint("rebalance", by).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(by).isNull()).alias("unplaced"), F.to_json(F.collect_set(F.col(by).cast("string"))).alias("parts")
    )
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    found = seen.get
    parts = [F.lit(v).cast(df.schema[by].dataType) for v in json.loads(found["parts"] or "[]")]
    report_schema = StructType([df.schema[by], StructField("incoming_rows", LongType()), StructField("stored_rows", LongType())])
    if not found["rows"]:
        return spark.createDataFrame([], report_schema)
    stored = spark.read.parquet(path).where(F.col(by).isin(parts) | (F.col(by).isNull() & F.lit(found["unplaced"] > 0)))
    # Materialised: the caller sees these counts even after a later load rewrites the table.
    checkpoint_root(spark)
    report = day_counts(stored, by).checkpoint(eager=True)
    total = report.agg(F.sum("rows")).first()[0] or 0
    if total != found["rows"]:
        raise LoadCheckError(f"{found['rows']} rows were loaded into {path}, but its partitions hold {total}")
    return report.select(by, F.col("rows").alias("incoming_rows"), F.col("rows").alias("stored_rows"))


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when no data file was ever written there."""
    written = files.exists(spark, path) and any("=" in name or not name.startswith(("_", ".")) for name, *_ in files.list_dir(spark, path))
    return spark.read.parquet(path) if written else None


def append_rows(df: DataFrame, path: str) -> None:
    """Plain append without a key check."""
    df.write.mode("append").parquet(path)


SHADOW_SUFFIX = "_test"


def write_shadow(df: DataFrame, target_path: str, destination_path: str, by: str = "date") -> DataFrame:
    """Load ``df`` into the shadow copy of a target table only.

    ``destination_path`` must end in ``_test``; any other destination (including the target
    itself) is refused.  The shadow table takes the target's column names and types, is
    replaced by day and count-checked.  Returns the shadow table read back.
    """
    if not destination_path.rstrip("/").endswith(SHADOW_SUFFIX) or destination_path.rstrip("/") == target_path.rstrip("/"):
        raise ValueError(f"refusing to write {destination_path}: only '<target>{SHADOW_SUFFIX}' tables are allowed")
    spark = df.sparkSession
    target_schema = spark.read.parquet(target_path).schema
    ordered = target_schema.fieldNames()
    conformed = df.select(*[F.col(c) for c in ordered]).to(target_schema)
    replace_partitions(conformed, destination_path, by)
    return spark.read.parquet(destination_path).select(*ordered)


def sync_if_incomplete(spark: SparkSession, incoming: DataFrame, target_path: str, by: str = "date", force: bool = False) -> DataFrame:
    """Per ``by`` value: ``insert`` if the table is new, ``skip`` when stored and incoming
    counts are equal (unless forced), otherwise ``replace``; then loads only what is not
    skipped.  Returns ``(by, action, existing_rows, incoming_rows)``."""
    checkpoint_root(spark)
    # The plan reads the stored table, which the load below rewrites: materialise it first
    # (one row per day) in the shared checkpoint folder.
    plan = sync_plan(spark, incoming, target_path, by, force).checkpoint(eager=True)
    todo = plan.where(F.col("action") != "skip").select(by)
    rows = incoming.join(todo, by, "left_semi")
    if todo.limit(1).count():
        replace_partitions(rows, target_path, by)
    return plan


def sync_plan(spark: SparkSession, incoming: DataFrame, target_path: str | None, by: str = "date", force: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """The decisions of :func:`sync_if_incomplete` without writing anything."""
    inc = day_counts(incoming, by).withColumnRenamed("rows", "incoming_rows")
    if stored is None and target_path is not None and files.exists(spark, target_path):
        stored = spark.read.parquet(target_path)
    if stored is None:
        return inc.select(by, F.lit("insert").alias("action"), F.lit(0).cast("bigint").alias("existing_rows"), "incoming_rows")
    sto = day_counts(stored.join(inc.select(by), by, "left_semi"), by).withColumnRenamed("rows", "existing_rows")
    j = inc.join(sto, by, "left").withColumn("existing_rows", F.coalesce("existing_rows", F.lit(0)).cast("bigint"))
    action = F.when(~F.lit(force) & (F.col("existing_rows") == F.col("incoming_rows")), F.lit("skip")).otherwise(F.lit("replace"))
    return j.select(by, action.alias("action"), "existing_rows", "incoming_rows")


# ---------------------------------------------------------------- versioned tables

def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name, _, is_dir, _ in files.list_dir(spark, path):
        m = re.fullmatch(r"v(\d{8})", name)
        if is_dir and m:
            out.append(int(m.group(1)))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    text = files.read_text(spark, f"{path.rstrip('/')}/{CURRENT_POINTER}")
    if text is None:
        return None
    if not text.strip().isdigit():
        raise ValueError(f"the version pointer of {path} is damaged; its versions are {_versions(spark, path)}")
    return int(text.strip())


def _point(spark: SparkSession, pointer: str, text: str) -> None:
    """Move a complete file into place, so that no reader sees half a pointer."""
    fresh = f"{pointer}-{uuid.uuid4().hex}"
    files.write_text(spark, fresh, text)
    files.replace_file(spark, fresh, pointer)


def _switch(spark: SparkSession, path: str, version: int) -> None:
    """Point readers to ``version``."""
    _point(spark, f"{path.rstrip('/')}/{CURRENT_POINTER}", str(version))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The published version of a versioned table, or None if it has none yet."""
    v = current_version(spark, path)
    if v is None:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v{v:08d}")


def publish(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version and switch readers to it (single writer)."""
    spark = df.sparkSession
    known = _versions(spark, path)
    nxt = (max(known) + 1) if known else 1
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v{nxt:08d}")
    _switch(spark, path, nxt)
    return nxt


def publish_together(tables: dict[str, DataFrame], path: str) -> int:
    """Write several tables as one new version and switch readers to all of them at once:
    the pointer names the version only after every table is written."""
    spark = next(iter(tables.values())).sparkSession
    known = _versions(spark, path)
    nxt = (max(known) + 1) if known else 1
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v{nxt:08d}/{name}")
    _switch(spark, path, nxt)
    return nxt


def read_current_table(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """One table of the published version written by :func:`publish_together`."""
    v = current_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path.rstrip('/')}/v{v:08d}/{name}")


def merge_upsert(current: DataFrame | None, updates: DataFrame, keys: list[str], update_cols: list[str] | None = None) -> DataFrame:
    """Insert new keys; on a matched key change only ``update_cols`` (all non-key columns
    when None; an empty list keeps the stored row, i.e. insert-ignore).  ``updates`` must
    hold one row per key."""
    if current is None:
        return updates
    cols = current.columns
    if update_cols is None:
        update_cols = [c for c in cols if c not in keys]
    u = updates.select(*[F.col(c).alias(f"_u_{c}") for c in updates.columns]).withColumn("_u_present", F.lit(True))
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(u[f"_u_{k}"])
        cond = c if cond is None else cond & c
    j = current.withColumn("_c_present", F.lit(True)).join(u, cond, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(F.col("_c_present").isNotNull(), F.col(c)).otherwise(F.col(f"_u_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("_u_present").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            new_val = F.col(f"_u_{c}") if c in updates.columns else F.lit(None)
            out.append(F.when(F.col("_c_present").isNotNull(), F.col(c)).otherwise(new_val).alias(c))
    return j.select(*out)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], update_cols: list[str] | None = None) -> DataFrame:
    """Upsert ``updates`` into the versioned table at ``path`` and return the new version."""
    merged = merge_upsert(read_current(spark, path), updates, keys, update_cols)
    v = publish(merged, path)
    return spark.read.parquet(f"{path.rstrip('/')}/v{v:08d}")


PENDING_POINTER = "_PENDING"


def finish_upsert(spark: SparkSession, path: str) -> None:
    """Put the merged days of an interrupted upsert in place; does nothing if there are none."""
    pointer = f"{path.rstrip('/')}/{PENDING_POINTER}"
    text = files.read_text(spark, pointer)
    if text:
        pending = json.loads(text)
        replace_partitions(spark.read.parquet(pending["folder"]), path, pending["by"])
        _point(spark, pointer, "")


def upsert_days(path: str, updates: DataFrame, keys: list[str], by: str = "date", merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Upsert ``updates``, one row per key, into the table at ``path`` partitioned by ``by``, a key column.

    Only the partitions that ``updates`` touches are read and rewritten.  ``merge(stored, updates)`` gives
    their new content; without it, new rows take the place of stored rows of the same key.  Merged
    partitions are first written aside and named in a pointer file.  If the job is lost while they are moved into place,
    the next upsert (or :func:`finish_upsert`) does so, and no stored row is lost.
    """
    spark = updates.sparkSession
    finish_upsert(spark, path)
    fresh = stored_copy(updates, "upsert-rows")
    touched = [F.lit(r[0]) for r in fresh.select(by).distinct().collect()]  # days of one batch
    if not touched:
        return
    stored = read_parquet_or_none(spark, path)
    # A new table is merged too: the rule may change rows that meet no stored one.
    stored = fresh.limit(0) if stored is None else stored.where(F.col(by).isin(touched)).select(*fresh.columns)
    merged = merge(stored, fresh) if merge else stored.join(fresh, keys, "left_anti").unionByName(fresh)
    aside = fresh_folder(spark, "merged-days")
    merged.write.parquet(aside)
    _point(spark, f"{path.rstrip('/')}/{PENDING_POINTER}", json.dumps({"folder": aside, "by": by}))
    finish_upsert(spark, path)


def apply_snapshot_diff(current: DataFrame, inserts: DataFrame, deletes: DataFrame, keys: list[str]) -> DataFrame:
    """Delete by key, then insert: the new contents of a current-state list."""
    kept = current.join(deletes.select(*keys), keys, "left_anti")
    return kept.unionByName(inserts.select(*current.columns))
