"""Session helpers: a local session for tests and shared folders for written tables.

Jobs that write (loads, staged files, stream checkpoints) put their output under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared storage on a
cluster, so a lost executor never loses a written table.  Only when the setting is unset
(a laptop or a test) do we fall back to a folder below ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "panelops.store.dir"


def local_session(cpus: int | str = "*", shuffle_partitions: int = 8, app: str = "panelops") -> SparkSession:
    """A local session configured as the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set below the warehouse only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    base = spark.conf.get("spark.sql.warehouse.dir")
    sc.setCheckpointDir(_join(base, "_panelops_checkpoints"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder for tables written by the end-to-end jobs."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit
    return _join(checkpoint_root(spark), "panelops_store")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the store root for one run of a job."""
    return _join(store_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
