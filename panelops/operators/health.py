"""Table health: trailing-median baselines, count anomalies and the monitor-by-day matrix.

Snapshots hold one stored row count per monitor and day, so one monitor holds at most one
row per calendar day of its history.  Every window here is partitioned by ``monitor_id``
and its partitions are therefore bounded by the length of the history, not by data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.functions import labels
from panelops.operators.calendar import flag_expected

DEFAULT_WINDOW = 20
DEFAULT_MIN_SAMPLES = 5
SMALL_TABLE_ROWS = 1000
SMALL_TABLE_MIN_DEVIATION = 0.5
SMALL_TABLE_MIN_GAP = 100


def monitor_settings(monitors: DataFrame) -> DataFrame:
    """Per monitor: normalised frequency, window, minimum samples and threshold."""
    freq = labels.monitor_frequency(F.col("frequency"))
    return monitors.select(
        "monitor_id",
        "group_id",
        "enabled",
        F.coalesce(F.col("anomaly_check_enabled"), F.lit(False)).alias("check_enabled"),
        freq.alias("freq"),
        F.when(F.col("anomaly_window_size") > 0, F.col("anomaly_window_size")).otherwise(F.lit(DEFAULT_WINDOW)).alias("win"),
        F.when(F.col("anomaly_min_samples") > 0, F.col("anomaly_min_samples")).otherwise(F.lit(DEFAULT_MIN_SAMPLES)).alias("min_samples"),
        labels.effective_threshold(F.col("anomaly_threshold_pct"), freq).alias("threshold"),
    )


def dedup_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per ``(monitor_id, date)``; repeated keys keep the latest check."""
    w = Window.partitionBy("monitor_id", "date").orderBy(
        F.col("checked_at").desc_nulls_last(), F.col("row_count").desc_nulls_last()
    )
    # Hash partitioning by monitor alone also satisfies this window's (monitor, date)
    # clustering and the per-monitor baseline windows after it: one shuffle in all.
    by_monitor = snapshots.repartition("monitor_id")
    return by_monitor.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _median_of_sorted(s: Column) -> Column:
    n = F.size(s)
    mid_hi = F.element_at(s, (n / 2 + 1).cast("int"))
    odd = F.element_at(s, (F.floor(n / 2) + 1).cast("int"))
    mid_lo = F.element_at(s, (n / 2).cast("int"))
    # Counts are positive, so an arithmetic shift is the floor of half the middle pair's sum.
    return F.when(n % 2 == 1, odd).otherwise(F.shiftright(mid_lo + mid_hi, 1)).cast("bigint")


def trailing_baselines(snapshots: DataFrame, settings: DataFrame, max_window: int) -> DataFrame:
    """Attach ``samples`` and ``baseline`` to every snapshot.

    Samples are the newest ``win`` snapshots of the same monitor with an earlier date,
    status ``success`` and a positive count.  A first window numbers qualifying rows; a
    second, value-based window over that number collects exactly the last ``max_window``
    qualifying counts before each row, whatever lies between them.  Each monitor then
    keeps its own last ``win``.  ``max_window`` is the largest window of any monitor.
    """
    q = ((F.col("status") == "success") & (F.col("row_count") > 0)).cast("int")
    by_date = Window.partitionBy("monitor_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = snapshots.join(settings, "monitor_id").withColumn("_q", q)
    s = s.withColumn("_prior", F.sum("_q").over(by_date) - F.col("_q"))
    frame = Window.partitionBy("monitor_id").orderBy("_prior").rangeBetween(-int(max_window), -1)
    s = s.withColumn("_arr", F.collect_list(F.when(F.col("_q") == 1, F.col("row_count"))).over(frame))
    n_all = F.size("_arr")
    last_n = F.slice("_arr", F.greatest(n_all - F.col("win") + 1, F.lit(1)), F.col("win"))
    s = s.withColumn("_samples", F.array_sort(last_n))
    s = s.withColumn("samples", F.size("_samples").cast("int"))
    s = s.withColumn(
        "baseline", F.when(F.col("samples") >= F.col("min_samples"), _median_of_sorted(F.col("_samples")))
    )
    return s.drop("_q", "_prior", "_arr", "_samples")


def max_window(settings: DataFrame) -> int:
    """The largest effective window of any monitor (a one-row configuration scalar)."""
    v = settings.agg(F.max("win")).first()[0]
    return int(v) if v is not None else DEFAULT_WINDOW


def count_baselines(snapshots: DataFrame, monitors: DataFrame) -> DataFrame:
    """``(monitor_id, date, samples, baseline)`` for snapshots of known monitors."""
    settings = monitor_settings(monitors)
    snaps = dedup_snapshots(snapshots)
    out = trailing_baselines(snaps, settings, max_window(settings))
    return out.select("monitor_id", "date", "samples", "baseline")


def flag_count_anomalies(df: DataFrame) -> DataFrame:
    """Deviation and anomaly flag from ``row_count``, ``baseline`` and ``threshold``.

    Tables with a baseline of at least 1000 rows are anomalous when the deviation reaches
    the threshold; smaller tables need at least 50% and a gap of at least 100 rows.
    """
    cnt = F.col("row_count")
    base = F.col("baseline")
    dev = F.when(base.isNotNull(), F.abs(cnt - base) / base)
    big = base >= SMALL_TABLE_ROWS
    anomaly = F.when(
        base.isNull(), F.lit(False)
    ).when(big, dev >= F.col("threshold")).otherwise(
        (dev >= F.greatest(F.col("threshold"), F.lit(SMALL_TABLE_MIN_DEVIATION))) & (F.abs(cnt - base) >= SMALL_TABLE_MIN_GAP)
    )
    return df.withColumn("deviation", dev.cast("double")).withColumn("anomaly", anomaly)


def health_matrix(snapshots: DataFrame, monitors: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monitor-by-day matrix for enabled monitors: raw and shown status, expected day,
    baseline, deviation and anomaly flag.

    Baselines look at every earlier snapshot of the monitor, whatever the requested range.
    """
    settings = monitor_settings(monitors)
    enabled = settings.where(F.col("enabled"))
    snaps = dedup_snapshots(snapshots)
    s = trailing_baselines(snaps, enabled, max_window(enabled))
    checked = F.col("check_enabled") & (F.col("row_count") > 0)
    s = s.withColumn("samples", F.when(checked, F.col("samples")).otherwise(F.lit(0)).cast("int"))
    s = s.withColumn("baseline", F.when(checked, F.col("baseline")).cast("bigint"))
    s = flag_count_anomalies(s)
    s = flag_expected(s, calendar, "date", "freq")
    raw = F.col("status")
    shown = (
        F.when((raw == "zero") & (F.col("row_count") == 0) & ~F.col("expected"), F.lit("success"))
        .when((raw == "success") & F.col("anomaly") & F.col("expected"), F.lit("zero"))
        .otherwise(raw)
    )
    return s.select(
        "monitor_id",
        "date",
        F.when(F.col("row_count") == -1, F.lit(None)).otherwise(F.col("row_count")).cast("bigint").alias("row_count"),
        raw.alias("raw_status"),
        shown.alias("status"),
        "expected",
        "samples",
        "baseline",
        "deviation",
        "anomaly",
    )


def active_monitors(monitors: DataFrame, known_groups: list[str], excluded_databases: list[str], monitor_id=None, table_name=None, database=None) -> DataFrame:
    """Monitors eligible for counting: enabled, in a known enabled group, database not excluded."""
    m = monitors.where(F.col("enabled") & F.col("group_id").isin(list(known_groups)))
    if excluded_databases:
        m = m.where(~F.col("database").isin(list(excluded_databases)))
    for col, value in (("monitor_id", monitor_id), ("table_name", table_name), ("database", database)):
        if value is not None:
            m = m.where(F.col(col) == value)
    return m.select("monitor_id", "database", "table_name", labels.monitor_frequency(F.col("frequency")).alias("frequency"))


def group_monitor_counts(groups: DataFrame, monitors: DataFrame) -> DataFrame:
    """Monitors and enabled monitors per group, known groups with none included.

    ``groups`` has ``group_id`` and ``sort_order``; other group ids found among the monitors
    are added with a null sort order.
    """
    per_group = monitors.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.count("*").alias("n_monitors"), F.count_if(F.col("enabled")).alias("n_enabled")
    )
    g = groups.select("group_id", F.col("sort_order").cast("int"))
    others = per_group.select("group_id").join(g, "group_id", "left_anti").withColumn("sort_order", F.lit(None).cast("int"))
    all_groups = g.unionByName(others)
    return all_groups.join(per_group, "group_id", "left").select(
        "group_id",
        "sort_order",
        F.coalesce("n_monitors", F.lit(0)).cast("bigint").alias("n_monitors"),
        F.coalesce("n_enabled", F.lit(0)).cast("bigint").alias("n_enabled"),
    )


def search_catalog(df: DataFrame, keyword: str, cols: list[str], enabled: bool | None = None) -> DataFrame:
    """Rows where any of ``cols`` contains ``keyword`` literally, case ignored."""
    kw = F.lit(keyword.lower())
    cond = None
    for c in cols:
        hit = F.coalesce(F.lower(F.col(c)).contains(kw), F.lit(False))
        cond = hit if cond is None else cond | hit
    out = df.where(cond)
    if enabled is not None:
        out = out.where(F.col("enabled") == F.lit(enabled))
    return out


def group_day_summary(matrix: DataFrame, monitors: DataFrame) -> DataFrame:
    """Per group and day: monitored tables shown zero, failed, anomalous, and expected but empty."""
    m = matrix.join(monitors.select("monitor_id", "group_id"), "monitor_id", "left")
    return m.groupBy("group_id", "date").agg(
        F.count("*").alias("n_monitors"),
        F.count_if(F.col("status") == "zero").alias("n_zero"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("anomaly")).alias("n_anomalies"),
        F.count_if(F.col("expected") & (F.col("raw_status") == "zero")).alias("n_expected_missing"),
    )
