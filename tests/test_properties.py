"""Properties: results do not depend on how the data is partitioned, a repeated day load
changes nothing, and a diff applied then diffed again is empty."""

from __future__ import annotations

import pytest

from panelops.operators import reconcile
from panelops.plans import bars, health, runs
from panelops.session import fresh_folder
from panelops.sources import sinks
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("job", [health.table_health, runs.task_day_coverage, bars.resample_minute_bars], ids=lambda j: j.__name__)
def test_result_does_not_depend_on_shuffle_partitions(spark, job):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of_spark(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_repeated_day_load_changes_nothing(spark):
    root = data_dir("sf0.001")
    target = fresh_folder(spark, "bars-twice")
    first = bars.load_daily_bars(spark, root, target)
    once = rows_of_spark(spark.read.parquet(target))
    second = bars.load_daily_bars(spark, root, target)
    assert rows_of_spark(spark.read.parquet(target)) == once
    assert rows_of_spark(first) == rows_of_spark(second)


def test_diff_then_apply_then_diff_is_empty(spark):
    root = data_dir("sf0.001")
    clean = bars.clean_daily(spark, root).select("code", "date", "close")
    current = clean.where("date < '2024-03-01'")
    new = clean.where("date >= '2024-02-01'")
    keys = ["code", "date"]
    inserts, deletes = reconcile.snapshot_diff(new, current, keys)
    applied = sinks.apply_snapshot_diff(current, inserts, deletes, keys)
    again_inserts, again_deletes = reconcile.snapshot_diff(new, applied, keys)
    assert again_inserts.count() == 0 and again_deletes.count() == 0
    assert reconcile.compare(applied, new, keys, [], "date")["summary"].where("NOT identical").count() == 0
