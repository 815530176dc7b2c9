"""Rows must survive late arrival, damaged files, interrupted publishing and long histories."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from panelops.operators import calendar, catalog, runs
from panelops.plans import runs as run_plans
from panelops.plans import runs_sql
from panelops.session import fresh_folder
from panelops.sources import files, scans, sinks
from tests.conftest import assert_same, data_dir, duck

def only_file(spark, folder):
    return [p for n, p, _ in files.list_files(spark, folder) if n.endswith(".parquet")][0].removeprefix("file:")


def test_bulk_load_takes_each_file_whole_or_not_at_all(spark):
    folder = fresh_folder(spark, "bulk")
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"))
    for name, df in {
        "good": rows, "bad": rows, "same": rows, "type": rows.withColumn("id", F.col("id").cast("string")), "extra": rows.withColumn("y", F.lit(1)), "fewer": rows.select("id"), "empty": rows.limit(0)
    }.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}")
    bad = only_file(spark, f"{folder}/bad")
    with open(bad, "r+b") as f:
        f.seek(os.path.getsize(bad) // 2)
        f.write(b"\x00" * 5000)  # deliberately damaged for the test
    target = fresh_folder(spark, "bulk-target")
    for total in (600_000, 1_200_000):  # into a new table, then into the stored one
        report = {r.file.split("/")[-2]: (r.rows, r.status) for r in scans.bulk_load_folder(spark, folder, target, recursive=True).collect()}
        assert {n for n, r in report.items() if r == (200_000, "loaded")} == {"good", "same", "fewer"}
        assert {n for n, r in report.items() if r == (0, "skipped")} == {"bad", "type", "extra", "empty"}
        assert spark.read.parquet(target).agg(F.count("*"), F.count("x")).first()[:] == (total, total * 2 // 3)


def test_a_large_log_file_is_numbered_across_its_splits(spark, tmp_path):
    lines = [f"[stderr]{i}" if i % 7 == 0 else "" if i % 5 == 0 else f"line {i}\r" for i in range(20_000)]
    (tmp_path / "big.log").write_bytes(("\n".join(lines) + "\n").encode())
    (tmp_path / "small.log").write_bytes(b"[stdout] one\n\ntwo")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        found = [tuple(r) for r in scans.scan_log_lines(spark, str(tmp_path)).orderBy("exec_id", "line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    big = [("big", i + 1, "stderr", x[8:]) if x.startswith("[stderr]") else ("big", i + 1, "stdout", x) for i, x in enumerate(lines)]
    assert found == [*big, ("small", 1, "stdout", " one"), ("small", 2, "stdout", ""), ("small", 3, "stdout", "two")]


def test_a_broken_pointer_never_hides_stored_rows(spark):
    path = fresh_folder(spark, "pointer")
    sinks.upsert(spark, path, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    assert sinks.upsert(spark, path, spark.createDataFrame([(3, "c")], "k int, v string"), ["k"]).count() == 3
    files.write_text(spark, f"{path}/{sinks.CURRENT_POINTER}", "")
    with pytest.raises(ValueError, match="pointer"):
        sinks.upsert(spark, path, spark.createDataFrame([(4, "d")], "k int, v string"), ["k"])


def test_catalog_sync_spares_unlisted_databases(spark):
    rows = [("m1", "db1", "gone", "date", "date"), ("m2", "db2", "other", "date", "date")]
    stored = spark.createDataFrame(rows, "monitor_id string, database string, table_name string, date_column string, date_format string")
    stored = stored.withColumns({"enabled": F.lit(False), "anomaly_check_enabled": F.lit(False)})
    derived = spark.createDataFrame([("m3", "db1", "new", "day", "date")], "monitor_id string, database string, table_name string, date_column string, date_format string")
    assert {r.monitor_id for r in catalog.sync_monitors(derived, stored, ["db1"]).collect()} == {"m2", "m3"}
    assert {r.monitor_id for r in catalog.sync_monitors(derived, stored, []).collect()} == {"m1", "m2", "m3"}


def test_day_grid_over_thirty_years(spark):
    days = calendar.day_spine("1994-01-01", "2023-12-31")
    grid = calendar.attach_days(spark.range(2), days)
    assert grid.count() == 2 * 10957
    assert grid.agg(F.min("day"), F.max("day")).first()[:] == (datetime.date(1994, 1, 1), datetime.date(2023, 12, 31))


def test_json_objects_are_not_edge_lists(spark):
    edge = {"from": "a", "to": "b"}
    frame = spark.createDataFrame([(json.dumps(edge),), (json.dumps([edge]),), ("bad",)], "edges string")
    sizes = [r[0] for r in frame.select(F.size(runs.json_elements("edges", runs.EDGE_SCHEMA))).collect()]
    assert [n for n in sizes if n and n > 0] == [1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expanded_ranges_match_reference_sql(spark, scale):
    assert_same(run_plans.expand_trading_days(spark, data_dir(scale)), duck(data_dir(scale)), runs_sql.EXPAND_TRADING_DAYS_SQL)
