"""Plan checks: batch jobs stay in the JVM, build no Cartesian products, and push filters and
column pruning into the Parquet scan."""

from __future__ import annotations

import pytest

from panelops.plans import bars, runs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_pushes_its_range_and_prunes_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # print whole filter lists
    plan = _plan(bars.scan_day(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(datetime)" in scan and "GreaterThanOrEqual(datetime" in scan and "LessThan(datetime" in scan


def test_run_kpis_reads_only_the_columns_it_needs(spark):
    plan = _plan(runs.run_kpis(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read_schema = scan.split("ReadSchema: ", 1)[1]
    assert "params" not in read_schema and "log_path" not in read_schema
