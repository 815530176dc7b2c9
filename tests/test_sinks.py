"""Loads and upserts: computed once, only touched days rewritten, interrupted work finished."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from panelops.session import fresh_folder
from panelops.sources import files, sinks

D = [dt.date(2024, 1, d) for d in range(1, 4)]
SCHEMA = "code string, date date, v int"


def files_of(spark, path, day):
    return {name for name, *_ in files.list_files(spark, f"{path}/date={day}")}


def rows(df):
    return sorted((r.code, r.date, r.v) for r in df.collect())


def test_a_load_computes_its_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(v):
        calls.add(1)
        return v

    df = spark.createDataFrame([("a", D[0], 1), ("b", D[1], 2), ("c", D[1], 3), ("d", None, 4)], SCHEMA).withColumn("v", counted("v"))
    path = fresh_folder(spark, "once")
    report = sorted((str(r.date), r.incoming_rows, r.stored_rows) for r in sinks.replace_partitions(df, path).collect())
    assert report == [("2024-01-01", 1, 1), ("2024-01-02", 2, 2), ("None", 1, 1)]
    assert calls.value == 4


def test_an_upsert_leaves_other_days_alone(spark):
    path = fresh_folder(spark, "upsert")
    sinks.upsert_days(path, spark.createDataFrame([("a", D[0], 1), ("a", D[1], 2), ("b", D[1], 3)], SCHEMA), ["code", "date"])
    before = files_of(spark, path, D[0]), files_of(spark, path, D[1])
    sinks.upsert_days(path, spark.createDataFrame([("a", D[1], 9), ("c", D[2], 4)], SCHEMA), ["code", "date"])
    assert rows(spark.read.parquet(path)) == [("a", D[0], 1), ("a", D[1], 9), ("b", D[1], 3), ("c", D[2], 4)]
    assert files_of(spark, path, D[0]) == before[0] and files_of(spark, path, D[1]) != before[1]
    sinks.upsert_days(path, spark.createDataFrame([], SCHEMA), ["code", "date"])
    assert spark.read.parquet(path).count() == 4


def test_an_interrupted_upsert_is_finished_by_the_next(spark, monkeypatch):
    path = fresh_folder(spark, "interrupted")
    sinks.upsert_days(path, spark.createDataFrame([("a", D[0], 1), ("b", D[0], 2)], SCHEMA), ["code", "date"])
    with monkeypatch.context() as patch:
        def lost(*args):
            raise RuntimeError("lost")

        patch.setattr(sinks, "replace_partitions", lost)
        with pytest.raises(RuntimeError):
            sinks.upsert_days(path, spark.createDataFrame([("a", D[0], 5)], SCHEMA), ["code", "date"])
    assert json.loads(files.read_text(spark, f"{path}/{sinks.PENDING_POINTER}"))["by"] == "date"
    sinks.upsert_days(path, spark.createDataFrame([("c", D[1], 3)], SCHEMA), ["code", "date"])
    assert rows(spark.read.parquet(path)) == [("a", D[0], 5), ("b", D[0], 2), ("c", D[1], 3)]
