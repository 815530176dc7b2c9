"""Cell equality rules, key tagging and the identical flag of the table comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelops.operators import reconcile

INF = float("inf")
NAN = float("nan")
SCHEMA = "code string, date date, v double, seq bigint"
D = dt.date(2024, 5, 21)


def _diff_pairs(spark, pairs, rtol):
    formal = spark.createDataFrame([(f"c{i}", D, f, 1) for i, (f, _) in enumerate(pairs)], SCHEMA)
    test = spark.createDataFrame([(f"c{i}", D, t, 1) for i, (_, t) in enumerate(pairs)], SCHEMA)
    cells = reconcile.diff_cells(formal, test, ["code", "date"], ["seq"], rtol=rtol)
    return {r.code for r in cells.collect()}


def test_tolerance_is_relative_to_test_value(spark):
    bad = _diff_pairs(spark, [(90.0, 100.0), (100.0, 90.0)], 0.1)
    assert bad == {"c1"}


def test_missing_and_infinite_values(spark):
    pairs = [(NAN, None), (None, None), (1.0, NAN), (1.0, INF), (INF, INF), (-INF, INF), (None, 1.0)]
    bad = _diff_pairs(spark, pairs, 0.5)
    assert bad == {"c2", "c3", "c5", "c6"}


def test_repeated_key_on_both_sides_is_not_identical(spark):
    rows = [("a", D, 1.0, 1), ("a", D, 1.0, 2), ("b", D, 2.0, 3)]
    formal = spark.createDataFrame(rows, SCHEMA)
    test = spark.createDataFrame(rows, SCHEMA)
    s = reconcile.compare(formal, test, ["code", "date"], ["seq"], "date")["summary"].first()
    assert (s.formal_dups, s.test_dups, s.diff_cells, s.identical) == (1, 1, 0, False)


def test_unique_table_is_identical_to_itself(spark):
    rows = [(f"c{i}", D + dt.timedelta(days=i % 3), float(i), i) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    summary = reconcile.compare(df, df, ["code", "date"], ["seq"], "date")["summary"]
    assert summary.where(~F.col("identical")).count() == 0


def test_null_keys_match_each_other(spark):
    formal = spark.createDataFrame([(None, D, 1.0, 1)], SCHEMA)
    test = spark.createDataFrame([(None, D, 1.0, 1), ("x", D, 1.0, 2)], SCHEMA)
    sides = sorted(r.side for r in reconcile.diff_keys(formal, test, ["code", "date"]).collect())
    assert sides == ["both", "right_only"]


def test_snapshot_diff_then_apply_converges(spark):
    cur = spark.createDataFrame([("SH", "1", "a"), ("SH", "2", "b"), ("SZ", "3", "c")], "exchange_id string, instrument_id string, instrument_name string")
    new = spark.createDataFrame([("SH", "2", "B"), ("SZ", "3", "c"), ("SZ", "4", "d")], cur.schema)
    keys = ["exchange_id", "instrument_id"]
    ins, dels = reconcile.snapshot_diff(new, cur, keys)
    assert sorted(r.instrument_id for r in ins.collect()) == ["4"]
    assert sorted(r.instrument_id for r in dels.collect()) == ["1"]
    from panelops.sources.sinks import apply_snapshot_diff

    applied = apply_snapshot_diff(cur, ins, dels, keys)
    again_ins, again_dels = reconcile.snapshot_diff(new, applied, keys)
    assert again_ins.count() == 0 and again_dels.count() == 0
