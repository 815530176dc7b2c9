"""Conditions of monitors: one scan for all, and a bad one fails alone."""

from __future__ import annotations

import datetime as dt

from panelops.operators.counts import CountedTable
from panelops.plans import health
from panelops.session import fresh_folder

D = [dt.date(2024, 1, d) for d in range(1, 6)]  # Monday to Friday


def test_each_monitor_counts_under_its_own_condition(spark):
    rows = [("600001", D[0], "1"), ("000001", D[0], "2"), ("600001", D[1], "x"), (None, D[1], "3")]
    calls = []

    def read():
        calls.append(1)
        return spark.createDataFrame(rows, "code string, date date, v string")

    monitors = spark.createDataFrame(
        [
            ("all", "t", "daily", None), ("blank", "t", "daily", "  "), ("six", "t", "daily", "code like '6%'"), ("weekly", "t", "weekly", "code = 'none'"),
            ("cast", "t", "daily", "cast(v as int) > 0"), ("column", "t", "daily", "missing > 0"), ("number", "t", "daily", "1 + 1"), ("total", "t", "daily", "count(*) > 0"),
            ("two", "t", "daily", "true; drop table t"), ("comment", "t", "daily", "true -- all"), ("gone", "absent", "daily", None),
        ],
        "monitor_id string, source string, frequency string, condition string",
    )
    calendar = spark.createDataFrame([(d,) for d in D], "trade_date date")
    target = fresh_folder(spark, "monitor-counts")
    for _ in range(2):  # counting again changes nothing
        stored = health.count_monitors(monitors, [CountedTable("t", read, "date")], calendar, target, "2024-01-01", "2024-01-05")
    found: dict[str, list] = {}
    for r in stored.orderBy("date").collect():
        found.setdefault(r.monitor_id, []).append((r.row_count, r.status))
        assert (r.error_message is not None) == (r.status == "failed")
    ok, zero = "success", "zero"
    assert found["all"] == found["blank"] == [(2, ok), (2, ok), (0, zero), (0, zero), (0, zero)]
    assert found["six"] == [(1, ok), (1, ok), (0, zero), (0, zero), (0, zero)]
    assert found["weekly"] == [(0, ok)] * 4 + [(0, zero)]
    for name in ("cast", "column", "number", "total", "two", "comment", "gone"):
        assert found[name] == [(-1, "failed")] * 5, name
    assert len(calls) == 2
