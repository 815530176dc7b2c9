"""Membership jobs against reference SQL; the list refresh against a step-by-step replay."""

from __future__ import annotations

import datetime as dt

import pytest
from panelops.plans import members_sql as sql
from panelops.session import fresh_folder
from panelops.sources import sinks


def _replay(lists: dict, dates: list) -> set:
    """Step-by-step refresh, written as the plain loop the chain resolution must equal."""
    out = set()
    current = lists.get(dates[0], {})
    for d in dates[1:]:
        new = lists.get(d, {})
        if not new:
            continue
        deletes = [k for k in current if k not in new]
        ratio = len(deletes) / len(current) if current else 0.0
        if len(deletes) <= 100 and ratio <= 0.2:
            current = new
        out |= {(d, k[0], k[1], v) for k, v in current.items()}
    return out


def test_empty_day_load_is_a_no_op(spark):
    target = fresh_folder(spark, "empty-load")
    empty = spark.createDataFrame([], "date date, code string")
    assert sinks.replace_partitions(empty, target, "date").count() == 0
    assert sinks.read_parquet_or_none(spark, target) is None
    rows = spark.createDataFrame([(dt.date(2024, 1, 2), "a")], "date date, code string")
    assert [tuple(r) for r in sinks.replace_partitions(rows, target, "date").collect()] == [(dt.date(2024, 1, 2), 1, 1)]
    assert sinks.replace_partitions(empty, target, "date").count() == 0
    assert spark.read.parquet(target).count() == 1
