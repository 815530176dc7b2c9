"""Panel and feed jobs against their reference SQL, plus the quarantine order and conflicts."""

from __future__ import annotations

import datetime as dt

import pytest

from panelops.operators import feeds, panels
from panelops.plans import feeds as jobs
from panelops.plans import feeds_sql as sql
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("panel_to_long", jobs.panel_to_long, sql.PANEL_TO_LONG_SQL),
    ("ingest_metric_panels", jobs.ingest_metric_panels, sql.INGEST_METRIC_PANELS_SQL),
    ("indicator_feed_failures", jobs.indicator_feed_failures, sql.INDICATOR_FEED_FAILURES_SQL),
    ("ingest_indicators", jobs.ingest_indicators, sql.INGEST_INDICATORS_SQL),
    ("ingest_wide_indicators", jobs.ingest_wide_indicators, sql.INGEST_WIDE_INDICATORS_SQL),
    ("ingest_cross_sections", jobs.ingest_cross_sections, sql.INGEST_CROSS_SECTIONS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, query):
    root = data_dir(scale)
    try:
        got = job(spark, root)
    except panels.ConflictingRowsError:
        # A key repeated with different values must stop the load; the odd tables hold some.
        con = duck(root)
        n = con.execute(
            "SELECT count(*) FROM (SELECT order_book_id, date FROM (SELECT DISTINCT * FROM panel_feed) GROUP BY ALL HAVING count(*) > 1)"
        ).fetchone()[0]
        assert name == "ingest_metric_panels" and n > 0
        return
    assert_same(got, duck(root), query)


BATCH = "rule string, symbol string, request_date date, ErrorCode int, Codes array<string>, Fields array<string>, Times array<date>, Data array<array<double>>, seq bigint, start date"


def test_quarantine_order(spark):
    d = dt.date(2024, 5, 20)
    old = dt.date(2024, 5, 1)
    rows = [
        ("r", "a", d, 5, ["a"], ["F"], [old], [[1.0]], 1, d),  # nothing new: dropped before the error code
        ("r", "a", d, 5, ["a"], ["F"], [d], [[1.0]], 2, d),
        ("r", "a", d, 0, ["a"], ["F"], [d], [], 3, d),
        ("r", "a", d, 0, ["a"], ["F", "G"], [d], [[1.0]], 4, d),
        ("r", "a", d, 0, ["a", "b"], ["F"], [d], [[1.0]], 5, d),
        ("r", "a", d, 0, ["a"], ["F"], [d], [[1.0]], 6, d),
    ]
    df = spark.createDataFrame(rows, BATCH)
    got = {r.seq: (r.outcome, r.error_code) for r in feeds.classify_batches(df).collect()}
    assert got == {1: ("dropped", None), 2: ("failed", "5"), 3: ("failed", "NONE!"), 4: ("failed", "0"), 5: ("failed", "0"), 6: ("good", None)}
