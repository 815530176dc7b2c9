"""Research inputs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from panelops.operators import factors
from panelops.plans import research as jobs
from panelops.plans import research_sql as sql
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("attach_vwap_series", jobs.attach_vwap_series, sql.ATTACH_VWAP_SERIES_SQL),
    ("daily_price_factors", jobs.daily_price_factors, sql.DAILY_PRICE_FACTORS_SQL),
    ("vendor_data_gaps", jobs.vendor_data_gaps, sql.VENDOR_DATA_GAPS_SQL),
    ("factor_rank_ic", jobs.factor_rank_ic, sql.FACTOR_RANK_IC_SQL),
    ("index_member_returns", jobs.index_member_returns, sql.INDEX_MEMBER_RETURNS_SQL),
    ("point_in_time_panel", jobs.point_in_time_panel, sql.POINT_IN_TIME_PANEL_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name, job, query):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), query)


def test_correlation_is_null_where_closes_or_volumes_do_not_vary(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(12)]
    series = {"flat": (lambda i: 7.1, lambda i: 100.0 + i), "still": (lambda i: 7.1 + i, lambda i: 0.0), "both": (lambda i: 7.0 + i, lambda i: 100.0 - i)}
    rows = [(code, d, 7.0, 7.0, close(i), volume(i)) for code, (close, volume) in series.items() for i, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "code string, date date, open double, prev_close double, close double, volume double")
    got = {(r.code, r.date): r.corr_price_volume_prior10 for r in factors.price_factors(daily).collect()}
    assert len(got) == 36
    assert {k for k, v in got.items() if v is not None} == {("both", days[10]), ("both", days[11])}
    assert got["both", days[10]] == pytest.approx(-1)


def test_rank_correlation_is_null_where_factors_or_returns_are_equal(spark):
    values = {dt.date(2024, 1, 1): ([1.0, 1.0, 1.0], [0.1, 0.2, 0.3]), dt.date(2024, 1, 2): ([1.0, 2.0, 3.0], [0.1, 0.1, 0.1]), dt.date(2024, 1, 3): ([1.0, 2.0, 3.0], [0.1, 0.2, 0.3])}
    found = spark.createDataFrame([(f"c{i}", d, x) for d, (xs, _) in values.items() for i, x in enumerate(xs)], "code string, date date, f double")
    returns = spark.createDataFrame([(f"c{i}", d, y) for d, (_, ys) in values.items() for i, y in enumerate(ys)], "code string, date date, forward_return double")
    got = sorted(tuple(r) for r in factors.rank_correlations(found, ["f"], returns).collect())
    assert got == [(d, "f", 3, ic) for d, ic in zip(values, [None, None, 1.0])]
