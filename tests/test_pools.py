"""Returns of the rotated pools."""

import datetime as dt

import pytest

from factorlake.operators import performance as perf
from factorlake.plans import selection_jobs as sj


def test_drawdown_falls_from_the_highest_value(spark):
    days = [("s", dt.date(2020, 1, 1), dt.date(2020, 2, 1 + i), r, 0.0) for i, r in enumerate((0.1, -0.1, -0.1, 0.05))]
    row = perf.track_record(spark.createDataFrame(
        days, "remarks string, select_dt date, date date, r double, b double")).first()
    assert (row.year, row.days, row.benchmark_return, row.benchmark_drawdown) == (2020, 4, 0, 0)
    assert row.pool_return == pytest.approx(-0.06445) and row.drawdown == pytest.approx(0.19)


def test_a_pool_equal_to_its_top_list_gains_nothing(spark, small):
    pools = sj.pool_performance(spark, small).collect()
    top = {(r.remarks, r.select_dt): r for r in sj.performance_report(spark, small).collect()}
    assert len(pools) == len(top) > 0
    for row in pools:
        best = top[row.remarks, row.select_dt]
        assert row.pool_gain == pytest.approx(row.cum_returns_1m - best.cum_returns_1m, abs=1e-8)
        if set(row.select_code) == set(best.select_code):
            assert row.pool_gain == 0
