"""Selection and performance jobs against their reference SQL."""

import pytest

from factorlake.plans import selection_jobs as sj
from tests.oracle import assert_same

PERIOD = ("remarks", "select_dt")
CASES = [
    ("rebalance_periods", sj.rebalance_periods, sj.REBALANCE_PERIODS_SQL, ("month",)),
    ("rebalance_snapshots", sj.rebalance_snapshots, sj.REBALANCE_SNAPSHOTS_SQL, ("month",)),
    ("membership_asof", sj.membership_asof, sj.MEMBERSHIP_ASOF_SQL, ("index_name", "date", "code")),
    ("eligible_candidates", sj.eligible_candidates, sj.ELIGIBLE_CANDIDATES_SQL, ("remarks", "select_dt", "code")),
    ("top_picks", sj.top_picks, sj.TOP_PICKS_SQL, PERIOD),
    ("holding_returns", sj.holding_returns, sj.HOLDING_RETURNS_SQL, ("remarks", "select_dt", "code", "date")),
    ("portfolio_returns", sj.portfolio_returns, sj.PORTFOLIO_RETURNS_SQL, ("remarks", "select_dt", "date")),
    ("period_return", sj.period_return, sj.PERIOD_RETURN_SQL, PERIOD),
    ("excess_return", sj.excess_return, sj.EXCESS_RETURN_SQL, PERIOD),
    ("max_drawdown", sj.max_drawdown, sj.MAX_DRAWDOWN_SQL, PERIOD),
    ("information_ratio", sj.information_ratio, sj.INFORMATION_RATIO_SQL, PERIOD),
    ("calmar_ratio", sj.calmar_ratio, sj.CALMAR_RATIO_SQL, PERIOD),
    ("sharpe_ratio", sj.sharpe_ratio, sj.SHARPE_RATIO_SQL, PERIOD),
    ("win_ratio", sj.win_ratio, sj.WIN_RATIO_SQL, PERIOD),
    ("annualized_return", sj.annualized_return, sj.ANNUALIZED_RETURN_SQL, PERIOD),
    ("equity_curve", sj.equity_curve, sj.EQUITY_CURVE_SQL, ("remarks", "select_dt", "date")),
    ("performance_report", sj.performance_report, sj.PERFORMANCE_REPORT_SQL, PERIOD),
    ("rotate_pools", sj.rotate_pools, sj.ROTATE_POOLS_SQL, PERIOD),
    ("roc_auc", sj.roc_auc, sj.ROC_AUC_SQL, ("select_dt",)),
    ("precision_at_cut", sj.precision_at_cut, sj.PRECISION_AT_CUT_SQL, ("select_dt",)),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_selection_matches_sql(spark, small, name, job, sql, key):
    assert assert_same(job(spark, small), sql, small, key=key) > 0


def test_rotation_matches_sql_on_odd_tables(spark, odd):
    assert assert_same(sj.rotate_pools(spark, odd), sj.ROTATE_POOLS_SQL, odd, key=PERIOD) > 0
