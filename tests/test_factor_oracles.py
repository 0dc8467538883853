"""Per-stock factor jobs against their reference SQL on the small and odd tables."""

import pytest

from factorlake.plans import factor_jobs as fj
from tests.oracle import assert_same

CASES = [
    ("price_factors", fj.price_factors, fj.PRICE_FACTORS_SQL),
    ("momentum", fj.momentum, fj.MOMENTUM_SQL),
    ("weighted_momentum", fj.weighted_momentum, fj.WEIGHTED_MOMENTUM_SQL),
    ("decayed_momentum", fj.decayed_momentum, fj.DECAYED_MOMENTUM_SQL),
    ("return_std", fj.return_std, fj.RETURN_STD_SQL),
    ("average_turnover", fj.average_turnover, fj.AVERAGE_TURNOVER_SQL),
    ("log_volatility", fj.log_volatility, fj.LOG_VOLATILITY_SQL),
    ("forward_return", fj.forward_return, fj.FORWARD_RETURN_SQL),
    ("rolling_beta", fj.rolling_beta, fj.ROLLING_BETA_SQL),
    ("rank_labels", fj.rank_labels, fj.RANK_LABELS_SQL),
    ("asof_fundamentals", fj.asof_fundamentals, fj.ASOF_FUNDAMENTALS_SQL),
    ("industry_zscore", fj.industry_zscore, fj.INDUSTRY_ZSCORE_SQL),
]

REPORT_CASES = [
    ("statement_factors", fj.statement_factors, fj.STATEMENT_FACTORS_SQL),
    ("fill_fundamentals", fj.fill_fundamentals, fj.FILL_FUNDAMENTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_factor_matches_sql(spark, odd, name, job, sql):
    assert assert_same(job(spark, odd), sql, odd, key=("code", "date")) > 0


@pytest.mark.parametrize("name,job,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_factor_matches_sql(spark, odd, name, job, sql):
    assert assert_same(job(spark, odd), sql, odd, key=("code", "report_date")) > 0
