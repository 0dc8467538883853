"""Market-state jobs against their reference SQL on the odd tables."""

import pytest

from factorlake.plans import market_jobs as mj
from tests.oracle import assert_same

CASES = [
    ("annualized_volatility", mj.annualized_volatility, mj.ANNUALIZED_VOLATILITY_SQL, ("code", "date")),
    ("volatility_flags", mj.volatility_flags, mj.VOLATILITY_FLAGS_SQL, ("code", "date")),
    ("market_liquidity", mj.market_liquidity, mj.MARKET_LIQUIDITY_SQL, ("date",)),
    ("market_breadth", mj.market_breadth, mj.MARKET_BREADTH_SQL, ("date",)),
    ("industry_breadth", mj.industry_breadth, mj.INDUSTRY_BREADTH_SQL, ("date", "industry")),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_market_matches_sql(spark, odd, name, job, sql, key):
    assert assert_same(job(spark, odd), sql, odd, key=key) > 0

