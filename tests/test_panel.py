"""The daily panel equals the filled member bars joined to the market tables, built separately."""

from __future__ import annotations

import math


from factorlake.plans import ingest_jobs, market_jobs


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(float(a) - float(b)) < 1e-9


def test_panel_is_filled_members_joined_to_market_state(spark, small):
    panel = {(r.code, r.date): r for r in market_jobs.build_daily_panel(spark, small).collect()}
    assert len(panel) > 0
    weights = spark.read.parquet(f"{small}/index_weights.parquet")
    companies = spark.read.parquet(f"{small}/companies.parquet")
    members = {r[0].split(".")[0] for r in weights.select("con_code").distinct().collect()}
    listed = {r.ts_code.split(".")[0]: r.industry for r in companies.collect()}
    filled = [r for r in ingest_jobs.fill_suspensions(spark, small).collect()
              if r.code in members and r.code in listed]
    assert {(r.code, r.date) for r in filled} == set(panel)
    liquidity = {r.date: r for r in market_jobs.market_liquidity(spark, small).collect()}
    breadth = {r.date: r.mkt_volatility for r in market_jobs.market_breadth(spark, small).collect()}
    by_industry = {(r.date, r.industry): r.ind_volatility
                   for r in market_jobs.industry_breadth(spark, small).collect()}
    mood = {(r.code, r.date): r.grades for r in ingest_jobs.load_sentiment(spark, small).collect()}
    for f in filled:
        p = panel[(f.code, f.date)]
        assert (p.open, p.high, p.low, p.close, p.volume) == (f.open, f.high, f.low, f.close, f.volume)
        m = liquidity.get(f.date)
        for c in ("mkt_amount", "stk_fluidity0", "stk_fluidity1"):
            assert _same(getattr(p, c), None if m is None else getattr(m, c)), c
        assert _same(p.mkt_volatility, breadth.get(f.date))
        assert _same(p.ind_volatility, by_industry.get((f.date, listed[f.code])))
        want_mood = mood.get((f.code, f.date))
        assert _same(p.mood, 0.0 if want_mood is None else want_mood)
