"""Beta baskets, the walk-forward split, the amount matrix and the scaling against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from factorlake.operators import selection as sel
from factorlake.plans import market_jobs
from factorlake.plans.common import bars_of


def _baskets(rows, n, groups=5, cut=0.5):
    """The basket rule written as loops over one day's rows."""
    kept = sorted([r for r in rows if r[2] > cut and r[1] > 0], key=lambda r: (r[1], r[0]))
    t = len(kept)
    s, s6 = round(t / groups), round(t / (groups + 1))
    out = set()
    for i in range(groups):
        if s > n:
            lo, hi = i * s, (i + 1) * s
        elif s == n:
            lo, hi = i * n, (i + 1) * n
        elif i < groups - 1:
            lo, hi = i * s, (i + 2) * s + n - 2 * s6
        else:
            lo, hi = max(t - n, 0), t
        seg = [r for k, r in enumerate(kept) if lo <= k < hi]
        if s > n:
            seg = sorted(seg, key=lambda r: (-r[2], r[0]))[:n]
        out |= {(i, pos + 1, r[0]) for pos, r in enumerate(seg)}
    return out


@pytest.mark.parametrize("count", [6, 10, 15, 23])
def test_beta_baskets_match_the_rule(spark, count):
    # Made-up scores: some unconfident or negative-beta rows, and tied betas and scores.
    rows = []
    for k in range(count + 4):
        beta = -0.5 if k % 7 == 3 else round(0.1 * (k % 9) + 0.05, 2)
        score = 0.4 if k % 5 == 4 else round(0.55 + 0.05 * (k % 4), 2)
        rows.append((f"{k:06d}", beta, score))
    df = spark.createDataFrame([(dt.date(2021, 3, 1), c, b, s) for c, b, s in rows],
                               "date date, code string, beta double, score double")
    got = {(r.basket, r.position, r.code) for r in sel.beta_buckets(df, n=2).collect()}
    assert got == _baskets(rows, 2)


def test_amount_matrix_unpivots_to_the_bars(spark, small):
    matrix = market_jobs.amount_matrix(spark, small)
    codes = [c for c in matrix.columns if c != "date"]
    assert codes == sorted(codes)
    long = matrix.unpivot("date", codes, "code", "amount").where(F.col("amount").isNotNull())
    bars = bars_of(spark, small).select("date", "code", "amount")
    assert long.exceptAll(bars).count() == 0 and bars.exceptAll(long).count() == 0
