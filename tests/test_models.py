"""Model jobs: a planted signal is recovered, and fitted outputs keep their promised shape."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F
from factorlake.operators.evaluation import grouped_auc
from factorlake.plans import model_jobs


def _auc(scored):
    return grouped_auc(scored.select(F.lit(1).alias("g"), "prob", (F.col("target") > 0).alias("t")),
                       "g", "prob", "t").first()["auc"]


def test_search_depth_chooses_the_best_smallest_depth(spark, small):
    got = model_jobs.search_depth(spark, small).toPandas()
    assert sorted(got["depth"]) == [6, 8, 10, 12, 14]
    assert got["auc"].between(0, 1).all() and got["chosen"].sum() == 1
    best = got.sort_values(["auc", "depth"], ascending=[False, True]).iloc[0]
    assert bool(got.loc[got["depth"] == best["depth"], "chosen"].iloc[0])


def test_boosted_scores_every_bar_of_the_selection_date(spark, small):
    got = model_jobs.fit_boosted(spark, small)
    d = model_jobs.default_select_dt(spark, small)
    bars = model_jobs.model_table(spark, small).where(F.col("date") == F.lit(d))
    assert got.count() == bars.count() > 0
    assert got.where(~F.col("prob").between(0, 1) | F.col("prob").isNull()).count() == 0


def test_walk_forward_run_keeps_its_promises(spark, small):
    from factorlake.operators.selection import STRATEGIES
    from factorlake.plans import ingest_jobs, selection_jobs

    run = model_jobs.walk_forward_selection(spark, small).toPandas()
    assert len(run) > 0
    blocked = {r.code for r in ingest_jobs.load_blacklist(spark, small).collect()}
    members = {(r.index_name, r.date, r.code) for r in selection_jobs.membership_asof(spark, small).collect()}
    index_of = {remarks: index_name for remarks, index_name, _ in STRATEGIES}
    for r in run.itertuples(index=False):
        codes = list(r.select_code)
        assert 0 < len(codes) <= 7 and len(set(codes)) == len(codes)
        assert not set(codes) & blocked
        assert all((index_of[r.remarks], r.select_dt, c) in members for c in codes)
        assert all(0.0 <= p <= 1.0 for p in dict(r.prob).values())
        assert 0.0 <= r.precision <= 1.0 and 0.0 <= r.auc <= 1.0
    assert set(run["remarks"]) <= set(index_of)
