"""Plan checks: the main jobs stay JVM-side and never form a Cartesian product."""

from __future__ import annotations

import pytest

from factorlake.plans import factor_jobs, ingest_jobs, market_jobs, model_jobs, selection_jobs

JOBS = [
    ("factor_table", model_jobs.factor_table_of),
    ("decayed_momentum", factor_jobs.decayed_momentum),
    ("sentiment", ingest_jobs.sentiment_of),
    ("fill_suspensions", ingest_jobs.fill_suspensions),
    ("market_liquidity", market_jobs.market_liquidity),
    ("top_picks", selection_jobs.top_picks),
    ("performance_report", selection_jobs.performance_report),
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_python_nodes_or_cartesian_products(spark, small, name, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "CartesianProduct" not in plan
