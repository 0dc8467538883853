"""Ingest jobs against their reference SQL on the odd tables (nulls, repeats, dirty cells)."""

import pytest

from factorlake.plans import ingest_jobs as ij
from tests.oracle import assert_same

CASES = [
    ("load_daily_bars", ij.load_daily_bars, ij.LOAD_DAILY_BARS_SQL, ("code", "date")),
    ("load_benchmarks", ij.load_benchmarks, ij.LOAD_BENCHMARKS_SQL, ("index_name", "date")),
    ("load_membership", ij.load_membership, ij.LOAD_MEMBERSHIP_SQL, ("index_name", "date", "code")),
    ("load_company_master", ij.load_company_master, ij.LOAD_COMPANY_MASTER_SQL, ("code",)),
    ("load_blacklist", ij.load_blacklist, ij.LOAD_BLACKLIST_SQL, ("code",)),
    ("consolidate_statements", ij.consolidate_statements, ij.CONSOLIDATE_STATEMENTS_SQL, ("code", "report_date")),
    ("load_sentiment", ij.load_sentiment, ij.LOAD_SENTIMENT_SQL, ("code", "date")),
    ("sentiment_fetch_audit", ij.sentiment_fetch_audit, ij.SENTIMENT_FETCH_AUDIT_SQL, ("fetch_day",)),
    ("ingest_audit", ij.ingest_audit, ij.INGEST_AUDIT_SQL, ("code",)),
    ("export_bars_by_code", ij.export_bars_by_code, ij.EXPORT_BARS_BY_CODE_SQL, ("code",)),
    ("validate_bars", ij.validate_bars, ij.VALIDATE_BARS_SQL, ("code",)),
    ("build_universe", ij.build_universe, ij.BUILD_UNIVERSE_SQL, ("code",)),
    ("membership_profile", ij.membership_profile, ij.MEMBERSHIP_PROFILE_SQL, ("index_name",)),
    ("fill_suspensions", ij.fill_suspensions, ij.FILL_SUSPENSIONS_SQL, ("code", "date")),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_sql(spark, odd, name, job, sql, key):
    assert assert_same(job(spark, odd), sql, odd, key=key) > 0
