"""Jobs that explain past selections, against reference SQL and small hand-made cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake.operators.events import event_study, news_by_bar
from factorlake.operators.point_in_time import known_closes
from factorlake.plans import review_jobs as rj
from tests.oracle import assert_same

CASES = [
    ("pool_attribution", rj.pool_attribution, rj.POOL_ATTRIBUTION_SQL, ("remarks", "select_dt", "industry")),
    ("news_event_study", rj.news_event_study, rj.NEWS_EVENT_STUDY_SQL, ("tone", "offset")),
    ("point_in_time_picks", rj.point_in_time_picks, rj.POINT_IN_TIME_PICKS_SQL, ("remarks", "select_dt")),
]


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_review_matches_sql(spark, request, scale, name, job, sql, key):
    folder = request.getfixturevalue(scale)
    assert assert_same(job(spark, folder), sql, folder, key=key) > 0


def test_effects_add_up_to_the_difference_of_the_means(spark, small):
    rows = rj.pool_attribution(spark, small).groupBy("remarks", "select_dt").agg(
        F.sum(F.col("industry_effect") + F.col("stock_effect")).alias("effects"),
        (F.sum(F.col("pool_share") * F.coalesce("pool_return", F.lit(0))) -
         F.sum(F.col("index_share") * F.coalesce("index_return", F.lit(0)))).alias("gain"),
        F.sum("pool_share").alias("pool"), F.sum("index_share").alias("market")).collect()
    for row in rows:
        assert row.effects == pytest.approx(row.gain, abs=1e-6)
        assert (row.pool, row.market) == (pytest.approx(1), pytest.approx(1))


def test_weekend_news_counts_at_the_next_bar(spark):
    days = [dt.date(2022, 1, d) for d in (6, 7, 10, 11)]
    bars = spark.createDataFrame([("a", d, 0.01 * i) for i, d in enumerate(days)], "code string, date date, abnormal double")
    news = spark.createDataFrame(
        [("a", dt.date(2022, 1, d), g) for d, g in ((5, 9.0), (8, 1.0), (9, 0.5), (10, 0.25), (12, 7.0))],
        "code string, date date, grades double")
    rows = {r.bar: r.news for r in news_by_bar(bars, news).collect()}
    assert rows == {1: None, 2: None, 3: 1.75, 4: None}
    study = {r.offset: r for r in event_study(news_by_bar(bars, news)).collect()}
    assert sorted(study) == [-2, -1, 0, 1] and study[0].std_error is None
    assert study[1].cum_abnormal == pytest.approx(0.06)


def test_a_close_is_known_only_once_it_has_landed(spark):
    def landing(day, landed, close):
        return "a.SH", f"202201{day:02}", dt.datetime(2022, 1, landed, 18), close

    rows = [landing(3, 3, 1.0), landing(4, 9, 2.0), landing(5, 5, 3.0), landing(5, 9, 3.5), landing(5, 9, 3.5),
            landing(6, 6, 4.0)]
    landed = spark.createDataFrame(rows, "ts_code string, trade_date string, landed_at timestamp, close double")
    dates = spark.createDataFrame([(dt.date(2022, 1, d),) for d in (2, 6, 10)], "select_dt date")
    seen = {}
    for r in known_closes(landed, dates, 2).orderBy("date").collect():
        seen.setdefault(r.select_dt.day, []).append(r.close)
    assert seen[6][-2:] == [3.0, 4.0] and seen[10][-2:] == [3.5, 4.0] and 2 not in seen
    assert seen[6] == [1.0, 3.0, 4.0]  # the bar of the 4th is still missing, so that of the 3rd stays
