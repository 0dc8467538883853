"""Jobs that explain past selections: by industry, by news and by what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.codes import six_digits
from factorlake.functions.dates import ymd_date
from factorlake.operators import attribution, events
from factorlake.operators import factors as fx
from factorlake.operators import selection as sel
from factorlake.operators.point_in_time import known_closes
from factorlake.operators.universe import membership_asof
from factorlake.plans import selection_jobs as sj
from factorlake.plans.common import bars_of, publish, tables
from factorlake.plans.ingest_jobs import _YMD, LOAD_SENTIMENT_SQL, sentiment_of
from factorlake.sources.bars import CLEAN_BARS_SQL
from factorlake.sources.benchmarks import BROAD_EQUAL_WEIGHT_INDEX, benchmark_returns
from factorlake.sources.companies import company_industry, load_blacklist
from factorlake.sources.membership import load_membership


def pool_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Explain each period's pool return against its index, industry by industry.

    A strategy measured against the equal-weight index compares with equally
    weighted members, any other with the weights of the index snapshot.
    """
    t = tables(spark, root)
    bars = publish(spark, bars_of(spark, root), "bars_with_feed_code")
    pools = publish(spark, sel.rotate_pools(sj.picks_of(spark, root, bars=bars)), "attributed_pools")
    weighted = t.index_weights.select(
        F.col("index_code").alias("index_name"), ymd_date("trade_date").alias("date"),
        six_digits("con_code").alias("code"), "weight").distinct()
    equal = F.col("benchmark") == BROAD_EQUAL_WEIGHT_INDEX
    members = (membership_asof(weighted, pools.select(F.col("select_dt").alias("date")).distinct())
               .join(F.broadcast(sel.strategies(spark)), "index_name")
               .select("remarks", F.col("date").alias("select_dt"), "code",
                       F.when(equal, 1.0).otherwise(F.col("weight")).alias("weight")))
    returns = attribution.stock_period_returns(pools, bars, company_industry(t.companies))
    return attribution.industry_attribution(pools, members, returns)


def news_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Mean abnormal return of the bars around good and bad news, against the broad equal-weight index."""
    index = benchmark_returns(tables(spark, root).index_bars, BROAD_EQUAL_WEIGHT_INDEX)
    returns = bars_of(spark, root).join(F.broadcast(index.select("date", "b")), "date", "left").select(
        "code", "date", (F.col("P_change") / 100 - F.col("b")).alias("abnormal"))
    return events.event_study(events.news_by_bar(returns, sentiment_of(spark, root)))


def point_in_time_picks(spark: SparkSession, root: str, n: int = sel.DEFAULT_PICKS) -> DataFrame:
    """The monthly picks made only from what had landed by then, next to those made with hindsight."""
    t = tables(spark, root)
    bars = publish(spark, bars_of(spark, root), "bars_with_feed_code")
    periods = publish(spark, sj.snapshots_of(spark, root, bars), "periods")
    by_date = Window.partitionBy("code", "select_dt").orderBy("date")
    scores = known_closes(t.daily_bars, periods, fx.ROWS_PER_MONTH).select(
        "code", "select_dt", "date", fx.momentum_columns((1,), by_date)[0].alias("score")).where(
        (F.col("date") == F.col("select_dt")) & F.col("score").isNotNull()).drop("date")
    members = membership_asof(load_membership(t.index_weights),
                              periods.select(F.col("select_dt").alias("date")).distinct())
    known = sel.top_picks(sel.eligible_candidates(
        scores, members.withColumnRenamed("date", "select_dt"), load_blacklist(t.blocked_codes),
        sel.strategies(spark)), periods, n)
    hindsight = sel.top_picks(sj.candidates_of(spark, root, sj.momentum_scores(bars, periods), periods), periods, n)
    keys = ["remarks", "select_dt", "start_dt", "end_dt"]
    none = F.array().cast("array<string>")
    lists = publish(spark, known.select(*keys, F.col("select_code").alias("known_code")).join(
        hindsight.select(*keys, F.col("select_code").alias("hindsight_code")), keys, "full").select(
        *keys, *[F.coalesce(c, none).alias(c) for c in ("known_code", "hindsight_code")]), "known_picks")

    either = lists.select(*keys, F.array_union("known_code", "hindsight_code").alias("select_code"))
    held = sj.holdings_of(spark, root, either, bars).join(F.broadcast(lists), keys[:2])
    kinds = ("known", "hindsight")
    daily = held.groupBy(*keys[:2], "date").agg(
        *[F.avg(F.when(F.array_contains(f"{k}_code", F.col("code")), F.col("r"))).alias(k) for k in kinds])
    grown = daily.groupBy(*keys[:2]).agg(*[(F.product(1 + F.col(k)) - 1).alias(k) for k in kinds])
    out = lists.join(grown, keys[:2], "left").select(
        *keys[:2], "known_code", "hindsight_code",
        F.size(F.array_intersect("known_code", "hindsight_code")).alias("shared"),
        *[F.coalesce(k, F.lit(0.0)).alias(f"{k}_return") for k in kinds])
    same = (F.col("shared") == F.size("known_code")) & (F.col("shared") == F.size("hindsight_code"))
    return out.select("*", F.when(same, 0.0).otherwise(
        F.round(F.col("hindsight_return") - F.col("known_return"), 8)).alias("hindsight_gain"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

POOL_ATTRIBUTION_SQL = f"""
WITH p AS ({sj.ROTATE_POOLS_SQL}), b AS ({CLEAN_BARS_SQL}),
snap AS (SELECT DISTINCT index_code, {_YMD.format('trade_date')} AS date, split_part(con_code, '.', 1) AS code, weight
         FROM index_weights),
side AS (
  SELECT remarks, select_dt, start_dt, end_dt, 'pool' AS side, unnest(select_code) AS code, 1.0 AS w FROM p
  UNION ALL
  SELECT p.remarks, select_dt, start_dt, end_dt, 'index', code, CASE p.remarks WHEN 'alpha_hs300' THEN 1 ELSE weight END
  FROM p JOIN ({sj.STRATEGIES_SQL}) s ON s.remarks = p.remarks
  JOIN snap ON snap.index_code = s.index_name
   AND snap.date = (SELECT max(date) FROM snap o WHERE o.index_code = s.index_name AND o.date <= p.select_dt)),
r AS (SELECT side.remarks, side.select_dt, side, industry, side.code, any_value(w)::DOUBLE AS w,
             product(1 + P_change / 100) - 1 AS r
      FROM side JOIN b ON b.code = side.code AND b.date BETWEEN start_dt AND end_dt JOIN companies c USING (ts_code)
      WHERE industry IS NOT NULL AND w IS NOT NULL GROUP BY ALL),
t AS (SELECT remarks, select_dt, sum(w) FILTER (side = 'pool') AS pw, sum(w) FILTER (side = 'index') AS iw,
             sum(w * r) FILTER (side = 'index') / sum(w) FILTER (side = 'index') AS B FROM r GROUP BY ALL),
i AS (SELECT remarks, select_dt, industry, coalesce(sum(w) FILTER (side = 'pool') / any_value(pw), 0) AS pool_share,
             coalesce(sum(w) FILTER (side = 'index') / any_value(iw), 0) AS index_share,
             sum(w * r) FILTER (side = 'pool') / sum(w) FILTER (side = 'pool') AS pool_return,
             sum(w * r) FILTER (side = 'index') / sum(w) FILTER (side = 'index') AS index_return, any_value(B) AS B
      FROM r JOIN t USING (remarks, select_dt) WHERE pw > 0 AND iw > 0 GROUP BY ALL)
SELECT * EXCLUDE (B), round((pool_share - index_share) * (coalesce(index_return, B) - B), 8) AS industry_effect,
       coalesce(round(pool_share * (pool_return - coalesce(index_return, B)), 8), 0) AS stock_effect
FROM i
"""

NEWS_EVENT_STUDY_SQL = f"""
WITH x AS (SELECT DISTINCT {_YMD.format('trade_date')} AS date, pct_chg FROM index_bars WHERE index_code = 'CX300EW.IDX'),
b AS (SELECT code, date, (P_change - x.pct_chg) / 100 AS a, lag(date) OVER w AS prior, row_number() OVER w AS n
      FROM ({CLEAN_BARS_SQL}) LEFT JOIN x USING (date) WINDOW w AS (PARTITION BY code ORDER BY date)),
e AS (SELECT b.code, n, round(sum(grades), 8) AS g
      FROM b JOIN ({LOAD_SENTIMENT_SQL}) s ON s.code = b.code AND s.date > b.prior AND s.date <= b.date GROUP BY ALL),
o AS (SELECT CASE WHEN g > 0 THEN 'good' ELSE 'bad' END AS tone, (b.n - e.n)::INTEGER AS "offset", a
      FROM e JOIN b ON b.code = e.code AND b.n BETWEEN e.n - 5 AND e.n + 10 WHERE g <> 0 AND a IS NOT NULL),
m AS (SELECT tone, "offset", count(*) AS events, avg(a) AS mean_abnormal, stddev_samp(a) / sqrt(count(*)) AS std_error
      FROM o GROUP BY ALL)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY tone ORDER BY "offset") AS cum_abnormal FROM m
"""

POINT_IN_TIME_PICKS_SQL = f"""
WITH snaps AS ({sj.REBALANCE_SNAPSHOTS_SQL}),
k AS (SELECT select_dt, split_part(ts_code, '.', 1) AS code, {_YMD.format('trade_date')} AS date,
             arg_max(close, landed_at) AS close
      FROM daily_bars JOIN (SELECT DISTINCT select_dt FROM snaps) ON landed_at::DATE <= select_dt GROUP BY ALL),
sc AS (SELECT select_dt, code, date, close / lag(close, 21) OVER (PARTITION BY select_dt, code ORDER BY date) - 1 AS score
       FROM k),
ok AS (SELECT remarks, select_dt, sc.code, score
       FROM sc JOIN ({sj._members_on('SELECT DISTINCT select_dt AS date FROM snaps')}) m
         ON m.code = sc.code AND m.date = sc.select_dt
       JOIN ({sj.STRATEGIES_SQL}) s USING (index_name)
       WHERE sc.date = select_dt AND score IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM blocked_codes WHERE regexp_replace(code_field, '^\\s+|\\s+$', '', 'g') = sc.code
                                       AND {_YMD.format('added_on')} <= select_dt)),
l AS (SELECT remarks, select_dt, coalesce(a.c, []) AS known_code, coalesce(h.select_code, []) AS hindsight_code
      FROM (SELECT remarks, select_dt, list(code ORDER BY score DESC, code)[1:7] AS c FROM ok GROUP BY ALL) a
      FULL JOIN ({sj.TOP_PICKS_SQL}) h USING (remarks, select_dt)),
b AS ({CLEAN_BARS_SQL}),
x AS (SELECT DISTINCT index_code, {_YMD.format('trade_date')} AS date FROM index_bars WHERE pct_chg IS NOT NULL),
d AS (SELECT remarks, select_dt, kind, b.date, avg(P_change / 100) AS r
      FROM (SELECT remarks, select_dt, 'known' AS kind, unnest(known_code) AS code FROM l
            UNION ALL SELECT remarks, select_dt, 'hindsight', unnest(hindsight_code) FROM l) h
      JOIN snaps USING (select_dt) JOIN b ON b.code = h.code AND b.date BETWEEN start_dt AND end_dt
      JOIN companies c ON c.ts_code = b.ts_code AND c.industry IS NOT NULL
      JOIN ({sj.STRATEGIES_SQL}) s USING (remarks) JOIN x ON x.index_code = s.benchmark AND x.date = b.date
      GROUP BY ALL),
g AS (SELECT remarks, select_dt, product(1 + r) FILTER (kind = 'known') - 1 AS kr,
             product(1 + r) FILTER (kind = 'hindsight') - 1 AS hr FROM d GROUP BY ALL)
SELECT remarks, select_dt, known_code, hindsight_code, len(list_intersect(known_code, hindsight_code))::INTEGER AS shared,
       coalesce(kr, 0) AS known_return, coalesce(hr, 0) AS hindsight_return,
       CASE WHEN list_sort(known_code) = list_sort(hindsight_code) THEN 0
            ELSE round(coalesce(hr, 0) - coalesce(kr, 0), 8) END AS hindsight_gain
FROM l LEFT JOIN g USING (remarks, select_dt)
"""
