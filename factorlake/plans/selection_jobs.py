"""Monthly selection jobs: rebalance calendar, candidates, picks, pools and performance.

Where no fitted model is involved the jobs score stocks with a stand-in
score, the one-month momentum on the selection date, so that picking,
rotation and performance can be run and checked on their own.  The
walk-forward job (:mod:`factorlake.plans.model_jobs`) feeds model
probabilities through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.operators import factors as fx
from factorlake.operators import performance as perf
from factorlake.operators import periods as per
from factorlake.operators import selection as sel
from factorlake.operators.universe import membership_asof as _membership_asof
from factorlake.plans.common import bars_of, days_of, publish, table_path, tables
from factorlake.plans.ingest_jobs import _YMD, LOAD_MEMBERSHIP_SQL, TRADING_DAYS_SQL
from factorlake.sources.bars import CLEAN_BARS_SQL
from factorlake.sources.benchmarks import benchmark_returns, BROAD_EQUAL_WEIGHT_INDEX
from factorlake.sources.companies import company_industry, strip_blank
from factorlake.sources.membership import load_membership

FIRST_MONTH = "2018-02"
LAST_MONTH = "2022-12"
AS_OF = "2022-12-31"


def rebalance_periods(spark: SparkSession, root: str, first_month: str = FIRST_MONTH,
                      last_month: str = LAST_MONTH, as_of: str = AS_OF) -> DataFrame:
    """Each month's selection date (its last Friday) and the holding period after it."""
    return per.rebalance_periods(spark, days_of(spark, root), first_month, last_month, as_of)


def snapshots_of(spark: SparkSession, root: str, bars: DataFrame | None = None, **kw) -> DataFrame:
    bars = bars if bars is not None else bars_of(spark, root)
    return per.rebalance_snapshots(rebalance_periods(spark, root, **kw), bars)


def rebalance_snapshots(spark: SparkSession, root: str, first_month: str = FIRST_MONTH,
                        last_month: str = LAST_MONTH, as_of: str = AS_OF) -> DataFrame:
    """Selection dates moved back onto days with bars, with the size of each cross-section."""
    return snapshots_of(spark, root, first_month=first_month, last_month=last_month, as_of=as_of)


def membership_asof(spark: SparkSession, root: str) -> DataFrame:
    """Members of each index on every trading day, from the latest whole snapshot."""
    t = tables(spark, root)
    return _membership_asof(load_membership(t.index_weights), days_of(spark, root)).select(
        "index_name", "date", "code")


def blacklist_codes(blocked_codes: DataFrame) -> DataFrame:
    """``code``: distinct trimmed blocked codes."""
    return blocked_codes.select(strip_blank("code_field").alias("code")).distinct()


def momentum_scores(bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``code, select_dt, score``: one-month momentum of each stock on each selection date.

    The momentum window runs over each stock's whole history; only then are
    rows kept on selection dates (a broadcast semi-join with the calendar-
    sized snapshot table).
    """
    mom = bars.select("code", "date", *fx.momentum_columns((1,)))
    dates = F.broadcast(snapshots.select(F.col("select_dt").alias("date")).distinct())
    return (mom.join(dates, "date", "left_semi").where(F.col("momentum_return_1m").isNotNull())
            .select("code", F.col("date").alias("select_dt"), F.col("momentum_return_1m").alias("score")))


def candidates_of(spark: SparkSession, root: str, scores: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Scored members of each strategy's index on each selection date, not blocked."""
    t = tables(spark, root)
    dates = snapshots.select(F.col("select_dt").alias("date")).distinct()
    members = _membership_asof(load_membership(t.index_weights), dates).select(
        "index_name", F.col("date").alias("select_dt"), "code")
    return sel.eligible_candidates(scores, members, blacklist_codes(t.blocked_codes), sel.strategies(spark))


def eligible_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in-scored members of each strategy's index on each selection date, not blocked."""
    bars = bars_of(spark, root)
    snaps = snapshots_of(spark, root, bars)
    return candidates_of(spark, root, momentum_scores(bars, snaps), snaps)


def picks_of(spark: SparkSession, root: str, n: int = sel.DEFAULT_PICKS, bars: DataFrame | None = None
             ) -> DataFrame:
    bars = bars if bars is not None else bars_of(spark, root)
    snaps = snapshots_of(spark, root, bars)
    cands = candidates_of(spark, root, momentum_scores(bars, snaps), snaps)
    return sel.top_picks(cands, snaps, n)


def top_picks(spark: SparkSession, root: str, n: int = sel.DEFAULT_PICKS) -> DataFrame:
    """Per strategy and selection date, the ``n`` best stand-in scores and all candidate scores."""
    return picks_of(spark, root, n)


def holdings_of(spark: SparkSession, root: str, picks: DataFrame, bars: DataFrame | None = None) -> DataFrame:
    t = tables(spark, root)
    bars = bars if bars is not None else bars_of(spark, root)
    return perf.holding_returns(picks, bars, benchmark_returns(t.index_bars), sel.strategies(spark),
                                company_industry(t.companies))


def holding_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily return of each pick over its holding period, next to the benchmark return."""
    bars = bars_of(spark, root)
    return holdings_of(spark, root, picks_of(spark, root, bars=bars), bars)


def portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight daily return of the picks that traded, with the benchmark return."""
    return perf.portfolio_returns(holding_returns(spark, root))


def _metric(spark: SparkSession, root: str, column) -> DataFrame:
    daily = portfolio_returns(spark, root)
    return daily.groupBy(*perf.PERIOD_KEYS).agg(column)


def period_return(spark: SparkSession, root: str) -> DataFrame:
    """Compounded portfolio return per strategy and period."""
    return _metric(spark, root, perf.period_return_column())


def excess_return(spark: SparkSession, root: str) -> DataFrame:
    """Compounded portfolio return minus compounded benchmark return."""
    return _metric(spark, root, perf.excess_return_column())


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Drawdown measure from the extremes of daily gross returns."""
    return _metric(spark, root, perf.max_drawdown_column())


def information_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Excess return over the scaled deviation of daily active returns."""
    return _metric(spark, root, perf.information_ratio_column())


def calmar_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Period return over the drawdown measure."""
    return _metric(spark, root, perf.calmar_ratio_column())


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Excess return over the scaled deviation of daily portfolio returns."""
    return _metric(spark, root, perf.sharpe_ratio_column())


def win_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of each period's picks that beat the benchmark over their own trading days."""
    return perf.win_ratio(holding_returns(spark, root))


def annualized_return(spark: SparkSession, root: str) -> DataFrame:
    """Each period's compounded return annualised as if earned every month."""
    return perf.annualized_return(period_return(spark, root))


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Running growth of one unit for portfolio and benchmark through each period."""
    return perf.equity_curve(portfolio_returns(spark, root))


def performance_report(spark: SparkSession, root: str, out: str | None = None,
                       backup: str | None = None) -> DataFrame:
    """Publish one row of the seven measures per strategy and selection date, with a backup copy."""
    bars = bars_of(spark, root)
    picks = picks_of(spark, root, bars=bars)
    report = perf.performance_report(picks, holdings_of(spark, root, picks, bars))
    backup = backup or table_path(spark, "performance_backup")
    return publish(spark, report, "performance", out, backup)


def rotate_pools(spark: SparkSession, root: str, out: str | None = None, backup: str | None = None
                 ) -> DataFrame:
    """Publish the rotated holding pools per strategy and period, with a backup copy."""
    pools = sel.rotate_pools(picks_of(spark, root))
    backup = backup or table_path(spark, "pools_backup")
    return publish(spark, pools, "pools", out, backup)


def pool_performance(spark: SparkSession, root: str) -> DataFrame:
    """The seven measures of the rotated pools, and each pool's return above that of the period's top list."""
    bars = bars_of(spark, root)
    picks = publish(spark, picks_of(spark, root, bars=bars), "picks")
    pools = sel.rotate_pools(picks)
    top = perf.performance_report(picks, holdings_of(spark, root, picks, bars)).select(
        *perf.PERIOD_KEYS, F.col("cum_returns_1m").alias("top_return"))
    report = perf.performance_report(pools, holdings_of(spark, root, pools, bars)).join(top, list(perf.PERIOD_KEYS))
    return report.select("remarks", "select_dt", "start_dt", "end_dt", *perf.METRIC_COLUMNS,
                         F.round(F.col("cum_returns_1m") - F.col("top_return"), 8).alias("pool_gain"), "select_code")


def strategy_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Yearly return and true drawdown of each strategy's pools, held without a break."""
    bars = bars_of(spark, root)
    pools = sel.rotate_pools(picks_of(spark, root, bars=bars))
    return perf.track_record(perf.portfolio_returns(holdings_of(spark, root, pools, bars)))


def advance_pools(spark: SparkSession, root: str, stored_path: str, out: str | None = None) -> DataFrame:
    """Apply one rotation step for the latest selection date to the stored pools and append it.

    The latest version of the pool table at ``stored_path`` is advanced and
    the result published under ``out`` (default: ``stored_path``).  A date
    already stored changes nothing.
    """
    from factorlake.sources.sinks import read_table
    picks = picks_of(spark, root)
    stored = read_table(spark, stored_path)
    latest = picks.join(picks.groupBy("remarks").agg(F.max("select_dt").alias("select_dt")),
                        ["remarks", "select_dt"])
    return publish(spark, sel.advance_pools(stored, latest), "pools", out or stored_path)


def scored_on_selection_dates(spark: SparkSession, root: str) -> DataFrame:
    """``select_dt, code, momentum_return_1m, positive``: stand-in score and target per selection date."""
    bars = bars_of(spark, root)
    snaps = snapshots_of(spark, root, bars)
    rows = bars.select("code", "date", *fx.momentum_columns((1,)), *fx.forward_return_columns(("open",)))
    dates = F.broadcast(snaps.select(F.col("select_dt").alias("date")).distinct())
    return rows.join(dates, "date", "left_semi").select(
        F.col("date").alias("select_dt"), "code", "momentum_return_1m",
        (F.col("returns_next1m_open") > 0).alias("positive"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the stand-in score per selection date."""
    from factorlake.operators.evaluation import grouped_auc
    rows = scored_on_selection_dates(spark, root).where(F.col("momentum_return_1m").isNotNull())
    return grouped_auc(rows, "select_dt", "momentum_return_1m", "positive")


def precision_at_cut(spark: SparkSession, root: str, cut: float = 0.5) -> DataFrame:
    """Precision of calling a positive forward return when the stand-in score exceeds ``cut``."""
    from factorlake.operators.evaluation import grouped_precision
    rows = scored_on_selection_dates(spark, root).where(F.col("momentum_return_1m").isNotNull())
    scored = rows.select("select_dt", (1 / (1 + F.exp(-10 * F.col("momentum_return_1m")))).alias("score"),
                         "positive")
    return grouped_precision(scored, "select_dt", "score", "positive", cut)


def beta_buckets(spark: SparkSession, root: str, n: int = 20, cut: float = 0.5) -> DataFrame:
    """Five beta baskets per day of confident, positive-beta stocks, best stand-in scores kept.

    The stand-in confidence is a logistic squash of one-month momentum; beta
    is the rolling 22-row beta against the broad equal-weight index.
    """
    t = tables(spark, root)
    bars = bars_of(spark, root)
    rows = fx.with_benchmark(bars, benchmark_returns(t.index_bars, BROAD_EQUAL_WEIGHT_INDEX)).select(
        "code", "date", fx.beta_column(),
        (1 / (1 + F.exp(-10 * fx.momentum_columns((1,))[0]))).alias("score"))
    return sel.beta_buckets(rows.where(F.col("score").isNotNull()), n=n, cut=cut)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

def _last_friday(month: str) -> str:
    end = f"last_day({month})"
    return f"({end} - CAST((dayofweek({end}) + 2) % 7 AS INTEGER))"


REBALANCE_PERIODS_SQL = f"""
WITH d AS ({TRADING_DAYS_SQL}),
m AS (SELECT t.month::DATE AS month
      FROM generate_series(DATE '2018-02-01', DATE '2022-12-01', INTERVAL 1 MONTH) AS t(month)),
s AS (SELECT month, {_last_friday('month')} AS select_dt FROM m),
n AS (SELECT month, select_dt, lead(select_dt) OVER (ORDER BY select_dt) AS nxt
      FROM s WHERE select_dt <= DATE '2022-12-31')
SELECT month, select_dt,
  CASE WHEN nxt IS NULL THEN select_dt + 3
       ELSE (SELECT min(date) FROM d WHERE d.date > n.select_dt AND d.date <= n.nxt) END AS start_dt,
  CASE WHEN nxt IS NULL THEN {_last_friday('(month + INTERVAL 1 MONTH)::DATE')}
       ELSE (SELECT max(date) FROM d WHERE d.date > n.select_dt AND d.date <= n.nxt) END AS end_dt
FROM n
"""

REBALANCE_SNAPSHOTS_SQL = f"""
WITH p AS ({REBALANCE_PERIODS_SQL}),
c AS (SELECT date, count(*) AS n FROM ({CLEAN_BARS_SQL}) GROUP BY date)
SELECT p.month, coalesce(c.date, p.select_dt) AS select_dt, p.start_dt, p.end_dt,
       coalesce(c.n, 0)::BIGINT AS stocks
FROM p ASOF LEFT JOIN c ON p.select_dt >= c.date
"""


def _members_on(dates: str) -> str:
    return f"""
SELECT x.index_name, x.date, m.code FROM (
  SELECT d.date, s.index_name, max(s.snap) AS snap
  FROM ({dates}) d JOIN (SELECT DISTINCT index_name, date AS snap FROM ({LOAD_MEMBERSHIP_SQL})) s
    ON s.snap <= d.date
  GROUP BY d.date, s.index_name) x
JOIN ({LOAD_MEMBERSHIP_SQL}) m ON m.index_name = x.index_name AND m.date = x.snap
"""


MEMBERSHIP_ASOF_SQL = _members_on(TRADING_DAYS_SQL)

STRATEGIES_SQL = ("SELECT * FROM (VALUES ('alpha_hs300', 'CX300.IDX', 'CX300EW.IDX'), "
                  "('alpha_sh50', 'CX050.IDX', 'CX050.IDX')) AS t(remarks, index_name, benchmark)")

ELIGIBLE_CANDIDATES_SQL = f"""
WITH snaps AS ({REBALANCE_SNAPSHOTS_SQL}),
b AS ({CLEAN_BARS_SQL}),
mom AS (SELECT code, date, (close - lag(close, 21) OVER w) / lag(close, 21) OVER w AS score
        FROM b WINDOW w AS (PARTITION BY code ORDER BY date)),
sc AS (SELECT code, date AS select_dt, score FROM mom
       WHERE date IN (SELECT select_dt FROM snaps) AND score IS NOT NULL),
mem AS ({_members_on('SELECT DISTINCT select_dt AS date FROM snaps')}),
bl AS (SELECT DISTINCT regexp_replace(code_field, '^\\s+|\\s+$', '', 'g') AS code FROM blocked_codes)
SELECT s.remarks, sc.select_dt, sc.code, sc.score
FROM sc JOIN mem ON mem.code = sc.code AND mem.date = sc.select_dt
JOIN ({STRATEGIES_SQL}) s ON s.index_name = mem.index_name
WHERE sc.code NOT IN (SELECT code FROM bl)
"""

TOP_PICKS_SQL = f"""
WITH c AS ({ELIGIBLE_CANDIDATES_SQL}), p AS ({REBALANCE_SNAPSHOTS_SQL})
SELECT c.remarks, c.select_dt, any_value(p.start_dt) AS start_dt, any_value(p.end_dt) AS end_dt,
       (list(c.code ORDER BY c.score DESC, c.code ASC))[1:7] AS select_code,
       map_from_entries(list(struct_pack(k := c.code, v := c.score))) AS prob
FROM c JOIN p ON p.select_dt = c.select_dt
GROUP BY c.remarks, c.select_dt
"""

# Pool rotation: a recursive walk over each strategy's periods in date order.
# A held code outside this period's top list is an exit candidate scored by
# its probability (1 when it has none); the lowest (earliest held on ties)
# leaves and the first top-list code not held joins at the end.
ROTATE_POOLS_SQL = f"""
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (PARTITION BY remarks ORDER BY select_dt) AS k FROM ({TOP_PICKS_SQL})
),
pools(remarks, k, pool) AS (
    SELECT remarks, k, select_code FROM ordered WHERE k = 1
    UNION ALL
    SELECT remarks, k, CASE WHEN len(cands) = 0 OR newcomer IS NULL THEN pool
                            ELSE list_append(remaining, newcomer) END
    FROM (
        SELECT *, list_filter(top, lambda c: NOT list_contains(remaining, c))[1] AS newcomer
        FROM (
            SELECT *, list_filter(pool, lambda c: c <> cands[list_position(scores, list_min(scores))]) AS remaining
            FROM (
                SELECT *, list_transform(cands, lambda c: coalesce(prob[c], 1.0)) AS scores
                FROM (
                    SELECT p.remarks, o.k, p.pool, o.select_code AS top, o.prob,
                           list_filter(p.pool, lambda c: NOT list_contains(o.select_code, c)) AS cands
                    FROM pools p JOIN ordered o ON o.remarks = p.remarks AND o.k = p.k + 1
                )
            )
        )
    )
)
SELECT o.remarks, o.select_dt, o.start_dt, o.end_dt, p.pool AS select_code
FROM pools p JOIN ordered o ON o.remarks = p.remarks AND o.k = p.k
"""

HOLDING_RETURNS_SQL = f"""
WITH picks AS ({TOP_PICKS_SQL}),
h AS (SELECT remarks, select_dt, start_dt, end_dt, unnest(select_code) AS code FROM picks),
b AS ({CLEAN_BARS_SQL}),
bm AS (SELECT DISTINCT index_code, {_YMD.format('trade_date')} AS date, pct_chg / 100 AS b FROM index_bars)
SELECT h.remarks, h.select_dt, h.code, b.date, b.P_change / 100 AS r, bm.b
FROM h JOIN b ON b.code = h.code AND b.date BETWEEN h.start_dt AND h.end_dt
JOIN companies c ON c.ts_code = b.ts_code AND c.industry IS NOT NULL
JOIN ({STRATEGIES_SQL}) s ON s.remarks = h.remarks
JOIN bm ON bm.index_code = s.benchmark AND bm.date = b.date
WHERE bm.b IS NOT NULL
"""

PORTFOLIO_RETURNS_SQL = f"""
SELECT remarks, select_dt, date, avg(r) AS r, max(b) AS b FROM ({HOLDING_RETURNS_SQL})
GROUP BY remarks, select_dt, date
"""

_MEASURES = {
    "cum_returns_1m": "product(1 + r) - 1",
    "excess_returns": "product(1 + r) - product(1 + b)",
    "max_drawdown": "(max(1 + r) - min(1 + r)) / max(1 + r)",
    "info_ratio": "CASE WHEN stddev_samp(r - b) <> 0 THEN (product(1 + r) - product(1 + b)) / "
                  "(stddev_samp(r - b) * sqrt(22)) END",
    "calmr_ratio": "CASE WHEN max(1 + r) - min(1 + r) <> 0 THEN (product(1 + r) - 1) / "
                   "((max(1 + r) - min(1 + r)) / max(1 + r)) END",
    "sharpe_ratio": "CASE WHEN stddev_samp(r) <> 0 THEN (product(1 + r) - product(1 + b)) / "
                    "(stddev_samp(r) * sqrt(22)) END",
}


def _measure_sql(name: str) -> str:
    return (f"SELECT remarks, select_dt, {_MEASURES[name]} AS {name} FROM ({PORTFOLIO_RETURNS_SQL}) "
            "GROUP BY remarks, select_dt")


PERIOD_RETURN_SQL = _measure_sql("cum_returns_1m")
EXCESS_RETURN_SQL = _measure_sql("excess_returns")
MAX_DRAWDOWN_SQL = _measure_sql("max_drawdown")
INFORMATION_RATIO_SQL = _measure_sql("info_ratio")
CALMAR_RATIO_SQL = _measure_sql("calmr_ratio")
SHARPE_RATIO_SQL = _measure_sql("sharpe_ratio")

WIN_RATIO_SQL = f"""
WITH p AS (SELECT remarks, select_dt, code, (product(1 + r) - product(1 + b)) > 0 AS win
           FROM ({HOLDING_RETURNS_SQL}) GROUP BY remarks, select_dt, code)
SELECT remarks, select_dt, avg(win::DOUBLE) AS win_lose_ratio FROM p GROUP BY remarks, select_dt
"""

ANNUALIZED_RETURN_SQL = f"""
SELECT remarks, select_dt, pow(1 + cum_returns_1m, 12) - 1 AS annual_return FROM ({PERIOD_RETURN_SQL})
"""

EQUITY_CURVE_SQL = f"""
SELECT remarks, select_dt, date,
       product(1 + r) OVER w AS equity, product(1 + b) OVER w AS benchmark_equity
FROM ({PORTFOLIO_RETURNS_SQL})
WINDOW w AS (PARTITION BY remarks, select_dt ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PERFORMANCE_REPORT_SQL = f"""
WITH picks AS ({TOP_PICKS_SQL}),
m AS (SELECT remarks, select_dt, {", ".join(f"{e} AS {n}" for n, e in _MEASURES.items())}
      FROM ({PORTFOLIO_RETURNS_SQL}) GROUP BY remarks, select_dt),
w AS ({WIN_RATIO_SQL})
SELECT picks.remarks, picks.select_dt, start_dt, end_dt,
       {", ".join(f"CASE WHEN m.remarks IS NULL THEN 0 ELSE m.{n} END AS {n}" for n in _MEASURES)},
       CASE WHEN m.remarks IS NULL THEN 0 ELSE w.win_lose_ratio END AS win_lose_ratio,
       select_code, prob
FROM picks LEFT JOIN m USING (remarks, select_dt) LEFT JOIN w USING (remarks, select_dt)
"""

_SCORED_SQL = f"""
WITH snaps AS ({REBALANCE_SNAPSHOTS_SQL}), b AS ({CLEAN_BARS_SQL}),
f AS (SELECT code, date, (close - lag(close, 21) OVER w) / lag(close, 21) OVER w AS m,
             coalesce(lead(open, 21) OVER w / coalesce(lag(open) OVER w, open) - 1, 0) AS fwd
      FROM b WINDOW w AS (PARTITION BY code ORDER BY date))
SELECT date AS select_dt, m, fwd > 0 AS pos FROM f
WHERE date IN (SELECT select_dt FROM snaps) AND m IS NOT NULL
"""

ROC_AUC_SQL = f"""
WITH s AS ({_SCORED_SQL}),
r AS (SELECT select_dt, pos, rank() OVER (PARTITION BY select_dt ORDER BY m)
             + (count(*) OVER (PARTITION BY select_dt, m) - 1) / 2.0 AS rk FROM s),
g AS (SELECT select_dt, sum(CASE WHEN pos THEN rk END) AS rs, count(*) FILTER (WHERE pos) AS p,
             count(*) FILTER (WHERE NOT pos) AS n FROM r GROUP BY select_dt)
SELECT select_dt, (rs - p * (p + 1) / 2.0) / (p * n) AS auc, p::BIGINT AS positives, n::BIGINT AS negatives
FROM g WHERE p > 0 AND n > 0
"""

PRECISION_AT_CUT_SQL = f"""
WITH s AS (SELECT select_dt, 1 / (1 + exp(-10 * m)) AS score, pos FROM ({_SCORED_SQL}))
SELECT select_dt, coalesce(count(*) FILTER (WHERE score > 0.5 AND pos)
       / nullif(count(*) FILTER (WHERE score > 0.5), 0), 0)::DOUBLE AS precision
FROM s GROUP BY select_dt
"""
