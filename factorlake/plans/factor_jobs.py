"""Per-stock daily factor jobs and their reference SQL.

Every job reads the landed bars, keeps the latest landing per stock and
day, and evaluates its factor over each stock's own rows in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators import factors as fx
from factorlake.operators import fundamentals as fund
from factorlake.plans.common import bars_of, tables
from factorlake.operators.fundamentals import QUARTERLY_FACTORS
from factorlake.plans.ingest_jobs import CONSOLIDATE_STATEMENTS_SQL
from factorlake.sources.bars import CLEAN_BARS_SQL
from factorlake.sources.benchmarks import BROAD_EQUAL_WEIGHT_INDEX, benchmark_returns
from factorlake.sources.companies import company_industry
from factorlake.sources.statements import consolidate_statements


def price_factors(spark: SparkSession, root: str) -> DataFrame:
    """Log price, fractional return and average price per clean bar."""
    return fx.price_factors(bars_of(spark, root))


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close momentum over 1, 3, 6 and 12 months of each stock's own rows."""
    return fx.momentum(bars_of(spark, root))


def weighted_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Mean turnover-weighted daily change over 1, 3, 6 and 12 months."""
    return fx.weighted_momentum(bars_of(spark, root))


def decayed_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Today's turnover-weighted change damped by the distance to the most similar past day."""
    return fx.decayed_momentum(bars_of(spark, root))


def return_std(spark: SparkSession, root: str) -> DataFrame:
    """Population deviation of daily percentage changes over 1, 3, 6 and 12 months."""
    return fx.return_std(bars_of(spark, root))


def average_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Mean turnover over 1, 3, 6 and 12 months."""
    return fx.average_turnover(bars_of(spark, root))


def log_volatility(spark: SparkSession, root: str) -> DataFrame:
    """5- and 10-day sample volatility of log returns, 0 during warm-up."""
    return fx.log_volatility(bars_of(spark, root))


def forward_return(spark: SparkSession, root: str) -> DataFrame:
    """One-month forward return on close and open: the selection model's target."""
    return fx.forward_return(bars_of(spark, root))


def rolling_beta(spark: SparkSession, root: str, index_code: str = BROAD_EQUAL_WEIGHT_INDEX) -> DataFrame:
    """Rolling 22-row beta of each stock against the broad equal-weight index."""
    t = tables(spark, root)
    return fx.rolling_beta(bars_of(spark, root), benchmark_returns(t.index_bars, index_code))


def rank_labels(spark: SparkSession, root: str) -> DataFrame:
    """Top, middle or bottom class by one-month forward close return within each day."""
    rows = bars_of(spark, root).select("code", "date", *fx.forward_return_columns(("close",)))
    return fx.rank_labels(rows)


def statement_factors(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen quarterly factors per company and publication date."""
    t = tables(spark, root)
    return fund.statement_factors(consolidate_statements(t.report_dates, t.fin_statements))


def fill_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly factors forward-filled per company; rows still incomplete dropped."""
    return fund.fill_fundamentals(statement_factors(spark, root))


def asof_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Each clean bar with the quarterly factors of the latest report on or before its date."""
    bars = bars_of(spark, root).select("code", "date")
    return fund.asof_fundamentals(bars, fill_fundamentals(spark, root))


def industry_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Industry-relative ROE: z-score of the ROE in force within industry and day."""
    t = tables(spark, root)
    bars = bars_of(spark, root).select("code", "date", "ts_code")
    daily = fund.asof_fundamentals(bars, fill_fundamentals(spark, root), factors=("roe_q",), keep=("ts_code",))
    rows = daily.join(company_industry(t.companies), "ts_code")
    return fx.industry_zscore(rows)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

def _frame(n: int, end: str = "CURRENT ROW") -> str:
    return f"(PARTITION BY code ORDER BY date ROWS BETWEEN {n} PRECEDING AND {end})"


def _full(stat: str, expr: str, n: int) -> str:
    return f"CASE WHEN count({expr}) OVER {_frame(n - 1)} = {n} THEN {stat}({expr}) OVER {_frame(n - 1)} END"


PRICE_FACTORS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT code, date, ln(close) AS ln_price, P_change / 100 AS returns,
       (open + close + high + low) / 4 AS avg_price, close, open, high, low, volume, amount
FROM b
"""

MOMENTUM_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT code, date,
""" + ",\n".join(
    f"  (close - lag(close, {22 * m - 1}) OVER (PARTITION BY code ORDER BY date))"
    f" / lag(close, {22 * m - 1}) OVER (PARTITION BY code ORDER BY date) AS momentum_return_{m}m"
    for m in fx.MONTHS) + "\nFROM b"

WEIGHTED_MOMENTUM_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT code, date,
""" + ",\n".join(
    f"  {_full('avg', 'P_change * turnoverratio', 22 * m)} AS momentum_reverse_{m}m" for m in fx.MONTHS
) + "\nFROM b"

DECAYED_MOMENTUM_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
p AS (
  SELECT code, date, P_change, turnoverratio,
""" + ",\n".join(
    f"    count(P_change) OVER {_frame(22 * m - 1, '1 PRECEDING')} AS n{m},"
    f"    list(P_change) OVER {_frame(22 * m - 1, '1 PRECEDING')} AS l{m}" for m in fx.MONTHS
) + """
  FROM b)
SELECT code, date,
""" + ",\n".join(
    f"  CASE WHEN n{m} = {22 * m - 1} AND P_change IS NOT NULL THEN P_change * turnoverratio * "
    f"exp(-({22 * m} - list_position(list_transform(l{m}, lambda x: abs(x - P_change)), "
    f"list_min(list_transform(l{m}, lambda x: abs(x - P_change))))) / {4.0 * m}) END AS momentum_return_exp{m}m"
    for m in fx.MONTHS) + "\nFROM p"

RETURN_STD_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT code, date,
""" + ",\n".join(f"  {_full('stddev_pop', 'P_change', 22 * m)} AS rr_std_{m}m" for m in fx.MONTHS) + "\nFROM b"

AVERAGE_TURNOVER_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT code, date,
""" + ",\n".join(f"  {_full('avg', 'turnoverratio', 22 * m)} AS avg_turnoverratio_{m}m" for m in fx.MONTHS
                 ) + "\nFROM b"

LOG_VOLATILITY_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
r AS (SELECT code, date, ln(close / lag(close) OVER (PARTITION BY code ORDER BY date)) AS lr FROM b)
SELECT code, date,
  coalesce({_full('stddev_samp', 'lr', 5)}, 0) AS volatility_5,
  coalesce({_full('stddev_samp', 'lr', 10)}, 0) AS volatility_10
FROM r
"""

FORWARD_RETURN_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL})
SELECT code, date,
  coalesce(lead(close, 21) OVER w / coalesce(lag(close) OVER w, close) - 1, 0) AS returns_next1m_close,
  coalesce(lead(open, 21) OVER w / coalesce(lag(open) OVER w, open) - 1, 0) AS returns_next1m_open
FROM b WINDOW w AS (PARTITION BY code ORDER BY date)
"""

ROLLING_BETA_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
m AS (SELECT strptime(trade_date, '%Y%m%d')::DATE AS date, any_value(pct_chg / 100) AS bm
      FROM index_bars WHERE index_code = '{BROAD_EQUAL_WEIGHT_INDEX}' GROUP BY 1),
j AS (SELECT b.code, b.date, b.P_change / 100 AS r, m.bm FROM b LEFT JOIN m USING (date))
SELECT code, date,
  CASE WHEN count(CASE WHEN r IS NOT NULL AND bm IS NOT NULL THEN 1 END) OVER {_frame(21)} = 22
       THEN coalesce(covar_samp(r, bm) OVER {_frame(21)} / nullif(var_samp(bm) OVER {_frame(21)}, 0), 0)
       ELSE 0 END AS beta
FROM j
"""

RANK_LABELS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
f AS (SELECT code, date,
        coalesce(lead(close, 21) OVER w / coalesce(lag(close) OVER w, close) - 1, 0) AS fwd
      FROM b WINDOW w AS (PARTITION BY code ORDER BY date)),
r AS (SELECT code, date,
        row_number() OVER (PARTITION BY date ORDER BY fwd DESC, code) - 1 AS i,
        count(*) OVER (PARTITION BY date) AS n
      FROM f)
SELECT code, date,
  CASE WHEN i <= round_even((0.3::DOUBLE * n)::DECIMAL(38, 10), 0) THEN 1
       WHEN i >= n - round_even((0.3::DOUBLE * n)::DECIMAL(38, 10), 0) THEN -1 ELSE 0 END::INTEGER AS label
FROM r
"""

_FACTOR_EXPRS = {
    "sales_growth_q": "mbrg", "net_profit_growth_q": "nprg", "roe_growth_q": "seg",
    "gross_profit_ratio_q": "gross_profit_rate", "net_profit_ratio_q": "net_profit_ratio",
    "receivable_turnover_q": "arturnover", "inventory_turnover_q": "inventory_turnover",
    "currentasset_turnover_q": "currentasset_turnover", "cf_nprofit_ratio_q": "cf_nm", "roe_q": "roe",
    "roa_q": "roe * sheqratio", "current_ratio": "currentratio / 100", "cash_ratio": "cashratio / 100",
}

STATEMENT_FACTORS_SQL = f"""
SELECT code, report_date, {", ".join(f"{e} AS {f}" for f, e in _FACTOR_EXPRS.items())}
FROM ({CONSOLIDATE_STATEMENTS_SQL})
"""

FILL_FUNDAMENTALS_SQL = f"""
WITH f AS ({STATEMENT_FACTORS_SQL}),
g AS (SELECT code, report_date, {", ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY code ORDER BY report_date "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in QUARTERLY_FACTORS)}
      FROM f)
SELECT * FROM g WHERE {" AND ".join(f"{c} IS NOT NULL" for c in QUARTERLY_FACTORS)}
"""

ASOF_FUNDAMENTALS_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}), r AS ({FILL_FUNDAMENTALS_SQL})
SELECT b.code, b.date, {", ".join(f"coalesce(r.{c}, 0) AS {c}" for c in QUARTERLY_FACTORS)}
FROM b ASOF LEFT JOIN r ON b.code = r.code AND b.date >= r.report_date
"""

INDUSTRY_ZSCORE_SQL = f"""
WITH a AS (
  WITH b AS ({CLEAN_BARS_SQL}), r AS ({FILL_FUNDAMENTALS_SQL})
  SELECT b.code, b.date, b.ts_code, coalesce(r.roe_q, 0) AS roe_q
  FROM b ASOF LEFT JOIN r ON b.code = r.code AND b.date >= r.report_date),
j AS (SELECT a.code, a.date, c.industry, a.roe_q FROM a JOIN companies c USING (ts_code)
      WHERE c.industry IS NOT NULL),
s AS (SELECT *, avg(roe_q) OVER (PARTITION BY industry, date) AS m,
             stddev_pop(roe_q) OVER (PARTITION BY industry, date) AS sd FROM j)
SELECT code, date, industry, (roe_q - m) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS roe_adj FROM s
"""
