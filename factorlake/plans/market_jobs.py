"""Market-state jobs: volatilities, breadth, liquidity, the daily panel and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.codes import six_digits
from factorlake.operators import market, panel
from factorlake.operators.factors import log_volatility_columns, with_log_return
from factorlake.plans.common import bars_of, publish, scalar_count, tables
from factorlake.plans.ingest_jobs import sentiment_of
from factorlake.sources.bars import CLEAN_BARS_SQL
from factorlake.sources.calendar import trading_days
from factorlake.sources.companies import company_industry
from factorlake.sources.sinks import read_table


def annualized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised 5- and 22-row volatility of log returns per stock and day."""
    return market.annualized_volatility(bars_of(spark, root)).select("code", "date", "vol_5", "vol_22")


def volatility_flags(spark: SparkSession, root: str) -> DataFrame:
    """1 where the 5-row volatility exceeds the 22-row one, 0 otherwise, NULL in warm-up."""
    return market.volatility_flags(bars_of(spark, root)).select("code", "date", "flag")


def market_liquidity(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Daily total amount, share of the ``k`` largest names and share of illiquid names."""
    t = tables(spark, root)
    return market.market_liquidity(bars_of(spark, root), scalar_count(t.companies), k=k)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of stocks whose 5-row volatility exceeds their 22-row volatility."""
    return market.market_breadth(market.volatility_flags(bars_of(spark, root)))


def industry_breadth(spark: SparkSession, root: str) -> DataFrame:
    """The same share per industry and day, 0 for industries without flags that day."""
    t = tables(spark, root)
    return market.industry_breadth(market.volatility_flags(bars_of(spark, root)), company_industry(t.companies))


MATRIX_VALUES = ("amount", "vol_5", "vol_22", "flag")


def amount_matrix(spark: SparkSession, root: str, value: str = "amount") -> DataFrame:
    """Date-by-stock export matrix of ``amount``, ``vol_5``, ``vol_22`` or ``flag``.

    One row per date and one column per stock code, in code order.
    """
    if value not in MATRIX_VALUES:
        raise ValueError(f"value must be one of {MATRIX_VALUES}")
    bars = bars_of(spark, root)
    if value == "amount":
        rows = bars.select("code", "date", "amount")
    else:
        vols = market.annualized_volatility(bars)
        rows = vols.select("code", "date", value if value != "flag" else market.flag_column())
    return market.amount_matrix(rows, value)


PANEL_COLUMNS = ("code", "date", "open", "high", "low", "close", "volume", "mood", "mkt_amount",
                 "stk_fluidity0", "stk_fluidity1", "mkt_volatility", "ind_volatility")


def daily_panel(bars: DataFrame, days: DataFrame, companies: DataFrame, index_weights: DataFrame,
                sentiment: DataFrame, since=None) -> DataFrame:
    """The gap-free daily panel of index members with market state and sentiment.

    Market-wide indicators are computed over all bars (the whole market),
    the price series over index members only.  The market tables and the
    industry breadth are calendar-sized (times the industry classification)
    and are broadcast.  The company lookup grows with the number of listed
    companies, so adaptive execution broadcasts it only when its measured
    size is under the threshold; the sentiment join is a shuffle on
    (code, date).
    """
    spark = bars.sparkSession
    # prices, amounts and volatilities are each read from the clean bars, and both breadths from the flags
    bars = publish(spark, bars.select("code", "ts_code", "date", "open", "high", "low", "close", "volume", "amount"),
                   "panel_bars")
    members = index_weights.select(F.col("con_code").alias("ts_code")).distinct()
    delisted = companies.where(F.col("list_status") == "D").select("ts_code")
    member_bars = bars.join(members, "ts_code", "left_semi")
    filled = panel.fill_suspensions(member_bars, days, delisted)
    if since is not None:
        filled = filled.where(F.col("date") >= F.lit(since).cast("date"))
    flags = publish(spark, market.volatility_flags(bars), "panel_flags")
    industry = company_industry(companies)
    liquidity = market.market_liquidity(bars, F.lit(companies.count()))
    breadth = market.market_breadth(flags)
    ind = market.industry_breadth(flags, industry)
    code_industry = companies.select(six_digits("ts_code").alias("code"), "industry")
    mood = sentiment.select("code", "date", F.col("grades").alias("mood"))
    # A stock missing from the company master is skipped; one listed without
    # an industry stays, with no industry breadth.  Days without news have mood 0.
    out = (filled.join(code_industry, "code")
           .join(F.broadcast(liquidity), "date", "left")
           .join(F.broadcast(breadth), "date", "left")
           .join(F.broadcast(ind), ["date", "industry"], "left")
           .join(mood, ["code", "date"], "left")
           .withColumn("mood", F.coalesce(F.col("mood"), F.lit(0.0))))
    return out.select(*PANEL_COLUMNS)


def build_daily_panel(spark: SparkSession, root: str, since: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Publish the 12-column daily panel per index member (plus ``code``)."""
    t = tables(spark, root)
    df = daily_panel(bars_of(spark, root), trading_days(t.trade_calendar), t.companies, t.index_weights,
                     sentiment_of(spark, root), since)
    return publish(spark, df, "panel", out)


STATE_COLUMNS = ("code", "date", "amount", "vol_5", "vol_22", "flag")
STATE_LOOKBACK = 22


def market_state(bars: DataFrame) -> DataFrame:
    """``code, date, amount, vol_5, vol_22, flag`` per clean bar."""
    cols = log_volatility_columns((5, 22), warmup_zero=False, annualize=True, names="vol_{n}")
    vols = with_log_return(bars.select("code", "date", "close", "amount")).select("code", "date", "amount", *cols)
    return vols.select(*STATE_COLUMNS[:-1], market.flag_column())


def extend_market_state(stored: DataFrame, bars: DataFrame, lookback: int = STATE_LOOKBACK) -> DataFrame:
    """Rows of the market state later than the stored latest date.

    Each stock's last ``lookback`` bars at or before the stored latest date
    are kept as context for the rolling windows (a per-stock top-k that Spark
    limits before the shuffle), then only the new rows are returned.
    """
    latest = stored.agg(F.max("date")).first()[0]
    if latest is None:
        return market_state(bars)
    cut = F.lit(latest).cast("date")
    recent = Window.partitionBy("code").orderBy(F.col("date").desc())
    context = (bars.where(F.col("date") <= cut).withColumn("_rk", F.row_number().over(recent))
               .where(F.col("_rk") <= lookback).drop("_rk"))
    window = context.unionByName(bars.where(F.col("date") > cut))
    return market_state(window).where(F.col("date") > cut)


def refresh_market_state(spark: SparkSession, root: str, stored_path: str, out: str | None = None) -> DataFrame:
    """Extend the latest version of the market state at ``stored_path`` with the landed bars and publish it.

    The new version is written under ``out`` (default: ``stored_path``), so
    the previous version stays as the backup.
    """
    stored = read_table(spark, stored_path)
    new = extend_market_state(stored, bars_of(spark, root))
    return publish(spark, stored.select(*STATE_COLUMNS).unionByName(new), "market_state", out or stored_path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

def _vol(n: int) -> str:
    frame = f"(PARTITION BY code ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(lr) OVER {frame} = {n} THEN stddev_samp(lr) OVER {frame} * sqrt(252) END"


ANNUALIZED_VOLATILITY_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
r AS (SELECT code, date, ln(close / lag(close) OVER (PARTITION BY code ORDER BY date)) AS lr FROM b)
SELECT code, date, {_vol(5)} AS vol_5, {_vol(22)} AS vol_22 FROM r
"""

VOLATILITY_FLAGS_SQL = f"""
SELECT code, date, (CASE WHEN vol_5 IS NULL THEN NULL WHEN vol_5 > vol_22 THEN 1 ELSE 0 END)::INTEGER AS flag
FROM ({ANNUALIZED_VOLATILITY_SQL})
"""

MARKET_LIQUIDITY_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
r AS (SELECT date, amount, row_number() OVER (PARTITION BY date ORDER BY amount DESC) AS rn FROM b)
SELECT date, sum(amount) AS mkt_amount,
       round_even((sum(CASE WHEN rn <= 100 THEN amount END) / sum(amount))::DECIMAL(38, 10), 4)::DOUBLE
         AS stk_fluidity0,
       count(*) FILTER (WHERE amount <= 1000) / (SELECT count(*) FROM companies) AS stk_fluidity1
FROM r GROUP BY date
"""

MARKET_BREADTH_SQL = f"""
SELECT date, avg(flag) AS mkt_volatility FROM ({VOLATILITY_FLAGS_SQL}) GROUP BY date
"""

INDUSTRY_BREADTH_SQL = f"""
WITH b AS ({CLEAN_BARS_SQL}),
f AS (SELECT f.code, f.date, f.flag, b.ts_code FROM ({VOLATILITY_FLAGS_SQL}) f JOIN b USING (code, date)),
m AS (SELECT f.date, c.industry, avg(f.flag) AS v FROM f JOIN companies c USING (ts_code)
      WHERE c.industry IS NOT NULL GROUP BY 1, 2),
g AS (SELECT d.date, i.industry FROM (SELECT DISTINCT date FROM b) d,
      (SELECT DISTINCT industry FROM companies WHERE industry IS NOT NULL) i)
SELECT g.date, g.industry, coalesce(m.v, 0) AS ind_volatility FROM g LEFT JOIN m USING (date, industry)
"""
