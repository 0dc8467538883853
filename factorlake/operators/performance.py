"""Holding-period returns of picks and the performance measures of each period.

The measures keep the definitions the selection research used, which differ
from textbook ones where noted: "drawdown" uses the extremes of daily gross
returns, and "Sharpe" subtracts the benchmark and scales by ``sqrt(22)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_KEYS = ("remarks", "select_dt")
SQRT22 = math.sqrt(22)
METRIC_COLUMNS = ("cum_returns_1m", "excess_returns", "max_drawdown", "info_ratio", "calmr_ratio",
                  "sharpe_ratio", "win_lose_ratio")


def holding_returns(picks: DataFrame, bars: DataFrame, benchmark: DataFrame, strategy_table: DataFrame,
                    industry: DataFrame) -> DataFrame:
    """``remarks, select_dt, code, date, r, b``: each pick's bars within its holding period.

    ``r`` is the stock's daily return and ``b`` the strategy benchmark's.
    Days the stock did not trade give no row; rows without a benchmark value
    or a known industry are dropped.  Picks are expanded to the months their
    period spans and equi-joined to the bars on (code, month) before the
    date-range filter, so a pick meets only about a month of one stock's
    bars.
    """
    held = picks.select("remarks", "select_dt", "start_dt", "end_dt", F.explode("select_code").alias("code"))
    held = held.select("*", F.explode(F.sequence(F.trunc("start_dt", "month"), F.trunc("end_dt", "month"),
                                                 F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    daily = (bars.select("code", "ts_code", "date", (F.col("P_change") / 100).alias("r"))
             .join(industry.select("ts_code"), "ts_code", "left_semi")
             .withColumn("_month", F.trunc("date", "month")))
    rows = held.join(daily, ["code", "_month"]).where(F.col("date").between(F.col("start_dt"), F.col("end_dt")))
    bench = F.broadcast(benchmark.select(F.col("index_name").alias("benchmark"), "date", "b")
                        .where(F.col("b").isNotNull()))
    strat = F.broadcast(strategy_table.select("remarks", "benchmark"))
    return (rows.join(strat, "remarks").join(bench, ["benchmark", "date"])
            .select("remarks", "select_dt", "code", "date", "r", "b"))


def portfolio_returns(holdings: DataFrame) -> DataFrame:
    """``remarks, select_dt, date, r, b``: equal-weight mean return of the picks that traded."""
    return holdings.groupBy("remarks", "select_dt", "date").agg(F.avg("r").alias("r"), F.max("b").alias("b"))


def _gross(c: str) -> Column:
    return F.product(1 + F.col(c))


def period_return_column() -> Column:
    """``cum_returns_1m``: compounded return over the period, ``prod(1 + r) - 1``."""
    return (_gross("r") - 1).alias("cum_returns_1m")


def excess_return_column() -> Column:
    """``excess_returns``: ``prod(1 + r) - prod(1 + b)``."""
    return (_gross("r") - _gross("b")).alias("excess_returns")


def max_drawdown_column() -> Column:
    """``max_drawdown = (max(1 + r) - min(1 + r)) / max(1 + r)`` over daily gross returns.

    Order plays no part; it can be positive when every day gains.
    """
    hi = F.max(1 + F.col("r"))
    return F.try_divide(hi - F.min(1 + F.col("r")), hi).alias("max_drawdown")


def _ratio(excess: Column, sd: Column) -> Column:
    return F.when(sd.isNotNull() & (sd != 0), excess / (sd * F.lit(SQRT22)))


def information_ratio_column() -> Column:
    """``info_ratio = excess / (stddev_samp(r - b) * sqrt(22))``; NULL for a zero or missing deviation."""
    return _ratio(_gross("r") - _gross("b"), F.stddev_samp(F.col("r") - F.col("b"))).alias("info_ratio")


def sharpe_ratio_column() -> Column:
    """``sharpe_ratio = excess / (stddev_samp(r) * sqrt(22))``, the benchmark in place of a risk-free rate."""
    return _ratio(_gross("r") - _gross("b"), F.stddev_samp("r")).alias("sharpe_ratio")


def calmar_ratio_column() -> Column:
    """``calmr_ratio``: period return over the drawdown measure; NULL when the drawdown is 0."""
    hi = F.max(1 + F.col("r"))
    mdd = F.try_divide(hi - F.min(1 + F.col("r")), hi)
    return F.when(mdd != 0, (_gross("r") - 1) / mdd).alias("calmr_ratio")


def period_metrics(daily: DataFrame) -> DataFrame:
    """All six period measures of daily portfolio returns in one aggregation."""
    return daily.groupBy(*PERIOD_KEYS).agg(
        period_return_column(), excess_return_column(), max_drawdown_column(),
        information_ratio_column(), calmar_ratio_column(), sharpe_ratio_column())


def win_ratio(holdings: DataFrame) -> DataFrame:
    """``remarks, select_dt, win_lose_ratio``: share of picks that beat the benchmark.

    A pick wins when its compounded return beats the compounded benchmark
    over the pick's own trading days.
    """
    per_pick = holdings.groupBy("remarks", "select_dt", "code").agg(
        ((_gross("r") - _gross("b")) > 0).alias("win"))
    return per_pick.groupBy(*PERIOD_KEYS).agg(F.avg(F.col("win").cast("double")).alias("win_lose_ratio"))


def annualized_return(period: DataFrame) -> DataFrame:
    """``annual_return = (1 + cum_returns_1m) ** 12 - 1``."""
    return period.select(*PERIOD_KEYS, (F.pow(1 + F.col("cum_returns_1m"), 12) - 1).alias("annual_return"))


def equity_curve(daily: DataFrame) -> DataFrame:
    """``remarks, select_dt, date, equity, benchmark_equity``: running growth of one unit."""
    upto = Window.partitionBy(*PERIOD_KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*PERIOD_KEYS, "date",
                        F.product(1 + F.col("r")).over(upto).alias("equity"),
                        F.product(1 + F.col("b")).over(upto).alias("benchmark_equity"))


def performance_report(picks: DataFrame, holdings: DataFrame) -> DataFrame:
    """One row per pick row with the seven measures; all seven are 0 without return rows."""
    daily = portfolio_returns(holdings)
    measures = period_metrics(daily).join(win_ratio(holdings), list(PERIOD_KEYS), "left")
    joined = picks.join(measures.withColumn("_has", F.lit(True)), list(PERIOD_KEYS), "left")
    zero = F.col("_has").isNull()
    return joined.select(
        "remarks", "select_dt", "start_dt", "end_dt",
        *[F.when(zero, F.lit(0.0)).otherwise(F.col(m)).alias(m) for m in METRIC_COLUMNS],
        *[c for c in picks.columns if c in ("select_code", "prob")])


def track_record(daily: DataFrame) -> DataFrame:
    """``remarks, year, days, pool_return, benchmark_return, drawdown, benchmark_drawdown`` of joined periods.

    All periods of a strategy form one series that starts at 1 and is never
    reset; a drawdown is the greatest fall from the highest value so far.
    """
    upto = Window.partitionBy("remarks").orderBy("date", "select_dt").rowsBetween(Window.unboundedPreceding, 0)
    grown = daily.select("*", *[F.product(1 + F.col(c)).over(upto).alias(f"{c}_value") for c in ("r", "b")])
    fallen = grown.select("*", *[
        (1 - F.col(f"{c}_value") / F.greatest(F.lit(1.0), F.max(f"{c}_value").over(upto))).alias(f"{c}_fall")
        for c in ("r", "b")])
    return fallen.groupBy("remarks", F.year("date").alias("year")).agg(
        F.count("*").alias("days"), (_gross("r") - 1).alias("pool_return"),
        (_gross("b") - 1).alias("benchmark_return"), F.max("r_fall").alias("drawdown"),
        F.max("b_fall").alias("benchmark_drawdown"))
