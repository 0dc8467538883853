"""Why a pool did better or worse than its index: the choice of industries and of stocks within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = ("select_dt", "start_dt", "end_dt")


def stock_period_returns(periods: DataFrame, bars: DataFrame, industry: DataFrame) -> DataFrame:
    """``select_dt, start_dt, end_dt, code, industry, period_return`` of every stock with bars in a holding period.

    Stocks without an industry are left out.  Periods are a calendar-sized
    table: they are spread over their months and broadcast to the bars.
    """
    months = periods.select(*PERIOD).distinct().select("*", F.explode(F.sequence(
        F.trunc("start_dt", "month"), F.trunc("end_dt", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    daily = bars.select("code", "ts_code", "date", "P_change", F.trunc("date", "month").alias("_month"))
    held = daily.join(F.broadcast(months), "_month").where(F.col("date").between(F.col("start_dt"), F.col("end_dt")))
    return (held.groupBy(*PERIOD, "code", "ts_code")
            .agg((F.product(1 + F.col("P_change") / 100) - 1).alias("period_return"))
            .join(industry, "ts_code").drop("ts_code"))


def industry_attribution(pools: DataFrame, index_members: DataFrame, returns: DataFrame) -> DataFrame:
    """Per strategy, period and industry, the shares and returns of pool and index and their effects.

    ``pools`` has ``remarks, select_dt, start_dt, end_dt, select_code``;
    ``index_members`` ``remarks, select_dt, code, weight``; ``returns`` comes
    from :func:`stock_period_returns`.  Pool stocks weigh the same; members
    without a weight and stocks without a return are left out.  The two
    effects of all industries add up to the pool's mean return minus that of
    the index.  A period for which either side is empty gives no rows.
    """
    keys = ["remarks", *PERIOD]
    pool = pools.select(*keys, F.explode("select_code").alias("code"), F.lit(1.0).alias("pool"), F.lit(0.0).alias("index"))
    index = (pools.select(*keys).join(index_members.where(F.col("weight").isNotNull()), ["remarks", "select_dt"])
             .select(*keys, "code", F.lit(0.0).alias("pool"), F.col("weight").cast("double").alias("index")))
    sides = ("pool", "index")
    sums = (pool.unionByName(index).join(returns, [*PERIOD, "code"]).groupBy(*keys, "industry")
            .agg(*[F.sum(s).alias(s) for s in sides],
                 *[F.sum(F.col(s) * F.col("period_return")).alias(f"{s}_gain") for s in sides]))
    period = Window.partitionBy(*keys)
    shares = sums.select("*", *[F.sum(s).over(period).alias(f"{s}_total") for s in sides],
                         F.sum("index_gain").over(period).alias("index_gains"))
    out = shares.where((F.col("pool_total") > 0) & (F.col("index_total") > 0)).select(
        "remarks", "select_dt", "industry",
        *[(F.col(s) / F.col(f"{s}_total")).alias(f"{s}_share") for s in sides],
        *[F.try_divide(f"{s}_gain", s).alias(f"{s}_return") for s in sides],
        (F.col("index_gains") / F.col("index_total")).alias("whole"))
    own = F.coalesce("index_return", "whole")
    return out.select(
        "remarks", "select_dt", "industry", "pool_share", "index_share", "pool_return", "index_return",
        F.round((F.col("pool_share") - F.col("index_share")) * (own - F.col("whole")), 8).alias("industry_effect"),
        F.coalesce(F.round(F.col("pool_share") * (F.col("pool_return") - own), 8), F.lit(0.0)).alias("stock_effect"))
