"""Market-wide daily state: volatilities, breadth and liquidity.

Per-stock volatilities are windows over each stock's own bars; the daily
indicators are grouped aggregates by date with partial aggregation before
the shuffle, so their size follows the calendar, not the bar count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.operators.factors import log_volatility_columns, with_log_return


def annualized_volatility(bars: DataFrame, lengths=(5, 22)) -> DataFrame:
    """``code, date, vol_5, vol_22``: annualised sample volatility of log returns.

    NULL until all ``n`` log returns exist, so the first ``n`` rows are NULL.
    """
    cols = log_volatility_columns(lengths, warmup_zero=False, annualize=True, names="vol_{n}")
    return with_log_return(bars).select("code", "date", *[c for c in ["ts_code"] if c in bars.columns], *cols)


def flag_column(short: str = "vol_5", long: str = "vol_22") -> F.Column:
    """NULL if the short volatility is missing, 1 if it exceeds the long one, else 0.

    A missing long volatility gives 0, not NULL.
    """
    return (F.when(F.col(short).isNull(), F.lit(None))
            .when(F.col(short) > F.col(long), 1).otherwise(0).cast("int").alias("flag"))


def volatility_flags(bars: DataFrame) -> DataFrame:
    """``code, date, flag`` (plus ``ts_code`` when the bars carry it)."""
    vols = annualized_volatility(bars)
    keep = [c for c in ["ts_code"] if c in vols.columns]
    return vols.select("code", "date", *keep, flag_column())


def market_breadth(flags: DataFrame) -> DataFrame:
    """``date, mkt_volatility``: daily mean of non-NULL flags; NULL when there are none."""
    return flags.groupBy("date").agg(F.avg("flag").alias("mkt_volatility"))


def industry_breadth(flags: DataFrame, industry: DataFrame) -> DataFrame:
    """``date, industry, ind_volatility`` for every bar date and every known industry.

    ``industry`` maps ``ts_code`` to a non-NULL industry.  The mean of the
    day's non-NULL flags of the industry's stocks; 0 when there are none.
    The grid is the bar dates times the industry classification, whose size
    is bounded by the classification, not by the data.
    """
    means = (flags.join(industry, "ts_code")
             .groupBy("date", "industry").agg(F.avg("flag").alias("ind_volatility")))
    industries = industry.select(F.array_sort(F.collect_set("industry"))).scalar()
    grid = flags.select("date").distinct().select("date", F.explode(industries).alias("industry"))
    return (grid.join(means, ["date", "industry"], "left")
            .select("date", "industry", F.coalesce("ind_volatility", F.lit(0.0)).alias("ind_volatility")))


def market_liquidity(bars: DataFrame, company_count: F.Column, k: int = 100,
                     illiquid_limit: float = 1000.0) -> DataFrame:
    """``date, mkt_amount, stk_fluidity0, stk_fluidity1``.

    ``mkt_amount`` is the day's total amount over the whole market;
    ``stk_fluidity0`` the share of the ``k`` largest amounts, rounded half to
    even to 4 places; ``stk_fluidity1`` the number of bars with amount at or
    below ``illiquid_limit`` over ``company_count`` (all companies, trading
    that day or not).

    Totals are plain grouped aggregates (partial aggregation before the
    shuffle).  The top ``k`` is a ``row_number <= k`` filter, which Spark
    plans as a group limit applied on each partition before the shuffle, so
    at most ``k`` rows per date and partition travel, however large a day's
    cross-section is.  The two per-date results are calendar-sized.
    """
    totals = bars.groupBy("date").agg(
        F.sum("amount").alias("mkt_amount"),
        F.count_if(F.col("amount") <= illiquid_limit).alias("_illiquid"))
    day = Window.partitionBy("date").orderBy(F.col("amount").desc())
    top = (bars.select("date", "amount", F.row_number().over(day).alias("_rn"))
           .where(F.col("_rn") <= k).groupBy("date").agg(F.sum("amount").alias("_top")))
    return totals.join(top, "date", "left").select(
        "date", "mkt_amount",
        F.bround(F.try_divide(F.col("_top"), F.col("mkt_amount")), 4).alias("stk_fluidity0"),
        F.try_divide(F.col("_illiquid"), company_count).alias("stk_fluidity1"),
    )


def market_amount(bars: DataFrame) -> DataFrame:
    """``date, mkt_amount``: the day's total amount over all stocks."""
    return bars.groupBy("date").agg(F.sum("amount").alias("mkt_amount"))


def amount_matrix(rows: DataFrame, value: str = "amount", codes: list[str] | None = None) -> DataFrame:
    """Date-by-stock export: one row per date, one column per code holding ``value``.

    ``codes`` fixes the column set and order; by default the distinct codes
    of ``rows`` in ascending order (one name per listed stock).
    """
    if codes is None:
        codes = [r[0] for r in rows.select("code").distinct().orderBy("code").collect()]
    return rows.groupBy("date").pivot("code", codes).agg(F.first(value)).orderBy("date")
