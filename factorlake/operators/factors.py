"""Daily per-stock price factors and cross-sectional labels.

All per-stock factors are window expressions over ``by_code()`` (each stock's
own clean bars in date order; suspended days are not rows).  Expressions that
share that window are planned by Catalyst as one exchange, one sort and one
window pass, so callers should add many factors in one ``select``.

A month is 22 rows of the stock's own bars; horizons are 1, 3, 6 and 12
months.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.functions.frames import (by_code, frame_count, full_avg_of, full_stddev_pop_of, full_stddev_samp,
                                         trailing, with_running_sums)

MONTHS = (1, 3, 6, 12)
ROWS_PER_MONTH = 22
LABEL_FRACTION = 0.3
FORWARD_ROWS = 21


def _w(m: int) -> int:
    return ROWS_PER_MONTH * m


def price_factor_columns() -> list[Column]:
    """Log price, fractional return and the average of open, high, low and close."""
    return [
        F.ln("close").alias("ln_price"),
        (F.col("P_change") / 100).alias("returns"),
        ((F.col("open") + F.col("close") + F.col("high") + F.col("low")) / 4).alias("avg_price"),
    ]


def price_factors(bars: DataFrame) -> DataFrame:
    """``code, date, ln_price, returns, avg_price, close, open, high, low, volume, amount``."""
    return bars.select("code", "date", *price_factor_columns(),
                       "close", "open", "high", "low", "volume", "amount")


def momentum_columns(months=MONTHS, window: WindowSpec | None = None) -> list[Column]:
    """``momentum_return_{m}m = (close - p) / p`` with ``p`` the close ``22m - 1`` rows back.

    A one-month momentum thus spans 21 price changes; NULL while the stock
    has fewer earlier rows.  ``window`` defaults to each stock's rows by date.
    """
    out = []
    for m in months:
        past = F.lag("close", _w(m) - 1).over(window or by_code())
        out.append(F.try_divide(F.col("close") - past, past).alias(f"momentum_return_{m}m"))
    return out


def momentum(bars: DataFrame, months=MONTHS) -> DataFrame:
    return bars.select("code", "date", *momentum_columns(months))


def weighted_momentum_columns(months=MONTHS) -> list[Column]:
    """``momentum_reverse_{m}m``: mean of ``P_change * turnoverratio`` over ``22m`` rows.

    Not divided by total turnover; NULL unless all ``22m`` products exist.
    Needs the running totals of :func:`with_factor_sums`.
    """
    return [full_avg_of("wr", _w(m)).alias(f"momentum_reverse_{m}m") for m in months]


def with_factor_sums(bars: DataFrame) -> DataFrame:
    """Add the running totals the trailing-mean and deviation factors read.

    Names: ``wr`` (``P_change * turnoverratio``), ``pc`` (``P_change``) and
    ``to`` (``turnoverratio``); see :func:`factorlake.functions.frames.with_running_sums`.
    """
    return with_running_sums(bars, {"wr": F.col("P_change") * F.col("turnoverratio"),
                                    "pc": F.col("P_change"), "to": F.col("turnoverratio")}, (1, *map(_w, MONTHS)))


def weighted_momentum(bars: DataFrame, months=MONTHS) -> DataFrame:
    return with_factor_sums(bars).select("code", "date", *weighted_momentum_columns(months))


def _nearest(month: int) -> str:
    """Column of the distance that :func:`with_nearest_changes` finds within ``month`` months."""
    return f"_nearest_{month}m"


def with_nearest_changes(bars: DataFrame, months=MONTHS) -> DataFrame:
    """Add for each horizon the distance in rows to the past ``P_change`` that is nearest to the row's own.

    The previous ``22m - 1`` rows are searched, the oldest winning ties.  A stock's history is compared with itself,
    shifted by one row more at a time, so no row ever holds its whole past.
    """
    last = {_w(m) - 1: _nearest(m) for m in months}

    def search(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("date", "ascending")], null_placement="at_start"))
        change = table["P_change"].to_numpy().astype(float)
        past = np.where(np.isnan(change), np.inf, change)
        least, distance = np.full(change.size, np.inf), np.zeros(change.size, np.int32)
        space = np.empty(change.size)
        for back in range(1, max(last) + 1):
            if back < change.size:
                gap = np.subtract(change[back:], past[:-back], out=space[back:])
                np.abs(gap, out=gap)
                np.putmask(distance[back:], gap <= least[back:], back)
                np.fmin(least[back:], gap, out=least[back:])
            if back in last:
                table = table.append_column(last[back], pa.array(distance.copy()))
        return table
    found = StructType.fromDDL(", ".join(f"{last[n]} int" for n in sorted(last)))
    return bars.groupBy("code").applyInArrow(search, StructType([*bars.schema.fields, *found.fields]))


def decayed_momentum_columns(months=MONTHS) -> list[Column]:
    """``momentum_return_exp{m}m = P_change * turnoverratio * exp(-d / (4m))``.

    ``d`` is the distance in rows to whichever of the previous ``22m - 1``
    rows has the ``P_change`` nearest today's, the oldest winning ties.  This
    is one damped term, not an exponential average.  Needs the distances of
    :func:`with_nearest_changes` and the totals of :func:`with_factor_sums`.  NULL unless all earlier rows exist
    with a change and today's change and turnover exist.
    """
    today = F.col("P_change")
    out = []
    for m in months:
        n = _w(m) - 1
        value = today * F.col("turnoverratio") * F.exp(-F.col(_nearest(m)) / F.lit(4.0 * m))
        out.append(F.when((frame_count("pc", n, 1) == n) & today.isNotNull(), value).alias(f"momentum_return_exp{m}m"))
    return out


def decayed_momentum(bars: DataFrame, months=MONTHS) -> DataFrame:
    narrow = bars.select("code", "date", "P_change", "turnoverratio")
    return with_factor_sums(with_nearest_changes(narrow, months)).select(
        "code", "date", *decayed_momentum_columns(months))


def return_std_columns(months=MONTHS) -> list[Column]:
    """``rr_std_{m}m``: population standard deviation of ``P_change`` over ``22m`` rows."""
    return [full_stddev_pop_of("pc", _w(m)).alias(f"rr_std_{m}m") for m in months]


def return_std(bars: DataFrame, months=MONTHS) -> DataFrame:
    return with_factor_sums(bars).select("code", "date", *return_std_columns(months))


def average_turnover_columns(months=MONTHS) -> list[Column]:
    """``avg_turnoverratio_{m}m``: mean turnover over ``22m`` rows, NULL unless all exist."""
    return [full_avg_of("to", _w(m)).alias(f"avg_turnoverratio_{m}m") for m in months]


def average_turnover(bars: DataFrame, months=MONTHS) -> DataFrame:
    return with_factor_sums(bars).select("code", "date", *average_turnover_columns(months))


def log_return() -> Column:
    """``ln(close / previous row's close)``; NULL on a stock's first row."""
    return F.ln(F.try_divide(F.col("close"), F.lag("close", 1).over(by_code())))


def log_volatility_columns(lengths=(5, 10), warmup_zero: bool = True, annualize: bool = False,
                           names: str = "volatility_{n}") -> list[Column]:
    """Sample standard deviation of daily log returns over the last ``n`` rows.

    The log return is computed in an inner column ``_lr`` (see
    :func:`with_log_return`).  The first value is on row ``n + 1``.  With
    ``warmup_zero`` earlier rows are 0, otherwise NULL.  ``annualize``
    multiplies by ``sqrt(252)``.
    """
    out = []
    for n in lengths:
        value = full_stddev_samp(F.col("_lr"), n)
        if annualize:
            value = value * F.lit(math.sqrt(252))
        if warmup_zero:
            value = F.coalesce(value, F.lit(0.0))
        out.append(value.alias(names.format(n=n)))
    return out


def with_log_return(bars: DataFrame) -> DataFrame:
    """Add ``_lr``, the daily log return per stock."""
    return bars.withColumn("_lr", log_return())


def log_volatility(bars: DataFrame, lengths=(5, 10)) -> DataFrame:
    """``volatility_5``, ``volatility_10``: not annualised, 0 during warm-up."""
    return with_log_return(bars).select("code", "date", *log_volatility_columns(lengths))


def forward_return_columns(prices=("close", "open"), rows: int = FORWARD_ROWS,
                           tail_zero: bool = True) -> list[Column]:
    """``returns_next1m_p = p[t+21] / p[t-1] - 1``, today's move included.

    The first row divides by ``p[t]``.  On the last 21 rows the future is
    unknown: 0 with ``tail_zero`` (the placeholder the labels are built on),
    else NULL.
    """
    out = []
    for p in prices:
        ahead = F.lead(p, rows).over(by_code())
        base = F.coalesce(F.lag(p, 1).over(by_code()), F.col(p))
        value = F.try_divide(ahead, base) - 1
        if tail_zero:
            value = F.coalesce(value, F.lit(0.0))
        out.append(value.alias(f"returns_next1m_{p}"))
    return out


def forward_return(bars: DataFrame) -> DataFrame:
    return bars.select("code", "date", *forward_return_columns())


def beta_column(n: int = 22) -> Column:
    """Rolling beta of ``returns`` on the benchmark return ``b`` over the last ``n`` rows.

    Sample covariance over sample variance; 0 when fewer than ``n`` rows hold
    both values or the variance is 0.
    """
    frame = trailing(n)
    r = F.col("P_change") / 100
    both = F.when(r.isNotNull() & F.col("b").isNotNull(), 1)
    beta = F.try_divide(F.covar_samp(r, F.col("b")).over(frame), F.var_samp(F.col("b")).over(frame))
    return F.when(F.count(both).over(frame) == n, F.coalesce(beta, F.lit(0.0))).otherwise(0.0).alias("beta")


def with_benchmark(bars: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Left-join the daily benchmark return ``b`` (``date, b``) onto the bars.

    The benchmark has one row per trading day, a size bounded by the
    calendar, so it is broadcast.
    """
    return bars.join(F.broadcast(benchmark.select("date", "b")), "date", "left")


def rolling_beta(bars: DataFrame, benchmark: DataFrame, n: int = 22) -> DataFrame:
    return with_benchmark(bars, benchmark).select("code", "date", beta_column(n))


def rank_label_column(value: str = "returns_next1m_close", fraction: float = LABEL_FRACTION) -> Column:
    """Top (1), middle (0) or bottom (-1) class of ``value`` within each day.

    With 0-based position ``i`` (descending value, ties by code), ``n`` rows
    and ``k = round_half_even(fraction * n)``: 1 if ``i <= k``, -1 if
    ``i >= n - k``, else 0.  The top class therefore has ``k + 1`` rows.
    """
    day = Window.partitionBy("date")
    i = F.row_number().over(day.orderBy(F.col(value).desc(), F.col("code"))) - 1
    n = F.count(F.lit(1)).over(day)
    k = F.bround(F.lit(float(fraction)) * n, 0)
    return F.when(i <= k, 1).when(i >= n - k, -1).otherwise(0).cast("int").alias("label")


def rank_labels(rows: DataFrame, value: str = "returns_next1m_close") -> DataFrame:
    """``code, date, label`` for rows holding ``value``."""
    return rows.select("code", "date", rank_label_column(value))


def industry_zscore(rows: DataFrame, value: str = "roe_q", name: str = "roe_adj") -> DataFrame:
    """Z-score of ``value`` within each (industry, date), population deviation.

    A zero deviation is replaced by 1 so a lone stock scores 0.  Rows need
    ``code, date, industry`` and ``value``.
    """
    group = Window.partitionBy("industry", "date")
    sd = F.stddev_pop(value).over(group)
    sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return rows.select("code", "date", "industry",
                       ((F.col(value) - F.avg(value).over(group)) / sd).alias(name))
