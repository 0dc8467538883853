"""Gap-free daily price series and checks of bars against the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.frames import running


def stock_spans(bars: DataFrame, last_trading_day: F.Column, delisted: DataFrame) -> DataFrame:
    """``code, first_date, last_date`` per stock: first bar to the calendar end.

    A delisted stock (``delisted`` lists its ``ts_code``) ends at its last bar.
    """
    spans = bars.groupBy("code", "ts_code").agg(F.min("date").alias("first_date"), F.max("date").alias("last_bar"))
    spans = spans.join(delisted.select("ts_code", F.lit(True).alias("_gone")), "ts_code", "left")
    return spans.select("code", "first_date",
                        F.when(F.col("_gone"), F.col("last_bar")).otherwise(last_trading_day).alias("last_date"))


def fill_suspensions(bars: DataFrame, days: DataFrame, delisted: DataFrame) -> DataFrame:
    """One row per trading day of each stock's span, suspended days filled.

    A day with a bar copies it (``filled`` false).  A day without one has
    volume 0 and open, high, low and close equal to the latest earlier close
    (``filled`` true).  Spans are expanded by ``sequence`` and kept to
    trading days by an equi-join against the broadcast calendar, so no
    range or nested-loop join is needed.
    """
    last_day = days.select(F.max("date")).scalar()
    spans = stock_spans(bars, last_day, delisted)
    grid = (spans.select("code", F.explode(F.sequence("first_date", "last_date")).alias("date"))
            .join(F.broadcast(days), "date"))
    joined = grid.join(bars.select("code", "date", "open", "high", "low", "close", "volume",
                                   F.lit(True).alias("_bar")),
                       ["code", "date"], "left")
    carried = F.last("close", ignorenulls=True).over(running())
    filled = F.col("_bar").isNull()
    return joined.select(
        "code", "date",
        F.when(filled, carried).otherwise(F.col("open")).alias("open"),
        F.when(filled, carried).otherwise(F.col("high")).alias("high"),
        F.when(filled, carried).otherwise(F.col("low")).alias("low"),
        F.when(filled, carried).otherwise(F.col("close")).alias("close"),
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("volume")).alias("volume"),
        filled.alias("filled"),
    )


def open_day_counts(calendar_days: DataFrame) -> DataFrame:
    """``date, is_open, open_upto``: running count of open days over the calendar.

    The calendar is a bounded dimension (one row per day), so a single
    ordered window over it is cheap.
    """
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar_days.select("date", "is_open", F.sum("is_open").over(upto).alias("open_upto"))


def validate_bars(bars: DataFrame, landed_counts: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Per stock: first and last bar, missing and extra days, NULL cells and repeated landings.

    ``calendar_days`` has ``date, is_open`` for every calendar day;
    ``landed_counts`` has ``code, landed_rows``.  Missing days are trading
    days between the first and last bar without a bar; extra days are bars
    on days that are not trading days.
    """
    counts = F.broadcast(open_day_counts(calendar_days))
    cells = ["open", "high", "low", "close", "volume", "amount", "turnoverratio"]
    trading = F.broadcast(calendar_days.where(F.col("is_open") == 1).select("date", F.lit(True).alias("_open")))
    per_code = (bars.join(trading, "date", "left").groupBy("code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if(F.col("_open").isNotNull()).alias("_on_open"),
        F.count_if(F.col("_open").isNull()).alias("extra_days"),
        sum(F.count_if(F.col(c).isNull()) for c in cells).alias("null_cells"),
        F.count("*").alias("_clean")))
    first = counts.select(F.col("date").alias("first_date"), F.col("open_upto").alias("_a"), F.col("is_open").alias("_ao"))
    last = counts.select(F.col("date").alias("last_date"), F.col("open_upto").alias("_b"))
    spans = per_code.join(first, "first_date", "left").join(last, "last_date", "left")
    open_in_span = F.col("_b") - F.col("_a") + F.col("_ao")
    return spans.join(landed_counts, "code", "left").select(
        "code", "first_date", "last_date",
        (open_in_span - F.col("_on_open")).cast("long").alias("missing_days"),
        F.col("extra_days").cast("long"),
        F.col("null_cells").cast("long"),
        (F.col("landed_rows") - F.col("_clean")).cast("long").alias("duplicate_landings"),
    )
