"""Bars as they were known on past dates, before late and restated landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.codes import six_digits
from factorlake.functions.dates import ymd_date
from factorlake.functions.frames import by_code


def known_closes(landed: DataFrame, dates: DataFrame, rows: int) -> DataFrame:
    """``code, select_dt, date, close``: at least the last ``rows`` bars of each stock known on each ``select_dt``.

    A bar is known once it has landed, with the close of its latest landing
    up to ``select_dt``.  It is no longer among the last ``rows`` when all of
    the ``rows`` bars after it are known too, so each bar meets only the few
    dates between, however long the history is.  ``dates`` holds selection
    dates, a table bounded by the calendar.
    """
    bars = landed.groupBy("ts_code", "trade_date").agg(
        F.collect_set(F.struct("landed_at", "close")).alias("landings")).select(
        six_digits("ts_code").alias("code"), ymd_date("trade_date").alias("date"), "landings",
        F.greatest(ymd_date("trade_date"), F.to_date(F.array_min("landings")["landed_at"])).alias("known_from"))
    newer = by_code().rowsBetween(1, rows)
    spans = bars.select("*", F.when(F.count("known_from").over(newer) == rows, F.max("known_from").over(newer))
                        .alias("replaced_from"))
    on = F.broadcast(dates.select("select_dt").distinct())
    seen = spans.join(on, (F.col("select_dt") >= F.col("known_from")) &
                      (F.col("replaced_from").isNull() | (F.col("select_dt") < F.col("replaced_from"))))
    landed_by_then = F.filter("landings", lambda v: F.to_date(v["landed_at"]) <= F.col("select_dt"))
    return seen.select("code", "select_dt", "date", F.array_max(landed_by_then)["close"].alias("close"))
