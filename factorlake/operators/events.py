"""How prices move around news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_OFFSET, LAST_OFFSET = -5, 10


def news_by_bar(returns: DataFrame, sentiment: DataFrame) -> DataFrame:
    """``code, bar, abnormal, news``: each bar with the summed grades of the news since the bar before it.

    ``returns`` has ``code, date, abnormal``, ``sentiment`` ``code, date,
    grades``.  News from weekends and suspensions counts at the next bar;
    ``bar`` numbers a stock's bars from 1, and the first has no news.
    """
    rows = returns.select("code", "date", "abnormal", F.lit(1).alias("is_bar")).unionByName(
        sentiment.select("code", "date", "grades"), allowMissingColumns=True)
    # On a bar's own day its news comes first (NULL sorts before 1).
    upto = Window.partitionBy("code").orderBy("date", "is_bar").rowsBetween(Window.unboundedPreceding, 0)
    number = F.count("is_bar").over(upto) + F.when(F.col("is_bar").isNull(), 1).otherwise(0)
    bars = rows.select("*", number.alias("bar")).groupBy("code", "bar").agg(
        F.max("is_bar").alias("is_bar"), F.max("abnormal").alias("abnormal"), F.sum("grades").alias("news"))
    return bars.where(F.col("is_bar").isNotNull()).select(
        "code", "bar", "abnormal", F.when(F.col("bar") > 1, F.round("news", 8)).alias("news"))


def event_study(bars: DataFrame, first: int = FIRST_OFFSET, last: int = LAST_OFFSET) -> DataFrame:
    """``tone, offset, events, mean_abnormal, std_error, cum_abnormal`` around bars with good or bad news.

    ``bars`` comes from :func:`news_by_bar`.  Offsets count a stock's own
    bars; an event without an abnormal return at an offset is left out there.
    """
    own = Window.partitionBy("code").orderBy("bar")
    around = F.array(*[F.lead("abnormal", k).over(own) for k in range(first, last + 1)])
    tone = F.when(F.col("news") > 0, "good").when(F.col("news") < 0, "bad")
    values = (bars.select(tone.alias("tone"), around.alias("around")).where(F.col("tone").isNotNull())
              .select("tone", F.posexplode("around").alias("place", "abnormal")).where(F.col("abnormal").isNotNull()))
    means = values.groupBy("tone", (F.col("place") + first).alias("offset")).agg(
        F.count("*").alias("events"), F.avg("abnormal").alias("mean_abnormal"),
        (F.stddev_samp("abnormal") / F.sqrt(F.count("*"))).alias("std_error"))
    upto = Window.partitionBy("tone").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return means.select("*", F.sum("mean_abnormal").over(upto).alias("cum_abnormal"))
