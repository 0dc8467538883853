"""Finding and mending the stock-days in which an incrementally fed bars table lags behind the clean one.

Both tables are first reduced to one digest per stock and month.  Only the months whose digests differ are compared
row by row, so a run over a table in good order moves a few bytes per stock and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("open", "high", "low", "close", "Price_change", "P_change", "volume", "amount", "turnoverratio")


def _month() -> Column:
    return F.trunc("date", "month").alias("month")


def _digests(bars: DataFrame, name: str) -> DataFrame:
    cells = ["date", *MEASURES, *[F.col(c).isNull() for c in MEASURES]]
    return bars.groupBy("code", _month()).agg(
        F.struct(F.count("*"), F.bit_xor(F.xxhash64(*cells)), F.bit_xor(F.hash(*cells))).alias(name))


def bar_differences(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """``code, date, status, stored_close, clean_close`` of every clean stock-day that ``stored`` lacks or holds otherwise.

    ``status`` is ``missing`` or ``outdated``.  Both tables have one row per stock and day; equal NULLs agree, and
    ``batch_id`` is not compared.
    """
    months = _digests(clean, "theirs").join(_digests(stored, "ours"), ["code", "month"], "left").where(
        ~F.col("theirs").eqNullSafe(F.col("ours"))).select("code", "month")
    ours, theirs = (rows.select("code", "date", _month(), F.struct(*MEASURES).alias(name)).join(
        months, ["code", "month"], "left_semi").drop("month") for rows, name in ((stored, "ours"), (clean, "theirs")))
    return theirs.join(ours, ["code", "date"], "left").where(~F.col("ours").eqNullSafe(F.col("theirs"))).select(
        "code", "date", F.when(F.col("ours").isNull(), "missing").otherwise("outdated").alias("status"),
        F.col("ours.close").alias("stored_close"), F.col("theirs.close").alias("clean_close"))


def mended_bars(stored: DataFrame, clean: DataFrame, differences: DataFrame) -> DataFrame:
    """``stored`` with every listed stock-day added or replaced by its clean version."""
    listed = differences.select("code", "date")
    return stored.join(listed, ["code", "date"], "left_anti").select(*stored.columns).unionByName(
        clean.join(listed, ["code", "date"], "left_semi").select(*stored.columns))
