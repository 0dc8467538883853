"""Index levels as benchmark returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.dates import ymd_date

BROAD_INDEX = "CX300.IDX"
BROAD_EQUAL_WEIGHT_INDEX = "CX300EW.IDX"
NARROW_INDEX = "CX050.IDX"


def load_benchmarks(index_bars: DataFrame) -> DataFrame:
    """``index_name, date, returns_mkt, close_mkt``: one row per landed index row.

    ``returns_mkt`` is the daily change as a fraction (the feed gives percent).
    """
    return index_bars.select(
        F.col("index_code").alias("index_name"),
        ymd_date("trade_date").alias("date"),
        (F.col("pct_chg") / 100).alias("returns_mkt"),
        F.col("close").alias("close_mkt"),
    )


def benchmark_returns(index_bars: DataFrame, index_code: str | None = None) -> DataFrame:
    """``index_name, date, b`` daily fractional returns, optionally for one index.

    One row per index and trading day, so the table is bounded by the calendar
    and is safe to broadcast.
    """
    rows = index_bars if index_code is None else index_bars.where(F.col("index_code") == index_code)
    return rows.select(
        F.col("index_code").alias("index_name"),
        ymd_date("trade_date").alias("date"),
        (F.col("pct_chg") / 100).alias("b"),
    ).dropDuplicates(["index_name", "date"])
