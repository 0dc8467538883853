"""Daily bars: from landed feed rows to the clean bars table.

The feed lands a bar more than once (late, relanded unchanged, or restated
with a corrected close).  The latest landing of a (stock, day) is
authoritative.  Copies are collapsed by a grouped ``max_by`` whose partial
aggregation runs before the shuffle, so a hot group of copies never lands in
one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.codes import exchange_of, six_digits
from factorlake.functions.dates import ymd_date

_LANDED_MEASURES = ("open", "high", "low", "close", "change", "pct_chg", "vol", "amount",
                    "turnover_rate", "batch_id")

# Decimal type used to round landed doubles by their decimal value.
_EXACT = "decimal(38,10)"

CLEAN_BAR_COLUMNS = ("code", "exchange", "date", "open", "high", "low", "close", "Price_change",
                     "P_change", "volume", "amount", "turnoverratio", "batch_id")


def normalize_bar_columns(rows: DataFrame, *more: str) -> DataFrame:
    """Rename and rescale feed columns to the bars schema (one row in, one out); ``more`` stay as they are.

    ``amount`` arrives in thousand CNY and is stored in ten-thousand CNY,
    rounded half to even to 2 places; ``vol`` becomes a whole ``volume``.
    Both are rounded as decimals, so a value that is exactly half way in
    decimal (``19347.45 / 10``) rounds to even rather than by the binary
    error of the double.
    """
    return rows.select(
        six_digits("ts_code").alias("code"),
        exchange_of("ts_code").alias("exchange"),
        ymd_date("trade_date").alias("date"),
        "open", "high", "low", "close",
        F.col("change").alias("Price_change"),
        F.col("pct_chg").alias("P_change"),
        F.bround(F.col("vol").cast(_EXACT), 0).cast("long").alias("volume"),
        F.bround(F.col("amount").cast(_EXACT) / 10, 2).cast("double").alias("amount"),
        F.col("turnover_rate").alias("turnoverratio"),
        "batch_id",
        "ts_code",
        *more,
    )


def latest_landings(landed: DataFrame) -> DataFrame:
    """One feed row per (ts_code, trade_date): the one with the greatest ``landed_at``.

    Landings equal in stock, day and ``landed_at`` are identical rows, so
    taking each measure at the greatest ``landed_at`` picks one whole row.
    Per-column ``max_by`` keeps fixed-width buffers, which lets Spark use a
    hash aggregate (no sort) on both sides of the shuffle.
    """
    return landed.groupBy("ts_code", "trade_date").agg(
        *[F.max_by(c, "landed_at").alias(c) for c in _LANDED_MEASURES])


def clean_bars(landed: DataFrame) -> DataFrame:
    """The clean bars table: one row per stock and trading day, latest landing winning.

    Columns: ``CLEAN_BAR_COLUMNS`` plus ``ts_code`` for joins to the company
    master.  Row order and repeated landings of the input do not matter.
    """
    return normalize_bar_columns(latest_landings(landed))


# Reference SQL (DuckDB) for the clean bars, used by tests and as a shared
# common table expression of the per-stock factor checks.
CLEAN_BARS_SQL = """
SELECT split_part(ts_code, '.', 1) AS code,
       split_part(ts_code, '.', 2) AS exchange,
       ts_code,
       strptime(trade_date, '%Y%m%d')::DATE AS date,
       open, high, low, close,
       change AS Price_change,
       pct_chg AS P_change,
       round_even(vol::DECIMAL(38, 10), 0)::BIGINT AS volume,
       round_even((amount / 10)::DECIMAL(38, 10), 2)::DOUBLE AS amount,
       turnover_rate AS turnoverratio,
       batch_id
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY landed_at DESC) = 1
"""
