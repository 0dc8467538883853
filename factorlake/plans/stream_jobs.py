"""Streaming ingest jobs over a folder of landed tables.

Each run streams the landed table into a fresh stored table under the
session's output folder (or ``table`` when given), so the result is the
stored table after all landing batches, built from empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.plans.common import table_path, tables
from factorlake.session import new_run_dir
from factorlake.streaming.bars import stream_bars as _stream_bars
from factorlake.streaming.sentiment import stream_sentiment as _stream_sentiment


def stream_bars(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stream the landed bars into the stored bars table with per-stock high-water marks."""
    t = tables(spark, root)
    table = table or new_run_dir(spark, "stream_bars", table_path(spark, "streams"))
    return _stream_bars(spark, t.path("daily_bars"), table)


def stream_sentiment(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stream the landed news payloads into the sentiment history, one fetch day at a time."""
    t = tables(spark, root)
    table = table or new_run_dir(spark, "stream_sentiment", table_path(spark, "streams"))
    return _stream_sentiment(spark, t.path("news_events"), t.companies, t.index_weights, table,
                             backup=f"{table}/backup")
