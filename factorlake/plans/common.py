"""Inputs and sinks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.session import output_root
from factorlake.sources.bars import CLEAN_BAR_COLUMNS, clean_bars
from factorlake.sources.calendar import trading_days
from factorlake.sources.sinks import publish_table
from factorlake.sources.tables import LandedTables


def tables(spark: SparkSession, root: str) -> LandedTables:
    return LandedTables(spark, root)


def bars_of(spark: SparkSession, root: str) -> DataFrame:
    """The clean bars of the landed ``daily_bars`` under ``root`` (with ``ts_code``)."""
    return clean_bars(tables(spark, root).daily_bars)


def bar_table(bars: DataFrame) -> DataFrame:
    """The clean bars in the published column order, without the feed code."""
    return bars.select(*CLEAN_BAR_COLUMNS)


def days_of(spark: SparkSession, root: str) -> DataFrame:
    """Trading days of the landed calendar: ``date``."""
    return trading_days(tables(spark, root).trade_calendar)


def table_path(spark: SparkSession, name: str, out: str | None = None) -> str:
    """Where a job publishes table ``name``: ``out`` when given, else under the output folder."""
    return (out or f"{output_root(spark)}/{name}").rstrip("/")


def publish(spark: SparkSession, df: DataFrame, name: str, out: str | None = None,
            backup: str | None = None) -> DataFrame:
    """Publish ``df`` as a new version of table ``name`` and return the written table."""
    return publish_table(df, table_path(spark, name, out), backup)


def scalar_count(df: DataFrame):
    """A one-value column holding ``df``'s row count, evaluated once on the cluster."""
    return F.lit(df.count())
