"""Access to a folder of landed tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "trade_calendar", "index_bars", "companies", "daily_bars", "index_weights",
    "report_dates", "fin_statements", "news_events", "blocked_codes",
)


class LandedTables:
    """The landed tables under ``root``: ``{root}/{name}.parquet``.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return self.read(name)
        raise AttributeError(name)
