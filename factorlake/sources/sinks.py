"""Sinks: versioned result tables and per-stock exports.

A published table is a folder of versions.  Publishing writes a new
version beside the old ones and never deletes anything, so the previous
version is the backup of the current one and a failed write leaves the
current version untouched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_COLUMN = "version"


def _new_version() -> str:
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, table_path: str, backup_path: str | None = None) -> str:
    """Write ``df`` as the new current version of ``table_path`` and return the version's folder.

    With ``backup_path`` the written version is also copied there.
    """
    version = _new_version()
    target = f"{table_path.rstrip('/')}/{VERSION_COLUMN}={version}"
    df.write.mode("errorifexists").parquet(target)
    if backup_path:
        df.sparkSession.read.parquet(target).write.mode("errorifexists").parquet(
            f"{backup_path.rstrip('/')}/{VERSION_COLUMN}={version}")
    return target


def publish_table(df: DataFrame, table_path: str, backup_path: str | None = None) -> DataFrame:
    """Write ``df`` as the new current version of ``table_path`` and return it re-read.

    Returning the re-read table cuts the lineage of ``df``.
    """
    return df.sparkSession.read.parquet(publish_version(df, table_path, backup_path))


def read_table(spark: SparkSession, table_path: str, version: str | None = None) -> DataFrame:
    """The current (latest) version of a published table, or a named version; no other version is opened."""
    if version is None:
        versions = table_versions(spark, table_path)
        if not versions:
            raise FileNotFoundError(f"no published version under {table_path}")
        version = versions[-1]
    return spark.read.parquet(f"{table_path.rstrip('/')}/{VERSION_COLUMN}={version}")


def table_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the wholly written versions of a published table, oldest first.

    Spark marks a folder as done with its last step, so a version whose
    writing failed or still goes on is left out.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(table_path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [entry.getPath() for entry in files.globStatus(path(root, f"{VERSION_COLUMN}=*")) or []]
    return sorted(f.getName().partition("=")[2] for f in folders if files.exists(path(f, "_SUCCESS")))


BY_CODE_COLUMNS = ("date", "open", "high", "low", "close", "volume", "amount", "P_change",
                   "Price_change", "turnoverratio")


def write_by_code(bars: DataFrame, path: str, columns=BY_CODE_COLUMNS) -> None:
    """One CSV file set per stock under ``path/code=<code>``, rows in date order.

    Rows are hash-partitioned by code and sorted within partitions, so each
    stock's rows are written by one task in date order and in ``columns``
    order, with a header.
    """
    (bars.select("code", *columns)
     .repartition("code")
     .sortWithinPartitions("code", "date")
     .write.mode("errorifexists").option("header", True)
     .partitionBy("code").csv(path))
