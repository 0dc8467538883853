"""Commit log of applied micro-batches, stored beside a streamed table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "batch BIGINT, folder STRING, low STRING, high STRING, state STRING, checkpoint STRING, micro BIGINT"


def table_key(table: str) -> str:
    """A stable short name for a stored table, used to name its stream checkpoint."""
    return hashlib.sha1(table.rstrip("/").encode()).hexdigest()[:16]


def log_path(table: str) -> str:
    return f"{table.rstrip('/')}/_applied"


def _record_path(table: str, batch: int) -> str:
    return f"{log_path(table)}/batch={int(batch):012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def applied(spark: SparkSession, table: str) -> DataFrame:
    """``batch, folder, low, high, state`` of every applied micro-batch (empty at first)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path(table))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def is_applied(spark: SparkSession, table: str, batch: int, checkpoint: str) -> bool:
    """Whether the stream of ``checkpoint`` has already applied its micro-batch ``batch``.

    A restart repeats the last micro-batch at most.  A new checkpoint counts
    from 0 again, so numbers mean something only together with it.
    """
    last = last_record(spark, table)
    return last is not None and last["checkpoint"] == checkpoint and last["micro"] >= batch


def applied_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the applied micro-batches in increasing order, from a listing of the log folder."""
    fs, path = _fs(spark, log_path(table))
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[len("batch="):]))
    return sorted(found)


def last_record(spark: SparkSession, table: str):
    """The record of the latest applied micro-batch, or None before the first one."""
    batches = applied_batches(spark, table)
    if not batches:
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(_record_path(table, batches[-1])).first()


def record(spark: SparkSession, table: str, batch: int, folder: str, low, high, checkpoint: str,
           state: str | None = None) -> None:
    """Mark micro-batch ``batch`` of ``checkpoint`` applied; written after its data, so a crash before it re-runs it.

    ``state`` names a folder holding whatever the next micro-batch needs
    (such as per-key high-water marks), so it never rescans the table.
    """
    number = max(applied_batches(spark, table), default=-1) + 1
    row = [(number, folder, None if low is None else str(low), None if high is None else str(high), state,
            checkpoint, int(batch))]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        _record_path(table, number))


def file_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A Parquet file stream over ``landing``: a folder, or one file read through its folder.

    Whether ``landing`` is a file is asked of its Hadoop file system, so any
    storage the cluster mounts works.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(landing)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(landing)
