"""Stream landed bars into the stored bars table with a per-stock high-water mark.

Landing batches (``batch_id``) arrive in increasing order, but one may span
several files and micro-batches.  A row is kept when its trade date is later
than the latest date stored for its stock before its landing batch.  A
micro-batch holding many landing batches is applied with one window per stock
over landing-batch order instead of a loop.  Replaying a landing batch adds
nothing.

Each micro-batch also writes the stocks' marks (one row per stock: its last
landing batch and the latest dates stored before and with it) and names them
in its commit record, so the next micro-batch reads that small table instead
of rescanning every stored row: the work of a micro-batch grows with its own
rows and the number of stocks, not with the history.  Where a landing batch
was split, both parts may hold a stock-day; readers take its latest landing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.codes import six_digits
from factorlake.functions.dates import ymd_date
from factorlake.session import checkpoint_dir
from factorlake.sources.bars import normalize_bar_columns
from factorlake.streaming import log

STORED_COLUMNS = ("code", "date", "open", "high", "low", "close", "Price_change", "P_change", "volume",
                  "amount", "turnoverratio", "batch_id")


def read_stored(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored bars: the data folders named by the commit log (None while empty).

    Only the rows of landing batches that several micro-batches share need to be compared.
    """
    parts = log.applied(spark, table).orderBy("batch").select("folder", "low", "high").collect()
    if not parts:
        return None
    rows, shared, high = spark.read.parquet(*[p["folder"] for p in parts]), F.lit(False), None
    for low, top in ((int(p["low"]), int(p["high"])) for p in parts if p["low"] is not None):
        if high is not None and low <= high:
            shared = shared | F.col("batch_id").between(low, high)
        high = top if high is None else max(high, top)
    latest = rows.where(shared).groupBy("code", "date").agg(
        *[F.max_by(c, "landed_at").alias(c) for c in STORED_COLUMNS[2:]])
    return rows.where(~shared).select(*STORED_COLUMNS).unionByName(latest)


def stored_marks(spark: SparkSession, table: str) -> DataFrame | None:
    """``code, _last, _before, _stored`` per stock, as of the last applied micro-batch.

    ``_last`` is the stock's last landing batch, ``_before`` the latest date stored before it and ``_stored`` the
    latest of all.
    """
    last = log.last_record(spark, table)
    if last is None:
        return None
    return spark.read.parquet(last["state"])


def next_marks(marks: DataFrame | None, written: DataFrame) -> DataFrame:
    """The marks after appending ``written``."""
    tops = written.groupBy("code", "batch_id").agg(F.max("date").alias("_top")).withColumn(
        "_last", F.max("batch_id").over(Window.partitionBy("code")))
    new = tops.groupBy("code", "_last").agg(F.max(F.when(F.col("batch_id") < F.col("_last"), F.col("_top")))
                                            .alias("_before"), F.max("_top").alias("_stored"))
    if marks is None:
        return new
    goes_on = F.col("new._last") == F.col("old._last")
    return new.alias("new").join(marks.alias("old"), "code", "full").select(
        "code", F.coalesce("new._last", "old._last").alias("_last"),
        F.when(F.col("new._last").isNull() | goes_on, F.col("old._before"))
        .otherwise(F.greatest("new._before", "old._stored")).alias("_before"),
        F.greatest("new._stored", "old._stored").alias("_stored"))


def new_rows(landed: DataFrame, marks: DataFrame | None) -> DataFrame:
    """Rows of ``landed`` (feed columns) that extend each stock past its high-water mark, with ``landed_at``.

    Within a (stock, day, landing batch) the latest landing wins.  The mark
    before landing batch ``b`` is the greater of the stored mark before it
    and the latest trade date in the stock's earlier landing batches.
    """
    rows = landed.select("*", six_digits("ts_code").alias("_code"), ymd_date("trade_date").alias("_date"))
    winners = rows.groupBy("_code", "_date", "batch_id").agg(
        *[F.max_by(c, "landed_at").alias(c) for c in landed.columns if c != "batch_id"])
    per_batch = winners.groupBy("_code", "batch_id").agg(F.max("_date").alias("_top"))
    earlier = Window.partitionBy("_code").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks_in = per_batch.select("_code", "batch_id", F.max("_top").over(earlier).alias("_earlier"))
    kept = winners.join(marks_in, ["_code", "batch_id"])
    mark = F.col("_earlier")
    if marks is not None:
        kept = kept.join(marks.withColumnRenamed("code", "_code"), "_code", "left")
        mark = F.greatest("_earlier", F.when(F.col("batch_id") == F.col("_last"), F.col("_before"))
                          .otherwise(F.col("_stored")))
    kept = kept.where(mark.isNull() | (F.col("_date") > mark))
    return normalize_bar_columns(kept.select(*landed.columns), "landed_at").select(*STORED_COLUMNS, "landed_at")


def apply_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, checkpoint: str) -> None:
    """Apply one micro-batch: append its new rows to the stored table, once."""
    if log.is_applied(spark, table, batch_id, checkpoint):
        return
    marks = stored_marks(spark, table)
    rows = new_rows(batch, marks)
    tag = f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    folder = f"{table.rstrip('/')}/data/{tag}"
    rows.write.mode("errorifexists").parquet(folder)
    written = spark.read.parquet(folder)
    state = f"{table.rstrip('/')}/marks/{tag}"
    next_marks(marks, written).write.mode("errorifexists").parquet(state)
    low, high = batch.agg(F.min("batch_id"), F.max("batch_id")).first()
    log.record(spark, table, batch_id, folder, low, high, checkpoint, state)


def stream_bars(spark: SparkSession, landing: str, table: str, checkpoint: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the bar stream over ``landing`` until it is drained and return the stored table.

    ``checkpoint`` defaults to a folder under the session's shared
    ``spark.checkpoint.dir`` named after the table.
    """
    schema = spark.read.parquet(landing).schema
    source = log.file_stream(spark, landing, schema, max_files_per_trigger)
    checkpoint = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/stream_bars-{log.table_key(table)}"
    query = (source.writeStream.foreachBatch(lambda df, i: apply_batch(spark, table, df, i, checkpoint))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    stored = read_stored(spark, table)
    if stored is None:
        return new_rows(spark.read.parquet(landing), None).select(*STORED_COLUMNS).limit(0)
    return stored
