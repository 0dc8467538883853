"""Stream graded news payloads into the sentiment history, one fetch day at a time.

Fetch days (calendar days of ``fetched_at``) apply in increasing order.  For
each (code, date) a fetch day touches, the stored value and that day's
payload totals are pooled, exact duplicate values dropped and the mean
stored.

Files may arrive late, and a fetch day or payload may be split over files and
runs.  So each micro-batch also keeps its unrounded sums per payload, day and
file; the (code, date) pairs it touches are worked out again from all sums
kept for them, in fetch-day order.  The history is then the same in whatever
order files arrive.  A file counts once, even when a new checkpoint lists it
again.

The history is a versioned table: each micro-batch writes a new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.session import checkpoint_dir
from factorlake.sources import sentiment as sent
from factorlake.sources.sinks import publish_version
from factorlake.streaming import log

HISTORY_COLUMNS = ("code", "date", "grades")


def _mean(values: Column) -> Column:
    """Mean of a non-null array; NULL when it is empty (a day whose every total is NULL)."""
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda s, x: s + x) / F.size(values))


def file_sums(events: DataFrame, members: DataFrame) -> DataFrame:
    """``code, name_key, date, fetch_day, payload_id, file, grade``: the sum of the grades that each file holds."""
    sums = (sent.graded_events(events, "file")
            .groupBy("payload_id", "name_key", "date", F.to_date("fetched_at").alias("fetch_day"), "file")
            .agg(F.sum("grade").alias("grade")))
    return sums.join(members, "name_key")


def daily_means(sums: DataFrame) -> DataFrame:
    """``code, date, grades`` after folding all fetch days of each (code, date) in order."""
    totals = (sums.groupBy("code", "name_key", "date", "fetch_day", "payload_id")
              .agg(F.bround(F.sum("grade"), 4).alias("total")))
    days = totals.groupBy("code", "date", "fetch_day").agg(F.collect_set("total").alias("totals"))
    touched = days.groupBy("code", "date").agg(
        F.array_sort(F.collect_list(F.struct("fetch_day", "totals"))).alias("days"))

    def step(acc, day):
        pooled = F.when(acc.isNull(), day["totals"]).otherwise(F.concat(F.array(acc), day["totals"]))
        return _mean(F.array_distinct(pooled))

    return touched.select("code", "date", F.aggregate("days", F.lit(None).cast("double"), step).alias("grades"))


def kept_sums(spark: SparkSession, table: str) -> DataFrame | None:
    """The sums of all applied micro-batches (None before the first); those of a broken-off one don't count."""
    applied = log.applied(spark, table).where("state IS NOT NULL").select(F.col("state").alias("part"))
    if applied.isEmpty():
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/sums").join(applied, "part", "left_semi").drop("part")


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The history version named by the last applied micro-batch (None before any fetch day)."""
    last = log.last_record(spark, table)
    if last is None or not last["folder"]:
        return None
    return spark.read.parquet(last["folder"])


def apply_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, members: DataFrame,
                backup: str | None, checkpoint: str) -> None:
    """Merge one micro-batch into the history, once; the previous history goes to ``backup`` first."""
    if log.is_applied(spark, table, batch_id, checkpoint):
        return
    earlier, history = kept_sums(spark, table), read_history(spark, table)
    if earlier is not None:
        batch = batch.join(earlier.select("file").distinct(), "file", "left_anti")
    part = f"p{uuid.uuid4().hex}"
    folder = f"{table.rstrip('/')}/sums/part={part}"
    file_sums(batch, members).write.mode("errorifexists").parquet(folder)
    new = spark.read.parquet(folder)
    if new.isEmpty():
        last = log.last_record(spark, table)
        log.record(spark, table, batch_id, None if last is None else last["folder"], None, None, checkpoint)
        return
    touched = new.select("code", "date").distinct()
    sums = new if earlier is None else new.unionByName(earlier.join(touched, ["code", "date"], "left_semi"))
    merged = daily_means(sums)
    if history is not None:
        if backup:
            history.write.mode("errorifexists").parquet(f"{backup.rstrip('/')}/version={batch_id:012d}-{part}")
        merged = merged.unionByName(history.select(*HISTORY_COLUMNS).join(touched, ["code", "date"], "left_anti"))
    version = publish_version(merged, f"{table.rstrip('/')}/history")
    span = new.agg(F.min("fetch_day"), F.max("fetch_day")).first()
    log.record(spark, table, batch_id, version, span[0], span[1], checkpoint, part)


def stream_sentiment(spark: SparkSession, landing: str, companies: DataFrame, index_weights: DataFrame,
                     table: str, checkpoint: str | None = None, backup: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the sentiment stream over ``landing`` until drained and return the history."""
    # Index members grow with the listed companies; the join strategy is left
    # to adaptive execution, which broadcasts them by measured size.
    members = sent.member_companies(companies, index_weights)
    schema = spark.read.parquet(landing).schema
    source = log.file_stream(spark, landing, schema, max_files_per_trigger).select(
        "*", F.col("_metadata.file_path").alias("file"))
    checkpoint = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/stream_sentiment-{log.table_key(table)}"
    query = (source.writeStream
             .foreachBatch(lambda df, i: apply_batch(spark, table, df, i, members, backup, checkpoint))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    history = read_history(spark, table)
    if history is None:
        return spark.createDataFrame([], "code string, date date, grades double")
    return history.select(*HISTORY_COLUMNS)
