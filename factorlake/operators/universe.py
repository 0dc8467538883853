"""The stock universe and point-in-time index membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.codes import six_digits
from factorlake.functions.dates import ymd_date
from factorlake.sources.benchmarks import BROAD_INDEX, NARROW_INDEX

UNIVERSE_INDICES = (BROAD_INDEX, NARROW_INDEX)


def build_universe(index_weights: DataFrame, companies: DataFrame, indices=UNIVERSE_INDICES) -> DataFrame:
    """``code, first_seen, last_seen, in_narrow, delisted``: every stock ever in the indices.

    ``delisted`` is NULL for a code without a company row.
    """
    rows = index_weights.where(F.col("index_code").isin(*indices)).select(
        six_digits("con_code").alias("code"), ymd_date("trade_date").alias("date"), "index_code")
    spans = rows.groupBy("code").agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"),
        F.bool_or(F.col("index_code") == NARROW_INDEX).alias("in_narrow"))
    status = companies.groupBy(six_digits("ts_code").alias("code")).agg(
        F.bool_or(F.col("list_status") == "D").alias("delisted"))
    return spans.join(status, "code", "left")


def membership_profile(index_weights: DataFrame, before) -> DataFrame:
    """Per index: rows, snapshots, distinct members on snapshots before ``before`` and NULL weights."""
    date = ymd_date("trade_date")
    return index_weights.groupBy(F.col("index_code").alias("index_name")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trade_date").alias("snapshots"),
        F.count_distinct(F.when(date < F.lit(before).cast("date"), F.col("con_code"))).alias("members_before"),
        F.count_if(F.col("weight").isNull()).alias("null_weights"),
    )


def snapshot_intervals(membership: DataFrame) -> DataFrame:
    """``index_name, snap_date, next_snap``: the days each whole snapshot is in force.

    One row per index and snapshot date: a table bounded by the snapshot
    schedule, safe to broadcast.
    """
    snaps = membership.select("index_name", F.col("date").alias("snap_date")).distinct()
    nxt = F.lead("snap_date").over(Window.partitionBy("index_name").orderBy("snap_date"))
    return snaps.select("index_name", "snap_date", nxt.alias("next_snap"))


def membership_asof(membership: DataFrame, dates: DataFrame) -> DataFrame:
    """``index_name, date, code``: members of the latest whole snapshot on or before each date.

    ``dates`` has a ``date`` column (optionally more keys); further columns of
    ``membership``, such as a weight, are kept.  A code absent
    from the latest snapshot is not a member even if an earlier one held it;
    dates before an index's first snapshot give no rows.  The interval table
    is broadcast into a range join with the dates, then equi-joined to the
    snapshot members.
    """
    intervals = F.broadcast(snapshot_intervals(membership))
    d = dates.alias("d")
    i = intervals.alias("i")
    in_force = d.join(i, (F.col("d.date") >= F.col("i.snap_date")) &
                      (F.col("i.next_snap").isNull() | (F.col("d.date") < F.col("i.next_snap"))))
    members = membership.withColumnRenamed("date", "snap_date")
    return (in_force.select(*[F.col(f"d.{c}") for c in dates.columns], "i.index_name", "i.snap_date")
            .join(members, ["index_name", "snap_date"])
            .drop("snap_date"))
