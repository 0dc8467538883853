"""Monthly rebalance calendar and the cross-sections scored on each selection date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def last_weekday(month_start: F.Column, day: str = "Fri") -> F.Column:
    """The last ``day`` of the month starting at ``month_start``, holiday or not."""
    return F.next_day(F.date_sub(F.last_day(month_start), 7), day)


def rebalance_periods(spark: SparkSession, days: DataFrame, first_month: str, last_month: str,
                      as_of: str, day: str = "Fri") -> DataFrame:
    """``month, select_dt, start_dt, end_dt``: one row per month selected on its last ``day``.

    Months whose selection date falls after ``as_of`` are left out.  The
    holding period runs over the first to the last trading day in
    ``(select_dt, next select_dt]``.  The final row has no next selection:
    it starts ``select_dt + 3`` days and ends on the last ``day`` of the
    following month, ignoring holidays.  ``days`` holds trading days.
    """
    months = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    sel = months.select("month", last_weekday(F.col("month"), day).alias("select_dt")).where(
        F.col("select_dt") <= F.to_date(F.lit(as_of)))
    order = Window.orderBy("select_dt")
    sel = sel.select("month", "select_dt", F.lead("select_dt").over(order).alias("next_dt"))
    p = F.broadcast(sel).alias("p")
    t = days.alias("t")
    held = p.join(t, (F.col("t.date") > F.col("p.select_dt")) & (F.col("t.date") <= F.col("p.next_dt")), "left")
    spans = held.groupBy("p.month", "p.select_dt", "p.next_dt").agg(
        F.min("t.date").alias("start_dt"), F.max("t.date").alias("end_dt"))
    final = F.col("next_dt").isNull()
    return spans.select(
        "month", "select_dt",
        F.when(final, F.date_add("select_dt", 3)).otherwise(F.col("start_dt")).alias("start_dt"),
        F.when(final, last_weekday(F.add_months("month", 1), day)).otherwise(F.col("end_dt")).alias("end_dt"),
    )


def rebalance_snapshots(periods: DataFrame, bars: DataFrame) -> DataFrame:
    """``month, select_dt, start_dt, end_dt, stocks``: selection dates moved onto bar days.

    If no bar is dated ``select_dt`` it becomes the latest earlier date with
    bars; the holding period does not move.  ``stocks`` counts that day's
    bars.  Bars are first reduced to one row per date, so the range join is
    between two calendar-sized tables.
    """
    per_day = bars.groupBy("date").agg(F.count("*").alias("stocks"))
    p = F.broadcast(periods).alias("p")
    d = per_day.alias("d")
    moved = (p.join(d, F.col("d.date") <= F.col("p.select_dt"), "left")
             .groupBy("p.month", "p.select_dt", "p.start_dt", "p.end_dt")
             .agg(F.max_by(F.struct(F.col("d.date").alias("dt"), F.col("d.stocks").alias("n")), F.col("d.date"))
                  .alias("m")))
    return moved.select(
        "month",
        F.coalesce(F.col("m.dt"), F.col("select_dt")).alias("select_dt"),
        "start_dt", "end_dt",
        F.coalesce(F.col("m.n"), F.lit(0)).cast("long").alias("stocks"),
    )
