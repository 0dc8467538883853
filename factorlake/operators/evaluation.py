"""Classification measures per group, computed from grouped counts.

Both measures first reduce the scored rows to counts per group and distinct
score (partial aggregation before the shuffle).  For the order of scores, each
group is cut into ``RANGES`` ranges of about equal size; running totals over
the ranges join the totals within each, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of scores that each group is cut into.
RANGES = 100


def grouped_auc(rows: DataFrame, group: str, score: str, target: str) -> DataFrame:
    """``group, auc, positives, negatives`` for groups holding both classes.

    AUC is the probability that a random positive scores above a random
    negative, ties counting one half: the sum over distinct scores of
    ``pos * (negatives below + neg / 2)`` over ``positives * negatives``.
    """
    cuts = rows.groupBy(F.col(group).alias("_of")).agg(
        F.percentile_approx(score, F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])).alias("_cuts"))
    place = F.size(F.filter("_cuts", lambda c: c < F.col(score)))
    counts = rows.groupBy(group, score).agg(
        F.count_if(F.col(target)).alias("_p"), F.count_if(~F.col(target)).alias("_n")).join(
        cuts, F.col(group).eqNullSafe(F.col("_of"))).withColumn("_range", place)
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    lower = counts.groupBy("_of", F.col("_range").alias("_at")).agg(F.sum("_n").alias("_all")).select(
        "_of", "_at", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_lower")).withColumnRenamed("_of", "_for")
    within = Window.partitionBy(group, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    pairs = counts.join(lower, F.col("_of").eqNullSafe(F.col("_for")) & (F.col("_range") == F.col("_at"))).select(
        group, "_p", "_n", (F.col("_lower") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias("_below"))
    per = pairs.groupBy(group).agg(
        F.sum(F.col("_p") * (F.col("_below") + F.col("_n") / 2)).alias("_wins"),
        F.sum("_p").cast("long").alias("positives"), F.sum("_n").cast("long").alias("negatives"))
    return per.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        group, (F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        "positives", "negatives")


def grouped_precision(rows: DataFrame, group: str, score: str, target: str, cut: float = 0.5) -> DataFrame:
    """``group, precision``: positives among rows scoring above ``cut``; 0 when none does."""
    called = F.col(score) > F.lit(cut)
    return rows.groupBy(group).agg(
        F.coalesce(F.try_divide(F.count_if(called & F.col(target)), F.count_if(called)), F.lit(0.0))
        .cast("double").alias("precision"))

