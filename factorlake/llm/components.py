"""Connected components of a graph held as a table of edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.session import checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node of ``a``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``edges`` (a, b).

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest of them.  Only minima are gathered per node, so a node with very
    many edges is no burden.  The edges end as one star per component.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), F.col("a") == F.col("node")).filter("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b").distinct()
        small = large.join(_smallest(large), F.col("a") == F.col("node")).select(
            F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("e"))
        links = small.select(F.col("e.b").alias("a"), F.col("e.low").alias("b")).filter(
            "a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
