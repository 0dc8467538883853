"""Mix text sources to target weights by pivotal dependent rounding.

Sources share a multiple of the corpus by weight; none may take more than
``max_copies`` times its own size, and what it cannot take goes to the others
by their weights.  Every document of a source then has the same expected number
of copies.  Its whole part is certain; the fractions are rounded in pairs: two
documents trade mass, weighted by their sizes, until one fraction is 0 or 1.
The words taken from the source never change in a trade, so its total misses
the target by less than one document; large ones trade first, so it is a small one.

Trades run along a tree: a branch keeps at most one open document per source
while its rows stream by, and the branches' open documents meet at the next
level.  No task holds a source, however large.  Chance comes from hashes of the
ids, and branches from ids alone, so reruns agree.

Sizes are words; null and empty texts have none and take none.  A null source
is a source of its own, ordered last.  Repeated rows are rounded one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.text import blocks, mix, utf8, words
from factorlake.session import checkpoint_dir

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2.0
#: Documents of a branch at the lowest level, and branches that meet in one above.
BRANCH_ROWS = 1 << 14
FAN_IN = 64

_ROW = "doc_id long, source string, size long, copies long, open double, branch long"
_EDGE = 1e-12


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, _, first = words(*utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(np.diff(first), pa.int64())],
                names=["doc_id", "source", "size"])
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        run, "doc_id long, source string, size long")


def targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            max_copies: float = MAX_COPIES) -> DataFrame:
    """One row per source: ``source_size`` and the ``target`` number of words.

    The targets are ``least(cap, level * weight)`` for the one level at which
    they add up to the share; sources reach their caps in order of cap by weight.
    These windows see one row per source.
    """
    per = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    level = ((F.lit(share) * F.sum("source_size").over(all_rows)
              - F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap"))
             / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    return (per.withColumn("weight", turn).withColumn("cap", F.col("source_size") * max_copies)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
                        .over(all_rows))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))
                    .alias("target")))


def trade(p: float, a: float, q: float, b: float, chance: float) -> tuple[float, float]:
    """Trade between fractions ``p`` and ``q`` of sizes ``a`` and ``b`` until one is 0 or 1.

    ``a * p + b * q`` stays the same, and so does each fraction's expectation.
    """
    up, down = min(1 - p, q * b / a), min(p, (1 - q) * b / a)
    change = up if chance * (up + down) < down else -down
    return p + change, q - change * a / b


def _settle(seed: int):
    """Round rows sorted by branch and source; the last open one of each pair is passed on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = None, None
        for batch in batches:
            ids = batch.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)
            chances = (mix(mix(ids) + np.uint64(seed)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
            out = []
            for row, chance in zip(zip(*(c.to_pylist() for c in batch.columns)), chances.tolist()):
                doc, source, size, copies, part, branch = row
                if group != (branch, source) and held:
                    out.append(held)
                    held = None
                group = (branch, source)
                if not size or part <= _EDGE or part >= 1 - _EDGE:
                    out.append((doc, source, size, copies + round(part), None, branch))
                    continue
                if held:
                    kept, part = trade(held[4], held[2], part, size, chance)
                    if _EDGE < kept < 1 - _EDGE:
                        out.append((doc, source, size, copies + round(part), None, branch))
                        held = (*held[:4], kept, branch)
                        continue
                    out.append((*held[:3], held[3] + round(kept), None, branch))
                    held = None
                    if not _EDGE < part < 1 - _EDGE:
                        out.append((doc, source, size, copies + round(part), None, branch))
                        continue
                held = (doc, source, size, copies, part, branch)
            yield _rows(out)
        yield _rows([held] if held else [])
    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["doc_id", "source", "size", "copies", "open", "branch"])


def _chance(seed: int) -> Column:
    return (F.xxhash64("doc_id", F.lit(seed)) / F.lit(2.0 ** 64)) + 0.5


def mixed_sizes(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_copies: float = MAX_COPIES, seed: int = 1) -> DataFrame:
    """One row per document: its ``size``, its source's size and target, ``copies`` and words ``taken``."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = sizes(docs).checkpoint()
    aims = targets(sized, weights, share, max_copies).checkpoint()
    branches = max(1, sized.count() // BRANCH_ROWS)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = aims.withColumnRenamed("source", "of")
    rows = sized.join(same, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", F.floor(each).alias("copies"), (each - F.floor(each)).alias("open"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(branches)).alias("branch"))
    settled = None
    while True:
        # branches, not partitions, bound the trades, so the cluster's size has no influence
        rows = (rows.repartition("branch").sortWithinPartitions(
            "branch", "source", F.desc("size"), F.xxhash64("doc_id", F.lit(seed + branches)), "open")
            .mapInArrow(_settle(seed + branches), _ROW).checkpoint())
        done = rows.filter("open IS NULL")
        settled = done if settled is None else settled.unionByName(done)
        rows = rows.filter("open IS NOT NULL").withColumn("branch", F.floor(F.col("branch") / FAN_IN))
        if branches == 1:
            break
        branches = -(-branches // FAN_IN)
    last = rows.withColumn("copies", F.col("copies") + (_chance(seed) < F.col("open")).cast("long"))
    return (settled.unionByName(last).join(same, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it was taken, with its own columns.

    Rows that share an id may take each other's number of copies.
    """
    taken = mixed_sizes(docs, **options).groupBy(F.col("doc_id").alias("of")).agg(
        F.min("copies").alias("low"), F.max("copies").alias("high"))
    copies = F.when(F.pmod(F.xxhash64("own.text"), F.lit(2)) == 0, F.col("low")).otherwise(F.col("high")).cast("int")
    return (docs.select(F.struct("*").alias("own")).join(taken, F.col("own.doc_id").eqNullSafe(F.col("of")))
            .select("own", F.explode(F.array_repeat(F.lit(0), copies))).select("own.*"))
