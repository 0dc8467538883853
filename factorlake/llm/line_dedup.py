"""Delete later copies of line runs that repeat across or inside documents.

Documents are sequences of line ids.  Prefix doubling ranks their suffixes: a
rank for ``h`` lines and the rank ``h`` lines further on give the rank for
``2 h`` lines, so each round is a join and a sort of distinct pairs.  Ranks of
runs that occur once are dropped, and with them every longer run over the same
lines, so few suffixes last beyond the first rounds.

A run counts as a passage once it holds ``min_words`` words.  Suffixes that
share the passage they start with are an interval of the suffix array with a
common prefix of at least that length; two overlapping ranks tell it exactly.
The first of them, by document id and line, stays; the lines of the others go.
The shortest passages from each line on and those up to each line are tested:
together they cover every line of a maximal repeated run, short last lines too.

Blank lines are no part of a sequence and stay.  Null texts stay null.  Null
ids come last; rows that repeat both id and text are treated as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.text import blocks, lines, span_hashes, utf8, words
from factorlake.session import checkpoint_dir

MIN_WORDS = 25
_LAST = (1 << 63) - 1
_DOC = ["doc", "version"]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
                       F.xxhash64("text").alias("version"), "text")


def line_sequences(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line with words: its place, its id and the lengths of the passages that start there.

    ``need`` lines from it on make a passage.  Up to ``most`` lines, each further one ends a shortest passage too,
    as the lines after the first hold fewer words than a passage.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, rows = utf8(batch.column("text"))
            starts, ends, first = lines(data, rows)
            word_starts, _, _ = words(data, rows)
            before = np.searchsorted(word_starts, starts)
            count = np.searchsorted(word_starts, ends) - before
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            full = np.flatnonzero(count > 0)
            row, total = row[full], np.cumsum(count[full])
            place = np.arange(full.size) - np.searchsorted(row, row)
            need = np.searchsorted(total, total - count[full] + min_words) - np.arange(full.size) + 1
            most = np.maximum(need, np.append(need[1:], 0)[:need.size])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), batch.column("version").take(pa.array(row)),
                 pa.array(place), pa.array(full - first[row]), pa.array(need), pa.array(most),
                 pa.array(span_hashes(data, starts[full], ends[full]).view(np.int64))],
                names=[*_DOC, "place", "line", "need", "most", "rank"])
    return _keyed(docs).mapInArrow(
        run, "doc long, version long, place long, line long, need long, most long, rank long")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc``, ``version``, ``place`` and ``length`` of every passage that also starts earlier."""
    checkpoint_dir(docs.sparkSession)
    all_lines = line_sequences(docs, min_words)
    twice = all_lines.groupBy("rank").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("rank").alias("of"))
    kept = all_lines.join(twice, F.col("rank") == F.col("of")).drop("of").dropDuplicates([*_DOC, "place"])
    # places in a row share a stretch; a passage must lie inside one
    stretch = F.col("place") - F.row_number().over(Window.partitionBy(*_DOC).orderBy("place"))
    kept = kept.withColumn("stretch", stretch)
    last = F.max("place").over(Window.partitionBy(*_DOC, "stretch"))
    left = last - F.col("place") + 1
    active = kept.withColumn("left", left).withColumns({
        "need": F.when(F.col("need") <= F.col("left"), F.col("need")),
        "most": F.when(F.col("need") <= F.col("left"), F.least("most", "left"))}).drop("stretch", "left").checkpoint()
    depth, found = 1, None
    while True:
        later = active.select(*_DOC, F.col("place").alias("then"), F.col("rank").alias("rest"))
        lengths = F.sequence(F.greatest("need", F.lit(depth)), F.least("most", F.lit(2 * depth - 1)))
        passages = active.filter((F.col("need") < 2 * depth) & (F.col("most") >= depth)).select(
            *_DOC, "place", "rank", F.explode(lengths).alias("length")).withColumn(
            "then", F.col("place") + F.col("length") - depth).join(later, [*_DOC, "then"])
        at = F.struct(*_DOC, "place")
        earliest = passages.groupBy("length", "rank", "rest").agg(F.min(at).alias("first"), F.count("*").alias("n"))
        copies = passages.join(earliest.filter("n > 1"), ["length", "rank", "rest"]).filter(at > F.col("first")).select(
            *_DOC, "place", "length")
        found = copies if found is None else found.unionByName(copies)
        if active.filter(F.col("most") >= 2 * depth).isEmpty():
            return found
        pairs = active.withColumn("then", F.col("place") + depth).join(later, [*_DOC, "then"])
        # ids that grow along a range-sorted table rank the distinct pairs without counting them
        ranks = (pairs.groupBy("rank", "rest").agg(F.count("*").alias("n")).filter("n > 1")
                 .repartitionByRange("rank", "rest").sortWithinPartitions("rank", "rest")
                 .select("rank", "rest", F.monotonically_increasing_id().alias("next")).checkpoint())
        active = pairs.join(ranks, ["rank", "rest"]).select(
            *_DOC, "place", "line", "need", "most", F.col("next").alias("rank")).checkpoint()
        depth *= 2


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies, and ``n_lines`` and ``n_removed``, counted without blank lines."""
    runs = repeated_runs(docs, min_words).groupBy(*_DOC).agg(
        F.collect_set(F.struct("place", "length")).alias("runs"))
    own = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*own).alias("own"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
                        F.xxhash64("text").alias("version"))
    joined = keyed.join(runs, _DOC, "left").select(
        "own", "text", F.transform("runs", lambda r: r["place"]).alias("places"),
        F.transform("runs", lambda r: r["length"]).alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts, counts, gone = [], [], []
            for text, places, lengths in zip(*(batch.column(c) for c in ("text", "places", "lengths"))):
                text = text.as_py()
                split = (text or "").split("\n")
                full = [k for k, line in enumerate(split) if line.strip(" \t\v\f\r")]
                covered = np.zeros(len(full) + 1, np.int64)
                if places.is_valid:
                    np.add.at(covered, places.values.to_numpy(), 1)
                    np.add.at(covered, places.values.to_numpy() + lengths.values.to_numpy(), -1)
                drop = {full[k] for k in np.flatnonzero(np.cumsum(covered)[:-1])}
                texts.append("\n".join([x for k, x in enumerate(split) if k not in drop]) if drop else text)
                counts.append(len(full))
                gone.append(len(drop))
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(gone, pa.int64())], names=["own", "text", "n_lines", "n_removed"])
    kind = joined.schema["own"].dataType.simpleString()
    done = joined.mapInArrow(cut, f"own {kind}, text string, n_lines long, n_removed long")
    return done.select(*(F.col(f"own.`{c}`") if c != "text" else F.col("text") for c in docs.columns),
                       F.col("n_lines"), F.col("n_removed"))
