"""Exact document deduplication by content-defined chunk recipes.

A text is cut where its own bytes say so, and every chunk is named by its
SHA-256 digest, which verifies its bytes.  The ordered list of these names is
the text's recipe: two texts are equal exactly when their recipes are.  Only
recipes, some tens of bytes a document, are shuffled and compared; the texts
are read once and never move.

Texts are compared after every run of white space (space, tab, line feed,
vertical tab, form feed, carriage return) is replaced by one space.  Null
counts as empty, and all empty texts are equal.  The row with the smallest id
stays; null ids come last.  Rows that share both id and text form one group
with equal results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.text import blocks, mix, runs, spaces, utf8
from factorlake.session import checkpoint_dir

#: Shortest and longest chunk in bytes; the mean lies near ``MIN_CHUNK`` + 2,048.
MIN_CHUNK = 1 << 10
MAX_CHUNK = 1 << 14
_CUT_MASK = np.uint64(2047)
_WINDOW = 8


def single_spaced(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and row offsets after replacing each white-space run of a row by one space."""
    white = spaces(data)
    starts, ends = runs(white, rows)
    keep = ~white
    keep[starts] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    return np.where(white, np.uint8(32), data)[keep], total[rows]


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions after which the eight bytes just read end a chunk."""
    if data.size < _WINDOW:
        return np.empty(0, np.int64)
    words = np.ndarray(data.size - _WINDOW + 1, "<u8", np.ascontiguousarray(data), strides=(1,))
    return np.flatnonzero((mix(words) & _CUT_MASK) == 0) + _WINDOW


def chunk_ends(cuts: np.ndarray, start: int, end: int) -> list[int]:
    """Chunk ends of the text at ``start`` to ``end``: cut points that keep to the length limits.

    Windows that reach back before ``start`` lie under the minimum length, so
    the ends depend on the text alone.
    """
    out = []
    while end - start > MIN_CHUNK:
        k = np.searchsorted(cuts, start + MIN_CHUNK)
        start = min(int(cuts[k]) if k < cuts.size else end, start + MAX_CHUNK, end)
        out.append(start)
    return out if out and out[-1] == end else [*out, end]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        data, rows = single_spaced(*utf8(batch.column("text")))
        cuts, raw = cut_points(data), memoryview(np.ascontiguousarray(data))
        recipes, digests = [], []
        for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            ends = chunk_ends(cuts, start, end)
            whole = hashlib.sha256(raw[start:end])
            names = [whole.digest()] if len(ends) == 1 else \
                [hashlib.sha256(raw[a:b]).digest() for a, b in zip([start, *ends], ends)]
            recipes.append(b"".join(names))
            digests.append(whole.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(recipes, pa.binary()), pa.array(digests)],
            names=["doc_id", "recipe", "text_sha256"])


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``recipe`` (the chunks' SHA-256 digests in order) and the whole text's ``text_sha256``."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _recipes, "doc_id long, recipe binary, text_sha256 string")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the document it equals that stays, the group's size and whether it stays itself."""
    checkpoint_dir(docs.sparkSession)
    recipes = chunk_recipes(docs).checkpoint()
    groups = (recipes.groupBy("recipe")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .filter("group_size > 1").withColumnRenamed("recipe", "of"))
    return recipes.join(groups, F.col("recipe") == F.col("of"), "left").select(
        "doc_id", F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("of").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")
