"""Vectorised text helpers shared by the corpus operators.

Texts arrive in Arrow batches.  A block of rows is viewed as one byte array
plus row offsets, so splitting into words or lines and hashing the pieces are
a few numpy passes instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; keeps the working arrays of a task small.
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_STEP = 4096


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Re-slice batches so that each holds at most ``max_bytes`` of ``column`` (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, done + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the ``n + 1`` row offsets into them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    size = len(column)
    rows = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + size + 1]
    rows = rows.astype(np.int64)
    if data is None or rows[0] == rows[-1]:
        return np.empty(0, np.uint8), np.zeros(size + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]


def spaces(data: np.ndarray) -> np.ndarray:
    """True for the bytes space, tab, line feed, vertical tab, form feed and carriage return."""
    return _IS_SPACE[data]


def runs(inside: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal true runs of ``inside``; a run never crosses a row offset."""
    if not inside.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = rows[(rows > 0) & (rows < inside.size)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each row the index of its first word (``n + 1`` values)."""
    starts, ends = runs(~spaces(data), rows)
    return starts, ends, np.searchsorted(starts, rows)


def lines(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the ``\\n``-split lines of each row, and each row's first line index."""
    breaks = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([breaks, rows[1:]]), kind="stable")
    first = np.searchsorted(breaks, rows) + np.arange(rows.size)
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = rows[:-1]
    return starts, ends, first


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 ** 64."""
    out = np.full(count, base & ((1 << 64) - 1), np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    v = values.astype(np.uint64)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to a 64-bit hash of each byte span, the same wherever the span stands.

    One running total of byte values times powers serves all spans.  A power is
    the product of a coarse and a fine one, so only two short tables are kept.
    """
    steps = data.size // _STEP + 1
    coarse, fine = _powers(pow(_MULTIPLIER, _STEP, 1 << 64), steps), _powers(_MULTIPLIER, _STEP)
    coarse_back, fine_back = _powers(pow(_INVERSE, _STEP, 1 << 64), steps), _powers(_INVERSE, _STEP)
    total = np.zeros(steps * _STEP + 1, np.uint64)
    total[1:data.size + 1] = _byte_values()[data]
    grid = total[1:].reshape(steps, _STEP)
    grid *= fine
    grid *= coarse[:, None]
    np.cumsum(total, out=total)

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = coarse_back[starts // _STEP] * fine_back[starts % _STEP]
        return mix((total[ends] - total[starts]) * inverse + (ends - starts).astype(np.uint64))
    return hashes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of one set of byte spans."""
    return span_hasher(data)(starts, ends)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a row, and the row of each.

    ``first`` holds each row's first word index.  A row with fewer words, but
    at least one, has a single shingle of all its words.
    """
    counts = np.diff(first)
    if not hashes.size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(hashes.size, np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(hashes.size)
    for k in range(width):
        total = total * np.uint64(_MULTIPLIER) + np.where(left > k, padded[k:k + hashes.size], np.uint64(0))
    row = np.repeat(np.arange(counts.size), counts)
    whole = (left >= width) | ((np.arange(hashes.size) == first[row]) & (counts[row] < width))
    return mix(total[whole]), row[whole]
