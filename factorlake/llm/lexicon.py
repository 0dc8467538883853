"""A read-only lexicon from words to lists of ids: a minimal acyclic transducer in one flat file.

Words with the same rest share their states, beginnings and endings alike.  Every edge carries the number of words
that come before those behind it, so the sum along a word's path is its rank, and the rank leads to its ids.  The file
is a plain array of integers that tasks map into memory: workers on one machine share its pages and hold no dictionary.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PARTS = 6


def compiled(words: dict[bytes, bytes]) -> np.ndarray:
    """The transducer of ``words``, each with its ids as packed little-endian 32-bit integers."""
    ordered = sorted(words)
    known: dict[tuple, int] = {}
    below: list[int] = []
    edges: list[tuple[int, int, int]] = []
    final: list[bool] = []
    path: list[tuple[bool, dict[int, int]]] = [(False, {})]

    def close(depth: int, word: bytes) -> None:
        """Give the states of ``word`` behind ``depth`` their numbers; equal states share one."""
        while len(path) > depth:
            ends, out = path.pop()
            shape = (ends, *out.items())
            state = known.setdefault(shape, len(known))
            if state == len(below):
                passed = int(ends)
                for byte, target in out.items():
                    edges.append((state << 8 | byte, target, passed))
                    passed += below[target]
                below.append(passed)
                final.append(ends)
            if path:
                path[-1][1][word[len(path) - 1]] = state

    last = b""
    for word in ordered:
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(same + 1, last)
        path.extend((False, {}) for _ in word[same:])
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    ids = [np.frombuffer(words[w], "<u4") for w in ordered]
    table = np.array(edges, np.int64).reshape(-1, 3)
    parts = [*table.T, np.array(final), np.cumsum([0, *map(len, ids)]), np.concatenate([np.empty(0, "<u4"), *ids])]
    longest = max(map(len, ordered), default=0)
    return np.concatenate([[longest, *(p.size for p in parts)], *parts]).astype("<i8")


class Lexicon:
    """Looks words up in a compiled transducer, all at once."""

    def __init__(self, flat: np.ndarray):
        self.longest = int(flat[0])
        ends = np.cumsum([_PARTS + 1, *flat[1:_PARTS + 1]])
        self.edges, self.targets, self.passed, self.final, self.at, self.ids = (
            flat[a:b] for a, b in zip(ends, ends[1:]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The packed ids of each word, None for words that are not held."""
        sizes = np.array([len(w) for w in words], np.int64)
        data, begins = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state = np.full(len(words), self.final.size - 1)
        rank = np.zeros(len(words), np.int64)
        state[sizes > self.longest] = -1
        on = np.arange(len(words))
        for depth in range(self.longest):
            on = on[(sizes[on] > depth) & (state[on] >= 0)]
            if not on.size:
                break
            wanted = state[on] << 8 | data[begins[on] + depth]
            edge = np.minimum(np.searchsorted(self.edges, wanted), self.edges.size - 1)
            rank[on] += self.passed[edge]
            state[on] = np.where(self.edges[edge] == wanted, self.targets[edge], -1)
        held = (state >= 0) & (self.final[state] == 1)
        rank[~held] = 0
        packed = self.ids.astype("<u4").tobytes() if held.any() else b""
        begin, end = 4 * self.at[rank], 4 * self.at[np.minimum(rank + 1, self.at.size - 1)]
        return [packed[a:b] if h else None for h, a, b in zip(held.tolist(), begin.tolist(), end.tolist())]


def share(spark: SparkSession, flat: np.ndarray, folder: str) -> str:
    """Write a transducer under ``folder`` and have Spark hand it to every executor; return the file's name.

    Executors that start later fetch it too.
    """
    name = f"lexicon-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(flat.tobytes()))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def shared(name: str) -> Lexicon:
    """The transducer that :func:`share` named, mapped into this task's memory."""
    return Lexicon(np.memmap(SparkFiles.get(name), "<i8", "r"))
