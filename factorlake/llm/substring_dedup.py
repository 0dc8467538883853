"""Remove long byte strings that also start in an earlier document, by suffix arrays.

1. Anchors.  Every ``length``-byte string has an anchor, the smallest hash of
   the short grams inside it, so equal strings have equal anchors.  Parts of the
   corpus report each anchor once with its first document and number of
   documents; anchors of a single document are settled.
2. Shards.  A string goes to the shard of the first document that holds its
   anchor.  Neighbouring strings mostly share that document, so whole passages
   travel as one region, and all copies of a string meet in one shard.  Anchors
   of very many documents have a shard of their own instead.
3. Suffix arrays.  Each shard sorts its regions' suffixes by induced sorting.
   Neighbours with a common prefix of ``length`` bytes form groups; all members
   but those of the smallest document are repeats.
4. The repeats go back to the documents and are cut out together.

Strings never cross documents and are judged on the input.  Null and empty
texts lose nothing.  Documents without an id count as later than all others,
and rows that share an id never remove anything from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.suffix_array import Prefixes, permuted_matches, suffix_array
from factorlake.llm.text import blocks, mix, utf8

LENGTH = 50
GRAM = 20
#: Text bytes of a part, and region bytes sorted at once.
PART_BYTES = 24 << 20
SORTED_BYTES = 1 << 20
#: Documents from which on an anchor has its own shard.
COMMON_DOCUMENTS = 1000
_LAST = (1 << 63) - 1

_ANCHORS = "part long, bucket long, anchors binary, firsts binary, documents binary"
_ROUTES = "part long, anchors binary, routes binary"
_REGIONS = "part long, shard long, routes binary, docs binary, versions binary, begins binary, ends binary, text binary"
_REPEATS = "part long, docs binary, versions binary, begins binary, ends binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    words = np.ndarray(data.size - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    size = data.size - GRAM + 1
    h = words[:size] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += words[8:8 + size]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h += words[GRAM - 8:GRAM - 8 + size]
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def anchor_runs(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all ``length``-byte strings: anchor, first and last start of each run with one anchor, its row."""
    empty = np.empty(0, np.int64)
    if data.size < length:
        return empty.astype(np.uint64), empty, empty, empty
    low, wide, width = gram_hashes(data), 1, length - GRAM + 1
    while 2 * wide <= width:
        low = np.minimum(low[:-wide], low[wide:])
        wide *= 2
    if wide < width:
        low = np.minimum(low[:low.size - (width - wide)], low[width - wide:])
    inside = np.ones(low.size + 1, bool)
    inside[-1] = False
    for row_end in rows[1:-1].tolist():
        inside[max(0, row_end - length + 1):row_end] = False
    change = np.ones(low.size, bool)
    change[1:] = (low[1:] != low[:-1]) | (inside[1:-1] != inside[:-2])
    begins = np.flatnonzero(change)
    lasts = np.append(begins[1:], low.size) - 1
    kept = inside[begins]
    begins, lasts = begins[kept], lasts[kept]
    return low[begins], begins, lasts, np.searchsorted(rows, begins, "right") - 1


def _packed(rows: list[list], kind: str) -> pa.Table:
    fields = [f.split() for f in kind.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array([x if t == "long" else np.ascontiguousarray(x).tobytes() for x in c], types[t])
                     for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _joined(column, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column] or [np.empty(0, kind)])


def _split(order_key: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """A stable order by key, and each key with its range in that order."""
    order = np.argsort(order_key, kind="stable")
    keys, at = np.unique(order_key[order], return_index=True)
    return order, list(zip(keys.tolist(), at.tolist(), [*at[1:].tolist(), order.size]))


def _runs_of(group: pa.Table, length: int) -> Iterator[tuple]:
    for batch in blocks(group.select(["doc", "version", "text"]).combine_chunks().to_batches()):
        data, rows = utf8(batch.column("text"))
        yield (batch, data, rows, *anchor_runs(data, rows, length))


def report_anchors(length: int, buckets: int):
    """Each anchor of a part once, with its first document and how many of the part's documents hold it."""
    def report(group: pa.Table) -> pa.Table:
        found = [(a, batch.column("doc").to_numpy()[row]) for batch, _, _, a, _, _, row in _runs_of(group, length)]
        anchors, docs = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((docs, anchors))
        anchors, docs = anchors[order], docs[order]
        new = np.ones(anchors.size, bool)
        new[1:] = anchors[1:] != anchors[:-1]
        at = np.flatnonzero(new)
        new[1:] |= docs[1:] != docs[:-1]
        counts = np.add.reduceat(new, at, dtype=np.int64) if at.size else at
        anchors, docs = anchors[at], docs[at]
        order, ranges = _split((mix(anchors) % np.uint64(buckets)).astype(np.int32))
        part = group.column("part")[0].as_py()
        return _packed([[part, b, anchors[o], docs[o], counts[o]] for b, i, j in ranges for o in [order[i:j]]], _ANCHORS)
    return report


def route_anchors(group: pa.Table) -> pa.Table:
    """For each part, its anchors that several documents hold and the shard key of each."""
    sizes = [len(x.as_buffer()) // 8 for x in group.column("anchors")]
    anchors = _joined(group.column("anchors"), np.uint64)
    docs, counts = _joined(group.column("firsts"), np.int64), _joined(group.column("documents"), np.int64)
    order = np.argsort(anchors, kind="stable")
    at = np.flatnonzero(np.concatenate([[True], anchors[order][1:] != anchors[order][:-1]]))
    total = np.add.reduceat(counts[order], at)
    first = np.minimum.reduceat(docs[order], at)
    route = np.where(total > COMMON_DOCUMENTS, mix(anchors[order][at] + np.uint64(1)), mix(first.astype(np.uint64)))
    members = np.diff(at, append=order.size)
    shared, routes = np.empty(order.size, bool), np.empty(order.size, np.uint64)
    shared[order], routes[order] = np.repeat(total > 1, members), np.repeat(route, members)
    ends = np.cumsum(sizes)
    return _packed([[part, anchors[a:b][shared[a:b]], routes[a:b][shared[a:b]]]
                    for part, a, b in zip(group.column("part").to_pylist(), ends - sizes, ends)], _ROUTES)


def cut_regions(length: int, shards: int):
    """The stretches of a part's texts whose strings share an anchor with another document, by shard."""
    def cut(group: pa.Table, replies: pa.Table) -> pa.Table:
        known, routes = _joined(replies.column("anchors"), np.uint64), _joined(replies.column("routes"), np.uint64)
        if not known.size or not group.num_rows:
            return _packed([], _REGIONS)
        order = np.argsort(known)
        known, routes, out = known[order], routes[order], []
        part = group.column("part")[0].as_py()
        for batch, data, _, anchors, begins, lasts, row in _runs_of(group, length):
            at = np.minimum(np.searchsorted(known, anchors), known.size - 1)
            found = known[at] == anchors
            route, begins, lasts, row = routes[at][found], begins[found], lasts[found], row[found]
            if not route.size:
                continue
            new = np.ones(route.size, bool)
            new[1:] = (route[1:] != route[:-1]) | (begins[1:] != lasts[:-1] + 1) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            ends = lasts[np.append(first[1:], route.size) - 1] + length
            route, begins, row = route[first], begins[first], row[first]
            docs, versions = (batch.column(c).to_numpy()[row] for c in ("doc", "version"))
            offset = utf8(batch.column("text"))[1][row]
            order, ranges = _split((route % np.uint64(shards)).astype(np.int64))
            for shard, i, j in ranges:
                o = order[i:j]
                text = np.concatenate([data[a:b] for a, b in zip(begins[o].tolist(), ends[o].tolist())])
                out.append([part, shard, route[o], docs[o], versions[o], begins[o] - offset[o], ends[o] - offset[o], text])
        return _packed(out, _REGIONS)
    return cut


def repeats_in(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Region, first and last start of each run of strings that a smaller document's region also holds."""
    # each region ends with a mark of its own kind, so that no string goes on into the next one
    ends = np.cumsum(sizes + 1)
    whole = np.zeros(ends[-1], np.uint16)
    region = np.repeat(np.arange(sizes.size, dtype=np.int32), sizes + 1)
    inside = np.ones(whole.size, bool)
    inside[ends - 1] = False
    whole[inside] = text.astype(np.uint16) + 1
    prefixes = Prefixes(whole)
    order = suffix_array(whole, length, prefixes)
    same = permuted_matches(order, prefixes, length, whole.size)
    starts = np.arange(whole.size) + length < ends[region]
    holder = np.where(starts, docs[region], _LAST)[order]
    group = np.flatnonzero(~same[order])
    smallest = np.repeat(np.minimum.reduceat(holder, group), np.diff(group, append=order.size))
    repeat = np.zeros(whole.size + 1, bool)
    repeat[order] = smallest < holder
    repeat[:-1] &= starts
    edge = np.flatnonzero(np.diff(repeat, prepend=False))
    begins, stops = edge[::2], edge[1::2]
    of = region[begins]
    return of, begins - (ends - sizes - 1)[of], stops - 1 - (ends - sizes - 1)[of]


def find_repeats(length: int):
    """Sort a shard's regions, those with one key together, and report the repeated byte ranges by part."""
    def find(group: pa.Table) -> pa.Table:
        route = _joined(group.column("routes"), np.uint64)
        docs, versions, begins, ends = (_joined(group.column(c), np.int64) for c in ("docs", "versions", "begins", "ends"))
        text = _joined(group.column("text"), np.uint8)
        part = np.repeat(group.column("part").to_numpy(), [len(x.as_buffer()) // 8 for x in group.column("routes")])
        sizes = ends - begins
        at = np.cumsum(sizes) - sizes
        order = np.argsort(route, kind="stable")
        full = np.cumsum(sizes[order])
        borders = np.flatnonzero(np.diff(route[order])) + 1
        found, first = [], 0
        while first < order.size:
            k = np.searchsorted(full[borders - 1], (full[first - 1] if first else 0) + SORTED_BYTES, "right")
            later = borders[borders > first]
            last = int(max(borders[k - 1] if k else 0, later[0] if later.size else order.size)) \
                if k < borders.size else order.size
            own = order[first:last]
            joined = np.concatenate([text[a:a + s] for a, s in zip(at[own].tolist(), sizes[own].tolist())])
            of, low, high = repeats_in(joined, sizes[own], docs[own], length)
            found.append((own[of], low, high))
            first = last
        which, low, high = (np.concatenate(x) for x in zip(*found))
        order, ranges = _split(part[which])
        return _packed([[p, docs[w], versions[w], begins[w] + low[o], begins[w] + high[o] + length]
                        for p, i, j in ranges for o in [order[i:j]] for w in [which[o]]], _REPEATS)
    return find


def union(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal ranges that overlapping or touching ranges cover."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], begins[1:] > reach[:-1]])
    return begins[new], np.append(reach[:-1][new[1:]], reach[-1])


def cut_out(texts: bool):
    """What is left of each document: counts, a digest and, if asked for, the bytes."""
    def cut(group: pa.Table, repeats: pa.Table) -> pa.Table:
        docs, versions, begins, ends = (_joined(repeats.column(c), np.int64) for c in ("docs", "versions", "begins", "ends"))
        order, ranges = _split(mix(docs) ^ versions.view(np.uint64))
        of = {key: order[i:j] for key, i, j in ranges}
        keys = (mix(group.column("doc").to_numpy()) ^ group.column("version").to_numpy().view(np.uint64)).tolist()
        rows = []
        for key, text in zip(keys, group.column("text")):
            raw = text.as_buffer() if text.is_valid else b""
            left, removed, spans = hashlib.sha256(), 0, 0
            kept, at = [], 0
            if key in of:
                low, high = union(begins[of[key]], ends[of[key]])
                removed, spans = int((high - low).sum()), low.size
                for a, b in zip(low.tolist(), high.tolist()):
                    kept.append(memoryview(raw)[at:a])
                    at = b
            kept.append(memoryview(raw)[at:])
            for piece in kept:
                left.update(piece)
            rows.append((len(raw), removed, spans, left.hexdigest(), b"".join(kept) if texts else None))
        columns = list(zip(*rows)) or [()] * 5
        out = [group.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())]
        return pa.table(out + ([pa.array(columns[4], pa.binary())] if texts else []),
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * texts)
    return cut


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, texts: bool = False) -> DataFrame:
    """One row per document with the bytes removed and the digest of those kept; ``texts`` adds them as ``kept``."""
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // PART_BYTES)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
                       F.xxhash64("text").alias("version"), "text")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc", "version"), F.lit(parts)))
    by_part = rows.groupBy("part")
    anchors = by_part.applyInArrow(report_anchors(length, parts), _ANCHORS)
    routes = anchors.groupBy("bucket").applyInArrow(route_anchors, _ROUTES)
    regions = by_part.cogroup(routes.groupBy("part")).applyInArrow(cut_regions(length, 2 * parts), _REGIONS)
    repeats = regions.groupBy("shard").applyInArrow(find_repeats(length), _REPEATS)
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(
        cut_out(texts), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
        + ", kept binary" * texts)
