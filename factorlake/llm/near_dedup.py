"""Near-duplicate documents by DartMinHash signatures, banded joins and an exact check.

A text is the weighted set of its five-word shingles, a shingle weighing as
often as it occurs.  Each unit of weight throws hashed darts, a Poisson process
in rank that depends on the shingle alone; every dart falls on one coordinate
of the signature, which keeps the earliest.  The number of darts follows from
the signature's length, not the text's, so long texts cost little more than
reading them.  Two texts agree on a coordinate with the probability of their
weighted Jaccard similarity.

Equal signatures are merged first.  The rest meet in bands; inside a band's
bucket each document is compared with the bucket's centres, documents that
resemble no earlier one, so a group of copies gives a link for each member
rather than all pairs.  Very large buckets are split, and their centres meet
again.  Every link is then checked on the full shingle sets, and linked
documents form classes.

A link that fails the check may have hidden true ones, so members of different
classes that still share a bucket are compared with each other, likeliest
first, until no two classes in it hold texts as similar as asked for.

A text of fewer than five words is one shingle.  Empty and null texts, and rows
without an id, are in no class but their own.  Repeated rows share a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.components import components
from factorlake.llm.text import blocks, mix, shingle_hashes, span_hashes, utf8, words
from factorlake.session import checkpoint_dir

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 5
COORDINATES = BANDS * ROWS
#: Darts of a text: enough to reach all coordinates but for one text in a few hundred.
DARTS = COORDINATES * (np.log(COORDINATES) + 5)
#: A link is checked exactly when its estimate lies no further than this below the similarity asked for.
SLACK = 0.13
#: Members of a bucket that are compared in one task.
BUCKET_ROWS = 4096
_BAND_STEP = 32
_MAJOR, _MINOR, _PROBE = range(3)


def weighted_shingles(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each unit of weight of each row's shingles, sorted by row, and the row of each."""
    starts, ends, first = words(data, rows)
    hashes, row = shingle_hashes(span_hashes(data, starts, ends), first, WIDTH)
    order = np.lexsort((hashes, row))
    hashes = hashes[order]
    new = np.ones(hashes.size, bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    at = np.arange(hashes.size)
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), row


def signatures(units: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
    """The earliest dart on each coordinate, as 16 bits of its hash; one signature a row."""
    best = np.full(n_rows * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    reach = DARTS / np.maximum(np.bincount(row, minlength=n_rows), 1)
    limit, rank, seed = reach[row], np.zeros(units.size), units
    while seed.size:
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        rank = rank - np.log((seed >> np.uint64(11)).astype(np.float64) / (1 << 53) + 1e-17)
        live = rank < limit
        seed, rank, limit, row = seed[live], rank[live], limit[live], row[live]
        dart = mix(seed)
        # positive floats order like their bits; the low 16 bits make room for the dart's own
        value = (rank.view(np.uint64) & ~np.uint64(0xFFFF)) | (dart & np.uint64(0xFFFF))
        np.minimum.at(best, row * COORDINATES + ((dart >> np.uint64(20)) % np.uint64(COORDINATES)).astype(np.int64),
                      value)
    return (best & np.uint64(0xFFFF)).astype(np.uint16).reshape(n_rows, COORDINATES)


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``signature`` (null for a text without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            units, row = weighted_shingles(*utf8(batch.column("text")))
            found = signatures(units, row, batch.num_rows)
            some = np.bincount(row, minlength=batch.num_rows) > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.tobytes() if k else None for s, k in zip(found, some)],
                                                  pa.binary())], names=["doc_id", "signature"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, signature binary")


def _compare(least: float):
    """A link from each row to the likest centre of its bucket and part; rows that resemble none become one."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, centres = None, [], np.empty((64, COORDINATES), np.uint16)
        for batch in batches:
            out = []
            for key, part, doc, raw in zip(*(batch.column(c).to_pylist() for c in ("key", "part", "doc", "signature"))):
                if (key, part) != group:
                    group, ids = (key, part), []
                own = np.frombuffer(raw, np.uint16)
                agreed = (centres[:len(ids)] == own).sum(1)
                if ids and agreed.max() >= least * COORDINATES:
                    out.append((key, doc, ids[int(agreed.argmax())]))
                else:
                    if len(ids) == len(centres):
                        centres = np.concatenate([centres, np.empty_like(centres)])
                    centres[len(ids)] = own
                    ids.append(doc)
                    out.append((key, doc, None))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "a", "b"])
    return links


def candidate_links(distinct: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` that share a band and whose signatures agree nearly enough, and the members of buckets."""
    width = 2 * ROWS
    # the low bits of a key name its band
    keys = F.array(*(F.xxhash64(F.substring("signature", 1 + i * width, width), F.lit(i)).bitwiseAND(
        F.lit(-_BAND_STEP)).bitwiseOR(F.lit(i)) for i in range(BANDS)))
    banded = distinct.select("doc", F.explode(keys).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").withColumnRenamed(
        "key", "of")
    met = banded.join(shared, F.col("key") == F.col("of")).select(
        "key", "doc", F.ceil(F.col("members") / BUCKET_ROWS).alias("parts"))

    def compared(rows: DataFrame) -> DataFrame:
        return (rows.join(distinct, "doc").repartition("key", "part")
                # one order for all buckets: copies then meet the same few centres everywhere
                .sortWithinPartitions("key", "part", F.xxhash64("doc"), "doc")
                .mapInArrow(_compare(similarity - SLACK), "key long, a long, b long"))

    first = compared(met.withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")))).checkpoint()
    split = met.filter("parts > 1").select("key", F.lit(0).cast("long").alias("part")).distinct()
    again = compared(first.filter("b IS NULL").select("key", F.col("a").alias("doc")).join(split, "key"))
    links = first.unionByName(again).filter("b IS NOT NULL").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return links, first.select("key", F.col("a").alias("doc"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``node`` and its sorted weighted shingles, four bytes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            units, row = weighted_shingles(*utf8(batch.column("text")))
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            short = (units >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([np.sort(short[a:b]).tobytes() for a, b in zip(first, first[1:])],
                                                pa.binary())], names=["node", "units"])
    return docs.mapInArrow(run, "node long, units binary")


def similarity_of(one: bytes, other: bytes) -> float:
    """Weighted Jaccard similarity of two sorted sets of units."""
    a, b = np.frombuffer(one, np.uint32), np.frombuffer(other, np.uint32)
    both = np.sort(np.concatenate([a, b]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common / max(1, both.size - common)


def sets_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingle sets of the documents that ``nodes`` names."""
    return shingle_sets(docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(nodes, "node")
                        ).dropDuplicates(["node"]).checkpoint()


def verified(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The links whose texts really are as similar as asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [similarity_of(x.as_py(), y.as_py()) >= similarity
                    for x, y in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return (links.join(sets.select(F.col("node").alias("a"), F.col("units").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("units").alias("right")), "b")
            .mapInArrow(run, "a long, b long"))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each key and part, which arrive in a row."""
    held, last = [], None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key, part = batch.column("key").to_numpy(), batch.column("part").to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if held and (key[start], part[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key[start], part[start]
    if held:
        yield pa.Table.from_batches(held)


def _partners(tile: pa.Table, label: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row and the probes of other classes that it resembles, likeliest first.

    Two texts that share several bands are partners in the first of them only.
    ``label`` holds the classes and may change between rows.
    """
    band = tile.column("key")[0].as_py() % _BAND_STEP
    doc, role = tile.column("doc").to_numpy(), tile.column("role").to_numpy()
    signs = np.frombuffer(b"".join(tile.column("signature").to_pylist()), np.uint16).reshape(-1, COORDINATES)
    probes = np.flatnonzero(role == _PROBE)
    for row in np.flatnonzero(role != _PROBE):
        other = label[probes] != label[row]
        if role[row] == _MINOR:  # both are probes: one order is enough
            other &= doc[probes] > doc[row]
        near = probes[other]
        same = signs[near] == signs[row]
        agreed = same.sum(1)
        likely = np.flatnonzero(agreed >= least * COORDINATES)
        likely = likely[same[likely].reshape(-1, BANDS, ROWS).all(2).argmax(1) == band]
        if likely.size:
            yield int(row), near[likely[np.argsort(-agreed[likely], kind="stable")]]


def links_between_classes(members: DataFrame, distinct: DataFrame, classes: DataFrame, sets: DataFrame,
                          similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that hold similar texts in a common bucket.

    In each bucket the members outside its largest class are probes for all
    others.  Large buckets are cut into tiles of some members and some probes.
    """
    placed = members.join(classes, F.col("doc") == F.col("node"), "left").select(
        "key", "doc", F.coalesce("component", "doc").alias("class"))
    mixed = placed.groupBy("key", "class").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "class")).alias("top")).filter("top.n < size").select(
        F.col("key").alias("of"), F.col("top.class").alias("major"),
        F.ceil(F.col("size") / BUCKET_ROWS).alias("across"),
        F.ceil((F.col("size") - F.col("top.n")) / BUCKET_ROWS).alias("down"))
    open_rows = placed.join(mixed, F.col("key") == F.col("of"))
    x, y = F.pmod(F.xxhash64("doc"), "across"), F.pmod(F.xxhash64("doc"), "down")

    def tiles(role, part):
        return F.transform(part, lambda p: F.struct(p.cast("long").alias("part"), role.cast("int").alias("role")))
    own = tiles(F.when(F.col("class") == F.col("major"), _MAJOR).otherwise(_MINOR),
                F.transform(F.sequence(F.lit(0).cast("long"), F.col("down") - 1), lambda k: x * F.col("down") + k))
    probe = tiles(F.lit(_PROBE),
                  F.transform(F.sequence(F.lit(0).cast("long"), F.col("across") - 1), lambda k: k * F.col("down") + y))
    dealt = open_rows.select("key", "doc", "class", F.explode(
        F.when(F.col("class") == F.col("major"), own).otherwise(F.concat(own, probe))).alias("at")).select(
        "key", "at.part", "doc", "class", "at.role")
    least = similarity - SLACK

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            some = np.zeros(tile.num_rows, bool)
            for row, near in _partners(tile, tile.column("class").to_numpy(), least):
                some[row] = some[near] = True
            if some.any():
                yield from tile.filter(pa.array(some)).combine_chunks().to_batches()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            label, units, found = tile.column("class").to_numpy().copy(), tile.column("units"), []
            for row, near in _partners(tile, label, least):
                own = units[row].as_py()
                for other in near:
                    if label[other] != label[row] and similarity_of(own, units[int(other)].as_py()) >= similarity:
                        found.append((label[row], label[other]))
                        label[label == label[other]] = label[row]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    kind = "key long, part long, doc long, class long, role int, signature binary"
    near = (dealt.join(distinct, "doc").select("key", "part", "doc", "class", "role", "signature")
            .repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(alike, kind).checkpoint())
    return (near.join(sets, F.col("doc") == F.col("node")).drop("node").repartition("key", "part")
            .sortWithinPartitions("key", "part").mapInArrow(linked, "a long, b long").checkpoint())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``class_id``, the smallest id of its class, and whether the document stays."""
    checkpoint_dir(docs.sparkSession)
    rows = signed(docs).checkpoint()
    distinct = (rows.filter("signature IS NOT NULL AND doc_id IS NOT NULL").groupBy("signature")
                .agg(F.min("doc_id").alias("doc")).checkpoint())
    links, members = candidate_links(distinct, similarity)
    # texts are moved once, for both checks
    sets = sets_of(members.select(F.col("doc").alias("node")).distinct(), docs)
    classes = components(verified(links, sets, similarity)).checkpoint()
    joined = components(links_between_classes(members, distinct, classes, sets, similarity)).select(
        F.col("node").alias("class"), F.col("component").alias("whole"))
    named = distinct.join(classes, F.col("doc") == F.col("node"), "left").withColumn(
        "class", F.coalesce("component", "doc")).join(joined, "class", "left").select(
        F.col("signature").alias("of"), F.coalesce("whole", "class").alias("class_id"))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return rows.join(named, F.col("signature") == F.col("of"), "left").select(
        "doc_id", found.alias("class_id"), F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one of each class, the one with the smallest id; rows without an id all stay."""
    gone = near_duplicate_classes(docs, similarity).filter("NOT kept").select(F.col("doc_id").alias("of")).distinct()
    return docs.select(F.struct("*").alias("own")).join(
        gone, F.col("own.doc_id") == F.col("of"), "left_anti").select("own.*")
