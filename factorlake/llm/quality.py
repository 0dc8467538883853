"""Quality rules: text statistics and a perplexity band for each language.

A byte n-gram model with modified Kneser-Ney smoothing is counted over all
documents and grows with them.  Its most frequent n-grams are sent to every
task as arrays; the probabilities of the others are joined to the documents
that hold them.  A document whose perplexity lies outside its language's band,
set by that language's own quartiles, is rejected: text far above the band does
not look like the language, text far below repeats itself.

Words are runs without white space.  Null and empty texts have no words and
fail the base rules.  A null language is a language of its own.  Repeated rows
are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.text import blocks, lines, mix, shingle_hashes, span_hashes, spaces, utf8, words
from factorlake.session import checkpoint_dir

ORDER = 4
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A band reaches so many interquartile ranges beyond the quartiles, but at least ``MIN_MARGIN`` nats.
BAND_WIDTH = 3.0
MIN_MARGIN = 0.12
#: So many n-grams are held by every task; rarer ones are joined.
HELD_NGRAMS = 1 << 20

_IS_MARK = np.array([b < 128 and not bytes([b]).isalnum() and b not in b" \t\n\v\f\r" for b in range(256)])


def ngrams(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of each row's n-grams in order, and the row offsets of these codes.

    A code is the n-gram's bytes read as one number.  A mark that is repeated at once counts once, so long rules of
    marks don't look like easy text.
    """
    once = np.ones(data.size, bool)
    once[1:] = (data[1:] != data[:-1]) | ~_IS_MARK[data[1:]]
    once[rows[:-1][rows[:-1] < data.size]] = True
    code, rows = data[once].astype(np.uint32), np.concatenate([[0], np.cumsum(once)])[rows]
    if code.size < ORDER:
        return np.empty(0, np.uint32), np.zeros(rows.size, np.int64)
    full = (code[:-3] << 24) | (code[1:-2] << 16) | (code[2:-1] << 8) | code[3:]
    inside = np.ones(full.size, bool)
    for back in range(1, ORDER):
        crossing = rows[1:-1] - back
        inside[crossing[(crossing >= 0) & (crossing < full.size)]] = False
    total = np.concatenate([[0], np.cumsum(inside)])
    return full[inside], total[np.minimum(rows, full.size)]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``code`` and ``count`` of every byte n-gram of all texts, summed per task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = np.empty(0, np.uint32), np.empty(0, np.int64)  # of one task's input
        for batch in blocks(batches):
            codes, times = np.unique(ngrams(*utf8(batch.column("text")))[0], return_counts=True)
            both, times = np.concatenate([found, codes]), np.concatenate([counts, times])
            order = np.argsort(both, kind="stable")
            first = _firsts(both[order])
            found, counts = both[order][first], np.add.reduceat(times[order], first) if first.size else times
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts)], names=["code", "count"])
    return docs.select("text").mapInArrow(run, "code long, count long").groupBy("code").agg(
        F.sum("count").alias("count"))


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:ordered.size])


def _cuts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What smoothing takes off counts of 0, 1, 2 and 3 or more, from how many n-grams have a count of 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, n) for n in (ones, twos, threes, fours))
    y = n1 / (n1 + 2 * n2)
    cuts = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return cuts.clip([0, .1, .1, .1], [0, .95, 1.9, 2.8])


def _cuts_of(counts: np.ndarray) -> np.ndarray:
    return _cuts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))


def _smoothed(codes: np.ndarray, counts: np.ndarray, cuts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney probabilities of sorted codes, with all n-grams of each context among them.

    ``lower`` holds the probability of each n-gram without its first byte.
    """
    first = _firsts(codes >> 8)
    size = np.diff(np.append(first, codes.size))
    cut = cuts[np.minimum(counts, 3)]
    total = np.repeat(np.add.reduceat(counts.astype(np.float64), first), size)
    return (counts - cut + np.repeat(np.add.reduceat(cut, first), size) * lower) / total


def _pair_probabilities(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of each byte after each other, by pair code, from the sorted pairs seen and their counts."""
    single, of, kinds = np.unique(pairs & 0xFF, return_inverse=True, return_counts=True)
    lower = _smoothed(single, kinds, _cuts_of(kinds), np.full(single.size, 1 / 256))
    table = np.zeros(1 << 16)
    table[pairs] = _smoothed(pairs, counts, _cuts_of(counts), lower[of])
    return table


def _log_probabilities(codes: bytes, counts: bytes, cuts: tuple[np.ndarray, np.ndarray] | None = None,
                       pairs: np.ndarray | None = None) -> np.ndarray:
    """Natural log probability of each n-gram, from the sorted codes and their counts.

    All n-grams with the same two middle bytes must be given together.  ``cuts`` (for whole n-grams and for their last
    three bytes) and ``pairs`` describe the whole model; without them, the given n-grams are the whole model.
    """
    code, count = np.frombuffer(codes, np.uint32), np.frombuffer(counts, np.int64)
    # a shorter n-gram counts the different bytes seen before it
    triples, of, kinds = np.unique(code & 0xFFFFFF, return_inverse=True, return_counts=True)
    if cuts is None or pairs is None:
        cuts = _cuts_of(count), _cuts_of(kinds)
        pairs = _pair_probabilities(*np.unique(triples & 0xFFFF, return_counts=True))
    lower = _smoothed(triples, kinds, cuts[1], pairs[triples & 0xFFFF])
    return np.log(_smoothed(code, count, cuts[0], lower[of]))


def ngram_model(docs: DataFrame) -> DataFrame:
    """``code``, ``count`` and ``log_p``, the natural log probability of its last byte, of every n-gram of all texts."""
    checkpoint_dir(docs.sparkSession)
    counts = count_ngrams(docs).checkpoint()
    triples = counts.groupBy(F.col("code").bitwiseAND(0xFFFFFF).alias("code")).agg(F.count("*").alias("count"))
    cuts = tuple(_cuts(*table.agg(*[F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)]).first())
                 for table in (counts, triples))
    seen = triples.groupBy(F.col("code").bitwiseAND(0xFFFF).alias("code")).agg(  # 65,536 pairs at most
        F.count("*").alias("count")).toPandas().sort_values("code")
    pairs = _pair_probabilities(seen["code"].to_numpy(np.int64), seen["count"].to_numpy(np.int64)) if len(seen) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = [b for b in batches if b.num_rows]
        if given:
            part = pa.Table.from_batches(given).sort_by("code")
            code, count = part["code"].to_numpy(), part["count"].to_numpy()
            log_p = _log_probabilities(code.astype(np.uint32).tobytes(), count.tobytes(), cuts, pairs)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(count), pa.array(log_p)],
                                             names=["code", "count", "log_p"])
    middle = F.shiftright("code", 8).bitwiseAND(0xFFFF)
    return counts.repartition(middle).mapInArrow(run, "code long, count long, log_p double")


def repeated(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its row hold it twice or more, and is it a later copy."""
    both = mix(keys + mix(row.astype(np.uint64)))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    later = np.zeros(keys.size, bool)
    later[order[1:]] = same
    any_copy = later.copy()
    any_copy[order[:-1]] |= same
    return any_copy, later


def statistics(data: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, duplicate lines and repeated words for each row."""
    def per_row(flags, at=rows):
        return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at]
    starts, ends, first = words(data, rows)
    n_rows, counts = rows.size - 1, np.diff(first)
    row = np.repeat(np.arange(n_rows), counts)
    triples, of = shingle_hashes(span_hashes(data, starts, ends), first, 3)
    whole = counts[of] >= 3
    twice, _ = repeated(triples[whole], of[whole])
    at = np.flatnonzero(np.arange(row.size) + 2 < first[1:][row])[twice] if row.size else np.empty(0, np.int64)
    again = np.zeros(starts.size + 2, bool)
    for k in range(3):
        again[at + k] = True
    begins, stops, first_line = lines(data, rows)
    worded = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    line_row = np.repeat(np.arange(n_rows), np.diff(first_line))
    _, later = repeated(span_hashes(data, begins[worded], stops[worded]), line_row[worded])
    return {"n_words": counts,
            "word_chars": np.diff(per_row(~spaces(data) & ((data & 0xC0) != 0x80))),
            "n_symbols": np.diff(per_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))),
            "n_dup_lines": np.bincount(line_row[worded][later], minlength=n_rows),
            "n_repeat_words": np.diff(per_row(again[:starts.size], first))}


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text as ``version``, ``lang``, the base counts and ``surprise``, the mean negative log probability per byte.

    Surprise is the logarithm of perplexity; it is null for texts shorter than one n-gram.
    """
    model = ngram_model(docs)
    held = model.orderBy(F.col("count").desc(), "code").limit(HELD_NGRAMS + 1).toPandas()
    some_left = len(held) > HELD_NGRAMS
    held = held[:HELD_NGRAMS]
    shared = docs.sparkSession.sparkContext.broadcast((held["code"].to_numpy(np.uint32), held["log_p"].to_numpy(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_p = pa.array(shared.value[0]), np.append(shared.value[1], 0.0)
        for batch in blocks(batches):
            data, rows = utf8(batch.column("text"))
            counts = statistics(data, rows)
            codes, first = ngrams(data, rows)
            at = pc.fill_null(pc.index_in(pa.array(codes), value_set=known), len(known)).to_numpy()
            total = np.concatenate([[0], np.cumsum(log_p[at])])
            rare = at == len(known)
            upto = np.concatenate([[0], np.cumsum(rare)])[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), batch.column("lang"), *(pa.array(counts[m], pa.int64()) for m in _MEASURES),
                 pa.array(np.diff(first)), pa.array(np.diff(total[first])),
                 pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), pa.array(codes[rare].astype(np.int64)))],
                names=["doc_id", "version", "lang", *_MEASURES, "size", "log_p", "rare"])
    columns = ", ".join(f"{m} long" for m in _MEASURES)
    found = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("lang").cast("string"), "text").mapInArrow(
        run, f"doc_id long, version long, lang string, {columns}, size long, log_p double, rare array<long>")
    if some_left:
        found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
        others = found.select("row", F.explode("rare").alias("code")).join(
            model.select("code", F.col("log_p").alias("rare_p")), "code").groupBy("row").agg(F.sum("rare_p").alias("rare_p"))
        found = found.join(others, "row", "left").withColumn("log_p", F.col("log_p") + F.coalesce("rare_p", F.lit(0.0)))
    return found.select("doc_id", "version", "lang", *_MEASURES, F.try_divide(-F.col("log_p"), "size").alias("surprise"))


def verdicts(docs: DataFrame, band_width: float = BAND_WIDTH, min_margin: float = MIN_MARGIN) -> DataFrame:
    """One row per document: the base counts, ``base_failed``, its ``surprise`` and whether it is ``kept``."""
    checkpoint_dir(docs.sparkSession)
    rows = measured(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).checkpoint()
    quartiles = rows.filter(~F.col("base_failed")).groupBy("lang").agg(
        F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.75)), 10000).alias("q"))
    margin = F.greatest(band_width * (F.col("q")[1] - F.col("q")[0]), F.lit(min_margin))
    bands = quartiles.select(F.col("lang").alias("of"), (F.col("q")[0] - margin).alias("low"),
                             (F.col("q")[1] + margin).alias("high"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))
    return rows.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *_MEASURES, "base_failed", kept.alias("kept"), "version", "lang", "surprise", "low", "high")


def accepted(docs: DataFrame, **options) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    fine = verdicts(docs, **options).filter("kept").select(
        F.col("doc_id").alias("of"), F.col("version").alias("of_version")).distinct()
    return docs.select(F.struct("*").alias("own")).join(
        fine, F.col("own.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("own.text") == F.col("of_version")),
        "left_semi").select("own.*")
