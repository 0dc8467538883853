"""Byte-pair encoding with word ends, and decoding, through a lexicon of frequent words.

Spark counts the corpus's words.  The most frequent ones are compiled with their ids into a minimal acyclic transducer
(:mod:`factorlake.llm.lexicon`) that every task maps into memory; all others are merged one pair at a time, the
lowest-ranked and then leftmost pair first.  The lexicon only saves work: ids are the same without it.

The tokenizer must drop white space, so that words can be encoded on their own.  Its special tokens count as such where
a text spells them out.  Null and empty texts have no ids.  Rows are independent: repeated rows, null ids, other
columns and an empty table need no special care.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorlake.llm import lexicon
from factorlake.llm.text import blocks
from factorlake.session import checkpoint_dir

DEFAULT_TOKENIZER = "word_bpe_49k.json"
#: Words in the lexicon, the most frequent first, and the characters a word may have there: at most some 20 MB.
LEXICON_WORDS, WORD_CHARS = 200_000, 40

# How printable ASCII words are parted: "don't" holds "don" and "'t", digits stand alone, other signs together.
_ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_PROBE = "Don't  stop\n42 grÖßer, naïve!! 日本語"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``; by default the 49k word-end model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


class Merger:
    """Exact ids of single words, and the words that ids stand for."""

    def __init__(self, source: str):
        self.library = Tokenizer.from_str(source)
        described = json.loads(source)
        model, vocabulary = described["model"], described["model"]["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocabulary = vocabulary
        self.rules = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a.removesuffix(self.end) + b])
                      for rank, (a, b) in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.tokens = np.array([tokens.get(i, "") for i in range(max(tokens) + 1)], object)
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        own = b"".join(map(self.word, _PROBE.split()))
        if np.frombuffer(own, "<u4").tolist() != self.library.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError("only tokenizers that split at white space and drop it can be used")

    def _merged(self, part: str) -> list[int]:
        """Join the pair with the lowest rank, the leftmost first, until no pair can be joined."""
        ids = [self.vocabulary[c] for c in part[:-1]] + [self.vocabulary[part[-1] + self.end], None]
        rules, last = self.rules, len(ids) - 1
        right, left = list(range(1, last + 2)), list(range(-1, last))
        waiting = [(rules[pair], at) for at, pair in enumerate(pairwise(ids)) if pair in rules]
        heapify(waiting)
        while waiting:
            rule, at = heappop(waiting)
            gone = right[at]
            if ids[at] is None or rules.get((ids[at], ids[gone])) != rule:
                continue
            ids[at], ids[gone], right[at] = rule[1], None, right[gone]
            left[right[at]] = at
            for first in (left[at], at):
                pair = (ids[first], ids[right[first]]) if first >= 0 else None
                if pair in rules:
                    heappush(waiting, (rules[pair], first))
        return [i for i in ids if i is not None]

    def parts(self, word: str) -> list[str]:
        """A text without spaces, tabs and line breaks, cut where no pair may be joined; special tokens stay whole."""
        if self.at_special and self.at_special.search(word):
            return [part for piece in self.at_special.split(word) if piece
                    for part in ([piece] if piece in self.special else self.parts(piece))]
        if word.isascii() and word.isprintable():
            return _ASCII_PARTS.findall(word.lower())
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]

    def part(self, part: str) -> bytes:
        """The packed ids of one of the :meth:`parts` of a word."""
        return np.array([self.special[part]] if part in self.special else self._merged(part), "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """The packed ids of a text without spaces, tabs and line breaks."""
        return b"".join(map(self.part, self.parts(word)))

    def shown(self, packed: list[bytes]) -> list[str]:
        """Decoded ids: the tokens of each item, parted by spaces."""
        tokens = self.tokens[np.frombuffer(b"".join(packed), "<u4")].tolist()
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).tolist()
        return [" ".join(tokens[a:b]) for a, b in pairwise(ends)]


@lru_cache(maxsize=1)
def _merger(source: str) -> Merger:
    return Merger(source)


def frequent_words(docs: DataFrame, source: str, text: str = "text", most: int = LEXICON_WORDS) -> dict[bytes, bytes]:
    """The ``most`` frequent words of all texts with their ids; words of ASCII characters in lower case."""
    word = F.explode(F.split(F.col(text), "[ \\t-\\r]+"))
    plain = F.when(F.length("word") == F.octet_length("word"), F.lower("word")).otherwise(F.col("word"))
    counts = docs.select(word.alias("word")).groupBy(plain.alias("word")).count()
    counts = counts.filter(F.length("word").between(1, WORD_CHARS))
    for special in _merger(source).special:
        counts = counts.filter(~F.contains(F.lower("word"), F.lit(special.lower())))
    top = counts.orderBy(F.desc("count"), "word").limit(most).select("word")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(source)
        for batch in batches:
            ids = [merger.word(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["word", "ids"])
    table = top.repartition(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        run, "word string, ids binary").toArrow()
    return dict(zip((w.encode() for w in table["word"].to_pylist()), table["ids"].to_pylist()))


def share_lexicon(docs: DataFrame, source: str, text: str = "text", most: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of ``docs`` and hand them to all executors; the name is for :func:`encode`."""
    spark = docs.sparkSession
    return lexicon.share(spark, lexicon.compiled(frequent_words(docs, source, text, most)), checkpoint_dir(spark))


def _encoded(batches: Iterator[pa.RecordBatch], source: str, name: str) -> Iterator[tuple]:
    """Each block of rows with its texts' words and the packed ids of each different word.

    Words that the lexicon lacks are cut into parts, many of which it holds as words of their own.
    """
    merger, frequent = _merger(source), lexicon.shared(name)
    for batch in blocks(batches):
        texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
        different = list(set().union(*texts))
        found = frequent.find([w.lower() if w.isascii() else w for w in different])
        ids = dict(zip(different, found))
        unseen = {w: merger.parts(w.decode()) for w, held in ids.items() if held is None}
        parts = list(set().union(*unseen.values()))
        held = frequent.find([p.encode() if p.isascii() else b"" for p in parts])
        merged = {p: merger.part(p) if known is None else known for p, known in zip(parts, held)}
        ids.update((w, b"".join([merged[p] for p in own])) for w, own in unseen.items())
        yield batch, texts, ids


def encode(docs: DataFrame, source: str, name: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` of every text; ``name`` is the lexicon that :func:`share_lexicon` made."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, ids in _encoded(batches, source, name):
            packed = [b"".join([ids[w] for w in words]) for words in texts]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists.cast(pa.list_(pa.int32()))], names=[key, "ids"])
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema['key'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, source: str, key: str = "doc_id") -> DataFrame:
    """``key`` and the ``text`` that ``ids`` stand for; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(source)
        for batch in batches:
            texts = merger.shown([np.array(i or [], "<u4").tobytes() for i in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=[key, "text"])
    rows = encoded.select(F.col(key).alias("key"), "ids")
    return rows.mapInArrow(run, f"`{key}` {rows.schema['key'].dataType.simpleString()}, text string")


def encode_digests(docs: DataFrame, source: str, name: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode every text; return counts and digests instead of the ids themselves.

    ``n_tokens`` counts all ids, ``ids_sha256`` digests them as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` the decoded text in UTF-8.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(source)
        for batch, texts, ids in _encoded(batches, source, name):
            shown = dict(zip(ids, merger.shown(list(ids.values()))))
            packed = [b"".join([ids[w] for w in words]) for words in texts]
            decoded = (" ".join([s for w in words if (s := shown[w])]) for words in texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(p) // 4 for p in packed], pa.int64()),
                 pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                 pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded])],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
