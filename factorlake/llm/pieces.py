"""SentencePiece encoding with the source span of every piece, and decoding.

The model's bytes travel with the task, so no worker needs the file.

Normalisation replaces the longest matching prefix by the model's compiled
character map and records for each normalised character where it came from.
A piece covers a run of normalised characters, so its span in the original
text follows from that alignment (:func:`piece_spans`).

Encoding is exactly the library's.  Where the model leaves characters as they
are and no piece continues past a word into the next space, merges cannot
cross that border: each word is then encoded once and its ids are reused.
Models or texts for which this does not hold are encoded whole.

Empty and null texts have only the begin and end ids.  Rows are independent:
repeated rows, null ids and an empty table need no special care.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from factorlake.llm.text import blocks

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words whose ids a task remembers; it forgets them when it ends.
CACHE_WORDS = 200_000

_UNITS = re.compile(" +[^ ]*")


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``; by default the 32k BPE model in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


class Encoder:
    """Ids as little-endian unsigned 32-bit integers, with begin and end ids."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.by_word = self._words_are_independent()
        self.widths = np.array([0 if self.library.is_control(i) else 1 if self.library.is_byte(i)
                                else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)])
        self.known: dict[str, bytes] = {}
        self.begin, self.end = (np.array([i], "<u4").tobytes()
                                for i in (self.library.bos_id(), self.library.eos_id()))

    def _words_are_independent(self) -> bool:
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        probe = "  AﬁÅＡ é\t\n x "
        same = self.library.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        return same and not crossing and self.library.piece_to_id(SPACE) != self.library.unk_id()

    def _learn(self, units: set[str]) -> None:
        """Encode the words in ``units`` that are not known yet, in one call."""
        new = [u for u in units if u not in self.known]
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known.clear()
            new = list(units)
        for unit, ids in zip(new, self.library.encode([u[1:] for u in new], num_threads=1)):
            self.known[unit] = np.array(ids, "<u4").tobytes()
        if " " in units:
            self.known[" "] = np.array([self.library.piece_to_id(SPACE)], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        units = [_UNITS.findall(" " + t) if t and self.by_word and SPACE not in t else None for t in texts]
        self._learn(set().union(*(u for u in units if u)))
        known = self.known
        return [self.begin + (b"".join([known[u] for u in own]) if own else
                              np.array(self.library.encode(text) if text else [], "<u4").tobytes()) + self.end
                for text, own in zip(texts, units)]

    def decode(self, packed: bytes) -> str:
        return self.library.decode(np.frombuffer(packed, "<u4").tolist())

    def spans(self, text: str, packed: bytes) -> np.ndarray:
        """Begin and end of each id in the bytes of ``text``, as :func:`piece_spans` gives them.

        Where the model leaves characters as they are, only the space that it puts first shifts them.
        """
        ids = np.frombuffer(packed, "<u4")
        if not self.by_word or SPACE in text:
            return piece_spans(self.library, self.pieces, text, ids)
        ends = np.cumsum(self.widths[ids]) - 1
        spans = np.maximum(np.stack([ends - self.widths[ids], ends], axis=1), 0)
        spans[[0, -1]] = 0
        return spans


def piece_spans(library: SentencePieceProcessor, pieces: list[str], text: str, ids: np.ndarray) -> np.ndarray:
    """Begin and end of each id in the UTF-8 bytes of ``text``, one row per id; (0, 0) for control ids.

    Spans are in order and cover the text without gaps.  A byte-fallback piece
    covers its single byte; a piece that normalisation added covers nothing.
    """
    normal, source = library.normalize(text, with_offsets=True)
    chars = np.array([len(c.encode()) for c in text], np.int64)
    at_char = np.concatenate([[0], np.cumsum(chars)])
    source = np.array([*source[:len(normal)], len(text)], np.int64)
    begins = at_char[source]
    widths = np.array([len(c.encode()) for c in normal], np.int64)
    ends_in = np.cumsum(widths)
    byte_char = np.repeat(np.arange(len(normal)), widths)
    inside = np.arange(byte_char.size) - np.repeat(ends_in - widths, widths)
    kept = np.repeat(widths == np.diff(begins), widths)
    to_source = np.append(begins[byte_char] + np.where(kept, inside, 0), at_char[-1])
    out, at = np.zeros((ids.size, 2), np.int64), 0
    for k, i in enumerate(ids.tolist()):
        if library.is_control(i):
            continue
        if library.is_byte(i):
            size = 1
        elif library.is_unknown(i):
            size = int(ends_in[byte_char[at]]) - at
        else:
            size = len(pieces[i].encode())
        out[k] = to_source[at], to_source[min(at + size, byte_char.size)]
        at += size
    return out


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _encoded(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[tuple]:
    """Each block of rows with its texts and their packed ids."""
    try:
        for batch in blocks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield batch, texts, encoder.encode(texts)
    finally:
        encoder.known = {}


def encode(docs: DataFrame, model: bytes, spans: bool = True, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, and with ``spans`` the source bytes of each id as ``begins`` and ``ends``."""
    kind = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch, texts, packed in _encoded(batches, encoder):
            sizes = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            columns = [np.frombuffer(b"".join(packed), "<i4")]
            if spans:
                where = np.concatenate([encoder.spans(t, p) for t, p in zip(texts, packed)]).astype(np.int32)
                columns += [where[:, 0], where[:, 1]]
            lists = [pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.ascontiguousarray(c))).cast(kind)
                     for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *lists],
                                             names=[key, "ids", "begins", "ends"][:2 + 2 * spans])
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema['key'].dataType.simpleString()}, ids array<int>"
                           + ", begins array<int>, ends array<int>" * spans)


def encode_digests(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode every text; return counts and digests instead of the ids themselves.

    ``n_tokens`` counts all ids, ``ids_sha256`` digests them as little-endian
    unsigned 32-bit integers and ``decoded_sha256`` the decoded text in UTF-8.
    ``spans_sha256`` digests the begin and end of every id's source bytes in the
    same form as the ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch, texts, packed in _encoded(batches, encoder):
            spans = [encoder.spans(t, p).astype("<u4").tobytes() for t, p in zip(texts, packed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(p) // 4 for p in packed], pa.int64()),
                 pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                 pa.array([hashlib.sha256(encoder.decode(p).encode()).hexdigest() for p in packed]),
                 pa.array([hashlib.sha256(s).hexdigest() for s in spans])],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, "
                           "spans_sha256 string")
