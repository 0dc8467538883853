"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only whether a whole document is toxic.  Token labels come from
them: a word, or a word's beginning, that appears in toxic documents far more
often than chance allows marks its tokens there.  The field learns word and
prefix weights and transitions from these labelled tokens.  Forward-backward
marginals then give every token's probability; they add up to a document score
and name the offending byte spans.

The model is fitted on at most ``max_labelled`` labelled documents, drawn by a
hash of the id; every document is scored, and all of its text.  Scores use the
text alone.  Null and empty texts get the score of a text without any toxic
word.  Repeated rows score alike, and unlabelled rows are only scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.text import blocks, mix, runs, shingle_hashes, span_hasher, utf8

MAX_LABELLED = 8000
PREFIXES = (3, 4, 5, 7)
_BITS = 20
#: Tokens tagged together, and those beside them that only lend context.  A neighbour's
#: influence halves with every token at least, so the borders of a stretch don't show.
STRETCH, CONTEXT = 224, 16
#: Labelled texts, and stretches of them, worked on together while fitting, so that the driver holds few temporary copies.
TEXTS_AT_ONCE = 250
STRETCHES_AT_ONCE = 512
#: Evidence, in nats, that a feature must have against chance.
MIN_EVIDENCE = 16.0
_OUTSIDE = -20.0

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Field:
    """Weights of hashed features, transitions ``[from, to]`` and the score's intercept and slopes."""
    weights: np.ndarray
    moves: np.ndarray
    score: np.ndarray


def tokens(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and feature slots (the word and its prefixes) of all letter runs; each row's first token."""
    starts, ends = runs(_LETTER[data], rows)
    hashes = span_hasher(_LOWER[data])
    slots = [hashes(starts, ends)] + [mix(hashes(starts, np.minimum(ends, starts + k)) + np.uint64(k))
                                      for k in PREFIXES]
    return starts, ends, (np.stack(slots) >> np.uint64(64 - _BITS)).astype(np.int32), np.searchsorted(starts, rows)


def stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token index of each place in each stretch (one column a stretch), and which places lie in the row."""
    counts = -(-np.diff(first) // STRETCH)
    row = np.repeat(np.arange(counts.size), counts)
    begin = first[row] + (np.arange(row.size) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH
    at = begin + np.arange(-CONTEXT, STRETCH + CONTEXT)[:, None]
    return at, (at >= first[row]) & (at < first[row + 1])


def messages(emit: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of the toxic state at every place of every stretch."""
    ahead, back = np.empty_like(emit), np.zeros_like(emit)
    add = np.logaddexp
    ahead[0] = emit[0]
    for t in range(1, emit.shape[0]):
        r = ahead[t - 1]
        ahead[t] = emit[t] + add(moves[0, 1], moves[1, 1] + r) - add(moves[0, 0], moves[1, 0] + r)
    for t in range(emit.shape[0] - 2, -1, -1):
        r = emit[t + 1] + back[t + 1]
        back[t] = add(moves[1, 0], moves[1, 1] + r) - add(moves[0, 0], moves[0, 1] + r)
    return ahead, back


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def marginals(field: Field, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that each token is toxic."""
    out = np.zeros(slots.shape[1])
    if not out.size:
        return out
    at, inside = stretches(first)
    emit = np.where(inside, field.weights[slots].sum(0)[np.where(inside, at, 0)], _OUTSIDE)
    ahead, back = messages(emit, field.moves)
    own = slice(CONTEXT, CONTEXT + STRETCH)
    out[at[own][inside[own]]] = _sigmoid(ahead[own] + back[own])[inside[own]]
    return out


def token_labels(slots: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic documents with a feature that toxic documents hold far more often than chance allows."""
    row = np.repeat(np.arange(toxic.size), np.diff(first))
    there, total = np.zeros(1 << _BITS, np.int64), np.zeros(1 << _BITS, np.int64)
    for kind in slots:
        seen = np.unique((row << _BITS) | kind)
        of, feature = toxic[seen >> _BITS], seen & ((1 << _BITS) - 1)
        there += np.bincount(feature[of], minlength=1 << _BITS)
        total += np.bincount(feature, minlength=1 << _BITS)
    share, base = there / np.maximum(total, 1), max(toxic.mean(), 1e-6)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = there * np.log(share / base) + (total - there) * np.log((1 - share) / (1 - base) + 1e-12)
    telling = (share > max(0.5, 2 * base)) & (np.nan_to_num(evidence) >= MIN_EVIDENCE)
    return telling[slots].any(0) & toxic[row]


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature slots and first tokens of a few texts at a time, in order."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield tokens(*utf8(texts.slice(at, TEXTS_AT_ONCE)))[2:]


def distinct_texts(texts: pa.Array) -> np.ndarray:
    """False for texts with an earlier near copy, told by the smallest of their five-word hashes under two orders."""
    keep = np.ones(len(texts), bool)
    smallest, at = [], 0
    for slots, first in _parts(texts):
        hashes, row = shingle_hashes(mix(slots[0].astype(np.uint64)), first, 5)
        if hashes.size:
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            smallest.append((row[begin] + at, *(np.minimum.reduceat(h, begin) for h in (hashes, mix(hashes)))))
        at += first.size - 1
    if smallest:
        row, *orders = (np.concatenate(x) for x in zip(*smallest))
        for order in orders:
            late = np.ones(row.size, bool)
            late[np.unique(order, return_index=True)[1]] = False
            keep[row[late]] = False
    return keep


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 30, rate: float = 0.5, decay: float = 1e-6) -> Field:
    """Fit the field to document labels by gradient ascent on the likelihood of the token labels."""
    field = Field(np.zeros(1 << _BITS), np.array([[0.0, -3.0], [0.0, 0.0]]), np.array([-2.0, 4.0, 1.0]))
    keep = distinct_texts(texts)
    own = list(_parts(texts.filter(pa.array(keep))))
    slots = np.concatenate([part for part, _ in own], axis=1)
    first = np.cumsum(np.concatenate([[0], *(np.diff(f) for _, f in own)]))
    del own
    if slots.shape[1]:
        _ascend(field, slots, first, token_labels(slots, first, toxic[keep]), rounds, rate, decay)
    del slots
    evidence = [evidence_of(marginals(field, part, f), f) for part, f in _parts(texts)]
    field.score = _fit_score(np.concatenate(evidence, axis=1), toxic.astype(float))
    return field


def _ascend(field: Field, slots: np.ndarray, first: np.ndarray, label: np.ndarray,
            rounds: int, rate: float, decay: float) -> None:
    at, inside = stretches(first)
    at = np.where(inside, at, 0).astype(np.int32)
    truth = inside & label[at]
    # stretches without a labelled token are many and alike: the first of them stand for all, by weight
    some = truth.any(0)
    plain = np.flatnonzero(~some)[:4 * int(some.sum()) + 200]
    chosen = np.concatenate([np.flatnonzero(some), plain])
    weight = np.where(some, 1.0, (~some).sum() / max(1, plain.size))[chosen]
    at, inside, truth = at[:, chosen], inside[:, chosen], truth[:, chosen]
    pairs = np.stack([[((truth[:-1] == a) & (truth[1:] == b)) for b in (0, 1)] for a in (0, 1)])
    own = slots[:, at]
    power, turned = np.full(field.weights.size, 1e-8), np.full((2, 2), 1e-8)
    groups = [slice(k, k + STRETCHES_AT_ONCE) for k in range(0, chosen.size, STRETCHES_AT_ONCE)]
    error = np.zeros(at.shape)
    for _ in range(rounds):
        turn = np.zeros((2, 2))
        for g in groups:
            emit = np.where(inside[:, g], sum(field.weights[kind[:, g]] for kind in own), _OUTSIDE)
            ahead, back = messages(emit, field.moves)
            error[:, g] = (truth[:, g] - _sigmoid(ahead + back)) * weight[g]
            both = np.stack([[a * ahead[:-1] + field.moves[a, b] + b * (emit[1:] + back[1:]) for b in (0, 1)]
                             for a in (0, 1)])
            both = np.exp(both - both.max((0, 1)))
            turn += ((pairs[..., g] - both / both.sum((0, 1))) * weight[g]).sum((2, 3))
        step = sum(np.bincount(kind[inside], error[inside], minlength=power.size) for kind in own)
        step -= decay * field.weights
        power += step ** 2
        turned += turn ** 2
        field.weights += rate * step / np.sqrt(power)
        field.moves += 0.2 * rate * turn / np.sqrt(turned)


def evidence_of(probability: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each document: one, its largest token probability and the logarithm of their sum plus one."""
    total = np.concatenate([[0], np.cumsum(probability)])
    largest = np.maximum.reduceat(np.append(probability, 0), first[:-1]) if first.size > 1 else np.empty(0)
    largest = np.where(np.diff(first) > 0, largest, 0)
    return np.stack([np.ones(first.size - 1), largest, np.log1p(np.maximum(np.diff(total[first]), 0))])


def _fit_score(x: np.ndarray, y: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression of the document labels on the evidence, by damped Newton steps."""
    w = np.zeros(x.shape[0])
    for _ in range(steps):
        p = _sigmoid(w @ x)
        w += np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(w.size), x @ (y - p) - 0.1 * w)
    return w


def fit_field(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Field:
    """Fit on the texts of a bounded sample of ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    The sample is drawn from the labels alone, so no other text leaves its partition.
    """
    order = (F.xxhash64("doc_id"), "doc_id", "toxic")
    drawn = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").orderBy(*order).limit(max_labelled)
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    sample = (docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
              .orderBy(*order, "text").limit(max_labelled).select("text", "toxic").toArrow().combine_chunks())
    if not sample.num_rows:
        return Field(np.zeros(1 << _BITS), np.zeros((2, 2)), np.array([-2.0, 4.0, 1.0]))
    return fit(sample.column("text").chunk(0), sample.column("toxic").to_numpy() == 1)


def scored(docs: DataFrame, field: Field, cut: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``spans``: begin and end bytes of the offending words."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            data, rows = utf8(batch.column("text"))
            starts, ends, slots, first = tokens(data, rows)
            probability = marginals(model, slots, first)
            found = np.flatnonzero(probability >= cut)
            row = np.searchsorted(first, found, "right") - 1
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            for r, a, b in zip(row.tolist(), (starts[found] - rows[row]).tolist(), (ends[found] - rows[row]).tolist()):
                spans[r].append({"begin": a, "end": b})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_sigmoid(model.score @ evidence_of(probability, first))),
                 pa.array(spans, kind)], names=["doc_id", "score", "spans"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<begin:long,end:long>>")
