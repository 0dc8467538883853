"""The audit of sources against exact arithmetic over whole vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from factorlake.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, terms string, counts int, place int"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _expected(rows, min_docs, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = Counter(TERM.findall((text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(found.keys())
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // total for t in kept}
        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, share in own.items():
            apart = {s: sum(abs(share[t] - p[t]) for t in kept) for s, p in own.items() if s != source}
            more = {t: share[t] - whole[t] for t in kept if counts[lang, source][t] and share[t] > whole[t]}
            for part, values, most in (("pair", apart, None), ("term", more, top)):
                order = sorted(values, key=lambda i: (-values[i], i.encode()))[:most]
                yield from ((lang, source, part, item, values[item], n + 1) for n, item in enumerate(order))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in languages whose names hold spaces and signs, with null cells and repeated rows."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "Ärger", "ärger", "日本", "ét", "z", "q1q", "om-ega", "tail", "rare"]
    out = [(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 30))),
            rng.choice(["en", "en x", "", None, "1:e"]), rng.choice(["a", "b", "c", None, "é"]), "x", 1, 2)
           for i in range(300)]
    return [*out, *out[:9], (None, None, None, None, None, None, None), (900, "alone", "lone", "a", None, None, None),
            (901, None, "lone", "b", None, None, None), (902, "Beta " * 5000, "en", "quiet", None, None, None)]


@pytest.mark.parametrize("min_docs, top", [(30, 50), (2, 3)])
def test_values_and_ranks_are_exact(spark, rows, min_docs, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = Counter(map(tuple, source_audit.source_divergence(docs, min_docs, top).collect()))
    assert got == Counter(_expected(rows, min_docs, top))


def test_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
