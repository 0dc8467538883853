"""The corpus pipeline from end to end, on a small made-up table whose extra columns have awkward names."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
from factorlake.llm import mixing, near_dedup, pieces, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, of string, own string, n_removed int"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    common = ["the", "of", "and", "river", "stone", "garden", "letter", "winter", "market", "bridge", "window", "story"]
    return " ".join(rng.choice(common) + rng.choice(["", "s", "er", "ing", "ly"]) for _ in range(words))


def _rows() -> list[tuple]:
    texts = [_text(i, 120) for i in range(60)]
    texts += [texts[0], texts[1] + " again", "too short", None, "", texts[2] + "\n" + texts[3]]
    return [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]


def test_every_stage_acts_and_keeps_the_columns(spark, tmp_path):
    rows = _rows()
    path = os.path.join(tmp_path, "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    docs, kept = spark.read.parquet(path), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = os.path.join(tmp_path, name)
        stage(spark, docs, str(tmp_path)).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id for r in docs.collect()})
    ruled, lines, near, mix = kept
    assert not ruled & {62, 63, 64} and ruled >= set(range(55))
    assert 60 not in lines and lines >= set(range(55))
    assert near <= lines and mix <= near
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == ["doc_id", "ids", "begins", "ends"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    library = pieces.Encoder(pieces.model_bytes()).library
    encoded = done.collect()
    assert {r.doc_id for r in encoded} == mix
    assert all(library.decode(r.ids) == texts[r.doc_id] for r in encoded)


def test_awkward_column_names_survive(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    for stage in (quality.accepted, near_dedup.without_near_duplicates, mixing.mixed):
        left = stage(docs)
        assert left.columns == docs.columns and set(map(tuple, left.collect())) <= set(_rows())
    assert max(Counter(r.doc_id for r in left.collect()).values()) <= 2
