"""Word-end BPE against the tokenizer library, and the lexicon against a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorlake.llm import lexicon, word_pieces

SCHEMA = "doc_id long, text string, ids string, word string, key string"
#: Made up: odd scripts, signs, spaces and special tokens.
TEXTS = [None, "", " \n", "Don't STOP, we'll win 42 times!!", "J̌ Ḱ İ ΑΣ ΣΑΣ ̈a", "a\x85b\xa0c d \x1c\x1d e\x00", "日本語" * 700,
         "a" * 3000, "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>z", "<|endoftext|><|endoftext|>", "١٢٣ ½ ²x _a_b __",
         "'S 'LL don'T ''''s", "Größe naïve ﬁn Ａ", "the the the cat", "The cat, the cat."]


def test_lexicon_returns_exactly_what_it_holds():
    rng = random.Random(1)
    words = {bytes(rng.choices(b"abc\xff", k=rng.randint(0, 7))): np.arange(rng.randint(0, 4), dtype="<u4").tobytes()
             for _ in range(900)}
    known = dict(list(words.items())[::2])
    for held in (known, {}, {b"": b"\1\0\0\0"}):
        found = lexicon.Lexicon(lexicon.compiled(held))
        asked = [*words, b"", b"a" * 50]
        assert found.find(asked) == [held.get(w) for w in asked]
    assert found.find([]) == []


def test_lexicon_shares_endings():
    several = {a + b: b"" for a in (b"talk", b"walk", b"bark") for b in (b"", b"s", b"ed", b"ing", b"er", b"ers")}
    assert lexicon.Lexicon(lexicon.compiled(several)).final.size < 20


@pytest.mark.parametrize("most", [5, 200_000])
def test_ids_and_decoded_texts_equal_the_library(spark, most):
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate([*TEXTS, TEXTS[3]])]
                                 + [(None, "null id", None, None, None)], SCHEMA).repartition(3)
    source = word_pieces.tokenizer_json()
    library, name = Tokenizer.from_str(source), word_pieces.share_lexicon(docs, source, most=most)
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    encoded = word_pieces.encode(docs, source, name)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    texts = {i: library.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert {r.doc_id: r.text for r in word_pieces.decode(encoded, source).collect()} == texts
    digests = Counter(map(tuple, word_pieces.encode_digests(docs, source, name).collect()))
    assert digests == Counter((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                               hashlib.sha256(texts[i].encode()).hexdigest()) for i, ids in want.items())


def test_an_empty_table_has_no_words(spark):
    none, source = spark.createDataFrame([], SCHEMA), word_pieces.tokenizer_json()
    assert word_pieces.encode(none, source, word_pieces.share_lexicon(none, source)).count() == 0
