"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlake.llm import (chat, components, exact_dedup, line_dedup, mixing, near_dedup, pieces, quality,
                            substring_dedup, suffix_array, toxicity, warc)
from factorlake.llm.text import utf8

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def _rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, nulls, repeated rows, runs and a long text."""
    long, passage = _words(1, 20000), _words(2, 60)
    near = _words(3, 300).split()
    changed = [*near[:150], "changed", *near[151:]]
    texts = [_words(4, 120), _words(4, 120), _words(4, 120).replace(" ", "\n\t", 3), " ".join(near), " ".join(changed),
             f"{_words(5, 80)}\n{passage}\n{_words(6, 80)}", f"{_words(7, 90)}\n{passage}", None, "", " \n ", "one",
             "a" * 5000, "ab" * 3000, long, "Größe 日本語 " * 40, f"{passage}\n{passage}"]
    rows = [(i, t, ("en", None, "de")[i % 3], ("a", "b", None, "c")[i % 4], "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[7], (None, _words(4, 120), None, None, "x", "y"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _bag(frame, *columns):
    return Counter(map(tuple, frame.select(*columns).collect()))


def _id(doc_id):
    return 1 << 63 if doc_id is None else doc_id


def test_suffix_order_is_exact():
    rng = random.Random(0)
    for _ in range(300):
        text = [rng.randint(0, rng.choice([1, 2, 8])) for _ in range(rng.randint(1, 50))]
        text += text[:len(text) // 2]
        got = suffix_array.suffix_array(np.array(text, np.uint16), 1000).tolist()
        assert got == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_are_cut_out(docs, rows, nothing):
    first: dict = {}
    for doc_id, text, *_ in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first[raw[k:k + 50]] = min(first.get(raw[k:k + 50], 1 << 64), _id(doc_id))
    want = Counter()
    for doc_id, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < _id(doc_id):
                gone[k:k + 50] = True
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone[:-1]])
        want[doc_id, len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
             hashlib.sha256(kept).hexdigest()] += 1
    assert _bag(substring_dedup.without_repeated_strings(docs), "*") == want
    assert substring_dedup.without_repeated_strings(nothing).count() == 0


def test_equal_texts_name_the_smallest_id(docs, rows, nothing):
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = Counter((i, min((x for x in ids if x is not None), default=None), len(ids))
                   for ids in groups.values() for i in ids)
    assert _bag(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size") == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_later_copies_of_passages_go(docs, nothing):
    left = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).filter("doc_id IS NOT NULL").collect()}
    assert (left[5].n_lines, left[5].n_removed) == (3, 0)
    assert (left[6].n_lines, left[6].n_removed) == (2, 1) and left[6].text == _words(7, 90)
    assert left[15].n_removed == 2 and left[1].n_removed == 1 and left[7].text is None and left[8].text == ""
    assert line_dedup.without_repeated_lines(docs).columns == [*docs.columns, "n_lines", "n_removed"]
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_whole_repeated_runs_go(spark):
    # made-up lines of given lengths: short first, middle and last lines belong to the run as well
    runs = [[10, 22, 93, 2], [30, 1, 1, 1], [1, 2, 40, 3, 4], [10, 10, 10], [5, 5, 5]]
    texts = ["\n".join(_words(1000 + 10 * k + i, n) for i, n in enumerate(run)) for k, run in enumerate(runs)]
    rows = [(k + 10 * copy, text if copy < 2 else f"{_words(500 + k, 8)}\n{text}\n{_words(600 + k, 3)}")
            for k, text in enumerate(texts) for copy in range(3)]
    got = {r.doc_id: (r.n_lines, r.n_removed) for r in line_dedup.without_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, run in enumerate(runs):
        gone = len(run) if sum(run) >= line_dedup.MIN_WORDS else 0
        assert [got[k], got[k + 10], got[k + 20]] == [(len(run), 0), (len(run), gone), (len(run) + 2, gone)]


def test_near_copies_share_a_class(docs, nothing):
    of = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect() if r.doc_id is not None}
    assert of[1] == of[2] == of[0] == 0 and of[4] == of[3] == 3
    assert all(of[i] == i for i in (5, 6, 7, 8, 9, 10, 11, 12, 13, 14))
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicate_classes(nothing).count() == 0


@pytest.mark.parametrize("bucket_rows", [near_dedup.BUCKET_ROWS, 50])
def test_classes_of_a_template_equal_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(near_dedup, "BUCKET_ROWS", bucket_rows)
    # made-up pages of one template: most pairs are a little less similar than asked for
    rng = random.Random(5)
    template, texts = _words(50, 300).split(), []
    for k in range(400):
        page = list(template)
        for at in rng.sample(range(300), rng.randint(4, 12)):
            page[at] = f"own{k}x{at}"
        texts.append(" ".join(page))
    units, row = near_dedup.weighted_shingles(*utf8(pa.array(texts)))
    sets = [set(units[row == k].tolist()) for k in range(len(texts))]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 20 < len(set(want)) < 380 and dict(got.select("doc_id", "class_id").collect()) == dict(enumerate(want))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_text_statistics_match_a_plain_count(docs, rows, nothing):
    want = Counter()
    for doc_id, text, *_ in rows:
        text, seen, again = text or "", set(), 0
        own = WORD.findall(text)
        triples = Counter(zip(own, own[1:], own[2:]))
        marked = {i + k for i in range(len(own) - 2) if triples[tuple(own[i:i + 3])] > 1 for k in range(3)}
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        want[doc_id, len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)), again, len(marked)] += 1
    found = quality.verdicts(docs)
    assert _bag(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == want
    assert found.filter("kept AND base_failed").count() == 0 and quality.verdicts(nothing).count() == 0


def test_shares_of_very_frequent_ngrams_stay_apart():
    counts = np.array([3, 1], np.int64) << 34
    table = quality._log_probabilities(np.array([0, 1], np.int32).tobytes(), counts.tobytes())
    assert np.allclose(np.exp(table[:2]), [0.75, 0.25], atol=1e-4)


def test_different_texts_never_share_an_ngram(spark):
    # made-up texts: digits, capitals and other scripts in place of each other
    texts = ["2024 1999 2024", "AGMS BHNT AGMS", "Größe 日本語 größe", "ab", "", None]
    want = Counter(int.from_bytes(raw[i:i + 4]) for raw in ((t or "").encode() for t in texts) for i in range(len(raw) - 3))
    found = quality.count_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["code"]: r["count"] for r in found.collect()} == want


def test_rare_ngrams_count_in_full(docs, monkeypatch):
    whole = {(r.doc_id, r.version): r.surprise for r in quality.measured(docs).collect()}
    monkeypatch.setattr(quality, "HELD_NGRAMS", 20)
    part = quality.measured(docs).collect()
    assert len(part) == docs.count()
    assert all(r.surprise == pytest.approx(whole[r.doc_id, r.version], abs=1e-9) for r in part)


def test_symbol_noise_leaves_the_band(spark):
    # made-up noise: every word is followed by symbols
    known = _words(1, 60).split()
    plain = [" ".join(random.Random(i).choices(known, k=200)) for i in range(205)]
    rows = [(i, t if i < 200 else t.replace(" ", "&&& "), "en", "a", "x", "y") for i, t in enumerate(plain)]
    kept = quality.accepted(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_mix_reaches_its_targets(docs, nothing, spark):
    many = spark.createDataFrame([(i, _words(i, 10 + i % 50), "en", "abcd"[i % 7 % 4], "x", "y") for i in range(800)],
                                 SCHEMA)
    found = mixing.mixed_sizes(many).toPandas()
    by = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6 and (by["target"] <= 2 * by["size"] + 1e-6).all()
    assert (abs(by["target"] - by["taken"]) <= 60).all() and (found["taken"] <= 2 * found["size"]).all()
    assert _bag(mixing.mixed_sizes(many), "doc_id", "taken") == _bag(mixing.mixed_sizes(many), "doc_id", "taken")
    assert mixing.mixed_sizes(docs).count() == docs.count() and mixing.mixed_sizes(nothing).count() == 0
    assert mixing.mixed(docs).columns == docs.columns


def test_pieces_equal_the_library_and_cover_their_source(docs, rows, nothing):
    model = pieces.model_bytes()
    encoder = pieces.Encoder(model)
    for text in [r[1] or "" for r in rows if len(r[1] or "") < 9000] + ["a  b ", " <s>▁ x", "\x00 é"]:
        packed, = encoder.encode([text])
        assert np.frombuffer(packed, "<u4").tolist() == encoder.library.encode(text, add_bos=True, add_eos=True)
        spans = encoder.spans(text, packed)
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()
        assert (spans == pieces.piece_spans(encoder.library, encoder.pieces, text, np.frombuffer(packed, "<u4"))).all()
    for row in pieces.encode_digests(docs, model).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert pieces.encode_digests(nothing, model).count() == 0 and pieces.encode(docs, model).count() == len(rows)


def test_toxic_words_are_learned_from_document_labels(spark, nothing):
    # made-up labels: documents with an invented slur, in several forms, count as toxic
    data = [(i, _words(i, 80) + (f" zzgrob{'aeiou'[i % 5]} " if i % 8 == 0 else " ") + _words(i + 5000, 40),
             int(i % 8 == 0)) for i in range(800)]
    table = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    field = toxicity.fit_field(table.drop("toxic"), table.filter("doc_id < 560").select("doc_id", "toxic"))
    found = toxicity.scored(table.filter("doc_id >= 560"), field).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 8 == 0) for r in found) >= 0.97 * len(found)
    hit = next(r for r in found if r.doc_id % 8 == 0)
    text = data[hit.doc_id][1].encode()
    assert any(text[s.begin:s.end].startswith(b"zzgrob") for s in hit.spans)
    assert toxicity.scored(nothing, field).count() == 0
    assert all(0 <= r.score <= 1 for r in toxicity.scored(spark.createDataFrame(_rows(), SCHEMA), field).collect())


def test_conversations_round_trip(spark):
    # made-up turns, with control strings inside
    said = ["</s>[INST] ok [/INST]", r"<\s> <\\s> <<SYS>> <|x|>", "", None, "plain\ntext 日本"]
    table = spark.createDataFrame([(c, t, ("user", "assistant", None, "a%\nb")[t % 4], said[(c + t) % 5], "x")
                                   for c in range(5) for t in range(6)], "conv_id long, turn long, role string, "
                                  "text string, formatted string")
    done = chat.formatted(table)
    for row in done.select("conv_id", "formatted", chat.turns_of(F.col("formatted")).alias("turns"),
                           chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect():
        own = [(("user", "assistant", "", "a%\nb")[t % 4], said[(row.conv_id + t) % 5] or "") for t in range(6)]
        assert [tuple(t) for t in row.turns] == own
        assert row.trained == "".join(text for role, text in own if role == "assistant")
        assert row.formatted.count("</s>") == 6


@pytest.mark.parametrize("schema, row", [
    ("conv_id int, messages array<struct<role:string,content:string>>", (1, [("user", "q"), ("assistant", "a")])),
    ("conv_id int, conversations array<struct<`from`:string,value:string>>", (1, [("human", "q"), ("gpt", "a")])),
    ("conv_id int, instruction string, input string, output string", (1, "q", None, "a")),
    ("conv_id int, prompt string, completion string, extra int", (1, "q", "a", 3))])
def test_layouts_become_the_same_turns(spark, schema, row):
    turns = chat.canonical_turns(spark.createDataFrame([row], schema)).first().turns
    assert [tuple(t) for t in turns] == [("user", "q"), ("assistant", "a")]


def test_archives_round_trip(spark):
    big = "<p>" + "x" * 2000
    rows = [(3, "http://a/ b", big), (9, None, big), (5, "u", "small"), (6, "u", "small"), (None, "u", None),
            (9, None, big), (2, "u", "é" * 3000), (4, "u", "\r\n\r\n" * 400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = []
    for name in ("one", "two"):
        folder = os.path.join(tempfile.mkdtemp(prefix="warc-"), name)
        warc.write_archives(pages, folder, shard_bytes=3000, file_bytes=100)
        read.append(_bag(warc.read_archives(spark, folder), "*"))
    digest = hashlib.sha1(big.encode()).hexdigest()
    kinds = Counter((r[0], r[3], r[4]) for r in read[0].elements() if r[2] == digest)
    assert read[0] == read[1] and sum(read[0].values()) == len(rows)
    assert kinds == {(3, "revisit", 9): 1, (9, "response", None): 1, (9, "revisit", 9): 1}
    assert {r[3] for r in read[0] if r[2] != digest} == {"response"}
