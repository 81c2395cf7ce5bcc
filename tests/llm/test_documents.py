"""Training-data jobs on documents against plain versions of the same rules, on small made-up tables."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import language, mixing, near_copies, passages, pieces, text, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _size string"


def some_words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, a near-copy, a shared passage, null, empty and repeated rows."""
    base, passage = some_words(1, 300), some_words(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    texts = [
        " ".join(base), " ".join(base), " ".join(near), " ".join(some_words(3, 200) + passage + some_words(4, 50)),
        " ".join(some_words(5, 20) + passage + some_words(6, 90)), "", None, "  \n", "one two", "One, two!", "?! ...",
    ]
    rows = [(i, t, "xx" if i % 2 else None, None if i % 4 == 3 else f"s{i % 4}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, " ".join(base), "xx", "s0", 1, "x")], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_word_and_shingle_hashes():
    found = text.words(["Ab, cd-EF", None, "ab", "cd"])
    assert np.diff(found.first).tolist() == [3, 0, 1, 1]
    assert found.hashes[0] == found.hashes[3] and found.hashes[1] == found.hashes[4]
    assert len({*text.words([" ".join(some_words(7, 2000))]).hashes.tolist()}) == len({*some_words(7, 2000)})
    assert np.diff(text.shingles(text.words(["a b c", "a b c d e f", ""]))[1]).tolist() == [1, 2, 0]


def test_near_copies(docs, empty):
    got = {r.doc_id: (r.class_id, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert got[0] == (0, True) and got[1] == got[2] == (0, False)
    assert got[8] == (8, True) and got[9] == (8, False)
    assert all(got[i] == (i, True) for i in (3, 4, 5, 6, 7, 10))
    assert near_copies.near_copies(empty).count() == 0
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == [0, 3, 4, 5, 6, 7, 8, 10]


def test_near_copies_at_the_exact_threshold(spark):
    """A text and a longer one that holds it: 40 of 50 shingles are similar enough, 40 of 51 are not."""
    rows = []
    for k in range(10):
        text = [f"w{k}x{i}" for i in range(55)]
        rows += [(10 * k, " ".join(text[:44])), (10 * k + 1, " ".join(text[: 54 + k % 2]))]
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {10 * k + j: 10 * k + (j if k % 2 else 0) for k in range(10) for j in (0, 1)}


def test_near_copies_join_through_a_copy_of_the_first(spark):
    """The second text is similar to the first and the third, which are not similar to each other."""
    sets = [np.arange(k, k + 200, dtype=np.uint32) for k in (0, 18, 36)]
    elements = spark.createDataFrame([(i, x.size, bytearray(x.tobytes())) for i, x in enumerate(sets)], "id long, size long, elements binary")
    members = spark.createDataFrame([(7, i) for i in range(3)], "bucket long, id long")
    found = near_copies.joined_texts(members, elements, 0.8).collect()
    assert {r.id: r.component for r in found} == {0: 0, 1: 0, 2: 0}


def test_texts_with_much_of_their_own_are_not_dealt_again(spark, monkeypatch):
    """Of 42 texts with a common part only the last three, 180 of 220 elements alike, can be similar to another."""
    own = [range(1000 * (i + 1), 1000 * (i + 1) + (20 if i > 38 else 50)) for i in range(42)]
    sets = [np.array([*range(200 - len(x)), *x], np.uint32) for x in own]
    elements = spark.createDataFrame([(i, x.size, bytearray(x.tobytes())) for i, x in enumerate(sets)], "id long, size long, elements binary")
    members = spark.createDataFrame([(7, i) for i in range(42)], "bucket long, id long")
    dealt, staged = [], near_copies.staged

    def watched(df, label):
        out = staged(df, label)
        if label == "sharper-bands":
            dealt.extend(r.id for r in out.select("id").distinct().collect())
        return out

    monkeypatch.setattr(near_copies, "staged", watched)
    found = {r.id: r.component for r in near_copies.joined_texts(members, elements, 0.8).collect()}
    assert found == {39: 39, 40: 39, 41: 39}
    assert set(dealt) <= {39, 40, 41}


def test_signature_agreement_is_the_weighted_similarity():
    agree, true = [], None
    for seed in range(30):
        a = some_words(seed, 150) * 2
        b = [*a[:270], *some_words(seed + 1000, 30)]
        points = near_copies.signatures(*near_copies.weighted(*text.shingles(text.words([" ".join(a), " ".join(b)]))), 2)
        agree.append((points[0] == points[1]).mean())
        x, y = (near_copies.shingle_set(" ".join(t)) for t in (a, b))
        both = np.intersect1d(x, y).size
        true = both / (x.size + y.size - both)
    assert abs(np.mean(agree) - true) < 0.05


def test_compact_windows_match_a_direct_scan():
    draw = np.random.default_rng(0)
    for _ in range(50):
        sizes = draw.integers(0, 30, 3)
        first = np.concatenate([[0], np.cumsum(sizes)])
        hashes = draw.integers(0, 1 << 62, sizes.sum()).astype(np.uint64)
        expected = []
        for own in range(3):
            v = hashes[first[own] : first[own + 1]].tolist()
            for at in range(len(v)):
                begin = max((k + 1 for k in range(at) if v[k] < v[at]), default=0)
                end = min((k - 1 for k in range(at + 1, len(v)) if v[k] < v[at]), default=len(v) - 1)
                if end - begin >= 4:
                    expected.append((own, at, begin, end))
        assert sorted(zip(*(x.tolist() for x in passages.compact_windows(hashes, first, 5)), strict=True)) == expected


def test_repeated_passages(docs, empty):
    rows = [tuple(r)[:4] for r in passages.repeated_passages(docs.filter("doc_id in (3, 4, 5, 6, 8)")).collect()]
    assert set(rows) == {(4, 3, 20, 80)}
    cut = {r.doc_id: r.text for r in passages.cut_repeated_passages(docs.filter("doc_id in (0, 1, 3, 4, 5, 6)")).collect()}
    assert cut[4] == " ".join(some_words(5, 20) + some_words(6, 90))
    assert set(cut) == {0, 3, 4, 5, 6}  # nothing is left of the copy
    assert passages.repeated_passages(empty).count() == 0


def test_passages_are_found_behind_an_earlier_part_of_them(spark):
    """The first document of each three holds too little of the passage that the other two share."""
    rows = []
    for k in range(0, 90, 3):
        passage = some_words(k, 50)
        for j, part in enumerate((passage[:35], passage, passage)):
            rows.append((k + j, " ".join(some_words(1000 + k + j, 60) + part + some_words(2000 + k + j, 60))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:4] for r in found) == [(k + 2, k + 1, 60, 110) for k in range(0, 90, 3)]


def test_changed_passages_are_found(spark):
    """Made-up passages of 80 words, one word in 40 changed, against a direct comparison of their shingles."""
    rows = []
    for k in range(0, 400, 2):
        passage = some_words(k, 80)
        changed = [*passage[: 20 + k % 7], "other", *passage[21 + k % 7 : 60], "word", *passage[61:]]
        rows += [(k + j, " ".join(some_words(5000 + k + j, 70) + p + some_words(9000 + k + j, 70))) for j, p in enumerate((passage, changed))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.first_doc_id == r.doc_id - 1 and 70 <= r.begin_word < r.end_word <= 150 for r in found)
    assert len({r.doc_id for r in found}) >= 0.95 * 200


def test_mix_meets_its_budgets(spark, docs, empty):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), "xx", "small" if i < 20 else "large", 0, "x") for i in range(600)]
    table = spark.createDataFrame(rows, SCHEMA)
    report = mixing.mix_report(table, seed=3)
    for r in report.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 3 * F.col("size")).alias("over")).collect():
        assert abs(r.taken - r.target) <= 1 and r.over <= 0
    assert report.exceptAll(mixing.mix_report(table, seed=3)).isEmpty()
    mixed = mixing.mix(table, seed=3)
    assert mixed.columns == table.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == report.agg(F.sum("taken")).first()[0]
    assert mixing.mix_report(docs).count() == docs.count() and mixing.mix_report(empty).count() == 0


def test_language_is_told_from_text_alone(spark, docs, empty):
    tongues = {"aa": "der die und nicht mit ein auf", "bb": "the and of with for not on"}
    rows = [(" ".join(random.Random(i).choices(w.split(), k=30)), lang) for i in range(100) for lang, w in tongues.items()]
    model = language.fit_filter(spark.createDataFrame(rows, "text string, lang string"))
    names, scores = language.identify(["und mit der", "with the", None, "", "12 ?!"], model)
    assert names == ["aa", "bb", "und", "und", "und"] and scores[2:].tolist() == [0, 0, 0]
    assert language.predict_language(docs, model).count() == docs.count()
    assert language.keep_known_languages(empty).count() == 0


def test_more_languages_than_bits_in_a_word(spark):
    tongues = {f"l{i:02}": " ".join(some_words(i, 40)) for i in range(70)}
    model = language.fit_filter(spark.createDataFrame([(t, lang) for lang, t in tongues.items()], "text string, lang string"))
    assert language.identify(list(tongues.values()), model)[0] == list(tongues)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").filter("lang is not null")
    right = language.document_languages(spark, folder).filter("held_out").join(known, "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_learns_from_positives(spark):
    # Made-up texts: "grumble" stands for a toxic word.
    rows = [(i, " ".join(some_words(i, 30) + (["grumble"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter("doc_id % 3 = 0").select("doc_id", "toxic"))
    scores = toxicity.toxicity(["some grumble here", "some thing here", None, ""], model)
    assert scores[0] > 0.5 > scores[1:].max() and scores.min() >= 0
    none = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter("false").select("doc_id", "toxic"))
    assert toxicity.toxicity(["grumble"], none)[0] < 1e-9


def test_pieces_equal_the_library_and_come_back(spark, docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    model, library = pieces.read_model(pieces.default_model()), sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = ["", "a", "  two  spaces ", "tab\tand\nline", "emoji 😀 é ﬁ ½", "x" * 300, "日本語", " ".join(some_words(9, 500)), None]
    ids = pieces.encode(model, texts)
    assert [x or [] for x in ids.to_pylist()] == library.encode([t or "" for t in texts])
    assert pieces.decode(model, ids).to_pylist() == texts
    checked = pieces.encode_documents(docs, pieces.default_model(), check=True)
    assert checked.filter("text is not null and not round_trip").isEmpty() and checked.count() == docs.count()


def test_word_count_splits_at_ascii_space_only(spark):
    texts = ["a b\tc", "a b", "", None, " x "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count(F.col("text")).alias("n")).collect()
    assert [r.n for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_encoding_makes_no_python_string_of_every_word():
    model, text = pieces.read_model(pieces.default_model()), "to be or not to be " * 50_000
    pieces.encode(model, [text])
    tracemalloc.start()
    ids = pieces.encode(model, [text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids[0]) >= 300_000 and peak < 80 * 300_000
