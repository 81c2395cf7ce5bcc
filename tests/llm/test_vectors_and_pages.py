"""Vector search, vector groups, web archives and url verdicts against plain versions, on made-up rows."""

from __future__ import annotations

import gzip
import io
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import similar_vectors, topk, urls, vectors, warc
from tabflow.llm.staging import staged

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 8))
    near = base[:10] + 0.05 * draw.normal(size=(10, 8))
    good = [(i, v.tolist()) for i, v in enumerate([*base, *near, base[0], base[0] * 2])]
    return good, [(90, None), (91, [0.0] * 8), (92, [NAN] + [1.0] * 7), (93, [INF] * 8), (94, [None] * 8)]


def test_top_k_equals_brute_force(spark, rows):
    good, bad = rows
    table = spark.createDataFrame([*good, good[3], *bad[:1]], "vec_id long, embedding array<double>")
    codes = table.select("vec_id", topk.integer_codes(F.col("embedding")).alias("codes"))
    got = sorted(tuple(r) for r in topk.top_k(codes, codes.filter("vec_id % 10 = 0"), 5).collect())
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in good}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, place + 1, i, -s) for place, (s, i) in enumerate(best)]
    assert got == sorted(expected)


def test_pairs_of_blocks_are_not_shuffled(spark):
    """What is written to disk must grow with the blocks, not with their pairs."""
    left, right = (staged(spark.range(6).select(F.col("id").alias(name), F.lit(b"block").alias(f"data_{name}")), "blocks") for name in "ij")
    pairs = vectors.pair_blocks(left, right, F.col("i") <= F.col("j"))
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.i, r.j) for r in pairs.collect()) == [(i, j) for i in range(6) for j in range(i, 6)]


def test_groups_and_top_k_do_not_depend_on_the_blocks(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows[0], "vec_id long, embedding array<double>")
    codes = table.select("vec_id", topk.integer_codes(F.col("embedding")).alias("codes"))

    def found():
        return [sorted(tuple(r) for r in df.collect()) for df in (similar_vectors.similar_vectors(table), topk.top_k(codes, codes.filter("vec_id % 3 = 0"), 5))]

    whole = found()
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 8)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk, "QUERY_ROWS", 8)
    assert found() == whole


def test_vector_groups_equal_brute_force(spark, rows):
    good, bad = rows
    got = {r.vec_id: tuple(r)[1:] for r in similar_vectors.similar_vectors(spark.createDataFrame([*good, *bad], "vec_id long, embedding array<double>")).collect()}
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in good])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(good))
    for _ in good:
        label = np.minimum(label, np.where(linked, label, len(good)).min(axis=1))
    assert {i: got[i] for i, _ in good} == {i: (int(linked[i].sum()), int(label[i]), bool(label[i] == i)) for i, _ in good}
    assert all(got[i] == (0, i, True) for i, _ in bad)


def test_archives_hold_what_went_in(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\n", "<p>é</p>"), (3, None, None), (4, "x", ""), (5, "y", "long " * 1000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(table, str(tmp_path)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id][:2] == (len(payload), warc.sha1_base32(payload))
    assert {i: got[i][2:] for i in got} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}


def test_normalised_members_stand_alone():
    records = [warc.record_bytes(i, "http://a/", b"x" * i, None) for i in range(1, 5)]
    out = io.BytesIO()
    index = warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), out)
    assert [gzip.decompress(out.getvalue()[x["offset"] : x["offset"] + x["length"]]) for x in index] == records
    with pytest.raises(EOFError):
        warc.normalise(io.BytesIO(gzip.compress(records[0][:-9])), io.BytesIO())


def test_url_parts_and_rules(spark):
    cases = [
        ("HTTP://WWW.Example.com/en/1?q", "www.example.com", "/en/1", "www.example.com/en/"),
        ("http://m.example.com/en/#x", "m.example.com", "/en/", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://a.net/fr/x", "a.net", "/fr/x", "net/fr/"),
        ("http://a.com", "a.com", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ]
    table = spark.createDataFrame([(i, c[0], "<p>word</p>") for i, c in enumerate(cases)], "page_id long, url string, html string")
    got = {r.page_id: r for r in urls.judge_urls(table).collect()}
    for i, (_, host, path, rule) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == urls.RULES[rule] if rule else got[i].verdict in ("allow", "block")


def test_names_are_split_into_words():
    model = urls.UrlModel({"news": -2.0, "daily": -2.5, "new": -2.0}, -5.0, np.zeros(0), 0.0)
    assert model.segment("dailynews") == ["daily", "news"]


def test_rare_words_of_the_pages_split_names(spark):
    """Each of 65,536 other words is more frequent than the two in the name."""
    common = " ".join("".join(w) for w in itertools.product("abcdefghijklmnop", repeat=4))
    pages = spark.createDataFrame([(common,), (common,), ("<p>zebra cross</p>",)], "html string")
    model = urls.fit_urls(pages, spark.createDataFrame([("zebracross.com", "/", "allow")], "host string, path string, verdict string"))
    assert model.segment("zebracross") == ["zebra", "cross"]
