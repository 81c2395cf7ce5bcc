"""Word runs, licence scans and conversation prefixes against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tabflow.llm import licenses, turn_trie, word_runs


def plain_runs(words: list[str], least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """For every period, the longest stretches that keep it; the smallest period of each stretch counts."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            if end > begin and length >= max(least_length, least_periods * period):
                found.setdefault((begin, length), period)
            begin = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_scan_of_all_periods():
    draw = random.Random(4)
    for _ in range(1500):
        words = [draw.choice("abcd") for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            at, size = draw.randint(0, len(words)), draw.randint(1, 12)
            words[at:at] = words[at : at + size] * draw.randint(1, 9)
        for bounds in ((24, 3), (6, 2), (7, 3), (3, 3)):
            assert word_runs.find_runs(words, *bounds) == plain_runs(words, *bounds)


def test_runs_of_long_texts():
    assert word_runs.find_runs(["la"] * 100_000) == [(0, 100_000, 1)]
    verses = [w for i in range(1000) for w in [*["la", "di"] * 20, str(i)]]
    assert word_runs.find_runs(verses) == [(41 * i, 40, 2) for i in range(1000)]


def test_collapsed_texts(spark):
    loop = "one two three " * 10
    rows = [(1, f"start {loop}end", "x"), (1, f"start {loop}end", "x"), (2, None, "x"), (3, "", "x"), (None, "a b\x1cc  d\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((tuple(r) for r in word_runs.collapse_runs(docs).collect()), key=str)
    assert got == sorted([(1, [(1, 30, 3)], "start one two three end")] * 2 + [(2, [], None), (3, [], ""), (None, [], "a b\x1cc d")], key=str)
    assert word_runs.collapse_runs(docs.filter("false")).count() == 0


@pytest.mark.parametrize(
    ("expression", "labels", "binds"),
    [
        ("MIT", {"mit"}, 0.1),
        ("MIT OR GPL-2.0-only AND Apache-2.0 */", {"mit", "gpl", "apache"}, 0.1),
        ("(MIT OR GPL-2.0-only) AND Apache-2.0", {"mit", "gpl", "apache"}, 0.2),
        ("gpl-3.0-or-later with Classpath-exception-2.0", {"gpl"}, 0.35),
        ("LGPL-2.1+ and Own-1", {"lgpl", "own-1"}, 0.5),
        ("MIT OR (GPL-2.0 AND", {"mit", "gpl"}, 0.1),
        ("MIT Apache-2.0", {"mit"}, 0.1),
    ],
)
def test_licence_expressions(expression, labels, binds):
    found = licenses.evaluate(expression)
    assert found.labels == labels and found.binds == pytest.approx(binds)


def test_no_expression():
    assert [licenses.evaluate(t) for t in ("", "((", "or MIT", ")")] == [None] * 4


def test_licence_scan(spark):
    texts = [
        "The MIT\n  License. MIT LICENSE MIT License", None, "", "admit license, mit licenses",
        "GNU Lesser General Public License", "é // SPDX-License-Identifier: (MIT OR GPL-2.0) AND BSD-3-Clause\nMPL",
        "word " * 50_000 + "Apache License",
    ]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs.union(docs.filter("doc_id = 0"))).collect()}
    assert [tuple(n) for n in got[0].notices] == [(1, "mit license"), (3, "mit license"), (5, "mit license")]
    assert [(got[i].n_words, got[i].labels, got[i].score) for i in (1, 2, 3)] == [(0, [], 0), (0, [], 0), (4, [], 0)]
    assert (got[4].labels, got[4].score, len(got[4].notices)) == (["lgpl"], 0.5, 2)
    assert (got[5].labels, got[5].score, got[5].n_words) == (["bsd", "gpl", "mit"], 0.1, 14)
    assert (got[6].labels, got[6].notices[0].word) == (["apache"], 50_000)
    assert licenses.scan_licenses(docs.filter("false")).count() == 0


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows.append((own[0], len(path), parent, len(own), len(children[path]), sum(not children[p] for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_turn_trie(spark):
    """Made-up chats that share openings, end early, repeat each other and go on past a block."""
    draw = random.Random(2)
    talks = {c: [(draw.choice(("user", "bot")), draw.choice(("yes", "no no", ""))) for _ in range(draw.randint(0, 6))] for c in range(80)}
    opening = [("user", f"turn {i}") for i in range(9)]
    talks |= {100: opening, 101: opening, 70_000: [*opening, ("bot", "more")], 103: opening[:4], 104: [*opening[:6], ("bot", "other")]}
    rows = [(c, i or None, r, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert sorted((tuple(r) for r in turn_trie.prefix_trie(turns, everyone).collect()), key=str) == plain_trie(talks)
    spoken = {c: t for c, t in talks.items() if t}
    assert sorted((tuple(r) for r in turn_trie.prefix_trie(turns).collect()), key=str) == plain_trie(spoken)
    assert turn_trie.prefix_trie(turns.filter("false")).count() == 0


def test_repeated_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, None, None, None), (None, 0, "user", "x")]
    got = turn_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 2), (1, 1, 1), (1, 2, 1), (2, 1, 1)]
