"""Runs: stretches of a text that repeat one word sequence over and over, and texts without them.

A run is a stretch of consecutive words whose words ``period`` places apart are equal, that holds
several periods, and that no neighbouring word continues.  Boilerplate that a faulty scraper or a
looping model wrote again and again shows up as runs.

Two places of a text from which the same words follow are a pair; it is maximal if the words before
the two places differ and the words after the shared ones differ too.  A maximal pair that shares at
least ``least_periods - 1`` times its distance is a run: the distance is a period, and nothing is
left to extend.  The pairs come from the suffixes of the text in sorted order, whose shared word
counts form a tree of intervals.  The tree is walked bottom-up; each interval keeps its places in one
list per word on their left, and pairs are made only between lists of different words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabflow.llm.text import mix64

LEAST_LENGTH = 24
LEAST_PERIODS = 3
_JOIN = 0xD6E8FEB86659FD93

Run = tuple[int, int, int]


def _join_lists(small: dict[int, list[int]], large: dict[int, list[int]], shared: int, least_periods: int) -> Iterator[Run]:
    """Pairs between two parts of an interval of ``shared`` words, as runs; then ``small`` goes into ``large``."""
    far = shared // (least_periods - 1)
    for word, places in small.items():
        for other, partners in large.items():
            if other != word:
                for place in places:
                    at = bisect_left(partners, place - far)
                    while at < len(partners) and partners[at] <= place + far:
                        distance = abs(partners[at] - place)
                        yield min(place, partners[at]), shared + distance, distance
                        at += 1
    for word, places in small.items():
        into = large.setdefault(word, [])
        for place in places:
            insort(into, place)


def _interval_runs(suffixes: list[int], shared: list[int], left: list[int], least_periods: int) -> Iterator[Run]:
    """Runs among sorted ``suffixes``; ``shared[i]`` words are common to suffix i and the one before it."""
    waiting: list[tuple[int, int, dict[int, list[int]]]] = []  # shared words with the part before, size, lists
    for place, word, common in [*zip(suffixes, left, shared, strict=True), (-1, -1, 0)]:
        while len(waiting) > 1 and waiting[-1][0] >= common:
            depth, size, lists = waiting.pop()
            before, held, others = waiting.pop()
            if size > held:
                lists, others = others, lists
            yield from _join_lists(lists, others, depth, least_periods)
            waiting.append((before, size + held, others))
        waiting.append((common, 1, {word: [place]}))


def _gram_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row."""
    if size == 1:
        return mix64(numbers.astype(np.uint64) + np.uint64(1))
    half = size // 2
    part = _gram_hashes(numbers, half)
    joined = part[:-half] * np.uint64(pow(_JOIN, half, 1 << 64)) + part[half:]
    return joined if size % 2 == 0 else joined[:-1] * np.uint64(_JOIN) + mix64(numbers[size - 1 :].astype(np.uint64) + np.uint64(1))


def _suffix_ranks(numbers: np.ndarray) -> list[np.ndarray]:
    """Ranks of all places, and of the end, by their next 1, 2, 4, ... words, until no two are equal."""
    ranks, places = [np.append(numbers, numbers.size)], np.arange(numbers.size + 1)
    while (last := ranks[-1]).max() < numbers.size or len(ranks) == 1:
        ahead = last[np.minimum(places + (1 << (len(ranks) - 1)), numbers.size)]
        ranks.append(np.unique(last * (numbers.size + 1) + ahead, return_inverse=True)[1])
    return ranks


def _shared_words(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` (different places) have in common."""
    shared = np.zeros(a.size, np.int64)
    for level in reversed(range(len(ranks))):
        shared += (ranks[level][a + shared] == ranks[level][b + shared]) << level
    return shared


def find_runs(words: Sequence[bytes | str], least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS) -> list[Run]:
    """All runs of ``least_length`` words and ``least_periods`` (2 or more) periods, as (start, length, period).

    They are ordered by start, then period, which is the smallest of the run.
    """
    # So many words any pair of a run shares: only places whose next words occur twice matter.
    size, n = -(-least_length * (least_periods - 1) // least_periods), len(words)
    if n < max(least_length, least_periods):
        return []
    known: dict[bytes | str, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    grams = _gram_hashes(numbers, size)
    if not ((in_order := np.sort(grams))[1:] == in_order[:-1]).any():
        return []
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    # A pair shares no more words than follow before the first gram that occurs once.
    twice = np.zeros(n + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    ends = np.minimum.accumulate(np.where(twice, n, np.arange(n + 1))[::-1])[::-1]
    bound = ends - np.arange(n + 1) + size - 1
    near = same & (np.diff(order) * (least_periods - 1) <= bound[order[:-1]])
    part = np.concatenate([[0], np.cumsum(~near)])
    # Places near each other with one and the same word on their left are in no maximal pair.
    left = np.where(order > 0, numbers[order - 1], -1)
    first = np.flatnonzero(np.concatenate([[True], ~near]))
    mixed_left = np.minimum.reduceat(left, first) != np.maximum.reduceat(left, first)
    chosen = mixed_left[part]
    if not chosen.any():
        return []
    ranks = _suffix_ranks(numbers)
    places, part, left = order[chosen], part[chosen], left[chosen]
    by_suffix = np.lexsort((ranks[-1][places], part))
    places, part, left = places[by_suffix], part[by_suffix], left[by_suffix]
    shared = np.concatenate([[0], _shared_words(places[:-1], places[1:], ranks)])
    cuts = np.flatnonzero(np.diff(part)) + 1
    found: dict[tuple[int, int], int] = {}
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), part.size], strict=True):
        common = [0, *shared[begin + 1 : end].tolist()]
        for start, length, period in _interval_runs(places[begin:end].tolist(), common, left[begin:end].tolist(), least_periods):
            if length >= least_length:
                found[start, length] = min(period, found.get((start, length), period))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def kept_words(words: Sequence[bytes], runs: Sequence[Run]) -> Sequence[bytes]:
    """The words that are in no run, or in the first period of every run that holds them."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs`` (doc_id, text).

    Words are split at spaces and the control characters 9 to 13.  ``runs`` lists start, length and
    period in words; ``collapsed`` is the text with each run cut to its first period, words joined by
    one space.  A null text has no runs and stays null, an empty one stays empty; repeated rows are
    each returned, and further columns are not read.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch["text"].cast(pa.binary()):
                text = value.as_py()
                words = (text or b"").split()
                found = find_runs(words, least_length, least_periods)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(None if text is None else b" ".join(kept_words(words, found)))
            out = [batch["doc_id"], pa.array(runs, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "runs", "collapsed"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {key}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
