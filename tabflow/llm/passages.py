"""Passages that repeat across documents, found by compact windows over shingle min-hashes.

All subsequences of a text that have the same smallest shingle hash form a compact window: they
contain the shingle and reach at most to the next smaller one on either side.  These windows are
the nodes of the Cartesian tree of the hashes, and only about two in ``length`` positions have one
that is long enough.  Where the windows of two hash functions overlap, their intervals are joined to
one signature, which stands for all subsequences that have both smallest hashes.  Texts with a
passage in common share such signatures; a short line that many texts share rarely holds both
hashes.  The stretches around equal signatures are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.staging import likely_members, staged
from tabflow.llm.text import SHINGLE_WORDS, mix64, row_slices, shingles, span_hashes, words

SIGNATURES = 2  # pairs of hash functions
MORE_SIGNATURES = 8  # further pairs, for what the earliest document of a signature does not explain
MIN_WORDS = 50
SIMILARITY = 0.8
ROUND = 64  # stretches of first occurrences are widened to this many shingles, so that many readers share one
WINDOW = "key long, doc_id long, at int, before int, after int, lead boolean"
PASSAGE = "doc_id long, first_doc_id long, begin_word int, end_word int, similarity double"
_SEEDS = np.uint64(0x8CB92BA72F3D8DD7)
_JOIN = np.uint64(0xA0761D6478BD642F)


def compact_windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place of the smallest hash, and first and last place of each compact window of at least ``length``.

    ``first`` says where each text starts in ``hashes``.  Equal hashes count as growing from left to
    right.  Places count from the start of the text.
    """
    n = hashes.size
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    bits = np.uint64(max(20, n.bit_length()))
    value = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    low, reach = value, 1
    while reach < length:
        step = min(reach, length - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    owner = np.repeat(np.arange(first.size - 1), np.diff(first))
    low = low[owner[: low.size] == owner[length - 1 :]]
    at = (low[np.flatnonzero(np.diff(low, prepend=~low[:1]))] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    own, v = owner[at], value[at]
    bounds = []
    for order in (slice(None), slice(None, None, -1)):
        o, x = own[order], v[order]
        near = np.arange(at.size) - 1
        near[np.flatnonzero(np.diff(o, prepend=-1))] = -1
        while (larger := np.flatnonzero((near >= 0) & (x[near] > x))).size:
            near[larger] = near[near[larger]]
        bounds.append(np.where(near >= 0, at[order][near], -1)[order])
    begin = np.where(bounds[0] >= 0, bounds[0] + 1, first[own])
    end = np.where(bounds[1] >= 0, bounds[1] - 1, first[own + 1] - 1)
    return own, at - first[own], begin - first[own], end - first[own]


def signatures(hashes: np.ndarray, first: np.ndarray, length: int, pairs: range) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, key, place, and first and last place of the joined compact windows, for each pair of hash functions."""
    for pair in pairs:
        sides = []
        for seed in (2 * pair, 2 * pair + 1):
            own_hashes = mix64(hashes ^ mix64(_SEEDS + np.full(1, seed, np.uint64)))
            own, at, begin, end = compact_windows(own_hashes, first, length)
            # The first run of ``length`` that has this smallest hash; the next window's run ends the range.
            run = first[own] + np.maximum(begin, at - length + 1)
            sides.append((run, own, at, begin, end, own_hashes[first[own] + at]))
        runs = np.union1d(sides[0][0], sides[1][0])
        a, b = ([column[np.searchsorted(side[0], runs, "right") - 1] for column in side[1:]] for side in sides)
        yield a[0], mix64(a[4] * _JOIN + b[4] + np.uint64(pair)), a[1], np.maximum(a[2], b[2]), np.minimum(a[3], b[3])


def _batch(ids: np.ndarray, key: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows of ``WINDOW``; ``lead`` marks the first place of a key in its document."""
    lead = np.zeros(key.size, bool)
    order = np.lexsort((at, key, ids))
    lead[order] = np.append(True, (np.diff(ids[order]) != 0) | (key[order][1:] != key[order][:-1]))[: key.size]
    places = {"at": at, "before": at - begin, "after": end - at}
    return pa.RecordBatch.from_pydict({"key": key.view(np.int64), "doc_id": ids} | {n: v.astype(np.int32) for n, v in places.items()} | {"lead": lead})


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_pylist()
            for lo, hi in row_slices(texts):
                for own, *columns in signatures(*shingles(words(texts[lo:hi])), length, range(SIGNATURES)):
                    yield _batch(ids[lo + own], *columns)

    return run


def _closer_windows(length: int):
    """Keys of the stretches in ``wanted``: the hash of every run of ``length``, and further signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_pylist()
            for lo, hi in row_slices(texts):
                hashes, first = shingles(words(texts[lo:hi]))
                lists = batch["wanted"].slice(lo, hi - lo)
                row, stretches = np.repeat(np.arange(hi - lo), lists.value_lengths().to_numpy()), lists.flatten()
                # Rows that repeat an id may have a shorter text than the one that the stretches are from.
                begin, end = (np.minimum(first[row] + stretches.field(k).to_numpy() + k, first[row + 1]) for k in (0, 1))
                inside = np.cumsum(np.bincount(begin, minlength=hashes.size + 1) - np.bincount(end, minlength=hashes.size + 1)) > 0
                place = np.flatnonzero(inside)
                own = np.searchsorted(first, place, "right") - 1
                starts = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(own, prepend=-1) != 0))
                pieces = np.append(starts, place.size)
                doc_id, place, part = ids[lo + own], place - first[own], hashes[place]
                at = np.flatnonzero(np.repeat(pieces[1:], np.diff(pieces)) - np.arange(place.size) >= length)
                yield _batch(doc_id[at], span_hashes(part, at, at + length), place[at], place[at], place[at] + length - 1)
                for piece, key, *places in signatures(part, pieces, length, range(SIGNATURES, SIGNATURES + MORE_SIGNATURES)):
                    yield _batch(doc_id[starts[piece]], key, *(place[starts[piece]] + x for x in places))

    return run


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "wanted")), strict=True):
            low = (shingles(words([text]))[0] >> np.uint64(32)).astype(np.uint32)
            begin, end = ([w[k] for w in wanted] for k in ("begin", "end"))
            cut = [low[b : e + 1].tobytes() for b, e in zip(begin, end, strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": [doc_id] * len(cut), "begin": pa.array(begin, pa.int32()), "end": pa.array(end, pa.int32()), "hashes": pa.array(cut, pa.binary())})


def common_stretches(own: np.ndarray, other: np.ndarray, length: int, similarity: float) -> list[tuple[int, int, float]]:
    """Longest stretches of ``own`` made of runs of ``length`` of which ``similarity`` occurs in ``other``.

    Each begins and ends with a common shingle and has at least ``length`` of them in all.
    """
    if own.size < length:
        return []
    common = np.isin(own, other)
    total = np.concatenate([[0], np.cumsum(common)])
    dense = np.flatnonzero(total[length:] - total[:-length] >= similarity * length)
    if not dense.size:
        return []
    breaks = np.flatnonzero(np.diff(dense) > length) + 1
    out = []
    for run in np.split(dense, breaks):
        inside = run[0] + np.flatnonzero(common[run[0] : run[-1] + length])
        begin, end = int(inside[0]), int(inside[-1]) + 1
        if end - begin >= length:
            out.append((begin, end, inside.size / (end - begin)))
    return out


def _ranges(rows: DataFrame, begin: str, end: str) -> DataFrame:
    """The stretches of each document as one list, ``wanted``."""
    return rows.groupBy("doc_id").agg(F.collect_set(F.struct(F.col(begin).alias("begin"), F.col(end).alias("end"))).alias("wanted"))


def _earliest(windows: DataFrame) -> DataFrame:
    """The earliest document of each key that several documents have, and the key's first place there."""
    one = F.when(F.col("lead"), F.col("doc_id"))
    keys = windows.groupBy("key").agg(F.min("doc_id").alias("first_doc_id"), F.min_by("at", one).alias("one_at"), F.max("doc_id").alias("high"))
    return keys.filter("first_doc_id < high").drop("high")


def _pairs(shared: DataFrame) -> DataFrame:
    """One row for each document and earliest document: the stretches that hold all windows they share."""
    ends = [F.min(F.expr("at - before")).alias("begin"), F.max(F.expr("at + after")).alias("end")]
    ones = [F.min(F.expr("greatest(one_at - before, 0)")).alias("b"), F.max(F.expr("one_at + after")).alias("e")]
    return shared.filter("first_doc_id < doc_id").groupBy("doc_id", "first_doc_id").agg(*ends, *ones)


def _compared(docs: DataFrame, pairs: DataFrame, length: int, similarity: float) -> DataFrame:
    """Common passages of the given stretches of two documents."""
    wide = [f((F.col(c) / ROUND)) * ROUND for f, c in ((F.floor, "begin"), (F.ceil, "end"), (F.floor, "b"), (F.ceil, "e"))]
    names = "own_b", "own_e", "b", "e"
    pairs = pairs.select("doc_id", "first_doc_id", "begin", "end", *(w.cast("int").alias(n) for w, n in zip(wide, names, strict=True)))
    wanted = pairs.select("doc_id", "own_b", "own_e").union(pairs.select("first_doc_id", "b", "e")).distinct()
    wanted = staged(_ranges(wanted, "own_b", "own_e"), "wanted-stretches")
    slices = likely_members(docs, wanted, "doc_id").join(wanted, "doc_id").mapInArrow(_slices, "doc_id long, begin int, end int, hashes binary")
    slices = staged(slices.dropDuplicates(["doc_id", "begin", "end"]), "passage-slices")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, one, begin, end, at, a, b in zip(*(batch[c] for c in ("doc_id", "first_doc_id", "begin", "end", "own_b", "hashes", "first_hashes")), strict=True):
                own, other = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                start = begin.as_py()
                for lo, hi, share in common_stretches(own[start - at.as_py() : end.as_py() + 1 - at.as_py()], other, length, similarity):
                    rows.append((doc_id.as_py(), one.as_py(), start + lo, start + hi + SHINGLE_WORDS - 1, share))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("first_doc_id", pa.int64()), ("begin_word", pa.int32()), ("end_word", pa.int32()), ("similarity", pa.float64())])
    own = slices.select("doc_id", F.col("begin").alias("own_b"), F.col("end").alias("own_e"), "hashes")
    one = slices.select(F.col("doc_id").alias("first_doc_id"), F.col("begin").alias("b"), F.col("end").alias("e"), F.col("hashes").alias("first_hashes"))
    return pairs.join(own, ["doc_id", "own_b", "own_e"]).join(one, ["first_doc_id", "b", "e"]).mapInArrow(compare, PASSAGE)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (by id) also holds.

    Returns ``doc_id``, ``first_doc_id``, ``begin_word`` and ``end_word`` (exclusive, counted in runs
    of letters and digits) and ``similarity``, the share of the passage's five-word shingles found in
    the first document.  A passage that several documents hold comes once for each but the first.
    Repeats inside one document, null and short texts and rows without an id give no rows.

    Every signature leads to the earliest document that has it.  Where that one holds too little of the
    passage, all documents with the signature are dealt anew: by every run of ``min_words`` words, so
    that no exact repeat is lost to it, and by further signatures for the others.
    """
    length = min_words - SHINGLE_WORDS + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    windows = docs.mapInArrow(_windows(length), WINDOW)
    keys = staged(_earliest(windows), "shared-keys")
    # The windows are computed again, as most have a key of their own and need not be kept.
    shared = staged(likely_members(windows, keys, "key").join(keys, "key").drop("lead"), "shared-windows")
    passages = staged(_compared(docs, _pairs(shared), length, similarity), "passages")

    found = _ranges(passages.withColumn("last", F.col("end_word") - SHINGLE_WORDS), "begin_word", "last")
    unexplained = shared.filter("first_doc_id < doc_id").join(found, "doc_id", "left").filter("wanted is null or not exists(wanted, w -> at between w.begin and w.end)")
    near = shared.join(unexplained.select("key").distinct(), "key")
    near = near.select("doc_id", F.expr(f"at - least(before, {length - 1})").alias("begin"), F.expr(f"at + least(after, {length - 1})").alias("end"))
    wanted = staged(_ranges(near, "begin", "end"), "unexplained")
    closer = staged(likely_members(docs, wanted, "doc_id").join(wanted, "doc_id").mapInArrow(_closer_windows(length), WINDOW), "closer-windows")
    more = _pairs(closer.join(_earliest(closer), "key"))
    passages = passages.unionByName(_compared(docs, staged(more, "closer-pairs"), length, similarity))

    held = passages.groupBy("doc_id").agg(F.collect_set(F.struct("first_doc_id", "begin_word", "end_word")).alias("held"))
    again = """exists(held, h -> h.begin_word <= begin_word and h.end_word >= end_word and (h.first_doc_id < first_doc_id
        or h.first_doc_id = first_doc_id and h.end_word - h.begin_word > end_word - begin_word))"""
    return passages.join(held, "doc_id").filter(f"not {again}").drop("held").dropDuplicates(["doc_id", "first_doc_id", "begin_word", "end_word"])


def without_words(text: str, ranges: list[tuple[int, int]]) -> str | None:
    """The text without the given ranges of words and what follows each up to the next word; None if no word is left."""
    found = words([text])
    gone = np.zeros(found.begin.size, bool)
    for begin, end in ranges:
        gone[begin:end] = True
    if gone.all():
        return None
    start = np.append(found.begin, len(text))
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept, at = [], 0
    for begin, end in zip(edges[0::2], edges[1::2], strict=True):
        kept.append(text[at : start[begin]])
        at = start[end]
    return "".join([*kept, text[at:]])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the passages that an earlier document holds; those with no word left go.

    All columns and all other rows stay as they are.
    """
    ranges = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("begin_word", "end_word")).alias("ranges"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").join(ranges, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if r is None else without_words(t, [(x["begin_word"], x["end_word"]) for x in r]) for t, r in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string()), batch["ranges"].is_valid()], ["row", "text", "was_cut"])

    row_type = rows.schema["row"].dataType.simpleString()
    done = rows.select("row", "text", "ranges").mapInArrow(cut, f"row {row_type}, text string, was_cut boolean")
    done = done.filter("text is not null or not was_cut")
    return done.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
