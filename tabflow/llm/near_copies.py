"""Near-copies of documents by weighted MinHash over five-word shingles.

A document is a multiset of shingles.  Each shingle owns a Poisson process over time and weight,
the same in every document, whose weight axis is cut into intervals that double in length; a
shingle that occurs w times sees the points up to weight w.  Every point belongs to one of
``SIZE`` slots, and the earliest point of each slot is the signature: two documents agree in a slot
with a probability that equals the weighted Jaccard similarity of their multisets.  Documents that
agree in a whole band of slots are compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.components import components
from tabflow.llm.staging import likely_members, staged
from tabflow.llm.text import mix64, row_slices, shingles, span_hashes, words

SIZE = 64
BANDS = 16
SIMILARITY = 0.8
# Signature and band length for texts that are still to be compared after the first turn.  At a
# similarity of 0.8 all but 2 in a million pairs share one of these 292 bands; at 0.6 one in five does.
SHARP_SIZE = 4096
SHARP_ROWS = 14
# How often texts without a possible partner are taken out before that.
CHANCES = 3
_NEXT = np.uint64(0xA0761D6478BD642F)


def weighted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: owner, shingle and weight, in order of owner and shingle."""
    owner = np.repeat(np.arange(first.size - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(owner.size, bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, owner.size))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, many: int, size: int = SIZE) -> np.ndarray:
    """Earliest point of each slot for ``many`` weighted sets; infinite for a set without elements.

    Points are drawn up to a time by which all slots are very likely to be filled, and for twice
    that time again where one is not, so that the result never depends on the limit.
    """
    out = np.full((many, size), np.inf)
    total = np.bincount(owner, weights, many)
    limit = np.where(total > 0, (np.log(size) + 5) / np.maximum(total, 1), 0.0)
    todo = np.arange(owner.size)
    while todo.size:
        own, left = owner[todo], todo
        low = 0
        while left.size:
            # The weight interval (low, high] of every element that reaches into it.
            high = max(1, 2 * low)
            rate = size * (high - low)
            row, state = left, mix64(hashes[left] + np.uint64(high))
            time = np.zeros(row.size)
            while row.size:
                state = mix64(state + _NEXT)
                chance = (state >> np.uint64(11)).astype(np.float64) * 2.0**-53
                soon = chance < -np.expm1(-rate * (limit[owner[row]] - time))
                row, state, time = row[soon], state[soon], time[soon] - np.log1p(-chance[soon]) / rate
                mark = mix64(state ^ _NEXT)
                slot = (mark & np.uint64(size - 1)).astype(np.int64)
                weight = low + 1 + ((mark >> np.uint64(32)) % np.uint64(high - low)).astype(np.int64)
                seen = weight <= weights[row]
                np.minimum.at(out.reshape(-1), owner[row[seen]] * size + slot[seen], time[seen])
            low = high
            left = left[weights[left] > low]
        again = np.isinf(out).any(axis=1) & (total > 0)
        limit[again] *= 2
        todo = todo[again[own]]
    return out


def sketch(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of each text's words in order, its band hashes, and whether it has words at all."""
    found = words(texts)
    ends = found.first[:-1], found.first[1:]
    keys = np.stack([span_hashes(h, *ends) for h in (found.hashes, mix64(found.hashes + _NEXT))])
    points = signatures(*weighted(*shingles(found)), len(texts)).view(np.uint64).reshape(len(texts), BANDS, -1)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), points.shape[:2]).copy()
    for k in range(points.shape[2]):
        bands = mix64(bands * _NEXT + points[:, :, k])
    return keys.view(np.int64), bands.view(np.int64), np.diff(found.first) > 0


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for begin, end in row_slices(texts):
            keys, bands, some = sketch(texts[begin:end])
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel()))
            columns = [pa.array(keys[0], mask=~some), pa.array(keys[1], mask=~some), lists]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, end - begin), *columns], ["doc_id", "k1", "k2", "bands"])


def shingle_set(text: str | None) -> np.ndarray:
    """The multiset of a text's shingles as a sorted set of 32-bit hashes: the nth occurrence counts as another element."""
    _, hashes, weights = weighted(*shingles(words([text])))
    nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.unique((mix64(np.repeat(hashes, weights) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"].to_pylist()]
        columns = [pa.array([x.size for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "size", "elements"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarity = []
        for a, b in zip(batch["elements"], batch["pivot_elements"], strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (a, b))
            both = np.intersect1d(x, y, assume_unique=True).size
            similarity.append(both / max(x.size + y.size - both, 1))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["pivot"], pa.array(similarity, pa.float64())], ["id", "pivot", "similarity"])


def _sharper_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 100):
            part = batch.slice(begin, 100)
            sets = [np.frombuffer(v.as_buffer(), np.uint32) for v in part["elements"]]
            owner = np.repeat(np.arange(len(sets)), [x.size for x in sets])
            elements = mix64(np.concatenate(sets).astype(np.uint64))
            points = signatures(owner, elements, np.ones(owner.size, np.int64), len(sets), SHARP_SIZE).view(np.uint64)
            slots = points[:, : SHARP_SIZE // SHARP_ROWS * SHARP_ROWS].reshape(len(sets), -1, SHARP_ROWS)
            bands = np.broadcast_to(np.arange(slots.shape[1], dtype=np.uint64), slots.shape[:2]).copy()
            for k in range(SHARP_ROWS):
                bands = mix64(bands * _NEXT + slots[:, :, k])
            ids, components = (np.repeat(part[c].to_numpy(), slots.shape[1]) for c in ("id", "component"))
            yield pa.RecordBatch.from_pydict({"bucket": bands.view(np.int64).ravel(), "id": ids, "component": components})


def _single_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 100):
            part = batch.slice(begin, 100)
            sets = [np.frombuffer(v.as_buffer(), np.uint32) for v in part["elements"]]
            ids = np.repeat(part["id"].to_numpy(), [x.size for x in sets])
            yield pa.RecordBatch.from_pydict({"id": ids, "element": np.concatenate(sets).view(np.int32)})


def with_possible_partners(members: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Those of ``members`` (``bucket``, ``id``, ``component``) that may be similar to a text of another component in their buckets.

    Elements that no other text has cannot be shared.  With the size of the smallest text met, they
    bound a text's similarity to all others, so that texts with enough words of their own need no
    comparison.  As others may have shared elements only with those, the rest is looked at again.
    """
    members = members.join(elements.select("id", "size"), "id")
    for _ in range(CHANCES):
        mixed = members.groupBy("bucket").agg(F.min("size").alias("least"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        met = staged(members.join(mixed.select("bucket", "least"), "bucket").groupBy("id", "size").agg(F.min("least").alias("least")), "met")
        singles = elements.join(met.select("id"), "id").select("id", "elements").mapInArrow(_single_elements, "id long, element int")
        own = singles.groupBy("element").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1").groupBy("id").agg(F.count("*").alias("own"))
        shared = F.col("size") - F.coalesce("own", F.lit(0))
        possible = shared >= F.greatest(F.col("size"), F.col("size") + F.col("least") - shared) * similarity - 1e-6
        members = staged(members.join(met.join(own, "id", "left").filter(possible).select("id"), "id"), "possible")
    return members.select("bucket", "id", "component")


def joined_texts(members: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Components (``id``, ``component``) of similar texts, given ``(bucket, id)`` and the ids' shingle sets.

    In each bucket all members are compared with one of them, at first the one that shares most
    buckets with others.  That one is done there; the rest form the bucket of the next turn, and each turn
    four times as many are compared with all.  Those that were similar to it stay too, as a text that is
    not may still be similar to them.  Texts that are joined already need no
    comparison, so a bucket whose members all belong together is done, and the next ones to compare
    are taken from the smallest components.  So a group of n near-copies costs about n comparisons, not
    n squared, and nothing is left out.

    Texts of a large group that are close but not similar meet in many buckets.  What is left after
    the first turn is therefore dealt anew by longer bands, where such texts hardly meet, without
    those that cannot be similar to any text they met.
    """
    spark = members.sparkSession
    joined = spark.createDataFrame([], "id long, component long")
    members = members.select("bucket", "id", F.col("id").alias("component"))
    for turn in itertools.count():
        ends = F.min("component").alias("low"), F.max("component").alias("high")
        mixed = members.groupBy("bucket").agg(*ends, F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids")).filter("low < high")
        mixed = mixed.dropDuplicates(["low", "high", "n", "ids"])  # buckets of the same texts ask for the same comparisons
        members = staged(members.join(mixed.select("bucket", "n"), "bucket"), "buckets")
        if members.isEmpty():
            return joined
        if turn == 1:
            left = elements.join(with_possible_partners(members, elements, similarity).select("id", "component").distinct(), "id").select("id", "component", "elements")
            tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # long work on short rows
            members = staged(left.repartition(tasks, "id").mapInArrow(_sharper_bands, "bucket long, id long, component long"), "sharper-bands")
            continue
        common = members.groupBy("id").agg(F.sum("n").alias("common")).join(elements.select("id", "size"), "id")
        shares = members.groupBy("bucket", "component").agg(F.count("*").alias("share"))
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("share", F.desc("common"), "id"))
        ranked = staged(members.join(common, "id").join(shares, ["bucket", "component"]).select("bucket", "id", "size", "component", place.alias("place")), "ranked")
        few = 4**turn
        pivots = ranked.filter(F.col("place") <= few).select("bucket", F.col("id").alias("pivot"), F.col("size").alias("pivot_size"), F.col("component").alias("other"), F.col("place").alias("before"))
        # No two sets are more similar than the smaller is to the larger in size; the margin is for rounding.
        alike = F.least("size", "pivot_size") >= F.greatest("size", "pivot_size") * similarity - 1e-6
        pairs = staged(ranked.join(pivots, "bucket").filter(F.expr("place > before and component <> other") & alike).select("bucket", "id", "pivot"), "pairs")
        right = elements.select(F.col("id").alias("pivot"), F.col("elements").alias("pivot_elements"))
        compared = pairs.select("id", "pivot").distinct().join(elements, "id").join(right, "pivot")
        links = staged(compared.mapInArrow(_compare, "id long, pivot long, similarity double").filter(F.col("similarity") >= similarity).select("id", "pivot"), "similar")
        joined = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links.select(F.col("id").alias("a"), F.col("pivot").alias("b"))))
        rest = ranked.filter(F.col("place") > few).select("bucket", "id")
        members = rest.join(joined, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose weighted shingle similarity is at least ``similarity``.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id of its group) and
    ``kept`` (whether that is its own).  Texts with the same words in the same order are one text.  A
    text of fewer than five words is one shingle.  Null texts, texts without words and rows without
    an id are in no group.
    """
    sketches = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_sketches, "doc_id long, k1 long, k2 long, bands array<long>"), "sketches")
    texts = sketches.filter("k1 is not null and doc_id is not null").groupBy("k1", "k2").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    texts = staged(texts, "distinct-texts")
    members = texts.select("id", F.explode("bands").alias("bucket"))
    buckets = staged(members.join(members.groupBy("bucket").count().filter("count > 1"), "bucket").select("bucket", "id"), "buckets")
    wanted = buckets.select("id").distinct()
    sources = likely_members(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), wanted, "id").join(wanted, "id")
    elements = staged(sources.mapInArrow(_shingle_sets, "id long, size long, elements binary").dropDuplicates(["id"]), "shingles")
    joined = joined_texts(buckets, elements, similarity)
    classes = texts.select("k1", "k2", "id").join(joined, "id", "left").select("k1", "k2", F.coalesce("component", "id").alias("class"))
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    return sketches.select("doc_id", "k1", "k2").join(classes, ["k1", "k2"], "left").select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, that with the smallest id; rows without an id stay.

    Rows that repeat an id are one document, and one of them stays.
    """
    dropped = near_copies(docs, similarity).filter("not kept").select("doc_id").distinct()
    kept = docs.filter("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole ``documents`` table."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
