"""Frequent sets of items: every set of two or more items that enough baskets hold in full.

The frequent items are ranked, the most frequent first.  A basket is reduced to the places of its
frequent items, and each of these is sent the places before it.  A set is found where its last item is,
so every set is counted in one task.  Equal rows are combined with their number before they are sent:
items that many baskets hold have few items before them, so their rows combine best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_counts(baskets: DataFrame) -> DataFrame:
    """``item`` and ``n``, the baskets holding it, and ``first``, those it comes first in; a null item stands for baskets without any.

    The sum of ``first`` is the number of baskets, so that one pass gives both.
    """
    items = baskets.select(F.posexplode_outer("items").alias("pos", "item"))
    return items.groupBy("item").agg(F.count("*").alias("n"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first"))


def _grow(places: list[int], row: np.ndarray, place: np.ndarray, weight: np.ndarray, least: float) -> Iterator[tuple[list[int], int]]:
    """Sets that begin with ``places`` and hold at least one more of the ``place`` found in each ``row``, with their counts."""
    counts = np.bincount(place, weight[row])
    for c in np.flatnonzero(counts >= least).tolist():
        yield [*places, c], int(counts[c])
        holds = np.zeros(len(weight), bool)
        holds[row[place == c]] = True
        kept = holds[row] & (place < c)
        yield from _grow([*places, c], row[kept], place[kept], weight, least)


def _sets_ending(least: float) -> Callable[[pa.Table], pa.Table]:
    def find(rows: pa.Table) -> pa.Table:
        before = rows["before"].combine_chunks()
        row, place = pc.list_parent_indices(before).to_numpy(), before.flatten().to_numpy()
        found = list(_grow([rows["place"][0].as_py()], row, place, rows["n"].to_numpy(), least))
        return pa.table({"places": pa.array([p for p, _ in found], pa.list_(pa.int32())), "n": pa.array([n for _, n in found], pa.int64())})

    return find


def frequent_sets(baskets: DataFrame, ranked: list[str], least: float) -> DataFrame:
    """``places`` in ``ranked`` and ``n`` of every set of two or more items that at least ``least`` baskets hold.

    ``baskets`` has ``items``, distinct in each; ``ranked`` has all items that ``least`` baskets hold, the most frequent first.
    """
    names = F.array(*map(F.lit, ranked)).cast("array<string>")
    places = F.transform("items", lambda x: F.array_position(names, x).cast("int") - 1)
    held = baskets.select(F.array_sort(F.filter(places, lambda p: p >= 0)).alias("places"))
    each = held.select("places", F.posexplode("places").alias("pos", "place")).where("pos > 0")
    rows = each.groupBy("place", F.slice("places", F.lit(1), F.col("pos")).alias("before")).agg(F.count("*").alias("n"))
    return rows.groupBy("place").applyInArrow(_sets_ending(max(least, 1.0)), "places array<int>, n long")
