"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Every component of a vector is a posting.  Within a block of vectors the postings of a component
are turned into non-negative impacts for either sign of the query and quantised to a few levels.
A search adds up the postings level by level, the highest first.  What the lower levels can still
add is bounded, so after each level it is known which vectors may be among the best; when they are
few, the search stops and scores them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.staging import staged
from tabflow.llm.vectors import each_row, is_finite, pack, pair_blocks, unpack

LEVELS = 8
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
FEW = 1 / 16


def integer_codes(vector: Column) -> Column:
    """Components as whole 256ths, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))


class ImpactIndex:
    """The postings of one block of integer vectors by descending quantised impact."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.low, self.high = (f(axis=0) if len(codes) else np.zeros(codes.shape[1], codes.dtype) for f in (codes.min, codes.max))
        impacts = np.hstack([codes - self.low, self.high - codes])  # for positive and for negative query weights
        reach = np.maximum(np.hstack([self.high - self.low] * 2), 1)
        level = impacts * (LEVELS - 1) // reach
        self.levels = [np.where(level == k, impacts, 0).astype(np.float64).T.copy() for k in range(LEVELS)]
        # Highest impact that is left once all levels above k have been added.
        self.left = [np.where(level <= k, impacts, 0).max(axis=0, initial=0).astype(np.float64) for k in range(LEVELS)]

    def search(self, queries: np.ndarray, k: int, excluded: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its possible members of the best ``k`` and their exact scores.

        ``excluded[q]`` is the row that query q must not return, or -1.
        """
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).astype(np.float64)
        total = np.zeros((len(queries), len(self.codes)))
        open_queries = np.arange(len(queries))
        k = min(k + 1, len(self.codes))  # one more, as the excluded row may be among them
        for level in range(LEVELS - 1, -1, -1):
            total[open_queries] += weights[open_queries] @ self.levels[level]
            rest = weights[open_queries] @ self.left[level - 1] if level else np.zeros(open_queries.size)
            reached = np.partition(total[open_queries], -k, axis=1)[:, -k]
            possible = total[open_queries] + rest[:, None] >= reached[:, None]
            done = (possible.sum(axis=1) <= max(k, FEW * len(self.codes))) | (level == 0)
            for q, rows in zip(open_queries[done], possible[done], strict=True):
                members = np.flatnonzero(rows)
                members = members[members != excluded[q]]
                yield q, members, self.codes[members] @ queries[q]
            open_queries = open_queries[~done]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``codes`` (array of long); missing components count as 0, repeated
    rows count once, rows without an id or codes take no part, and a query never finds its own id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows if there are fewer.
    """

    def blocks(rows: DataFrame, size: int, other: str) -> DataFrame:
        rows = staged(rows.select("vec_id", "codes").dropna().distinct(), "vectors")
        count = max(1, -(-rows.count() // size))
        numbered = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
        packed = staged(pack(numbered, "block", {"codes": np.int64, "vec_id": np.int64}), "blocks")
        return packed.select(*(F.col(c).alias(f"{other}{c}") for c in ("width", "codes", "vec_id")))

    # Every block of queries meets every block of vectors: the query set is searched against all rows.
    pairs = pair_blocks(blocks(vectors, BLOCK_ROWS, ""), blocks(queries, QUERY_ROWS, "query_"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            width = max(row["width"], row["query_width"])
            codes, asked = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (unpack(row["codes"], np.int64, row["width"]), unpack(row["query_codes"], np.int64, row["query_width"])))
            ids, query_ids = unpack(row["vec_id"], np.int64), unpack(row["query_vec_id"], np.int64)
            place = {v: r for r, v in enumerate(ids.tolist())}
            own = np.array([place.get(v, -1) for v in query_ids.tolist()])
            found = []
            for q, members, scores in ImpactIndex(codes).search(asked, k, own):
                best = np.lexsort((ids[members], -scores))[:k]
                found.append((np.full(best.size, query_ids[q]), ids[members[best]], scores[best]))
            query, vec, score = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else [[]] * 3))
            yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": vec, "score": score})

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.filter("query_id <> vec_id").withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every fiftieth vector of ``embeddings`` against all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(is_finite(F.col("embedding")))
    codes = rows.select(F.col("vec_id").cast("long").alias("vec_id"), integer_codes(F.col("embedding")).alias("codes"))
    return top_k(codes, codes.filter("vec_id % 50 = 0"), 5)
