"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one whose cosine is at least c lie at most sqrt(2 - 2c) apart.  They are sorted
by the grid cells they fall in along the leading principal directions, so that neighbours in space
tend to be neighbours in the sequence.  The join starts with the whole sequence against itself and
halves both intervals again and again, dropping every two intervals whose bounding boxes are
farther apart than that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.components import components
from tabflow.llm.staging import staged
from tabflow.llm.vectors import each_row, is_finite, matrix, pack, pair_blocks, unpack
from tabflow.operators.ordering import with_position

BLOCK_ROWS = 2048
DIRECTIONS = 8


def principal_directions(vectors: DataFrame, count: int = DIRECTIONS) -> np.ndarray:
    """Leading eigenvectors of the vectors' second moments, summed over all rows; one column each."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            x = matrix(batch["unit"], np.float64, total.shape[0])
            total = np.pad(total, (0, x.shape[1] - total.shape[0])) + x.T @ x
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "s": total.ravel()})

    rows = vectors.select("unit").mapInArrow(products, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    width = max((r["i"] + 1 for r in rows), default=1)
    moments = np.zeros((width, width))
    for r in rows:  # the square of the vectors' width
        moments[r["i"], r["j"]] = r["s"]
    return np.linalg.eigh(moments)[1][:, ::-1][:, :count]


def _sequence(vectors: DataFrame, distance: float) -> DataFrame:
    """Add the place ``along`` the principal directions and the ``block`` in grid order."""
    directions = principal_directions(vectors)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = matrix(batch["unit"], np.float64, directions.shape[0]) @ directions
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(along), pa.list_(pa.float64()))], [*batch.schema.names, "along"])

    placed = vectors.select("id", "copies", "unit").mapInArrow(project, "id long, copies long, unit array<double>, along array<double>")
    cell = F.transform("along", lambda x: F.floor(x / distance))
    ordered = with_position(placed, [cell, F.col("along"), F.col("id")])
    return ordered.withColumn("block", F.floor((F.col("position") - 1) / BLOCK_ROWS))


def close_intervals(boxes: DataFrame, blocks: int, distance: float) -> DataFrame:
    """Pairs ``i <= j`` of blocks whose boxes (``block``, ``low``, ``high``) are at most ``distance`` apart.

    Halves intervals of the sequence from the whole down to single blocks; both steps join on the
    numbers of the intervals.
    """
    depth = max(blocks - 1, 0).bit_length()
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "i long, j long")
    width = range(DIRECTIONS)
    for level in range(depth, -1, -1):
        node = F.shiftright("block", level).alias("node")
        lows = [F.min(F.get("low", F.lit(d))) for d in width]
        highs = [F.max(F.get("high", F.lit(d))) for d in width]
        own = boxes.groupBy(node).agg(F.array(*lows).alias("low"), F.array(*highs).alias("high"))
        if level < depth:
            half = F.explode(F.array(*(F.struct((F.col("i") * 2 + a).alias("i"), (F.col("j") * 2 + b).alias("j")) for a in (0, 1) for b in (0, 1))))
            pairs = pairs.select(half.alias("x")).select("x.*").filter("i <= j")
        left = own.select(F.col("node").alias("i"), F.col("low").alias("low_i"), F.col("high").alias("high_i"))
        right = own.select(F.col("node").alias("j"), F.col("low").alias("low_j"), F.col("high").alias("high_j"))
        gaps = F.zip_with(F.zip_with("low_i", "high_j", lambda a, b: a - b), F.zip_with("low_j", "high_i", lambda a, b: a - b), lambda a, b: F.greatest(a, b))
        apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + F.when(gap > 0, gap * gap).otherwise(0.0))
        # The margin keeps rounding from dropping a pair at exactly the distance.
        pairs = pairs.join(left, "i").join(right, "j").filter(apart <= distance**2 + 1e-9).select("i", "j")
        if level % 4 == 0:
            pairs = staged(pairs, "intervals")
    return pairs


def _smallest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column of a link matrix reaches within the matrix."""
    high = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], high).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right, high).min(axis=1))
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            return left, right
        left, right = new_left, new_right


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links among distinct vectors (``id``, ``copies``, ``unit``) whose cosine is at least ``cosine``.

    Returns for each id, possibly in several rows, the number of ``links`` it has (copies counted)
    and a linked or further ``reached`` id of its component.  Two blocks yield no more rows than
    they have vectors, however many pairs link.
    """
    distance = float(np.sqrt(2 - 2 * cosine))
    ordered = staged(_sequence(vectors, distance), "sequence")
    ends = [F.array(*(f(F.get("along", F.lit(d))) for d in range(DIRECTIONS))).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    boxes = staged(ordered.groupBy("block").agg(*ends), "boxes")
    partners = close_intervals(boxes, boxes.count(), distance).groupBy(F.col("i").alias("block")).agg(F.collect_list("j").alias("partners"))
    packed = staged(pack(ordered, "block", {"unit": np.float64, "id": np.int64, "copies": np.int64}).join(partners, "block"), "blocks")
    names = ("width", "unit", "id", "copies")
    left = packed.select(F.col("block").alias("i"), "partners", *(F.col(c).alias(f"{c}_i") for c in names))
    right = packed.select(F.col("block").alias("j"), *(F.col(c).alias(f"{c}_j") for c in names))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            width = max(row["width_i"], row["width_j"])
            x, y = (np.pad(unpack(row[f"unit_{s}"], np.float64, row[f"width_{s}"]), ((0, 0), (0, width - row[f"width_{s}"]))) for s in "ij")
            ids, copies = ([unpack(row[f"{c}_{s}"], np.int64) for s in "ij"] for c in ("id", "copies"))
            linked = x @ y.T >= cosine
            if row["i"] == row["j"]:
                np.fill_diagonal(linked, False)
            rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            linked = linked[np.ix_(rows, columns)]
            if not rows.size:
                continue
            reached = _smallest_linked(linked, ids[0][rows], ids[1][columns])
            parts = [(ids[0][rows], linked @ copies[1][columns], reached[0])]
            if row["i"] != row["j"]:
                parts.append((ids[1][columns], copies[0][rows] @ linked, reached[1]))
            yield from (pa.RecordBatch.from_pydict({"id": a, "links": b.astype(np.int64), "reached": c}) for a, b, c in parts)

    pairs = pair_blocks(left, right, F.array_contains("partners", F.col("j"))).drop("partners")
    return pairs.mapInArrow(link, "id long, links long, reached long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``) that are linked by a cosine of at least ``cosine``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other ids linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is its own).  Null and
    zero vectors and those with null or non-finite components link with nothing.  Equal vectors are
    compared once; missing components count as 0.
    """
    wide = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(is_finite(wide), wide).alias("v")).withColumn("norm", norm)
    usable = F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    key = [F.when(usable, F.xxhash64(F.lit(seed), "v")).alias(name) for seed, name in ((1, "k1"), (2, "k2"))]
    rows = rows.withColumns({"k1": key[0], "k2": key[1]})
    distinct = rows.filter(usable).select("vec_id", "k1", "k2", "v", "norm").dropDuplicates(["vec_id", "k1", "k2"])
    groups = distinct.groupBy("k1", "k2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"), F.first("norm").alias("norm"))
    groups = staged(groups.select("k1", "k2", "id", "copies", F.transform("v", lambda x: x / F.col("norm")).alias("unit")), "distinct-vectors")
    found = staged(link_vectors(groups, cosine), "vector-links")
    joined = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = groups.select("k1", "k2", "id", "copies").join(links, "id", "left").join(joined, "id", "left")
    classes = classes.select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "k1", "k2").join(classes, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all rows of ``embeddings``, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
