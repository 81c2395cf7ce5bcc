"""Helpers for tables of vectors: which rows are usable, and blocks of rows packed for numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null and holds no null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pa.Array, dtype: type, width: int = 0) -> np.ndarray:
    """List column as a matrix; shorter rows are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    if np.all(sizes == width):
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), dtype)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(flat.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def pack(rows: DataFrame, block: str, columns: dict[str, type]) -> DataFrame:
    """One row per value of ``block``, with each column's values as the bytes of one array.

    The caller bounds the rows of a block.  List columns become matrices in row order; ``width`` is
    the number of components of the first of them.
    """
    lists = [c for c in columns if rows.schema[c].dataType.typeName() == "array"]

    def join(table: pa.Table) -> pa.Table:
        made = {c: matrix(table[c], t) if c in lists else table[c].to_numpy().astype(t) for c, t in columns.items()}
        packed = {c: pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for c, x in made.items()}
        return pa.table({block: table[block].slice(0, 1), "width": pa.array([made[lists[0]].shape[1]], pa.int32()), **packed})

    fields = ", ".join(f"{c} binary" for c in columns)
    return rows.groupBy(block).applyInArrow(join, f"{block} long, width int, {fields}")


def unpack(value: bytes, dtype: type, width: int = 0) -> np.ndarray:
    flat = np.frombuffer(value, dtype)
    return flat.reshape(-1, width) if width else flat


def pair_blocks(left: DataFrame, right: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Every packed block of ``left`` beside every one of ``right``, or only the pairs that are ``wanted``.

    Both are tables read from files, where each task fetches its blocks: a pair is never shuffled, so
    the disk needed grows with the blocks and not with their pairs.  Column names must differ.
    """
    return left.hint("shuffle_replicate_nl").join(right, F.lit(True) if wanted is None else wanted)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that only one pair of blocks is unpacked at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(c)[k].as_py() for c, name in enumerate(batch.schema.names)}
