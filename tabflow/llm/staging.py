"""Intermediate tables in the shared scratch folder, so that lost executors cost only their own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import fresh_dir

FILTER_SLOTS = 1 << 18  # of 64 bits each


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage and is computed once however often it is read.  The folder stays
    until the scratch area is cleaned; nothing is deleted here.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_members(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` occurs in ``members``, and a few others, without a shuffle of ``rows``.

    For use before a join that would shuffle long rows.  The values set bits in a table of
    ``FILTER_SLOTS`` slots (4 MB whatever the input), which is broadcast; more values let more other rows pass.
    """
    value = F.xxhash64(column)
    slot, bit = value.bitwiseAND(FILTER_SLOTS - 1), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(`{column}`), 58) as int))")
    table = members.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(table), slot == F.col("_slot")).filter(F.col("_bits").bitwiseAND(bit) != 0).drop("_slot", "_bits")
