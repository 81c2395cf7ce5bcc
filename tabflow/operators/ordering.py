"""Global ordering with a dense 1..n position column, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import scratch_root


def with_position(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Sort by ``order`` and number the rows 1..n in that order.

    The sort is range-partitioned; the sorted partitions are checkpointed to the shared
    checkpoint folder so their boundaries are fixed, each partition's row count is taken
    (one small row per partition), and a row's position is its partition's offset plus its
    index inside the partition.  No step gathers the rows into one task.  Include a unique
    key in ``order`` for a reproducible order among ties.
    """
    scratch_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # One row per partition: bounded by the partition count, so the broadcast is safe.
    return tagged.join(F.broadcast(offsets), "_pid").select(*df.columns, (F.col("_offset") + local + 1).alias(out))
