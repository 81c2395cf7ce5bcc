"""Running totals over any number of ordered rows, without a window that holds a whole group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import scratch_root


def with_running_totals(rows: DataFrame, by: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """Add ``upto_X`` (total of X over the group's rows up to this one) and ``all_X`` (over the whole group) for each value X.

    Rows are sorted into ranges, which are written to the checkpoint folder so that they stay fixed.
    Totals run inside each range; the few range totals give what lies before it.  ``order`` must tell
    the rows of a group apart.
    """
    scratch_root(rows.sparkSession)
    placed = rows.orderBy(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    group, earlier = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range", *by).agg(*[F.sum(v).alias(v) for v in values]).select(
        F.col("_range").alias("_r"),
        *[F.col(b).alias(f"_by_{b}") for b in by],
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values],
        *[F.sum(v).over(group).alias(f"all_{v}") for v in values],
    )
    inside = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *[F.sum(v).over(inside).alias(f"_inside_{v}") for v in values])
    same = reduce(lambda x, b: x & F.col(b).eqNullSafe(F.col(f"_by_{b}")), by, F.col("_range") == F.col("_r"))
    upto = [(F.col(f"_before_{v}") + F.col(f"_inside_{v}")).alias(f"upto_{v}") for v in values]
    return summed.join(ranges, same).select(*rows.columns, *upto, *[f"all_{v}" for v in values])
