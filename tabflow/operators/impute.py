"""Missing-value imputation from a table's own statistics.

Whole-table statistics are evaluated as scalar subqueries (one value, computed once and
shipped to every task).  Per-group statistics are aggregated once per group, and shipped likewise:
groups are few and large, like ticket classes, so rows dealt by group would fill a few tasks only.
Modes are taken from the counts of distinct values, which are combined before the shuffle; exact
medians rank only the values near the middle, so a column or group of any size fits.  Present values are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of approximate medians: the returned value's rank is within n / accuracy of n / 2.
APPROX_ACCURACY = 10_000
# Exact medians look among the values whose rank is within so many n / accuracy of n / 2.
MIDDLE_RANKS = 3


def _fill(df: DataFrame, col: str, value: Column) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), value))


def mode(df: DataFrame, col: str) -> DataFrame:
    """One row with the most common non-null value as ``value``; a tie goes to the lowest value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n"))
    return counts.agg(F.min(F.struct(-F.col("n"), "value")).getField("value").alias("value"))


def fill_mode(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the most common non-null value; a tie goes to the lowest value."""
    return _fill(df, col, mode(df, col).scalar())


def fill_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the exact median (the mean of the two middle values for an even count)."""
    return _fill(df, col, group_medians(df, col, []).scalar())


def fill_mean(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the mean of the non-null values."""
    return _fill(df, col, df.agg(F.avg(col)).scalar())


def fill_constant(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Fill nulls with fixed values, e.g. 0.0 for features that must not be null."""
    return df.na.fill(values)


def values_near_middle(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Distinct values near the median of each group with their counts ``_n``, and the group's size ``_all``.

    A sketch names two values close to the middle, one on each side whatever its error.  Lower values
    are counted in one row, whose ``_value`` is null; higher ones are left out.
    """
    present = df.where(F.col(col).isNotNull()).select(*by, F.col(col).alias("_value"))
    ends = F.array(*[F.lit(0.5 + side * MIDDLE_RANKS / APPROX_ACCURACY) for side in (-1, 1)])
    spans = present.groupBy(*by).agg(F.percentile_approx("_value", ends, APPROX_ACCURACY).alias("_ends"), F.count("*").alias("_all"))
    near = present.join(F.broadcast(spans), by) if by else present.withColumn("_span", spans.select(F.struct("_ends", "_all")).scalar()).select("_value", "_span.*")
    between = F.when(F.col("_value") >= F.col("_ends")[0], F.col("_value"))
    return near.where(F.col("_value") <= F.col("_ends")[1]).groupBy(*by, "_all", between.alias("_value")).agg(F.count("*").alias("_n"))


def group_medians(df: DataFrame, col: str, by: list[str], approx: bool = False) -> DataFrame:
    """The median of ``col`` as ``_fill``, one row per group that has values; without ``by``, one row for all."""
    if approx:
        return df.groupBy(*by).agg(F.percentile_approx(col, 0.5, APPROX_ACCURACY).alias("_fill"))
    in_order = Window.partitionBy(*by).orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values_near_middle(df, col, by).withColumn("_upto", F.sum("_n").over(in_order))
    # The one or two values that hold the middle ranks.
    middle = ranked.where((F.col("_upto") * 2 >= F.col("_all")) & ((F.col("_upto") - F.col("_n")) * 2 <= F.col("_all")))
    return middle.groupBy(*by).agg(F.avg("_value").alias("_fill"))


def fill_group_median(df: DataFrame, col: str, by: list[str], approx: bool = False, medians: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the median of the row's group.

    ``approx=True`` uses a bounded quantile sketch whose answer is an element of the group with
    rank within 1/10000 of the middle.
    ``medians`` may carry statistics computed on another table (as from ``group_medians``).
    """
    stats = group_medians(df, col, by, approx) if medians is None else medians
    joined = df.join(F.broadcast(stats), on=by, how="left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_fill"))).drop("_fill").select(*df.columns)
