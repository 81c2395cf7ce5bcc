"""Column profiles: null counts, numeric summaries, value counts and cross-tabulations.

Each profile is one aggregation pass; per-column results come out in long form (a row per
column) through ``unpivot`` or ``explode`` rather than a loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column, n_null)`` per column; NaN counts as missing for floating columns."""
    cols = cols or df.columns
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)])
    return wide.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("n_null")) for i, c in enumerate(cols)])).alias("s")).select("s.*")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, n, mean, stddev, min, max)``: sample standard deviation, nulls ignored."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def describe_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, n, mean, stddev, min, max)`` of text columns: lowest and highest value by code point, no mean."""
    wide = df.agg(*(F.struct(F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max")).alias(f"s{i}") for i, c in enumerate(cols)))
    none = F.lit(None).cast("double")
    rows = [F.struct(F.lit(c).alias("column"), f"s{i}.n", none.alias("mean"), none.alias("stddev"), f"s{i}.min", f"s{i}.max") for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def long_values(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(keep..., attribute, value)``: one row per input row and column, the value as text."""
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.attribute", "p.value")


def crosstab_long(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """``(attribute, value, label, n)``: rows per attribute value and label, nulls as a group."""
    return long_values(df, cols, keep=[label]).groupBy("attribute", "value", label).agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame) -> DataFrame:
    """``(column, n_rows, n_null, n_distinct)`` for every column, distinct values compared exactly.

    Values are stacked in long form and reduced per ``(column, value)`` first, so a value held
    by many rows is collapsed map-side before any shuffle.  Floating values are normalised so
    that -0.0 and 0.0 count once, as they compare equal.
    """
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    nulls = totals.select(
        "n_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("n_null")) for i, c in enumerate(cols)])).alias("s"),
    ).select("s.column", "n_rows", "s.n_null")

    def as_text(c: str) -> Column:
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            return (F.col(c) + F.lit(0.0)).cast("string")
        return F.col(c).cast("string")

    pairs = F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in cols])
    stacked = df.select(F.explode(pairs).alias("p")).select("p.column", "p.value").where(F.col("value").isNotNull())
    distinct = stacked.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    return nulls.join(distinct, "column", "left").select("column", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))
