"""Category dictionaries: number the sorted distinct values of a column from 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.ordering import with_position


def fit_dictionary(df: DataFrame, col: str) -> DataFrame:
    """``(value, code)`` for each distinct non-null value, coded from 0 in code-point order.

    The distinct values are range-sorted and numbered by partition offsets, so a dictionary of any
    size is numbered in parallel.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    return with_position(values, [F.col("value")]).select("value", (F.col("position") - 1).cast("int").alias("code"))


def apply_dictionary(df: DataFrame, col: str, dictionary: DataFrame, out: str, what: str) -> DataFrame:
    """Replace ``col`` by its code in ``out``; a value missing from the dictionary fails the job."""
    lookup = dictionary.select(F.col("value").alias("_value"), F.col("code").alias("_code"))
    joined = df.join(lookup, df[col] == F.col("_value"), "left")
    message = F.concat(F.lit(f"{what} value not in dictionary: "), F.coalesce(F.col(col).cast("string"), F.lit("NULL")))
    coded = F.when(F.col("_code").isNull(), F.raise_error(message)).otherwise(F.col("_code"))
    return joined.withColumn(out, coded.cast("int")).drop("_value", "_code")
