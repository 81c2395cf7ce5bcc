"""Sparse examples stored as Parquet, with the vector type that ``pyspark.ml`` works on."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

FEATURES = "features"


def write_examples(df: DataFrame, indices: str, width: int, path: str) -> None:
    """Write ``df`` with its array column ``indices`` (ascending, distinct) as binary vectors ``features`` of ``width``."""
    df.withColumn(indices, _stored_vector(F.col(indices), width)).withColumnRenamed(indices, FEATURES).write.parquet(path)


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read stored examples; ``features`` is a vector column."""
    stored = spark.read.parquet(path).schema
    return spark.read.schema(StructType([StructField(f.name, VectorUDT()) if f.name == FEATURES else f for f in stored])).parquet(path)


def _stored_vector(indices: Column, width: int) -> Column:
    """The fields that a sparse vector is stored with: type 0, width, places and values."""
    ones = F.transform(indices, lambda _: F.lit(1.0))
    return F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(width).cast("int").alias("size"), indices.alias("indices"), ones.alias("values"))
