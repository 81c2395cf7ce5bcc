"""Parquet tables stored one per file or folder as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MANIFEST_TRAIN = "manifest_train"
MANIFEST_TEST = "manifest_test"
MANIFEST_CSV = "manifest_csv"
RECIPE_DOCS = "recipe_docs"
RECIPE_LINES = "recipe_lines"
POINTS_TRAIN = "points_train"
POINTS_QUERY = "points_query"

PROJECT_TABLES = (
    MANIFEST_TRAIN,
    MANIFEST_TEST,
    MANIFEST_CSV,
    RECIPE_DOCS,
    RECIPE_LINES,
    POINTS_TRAIN,
    POINTS_QUERY,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; later ``select``/``where`` calls are pruned and pushed into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
