"""JSON documents: each file one top-level array of objects, or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECIPE_SCHEMA = "id bigint, cuisine string, ingredients array<string>"


def read_json_arrays(spark: SparkSession, path: str, schema: str | StructType = RECIPE_SCHEMA) -> DataFrame:
    """One row per object of files that each hold one JSON array, possibly indented over many lines.

    ``path`` is a file or a folder (searched recursively).  Each file is parsed as one document
    by one task, so many moderate files parallelise better than one huge file.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("recursiveFileLookup", "true").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | StructType = RECIPE_SCHEMA) -> DataFrame:
    """One row per line of JSON Lines files (splittable, for large inputs)."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
