"""Line-oriented UTF-8 text files and variable-width records, which may span lines inside quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.records import has_line_break, join_record


def record_lines(fields: Column) -> Column:
    """The record line of an array of fields; a field holding CR or LF fails the job.

    A line-oriented file cannot carry a line break inside a field, so it is refused at write
    time instead of producing a torn record.
    """
    message = F.concat(F.lit("field holds a line break: "), F.array_join(fields, ",", "NULL"))
    return F.when(has_line_break(fields), F.raise_error(message)).otherwise(join_record(fields))


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row, overwriting ``path``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files at ``path``."""
    return spark.read.text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per record of the text files at ``path``; a line feed inside quotes belongs to its record.

    Quotes in records are doubled, so a record ends at the first line feed with an even number of
    quotes before it.  Files are read in splits: quotes are summed within each split, and splits are
    offset by those before them.  Lines that are records of their own go straight through; only
    the pieces of longer records are brought together.  A record left open at the end of a file ends there.
    """
    place = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", place["file_path"].alias("file"), place["file_block_start"].alias("split"), F.monotonically_increasing_id().alias("line")
    )
    lines = lines.withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum("quotes").alias("all_quotes"))
    splits = splits.select("file", "split", F.coalesce(F.sum("all_quotes").over(before.partitionBy("file").orderBy("split")), F.lit(0)).alias("earlier"))
    seen = F.coalesce(F.sum("quotes").over(before.partitionBy("file", "split").orderBy("line")), F.lit(0)) + F.col("earlier")
    lines = lines.join(splits, ["file", "split"]).withColumn("open", seen % 2 == 1)
    whole = ~F.col("open") & (F.col("quotes") % 2 == 0)
    upto = Window.partitionBy("file").orderBy("split", "line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = lines.where(~whole).withColumn("record", F.count_if(~F.col("open")).over(upto))
    joined = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("split", "line", "value"))).alias("pieces"))
    return lines.where(whole).select("value").unionByName(joined.select(F.array_join("pieces.value", "\n").alias("value")))
