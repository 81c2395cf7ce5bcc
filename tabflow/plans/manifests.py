"""Ingest of raw manifest CSV files: typed passengers, a quarantine of bad lines, schemas, reports.

Input rows are physical lines ``(file_name, line_no, line, received_at)``.  Line 1 of each file is
its header and sets the layout (``train`` when it names Survived, else ``test``); blank lines are
skipped.  Every other line is a record, parsed and validated by ``tabflow.functions.manifest``.

The header of each file is joined to its lines by file name (one small row per file, so the join
becomes a broadcast at run time when the header table is small).  The passenger kept for an id is
the earliest received one (ties: lowest file name, then line number), chosen by one aggregate with
map-side combining, so a resent file or a heavily repeated id costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.manifest import DECIMAL, INTEGER, record_map, reject_reason, typed_columns
from tabflow.functions.records import split_quoted
from tabflow.plans.passengers import PASSENGER_COLUMNS
from tabflow.session import fresh_dir, scratch_root
from tabflow.sources.tables import MANIFEST_CSV, read_table

INGEST_COLUMNS = PASSENGER_COLUMNS + ["file_name", "line_no"]


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw manifest lines, one row per (file, line number)."""
    return read_table(spark, data_dir, MANIFEST_CSV).dropDuplicates(["file_name", "line_no"])


def headers(lines: DataFrame) -> DataFrame:
    """``(file_name, header, layout, received_at)``, one row per file."""
    h = lines.where(F.col("line_no") == 1).select("file_name", split_quoted("line").alias("header"), "received_at")
    layout = F.when(F.array_contains("header", "Survived"), F.lit("train")).otherwise(F.lit("test"))
    return h.withColumn("layout", layout)


def records(lines: DataFrame) -> DataFrame:
    """Every record with its file's header: ``(file_name, line_no, line, received_at, header, layout, fields)``."""
    body = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != F.lit("")))
    joined = body.join(headers(lines).select("file_name", "header", "layout"), "file_name")
    return joined.withColumn("fields", split_quoted("line"))


def classify(lines: DataFrame) -> DataFrame:
    """Records with ``record`` (header name to field) and ``reason`` (null when valid)."""
    rec = records(lines).withColumn("record", record_map(F.col("fields"), F.col("header")))
    return rec.withColumn("reason", reject_reason(F.col("line"), F.col("fields"), F.col("header")))


def rejects(classified: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` of every invalid record."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def valid_passengers(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid records, with their origin ``(received_at, file_name, line_no)``."""
    valid = classified.where(F.col("reason").isNull())
    return valid.select(*typed_columns(F.col("record")), "file_name", "line_no", "received_at")


def first_arrivals(passengers: DataFrame) -> DataFrame:
    """One row per PassengerId: the earliest received (ties: lowest file name, then line number)."""
    payload = F.struct("received_at", "file_name", "line_no", *[c for c in PASSENGER_COLUMNS if c != "PassengerId"])
    best = passengers.groupBy("PassengerId").agg(F.min(payload).alias("b"))
    return best.select("PassengerId", *[F.col(f"b.{c}").alias(c) for c in PASSENGER_COLUMNS if c != "PassengerId"], "b.file_name", "b.line_no")


def ingest(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed passengers and the quarantine under ``out_dir`` (overwriting); return their paths.

    The classified records are written once as a working table so that both outputs read the parse
    instead of repeating it; re-running over the same lines rewrites the same tables.
    """
    work, typed, quarantine = f"{out_dir}/_classified", f"{out_dir}/passengers", f"{out_dir}/quarantine"
    classified = classify(lines)
    classified.write.mode("overwrite").parquet(work)
    classified = lines.sparkSession.read.parquet(work)
    first_arrivals(valid_passengers(classified)).select(*INGEST_COLUMNS).write.mode("overwrite").parquet(typed)
    rejects(classified).write.mode("overwrite").parquet(quarantine)
    return typed, quarantine


def manifest_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed passengers parsed from the raw manifest lines, one per id; bad lines go to quarantine."""
    typed, _ = ingest(manifest_lines(spark, data_dir), out_dir or fresh_dir(spark, "manifest-ingest"))
    return spark.read.parquet(typed)


def manifest_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every invalid record with the first reason it fails."""
    return rejects(classify(manifest_lines(spark, data_dir)))


def manifest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrived file: layout, arrival time, records, valid, rejected and new (kept) records."""
    lines = manifest_lines(spark, data_dir)
    # Both the kept rows and the per-line counts read the parse; checkpointing it once to the
    # shared checkpoint folder keeps the parse from running twice.
    scratch_root(spark)
    classified = classify(lines).select("file_name", "line_no", "reason", "record", "received_at").checkpoint(eager=True)
    kept = first_arrivals(valid_passengers(classified)).select("file_name", "line_no", F.lit(1).alias("_kept"))
    per_line = classified.select("file_name", "line_no", "reason").join(kept, ["file_name", "line_no"], "left")
    counts = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count("_kept").alias("n_new"),
    )
    files = headers(lines).select("file_name", "layout", "received_at")
    out = files.join(counts, "file_name", "left")
    return out.select("file_name", "layout", "received_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_valid", "n_rejected", "n_new")])


def manifest_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type per layout and header column of the raw manifest files."""
    return infer_schema(manifest_lines(spark, data_dir))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Inferred type per layout and header column over records with the header's field count.

    A column is ``int`` when every non-empty value is a 32-bit integer, else ``bigint`` for 64-bit
    integers, else ``double`` for decimal numbers, else ``string`` (also when it has no value, as in
    files that hold only a header).
    """
    rec = records(lines).where(F.size("fields") == F.size("header"))
    cells = rec.select("layout", F.posexplode(F.arrays_zip(F.col("header").alias("column"), F.col("fields").alias("value"))).alias("pos", "cell"))
    cells = cells.select("layout", (F.col("pos") + 1).cast("int").alias("position"), F.col("cell.column").alias("column"), F.col("cell.value").alias("value"))
    v = F.col("value")
    present = v != F.lit("")
    flags = cells.groupBy("layout", "position", "column").agg(
        F.count_if(present).alias("n"),
        F.bool_and(~present | (v.rlike(INTEGER) & v.try_cast("int").isNotNull())).alias("all_int"),
        F.bool_and(~present | (v.rlike(INTEGER) & v.try_cast("bigint").isNotNull())).alias("all_bigint"),
        F.bool_and(~present | v.rlike(DECIMAL)).alias("all_double"),
    )
    kind = (
        F.when(F.col("n") == 0, F.lit("string"))
        .when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    names = headers(lines).select("layout", F.posexplode("header").alias("pos", "column")).distinct()
    columns = names.select("layout", (F.col("pos") + 1).cast("int").alias("position"), "column")
    types = flags.select("layout", "position", "column", kind.alias("type"))
    return columns.join(types, ["layout", "position", "column"], "left").select("layout", "position", "column", F.coalesce("type", F.lit("string")).alias("type"))
