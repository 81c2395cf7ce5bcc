"""Streaming ingest of raw manifest CSV lines into the typed passengers table.

Two queries run one after the other.  The first takes whole files (all lines of a file arrive
together), parses and validates them exactly as the batch ingest does, and writes each micro-batch's
rejected lines to ``quarantine/batch_id=N`` and its first row per PassengerId to ``arrived/N``.  The
second reads those rows as a stream and keeps the earliest arrival of every PassengerId as keyed state
in RocksDB: a row goes to ``passengers/batch_id=N`` only if its passenger is new or arrived earlier
than the row known so far.  So a resent file adds nothing, and no micro-batch reads what is stored.

All writes overwrite their own batch, so replaying a micro-batch after a failure rewrites the same
rows, and the checkpoints make restarted queries continue with the next unseen files.  Rows that the
second query meets again after such a replay are known to it already.

``read_passengers`` gives the final table: per PassengerId the earliest arrival among the stored
rows (there is one row per id already when files arrive in order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.plans.manifests import INGEST_COLUMNS, PASSENGER_COLUMNS, classify, rejects, valid_passengers
from tabflow.session import make_dir
from tabflow.streaming.common import parquet_stream, run, state_partitions

LINE_SCHEMA = "file_name string, line_no int, line string, received_at timestamp"
_ORDER = ["received_at", "file_name", "line_no"]
_ROW = "PassengerId long, received long, file_name string, line_no int, fields string"


def _first_per_id(valid: DataFrame) -> DataFrame:
    payload = F.struct(*_ORDER, *[c for c in PASSENGER_COLUMNS if c != "PassengerId"])
    best = valid.groupBy("PassengerId").agg(F.min(payload).alias("b"))
    return best.select("PassengerId", "b.*")


def _parse_batch(out_dir: str):
    def parse(batch: DataFrame, batch_id: int) -> None:
        # The parse feeds two writes; it is staged once per micro-batch (overwritten on replay).
        staged = f"{out_dir}/_classified/batch_id={batch_id}"
        classify(batch.dropDuplicates(["file_name", "line_no"])).write.mode("overwrite").parquet(staged)
        classified = batch.sparkSession.read.parquet(staged)
        rejects(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        first = _first_per_id(valid_passengers(classified))
        # Between the queries the passenger's own columns travel as one text.
        fields = F.to_json(F.struct(*[c for c in PASSENGER_COLUMNS if c != "PassengerId"])).alias("fields")
        first.select("PassengerId", F.unix_micros("received_at").alias("received"), "file_name", "line_no", fields).write.mode("overwrite").parquet(f"{out_dir}/arrived/{batch_id}")

    return parse


def earliest_arrivals(arrived: DataFrame) -> DataFrame:
    """Passengers of a stream that are new in a micro-batch, or arrived earlier than the row known so far.

    The state holds each passenger's earliest row with the time of the micro-batch that read it.  That
    time equals the passenger's latest one only if the row was read just now.
    """
    row = F.struct("received", "file_name", "line_no", "fields", "read_at")
    known = arrived.withColumn("read_at", F.current_timestamp()).groupBy("PassengerId").agg(F.min(row).alias("first"), F.max("read_at").alias("latest"))
    return known.where("first.read_at = latest").select("PassengerId", "first.*")


def _store_batch(out_dir: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        types = valid_passengers(classify(batch.sparkSession.createDataFrame([], LINE_SCHEMA))).select(*PASSENGER_COLUMNS).drop("PassengerId").schema
        typed = batch.select("PassengerId", F.from_json("fields", types).alias("f"), "file_name", "line_no", F.timestamp_micros("received").alias("received_at"))
        typed.select("PassengerId", "f.*", "file_name", "line_no", "received_at").write.mode("overwrite").parquet(f"{out_dir}/passengers/batch_id={batch_id}")

    return store


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Run the ingest's two queries over a stream of manifest lines ``(file_name, line_no, line, received_at)``."""
    spark = lines.sparkSession
    make_dir(spark, f"{out_dir}/arrived")
    parsing = run(lines.writeStream.foreachBatch(_parse_batch(out_dir)), f"{checkpoint}/parse", available_now)
    kept = earliest_arrivals(parquet_stream(spark, f"{out_dir}/arrived/*", _ROW))
    with state_partitions(spark, rocksdb=True):
        storing = run(kept.writeStream.outputMode("update").foreachBatch(_store_batch(out_dir)), f"{checkpoint}/store", available_now)
    return [parsing, storing]


def read_passengers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed passengers table: one row per PassengerId, the earliest arrival."""
    stored = spark.read.option("basePath", f"{out_dir}/passengers").parquet(f"{out_dir}/passengers")
    return _first_per_id(stored.select(*INGEST_COLUMNS, "received_at")).select(*INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines with their reasons, over all micro-batches."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("file_name", "line_no", "line", "reason")
