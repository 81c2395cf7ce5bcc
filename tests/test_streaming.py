"""Streaming jobs: results equal the batch jobs, and a stop followed by a restart on the same
checkpoint neither loses nor repeats input.  Arrivals are simulated by writing table slices as
files before each run."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabflow.plans import manifests as M
from tabflow.plans import recipes as R
from tabflow.sources.tables import MANIFEST_CSV, RECIPE_LINES, read_table
from tabflow.streaming.common import parquet_stream
from tabflow.streaming.manifest_ingest import LINE_SCHEMA, read_passengers, read_quarantine, start_ingest
from tabflow.streaming.recipe_examples import start_line_hashing


def arrive(df, folder, slot, slots):
    for s in slots:
        df.where(slot == s).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_line_hashing_equals_batch_with_repeats(spark, odd_dir, scratch):
    df = read_table(spark, odd_dir, RECIPE_LINES).withColumn("n", F.monotonically_increasing_id())
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    arrive(df, src, F.pmod(F.col("n"), F.lit(3)), [0, 1])
    start_line_hashing(parquet_stream(spark, src, "value string, n long", 1).select("value"), out, cp)
    arrive(df, src, F.pmod(F.col("n"), F.lit(3)), [2])
    start_line_hashing(parquet_stream(spark, src, "value string, n long", 1).select("value"), out, cp)
    got = sorted((r.label, r.label_hash, tuple(r.indices)) for r in spark.read.parquet(out).collect())
    want = sorted((r.label, r.label_hash, tuple(r.indices)) for r in R.recipe_line_examples(spark, odd_dir).collect())
    assert got == want


def test_manifest_ingest_equals_batch_in_any_batching(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, MANIFEST_CSV).select("file_name", "line_no", "line", "received_at")
    files = [r.file_name for r in lines.select("file_name", "received_at").distinct().orderBy("received_at", "file_name").collect()]
    slots = spark.createDataFrame([(f, i * 3 // len(files)) for i, f in enumerate(files)], "file_name string, s int")
    tagged = lines.join(slots, "file_name").cache()
    src, out, cp = f"{scratch}/src", f"{scratch}/out", f"{scratch}/cp"
    arrive(tagged.drop("s"), src, tagged["s"], [0])
    start_ingest(parquet_stream(spark, src, LINE_SCHEMA, 1), out, cp)
    arrive(tagged.drop("s"), src, tagged["s"], [1, 2])
    start_ingest(parquet_stream(spark, src, LINE_SCHEMA, 1), out, cp)
    batch = M.manifest_csv_ingest(spark, odd_dir, out_dir=f"{scratch}/batch")
    assert rows(read_passengers(spark, out)) == rows(batch.select(*M.INGEST_COLUMNS))
    stored = spark.read.parquet(f"{out}/passengers")
    assert stored.count() == stored.select("PassengerId").distinct().count()
    assert rows(read_quarantine(spark, out)) == rows(M.manifest_csv_rejects(spark, odd_dir))


def test_resent_files_are_known_without_the_stored_table(spark, small_dir, scratch):
    """Files sent again under other names go to an empty output folder: only the state can tell that nothing is new."""
    lines = read_table(spark, small_dir, MANIFEST_CSV).select("file_name", "line_no", "line", "received_at")
    src, cp = f"{scratch}/src", f"{scratch}/cp"
    lines.write.parquet(src)
    start_ingest(parquet_stream(spark, src, LINE_SCHEMA), f"{scratch}/first", cp)
    again = lines.withColumn("file_name", F.concat(F.lit("again/"), "file_name")).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 90 DAYS"))
    again.write.mode("append").parquet(src)
    start_ingest(parquet_stream(spark, src, LINE_SCHEMA), f"{scratch}/second", cp)
    assert spark.read.parquet(f"{scratch}/first/passengers").count() > 0
    assert spark.read.parquet(f"{scratch}/second/arrived/*").count() > 0
    assert spark.read.parquet(f"{scratch}/second/passengers").count() == 0
