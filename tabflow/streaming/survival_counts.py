"""Running counts of distinct labeled passengers per class and outcome over an arriving table.

Seen PassengerIds and the counts live in checkpointed state: ``dropDuplicates`` drops a repeat in
any later micro-batch, and the grouped count emits the updated groups of each micro-batch
(update mode).  Each micro-batch's updates are written to ``batch_id=N`` (overwritten on replay);
the current counts are, per group, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.streaming.common import run, state_partitions


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_counts(passengers: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the counts over a stream of labeled passengers; updates go to ``out_dir/batch_id=N``."""
    counts = passengers.dropDuplicates(["PassengerId"]).groupBy("Pclass", "Survived").agg(F.count(F.lit(1)).alias("n"))
    with state_partitions(passengers.sparkSession):
        return run(counts.writeStream.outputMode("update").foreachBatch(_write_updates(out_dir)), checkpoint, available_now)


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: for each (Pclass, Survived), its value in the latest batch that updated it."""
    updates = spark.read.option("basePath", out_dir).parquet(out_dir)
    latest = Window.partitionBy("Pclass", "Survived").orderBy(F.desc("batch_id"))
    return updates.select("*", F.row_number().over(latest).alias("_r")).where("_r = 1").select("Pclass", "Survived", "n")
