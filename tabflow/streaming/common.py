"""Stream sources and runners shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def parquet_stream(spark: SparkSession, path: str, schema: str | StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parquet files arriving in ``path`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    ``available_now`` processes everything present in (possibly several) micro-batches and then
    stops, waiting for the end; otherwise the query keeps running on ``processing_time``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None, rocksdb: bool = False):
    """Start stateful queries with ``n`` state partitions (default: the cluster's parallelism).

    A streaming query fixes its number of state partitions and its kind of state store in its
    checkpoint when it first starts; later restarts keep them whatever the session says.
    ``rocksdb`` keeps the state on the executors' disks instead of in their memory.  The session's
    settings are restored once the query has started.
    """
    wanted = {"spark.sql.shuffle.partitions": str(n or spark.sparkContext.defaultParallelism)}
    if rocksdb:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
