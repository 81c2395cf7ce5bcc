"""Session helpers: the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Job outputs, model files and lineage cuts go there so every executor sees them.  When the
    setting is absent and the session runs in local mode, a fresh local folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def make_dir(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` and those above it on its file system (any Hadoop-supported store), if missing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to ``spark.sql.shuffle.partitions`` tasks, by ``keys`` or in turn.

    For work that costs far more per row than moving the row does, such as hashing strings or walking
    trees: without this, adaptive execution and file splits would size the tasks by bytes alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
