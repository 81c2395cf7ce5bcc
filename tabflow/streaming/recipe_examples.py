"""Streaming hashing of arriving recipe lines into labeled sparse examples (stateless).

Each line becomes ``(label, label_hash, indices)`` exactly as the batch job computes it; the file
sink's commit log makes the output exactly-once across restarts, so repeated lines give repeated
rows and no line is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabflow.plans.recipes import line_examples
from tabflow.streaming.common import run


def start_line_hashing(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the hashing over a stream of ``value`` lines into a parquet table at ``out_path``."""
    return run(line_examples(lines).writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint, available_now)
