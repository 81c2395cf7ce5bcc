"""Structured Streaming versions of the ingest, hashing, counting and scoring jobs.

Every query keeps its progress in a checkpoint folder, so stopping it and starting it again with
the same folders neither loses nor repeats input.  Sinks are either the file sink (exactly-once
through its commit log) or ``foreachBatch`` writers that overwrite one ``batch_id=N`` partition
per micro-batch, so a micro-batch replayed after a failure rewrites the same files.
"""
