"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Component of every linked id: ``id`` and ``component``, the smallest id reachable.

    ``links`` has the columns ``a`` and ``b``.  Links are moved towards smaller ids in turns: first
    every id hands its larger neighbours to its smallest one, then its smaller ones.  When nothing
    moves any more, each component is a star around its smallest id.  Each turn is a join on ids and
    is written to the shared folder; no component is ever gathered in one place.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = staged(links.select(larger, smaller).filter("a <> b").distinct(), "links")
    state = None
    while (seen := now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = seen
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        moved = up.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        now = staged(moved.select("x.*").filter("a <> b").distinct(), "links")
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
