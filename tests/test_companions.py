"""Companion features against their SQL statement, and how the rows of one large ticket are spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.operators.groups import join_totals
from tabflow.plans import companions as C
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_companions_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(C.ticket_companion_survival(spark, data_dir), C.TICKET_COMPANION_SURVIVAL_SQL, data_dir)


def test_a_large_group_stays_spread_over_tasks(spark):
    """Half of all rows share one key; none of the 8 tasks that hold them gets more than its part."""
    rows = spark.range(40_000, numPartitions=8).withColumn("key", F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id")))
    totals = rows.groupBy("key").agg(F.count("*").alias("n"))
    joined = join_totals(rows, totals, "key", "n")
    assert joined.where("key >= 0 and n = 1").count() == 20_000
    tasks = joined.where("key = -1 and n = 20000").groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in tasks] == [2500] * 8
