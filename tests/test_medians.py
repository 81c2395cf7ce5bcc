"""Exact medians against the standard library, and how many values they put in order."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tabflow.operators import impute


def test_group_medians_are_exact(spark):
    """Groups of 1 to 60,000 values: even and odd sizes, ties, one value only, and values far apart."""
    draw = random.Random(5)
    rows = [(g, float(draw.choice([draw.randint(0, 9), draw.gauss(0, 1e6)]))) for g in range(60) for _ in range(g % 12 + 1)]
    rows += [(100, draw.expovariate(1.0)) for _ in range(60_000)] + [(101, 7.5)] * 20_001 + [(102, float(i % 2)) for i in range(50_000)] + [(103, None)]
    values = defaultdict(list)
    for g, v in rows:
        if v is not None:
            values[g].append(v)
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r._fill for r in impute.group_medians(df, "v", ["g"]).collect()}
    assert got == {g: pytest.approx(median(v)) for g, v in values.items()}
    assert impute.group_medians(df, "v", []).first()[0] == pytest.approx(median([v for _, v in rows if v is not None]))


def test_only_values_near_the_middle_are_ranked(spark):
    df = spark.range(200_000).select(F.xxhash64("id").cast("double").alias("v"))
    near = impute.values_near_middle(df, "v", []).collect()
    assert len(near) < 1000 and sum(r._n for r in near) > 99_000


@pytest.fixture
def large_tables(spark):
    """Plan joins as for tables that are too large to be sent to every task."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


@pytest.mark.parametrize("approx", [True, False])
def test_filling_does_not_gather_a_class_in_one_task(spark, large_tables, approx):
    df = spark.range(0, 4000, 1, 8).selectExpr("id", "id % 2 AS g", "if(id % 10 = 0, null, cast(id AS double)) AS v")
    filled = impute.fill_group_median(df, "v", ["g"], approx)
    tasks = filled.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count("v").alias("known")).collect()
    assert [(r.n, r.known) for r in tasks] == [(500, 500)] * 8


def test_ranking_does_not_gather_a_class_in_one_task(spark, large_tables):
    df = spark.range(0, 4000, 1, 8).selectExpr("id % 2 AS g", "cast(id AS double) AS v")
    plan = impute.values_near_middle(df, "v", ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
