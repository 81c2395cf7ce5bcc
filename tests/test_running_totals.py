"""Running totals over ranges, curves of continuous scores, and the drift report that is built on them."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tabflow.operators import metrics
from tabflow.operators.running import with_running_totals
from tabflow.plans import drift
from tabflow.plans import forests as FR
from tabflow.plans import passengers as P
from tests.compare import assert_same


@pytest.fixture
def small_ranges(spark):
    """Keep the small ranges of small tables apart, as those of large tables are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_totals_run_across_ranges_and_groups(spark, small_ranges):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("x"), (F.col("id") % 7).alias("v")).withColumn("g", F.when(F.col("g") > 0, F.col("g")))
    expected = {}
    for g in (None, 1, 2):
        own = [(i, i % 7) for i in range(5000) if (i % 3 or None) == g]
        total = 0
        for x, v in own:
            total += v
            expected[x] = (total, sum(v for _, v in own))
    assert {r.x: (r.upto_v, r.all_v) for r in with_running_totals(rows, ["g"], [F.asc("x")], ["v"]).collect()} == expected


def test_curve_of_continuous_scores_is_spread_over_tasks(spark, small_ranges):
    scored = spark.range(100_000).select((F.xxhash64("id") / 2.0**63).alias("score"), (F.col("id") % 4 == 0).cast("int").alias("label"))
    counts = metrics.score_counts(scored, "score", "label")
    curve = metrics.score_curve(counts)
    sizes = [r["count"] for r in curve.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) < 50_000
    plain = metrics.curve(counts).select(*curve.columns)
    assert curve.exceptAll(plain).isEmpty() and plain.exceptAll(curve).isEmpty()


def test_submission_forest_curve(spark, small_dir):
    rows = FR.submission_forest_curve(spark, small_dir).orderBy(F.desc("threshold")).collect()
    labels = [r.Survived for r in P.distinct_train(spark, small_dir).collect()]
    assert (rows[-1].tp, rows[-1].fp) == (sum(labels), len(labels) - sum(labels)) and len({r.threshold for r in rows}) == len(rows)
    assert all(a.tp <= b.tp and a.fp <= b.fp and a.tp + a.fp < b.tp + b.fp for a, b in pairwise(rows))
    points = [(0.0, 0.0), *((r.false_positive_rate, r.recall) for r in rows)]
    assert sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in pairwise(points)) > 0.65


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(drift.scoring_drift(spark, data_dir), drift.SCORING_DRIFT_SQL, data_dir)
