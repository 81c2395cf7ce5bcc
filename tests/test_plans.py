"""Plan shape: column-only jobs stay in the JVM and push filters and projections into the scan."""

from __future__ import annotations

import pytest

from tabflow.plans import passengers as P
from tabflow.plans import recipes as R

JVM_ONLY = [P.rule_leaderboard, P.clean_test_features, P.survival_crosstab, R.recipe_token_hashing, R.recipe_line_examples, R.recipe_line_split]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(P.missing_fare_rows(spark, small_dir))
    assert "ReadSchema: struct<PassengerId:bigint,Pclass:int,Fare:double>" in plan
    assert "PushedFilters" in plan


def _partial_before_exchange(plan: str) -> bool:
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1 : i + 4])
            if "partial_" in below:
                return True
    return False


@pytest.mark.parametrize("job", [P.duplicate_passengers, P.survival_rate_by_class_sex, P.column_profile, R.ingredient_document_frequency], ids=lambda j: j.__name__)
def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    assert _partial_before_exchange(_plan(df))


def test_first_arrival_is_a_combining_aggregate(spark, small_dir):
    from tabflow.plans import manifests as M

    kept = M.first_arrivals(M.valid_passengers(M.classify(M.manifest_lines(spark, small_dir))))
    kept.collect()
    plan = _plan(kept)
    assert "partial_min" in plan and "Window" not in plan


@pytest.mark.parametrize("job", [R.top_ingredients_per_cuisine], ids=lambda j: j.__name__)
def test_top_k_is_limited_before_the_shuffle(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in _plan(df) and "Partial" in _plan(df)


def test_global_position_avoids_a_single_partition_window(spark, small_dir):
    df = P.sort_by_fare(spark, small_dir)
    df.collect()
    # Only the per-partition offsets (one row per partition) pass through a window; the rows are
    # numbered inside their own partitions.
    assert "row_number" not in _plan(df)
