"""Forest jobs: the invariants that hold for any fitted forest, since a fitted forest has no exact expected output."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from tabflow.plans import forests as FR
from tabflow.plans import passengers as P


def _shape_laws(rows, trees, depth):
    assert len(rows) == trees and sorted(r.tree for r in rows) == list(range(trees))
    for r in rows:
        assert r.depth <= depth and r.n_nodes % 2 == 1 and r.n_nodes <= 2 ** (r.depth + 1) - 1


def test_entropy_forest_shapes_are_reproducible(spark, small_dir):
    a = FR.forest_fit_entropy(spark, small_dir, depth=6, trees=4, seed=3).collect()
    b = FR.forest_fit_entropy(spark, small_dir, depth=6, trees=4, seed=3).collect()
    _shape_laws(a, 4, 6)
    assert a == b


def test_vote_prediction_laws(spark, small_dir):
    rows = FR.forest_vote_predict(spark, small_dir, depth=6, trees=4).collect()
    ids = P.distinct_test(spark, small_dir).count()
    assert len(rows) == ids == len({r.PassengerId for r in rows})
    assert all(0 <= r.votes <= 4 and r.prediction == int(r.votes > 2) for r in rows)


def test_grid_leaderboard_and_predictions(spark, small_dir, scratch):
    board = FR.forest_grid_leaderboard(spark, small_dir, out_dir=f"{scratch}/grid").orderBy("position").collect()
    assert len(board) == 20 and len({(r.depth, r.trees) for r in board}) == 20
    assert [r.error for r in board] == sorted((r.error for r in board), reverse=True)
    assert all(r.error < 0.35 for r in board)
    predictions = spark.read.text(f"{scratch}/grid/predictions")
    assert set(predictions.columns) == {"value", "depth", "trees"}
    ids = P.distinct_test(spark, small_dir).count()
    assert predictions.count() == 20 * ids


def test_split_overlap_is_near_seventy_percent(spark, small_dir):
    import math

    r = FR.doubled_split_overlap(spark, small_dir).first()
    assert r.n_twin_in_train <= r.n_valid
    assert abs(r.share - 0.7) <= 4 * math.sqrt(0.21 / r.n_valid)


def test_feature_importances_are_a_distribution(spark, small_dir):
    rows = FR.forest_feature_importances(spark, small_dir).collect()
    assert [r.feature for r in rows] == P.CLEAN_COLUMNS
    assert all(r.importance >= 0 for r in rows) and abs(sum(r.importance for r in rows) - 1.0) < 1e-9


@pytest.fixture(scope="module")
def grid(spark, small_dir):
    """A small grid, fitted once for the tests below."""
    return FR.fit_doubled_grid(spark, small_dir, depths=(3, 7), sizes=(2, 3))


def test_grid_curves_read_labelled_passengers_only(spark, small_dir, scratch):
    os.symlink(f"{small_dir}/manifest_train.parquet", f"{scratch}/manifest_train.parquet")
    rows = FR.forest_grid_curves(spark, scratch).collect()
    whole = [r for r in rows if r.threshold == 0.0]
    assert len(whole) == 20 and all(r.recall == 1.0 for r in whole) and len({round(r.precision, 12) for r in whole}) == 1


def test_votes_and_means_that_disagree(spark, small_dir):
    rows = FR.grid_vote_vs_mean(spark, small_dir).collect()
    assert rows and len({(r.depth, r.trees, r.PassengerId) for r in rows}) == len(rows)
    for r in rows:
        assert r.vote_prediction + r.mean_prediction == 1 and r.vote_prediction == int(2 * r.votes > r.trees)
        assert r.votes / (2 * r.trees) - 1e-9 <= r.probability <= (r.trees + r.votes) / (2 * r.trees) + 1e-9


def test_cleaned_submission_equals_the_mean_predictions(spark, small_dir):
    """Two fits with one seed, one written as a submission file, give the same answer to every passenger."""
    said = {r.PassengerId: r.prediction for r in FR.forest_mean_predict(spark, small_dir).collect()}
    assert said == {r.PassengerId: r.Survived for r in FR.cleaned_forest_submission(spark, small_dir).collect()}
