"""Passenger jobs: SQL statements of every deterministic job, and the encoding, imputation,
metric and split rules on small hand-made tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabflow.functions.encode import SEX_CODES_GRID, encode_strict, encode_with_default, PORT_CODES_DEFAULT
from tabflow.operators import metrics
from tabflow.operators.dictionary import apply_dictionary, fit_dictionary
from tabflow.operators.impute import fill_group_median, fill_median, fill_mode, group_medians, mode
from tabflow.operators.ordering import with_position
from tabflow.operators.profile import describe_numeric, describe_text
from tabflow.plans import passengers as P
from tests.compare import assert_same

SQL_JOBS = sorted(n[: -len("_SQL")].lower() for n in dir(P) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, data_dir), getattr(P, name.upper() + "_SQL"), data_dir)


def test_strict_encoding_fails_on_unknown_value(spark):
    df = spark.createDataFrame([("male",), ("female",), ("Female",)], "Sex string")
    with pytest.raises(Exception, match="unknown Sex value: Female"):
        df.select(encode_strict("Sex", SEX_CODES_GRID, "Sex")).collect()
    nulls = spark.createDataFrame([(None,)], "Sex string")
    with pytest.raises(Exception, match="NULL"):
        nulls.select(encode_strict("Sex", SEX_CODES_GRID, "Sex")).collect()


def test_default_encoding(spark):
    df = spark.createDataFrame([("Q",), ("S",), ("C",), ("X",), (None,)], "p string")
    got = [r[0] for r in df.select(encode_with_default("p", PORT_CODES_DEFAULT, 0)).collect()]
    assert got == [1, 2, 3, 0, 0]


def test_dictionary_codes_in_code_point_order_and_rejects_unseen(spark):
    train = spark.createDataFrame([("S",), ("S",), ("C",), ("C",), ("Q",), (None,)], "Embarked string")
    d = {r.value: r.code for r in fit_dictionary(train, "Embarked").collect()}
    assert d == {"C": 0, "Q": 1, "S": 2}
    test = spark.createDataFrame([("Q",), ("Z",)], "Embarked string")
    with pytest.raises(Exception, match="not in dictionary: Z"):
        apply_dictionary(test, "Embarked", fit_dictionary(train, "Embarked"), "code", "port").collect()


def test_mode_ties_go_to_lowest_value(spark):
    df = spark.createDataFrame([(v,) for v in ["S", "S", "C", "C", "Q", None, None, None]], "Embarked string")
    assert sorted(r[0] for r in fill_mode(df, "Embarked").collect()) == ["C", "C", "C", "C", "C", "Q", "S", "S"]


def test_median_of_even_count_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "Age double")
    assert [r[0] for r in fill_median(df, "Age").collect()][-1] == 2.5


def test_group_median_leaves_group_without_values_null(spark):
    df = spark.createDataFrame([(1, 10.0), (1, None), (2, None), (1, 20.0)], "Pclass int, Fare double")
    got = sorted((r.Pclass, r.Fare) for r in fill_group_median(df, "Fare", ["Pclass"]).collect())
    assert got == [(1, 10.0), (1, 15.0), (1, 20.0), (2, None)]


def test_describe_uses_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = describe_numeric(df, ["x"]).first()
    assert (r.n, r.mean, round(r.stddev, 6), r.min, r.max) == (4, 2.5, 1.290994, 1.0, 4.0)
    single = describe_numeric(spark.createDataFrame([(1.0,)], "x double"), ["x"]).first()
    assert single.stddev is None


def _scored(spark):
    # TP 3, FP 1, FN 2, TN 6
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 6
    return spark.createDataFrame(rows, "score double, label double")


def test_curve_metrics_on_known_counts(spark):
    counts = metrics.score_counts(_scored(spark), "score", "label")
    curve = {r.threshold: (r.precision, r.recall) for r in metrics.curve(counts).collect()}
    assert curve[1.0] == (0.75, 0.6)
    assert round(curve[0.0][0], 6) == 0.416667 and curve[0.0][1] == 1.0
    assert round(metrics.area_under_roc(counts).first().au_roc, 6) == 0.728571
    assert round(metrics.area_under_pr(counts).first().au_pr, 6) == 0.758333
    assert round(metrics.area_under_pr(counts, start_precision=0.75).first().au_pr, 6) == 0.683333
    assert metrics.error_rate(counts).first().error == 0.25
    c = metrics.confusion(counts).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (3, 1, 2, 6)


def test_one_class_input_gives_null_areas(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "score double, label double")
    counts = metrics.score_counts(df, "score", "label")
    assert metrics.area_under_roc(counts).first().au_roc is None
    assert metrics.area_under_pr(counts).first().au_pr is not None


def test_leaderboard_is_worst_first_with_descending_tie_break(spark):
    rows = []
    for depth, trees, error in [(7, 2, 0.2), (7, 4, 0.1), (9, 2, 0.2)]:
        wrong = int(error * 10)
        rows += [(depth, trees, 1.0, 0.0)] * wrong + [(depth, trees, 1.0, 1.0)] * (10 - wrong)
    df = spark.createDataFrame(rows, "depth int, trees int, score double, label double")
    board = metrics.leaderboard(metrics.score_counts(df, "score", "label", ["depth", "trees"]), ["depth", "trees"])
    assert [(r.position, r.depth, r.trees) for r in board.orderBy("position").collect()] == [(1, 9, 2), (2, 7, 2), (3, 7, 4)]


def test_position_is_an_ordered_permutation(spark):
    import random

    values = list(range(1, 51))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(i, float(v) if v % 7 else None) for i, v in enumerate(values)], "id long, v double").repartition(5)
    rows = with_position(df, [F.col("v").asc_nulls_last(), F.col("id")]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 51))
    present = [r.v for r in rows if r.v is not None]
    assert present == sorted(present) and all(r.v is None for r in rows[len(present):])


def test_split_jobs_cover_every_passenger(spark, small_dir):
    ids = P.distinct_train(spark, small_dir).select("PassengerId").count()
    assert P.weighted_split_job(spark, small_dir).count() == ids
    doubled = P.doubled_weighted_split(spark, small_dir)
    assert doubled.count() == 2 * ids and doubled.select("PassengerId", "copy").distinct().count() == 2 * ids


def test_approximate_class_median_fill_is_near_the_middle(spark, small_dir):
    got = {r.PassengerId: r.Fare for r in P.impute_fare_class_median_approx(spark, small_dir).collect()}
    base = P.distinct_train(spark, small_dir).select("PassengerId", "Pclass", "Fare").collect()
    by_class = {}
    for r in base:
        if r.Fare is not None:
            by_class.setdefault(r.Pclass, []).append(r.Fare)
    for r in base:
        if r.Fare is None:
            values = sorted(by_class[r.Pclass])
            m = len(values)
            ranks = [i for i, v in enumerate(values, 1) if v == got[r.PassengerId]]
            assert ranks and min(abs(k - m / 2) for k in ranks) <= max(0.001 * m, 1)
        else:
            assert got[r.PassengerId] == r.Fare


def test_submission_file_layout(spark, small_dir, scratch):
    import glob

    P.baseline_submission(spark, small_dir, path=f"{scratch}/sub")
    files = glob.glob(f"{scratch}/sub/*.csv")
    assert len(files) == 1
    data = open(files[0], "rb").read()
    assert data.startswith(b"PassengerId,Survived\r\n")
    ids = [int(line.split(b",")[0]) for line in data.split(b"\r\n")[1:] if line]
    assert ids == sorted(ids) and len(ids) == len(set(ids))


def test_roc_area_agrees_with_spark_ml_evaluator(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = P.rule_scores(spark, small_dir)
    mine = {r.rule: r.au_roc for r in metrics.area_under_roc(metrics.score_counts(scored, "score", "label", ["rule"]), ["rule"]).collect()}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
    for rule, area in mine.items():
        assert abs(evaluator.evaluate(scored.where(F.col("rule") == rule)) - area) < 1e-9


def test_one_hot_key_holding_a_third_of_rows(spark):
    rows = [(1, 0, 3, "male", None)] * 300 + [(i, i % 2, 1 + i % 3, "female", float(i)) for i in range(2, 602)]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Pclass int, Sex string, Fare double").repartition(6)
    distinct = df.dropDuplicates(["PassengerId"])
    assert distinct.count() == 601
    filled = fill_group_median(distinct, "Fare", ["Pclass"])
    assert filled.where("PassengerId = 1").first().Fare is not None


def test_text_columns_are_described_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), ("10",), (None,)], "x string")
    assert [tuple(r) for r in describe_text(df, ["x"]).collect()] == [("x", 3, None, None, "10", "b")]
    assert [tuple(r) for r in describe_text(df.where("false"), ["x"]).collect()] == [("x", 0, None, None, None, None)]


def test_statistics_from_value_counts_equal_built_in_ones(spark):
    df = spark.range(1, 200).selectExpr("id % 4 as g", "if(id % 7 = 0, null, cast(pow(id % 23, 2) / 3 as double)) as x")
    expected = {r.g: r.m for r in df.groupBy("g").agg(F.median("x").alias("m")).collect()}
    assert {r.g: r._fill for r in group_medians(df, "x", ["g"]).collect()} == expected
    assert group_medians(df, "x", []).first()[0] == df.agg(F.median("x")).first()[0]
    assert mode(df, "x").first()[0] == df.agg(F.mode("x", True)).first()[0]
    nothing = df.where("x is null")
    assert mode(nothing, "x").first()[0] is None and group_medians(nothing, "x", []).first()[0] is None
