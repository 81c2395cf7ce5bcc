"""What a survival model says about each trait of a passenger."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.encode import SEX_CODES_CLEAN, encode_strict
from tabflow.operators.impute import fill_constant, fill_group_median, fill_median, fill_mode
from tabflow.plans.passengers import distinct_train
from tabflow.session import scratch_root

NUMBERS = ("Age", "Fare", "SibSp", "Parch")
# Weight of half the sum of squares of the coefficients, each times its feature's standard deviation.
PENALTY = 1e-4


def survival_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(feature, odds_ratio)``: the factor by which one more of a feature multiplies the odds of survival.

    A lightly penalised logistic regression over age, fare, family, sex and a 0/1 feature for each
    class and port but the lowest.  Missing ports, ages and fares are filled as for the gini forest;
    what stays missing is 0.  Without both outcomes there is nothing to explain, and no row.
    """
    scratch_root(spark)
    filled = fill_group_median(fill_median(fill_mode(distinct_train(spark, data_dir), "Embarked"), "Age"), "Fare", ["Pclass"])
    people = fill_constant(filled, {"Age": 0.0, "Fare": 0.0}).select("Survived", *NUMBERS, "Sex", "Pclass", "Embarked").checkpoint(eager=True)
    seen = people.agg(F.sort_array(F.collect_set("Pclass")).alias("Pclass"), F.sort_array(F.collect_set("Embarked")).alias("Embarked"), F.count_distinct("Survived").alias("outcomes")).first()
    features = {c: F.col(c).cast("double") for c in NUMBERS} | {"male": encode_strict("Sex", SEX_CODES_CLEAN, "Sex").cast("double")}
    for column in ("Pclass", "Embarked"):
        features |= {f"{column}={value}": F.coalesce(F.col(column) == value, F.lit(False)).cast("double") for value in seen[column][1:]}
    rows = []
    if seen.outcomes == 2:
        examples = people.select(F.col("Survived").cast("double").alias("label"), array_to_vector(F.array(*features.values())).alias("features"))
        model = LogisticRegression(regParam=PENALTY, maxIter=500, tol=1e-13, family="binomial").fit(examples)
        rows = [(name, math.exp(b)) for name, b in zip(features, model.coefficients.toArray().tolist(), strict=True)]
    return spark.createDataFrame(rows, "feature string, odds_ratio double")
