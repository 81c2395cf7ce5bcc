"""Forest jobs: the 5 x 4 entropy grid with its leaderboard, and the 100-tree gini forest.

Grid job: distinct labeled passengers with features [Pclass, sex code, Fare or 0.0, SibSp + Parch]
are doubled (copies 0 and 1) and each copy is sent to training (0.7) or validation (0.3) by a
seeded hash of (PassengerId, copy).  Every (depth, trees) pair of the grid is fitted with entropy
impurity, 32 bins and a square-root share of features per split; predictions are the trees'
majority vote with ties going to 0.  Doubling before the split puts copies of one passenger on
both sides for about 42% of passengers, so validation error is optimistic; that is the job's
documented behaviour, kept for comparability.

Single-forest job: both tables cleaned into seven numeric columns (each with its own statistics,
the port dictionary taken from the labeled table), 100 gini trees grown to depth 30 with two
features tried per split, predictions by the highest mean class probability.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import forest as FO
from tabflow.operators import metrics
from tabflow.operators.cleaning import clean, port_dictionary
from tabflow.operators.split import replicate, weighted_split
from tabflow.plans.passengers import CLEAN_COLUMNS, DEFAULT_SEED, distinct_test, distinct_train, grid_feature_columns
from tabflow.session import fresh_dir, scratch_root
from tabflow.sources.csv import read_prediction_lines, read_submission, write_prediction_lines, write_submission

GINI_TREES = 100
GINI_DEPTH = 30
GINI_SUBSET = "2"
VOTE_DEPTH = 10
VOTE_TREES = 8


Grid = dict[tuple[int, int], RandomForestClassificationModel]


def _vectors(df: DataFrame) -> DataFrame:
    return df.select("PassengerId", "label", array_to_vector("features").alias("features"))


def fit_doubled_grid(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, depths=FO.GRID_DEPTHS, sizes=FO.GRID_TREES) -> tuple[Grid, DataFrame]:
    """Fit the grid on the training side of the doubled examples; also return the validation side."""
    examples = grid_feature_columns(distinct_train(spark, data_dir))
    doubled = weighted_split(replicate(examples, 2, "copy"), ["PassengerId", "copy"], seed)
    fit_rows = FO.training_layout(doubled.where(F.col("side") == "train"), "PassengerId", "features", "label")
    return FO.fit_grid(fit_rows, depths, sizes, seed), _vectors(doubled.where(F.col("side") == "valid"))


def score_test(spark: SparkSession, data_dir: str, models: Grid) -> DataFrame:
    """Every scoring passenger with the votes and the mean probability of every forest."""
    return FO.score_forests(models, _vectors(grid_feature_columns(distinct_test(spark, data_dir))).select("PassengerId", "features"))


def forest_grid_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """All 20 grid models ranked by validation error, worst first, with curve areas.

    Writes each model's scoring predictions under ``out_dir/predictions/depth=D/trees=T`` and the
    leaderboard under ``out_dir/leaderboard``; returns the stored leaderboard.
    """
    out_dir = out_dir or fresh_dir(spark, "forest-grid")
    models, validation = fit_doubled_grid(spark, data_dir, seed)
    write_prediction_lines(score_test(spark, data_dir, models), f"{out_dir}/predictions", "PassengerId", "vote_prediction", ["depth", "trees"])
    counts = metrics.score_counts(FO.score_forests(models, validation), "vote_prediction", "label", ["depth", "trees"])
    board = metrics.leaderboard(counts, ["depth", "trees"])
    board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    return spark.read.parquet(f"{out_dir}/leaderboard")


def forest_grid_curves(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Precision and recall at each predicted value for every grid model, on its validation share."""
    models, validation = fit_doubled_grid(spark, data_dir, seed)
    counts = metrics.score_counts(FO.score_forests(models, validation), "vote_prediction", "label", ["depth", "trees"])
    return metrics.curve(counts, ["depth", "trees"]).select("depth", "trees", "threshold", "precision", "recall")


def forest_grid_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every scoring passenger scored by each grid forest, written as ``depth=D/trees=T`` folders."""
    out_dir = out_dir or fresh_dir(spark, "grid-predictions")
    models, _ = fit_doubled_grid(spark, data_dir, seed)
    write_prediction_lines(score_test(spark, data_dir, models), out_dir, "PassengerId", "vote_prediction", ["depth", "trees"])
    back = read_prediction_lines(spark, out_dir)
    return back.select(F.col("depth").cast("int"), F.col("trees").cast("int"), "PassengerId", "prediction")


def grid_vote_vs_mean(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Scoring passengers for whom a grid forest's majority vote and its mean probability disagree."""
    models, _ = fit_doubled_grid(spark, data_dir, seed)
    scored = score_test(spark, data_dir, models).withColumn("mean_prediction", (F.col("probability") > 0.5).cast("int"))
    split = scored.where(F.col("vote_prediction") != F.col("mean_prediction"))
    return split.select("depth", "trees", "PassengerId", "votes", "probability", "vote_prediction", "mean_prediction")


def _entropy_forest(spark: SparkSession, data_dir: str, depth: int, trees: int, seed: int) -> RandomForestClassificationModel:
    rows = FO.training_layout(grid_feature_columns(distinct_train(spark, data_dir)), "PassengerId", "features", "label")
    return FO.fit_once(rows, trees, depth, "entropy", "sqrt", seed)


def forest_fit_entropy(spark: SparkSession, data_dir: str, depth: int = VOTE_DEPTH, trees: int = VOTE_TREES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shape of each tree of an entropy forest fitted on all distinct labeled passengers."""
    return FO.tree_shapes(spark, _entropy_forest(spark, data_dir, depth, trees, seed))


def forest_vote_predict(spark: SparkSession, data_dir: str, depth: int = VOTE_DEPTH, trees: int = VOTE_TREES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Scoring passengers scored by the majority vote of an entropy forest (ties give 0)."""
    model = _entropy_forest(spark, data_dir, depth, trees, seed)
    scoring = _vectors(grid_feature_columns(distinct_test(spark, data_dir)))
    return FO.vote(model, scoring).select("PassengerId", "votes", "prediction")


def clean_feature_array(df: DataFrame) -> DataFrame:
    """Add ``features``: the seven cleaned columns as an array of doubles."""
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in CLEAN_COLUMNS]))


def cleaned_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labeled and scoring passengers cleaned with their own statistics and the labeled dictionary."""
    train = distinct_train(spark, data_dir)
    dictionary = port_dictionary(train)
    clean_train = clean_feature_array(clean(train, dictionary)).withColumn("label", F.col("Survived").cast("double"))
    clean_test = clean_feature_array(clean(distinct_test(spark, data_dir), dictionary))
    return clean_train, clean_test


def fit_gini(train: DataFrame, seed: int = DEFAULT_SEED) -> RandomForestClassificationModel:
    """The 100-tree gini forest on cleaned rows (``PassengerId``, ``features``, ``label``)."""
    rows = FO.training_layout(train, "PassengerId", "features", "label")
    return FO.fit_once(rows, GINI_TREES, GINI_DEPTH, "gini", GINI_SUBSET, seed)


def forest_fit_gini(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shape of each of the 100 gini trees fitted on the cleaned labeled passengers."""
    train, _ = cleaned_tables(spark, data_dir)
    return FO.tree_shapes(spark, fit_gini(train, seed))


def _mean_scores(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    train, test = cleaned_tables(spark, data_dir)
    model = fit_gini(train, seed)
    return FO.mean_probability(model, test.select("PassengerId", array_to_vector("features").alias("features")))


def forest_mean_predict(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Scoring passengers with the gini forest's mean class-1 probability and prediction."""
    return _mean_scores(spark, data_dir, seed).select("PassengerId", "probability", "prediction")


def cleaned_forest_submission(spark: SparkSession, data_dir: str, path: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clean, fit the gini forest, and write the submission file; returns the rows read back."""
    path = path or fresh_dir(spark, "forest-submission")
    write_submission(_mean_scores(spark, data_dir, seed).select("PassengerId", F.col("prediction").alias("Survived")), path)
    return read_submission(spark, path)


def submission_forest_curve(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Precision and recall of the submission's kind of forest at every probability it gives to unseen passengers.

    Passengers are cleaned together and divided into two halves by a hash of the id; each half is
    scored by a forest fitted on the other.
    """
    train, _ = cleaned_tables(spark, data_dir)
    scratch_root(spark)
    halves = weighted_split(train, ["PassengerId"], seed, (0.5, 0.5), ("a", "b")).select("PassengerId", "label", "features", "side").checkpoint(eager=True)
    parts = []
    for side in ("a", "b"):
        unseen = halves.where(F.col("side") == side).select("label", array_to_vector("features").alias("features"))
        parts.append(FO.mean_probability(fit_gini(halves.where(F.col("side") != side), seed), unseen).select("label", "probability"))
    curve = metrics.score_curve(metrics.score_counts(FO.union_all(parts), "probability", "label"))
    return curve.select("threshold", "tp", "fp", "precision", "recall", F.col("fpr").alias("false_positive_rate"))


def doubled_split_overlap(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How optimistic the grid job's validation is: validation rows whose twin copy is in training.

    ``(n_valid, n_twin_in_train, share)``: with independent 0.7 / 0.3 draws per copy, about 70%
    of validation rows have their twin in training.
    """
    from tabflow.plans.passengers import doubled_weighted_split

    per_id = doubled_weighted_split(spark, data_dir, seed).groupBy("PassengerId").agg(
        F.count_if(F.col("side") == "valid").alias("v"), F.count_if(F.col("side") == "train").alias("t")
    )
    totals = per_id.agg(F.sum("v").alias("n_valid"), F.sum(F.when(F.col("t") > 0, F.col("v")).otherwise(0)).alias("n_twin_in_train"))
    return totals.select(
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce("n_twin_in_train", F.lit(0)).cast("bigint").alias("n_twin_in_train"),
        F.try_divide(F.col("n_twin_in_train").cast("double"), F.col("n_valid")).alias("share"),
    )


def forest_feature_importances(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(feature, importance)``: the gini forest's mean impurity decrease per cleaned column.

    Importances are normalised to sum to 1; they come from the fitted model (one row per feature).
    """
    train, _ = cleaned_tables(spark, data_dir)
    importances = fit_gini(train, seed).featureImportances.toArray()
    return spark.createDataFrame([(name, float(v)) for name, v in zip(CLEAN_COLUMNS, importances)], "feature string, importance double")
