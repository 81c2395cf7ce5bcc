"""Streaming scoring of arriving scoring passengers: the baseline rule and a saved forest.

Arriving rows are de-duplicated by PassengerId in checkpointed state (a repeat arriving in any
later micro-batch adds nothing) and appended to a parquet table through the file sink, whose
commit log makes the output exactly-once across restarts.

The forest path needs the model and the labeled table's fill values before the stream starts:
``prepare_forest`` fits the 100-tree gini forest on the cleaned labeled passengers and saves it with
the port dictionary, the per-class fare medians and the scalar fills (port mode, age median).  A
stream cannot wait for its own statistics, so arriving rows are cleaned with these.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.functions.rules import sex_class_fare_rule
from tabflow.operators import forest as FO
from tabflow.operators.cleaning import CleaningStats, clean, own_stats, port_dictionary
from tabflow.operators.impute import group_medians
from tabflow.plans.forests import clean_feature_array, fit_gini
from tabflow.plans.passengers import CLEAN_COLUMNS
from tabflow.streaming.common import run, state_partitions


def start_rule_scoring(passengers: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each distinct arriving passenger with the sex, class and fare rule."""
    scored = passengers.dropDuplicates(["PassengerId"]).select("PassengerId", sex_class_fare_rule().cast("int").alias("Survived"))
    with state_partitions(passengers.sparkSession):
        return run(scored.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint, available_now)


def prepare_forest(spark: SparkSession, train: DataFrame, model_dir: str, seed: int) -> None:
    """Fit the gini forest on cleaned distinct labeled passengers; save it with the fill values."""
    dictionary = port_dictionary(train)
    stats = own_stats(train)
    cleaned = clean_feature_array(clean(train, dictionary, stats)).withColumn("label", F.col("Survived").cast("double"))
    fit_gini(cleaned, seed).write().overwrite().save(f"{model_dir}/forest")
    dictionary.write.mode("overwrite").parquet(f"{model_dir}/port_dictionary")
    group_medians(train, "Fare", ["Pclass"]).write.mode("overwrite").parquet(f"{model_dir}/fare_medians")
    train.sparkSession.range(1).select(stats.port_fill.alias("port_fill"), stats.age_fill.alias("age_fill")).write.mode("overwrite").parquet(f"{model_dir}/fills")


def load_forest(spark: SparkSession, model_dir: str) -> tuple[RandomForestClassificationModel, DataFrame, CleaningStats]:
    """The saved forest, port dictionary and fill values."""
    model = RandomForestClassificationModel.load(f"{model_dir}/forest")
    dictionary = spark.read.parquet(f"{model_dir}/port_dictionary")
    fills = spark.read.parquet(f"{model_dir}/fills").first()
    stats = CleaningStats(
        port_fill=F.lit(fills["port_fill"]).cast("string"),
        age_fill=F.lit(fills["age_fill"]).cast("double"),
        fare_medians=spark.read.parquet(f"{model_dir}/fare_medians"),
    )
    return model, dictionary, stats


def score_with_forest(passengers: DataFrame, model: RandomForestClassificationModel, dictionary: DataFrame, stats: CleaningStats) -> DataFrame:
    """``(PassengerId, Survived)`` of passengers cleaned with the given fills and scored by the forest."""
    cleaned = clean(passengers, dictionary, stats)
    features = array_to_vector(F.array(*[F.col(c).cast("double") for c in CLEAN_COLUMNS])).alias("features")
    scored = FO.mean_probability(model, cleaned.select("PassengerId", features))
    return scored.select("PassengerId", F.col("prediction").alias("Survived"))


def start_forest_scoring(passengers: DataFrame, model_dir: str, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each distinct arriving passenger with the saved forest."""
    model, dictionary, stats = load_forest(passengers.sparkSession, model_dir)
    scored = score_with_forest(passengers.dropDuplicates(["PassengerId"]), model, dictionary, stats)
    with state_partitions(passengers.sparkSession):
        return run(scored.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint, available_now)

