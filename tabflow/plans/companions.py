"""Features of a passenger taken from the others who travel on the same ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.groups import join_totals
from tabflow.plans.passengers import distinct_test, distinct_train


def ticket_companion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger of both tables, how many others share the ticket, and how many of those are known to have survived.

    A passenger's own row is taken off the ticket's totals, so no outcome leaks into its own features.
    """
    labelled = distinct_train(spark, data_dir).select(F.lit("train").alias("source"), "PassengerId", "Ticket", F.lit(1).alias("labelled"), F.col("Survived").alias("survived"))
    scoring = distinct_test(spark, data_dir).select(F.lit("test").alias("source"), "PassengerId", "Ticket", F.lit(0).alias("labelled"), F.lit(0).alias("survived"))
    everyone = labelled.unionByName(scoring)
    totals = everyone.groupBy("Ticket").agg(F.count("*").alias("aboard"), F.sum("labelled").alias("all_labelled"), F.sum("survived").alias("all_survived"))
    others = join_totals(everyone, totals, "Ticket", "aboard").select(
        "source",
        "PassengerId",
        (F.col("aboard") - 1).alias("n_companions"),
        (F.col("all_labelled") - F.col("labelled")).alias("n_labeled"),
        (F.col("all_survived") - F.col("survived")).alias("n_survived"),
    )
    return others.withColumn("survival_rate", F.try_divide(F.col("n_survived").cast("double"), F.col("n_labeled")))


TICKET_COMPANION_SURVIVAL_SQL = """
WITH p AS (SELECT DISTINCT ON (PassengerId) 'train' AS source, PassengerId, Ticket, 1 AS l, Survived AS s FROM manifest_train
           UNION ALL SELECT DISTINCT ON (PassengerId) 'test', PassengerId, Ticket, 0, 0 FROM manifest_test),
o AS (SELECT source, PassengerId, count(*) OVER t - 1 AS n_companions, sum(l) OVER t - l AS n_labeled, sum(s) OVER t - s AS n_survived
      FROM p WINDOW t AS (PARTITION BY Ticket))
SELECT *, CASE WHEN n_labeled > 0 THEN n_survived / n_labeled END AS survival_rate FROM o
"""
