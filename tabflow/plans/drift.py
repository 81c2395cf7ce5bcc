"""How far the passengers to score differ from the labelled ones, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.running import with_running_totals
from tabflow.plans.passengers import distinct_test, distinct_train

NUMBERS = ("Pclass", "Age", "SibSp", "Parch", "Fare")
TEXTS = ("Sex", "Embarked")


def _value_counts(both: DataFrame, columns: tuple[str, ...], kind: str) -> DataFrame:
    """``(column, value, train, test)``: rows of each table per value, from one pass over both; null is a value."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value")) for c in columns])
    return both.select("labelled", F.inline(cells)).groupBy("column", "value").agg(F.count_if("labelled").alias("train"), F.count_if(~F.col("labelled")).alias("test"))


def _shares(train: str, test: str) -> Column:
    return F.abs(F.try_divide(train, f"all_{train}") - F.try_divide(test, f"all_{test}"))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in both tables and the distance between their other values, 0 to 1, per column.

    For numbers it is the largest gap between the two cumulative distributions, for texts half the
    sum of the gaps between the shares of each value.  Without values in either table it is null.
    """
    columns = [*NUMBERS, *TEXTS]
    tables = [distinct_train(spark, data_dir).select(F.lit(True).alias("labelled"), *columns), distinct_test(spark, data_dir).select(F.lit(False).alias("labelled"), *columns)]
    both = reduce(DataFrame.unionByName, tables)
    numbers = _value_counts(both, NUMBERS, "double").where("value is not null")
    running = with_running_totals(numbers, ["column"], [F.asc("value")], ["train", "test"])
    gap = F.abs(F.try_divide("upto_train", "all_train") - F.try_divide("upto_test", "all_test"))
    far = running.groupBy("column").agg(F.max(gap).alias("distance"))
    texts = _value_counts(both, TEXTS, "string").where("value is not null")
    whole = texts.groupBy("column").agg(F.sum("train").alias("all_train"), F.sum("test").alias("all_test"))
    apart = texts.join(whole, "column").groupBy("column").agg((F.sum(_shares("train", "test")) / 2).alias("distance"))
    missing = [F.struct(F.lit(c).alias("column"), *[F.try_divide(F.count_if(side & F.col(c).isNull()), F.count_if(side)).alias(f"{name}_nulls") for name, side in (("train", F.col("labelled")), ("test", ~F.col("labelled")))]) for c in columns]
    nulls = both.agg(F.array(*missing).alias("columns")).select(F.inline("columns"))
    return nulls.join(far.unionByName(apart), "column", "left")


_NUMBER_SQL = """
SELECT '{c}' AS "column", (SELECT avg(({c} IS NULL)::INT) FROM a) AS train_nulls, (SELECT avg(({c} IS NULL)::INT) FROM b) AS test_nulls,
  (SELECT max(abs((SELECT avg((a.{c} <= v.x)::INT) FROM a WHERE a.{c} IS NOT NULL) - (SELECT avg((b.{c} <= v.x)::INT) FROM b WHERE b.{c} IS NOT NULL)))
   FROM (SELECT DISTINCT {c} AS x FROM a UNION SELECT DISTINCT {c} FROM b) v WHERE v.x IS NOT NULL) AS distance
"""
_TEXT_SQL = """
SELECT '{c}' AS "column", (SELECT avg(({c} IS NULL)::INT) FROM a) AS train_nulls, (SELECT avg(({c} IS NULL)::INT) FROM b) AS test_nulls,
  (SELECT sum(abs((SELECT avg((a.{c} = v.x)::INT) FROM a WHERE a.{c} IS NOT NULL) - (SELECT avg((b.{c} = v.x)::INT) FROM b WHERE b.{c} IS NOT NULL))) / 2
   FROM (SELECT DISTINCT {c} AS x FROM a UNION SELECT DISTINCT {c} FROM b) v WHERE v.x IS NOT NULL) AS distance
"""
SCORING_DRIFT_SQL = """
WITH a AS (SELECT DISTINCT ON (PassengerId) * FROM manifest_train), b AS (SELECT DISTINCT ON (PassengerId) * FROM manifest_test)
""" + " UNION ALL ".join([*(_NUMBER_SQL.format(c=c) for c in NUMBERS), *(_TEXT_SQL.format(c=c) for c in TEXTS)])
