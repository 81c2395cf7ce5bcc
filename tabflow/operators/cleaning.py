"""Cleaning passengers into the seven numeric columns of the single-forest job.

Gender is coded female 0, male 1 (any other value fails).  A missing port takes the table's most
common port and is then coded through the labeled table's port dictionary (an unseen port
fails).  A missing age takes the exact median age; a missing fare takes the exact median fare
of the row's ticket class (a class with no fares stays null).  Each table is cleaned with its
own statistics by default; ``CleaningStats`` carries one table's statistics to another, as a
stream needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.encode import SEX_CODES_CLEAN, encode_strict
from tabflow.operators.dictionary import apply_dictionary, fit_dictionary
from tabflow.operators.impute import fill_group_median, group_medians, mode

CLEAN_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare", "Embarked", "Gender"]


@dataclass
class CleaningStats:
    """Fill values of one table: port mode, age median (scalar columns) and per-class fare medians."""

    port_fill: Column
    age_fill: Column
    fare_medians: DataFrame


def own_stats(df: DataFrame) -> CleaningStats:
    """Statistics of ``df`` itself (distinct passengers expected)."""
    return CleaningStats(
        port_fill=mode(df, "Embarked").scalar(),
        age_fill=group_medians(df, "Age", []).scalar(),
        fare_medians=group_medians(df, "Fare", ["Pclass"]),
    )


def port_dictionary(train: DataFrame) -> DataFrame:
    """``(value, code)`` of the labeled table's ports, sorted, coded from 0."""
    return fit_dictionary(train, "Embarked")


def clean(df: DataFrame, dictionary: DataFrame, stats: CleaningStats | None = None) -> DataFrame:
    """Fill, validate and code; keeps every input column, with Embarked replaced by its code."""
    stats = stats or own_stats(df)
    out = df.withColumn("Embarked", F.coalesce(F.col("Embarked"), stats.port_fill)).withColumn("Age", F.coalesce(F.col("Age"), stats.age_fill))
    out = fill_group_median(out, "Fare", ["Pclass"], medians=stats.fare_medians)
    out = out.withColumn("Gender", encode_strict("Sex", SEX_CODES_CLEAN, "Sex").cast("int"))
    out = apply_dictionary(out, "Embarked", dictionary, "_port_code", "port")
    return out.withColumn("Embarked", F.col("_port_code")).drop("_port_code")
