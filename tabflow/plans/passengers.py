"""Jobs over the typed passenger manifests: encoding, imputation, profiles, rules and metrics.

Rows repeated with the same PassengerId are copies; jobs that say "distinct passengers" reduce
them first with ``dropDuplicates`` (an aggregate with map-side combining, so a heavily repeated
id never reaches a reducer more than once per map task).  Profiles that count rows keep repeats.

Each ``*_SQL`` constant states the same result in SQL over tables registered as views under their
names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.encode import PORT_CODES_DEFAULT, SEX_CODES_GRID, encode_strict, encode_with_default
from tabflow.functions.rules import rule_columns, sex_class_fare_rule, sex_rule
from tabflow.operators import metrics, profile
from tabflow.operators.cleaning import clean, own_stats, port_dictionary as fit_port_dictionary
from tabflow.operators.dictionary import apply_dictionary
from tabflow.operators.impute import fill_constant, fill_group_median, fill_mean, fill_median, fill_mode
from tabflow.operators.ordering import with_position
from tabflow.operators.split import replicate, weighted_split
from tabflow.session import fresh_dir
from tabflow.sources.csv import (
    TRAIN_SCHEMA,
    read_csv,
    read_prediction_lines,
    read_submission,
    write_csv,
    write_prediction_lines,
    write_submission,
)
from tabflow.sources.tables import MANIFEST_TEST, MANIFEST_TRAIN, PROJECT_TABLES, read_table

PASSENGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
NUMERIC_COLUMNS = ["Age", "Fare", "SibSp", "Parch"]
CROSSTAB_COLUMNS = ["Pclass", "Cabin", "Embarked", "Sex"]
DEFAULT_SEED = 42

_T = "(SELECT DISTINCT ON (PassengerId) * FROM manifest_train)"
_S = "(SELECT DISTINCT ON (PassengerId) * FROM manifest_test)"


def train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled passengers, every row."""
    return read_table(spark, data_dir, MANIFEST_TRAIN)


def test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring passengers, every row."""
    return read_table(spark, data_dir, MANIFEST_TEST)


def distinct_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled passengers, one row per PassengerId."""
    return train_table(spark, data_dir).dropDuplicates(["PassengerId"])


def distinct_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring passengers, one row per PassengerId."""
    return test_table(spark, data_dir).dropDuplicates(["PassengerId"])


# ---------------------------------------------------------------- encoders


def encode_sex_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex as a number (male 0, female 1); any other value fails the job, naming the value."""
    df = distinct_train(spark, data_dir)
    return df.select("PassengerId", encode_strict("Sex", SEX_CODES_GRID, "Sex").cast("int").alias("sex_code"))


ENCODE_SEX_STRICT_SQL = f"""
SELECT PassengerId,
       CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1
            ELSE error('unknown Sex value: ' || coalesce(Sex, 'NULL')) END AS INTEGER) AS sex_code
FROM {_T}
"""


def encode_port_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port as Q 1, S 2, C 3 and anything else (null included) 0."""
    df = distinct_train(spark, data_dir)
    return df.select("PassengerId", encode_with_default("Embarked", PORT_CODES_DEFAULT, 0).cast("int").alias("port_code"))


ENCODE_PORT_DEFAULT_SQL = f"""
SELECT PassengerId,
       CAST(CASE Embarked WHEN 'Q' THEN 1 WHEN 'S' THEN 2 WHEN 'C' THEN 3 ELSE 0 END AS INTEGER) AS port_code
FROM {_T}
"""


def port_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled table's distinct ports in code-point order, numbered from 0."""
    return fit_port_dictionary(train_table(spark, data_dir))


PORT_DICTIONARY_SQL = """
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT Embarked AS value FROM manifest_train WHERE Embarked IS NOT NULL)
"""

_TEST_MODE = f"(SELECT Embarked FROM {_S} WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)"


def port_dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring ports (nulls filled with the scoring table's own mode) coded with the labeled dictionary."""
    dictionary = fit_port_dictionary(train_table(spark, data_dir))
    df = fill_mode(distinct_test(spark, data_dir).select("PassengerId", "Embarked"), "Embarked")
    return apply_dictionary(df, "Embarked", dictionary, "port_code", "port").select("PassengerId", "port_code")


PORT_DICTIONARY_ENCODE_SQL = f"""
WITH d AS ({PORT_DICTIONARY_SQL})
SELECT t.PassengerId,
       CAST(coalesce(d.code, error('port value not in dictionary')) AS INTEGER) AS port_code
FROM {_S} t LEFT JOIN d ON coalesce(t.Embarked, {_TEST_MODE}) = d.value
"""

# ---------------------------------------------------------------- imputation

_TRAIN_MODE = f"(SELECT Embarked FROM {_T} WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)"


def impute_port_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ports take the most common port among distinct passengers (ties: lowest value)."""
    return fill_mode(distinct_train(spark, data_dir).select("PassengerId", "Embarked"), "Embarked")


IMPUTE_PORT_MODE_SQL = f"SELECT PassengerId, coalesce(Embarked, {_TRAIN_MODE}) AS Embarked FROM {_T}"


def impute_age_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages take the exact median age of distinct passengers."""
    return fill_median(distinct_train(spark, data_dir).select("PassengerId", "Age"), "Age")


IMPUTE_AGE_MEDIAN_SQL = f"SELECT PassengerId, coalesce(Age, (SELECT median(Age) FROM {_T})) AS Age FROM {_T}"


def impute_fare_class_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing scoring fares take the exact median fare of their ticket class."""
    return fill_group_median(distinct_test(spark, data_dir).select("PassengerId", "Pclass", "Fare"), "Fare", ["Pclass"])


IMPUTE_FARE_CLASS_MEDIAN_SQL = f"""
SELECT t.PassengerId, t.Pclass, coalesce(t.Fare, m.med) AS Fare
FROM {_S} t LEFT JOIN (SELECT Pclass, median(Fare) AS med FROM {_S} GROUP BY Pclass) m ON t.Pclass = m.Pclass
"""


def impute_fare_class_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fares take an approximate per-class median from a bounded-memory quantile sketch."""
    return fill_group_median(distinct_train(spark, data_dir).select("PassengerId", "Pclass", "Fare"), "Fare", ["Pclass"], approx=True)


def impute_fare_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fares take the mean fare of distinct passengers."""
    return fill_mean(distinct_train(spark, data_dir).select("PassengerId", "Fare"), "Fare")


IMPUTE_FARE_MEAN_SQL = f"SELECT PassengerId, coalesce(Fare, (SELECT avg(Fare) FROM {_T})) AS Fare FROM {_T}"


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages and fares read as 0.0, as the grid job's feature step does."""
    return fill_constant(distinct_train(spark, data_dir).select("PassengerId", "Age", "Fare"), {"Age": 0.0, "Fare": 0.0})


IMPUTE_ZERO_SQL = f"SELECT PassengerId, coalesce(Age, 0.0) AS Age, coalesce(Fare, 0.0) AS Fare FROM {_T}"

# ---------------------------------------------------------------- projections and filters


def drop_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passengers without Name, Sex, Ticket, Cabin and PassengerId."""
    return distinct_train(spark, data_dir).drop("Name", "Sex", "Ticket", "Cabin", "PassengerId")


DROP_TEXT_COLUMNS_SQL = f"SELECT Survived, Pclass, Age, SibSp, Parch, Fare, Embarked FROM {_T}"


def missing_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring passengers whose fare is missing, with their class (a zero fare is not missing)."""
    return distinct_test(spark, data_dir).where(F.col("Fare").isNull()).select("PassengerId", "Pclass")


MISSING_FARE_ROWS_SQL = f"SELECT PassengerId, Pclass FROM {_S} WHERE Fare IS NULL"


def complete_port_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled passengers whose port is known (empty or odd strings are kept)."""
    return distinct_train(spark, data_dir).na.drop(subset=["Embarked"]).select("PassengerId", "Embarked")


COMPLETE_PORT_ROWS_SQL = f"SELECT PassengerId, Embarked FROM {_T} WHERE Embarked IS NOT NULL"


def family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Siblings and spouses plus parents and children aboard (the passenger not counted)."""
    df = distinct_train(spark, data_dir)
    return df.select("PassengerId", (F.col("SibSp") + F.col("Parch")).cast("double").alias("family"))


FAMILY_SIZE_SQL = f"SELECT PassengerId, CAST(SibSp + Parch AS DOUBLE) AS family FROM {_T}"


def sort_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct passengers by fare ascending, missing fares last, with positions 1..n.

    Equal fares are ordered by PassengerId so that positions are reproducible.
    """
    df = distinct_train(spark, data_dir).select("PassengerId", "Fare")
    return with_position(df, [F.col("Fare").asc_nulls_last(), F.col("PassengerId").asc()])


SORT_BY_FARE_SQL = f"""
SELECT PassengerId, Fare, row_number() OVER (ORDER BY Fare ASC NULLS LAST, PassengerId) AS position FROM {_T}
"""

# ---------------------------------------------------------------- splits


def weighted_split_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct passenger to 'train' (p = 0.7) or 'valid', from a hash of the seed and id."""
    df = distinct_train(spark, data_dir).select("PassengerId")
    return weighted_split(df, ["PassengerId"], seed)


def doubled_weighted_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct passenger twice (copy 0 and 1), each copy split 0.7 / 0.3 on its own."""
    df = replicate(distinct_train(spark, data_dir).select("PassengerId"), 2, "copy")
    return weighted_split(df, ["PassengerId", "copy"], seed).select("PassengerId", F.col("copy").cast("int"), "side")


# ---------------------------------------------------------------- profiles


def duplicate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by two or more rows, with the row count and whether all those rows are equal.

    One aggregate per id: rows are equal exactly when the least and greatest whole-row values
    agree (nulls compare equal inside a row value).
    """
    df = train_table(spark, data_dir)
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy("PassengerId").agg(F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("n_rows") >= 2).select("PassengerId", "n_rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


DUPLICATE_PASSENGERS_SQL = """
WITH g AS (SELECT PassengerId, count(*) AS n_rows FROM manifest_train GROUP BY PassengerId HAVING count(*) >= 2),
     v AS (SELECT PassengerId, count(*) AS variants FROM (SELECT DISTINCT * FROM manifest_train) GROUP BY PassengerId)
SELECT g.PassengerId, g.n_rows, v.variants = 1 AS identical FROM g JOIN v ON g.PassengerId = v.PassengerId
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the labeled table, repeats included (NaN counts as missing)."""
    return profile.null_counts(train_table(spark, data_dir), PASSENGER_COLUMNS)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('Age', 'Fare') else ''}) AS n_null FROM manifest_train"
    for c in PASSENGER_COLUMNS
)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of Age, Fare, SibSp and Parch."""
    return profile.describe_numeric(train_table(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM manifest_train"
    for c in NUMERIC_COLUMNS
)


TEXT_COLUMNS = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, lowest and highest value of the text columns, such as the cabin."""
    return profile.describe_text(train_table(spark, data_dir), TEXT_COLUMNS)


DESCRIBE_TEXT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, min({c}) AS min, max({c}) AS max FROM manifest_train"
    for c in TEXT_COLUMNS
)


def embarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per port, missing ports as their own group."""
    return train_table(spark, data_dir).groupBy("Embarked").agg(F.count(F.lit(1)).alias("n"))


EMBARKED_COUNTS_SQL = "SELECT Embarked, count(*) AS n FROM manifest_train GROUP BY Embarked"


def age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact age, missing ages as their own group."""
    return train_table(spark, data_dir).groupBy("Age").agg(F.count(F.lit(1)).alias("n"))


AGE_COUNTS_SQL = "SELECT Age, count(*) AS n FROM manifest_train GROUP BY Age"


def fare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact fare, missing fares as their own group."""
    return train_table(spark, data_dir).groupBy("Fare").agg(F.count(F.lit(1)).alias("n"))


FARE_COUNTS_SQL = "SELECT Fare, count(*) AS n FROM manifest_train GROUP BY Fare"


def survival_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per attribute value (class, cabin, port, sex) and outcome, in long form."""
    return profile.crosstab_long(train_table(spark, data_dir), "Survived", CROSSTAB_COLUMNS).select(
        "attribute", "value", "Survived", "n"
    )


SURVIVAL_CROSSTAB_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, CAST({c} AS VARCHAR) AS value, Survived, count(*) AS n FROM manifest_train GROUP BY {c}, Survived"
    for c in CROSSTAB_COLUMNS
)


def survival_rate_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passengers, survivors and survival rate per ticket class and sex."""
    df = distinct_train(spark, data_dir)
    return df.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Survived") == 1).alias("survivors")
    ).withColumn("rate", F.col("survivors") / F.col("n"))


SURVIVAL_RATE_BY_CLASS_SEX_SQL = f"""
SELECT Pclass, Sex, count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM {_T} GROUP BY Pclass, Sex
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every labeled column."""
    return profile.column_profile(train_table(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(DISTINCT {c}) AS n_distinct FROM manifest_train"
    for c in PASSENGER_COLUMNS
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every manifest, recipe and point table, repeats and blank lines included."""
    counts = [read_table(spark, data_dir, name).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name in PROJECT_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in PROJECT_TABLES)

# ---------------------------------------------------------------- baseline rules and their metrics


def gender_rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring passengers: women survive, men do not (other spellings give 0)."""
    return distinct_test(spark, data_dir).select("PassengerId", sex_rule().cast("int").alias("Survived"))


GENDER_RULE_PREDICTIONS_SQL = f"SELECT PassengerId, CAST(CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS INTEGER) AS Survived FROM {_S}"


def score_rules(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(rule, PassengerId, score, label, keep...)``: every passenger scored by every baseline rule."""
    keep = keep or []
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), col.cast("double").alias("score")) for name, col in rule_columns().items()])
    return df.select("PassengerId", F.col("Survived").cast("double").alias("label"), *keep, F.explode(rules).alias("r")).select(
        "r.rule", "PassengerId", "r.score", "label", *keep
    )


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored table the evaluation jobs read: one row per rule and distinct passenger."""
    return score_rules(distinct_train(spark, data_dir))


_RULE_SCORE = "CASE WHEN Sex = 'female' AND NOT coalesce(Pclass = 3 AND Fare >= 20, false) THEN 1.0 ELSE 0.0 END"
_RULE_PREDICTION = "CASE WHEN Sex = 'female' AND NOT coalesce(Pclass = 3 AND Fare >= 20, false) THEN 1 ELSE 0 END"
RULE_SCORES_SQL = f"""
SELECT 'sex' AS rule, PassengerId, CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END AS score, CAST(Survived AS DOUBLE) AS label FROM {_T}
UNION ALL
SELECT 'sex_class_fare' AS rule, PassengerId, {_RULE_SCORE} AS score, CAST(Survived AS DOUBLE) AS label FROM {_T}
"""

_CURVE_SQL = f"""
WITH counts AS (
  SELECT rule, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM ({RULE_SCORES_SQL}) GROUP BY rule, score),
c AS (
  SELECT rule, threshold,
         sum(pos) OVER (PARTITION BY rule ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY rule ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY rule) AS p, sum(neg) OVER (PARTITION BY rule) AS n
  FROM counts),
pts AS (
  SELECT rule, threshold, tp, fp, p, n,
         tp / nullif(tp + fp, 0) AS precision, tp / nullif(p, 0) AS recall, fp / nullif(n, 0) AS fpr
  FROM c)
"""


def _rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_counts(rule_scores(spark, data_dir), "score", "label", ["rule"])


def rule_precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of each rule at each distinct score it gives (score >= t predicts positive)."""
    return metrics.curve(_rule_counts(spark, data_dir), ["rule"]).select("rule", "threshold", "precision")


RULE_PRECISION_BY_THRESHOLD_SQL = _CURVE_SQL + "SELECT rule, threshold, precision FROM pts"


def rule_recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of each rule at each distinct score it gives."""
    return metrics.curve(_rule_counts(spark, data_dir), ["rule"]).select("rule", "threshold", "recall")


RULE_RECALL_BY_THRESHOLD_SQL = _CURVE_SQL + "SELECT rule, threshold, recall FROM pts"


def rule_area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each rule's precision-recall curve, starting at (0, 1)."""
    return metrics.area_under_pr(_rule_counts(spark, data_dir), ["rule"])


RULE_AREA_UNDER_PR_SQL = _CURVE_SQL + ", pr0 AS (SELECT rule, threshold, recall, precision, lag(recall, 1, 0.0) OVER w AS r0, lag(precision, 1, 1.0) OVER w AS p0 FROM pts WINDOW w AS (PARTITION BY rule ORDER BY threshold DESC)) SELECT rule, sum((recall - r0) * (precision + p0) / 2) AS au_pr FROM pr0 GROUP BY rule"


def rule_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each rule's ROC curve from (0, 0) to (1, 1)."""
    return metrics.area_under_roc(_rule_counts(spark, data_dir), ["rule"])


RULE_AREA_UNDER_ROC_SQL = _CURVE_SQL + ", roc0 AS (SELECT rule, threshold, recall, fpr, lag(fpr, 1, 0.0) OVER w AS x0, lag(recall, 1, 0.0) OVER w AS y0 FROM pts WINDOW w AS (PARTITION BY rule ORDER BY threshold DESC)) SELECT rule, sum((fpr - x0) * (recall + y0) / 2) AS au_roc FROM roc0 GROUP BY rule"


def rule_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct labeled passengers each rule gets wrong."""
    return metrics.error_rate(_rule_counts(spark, data_dir), ["rule"]).select("rule", "error")


RULE_ERROR_RATE_SQL = f"SELECT rule, avg(CASE WHEN score <> label THEN 1.0 ELSE 0.0 END) AS error FROM ({RULE_SCORES_SQL}) GROUP BY rule"


def rule_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of each rule."""
    return metrics.confusion(_rule_counts(spark, data_dir), ["rule"]).select("rule", "tp", "fp", "fn", "tn")


RULE_CONFUSION_COUNTS_SQL = f"""
SELECT rule, count(*) FILTER (WHERE score = 1 AND label = 1) AS tp, count(*) FILTER (WHERE score = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE score = 0 AND label = 1) AS fn, count(*) FILTER (WHERE score = 0 AND label = 0) AS tn
FROM ({RULE_SCORES_SQL}) GROUP BY rule
"""


def rule_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules ranked by error, worst first (ties: rule name descending), with both curve areas."""
    counts = _rule_counts(spark, data_dir)
    return metrics.leaderboard(counts, ["rule"])


RULE_LEADERBOARD_SQL = f"""
WITH e AS ({RULE_ERROR_RATE_SQL}), pr AS ({RULE_AREA_UNDER_PR_SQL}), roc AS ({RULE_AREA_UNDER_ROC_SQL})
SELECT CAST(row_number() OVER (ORDER BY e.error DESC, e.rule DESC) AS INTEGER) AS position, e.rule, e.error, pr.au_pr, roc.au_roc
FROM e JOIN pr ON e.rule = pr.rule JOIN roc ON e.rule = roc.rule
"""


def rule_metrics_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and ROC area of each rule within each ticket class."""
    scored = score_rules(distinct_train(spark, data_dir), keep=["Pclass"])
    counts = metrics.score_counts(scored, "score", "label", ["rule", "Pclass"])
    return metrics.error_rate(counts, ["rule", "Pclass"]).join(metrics.area_under_roc(counts, ["rule", "Pclass"]), ["rule", "Pclass"]).select(
        "rule", "Pclass", "n", "error", "au_roc"
    )


RULE_METRICS_BY_CLASS_SQL = f"""
WITH s AS (SELECT r.*, t.Pclass FROM ({RULE_SCORES_SQL}) r JOIN {_T} t ON r.PassengerId = t.PassengerId),
counts AS (SELECT rule, Pclass, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM s GROUP BY rule, Pclass, score),
c AS (SELECT rule, Pclass, threshold,
             sum(pos) OVER (PARTITION BY rule, Pclass ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (PARTITION BY rule, Pclass ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             sum(pos) OVER (PARTITION BY rule, Pclass) AS p, sum(neg) OVER (PARTITION BY rule, Pclass) AS n FROM counts),
pts AS (SELECT rule, Pclass, threshold, tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr FROM c),
roc AS (SELECT rule, Pclass, sum((fpr - x0) * (tpr + y0) / 2) AS au_roc FROM
          (SELECT *, lag(fpr, 1, 0.0) OVER w AS x0, lag(tpr, 1, 0.0) OVER w AS y0 FROM pts
           WINDOW w AS (PARTITION BY rule, Pclass ORDER BY threshold DESC)) GROUP BY rule, Pclass),
e AS (SELECT rule, Pclass, count(*) AS n, avg(CASE WHEN score <> label THEN 1.0 ELSE 0.0 END) AS error FROM s GROUP BY rule, Pclass)
SELECT e.rule, e.Pclass, e.n, e.error, roc.au_roc FROM e JOIN roc ON e.rule = roc.rule AND e.Pclass = roc.Pclass
"""

# ---------------------------------------------------------------- features and cleaning


def grid_feature_columns(df: DataFrame) -> DataFrame:
    """``(PassengerId, label, features)`` with features [Pclass, sex code, Fare or 0.0, SibSp + Parch].

    ``label`` is Survived as a double, or null for a table without it (the scoring table).
    """
    sex_code = encode_strict("Sex", SEX_CODES_GRID, "Sex").cast("double")
    features = F.array(
        F.col("Pclass").cast("double"), sex_code, F.coalesce(F.col("Fare"), F.lit(0.0)), (F.col("SibSp") + F.col("Parch")).cast("double")
    )
    label = F.col("Survived").cast("double") if "Survived" in df.columns else F.lit(None).cast("double")
    return df.select("PassengerId", label.alias("label"), features.alias("features"))


def grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled four-feature vectors the forest grid trains on."""
    return grid_feature_columns(distinct_train(spark, data_dir))


GRID_FEATURES_SQL = f"""
SELECT PassengerId, CAST(Survived AS DOUBLE) AS label,
       [CAST(Pclass AS DOUBLE), CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 ELSE error('unknown Sex value') END AS DOUBLE),
        coalesce(Fare, 0.0), CAST(SibSp + Parch AS DOUBLE)] AS features
FROM {_T}
"""

CLEAN_COLUMNS = ["Pclass", "Age", "SibSp", "Parch", "Fare", "Embarked", "Gender"]


def clean_train_features(spark: SparkSession, data_dir: str, dictionary_path: str | None = None) -> DataFrame:
    """Labeled passengers cleaned into the seven model columns; the port dictionary is stored.

    The dictionary is written as parquet to ``dictionary_path`` (a fresh folder by default) so
    the scoring table can be coded with it later.
    """
    train = distinct_train(spark, data_dir)
    dictionary = fit_port_dictionary(train)
    dictionary.write.mode("overwrite").parquet(dictionary_path or fresh_dir(spark, "port-dictionary"))
    return clean(train, dictionary).select("PassengerId", "Survived", *CLEAN_COLUMNS)


def clean_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring passengers cleaned with their own statistics and the labeled port dictionary."""
    dictionary = fit_port_dictionary(distinct_train(spark, data_dir))
    return clean(distinct_test(spark, data_dir), dictionary).select("PassengerId", *CLEAN_COLUMNS)


def _clean_sql(t: str, with_label: bool) -> str:
    mode = f"(SELECT Embarked FROM {t} WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)"
    label = "t.Survived, " if with_label else ""
    return f"""
WITH d AS ({PORT_DICTIONARY_SQL}), m AS (SELECT Pclass, median(Fare) AS med FROM {t} GROUP BY Pclass)
SELECT t.PassengerId, {label}t.Pclass, coalesce(t.Age, (SELECT median(Age) FROM {t})) AS Age, t.SibSp, t.Parch,
       coalesce(t.Fare, m.med) AS Fare,
       CAST(coalesce(d.code, error('port value not in dictionary')) AS INTEGER) AS Embarked,
       CAST(CASE t.Sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 ELSE error('unknown Sex value') END AS INTEGER) AS Gender
FROM {t} t LEFT JOIN m ON t.Pclass = m.Pclass LEFT JOIN d ON coalesce(t.Embarked, {mode}) = d.value
"""


CLEAN_TRAIN_FEATURES_SQL = _clean_sql(_T, True)
CLEAN_TEST_FEATURES_SQL = _clean_sql(_S, False)

# ---------------------------------------------------------------- sinks


def baseline_submission(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Sex, class and fare rule over scoring passengers, written as the submission file.

    One CSV file headed ``PassengerId,Survived`` with CRLF line ends, sorted by id, overwriting
    ``path``; the rows read back from it are returned.
    """
    path = path or fresh_dir(spark, "baseline-submission")
    df = distinct_test(spark, data_dir).select("PassengerId", sex_class_fare_rule().cast("int").alias("Survived"))
    write_submission(df, path)
    return read_submission(spark, path)


BASELINE_SUBMISSION_SQL = f"SELECT PassengerId, CAST({_RULE_PREDICTION} AS INTEGER) AS Survived FROM {_S}"


def manifest_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every labeled row written as headered, quoted CSV files, then read back with the schema."""
    path = path or fresh_dir(spark, "manifest-csv")
    write_csv(train_table(spark, data_dir).select(*PASSENGER_COLUMNS), path)
    return read_csv(spark, path, TRAIN_SCHEMA)


MANIFEST_CSV_ROUNDTRIP_SQL = "SELECT * FROM manifest_train"


def rule_prediction_folders(spark: SparkSession, data_dir: str, path: str | None = None, single_file: bool = False) -> DataFrame:
    """Both rules' predictions for scoring passengers, written as ``rule=NAME`` folders of id,prediction lines."""
    path = path or fresh_dir(spark, "rule-predictions")
    df = distinct_test(spark, data_dir)
    scored = df.select(
        "PassengerId",
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), c.cast("int").alias("prediction")) for n, c in rule_columns().items()])).alias("r"),
    ).select("r.rule", "PassengerId", "r.prediction")
    write_prediction_lines(scored, path, "PassengerId", "prediction", ["rule"], single_file=single_file)
    return read_prediction_lines(spark, path).select(F.col("rule").cast("string"), "PassengerId", "prediction")


RULE_PREDICTION_FOLDERS_SQL = f"""
SELECT 'sex' AS rule, PassengerId, CAST(CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM {_S}
UNION ALL
SELECT 'sex_class_fare' AS rule, PassengerId, CAST({_RULE_PREDICTION} AS INTEGER) AS prediction FROM {_S}
"""
