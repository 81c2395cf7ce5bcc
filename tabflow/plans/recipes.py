"""Jobs over recipes: flat records, quote-aware splitting, hashed sparse examples, vocabularies.

A recipe is a cuisine label and an ordered list of ingredient names.  The flat form is one
variable-width text line per recipe: the cuisine, then each ingredient.  Hashed examples carry
``label_hash = string_hash(label)`` and the sorted distinct 31-bit ingredient hashes, which are
the support of a binary sparse vector of width 2^31 - 1 (never densified).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.hashing import MASK31, hashed_indices, string_hash
from tabflow.functions.records import head, join_record, line_label, split_plain, split_quoted, tail
from tabflow.operators import bayes
from tabflow.operators.itemsets import frequent_sets, item_counts
from tabflow.session import deal, fresh_dir, scratch_root
from tabflow.sources.examples import write_examples
from tabflow.sources.json import read_json_arrays
from tabflow.sources.tables import RECIPE_DOCS, RECIPE_LINES, read_table
from tabflow.sources.text import read_lines, read_records, record_lines, write_lines

# Relative standard deviation of the distinct-count sketch: 4 deviations stay within 2%.
VOCABULARY_RSD = 0.005
TOP_INGREDIENTS = 10

_D = "(SELECT DISTINCT ON (id) * FROM recipe_docs)"


def recipe_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed recipes, every row."""
    return read_table(spark, data_dir, RECIPE_DOCS)


def distinct_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed recipes, one row per id."""
    return recipe_docs(spark, data_dir).dropDuplicates(["id"])


def dealt_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recipes dealt by id to all tasks, ready for costly work; one shuffle serves both purposes."""
    return deal(recipe_docs(spark, data_dir), "id").dropDuplicates(["id"])


def recipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable-width recipe lines, every row."""
    return read_table(spark, data_dir, RECIPE_LINES)


def flatten(df: DataFrame) -> DataFrame:
    """``(id, record)``: the cuisine followed by the ingredients, order, repeats and nulls kept."""
    return df.select("id", F.concat(F.array(F.col("cuisine")), F.col("ingredients")).alias("record"))


def recipe_flatten_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed recipe as one variable-width record."""
    return flatten(recipe_docs(spark, data_dir))


RECIPE_FLATTEN_TOKENS_SQL = "SELECT id, list_prepend(cuisine, ingredients) AS record FROM recipe_docs"


def distinct_cuisine_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recipes, distinct non-null cuisines (compared exactly) and recipes without one."""
    return distinct_recipes(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_recipes"),
        F.count_distinct("cuisine").alias("n_cuisines"),
        F.count_if(F.col("cuisine").isNull()).alias("n_unlabeled"),
    )


DISTINCT_CUISINE_COUNT_SQL = f"""
SELECT count(*) AS n_recipes, count(DISTINCT cuisine) AS n_cuisines, count(*) FILTER (WHERE cuisine IS NULL) AS n_unlabeled FROM {_D}
"""


def _mentions(df: DataFrame, keep: list[str]) -> DataFrame:
    """``(keep..., ingredient, first)``: every non-null ingredient of each recipe; ``first`` is false for its repeats there.

    Repeats are told apart inside the recipe's own sorted list, so no task has to remember every
    recipe and ingredient it has seen.
    """
    ordered = df.select(*keep, F.sort_array(F.array_compact("ingredients")).alias("_names"))
    first = F.transform("_names", lambda x, i: F.struct(x.alias("ingredient"), ((i == 0) | (F.get("_names", i - 1) != x)).alias("first")))
    return ordered.select(*keep, F.inline(first))


def ingredient_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes holding each ingredient name, and its mentions with repeats."""
    mentions = _mentions(distinct_recipes(spark, data_dir), [])
    return mentions.groupBy("ingredient").agg(F.count_if("first").alias("n_recipes"), F.count(F.lit(1)).alias("n_mentions"))


INGREDIENT_DOCUMENT_FREQUENCY_SQL = f"""
SELECT ingredient, count(DISTINCT id) AS n_recipes, count(*) AS n_mentions
FROM (SELECT id, unnest(ingredients) AS ingredient FROM {_D}) WHERE ingredient IS NOT NULL GROUP BY ingredient
"""


def top_ingredients_per_cuisine(spark: SparkSession, data_dir: str, k: int = TOP_INGREDIENTS) -> DataFrame:
    """The ``k`` ingredients found in most recipes of each cuisine (ties: ingredient ascending).

    Counts are reduced per (cuisine, ingredient) before the ranking window, so the window sees
    at most one row per ingredient of a cuisine, however many recipes the cuisine has.
    """
    df = distinct_recipes(spark, data_dir).where(F.col("cuisine").isNotNull())
    counts = _mentions(df, ["cuisine"]).where("first").groupBy("cuisine", "ingredient").agg(F.count(F.lit(1)).alias("n_recipes"))
    order = Window.partitionBy("cuisine").orderBy(F.desc("n_recipes"), F.asc("ingredient"))
    ranked = counts.select("cuisine", F.row_number().over(order).cast("int").alias("rank"), "ingredient", "n_recipes")
    return ranked.where(F.col("rank") <= k)


TOP_INGREDIENTS_PER_CUISINE_SQL = f"""
WITH x AS (SELECT cuisine, ingredient, count(DISTINCT id) AS n
           FROM (SELECT id, cuisine, unnest(ingredients) AS ingredient FROM {_D})
           WHERE cuisine IS NOT NULL AND ingredient IS NOT NULL GROUP BY cuisine, ingredient)
SELECT cuisine, rank, ingredient, n_recipes FROM (
  SELECT cuisine, CAST(row_number() OVER (PARTITION BY cuisine ORDER BY n DESC, ingredient) AS INTEGER) AS rank,
         ingredient, n AS n_recipes FROM x) WHERE rank <= {TOP_INGREDIENTS}
"""


def ingredient_vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the distinct ingredient names and cuisines (for sizing hashed spaces)."""
    # explode_outer keeps recipes with empty lists, so every cuisine is still seen; repeated
    # cuisine values do not change a distinct-count sketch.
    pairs = recipe_docs(spark, data_dir).select("cuisine", F.explode_outer("ingredients").alias("x"))
    return pairs.agg(
        F.approx_count_distinct("x", VOCABULARY_RSD).alias("n_ingredients_estimate"),
        F.approx_count_distinct("cuisine", VOCABULARY_RSD).alias("n_cuisines_estimate"),
    )


def recipe_token_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct recipe as a labeled binary sparse example: hashed cuisine and ingredient indices."""
    return dealt_recipes(spark, data_dir).select("id", string_hash("cuisine").alias("label_hash"), hashed_indices("ingredients").alias("indices"))


def split_lines(lines: DataFrame) -> DataFrame:
    """``(label, tokens)`` from quote-aware splitting of each line."""
    fields = split_quoted("value")
    return lines.select(fields.alias("_f")).select(head(F.col("_f")).alias("label"), tail(F.col("_f")).alias("tokens"))


def recipe_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recipe line split quote-aware into its label and tokens, empty fields kept."""
    return split_lines(recipe_lines(spark, data_dir))


def line_examples(lines: DataFrame) -> DataFrame:
    """``(label, label_hash, indices)`` of plain-split lines (trailing empty fields dropped)."""
    fields = split_plain("value")
    parts = lines.select(fields.alias("_f")).select(head(F.col("_f")).alias("label"), tail(F.col("_f")).alias("tokens"))
    return parts.select("label", string_hash("label").alias("label_hash"), hashed_indices("tokens").alias("indices"))


def recipe_line_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recipe line as a labeled sparse example."""
    return line_examples(deal(recipe_lines(spark, data_dir)))


def recipe_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines and of distinct labels (text before the first comma)."""
    return recipe_lines(spark, data_dir).agg(F.count(F.lit(1)).alias("n_examples"), F.count_distinct(line_label("value")).alias("n_labels"))


RECIPE_LINE_SUMMARY_SQL = "SELECT count(*) AS n_examples, count(DISTINCT split_part(value, ',', 1)) AS n_labels FROM recipe_lines"


def recipe_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line label with its hashed id; labels sharing a hash keep their own rows."""
    labels = recipe_lines(spark, data_dir).select(line_label("value").alias("label")).distinct()
    return labels.select("label", string_hash("label").alias("label_hash"))


def recipe_fields() -> Column:
    """The fields of a recipe's record: the cuisine, then each ingredient."""
    return F.concat(F.array(F.col("cuisine")), F.col("ingredients"))


def write_recipe_lines(records: DataFrame, path: str) -> None:
    """Write ``(cuisine, ingredients)`` rows as variable-width UTF-8 lines, overwriting ``path``; line breaks are refused."""
    write_lines(records.select(record_lines(recipe_fields()).alias("value")), path)


def json_arrays_to_lines(spark: SparkSession, json_path: str, records_path: str) -> DataFrame:
    """Read recipes from JSON-array files and write them as variable-width records; return the records.

    A line break inside a field is kept between the field's quotes.
    """
    write_lines(read_json_arrays(spark, json_path).select(join_record(recipe_fields()).alias("value")), records_path)
    return read_records(spark, records_path)


def recipe_lines_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every parsed recipe written as quoted lines, read back and split quote-aware again."""
    path = path or fresh_dir(spark, "recipe-lines")
    write_recipe_lines(recipe_docs(spark, data_dir), path)
    return split_lines(read_lines(spark, path))


RECIPE_LINES_ROUNDTRIP_SQL = "SELECT coalesce(cuisine, '') AS label, list_transform(ingredients, lambda x: coalesce(x, '')) AS tokens FROM recipe_docs"


def cuisine_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct recipe's most likely cuisine, judged by the ingredients of all other recipes.

    The recipes are stored as sparse vectors under ``out_dir/examples`` and the predictions under
    ``out_dir/predictions``; ``out_dir/accuracy`` holds the labelled recipes, how many of them are
    predicted right, and their share.
    """
    out_dir = out_dir or fresh_dir(spark, "cuisines")
    hashed = dealt_recipes(spark, data_dir).select("id", "cuisine", hashed_indices("ingredients").alias("indices"))
    write_examples(hashed, "indices", MASK31, f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples").select("id", F.col("cuisine").alias("label"), F.col("features.indices").alias("tokens"))
    bayes.predict(examples).withColumnRenamed("label", "cuisine").write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    labelled = predictions.agg(F.count("cuisine").alias("n_labelled"), F.count_if(F.col("cuisine") == F.col("predicted")).alias("n_right"))
    labelled.withColumn("share", F.try_divide("n_right", "n_labelled")).write.parquet(f"{out_dir}/accuracy")
    return predictions


def ingredient_combinations(spark: SparkSession, data_dir: str, least_recipes: int = 10, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more ingredients that at least ``least_recipes`` and ``least_share`` of all recipes hold in full.

    ``lift`` says how much more often the set occurs than if its ingredients were chosen on their own.
    The recipes are read twice: to count each ingredient, and to find the sets of frequent ones.
    Without recipes there is no set.
    """
    scratch_root(spark)
    baskets = distinct_recipes(spark, data_dir).select(F.array_distinct(F.array_compact("ingredients")).alias("items")).persist()
    try:
        counts = item_counts(baskets).checkpoint(eager=True)
        n = counts.agg(F.sum("first")).first()[0] or 0
        least = max(float(least_recipes), least_share * n) - 1e-6
        # At most the ingredients of an average recipe, divided by the least share.
        single = counts.where(F.col("item").isNotNull() & (F.col("n") >= least)).orderBy(F.desc("n"), "item").collect()
        sets = frequent_sets(baskets, [r.item for r in single], least).checkpoint(eager=True)
    finally:
        baskets.unpersist()
    names, shares = F.array(*(F.lit(r.item) for r in single)).cast("array<string>"), F.array(*(F.lit(r.n / n) for r in single)).cast("array<double>")
    by_chance = F.aggregate("places", F.lit(1.0), lambda product, p: product * F.get(shares, p))
    ingredients = F.array_sort(F.transform("places", lambda p: F.get(names, p)))
    return sets.select(ingredients.alias("ingredients"), F.col("n").alias("n_recipes"), (F.col("n") / n / by_chance).alias("lift"))
