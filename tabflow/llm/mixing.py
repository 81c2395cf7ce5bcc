"""Mix sources to target weights: hash-random order within a source, prefix sums, exact budgets.

Each source gets a share of all words by its weight, but at most ``MOST_EPOCHS`` times its own
size; what a full source leaves over is shared again by weight.  A source's documents are put in
the order of a hash of their content, and the mix takes them from the start until the budget is
spent, going round again when the budget exceeds the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.staging import staged
from tabflow.operators.ordering import with_position

MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
# Ranges of the hash order whose sums are taken before any rows are sorted; only the one range of
# a source in which its budget ends is sorted, about 1 / RANGES of the source.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def order_key(seed: int) -> Column:
    """A pseudo-random 64-bit key of a document's id and text, the same on every run."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of sources with ``source`` and ``source_size``: weights 1, 2, 3, repeating by code point, null last.

    Works on one row per source; each pass over them fixes the sources that are full and
    reshares the rest, until none is above its limit.
    """
    numbered = with_position(sizes, [F.col("source").asc_nulls_last()], "_place")
    weighed = numbered.select("source", "source_size", ((F.col("_place") - 1) % 3 + 1).alias("_weight"))
    limit = F.col("source_size") * F.lit(float(MOST_EPOCHS))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        # A source is full when its limit is no more than the current rate gives it.
        is_full = limit <= F.col("_weight") * F.lit(rate)
        now = weighed.agg(
            F.count_if(is_full), F.sum(F.when(is_full, limit).otherwise(0.0)), F.sum(F.when(~is_full, F.col("_weight")).otherwise(0))
        ).first()
        if now[0] == full or not now[2]:
            break
        full, rate = now[0], (total - now[1]) / now[2]
    return weighed.select("source", "source_size", F.least(limit, F.col("_weight") * F.lit(rate)).alias("target"))


def plan_mix(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Return the documents' ``(doc_id, source, size, key)`` and one row per source that says where its budget ends.

    The second table has ``source``, ``source_size``, ``target``, the number of whole ``epochs``,
    the key ``cut`` at which the last epoch ends, and ``part``, the share of the rows with that key
    that still fits.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order_key(seed).alias("key")), "mix-sizes")
    ranged = sized.withColumn("_range", F.shiftright("key", 64 - RANGES.bit_length() + 1))
    per_range = staged(ranged.groupBy("source", "_range").agg(F.sum("size").alias("_words")), "mix-ranges")
    sources = source_targets(per_range.groupBy("source").agg(F.sum("_words").alias("source_size")))
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    sources = staged(sources.withColumn("epochs", epochs).withColumn("_rest", goal - F.col("epochs") * F.col("source_size")), "mix-sources")

    # At most RANGES rows per source enter this window, whatever the number of documents.
    running = Window.partitionBy("source").orderBy("_range")
    ends = (
        per_range.withColumn("_upto", F.sum("_words").over(running))
        .withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .filter((F.col("_upto") >= F.col("_rest")) & (F.col("_upto") - F.col("_words") < F.col("_rest")))
        .select("_source", F.col("_range").alias("_last"), (F.col("_rest") - F.col("_upto") + F.col("_words")).alias("_left"))
    )
    within = Window.partitionBy("source").orderBy("key")
    cuts = (
        ranged.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_last")))
        .groupBy("source", "_left", "key")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_upto", F.sum("_words").over(within))
        .filter((F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("_words") < F.col("_left")))
        .select(F.col("source").alias("_source"), F.col("key").alias("cut"), ((F.col("_left") - F.col("_upto") + F.col("_words")) / F.col("_words")).alias("part"))
    )
    spent = sources.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest")
    return sized, staged(spent, "mix-cuts")


def taken_words(size: Column, key: Column) -> Column:
    """Words the mix takes of a document, repeats counted, given its source's row of ``plan_mix``."""
    last = F.when(key < F.col("cut"), size).when(key == F.col("cut"), F.round(size * F.col("part")).cast("long")).otherwise(0)
    return (F.col("epochs") * size + F.coalesce(last, F.lit(0))).cast("long")


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``taken``.  Null and blank texts have size 0 and are never taken; a null source is a source of
    its own; repeated rows are taken alike.  Other columns of ``docs`` are ignored.
    """
    sized, sources = plan_mix(docs, seed)
    sources = sources.withColumnRenamed("source", "_source")
    return sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", taken_words(F.col("size"), F.col("key")).alias("taken"), "source"
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document comes once for every time it is taken; the last one of a source's budget is cut
    after the last word that fits.  Sources that exceed their share lose documents, as the mix asks.
    """
    _, sources = plan_mix(docs, seed)
    plan, row, size = F.col("plan"), F.col("row"), F.col("size")
    plans = sources.select(F.col("source").alias("source"), F.struct("epochs", "cut", "part").alias("plan"))
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("own"), word_count(F.col("text")).alias("size"), order_key(seed).alias("key"))
    last = F.when(F.col("key") < plan["cut"], size).when(F.col("key") == plan["cut"], F.round(size * plan["part"]).cast("long")).otherwise(0)
    planned = sized.filter(size > 0).join(plans, F.col("own").eqNullSafe(F.col("source"))).withColumn("last", F.coalesce(last, F.lit(0)))
    # 0 stands for a whole copy, a positive number for a copy of that many words.
    whole = F.array_repeat(F.lit(0).cast("long"), (plan["epochs"] + F.when(F.col("last") == size, 1).otherwise(0)).cast("int"))
    part = F.when((F.col("last") > 0) & (F.col("last") < size), F.array("last")).otherwise(F.array().cast("array<long>"))
    copies = planned.select("row", F.explode(F.concat(whole, part)).alias("words"))
    lead = F.when(row["text"].rlike(rf"^{GAP}"), 1).otherwise(0)
    rest = F.element_at(F.split(row["text"], GAP, (F.col("words") + 1 + lead).cast("int")), -1)
    cut = F.rtrim(F.substring(row["text"], F.lit(1), F.length(row["text"]) - F.length(rest)))
    text = F.when(F.col("words") == 0, row["text"]).otherwise(cut)
    return copies.select(*(text.alias(c) if c == "text" else row[c].alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table and report what is taken of every document."""
    return mix_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
