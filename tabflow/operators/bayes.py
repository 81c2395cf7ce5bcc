"""Naive Bayes over sparse binary examples, scoring each labelled example without its own counts.

With N labelled examples, N_c of class c, M_ct of them holding token t, M_c the sum of M_ct over t and
V distinct tokens, an example scores ``ln(N_c / N) + sum of ln((M_ct + 1) / (M_c + V))`` over those of its
tokens that any labelled example holds.  A labelled example is first taken off N, N_c, M_ct and M_c, so
its score says how well the others predict it.

The model is a table with one row of counts per token, in the order of the classes, so it may hold
any number of tokens.  The examples are dealt to blocks of bounded size, and each block is sent the
counts of its distinct tokens once, however many of its examples hold them.  Only the list of classes
(a name and two counts each) travels with every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores closer than this many decimals count as equal, so that the order of summing decides nothing.
DECIMALS = 9
# Examples and their tokens in one block, on average: one task holds a block and the counts of its tokens at a time.
BLOCK_SIZE = 100_000


def class_counts(examples: DataFrame) -> DataFrame:
    """One row with ``classes``: name, examples ``n`` and tokens ``m`` of every label, in code-point order."""
    per_class = examples.filter("label is not null").groupBy("label").agg(F.count("*").alias("n"), F.sum(F.size("tokens")).alias("m"))
    return per_class.agg(F.array_sort(F.collect_list(F.struct("label", "n", "m"))).alias("classes"))


def token_counts(examples: DataFrame, classes: DataFrame) -> DataFrame:
    """``token`` and ``held``: how many labelled examples of each class hold it, in the order of ``classes``."""
    held = examples.filter("label is not null").select("label", F.explode("tokens").alias("token")).groupBy("token", "label").agg(F.count("*").alias("n"))
    by_label = held.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_label"))
    return by_label.withColumn("classes", classes.scalar()).select("token", F.transform("classes", lambda c: F.coalesce(F.try_element_at("by_label", c["label"]), F.lit(0))).alias("held"))


def _block(examples: DataFrame) -> Column:
    """The block that each of ``examples`` is dealt to by its id; their number grows with the examples."""
    total = examples.agg(F.sum(F.lit(1) + F.coalesce(F.size("tokens"), F.lit(0)))).scalar()
    return F.pmod(F.xxhash64("id"), F.ceil(total / F.lit(BLOCK_SIZE)))


def _add_logs(examples: pa.Table, counts: pa.Table) -> pa.Table:
    """One block's examples with ``known``, their number of tokens in ``counts``, and ``logs``, the sum over these for every class.

    An example is taken off the counts of its own class, whose place is ``own``.
    """
    tokens, n = examples["tokens"].combine_chunks(), examples.num_rows
    held = counts["held"].combine_chunks().flatten().to_numpy().reshape(counts.num_rows, -1) if counts.num_rows else np.zeros((0, 0))
    place = pc.index_in(tokens.flatten(), counts["token"].combine_chunks())
    row = pc.list_parent_indices(tokens).filter(place.is_valid()).to_numpy()
    place = place.drop_null().to_numpy()
    logs = np.zeros((n, held.shape[1]))
    for c, of_class in enumerate(np.log(held + 1.0).T):
        logs[:, c] = np.bincount(row, of_class[place], n)
    own = examples["own"].fill_null(-1).to_numpy()
    labelled = own[row] >= 0
    row_less, place_less = row[labelled], place[labelled]
    less = np.bincount(row_less, np.log(held[place_less, own[row_less]]), n)
    changed = np.unique(row_less)
    logs[changed, own[changed]] = less[changed]
    lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * logs.shape[1], logs.ravel())
    return examples.select(["id", "label", "n_own"]).append_column("known", pa.array(np.bincount(row, minlength=n))).append_column("logs", lists)


def predict(examples: DataFrame) -> DataFrame:
    """``id``, ``label``, ``predicted`` and ``score`` for every row of ``examples`` (id, label, tokens).

    ``id`` must be unique and ``tokens`` distinct within a row; rows without label are predicted only.
    A class that has no other example is no candidate; without candidates both results are null.
    Ties go to the lowest class in code-point order.  A row without id is judged by the sizes of the classes alone.
    """
    classes = class_counts(examples)
    tokens = token_counts(examples, classes)
    own = F.array_position(classes.scalar()["label"], F.col("label")) - 1
    used = F.when(F.col("id").isNotNull(), F.col("tokens"))
    dealt = examples.select(_block(examples).alias("block"), "id", "label", F.size("tokens").alias("n_own"), own.alias("own"), used.alias("tokens")).repartition("block")
    asked = dealt.select(F.col("block").alias("to_block"), F.explode("tokens").alias("token")).distinct().join(tokens, "token")
    id_type = examples.schema["id"].dataType.simpleString()
    sums = dealt.groupBy("block").cogroup(asked.groupBy("to_block")).applyInArrow(_add_logs, f"id {id_type}, label string, n_own int, known long, logs array<double>")
    every = sums.withColumn("classes", classes.scalar()).withColumn("n_tokens", tokens.agg(F.count("*")).scalar())
    all_rows = F.aggregate("classes", F.lit(0).cast("long"), lambda total, c: total + c["n"])

    def score(c, i):
        left_out = F.coalesce(c["label"] == F.col("label"), F.lit(False)).cast("int")
        prior = F.log((c["n"] - left_out) / (F.col("n_rows") - F.col("label").isNotNull().cast("int")))
        logs = F.coalesce(F.get("logs", i), F.lit(0.0))
        value = F.when(c["n"] > left_out, prior + logs - F.col("known") * F.log((c["m"] - left_out * F.col("n_own") + F.col("n_tokens")).cast("double")))
        return F.struct(F.round(value, DECIMALS).alias("rounded"), (-i).alias("place"), value.alias("score"), c["label"].alias("label"))

    best = F.array_max(F.filter(F.transform("classes", score), lambda s: s["score"].isNotNull()))
    return every.withColumn("n_rows", all_rows).withColumn("best", best).select("id", "label", F.col("best.label").alias("predicted"), "best.score")
