"""The tree of conversation prefixes: which conversations share their first turns, and what that saves.

Conversations that start alike form a trie.  Its nodes are found in two steps.  First the turns of
every conversation are cut into blocks of ``BLOCK_TURNS``, and conversations are grouped by the digest
of everything up to the end of each block, so that copies shrink to one row per block before single
turns are looked at.  Then only blocks that have siblings (another block after the same prefix) are
opened and grouped turn by turn; a block without siblings is a plain chain of nodes.

A prefix digest is the exclusive-or of two 64-bit hashes of each turn and its position.  Totals over
subtrees need no walk of the tree: each conversation adds, at every node that an earlier conversation
already has, the words that the two share from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.mixing import word_count
from tabflow.llm.staging import staged

BLOCK_TURNS = 4
# Conversation ids are hashed in lists that cover so many ids as a power of two.
ID_BITS = 16


def _digest(*parts: Column) -> Column:
    return F.struct(*[F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in ((1, "a"), (2, "b"))])


def _xor(x: Column, y: Column) -> Column:
    return F.struct(*[x[name].bitwiseXOR(y[name]).alias(name) for name in ("a", "b")])


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block of its turns; step 0 of every conversation is the empty prefix.

    ``before`` and ``after`` are the prefix digests at the block's ends, ``steps`` its turns with the
    digest up to each.  Texts are hashed before the shuffle.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", F.lit(1).alias("kind"), "turn", _digest(role, text).alias("own"), word_count(text).alias("words"))
    start = conversations.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), _digest().alias("own"), F.lit(0).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("kind", F.asc_nulls_first("turn"), "own")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.unionByName(start).withColumn("depth", F.row_number().over(order) - 1).withColumn("own", _digest("depth", "own"))
    node = F.struct(*[F.bit_xor(F.col("own")[name]).over(upto).alias(name) for name in ("a", "b")])
    steps = placed.select("conv_id", "depth", "words", "own", node.alias("node"), F.sum("words").over(upto).alias("upto"), F.sum("words").over(whole).alias("all_words"), (F.count("*").over(whole) - 1).alias("last"))
    step = F.struct("depth", "node", _xor(F.col("node"), F.col("own")).alias("parent"), "words", "upto")
    blocks = steps.groupBy("conv_id", F.expr(f"depth div {BLOCK_TURNS}").alias("block"), "all_words", "last").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return blocks.select("conv_id", "all_words", "steps", F.element_at("steps", 1)["parent"].alias("before"), F.element_at("steps", -1)["node"].alias("after"), (F.element_at("steps", -1)["depth"] == F.col("last")).alias("ends"))


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """Every distinct prefix: ``node``, ``parent``, ``depth``, ``words`` of its last turn and ``upto`` it, ``conv_id`` (smallest) and ``n_convs``."""
    distinct = blocks.groupBy("after").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("before").alias("before"), F.first("steps").alias("steps"))
    distinct = staged(distinct, "trie-blocks")
    siblings = distinct.groupBy("before").agg((F.count("*") > 1).alias("parted"))
    opened = distinct.join(siblings, "before").select("parted", "conv_id", "n_convs", F.inline("steps"))
    same = ["parent", "depth", "words", "upto"]
    refined = opened.filter("parted").groupBy("node", *same).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return refined.unionByName(opened.filter("not parted").drop("parted"))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id lists, which arrive in order; one list is held at a time."""
    now, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"], strict=True):
            if node != now:
                if now:
                    done.append((now, digest.hexdigest()))
                now, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_buffer())
        yield _digest_rows(done)
    yield _digest_rows([(now, digest.hexdigest())] if now else [])


def _digest_rows(done: list[tuple[dict, str]]) -> pa.RecordBatch:
    node = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], node), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])


def ended_here(blocks: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: digest of the ascending, comma-joined ids of the conversations that end there."""
    lists = blocks.filter("ends").groupBy(F.col("after").alias("node"), F.shiftright("conv_id", ID_BITS).alias("part"))
    lists = lists.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return lists.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(_id_digests, "node struct<a:long,b:long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct prefixes of the conversations in ``turns`` (conv_id long, turn, role, text), one row each.

    Turns are ordered by ``turn``, null first; equal numbers by a hash of role and text, and repeated
    rows are turns of their own.  A null role or text is the empty string.  ``conversations``
    (distinct conv_id) may name conversations without any turn, which only the root holds.  Rows
    without conv_id are left out, further columns are not read, and empty tables have no nodes.

    Each row has the smallest member ``conv_id``, ``depth``, the parent's ``parent_conv_id`` (null for
    the root), members ``n_convs``, ``n_children``, childless nodes below or at it ``n_leaves``,
    ``saved_tokens`` (words in its subtree that need storing once instead of once per member) and
    ``ends_sha256``, a digest of the ids of the conversations that end there.
    """
    turns = turns.filter("conv_id is not null")
    everyone = turns.select("conv_id").distinct() if conversations is None else conversations.filter("conv_id is not null").select("conv_id")
    blocks = staged(turn_blocks(turns, everyone), "turn-blocks")
    nodes = trie_nodes(blocks)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    # From its first own node on, a conversation is the smallest member; up to there it repeats others.
    first = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.min(F.col("upto") - F.col("words")).alias("shared_words"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    repeated = blocks.join(first, "conv_id", "left").select(F.coalesce("shared_words", "all_words").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"), "own_from", F.inline("steps"))
    repeated = repeated.filter("own_from is null or depth < own_from").groupBy("node").agg(F.sum("leaf").alias("leaves"), F.sum(F.col("shared") - F.col("upto") + F.col("words")).alias("saved_tokens"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(repeated, "node", "left").join(ended_here(blocks), "node", "left")
    found = found.join(above, "parent", "left").join(first.select("conv_id", "leaf"), "conv_id")
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaf") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
