"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are trusted; all other text is a mixture of clean and toxic.  A logistic model
over word parts is fitted to the non-negative positive-unlabelled risk: the loss of calling toxic
examples toxic, plus the loss of calling unlabelled text clean, less the part of it that the toxic
share of that text explains, and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.language import held_out
from tabflow.llm.staging import staged
from tabflow.llm.text import grams, letters, row_slices

GRAM_SIZE = 5
BUCKETS = 1 << 22


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[i]`` belongs to the n-gram bucket ``buckets[i]`` (sorted)."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def present(texts: list[str | None], buckets: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, bucket)`` pairs of the texts' n-grams, sorted; with ``buckets``, their places in it alone."""
    rows, found = [], []
    wanted = None
    if buckets is not None:
        wanted = np.zeros(BUCKETS, bool)
        wanted[buckets] = True
    for begin, end in row_slices(texts):
        codes, starts = letters(texts[begin:end])
        hashes, first = grams(codes, starts, GRAM_SIZE)
        bucket = (hashes >> np.uint64(8)).astype(np.int64) & (BUCKETS - 1)
        row = np.repeat(np.arange(begin, end), np.diff(first))
        if wanted is not None:
            hit = wanted[bucket]
            row, bucket = row[hit], bucket[hit]
        pairs = np.unique(row * BUCKETS + bucket)
        rows.append(pairs // BUCKETS)
        found.append(pairs % BUCKETS)
    row, bucket = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, found))
    return row, bucket if buckets is None else np.searchsorted(buckets, bucket)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.array(batch["toxic"].to_pylist(), np.int64)
        row, bucket = present(batch["text"].to_pylist())
        each, place = np.unique(bucket, return_inverse=True)
        positive = np.bincount(place, toxic[row], each.size).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"bucket": each, "toxic": positive, "other": np.bincount(place, minlength=each.size) - positive})


def fit_risk(row: np.ndarray, feature: np.ndarray, toxic: np.ndarray, width: int, prior: float, steps: int = 600, rate: float = 0.05, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of a logistic model over binary features by proximal Adam steps.

    The absolute ``penalty`` sets the weight of every feature to zero that explains few examples, such as
    the words of one toxic text that was copied many times.
    """
    positive = toxic == 1
    share_p, share_u = positive / max(positive.sum(), 1), ~positive / max((~positive).sum(), 1)
    theta, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    theta[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    for step in range(1, steps + 1):
        logit = np.bincount(row, theta[feature], toxic.size) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        as_clean = -np.log(np.maximum(1 - p, 1e-12))
        clean_risk = share_u @ as_clean - prior * (share_p @ as_clean)
        # d/dlogit of the three terms; where the clean risk is negative it is pushed back up instead.
        clean = (share_u - prior * share_p) * p
        pull = prior * share_p * (p - 1) + clean if clean_risk >= 0 else -clean
        slope = np.append(np.bincount(feature, pull[row], width), pull.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (scale := np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - rate * penalty / scale[:-1], 0)
    return theta[:-1], float(theta[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 4000, other_rows: int = 12_000, least_deviation: float = 5.0) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); the caller leaves out held-out ids.

    About ``toxic_rows`` toxic and ``other_rows`` other texts are used, chosen by a hash of the id,
    whatever the size of the table; a text that several of them hold counts once.  The toxic share of
    unlabelled text is taken from all labels.  Without any toxic example every text gets the score 0.
    """
    labels = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = labels.agg(F.count("*"), F.sum("toxic")).first()
    if not known[1]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    texts = docs.filter("text is not null").select("doc_id", "text")
    as_toxic, as_other = draw < toxic_rows / known[1], draw < other_rows / max(texts.count(), 1)
    # The marks of ids that may be drawn, and then the drawn ids, are bounded by the two row counts.
    toxic = labels.filter("toxic = 1").filter(as_toxic | as_other).select("doc_id", F.lit(1).alias("toxic"))
    drawn = texts.filter(as_toxic | as_other).join(F.broadcast(toxic), "doc_id", "left").filter(F.when(F.col("toxic") == 1, as_toxic).otherwise(as_other))
    drawn = drawn.select("doc_id", F.coalesce("toxic", F.lit(0)).alias("toxic"), F.xxhash64("text").alias("same"))
    drawn = staged(drawn.groupBy("same", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic"), "toxicity-ids")
    sample = staged(texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "toxicity-sample")
    counts = sample.mapInArrow(_count_documents, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Keep n-grams far more frequent in toxic text than chance allows.
    size = {r["toxic"]: r["count"] for r in drawn.groupBy("toxic").count().collect()}
    chance = (F.col("other") + 0.5) * (size.get(1, 0) / (size.get(0, 0) + 1))
    clear = (F.col("toxic") - chance) / F.sqrt(chance + 1)
    chosen = counts.filter((clear >= least_deviation) & (F.col("toxic") >= 2 * chance))
    buckets = np.sort(np.array([r[0] for r in chosen.select("bucket").collect()], np.int64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, feature = present(batch["text"].to_pylist(), buckets)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int64()))], ["toxic", "features"])

    examples = sample.mapInArrow(held, "toxic int, features array<long>").toPandas()  # at most the drawn rows
    many = examples["features"].map(len).to_numpy(np.int64)
    feature = np.concatenate([np.zeros(0, np.int64), *examples["features"]]).astype(np.int64)
    weights, bias = fit_risk(np.repeat(np.arange(len(examples)), many), feature, examples["toxic"].to_numpy(), buckets.size, float(known[1]) / known[0])
    return ToxicityModel(buckets, weights, bias)


def toxicity(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """Scores from 0 to 1; null and empty texts hold no n-grams and get the score of the bias alone."""
    row, feature = present(texts, model.buckets)
    logit = np.bincount(row, model.weights[feature], len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(logit, -700, 700)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most BUCKETS weights

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(toxicity(batch["text"].to_pylist(), shared.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of held-out documents are not read."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    fold = held_out(F.col("doc_id"))
    model = fit_toxicity(docs.filter(~fold), labels.filter(~fold))
    return score_toxicity(docs, model).select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
