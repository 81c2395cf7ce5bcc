"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit per language, so that a lookup of a character n-gram
returns all languages that contain it.  A text is given to the language that contains most of its
n-grams, after taking off the hits that chance alone would give that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.llm.staging import staged
from tabflow.llm.text import grams, letters, row_slices, sums

GRAM_SIZES = (2, 3, 4)
SLOTS = 1 << 20
PROBES = 2
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[l // 64, i]`` has bit l % 64 set if an n-gram of language l falls into slot i; ``chance[l]`` is l's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray
    usual: int


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of the ids that models are never fitted on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _probes(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield (hashes >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
        for lang in sorted(set(langs)):
            own = [t for t, x in zip(texts, langs, strict=True) if x == lang]
            for begin, end in row_slices(own):
                codes, starts = letters(own[begin:end])
                found = np.concatenate([grams(codes, starts, n)[0] for n in GRAM_SIZES])
                gram, n = np.unique(found.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * gram.size, pa.string()), "gram": gram, "n": n.astype(np.int64)})


def fit_filter(labelled: DataFrame, rows_per_language: int = 2000, grams_per_language: int = 20_000, shared: float = 0.2) -> LanguageFilter:
    """Fit on ``text`` and ``lang``; rows where either is null are left out.

    About ``rows_per_language`` rows of each language are read, chosen by a hash of the text; this
    bound holds however large the table is.  A language contains an n-gram if it is among its
    ``grams_per_language`` most frequent ones and at least ``shared`` times as frequent there as in
    the language that uses it most.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageFilter((), np.zeros((1, SLOTS), np.uint64), np.zeros(0), 0)
    share = F.create_map(*(x for lang, n in counts.items() for x in (F.lit(lang), F.lit(rows_per_language / n))))
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    by_gram = chosen.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = by_gram.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    most = rate.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter(F.col("rate") >= shared * F.col("most"))
    ranked = most.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    ranked = ranked.filter(F.col("place") <= grams_per_language).select("lang", "gram")
    if len(languages) > 64:
        ranked = staged(ranked, "language-grams")
    slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint8 if len(languages) <= 8 else np.uint64)
    filled = np.zeros(len(languages))
    for part, begin in zip(slots, range(0, len(languages), 64), strict=True):
        own = languages[begin : begin + 64]
        # At most grams_per_language rows for each of at most 64 languages.
        rows = ranked.filter(F.col("lang").isin(*own)).toPandas()
        for bit, lang in enumerate(own):
            for at in _probes(rows.loc[rows["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)):
                part[at] |= part.dtype.type(1 << bit)
            filled[begin + bit] = np.count_nonzero(part & part.dtype.type(1 << bit)) / SLOTS
    return LanguageFilter(languages, slots, filled**PROBES, languages.index(max(languages, key=lambda x: (counts[x], x))))


def identify(texts: list[str | None], model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` and 0 without letters.

    The score is the corrected share of the text's n-grams that the language contains.  Where no
    n-gram is known the most common language of the labels is returned, with score 0.
    """
    names, scores = [], []
    for begin, end in row_slices(texts):
        codes, starts = letters(texts[begin:end])
        hits, total = np.zeros((len(model.languages), end - begin)), np.zeros(end - begin)
        for size in GRAM_SIZES:
            found, first = grams(codes, starts, size)
            masks = [np.bitwise_and.reduce([part[at] for at in _probes(found)]) for part in model.slots]
            total += np.diff(first)
            for bit in range(len(model.languages)):
                mask = masks[bit // 64]
                hits[bit] += sums((mask >> mask.dtype.type(bit % 64)) & mask.dtype.type(1), first)
        some = sums(codes != 32, starts) > 0
        if not model.languages:
            names += [UNKNOWN] * (end - begin)
            scores.append(np.zeros(end - begin))
            continue
        chance = model.chance[:, None]
        share = np.clip((hits / np.maximum(total, 1) - chance) / (1 - chance), 0, 1)
        best = np.where(share.max(axis=0) > 0, share.argmax(axis=0), model.usual)
        names += [model.languages[b] if x else UNKNOWN for b, x in zip(best, some, strict=True)]
        scores.append(np.where(some, share.max(axis=0), 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to documents, judged by their whole ``text`` alone.

    Columns of these names that ``docs`` already has are replaced; all rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS slots of at most 8 bytes for every 64 languages

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = identify(batch["text"].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "lang_score"])

    docs = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return docs.mapInArrow(judge, schema)


def fit_on_documents(docs: DataFrame) -> LanguageFilter:
    return fit_filter(docs.filter(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = predict_language(docs.select("doc_id", "text"), fit_on_documents(docs))
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_known_languages(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """Documents in a language that the labels hold; texts without letters or mostly unknown n-grams go."""
    judged = predict_language(docs, fit_on_documents(docs))
    return judged.filter((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= least)).select(*docs.columns)
