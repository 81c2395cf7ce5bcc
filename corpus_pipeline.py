"""Corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, which are written
to the shared scratch folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import language, mixing, near_copies, passages, pieces
from tabflow.llm.staging import staged


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the length column up to date after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_known_languages(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_copies.drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of every document but the first that holds them."""
    return _measured(passages.cut_repeated_passages(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the words, some documents more than once and others not at all."""
    return _measured(mixing.mix(docs))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the documents' token ids."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("language ID", known_languages),
    ("MinHash near-dedup", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("mixing sources", mixed_sources),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.split()[0].lower())
    return docs
