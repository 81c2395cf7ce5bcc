"""Licences named in a text: notice phrases, identifier tags and the expressions behind them.

One Aho-Corasick automaton finds all phrases in a single pass over the words of a text, so case,
punctuation and line breaks inside a phrase do not matter.  The phrase ``spdx license identifier``
announces an expression such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``;
a shunting-yard parser evaluates it to how much it binds whoever reuses the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases every scan looks for, and the label of each.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
# How much a licence binds: 0 not at all, 1 no free use.  An identifier belongs to the longest label that starts it.
BINDS = {
    "unlicense": 0.0, "cc0": 0.0, "0bsd": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "bsl": 0.1, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "reserved": 1.0,
}
UNKNOWN_BINDS = 0.5
EXCEPTION_EASES = 0.5
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TOKEN = re.compile(r"[ \t]*(?:([()])|([A-Za-z0-9.+:-]+))")


class Found(NamedTuple):
    """An expression's value: the labels it names, and how much it binds."""

    labels: frozenset[str]
    binds: float


def label_of(identifier: str) -> str:
    """``GPL-2.0-only`` is ``gpl``; an identifier of no known label is its own label, in lower case."""
    name = identifier.lower()
    return max((label for label in BINDS if re.match(rf"{re.escape(label)}(?![a-z0-9])", name)), key=len, default=name)


def _apply(operator: str, values: list[Found]) -> None:
    right, left = values.pop(), values.pop()
    if operator == "with":  # the right side names an exception, which eases the licence
        values.append(Found(left.labels, left.binds * EXCEPTION_EASES))
    else:  # who may choose takes the easier licence; who must keep both keeps the stricter
        values.append(Found(left.labels | right.labels, (min if operator == "or" else max)(left.binds, right.binds)))


def evaluate(expression: str) -> Found | None:
    """Value of the licence expression that ``expression`` starts with; None if there is none.

    Reading ends at the first word or sign that cannot go on, such as the end of a comment.  An
    operator without a right side and a parenthesis that is not closed are left out.
    """
    values: list[Found] = []
    waiting: list[str] = []
    at, operand = 0, True
    while token := _TOKEN.match(expression, at):
        sign, word = token.groups()
        operator = word.lower() if word and word.lower() in PRECEDENCE else None
        if operand and sign == "(":
            waiting.append(sign)
        elif operand and word and not operator:
            label = label_of(word)
            values.append(Found(frozenset([label]), BINDS.get(label, UNKNOWN_BINDS)))
            operand = False
        elif not operand and operator:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[operator]:
                _apply(waiting.pop(), values)
            waiting.append(operator)
            operand = True
        elif not operand and sign == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                _apply(top, values)
        else:
            break
        at = token.end()
    while operand and waiting:  # the last operator has no right side
        operand = waiting.pop() == "("
    for operator in reversed(waiting):
        if operator != "(":
            _apply(operator, values)
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes) -> tuple[int, list[tuple[int, str]], list[Found]]:
    """Number of words of a UTF-8 text, its phrases as (first word, phrase), and the values of its expressions."""
    words = text.translate(_LOWER).split()
    joined = f" {b' '.join(words).decode()} "
    phrases, tags, counted, word = [], [], 0, 0
    for last, phrase in _automaton().iter(joined):
        start = last - len(phrase) - 1
        # Of two phrases that overlap, the one that ends later may start earlier.
        word += joined.count(" ", counted, start) - joined.count(" ", start, counted)
        counted = start
        if phrase == TAG:
            tags.append(word)
        else:
            phrases.append((word, phrase))
    return len(words), phrases, _expressions(text.decode(), tags) if tags else []


def _expressions(text: str, tags: list[int]) -> list[Found]:
    """Values of the expressions behind the tags that start at the words ``tags``, each up to the end of its line."""
    found, places, seen = [], _WORD.finditer(text), 0
    for word in tags:
        begin = next(islice(places, word + 2 - seen, None)).end()
        seen = word + 3
        end = text.find("\n", begin)
        if value := evaluate(text[begin : end if end >= 0 else len(text)].lstrip(" \t:")):
            found.append(value)
    return found


def whole_phrases(phrases: Sequence[tuple[int, str]]) -> list[str]:
    """Phrases without those inside a longer one: the lesser public licence is not the general one."""
    whole, upto = [], 0
    for word, phrase in sorted(phrases, key=lambda p: (p[0], -len(p[1]))):
        end = word + phrase.count(" ") + 1
        if end > upto:
            whole.append(phrase)
            upto = end
    return whole


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``notices``, ``labels`` and ``score`` of every row of ``docs`` (doc_id, text).

    ``notices`` lists each phrase found with its first word (from 0), ``labels`` the licences that
    phrases and expressions name, and ``score`` how much the strictest of them binds, 0 without any.
    A null text counts as empty: no words and no licence.  Repeated rows are each returned, and
    further columns are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                n_words, phrases, expressions = scan(text.as_py() or b"")
                named = {(BASE_PHRASES | MORE_PHRASES)[phrase] for phrase in whole_phrases(phrases)}
                rows.append({
                    "n_words": n_words,
                    "notices": [{"word": word, "phrase": phrase} for word, phrase in phrases],
                    "labels": sorted(named.union(*[e.labels for e in expressions])),
                    "score": max([BINDS[label] for label in named] + [e.binds for e in expressions], default=0.0),
                })
            found = pa.Table.from_pylist(rows, _SCHEMA).combine_chunks()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[c.combine_chunks() for c in found.columns]], ["doc_id", *_SCHEMA.names])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {key}, n_words long, notices array<struct<word:long,phrase:string>>, labels array<string>, score double")


_SCHEMA = pa.schema([
    ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string())]))),
    ("labels", pa.list_(pa.string())),
    ("score", pa.float64()),
])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document, with the places of the base phrases summed up."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("notices", lambda n: n["phrase"].isin(list(BASE_PHRASES)))
    label = F.create_map(*[F.lit(x) for pair in BASE_PHRASES.items() for x in pair])
    found = found.withColumn("base", base).withColumn("base_labels", F.array_distinct(F.transform("base", lambda n: label[n["phrase"]])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", "labels")), ",").alias("labels"),
        "score",
    )
