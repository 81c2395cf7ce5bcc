"""URL filter: explicit rules by host and path, and a naive Bayes model for the urls no rule fits.

The model sees a url as words.  Concatenated names in the host are split by a unigram model of the
words in the pages themselves; the urls that a rule decides teach the model what to allow.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKETS = 1 << 16
LONGEST_WORD = 24

# Host and path in one string; a rule holds for the host, its subdomains and all paths that start alike.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own, slash, rest = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


@dataclass(frozen=True)
class UrlModel:
    """Log-probabilities of known words, and what each token bucket adds to the log-odds of a block."""

    words: dict[str, float]
    unknown: float
    odds: np.ndarray
    prior: float

    def segment(self, name: str) -> list[str]:
        """Most probable split of a name into words; an unknown word costs more with each character."""
        best, cut = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = (
                (best[begin] + self.words.get(name[begin:end], self.unknown - (end - begin) * math.log(10)), begin)
                for begin in range(max(0, end - LONGEST_WORD), end)
            )
            value, begin = max(options)
            best.append(value)
            cut.append(begin)
        words, end = [], len(name)
        while end:
            words.append(name[cut[end] : end])
            end = cut[end]
        return words[::-1]

    def host_tokens(self, host: str) -> list[int]:
        """Words of the host without its top-level domain, which says where a name is registered, not what it offers."""
        names = [n for n in re.split(r"[^a-z]+", host.rpartition(".")[0]) if n]
        return [_bucket("h:" + w) for n in names for w in self.segment(n)]


def _bucket(token: str) -> int:
    return xxhash.xxh64_intdigest(token.encode("utf-8", "replace")) & (BUCKETS - 1)


def _path_tokens(path: str) -> list[int]:
    """Words of the path; numbers count as one token, whatever their value."""
    return [_bucket("p:" + ("0" if w.isdigit() else w.lower())) for w in re.split(r"[\W_]+", path) if w]


def _token_rows(batch: pa.RecordBatch, model: UrlModel) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every token of a batch with ``host`` and ``path``; each host is split once."""
    hosts, row, bucket = {}, [], []
    for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)):
        if host not in hosts:
            hosts[host] = model.host_tokens(host)
        tokens = hosts[host] + _path_tokens(path)
        row += [i] * len(tokens)
        bucket += tokens
    return np.array(row, np.int64), np.array(bucket, np.int64)


def page_words(pages: DataFrame, hosts: DataFrame) -> tuple[dict[str, int], int]:
    """Counts of those words of the pages' visible text that occur in a name of ``hosts``, and the count of all words."""
    text = F.lower(F.regexp_replace("html", r"<[^>]*+>", " "))
    words = pages.select(F.explode(F.split(text, r"[^a-z]+")).alias("word")).filter(F.length("word").between(1, LONGEST_WORD))
    counts = staged(words.groupBy("word").count(), "page-words")
    names = hosts.select(F.explode(F.split(F.regexp_extract("host", r"(?s)^(.*)\.", 1), r"[^a-z]+")).alias("name")).filter("name <> ''").distinct()
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    parts = starts.select(F.explode(F.expr(f"transform(sequence(1, least({LONGEST_WORD}, length(name) - at + 1)), n -> substring(name, at, n))")).alias("word"))
    found = counts.join(parts.distinct(), "word")
    return {r["word"]: r["count"] for r in found.collect()}, counts.agg(F.sum("count")).first()[0] or 1


def fit_urls(pages: DataFrame, urls: DataFrame) -> UrlModel:
    """Fit on ``pages`` (html) and on all ``urls`` (host, path, verdict) that have a verdict.

    The model can split the hosts of all ``urls``.  With no url allowed or none blocked, it gives the
    other verdict to all.
    """
    counts, total = page_words(pages, urls.select("host"))
    words = {w: math.log(n / total) for w, n in counts.items()}
    splitter = UrlModel(words, -math.log(total), np.zeros(0), 0.0)
    shared = pages.sparkSession.sparkContext.broadcast(splitter)  # only words that occur in a host

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = np.zeros((2, BUCKETS + 1), np.int64)  # the last place counts urls
        for batch in batches:
            row, bucket = _token_rows(batch, shared.value)
            block = np.array([v == "block" for v in batch["verdict"].to_pylist()], np.int64)
            np.add.at(tallies, (block[row], bucket), 1)
            tallies[:, BUCKETS] += np.bincount(block, minlength=2)
        used = np.flatnonzero(tallies.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": used, "allow": tallies[0, used], "block": tallies[1, used]})

    sums = urls.filter("verdict is not null").select("host", "path", "verdict").mapInArrow(count, "bucket long, allow long, block long")
    sums = sums.groupBy("bucket").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    tallies = np.zeros((2, BUCKETS + 1))
    for r in sums.collect():  # at most BUCKETS + 1 rows
        tallies[:, r["bucket"]] = r["allow"], r["block"]
    urls, tokens = tallies[:, BUCKETS], tallies[:, :BUCKETS] + 1
    rates = np.log(tokens) - np.log(tokens.sum(axis=1, keepdims=True))
    with np.errstate(divide="ignore"):
        prior = -np.inf if not urls[1] else float(np.log(urls[1]) - np.log(urls[0]))
    return UrlModel(words, splitter.unknown, rates[1] - rates[0], prior)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge ``page_id``, ``url`` by rule or else by the model fitted to ``pages`` (with ``html``) themselves.

    Returns one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_odds``, the model's log-odds of a block.  A null url has an empty host and path, fits no
    rule and is judged by how often rules block.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", fitting_rule(host, path, rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    parts = parts.withColumn("verdict", verdicts[F.col("rule")])
    shared = pages.sparkSession.sparkContext.broadcast(fit_urls(pages, parts))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bucket = _token_rows(batch, shared.value)
            odds = np.bincount(row, shared.value.odds[bucket], batch.num_rows) + shared.value.prior
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds)], [*batch.schema.names, "block_odds"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    judged = parts.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string, block_odds double")
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_odds") > 0, "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
