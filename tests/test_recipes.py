"""Recipe jobs: SQL statements, the string hash against a plain statement of its definition,
and quote-aware splitting against a direct character-by-character parser."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabflow.functions.hashing import hashed_indices, string_hash
from tabflow.functions.records import join_record, split_plain, split_quoted
from tabflow.operators import bayes
from tabflow.plans import recipes as R
from tabflow.sources.examples import read_examples
from tabflow.sources.tables import RECIPE_DOCS, RECIPE_LINES, read_table
from tests.compare import assert_same

SQL_JOBS = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL") and not n.startswith("_"))


def ref_hash(s: str) -> int:
    """32-bit MurmurHash3 over UTF-16 code-unit pairs, seed 0xF7CA7FD2, as plain Python."""
    m = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & m

    def scramble(k):
        return (rotl((k * 0xCC9E2D51) & m, 15) * 0x1B873593) & m

    raw = s.encode("utf-16-be")
    units = [int.from_bytes(raw[i : i + 2], "big") for i in range(0, len(raw), 2)]
    h = 0xF7CA7FD2
    i = 0
    while i + 1 < len(units):
        h = (rotl(h ^ scramble((units[i] << 16) + units[i + 1]), 13) * 5 + 0xE6546B64) & m
        i += 2
    if i < len(units):
        h ^= scramble(units[i])
    h ^= len(units)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def ref_split_quoted(line: str) -> list[str]:
    """Fields separated by commas outside a field that opens with a quote and closes before a comma or the end."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if closed and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def ref_split_plain(line: str) -> list[str]:
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(R, name)(spark, data_dir), getattr(R, name.upper() + "_SQL"), data_dir)


def test_hash_matches_definition_on_awkward_strings(spark):
    words = ["", "a", "ab", "abc", "salt", "olive oil", "jalapeño", "Italian ", "a😀b", "😀", "x" * 777, "ﬁ́"]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "s string")
    got = df.select("s", string_hash("s").alias("h")).collect()
    assert all(r.h == (None if r.s is None else ref_hash(r.s)) for r in got)


def test_hashed_indices_collapse_repeats_and_skip_nulls(spark):
    df = spark.createDataFrame([(["salt", "salt", None, "pepper"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(hashed_indices("t")).collect()]
    assert got[0] == sorted({ref_hash("salt") & 0x7FFFFFFF, ref_hash("pepper") & 0x7FFFFFFF})
    assert got[1] == []


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_line_splitting_matches_direct_parsers(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = read_table(spark, data_dir, RECIPE_LINES)
    rows = lines.select("value", split_quoted("value").alias("q"), split_plain("value").alias("p")).collect()
    for r in rows:
        assert r.q == ref_split_quoted(r.value), r.value
        assert r.p == ref_split_plain(r.value), r.value


def test_quoted_split_examples(spark):
    # made-up lines covering empty, quoted and unbalanced fields
    lines = ['a,"b ""x"", c",', "", ",lead", 'x,"open,y', 'x,"ab"cd,z', "a,,b,,"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(split_quoted("value")).collect()]
    assert got[0] == ["a", 'b "x", c', ""]
    assert got == [ref_split_quoted(v) for v in lines]
    plain = [r[0] for r in df.select(split_plain("value")).collect()]
    assert plain[-1] == ["a", "", "b"]


def test_record_quoting_round_trips(spark):
    rows = [("x", ["", 'a "b", c', "", "z", ""]), ("y", []), (None, ["p", None])]
    df = spark.createDataFrame(rows, "cuisine string, ingredients array<string>")
    lines = df.select(join_record(F.concat(F.array("cuisine"), "ingredients")).alias("value"))
    back = [r[0] for r in lines.select(split_quoted("value")).collect()]
    assert back == [["x", "", 'a "b", c', "", "z", ""], ["y"], ["", "p", ""]]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_line_examples_match_direct_hashing(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sorted((r.label, r.label_hash, tuple(r.indices)) for r in R.recipe_line_examples(spark, data_dir).collect())
    want = []
    for r in read_table(spark, data_dir, RECIPE_LINES).collect():
        f = ref_split_plain(r.value)
        want.append((f[0], ref_hash(f[0]), tuple(sorted({ref_hash(t) & 0x7FFFFFFF for t in f[1:]}))))
    assert got == sorted(want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_token_hashing_matches_direct_hashing(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.id: (r.label_hash, list(r.indices)) for r in R.recipe_token_hashing(spark, data_dir).collect()}
    for r in read_table(spark, data_dir, RECIPE_DOCS).collect():
        label = None if r.cuisine is None else ref_hash(r.cuisine)
        assert got[r.id] == (label, sorted({ref_hash(t) & 0x7FFFFFFF for t in r.ingredients if t is not None}))


def test_label_dictionary_and_split_jobs(spark, odd_dir):
    labels = {r.label: r.label_hash for r in R.recipe_label_dictionary(spark, odd_dir).collect()}
    values = [r.value for r in read_table(spark, odd_dir, RECIPE_LINES).collect()]
    assert labels == {v.split(",")[0]: ref_hash(v.split(",")[0]) for v in values}
    split = sorted((r.label, tuple(r.tokens)) for r in R.recipe_line_split(spark, odd_dir).collect())
    assert split == sorted((f[0], tuple(f[1:])) for f in map(ref_split_quoted, values))


def test_vocabulary_estimates_within_two_percent(spark, odd_dir):
    est = R.ingredient_vocabulary_size_approx(spark, odd_dir).first()
    docs = read_table(spark, odd_dir, RECIPE_DOCS)
    exact_i = docs.select(F.explode("ingredients").alias("x")).where("x is not null").distinct().count()
    exact_c = docs.where("cuisine is not null").select("cuisine").distinct().count()
    assert abs(est.n_ingredients_estimate - exact_i) <= round(0.02 * exact_i)
    assert abs(est.n_cuisines_estimate - exact_c) <= round(0.02 * exact_c)


def test_line_break_fields_are_refused(spark, scratch):
    # made-up recipe whose ingredient holds a line break
    df = spark.createDataFrame([("x", ["a\nb"])], "cuisine string, ingredients array<string>")
    with pytest.raises(Exception, match="line break"):
        R.write_recipe_lines(df, f"{scratch}/lines")


def test_json_arrays_are_read_as_documents(spark, scratch):
    import os

    os.makedirs(f"{scratch}/json/part", exist_ok=True)
    with open(f"{scratch}/json/part/a.json", "w") as fh:
        fh.write('[\n  {"id": 1, "cuisine": "thai", "ingredients": ["a", null]},\n  {"id": 2, "cuisine": null, "ingredients": []}\n]\n')
    with open(f"{scratch}/json/b.json", "w") as fh:
        fh.write('[{"id": 3, "cuisine": "x", "ingredients": ["q, \\"r\\""]}]')
    from tabflow.sources.json import read_json_arrays

    rows = sorted(tuple(r) for r in read_json_arrays(spark, f"{scratch}/json").collect())
    assert rows == [(1, "thai", ["a", None]), (2, None, []), (3, "x", ['q, "r"'])]
    lines = R.json_arrays_to_lines(spark, f"{scratch}/json", f"{scratch}/lines")
    assert sorted(r.value for r in lines.collect()) == sorted(["thai,a,", "", 'x,"q, ""r"""'])


def plain_bayes(recipes: dict[int, tuple[str | None, set[int]]]) -> dict[int, tuple]:
    """Naive Bayes with each labelled recipe's own counts taken off, one recipe and cuisine at a time."""
    labelled = [(c, t) for c, t in recipes.values() if c is not None]
    n, held = Counter(c for c, _ in labelled), defaultdict(Counter)
    for cuisine, tokens in labelled:
        held[cuisine].update(tokens)
    vocabulary = {t for _, tokens in labelled for t in tokens}
    total = {c: sum(held[c].values()) for c in held}
    out = {}
    for id_, (own, tokens) in recipes.items():
        scores = []
        for c in sorted(n):
            off = int(c == own)
            if n[c] > off:
                base = total[c] - off * len(tokens) + len(vocabulary)
                score = math.log((n[c] - off) / (len(labelled) - (own is not None))) + sum(math.log((held[c][t] - off + 1) / base) for t in tokens & vocabulary)
                scores.append((c, score))
        best = max((s for _, s in scores), default=None)
        out[id_] = (own, *next(((c, s) for c, s in scores if s > best - 1e-9), (None, None)))
    return out


def assert_predictions(found, expected) -> None:
    got = {r.id: (r.cuisine, r.predicted, r.score) for r in found}
    assert got.keys() == expected.keys()
    for id_, (cuisine, predicted, score) in expected.items():
        assert got[id_][:2] == (cuisine, predicted) and got[id_][2] == pytest.approx(score)


def hashed(ingredients) -> set[int]:
    return {ref_hash(x) & 0x7FFFFFFF for x in ingredients if x is not None}


def test_cuisine_predictions_leave_the_recipe_itself_out(spark, odd_dir, scratch):
    rows = read_table(spark, odd_dir, RECIPE_DOCS).collect()
    expected = plain_bayes({r.id: (r.cuisine, hashed(r.ingredients)) for r in rows})
    assert_predictions(R.cuisine_predictions(spark, odd_dir, f"{scratch}/out").collect(), expected)
    accuracy = spark.read.parquet(f"{scratch}/out/accuracy").first()
    known = [v for v in expected.values() if v[0] is not None]
    assert (accuracy.n_labelled, accuracy.n_right) == (len(known), sum(c == p for c, p, _ in known))


@pytest.mark.parametrize("n_rows", [0, 1, 2, 5])
def test_cuisine_predictions_of_few_recipes(spark, scratch, n_rows):
    """Without another recipe there is no candidate; a cuisine of one recipe cannot be told for that recipe."""
    rows = [(1, "a", ["x", "y"]), (2, None, ["x", None, "new"]), (3, "b", ["x"]), (4, "b", []), (5, "c", ["z", "x"])][:n_rows]
    spark.createDataFrame(rows, "id long, cuisine string, ingredients array<string>").write.parquet(f"{scratch}/recipe_docs.parquet")
    assert_predictions(R.cuisine_predictions(spark, scratch, f"{scratch}/out").collect(), plain_bayes({i: (c, hashed(x)) for i, c, x in rows}))


def test_token_counts_do_not_travel_with_every_example(spark, monkeypatch):
    """Counts go to blocks of examples, so none are dealt by id; rows without id or tokens are judged as they are."""
    monkeypatch.setattr(bayes, "BLOCK_SIZE", 40, raising=False)
    examples = {i: (None if i % 7 == 0 else "abc"[i % 3], {i % 3, 10 + i % 5, 20 + i % 11} if i % 10 else set()) for i in range(200)}
    odd = [(None, None, [1, 10]), (1000, None, None)]
    schema = "id long, label string, tokens array<int>"
    found = bayes.predict(spark.createDataFrame([(i, c, sorted(x)) for i, (c, x) in examples.items()] + odd, schema))
    got = {r.id: r for r in found.collect()}
    largest = Counter(c for c, _ in examples.values() if c).most_common(1)[0][1]
    assert got.pop(None).score == pytest.approx(math.log(largest / sum(c is not None for c, _ in examples.values())))
    assert tuple(got.pop(1000)) == (1000, None, None, None)
    expected = plain_bayes(examples)
    assert {i: (r.label, r.predicted) for i, r in got.items()} == {i: v[:2] for i, v in expected.items()}
    assert all(r.score == pytest.approx(expected[i][2]) for i, r in got.items())
    assert "hashpartitioning(id#" not in found._jdf.queryExecution().executedPlan().toString()


def test_stored_examples_train_a_classifier(spark, small_dir, scratch):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import StringIndexer, VectorSlicer

    R.cuisine_predictions(spark, small_dir, f"{scratch}/out")
    examples = read_examples(spark, f"{scratch}/out/examples").dropna()
    assert examples.first().features.size == 2147483647
    common = [i for i, _ in Counter(int(i) for r in examples.collect() for i in r.features.indices).most_common(50)]
    sliced = VectorSlicer(inputCol="features", outputCol="common", indices=common).transform(examples)
    sliced = StringIndexer(inputCol="cuisine", outputCol="label").fit(sliced).transform(sliced)
    assert NaiveBayes(featuresCol="common").fit(sliced).numFeatures == 50


def test_records_keep_line_breaks_inside_quotes(spark, scratch):
    """Made-up fields with every kind of break, written to several files and read in splits of 64 bytes."""
    fields = [["a\nb", 'say "hi"\r\n\n', "plain"], ["x"], ["", ""], ["\n", "\r", '"'], ["long\n" * 60, "z"]] * 20
    rows = spark.createDataFrame([(f[0], f[1:]) for f in fields], "cuisine string, ingredients array<string>").repartition(3)
    rows.coalesce(1).select(F.to_json(F.collect_list(F.struct("*")).over(Window.partitionBy(F.lit(1)))).alias("value")).limit(1).write.text(f"{scratch}/json")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 64)
    try:
        got = [r.value for r in R.json_arrays_to_lines(spark, f"{scratch}/json", f"{scratch}/records").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    quoted = [",".join('"' + x.replace('"', '""') + '"' if set(x) & set(',"\r\n') else x for x in f) for f in fields]
    assert sorted(got) == sorted(quoted)


def plain_combinations(baskets: list[set[str]], least: float) -> dict[tuple, tuple[int, float]]:
    """Grow sets one ingredient at a time, keeping those that enough recipes hold."""
    n = len(baskets)
    single = {(i,): sum(i in b for b in baskets) for i in set().union(*baskets)}
    level = {s: c for s, c in single.items() if c >= least}
    names, found = sorted(s[0] for s in level), {}
    while level:
        grown = {}
        for items in level:
            holding = [b for b in baskets if b.issuperset(items)]
            for name in names:
                if name > items[-1] and (count := sum(name in b for b in holding)) >= least:
                    grown[*items, name] = count
        found |= grown
        level = grown
    return {s: (c, c / n / math.prod(single[i,] / n for i in s)) for s, c in found.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingredient_combinations(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = {r.id: {i for i in r.ingredients if i is not None} for r in read_table(spark, data_dir, RECIPE_DOCS).collect()}
    expected = plain_combinations(list(rows.values()), max(10, 0.01 * len(rows)))
    got = {tuple(r.ingredients): (r.n_recipes, r.lift) for r in R.ingredient_combinations(spark, data_dir).collect()}
    assert got.keys() == expected.keys() and all(got[s] == pytest.approx(expected[s]) for s in expected)


def test_ingredient_combinations_read_the_recipes_twice(spark, scratch, monkeypatch):
    """Made-up recipes with copies, repeats, nulls and empty lists: read to count ingredients and to find sets, no more."""
    lists = [["salt", "oil", None, "salt"], ["oil", "salt", "é"], [], [None], ["é", "salt", "oil", ""]] * 12
    rows = [(i, "x", x) for i, x in enumerate(lists)] + [(0, "x", lists[0]), (None, "x", ["salt"]), (99, "x", None)]
    spark.createDataFrame(rows, "id long, cuisine string, ingredients array<string>").write.parquet(f"{scratch}/recipe_docs.parquet")
    seen, read = spark.sparkContext.accumulator(0), R.distinct_recipes

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    with monkeypatch.context() as m:
        m.setattr(type(spark.range(0)), "persist", lambda df: df)
        m.setattr(R, "distinct_recipes", lambda *a: read(*a).mapInArrow(counted, "id long, cuisine string, ingredients array<string>"))
        found = {tuple(r.ingredients): (r.n_recipes, r.lift) for r in R.ingredient_combinations(spark, scratch).collect()}
    baskets = [{x for x in items if x is not None} for items in lists] + [{"salt"}, set()]
    expected = plain_combinations(baskets, 10)
    assert found.keys() == expected.keys() and all(found[s] == pytest.approx(expected[s]) for s in expected)
    assert seen.value == 2 * len(baskets)


@pytest.mark.parametrize("job", [R.ingredient_document_frequency, R.top_ingredients_per_cuisine], ids=lambda j: j.__name__)
def test_repeats_are_counted_inside_a_recipe(spark, tmp_path, job):
    """No task keeps a count for every recipe and ingredient: the recipes' ids are only used to drop copies."""
    rows = [(1, "x", ["salt", None, "oil", "salt"]), (1, "x", ["salt", None, "oil", "salt"]), (2, "x", ["salt"]), (3, None, ["oil", "oil"]), (4, "x", [])]
    spark.createDataFrame(rows, "id long, cuisine string, ingredients array<string>").write.parquet(f"{tmp_path}/recipe_docs.parquet")
    found = job(spark, str(tmp_path))
    expected = {
        "ingredient_document_frequency": {("salt", 2, 3), ("oil", 2, 3)},
        "top_ingredients_per_cuisine": {("x", 1, "salt", 2), ("x", 2, "oil", 1)},
    }
    assert {tuple(r) for r in found.collect()} == expected[job.__name__]
    keys = re.findall(r"keys=\[([^\]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("id#" in k and "ingredient#" in k for k in keys)
