"""Properties over generated inputs: distance symmetry and record round trips."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.functions.records import join_record, split_quoted
from tabflow.functions.vectors import euclidean_distance

vectors = st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=0, max_size=6)
fields = st.lists(st.text(alphabet=st.sampled_from(list('ab ,"é😀')), max_size=6), min_size=1, max_size=5)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(vectors, vectors), min_size=20, max_size=20))
def test_distance_is_symmetric(spark, pairs):
    df = spark.createDataFrame(pairs, "x array<double>, y array<double>")
    rows = df.select(euclidean_distance("x", "y").alias("a"), euclidean_distance("y", "x").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


@settings(max_examples=1, deadline=None)
@given(st.lists(fields, min_size=30, max_size=30))
def test_joined_records_split_back(spark, records):
    df = spark.createDataFrame([(r,) for r in records], "f array<string>")
    back = df.select("f", split_quoted(join_record(F.col("f"))).alias("g")).collect()
    assert all(r.f == r.g for r in back)
