"""Laws of the upsert and the distributed row numbering, on rows built here (made up for the tests)."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.batching import number_within
from tallyspark.operators.upsert import first_per_key, merge_keyed, upsert_coalesce

SCHEMA = "k int, a int, b string, seq long"


def _table(df):
    return sorted(tuple(r) for r in df.select("k", "a", "b").collect())


def test_null_never_overwrites(spark):
    stored = spark.createDataFrame([(1, 1, "x")], "k int, a int, b string")
    batch = spark.createDataFrame([(1, 5, None, 1), (1, None, None, 2), (2, None, "y", 3)], SCHEMA)
    assert _table(upsert_coalesce(stored, batch, ["k"], "seq")) == [(1, 5, "x"), (2, None, "y")]


def test_empty_batch_changes_nothing(spark):
    stored = spark.createDataFrame([(1, 1, "x"), (2, None, "z")], "k int, a int, b string")
    empty = spark.createDataFrame([], SCHEMA)
    assert _table(upsert_coalesce(stored, empty, ["k"], "seq")) == _table(stored)


rows_strategy = st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 9)),
                                   st.one_of(st.none(), st.sampled_from(["p", "q", "r"]))), max_size=25)


@settings(max_examples=15, deadline=None)
@given(first=rows_strategy, second=rows_strategy)
def test_upsert_laws(spark, first, second):
    def frame(rows, offset):
        return spark.createDataFrame([(k, a, b, offset + i) for i, (k, a, b) in enumerate(rows)], SCHEMA)
    b1, b2 = frame(first, 0), frame(second, 1000)
    step = upsert_coalesce(upsert_coalesce(None, b1, ["k"], "seq"), b2, ["k"], "seq")
    once = upsert_coalesce(None, b1.unionByName(b2), ["k"], "seq")
    assert _table(step) == _table(once)
    twice = upsert_coalesce(step, b2, ["k"], "seq")
    assert _table(twice) == _table(step)
    shuffled = upsert_coalesce(None, b1.unionByName(b2).repartition(7), ["k"], "seq")
    assert _table(shuffled) == _table(once)
    # Row-by-row check: apply in seq order, NULL never overwrites.
    state = {}
    for k, a, b in list(first) + list(second):
        cur = state.setdefault(k, [None, None])
        cur[0] = a if a is not None else cur[0]
        cur[1] = b if b is not None else cur[1]
    assert _table(once) == sorted((k, a, b) for k, (a, b) in state.items())


def test_first_per_key_takes_whole_first_row(spark):
    df = spark.createDataFrame([(1, None, "late", 5), (1, 7, None, 2), (2, 1, "only", 9)], SCHEMA)
    assert _table(first_per_key(df, ["k"], "seq")) == [(1, 7, None), (2, 1, "only")]


def test_number_within_matches_row_number(spark):
    rnd = random.Random(7)
    # One hot group holds most rows, as a large team would.
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None]), f"id{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id string").repartition(5)
    got = number_within(df, ["g"], [F.col("id")]).select("g", "id", "row_no")
    w = Window.partitionBy("g").orderBy("id")
    expected = df.withColumn("row_no", F.row_number().over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_row_numbers_of_a_large_wide_input(spark):
    wide = spark.range(1_000_000, numPartitions=7).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("team"), F.xxhash64("id").alias("at"),
        F.col("id").cast("string").alias("extra"), F.repeat(F.lit("x"), 20).alias("more"))
    numbered = number_within(wide, ["team"], [F.col("at")])
    expected = F.row_number().over(Window.partitionBy("team").orderBy("at"))
    assert numbered.count() == 1_000_000
    assert numbered.withColumn("expected", expected).where("row_no <> expected").isEmpty()


def test_merge_keyed_keeps_stored_values_and_marks_absent_rows(spark):
    schema = "k string, part int, name string, flag int"
    stored = spark.createDataFrame([("a", 1, "old", 0), ("b", None, "kept", 0), ("c", 2, "gone", 0)], schema)
    batch = spark.createDataFrame([("a", 1, "new", 0), ("b", None, None, 0), (None, None, "added", 0)], schema)
    merged = merge_keyed(stored, batch, ["k", "part"], {"flag": -1})
    found = {r["k"]: (r["part"], r["name"], r["flag"], r["before"] and r["before"]["name"]) for r in merged.collect()}
    assert found == {"a": (1, "new", 0, "old"), "b": (None, "kept", 0, "kept"), "c": (2, "gone", -1, "gone"),
                     None: (None, "added", 0, None)}
    assert {r["before"] for r in merge_keyed(None, batch, ["k", "part"]).collect()} == {None}
