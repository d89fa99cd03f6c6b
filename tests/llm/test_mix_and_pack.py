"""Mixing, packing, token totals and vector search."""

import base64
import math
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.mixing import mix_counts, mix_documents
from tallyspark.llm.packing import pack, pack_shard
from tallyspark.llm.token_counts import TokenCounter, apply_batch, token_totals, vocabulary_path
from tallyspark.llm.topk import top_k
from tests.llm.rows import corpus, empty


def _size(text):
    return len((text or "").encode().split())


def test_mix_comes_near_the_targets(spark):
    docs, rows = corpus(spark, 5, 400)
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += _size(text)
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [1, 2, 3, 1], strict=True))
    targets, left = {}, set(sizes)
    while left:  # share by weight; whoever gets too much stops and the rest share again
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in left)
        full = {s for s in left if rate * weights[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} if full else {s: rate * weights[s] for s in left}
        left = left - full if full else set()
    found = {r.doc_id: r for r in mix_counts(docs).collect()}
    assert len(found) == len(rows)
    taken, largest = Counter(), Counter()
    for doc_id, text, _, source, *_ in rows:
        row = found[doc_id]
        assert row["size"] == _size(text) and row.source_size == sizes[source]
        assert math.isclose(row.target, targets[source]) and row.taken <= 3 * row["size"]
        taken[source] += row.taken
        largest[source] = max(largest[source], row["size"])
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in sizes)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(_size(r.text) for r in mixed.collect()) == sum(taken.values())
    assert sorted(mix_counts(docs.repartition(3)).collect()) == sorted(found.values())


def test_packing_places_every_word_once_without_conflicts(spark):
    docs, rows = corpus(spark, 6, 300)
    plan = pack(docs, capacity=256, per_source=2).collect()
    texts, words, bins = {r[0]: r for r in rows}, defaultdict(list), defaultdict(list)
    for row in plan:
        words[row.doc_id].append((row.first_word, row.words))
        bins[row.bin_id].append(row)
    for doc_id, text, *_ in rows:
        spans = sorted(words[doc_id])
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) == _size(text)
    for held in bins.values():
        assert sum(r.words for r in held) <= 256 and sorted(r.place for r in held) == list(range(1, len(held) + 1))
        assert max(Counter(r.source for r in held).values()) <= 2
        assert max(Counter(" ".join((texts[r.doc_id][1] or "").encode().decode().split(" ")).strip()
                           for r in held if r.words).values(), default=1) == 1
    assert len(bins) <= 1.35 * sum(r.words for r in plan) / 256 + 60


def test_mix_and_pack_without_documents(spark):
    assert mix_counts(empty(spark)).collect() == pack(empty(spark)).collect() == []
    assert mix_documents(empty(spark)).collect() == []


def test_token_totals_follow_signed_changes_once_per_batch(spark, tmp_path):
    path, store = vocabulary_path(), str(tmp_path)
    columns = "doc_id long, text string, source string, lang string, change string, old_tokens long"
    first = [(1, "one two", "a", "en", "insert", None), (2, "three", "a", "en", "insert", None),
             (3, None, None, "de", "insert", None), (4, "gone", "b", None, "insert", None)]
    then = [(1, "one two", "a", "en", "delete", None), (2, "three four five", "a", "en", "revise", 1),
            (4, "gone", "b", None, "delete", None)]
    assert apply_batch(spark.createDataFrame(first, columns), store, "first", path)
    assert apply_batch(spark.createDataFrame(then, columns), store, "then", path)
    assert not apply_batch(spark.createDataFrame(then, columns), store, "then", path)
    name = os.path.basename(path).removesuffix(".tiktoken")
    assert sorted(map(tuple, token_totals(spark, store).collect()), key=str) == sorted(
        [("a", "en", name, 1, 3), (None, "de", name, 1, 0)], key=str)
    # An attempt that wrote its deltas and was lost before it committed counts for nothing.
    spark.read.parquet(f"{store}/deltas").withColumn("attempt", F.lit("lost")).write.mode("append").parquet(
        f"{store}/deltas")
    assert token_totals(spark, store).agg(F.sum("tokens")).first()[0] == 3


@pytest.mark.parametrize("scale,spread", [(256.0, 1.0), (256.0, 300.0), (4.0, 1.0)])
def test_top_k_equals_sorting_all_scores(spark, scale, spread):
    rng = random.Random(1)
    rows = [(i, [rng.uniform(-spread, spread) for _ in range(8)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 500)]  # many ties
    rows += [(500, None), (505, [1.0] * 7 + [None]), (510, [float("nan")] * 8), (515, [float("inf")] * 8), (520, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("norm", F.lit("x"))
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows if i < 500}
    expected = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)]
    found = top_k(vectors.repartition(4), F.col("vec_id") % 5 == 0, 7, scale)
    assert sorted(map(tuple, found.collect())) == expected
    assert top_k(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_long_white_space_has_the_same_tokens():
    counter = _counter()
    for space in (" ", "\n", "　", " \n"):
        for size in (9_999, 10_000, 10_001, 20_007):
            run = (space * size)[:size]
            for text in (run, f"a{run}", f"{run}b", f"one{run}two {run}\n.", f"x {run}1\t{run}"):
                assert counter(text) == len(counter.words.encode_ordinary(text))
    assert counter("a" + " " * 2_000_000 + "b") > 2


def _counter():
    with open(vocabulary_path(), "rb") as lines:
        return TokenCounter("v", {base64.b64decode(t): int(rank) for t, rank in map(bytes.split, lines)})


def _shard(rows):
    return pd.DataFrame([(i, source, 0, words, cluster, 0) for i, (source, words, cluster) in enumerate(rows)],
                        columns=["doc_id", "source", "first_word", "words", "cluster", "shard"])


def test_pieces_go_to_the_tightest_sequence_without_a_conflict():
    rng = random.Random(3)
    for capacity, limit in ((40, 2), (100, 3), (100, None)):
        rows = [(rng.choice("aaab"), rng.choice([0, 1, 5, 9, 17, 33, 40]), rng.randrange(60)) for _ in range(300)]
        packed = pack_shard(_shard(rows), capacity, limit)
        by_source = Counter(source for source, *_ in rows)
        sequences = -(-sum(words for _, words, _ in rows) // capacity)
        limits = {s: limit or max(4, math.ceil(1.5 * n / sequences)) for s, n in by_source.items()}
        held = defaultdict(list)
        for row in packed.itertuples():
            def room(bin_id):
                return capacity - sum(r.words for r in held[bin_id])

            open_to = [b for b in list(held) if room(b) >= row.words
                       and (not row.words or all(r.cluster != row.cluster for r in held[b]))
                       and sum(r.source == row.source for r in held[b]) < limits[row.source]]
            if open_to:
                assert row.bin_id in open_to and room(row.bin_id) == min(map(room, open_to))
            else:
                assert row.bin_id not in held
            held[row.bin_id].append(row)


def test_empty_texts_and_a_single_source_leave_no_room_unused():
    packed = pack_shard(_shard([("a", 100, i) for i in range(4000)] + [("a", 0, -1)] * 1000), 2048, None)
    assert packed["bin_id"].nunique() <= 205 and packed.groupby("bin_id")["words"].sum().min() > 0
