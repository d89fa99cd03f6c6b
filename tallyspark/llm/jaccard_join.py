"""Groups of documents whose sets of word shingles are alike: an exact join in the metric space of Jaccard distances.

A shingle that only one set has can't be shared, so a set with more of those than it may lack has no close partner. They are
counted first, over a part of all hashes, and most documents are done then. For the rest every shingle is a pivot, and a
document lies nearest to the pivots it contains. Ties go to the rarer shingle, so its cell is that of its rarest one. Two sets
within the allowed distance share most of their shingles: of each set, only the share that the other may lack can come
before the first common one. So a document is replicated to that many cells beyond its own, and every close pair meets in
some cell, with enough shingles left after the one they meet at. In each cell the document whose shingles are the most common
becomes the centre and its distances to the others are measured. Such a document lies in the middle of its near copies: two of
them may be twice as far from each other as from it. That joins most groups, and documents already grouped aren't compared
again. A centre is done and leaves its cell. By the triangle inequality only documents at similar distances from the centre can
still be close.

Equal sets are one node throughout. A pair is first bounded by small sketches of both sets, which never
exclude a close pair, and then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.text import byte_texts
from tallyspark.session import materialize, scratch_tables

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
PAIRS_A_MEMBER = 16  # after the first centres, cells are split by centres while more comparisons than this are left for each document in them
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``size`` words, letters A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:i + count]) * _MIX
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed)


def odd_sketch(hashes: np.ndarray) -> bytes:
    """One bit for each remainder of the hashes, set if an odd number of them has it; about a bit a hash.

    Two sets differ in at least as many elements as their sketches differ in bits.
    """
    bits = max(64, 1 << int(len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_difference(a: bytes, b: bytes) -> int:
    """The least number of elements in which the sets of two sketches differ."""
    left, right = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(right) > len(left):  # the remainders of the longer sketch, folded
        right = right[:len(right) // 2] ^ right[len(right) // 2:]
    return int(np.bitwise_count(left ^ right).sum())


def _described(docs: DataFrame, size: int) -> DataFrame:
    """The size and digest of each document's set, and a shorter digest as ``key``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in byte_texts(batch.column("text")):
                found = shingle_set(text, size)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(_key(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(np.array(keys, np.uint64).view(np.int64))], ["doc_id", "n", "digest", "key"])

    return docs.mapInArrow(describe, "doc_id long, n long, digest binary, key long")


def _key(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes())


def _own_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """How many shingles only the set ``key`` has, among those with hashes below a bound.

    The bound takes in half as many again as a set may lack, enough to tell sets that share little.
    """
    bound = np.uint64(min(2 ** 64 - 1, 2 ** 64 * 3 * (100 - percent) // 200))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, drawn = [], []
            for text in byte_texts(batch.column("text")):
                found = shingle_set(text, size)
                drawn.append(found[:np.searchsorted(found, bound)])
                keys.append(_key(found))
            if drawn:
                repeated = np.repeat(np.array(keys, np.uint64), [len(part) for part in drawn])
                yield pa.RecordBatch.from_arrays([pa.array(repeated.view(np.int64)), pa.array(
                    np.concatenate(drawn).view(np.int64))], ["key", "shingle"])

    users = docs.select("text").mapInArrow(draw, "key long, shingle long").groupBy("shingle").agg(
        F.min("key").alias("key"), F.max("key").alias("other"))
    return users.where("key = other").groupBy("key").agg(F.count("*").alias("own"))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in byte_texts(batch.column("text")):
                found = shingle_set(text, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(found.tobytes())], pa.binary()),
                     pa.array([odd_sketch(found) if len(found) else b""], pa.binary()),
                     pa.array([found.view(np.int64)], pa.list_(pa.int64()))], ["digest", "sketch", "shingles"])

    return docs.mapInArrow(collect, "digest binary, sketch binary, shingles array<long>")


def _cells(sets: DataFrame, percent: int) -> DataFrame:
    """``pivot``, ``node`` and ``n`` for all cells of each node that may hold others.

    ``rest`` is how many shared shingles of the node are as common as the pivot or more, the pivot included. ``common`` is how
    many sets have a shingle of the node, on average.
    """
    entries = sets.select("node", "n", F.explode("shingles").alias("pivot"))
    shared = entries.groupBy("pivot").count().where("count > 1")
    ordered = entries.join(shared, "pivot").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("count", "pivot"))).alias("shared"), F.sum("count").alias("users"))
    # Shingles without another user come first in the order of rarity and need no cells.
    cells = F.expr(f"greatest(0, size(shared) + 1 - CAST(ceil({percent} * n / 100) AS INT))")
    common = F.expr("(n - size(shared) + users) / n")
    return ordered.select("node", "n", common.alias("common"), F.size("shared").alias("all"), F.posexplode(
        F.slice("shared", F.lit(1), cells))).select("col.pivot", "node", "n", "common", F.expr("`all` - pos").alias("rest"))


def _bounded(pairs: DataFrame) -> DataFrame:
    """Adds ``differ``, the least number of shingles that only one side of each pair has, by the sketches."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), strict=True)
            differ = pa.array([sketch_difference(a, b) for a, b in sketches], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("both"), differ],
                                             ["a", "b", "both", "differ"])

    return pairs.mapInArrow(bound, "a long, b long, both long, differ long")


def _measure(pairs: DataFrame, sets: DataFrame, percent: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bounds of the distance of each distinct pair ``a``, ``b``: ``low`` and ``high``, and whether it is ``close``.

    The bounds are equal wherever the sketches left it open whether a pair is close.
    """
    a, b = (sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
            for side in "ab")
    drawn = pairs.distinct().join(a, "a").join(b, "b").withColumn("both", F.expr("n_a + n_b"))
    bounded = keep(_bounded(drawn.select("a", "b", "both", "sketch_a", "sketch_b")))
    open_pair = F.expr(f"{100 - percent} * both >= {100 + percent} * differ")
    left, right = (sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared = bounded.where(open_pair).join(left, "a").join(right, "b").select(
        "a", "b", "both", F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("shared"))
    distance = F.expr("1 - shared / (both - shared)")
    exact = shared.select("a", "b", distance.alias("low"), distance.alias("high"),
                          F.expr(f"100 * shared >= {percent} * (both - shared)").alias("close"))
    apart = bounded.where(~open_pair).select("a", "b", F.expr("2 * differ / (both + differ)").alias("low"),
                                             F.lit(1.0).alias("high"), F.lit(False).alias("close"))
    return keep(exact.unionByName(apart))


def _may_be_close(percent: int, rounds: int) -> Column:
    """Whether sizes and distances to shared centres allow two members ``x`` and ``y`` of a cell to be close.

    If the cell's pivot is the first shingle they share, all others are among the ``rest`` of both.
    """
    allowed = F.expr(f"{100 + percent} * least(x.rest, y.rest) >= {percent} * (x.n + y.n)")
    radius = 1 - percent / 100 + 1e-9
    for i in range(rounds):
        allowed &= F.expr(f"x.low{i} - y.high{i} <= {radius} AND y.low{i} - x.high{i} <= {radius}")
    return allowed


def _close_groups(sets: DataFrame, percent: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node that is close to another."""
    members = keep(_cells(sets, percent))
    most = PAIRS_A_MEMBER * members.count()
    links, roots, rounds, before = None, sets.select("node", F.col("node").alias("root")).limit(0), 0, None
    while True:
        rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        # Of each cell that isn't one group yet, the members outside its largest group are compared with all others.
        sizes = rooted.groupBy("pivot", "root").count().groupBy("pivot").agg(
            F.max(F.struct("count", "root")).alias("largest"), F.sum("count").alias("members"), F.count("*").alias("groups"))
        rooted = keep(rooted.join(sizes.where("groups > 1"), "pivot").withColumn(
            "outside", F.col("root") != F.col("largest.root")).drop("largest", "groups"))
        left = rooted.where("outside").agg(F.sum("members")).first()[0] or 0
        last = left == 0 or (before is not None and (left <= most or 2 * left > before))
        outside = rooted.where("outside")
        if last:
            met = outside.alias("x").join(rooted.alias("y"), (F.col("x.pivot") == F.col("y.pivot"))
                                          & (F.col("x.root") != F.col("y.root")) & _may_be_close(percent, rounds))
            pairs = met.select(F.expr("least(x.node, y.node)").alias("a"), F.expr("greatest(x.node, y.node)").alias("b"))
        else:
            centres = outside.groupBy("pivot").agg(F.max(F.struct("common", "node"))["node"].alias("centre"))
            rooted = keep(rooted.join(centres, "pivot"))
            pairs = rooted.where("node <> centre").select(F.least("node", "centre").alias("a"),
                                                          F.greatest("node", "centre").alias("b"))
        measured = _measure(pairs, sets, percent, keep)
        close = measured.where("close").select("a", "b")
        links = close if links is None else links.union(close)
        roots = connected_components(links)
        if last:
            return roots
        at = measured.select("a", "b", F.col("low").alias(f"low{rounds}"), F.col("high").alias(f"high{rounds}"))
        members = keep(rooted.where("node <> centre").withColumns({"a": F.least("node", "centre"), "b": F.greatest("node", "centre")}).join(
            at, ["a", "b"], "left").fillna({f"low{rounds}": 0.0, f"high{rounds}": 0.0}).drop(
            "a", "b", "root", "members", "outside", "centre"))
        rounds, before = rounds + 1, left


def jaccard_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if they share at least ``percent`` of the distinct shingles that either has, and
    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included. NULL, empty and
    white-space texts have no shingles and no links. Rows without ``doc_id`` are left out; rows sharing one are
    each returned. Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).where("doc_id IS NOT NULL")
    with scratch_tables(docs.sparkSession) as keep:
        described = keep(_described(docs, size).withColumn("node", F.monotonically_increasing_id()))
        first = described.where("n > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "node"))["node"].alias("node"))
        nodes = keep(described.join(first.select("node"), "node", "left_semi"))
        linkable = keep(nodes.join(_own_shingles(docs, size, percent), "key", "left").where(
            f"100 * (n - coalesce(own, 0)) >= {percent} * n").select("doc_id", "digest", "node", "n"))
        texts = docs.join(linkable.select("doc_id").distinct(), "doc_id", "left_semi")
        sets = keep(_sets(texts, size).join(linkable.drop("doc_id"), "digest").dropDuplicates(["node"]).drop("digest"))
        roots = _close_groups(sets, percent, keep)
        rooted = nodes.select("digest", "doc_id", "node").join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node"))
        smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        groups = rooted.select("digest", "root").join(smallest, "root").drop("root")
        return materialize(described.select("doc_id", "n", "digest").join(groups, "digest", "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
