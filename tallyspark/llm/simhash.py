"""Near-duplicates by SimHash: every pair of fingerprints within a few bits, found by comparing tiles.

A document's fingerprint has a bit set where more than half of its shingle hashes have it set. Distinct
fingerprints are grouped by the population counts of their four 16-bit quarters. If two fingerprints differ in at
most ``radius`` bits, these counts differ by at most ``radius`` in sum, so a tile of one group meets only tiles of
groups that near; every other pair of tiles is skipped without loss. The tiles that do meet are compared in full,
with exclusive-or and bit counts. Links join fingerprints into components; copies share their fingerprint's.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.text import byte_texts
from tallyspark.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TILE = 2048  # fingerprints compared with as many others at a time


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over its word shingles, letters A-Z in lower case; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = list(itertools.accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:n - 1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[-n:], strict=True)),
                         ">u8", n)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(n, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle) for text in byte_texts(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(
        compute, "doc_id long, fingerprint long")


def _forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indices of the pairs that join something new: enough of them to keep every component together."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    keep = []
    for i, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            keep.append(i)
    return np.array(keep, np.int64)


def _tiles(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints packed by the population counts of their quarters, at most ``TILE`` to a row."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", s).bitwiseAND(F.lit(0xFFFF))).cast("int")
              for s in (48, 32, 16, 0)]
    keyed = prints.select("fingerprint", F.array(*counts).alias("counts"))
    rows = keyed.groupBy("counts").count()
    # A group larger than a tile is dealt over as many tiles as it needs.
    dealt = keyed.join(rows, "counts").withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / TILE)))
    return dealt.groupBy("counts", "tile").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints differing in ``radius`` bits or fewer."""
    tiles = materialize(_tiles(prints))
    near = [step for step in itertools.product(range(-radius, radius + 1), repeat=4)
            if sum(map(abs, step)) <= radius and step >= (0, 0, 0, 0)]  # each pair of groups once
    steps = F.array(*[F.array(*map(F.lit, step)) for step in near])
    right = tiles.select(F.col("counts").alias("at"), F.col("tile").alias("other"), F.col("members").alias("others"))
    pairs = tiles.select("*", F.explode(steps).alias("step")).withColumn(
        "at", F.zip_with("counts", "step", lambda a, b: a + b)).join(right, "at")
    # Within one group, each pair of tiles meets once.
    pairs = pairs.where((F.col("at") != F.col("counts")) | (F.col("tile") <= F.col("other")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = (batch.column(c)[i].values.to_numpy() for c in ("members", "others"))
                left, right = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
                left, right = a[left], b[right]
                left, right = left[left != right], right[left != right]
                if len(left) > 1:
                    keep = _forest(left, right)
                    left, right = left[keep], right[keep]
                if len(left):
                    yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

    return pairs.select("members", "others").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id``, ``fingerprint`` in hexadecimal, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included. NULL, empty and
    white-space texts have fingerprint zero and link like any other. Rows without ``doc_id`` are left out; rows
    sharing one are each returned. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius)).select(
        F.col("node").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fingerprint", "root").join(smallest, "root").drop("root")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``, with all its columns."""
    kept = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select(
        F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi")
