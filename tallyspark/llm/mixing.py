"""Mixing sources to target weights by hash thresholds.

Each source has a target number of words. A document's hash decides whether the mix takes it, so the choice depends
neither on order nor on partitioning. Histograms of words per source and hash bucket show in which bucket a source's
budget ends; only that bucket is split again, until it holds one document. The thresholds then filter the
documents without sorting any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.text import word_sizes
from tallyspark.operators.batching import number_within
from tallyspark.session import materialize

WEIGHTS = (1, 2, 3)   # of the sources in order of name, repeating
MAX_REPEATS = 3       # a target stops at this many times its source's size
HASH_BITS = 60
BUCKET_BITS = 12      # each pass splits a bucket into 2**12


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_key``, ``source_size`` and ``target`` words of every source.

    The targets share out the size of all sources by weight. A target stops at ``max_repeats`` times its source's
    size, and the others share the excess by weight.
    """
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ordered = number_within(sources, [], [F.col("source_key") == "", F.col("source_key")])  # a NULL source has no key
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.pmod(F.col("row_no") - 1, F.lit(len(weights))).cast("int")
    weighted = materialize(ordered.select(
        "source_key", "source_size", F.get(cycle, turn).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most")))
    # The common rate of words per unit of weight rises until no further source reaches its limit.
    rate, stopped = 0.0, -1
    while True:
        free = F.col("weight") * F.lit(rate) < F.col("most")
        sums = weighted.agg(F.sum("source_size").alias("all"), F.count(F.when(~free, 1)).alias("stopped"),
                            F.sum(F.when(~free, F.col("most"))).alias("fixed"),
                            F.sum(F.when(free, F.col("weight"))).alias("weight")).first()
        if sums["stopped"] == stopped or not sums["weight"]:
            break
        stopped, rate = sums["stopped"], (sums["all"] - (sums["fixed"] or 0.0)) / sums["weight"]
    return weighted.select("source_key", "source_size", F.least(F.col("weight") * F.lit(rate), "most").alias("target"))


def _threshold(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source_key`` and ``below``: documents whose hash is smaller have about ``budget`` words together."""
    open_at, bits = budgets.select("source_key", "budget", F.lit(0).cast("long").alias("prefix")), HASH_BITS
    while True:
        inside = sized.join(open_at, "source_key").where(
            F.shiftright("hash", bits) == F.col("prefix")) if bits < HASH_BITS else sized.join(open_at, "source_key")
        bits -= BUCKET_BITS
        histogram = inside.groupBy("source_key", "budget", F.shiftright("hash", bits).alias("prefix")).agg(
            F.sum("size").alias("words"), F.count_distinct("hash").alias("docs") if bits == 0 else
            F.count(F.lit(1)).alias("docs"))
        up_to = F.sum("words").over(Window.partitionBy("source_key").orderBy("prefix"))
        ends = histogram.withColumn("left", F.col("budget") - (up_to - F.col("words"))).where(
            (F.col("left") >= 0) & (F.col("left") < F.col("words")))
        open_at = materialize(ends.select("source_key", F.col("left").alias("budget"), "prefix", "words", "docs"))
        if bits == 0 or (open_at.agg(F.max("docs")).first()[0] or 1) == 1:
            break
        open_at = open_at.select("source_key", "budget", "prefix")
    # The document on the boundary is taken if that comes nearer to the budget.
    taken = (F.col("budget") * 2 > F.col("words")).cast("long")
    return open_at.select("source_key", F.shiftleft(F.col("prefix") + taken, bits).alias("below"))


def mix_counts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``repeats``, ``taken``.

    Sizes are words. A source whose target is above its size has every document taken a whole number of times, and
    the rest of the target chosen by hash. Sources are ordered by code point, a NULL source last; it is a source
    of its own. NULL and empty texts have size 0. Rows without ``doc_id`` are left out; rows that share a ``doc_id`` are
    taken together.
    """
    sized = materialize(word_sizes(docs.where("doc_id IS NOT NULL")).select(
        "doc_id", "size", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("hash")))
    targets = materialize(source_targets(sized, weights, max_repeats).withColumn(
        "whole", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    below = _threshold(sized, targets.select("source_key", rest.alias("budget")))
    plan = targets.join(below, "source_key", "left")
    repeats = F.col("whole") + (F.col("hash") < F.coalesce("below", F.lit(0))).cast("long")
    return sized.join(plan, "source_key").withColumn("repeats", F.least(repeats, F.lit(max_repeats))).select(
        "doc_id", "size", "source_size", "target", "repeats", (F.col("repeats") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with all its columns."""
    counts = mix_counts(docs, weights, max_repeats).where("repeats > 0").groupBy("doc_id").agg(
        F.max("repeats").cast("int").alias("repeats"))
    copies = counts.select(F.col("doc_id").alias("copy_of"), F.explode(F.sequence(F.lit(1), "repeats")))
    return docs.join(copies, docs["doc_id"] == copies["copy_of"]).select(*[docs[c] for c in docs.columns])
