"""Exact top-k search by inner product, selecting each query's k-th best score from histograms.

Queries are taken in blocks of bounded size. For a block, every task scores all of its vectors and returns only a
histogram of scores per query. The summed histogram tells in which bin the k-th best score lies; the next pass
splits that bin, until it is one score wide. A last pass keeps the vectors at or above it. No score list is ever
sorted or shuffled as a whole, and memory depends on the block and not on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize, new_run_dir

QUERY_BLOCK = 2048  # queries broadcast at once
SCALE = 256.0       # vector components become floor(SCALE * x)
BINS = 512          # histogram bins per query and pass
SCORE_CELLS = 1 << 22  # scores held at once in a task


def usable_vectors(vectors: DataFrame, scale: float = SCALE) -> DataFrame:
    """``vec_id``, integer ``vector`` and ``norm`` (its squared length) of vectors whose components are all finite."""
    parts = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(scale)).cast("double"))
    finite = F.forall(F.col("embedding"), lambda x: F.coalesce(
        ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf"))), F.lit(False)))
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
    return usable.select("vec_id", parts.alias("vector")).withColumn(
        "norm", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and rows of the batch's vectors, by length of vector."""
    column, ids = batch.column("vector"), batch.column("vec_id").to_numpy()
    lengths = pc.list_value_length(column).to_numpy()
    for length in np.unique(lengths):
        of = np.flatnonzero(lengths == length)
        yield ids[of], column.take(pa.array(of)).flatten().to_numpy().reshape(len(of), length)


class _Block:
    """A block of queries with the score interval still open for each: [low, low + BINS * 2**shift)."""

    def __init__(self, rows: list, shift: int, low: int, exact: type):
        self.ids = np.array([row["vec_id"] for row in rows])
        self.vectors = [np.array(row["vector"], exact) for row in rows]
        self.low = np.full(len(rows), low, np.int64)
        self.shift, self.exact = shift, exact

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Query positions, vector ids, scores (vectors by queries) and which of them count."""
        for ids, rows in _matrices(batch):
            of = np.array([i for i, q in enumerate(self.vectors) if len(q) == rows.shape[1]], np.int64)
            if not len(of):
                continue
            queries = np.stack([self.vectors[i] for i in of]).T
            step = max(1, SCORE_CELLS // len(of))
            for at in range(0, len(ids), step):
                scores = (rows[at:at + step].astype(self.exact) @ queries).astype(np.int64)
                yield of, ids[at:at + step], scores, ids[at:at + step, None] != self.ids[of]


def _histograms(vectors: DataFrame, block: _Block) -> DataFrame:
    """Vectors per query and bin of its open interval; bin ``BINS`` has all above it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.ids) * (BINS + 1), np.int64)
        for batch in batches:
            for of, _, scores, counts in block.scores(batch):
                bins = np.minimum((scores - block.low[of]) >> block.shift, BINS)
                counts &= bins >= 0
                total += np.bincount((bins + of * (BINS + 1))[counts], minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells // (BINS + 1)), pa.array(cells % (BINS + 1)),
                                          pa.array(total[cells])], ["query", "bin", "vectors"])

    return vectors.mapInArrow(count, "query long, bin long, vectors long").groupBy("query", "bin").agg(
        F.sum("vectors").alias("vectors"))


def _kth_bin(histogram: DataFrame, k: int) -> DataFrame:
    """The bin of each query in which its k-th best score lies; none if it has fewer candidates."""
    above = F.sum("vectors").over(Window.partitionBy("query").orderBy(F.desc("bin")))
    return histogram.withColumn("above", above).where(F.col("above") >= k).groupBy("query").agg(
        F.max("bin").alias("bin"))


def _best(vectors: DataFrame, block: _Block, k: int) -> DataFrame:
    """Every vector that can be among a query's k best; of equal scores at the limit, each task's smallest ids."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((3, 0), np.int64)
        for batch in batches:
            for of, ids, scores, counts in block.scores(batch):
                row, query = np.nonzero(counts & (scores >= block.low[of]))
                found = np.concatenate([found, [of[query], ids[row], scores[row, query]]], axis=1)
                found = found[:, np.lexsort((found[1], -found[2], found[0]))]
                first = np.searchsorted(found[0], found[0])
                found = found[:, np.arange(found.shape[1]) - first < k]
        yield pa.RecordBatch.from_arrays([pa.array(block.ids[found[0]], pa.int64()), *map(pa.array, found[1:])],
                                         ["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return vectors.mapInArrow(keep, "query_id long, vec_id long, score long").withColumn("rank", rank).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product to each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them. Equal scores rank by
    smaller ``vec_id``; a query is no candidate of its own, and gets fewer rows if there are fewer candidates.
    Vectors that are NULL or hold NULL or non-finite components take no part, nor do rows without ``vec_id``.
    Vectors of different lengths are not compared. Repeated rows are candidates each; as queries they count once.
    """
    spark = vectors.sparkSession
    usable = materialize(usable_vectors(vectors, scale))
    queries = materialize(usable.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    largest = usable.agg(F.max("norm")).first()[0] or 0.0
    if largest >= 2 ** 62:
        raise ValueError("vector components are too large for exact integer scores")
    # By Cauchy-Schwarz no sum of products exceeds this; it says which floating type multiplies exactly.
    bound = int(largest) + 1
    exact = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    shift = max(0, (2 * bound).bit_length() - BINS.bit_length() + 1)
    out, last = new_run_dir(spark, "top-k"), None
    while True:
        rest = queries if last is None else queries.where(F.col("vec_id") > last)
        rows = rest.orderBy("vec_id").limit(QUERY_BLOCK).collect()  # one block, at most QUERY_BLOCK vectors
        if not rows and last is not None:
            break
        block = _Block(rows, shift, -bound, exact)
        while rows:
            chosen = {r["query"]: r["bin"] for r in _kth_bin(_histograms(usable, block), k).collect()}
            bins = np.array([chosen.get(i, 0) for i in range(len(rows))])
            block.low = block.low + (bins << block.shift)
            if not block.shift:
                break
            block.shift = max(0, block.shift - BINS.bit_length() + 1)
        _best(usable, block, k).write.mode("append").parquet(out)
        if len(rows) < QUERY_BLOCK:
            break
        last = rows[-1]["vec_id"]
    return spark.read.parquet(out)
