"""Best-fit packing of documents into training sequences, under conflicts.

A sequence (bin) holds up to ``capacity`` words. It never holds two texts of one duplicate cluster, nor many more
documents of one source than the source's share of all documents. Texts without words are no copies of each other. Bins are kept in order of the room left, each with a bitmap of its sources and one
of its clusters; a document goes into the fullest bin that has room for it, and if the bitmaps forbid that, the
search continues with the next fuller-to-emptier bin until one is compatible.

Documents are dealt by hash over shards of bounded size, which are packed in parallel. Only sizes and keys are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import byte_texts
from tallyspark.session import materialize

CAPACITY = 2048         # words in a training sequence
PER_SOURCE = 4          # documents of one source that a sequence may hold whatever the source's share
OVER_SHARE = 1.5        # documents of one source in a sequence at most, against its share of an average one
SHARD_PIECES = 5_000    # pieces packed together
SCHEMA = "bin_id long, place int, doc_id long, source string, first_word long, words long"


def pieces(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every document cut into pieces of at most ``capacity`` words; ``cluster`` is the hash of the whole word sequence."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, starts, sizes, clusters = [], [], [], []
            for i, text in enumerate(byte_texts(batch.column("text"))):
                words = text.split()
                cluster = xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1
                for start in range(0, max(1, len(words)), capacity):
                    of.append(i)
                    starts.append(start)
                    sizes.append(min(capacity, len(words) - start))
                    clusters.append(cluster)
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("source").take(of),
                 *(pa.array(x, pa.int64()) for x in (starts, sizes, clusters))],
                ["doc_id", "source", "first_word", "words", "cluster"])

    return docs.select(docs["doc_id"].cast("long"), docs["source"].cast("string"), "text").mapInArrow(
        cut, "doc_id long, source string, first_word long, words long, cluster long")


class Bins:
    """Open bins by the room they have left."""

    def __init__(self, capacity: int, limits: list[int]):
        """``limits``: documents of each source that a bin may hold."""
        self.capacity, self.limits = capacity, limits
        self.offsets = [0, *accumulate(limits)]
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # bit r is set if some bin has room r
        self.sources: list[int] = []   # per bin, as many bits a source as its limit: as many are set as it has documents there
        self.clusters: list[int] = []
        self.filled: list[int] = []    # pieces per bin

    def place(self, words: int, source: int, member: int) -> tuple[int, int]:
        """Bin and place in it for a piece: the tightest bin without a conflict, or a new one.

        ``member`` is the bit of the piece's duplicate cluster, 0 if it has no duplicate here.
        """
        full = 1 << (self.offsets[source + 1] - 1)
        ahead = self.rooms >> words
        room = words
        while ahead:
            step = (ahead & -ahead).bit_length() - 1
            room, ahead = room + step, ahead >> step
            for i, bin_id in enumerate(self.by_room[room]):
                if not self.sources[bin_id] & full and not self.clusters[bin_id] & member:
                    self.by_room[room][i] = self.by_room[room][-1]
                    self.by_room[room].pop()
                    if not self.by_room[room]:
                        self.rooms &= ~(1 << room)
                    return self._fill(bin_id, room - words, source, member)
            room, ahead = room + 1, ahead >> 1
        self.sources.append(0)
        self.clusters.append(0)
        self.filled.append(0)
        return self._fill(len(self.filled) - 1, self.capacity - words, source, member)

    def _fill(self, bin_id: int, room: int, source: int, member: int) -> tuple[int, int]:
        own = self.sources[bin_id] >> self.offsets[source] & ((1 << self.limits[source]) - 1)
        self.sources[bin_id] |= (own + 1) << self.offsets[source]  # 0, 1, 11, 111: the next bit up
        self.clusters[bin_id] |= member
        self.by_room[room].append(bin_id)
        self.rooms |= 1 << room
        self.filled[bin_id] += 1
        return bin_id, self.filled[bin_id]


def source_limits(sources: np.ndarray, words: int, capacity: int) -> list[int]:
    """Pieces of each source that a sequence may hold, by the source's share of all; ``words`` is their total."""
    sequences = max(1, -(-words // capacity))
    return np.maximum(PER_SOURCE, np.ceil(OVER_SHARE * np.bincount(sources) / sequences)).astype(int).tolist()


def pack_shard(shard: pd.DataFrame, capacity: int, per_source: int | None) -> pd.DataFrame:
    """Pack the pieces of one shard, largest first."""
    shard = shard.sort_values(["words", "doc_id", "first_word"], ascending=[False, True, True], kind="stable")
    sources, clusters = pd.factorize(shard["source"].fillna("\0"))[0], pd.factorize(shard["cluster"])[0]
    counts = pd.Series(clusters[shard["words"] > 0]).value_counts()
    bits = {cluster: 1 << i for i, cluster in enumerate(counts.index[counts > 1])}  # only these can conflict
    limits = source_limits(sources, int(shard["words"].sum()), capacity)
    bins = Bins(capacity, [per_source] * len(limits) if per_source else limits)
    placed = [bins.place(words, source, bits.get(cluster, 0) if words else 0) for words, source, cluster in zip(
        shard["words"].tolist(), sources.tolist(), clusters.tolist(), strict=True)]
    return shard.assign(bin_id=shard["shard"] * 2**32 + [b for b, _ in placed], place=[p for _, p in placed])


def pack(docs: DataFrame, capacity: int = CAPACITY, per_source: int | None = None) -> DataFrame:
    """The packing plan: ``bin_id``, ``place`` in it from 1, ``doc_id``, ``source``, ``first_word`` and ``words``.

    Every word of every document is in exactly one sequence. A text longer than ``capacity`` is cut into pieces;
    NULL and empty texts take a place with 0 words. Rows that share a ``doc_id`` or have none are packed each; equal texts,
    also of one ``doc_id``, never share a sequence. A NULL source is a source of its own. ``per_source`` sets one limit of
    documents of a source in a sequence; without it the limit follows the source's share.
    """
    cut = materialize(pieces(docs, capacity))
    shards = max(1, -(-cut.count() // SHARD_PIECES))
    dealt = cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "first_word"), F.lit(shards)))
    columns = [field.split()[0] for field in SCHEMA.split(", ")]
    return dealt.groupBy("shard").applyInPandas(
        lambda shard: pack_shard(shard, capacity, per_source)[columns], SCHEMA)
