"""Exact deduplication by merging sorted runs of text digests in a tree.

Two texts are equal when they are identical after deleting ASCII white space. Every task turns its documents into
sorted runs of digests, one run per digest range, in which each digest is already reduced to its best document.
The runs of a range then meet in rounds: each round merges up to ``FAN_IN`` neighbouring runs into one, so a text
with any number of copies costs one entry per run and never gathers in one task. Entries merge only if the whole
SHA-256 digest and the length of the normalised text agree, not just the word they are sorted by.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import byte_texts
from tallyspark.session import materialize

WHITE_SPACE = b" \t\n\v\f\r"
FAN_IN = 16            # runs merged into one per round
RUN_ENTRIES = 65_536   # documents a task gathers before it writes out its runs
RANGE_ENTRIES = 100_000  # digests a range should hold at the end, which bounds the last merge

#: One entry of a run: the digest as four big-endian words, the normalised length, and the best document so far.
ENTRY = np.dtype([("d0", ">u8"), ("d1", ">u8"), ("d2", ">u8"), ("d3", ">u8"), ("length", "<i8"),
                  ("chars", "<i8"), ("doc_id", "<i8"), ("copies", "<i8")])
SAME = ("d0", "d1", "d2", "d3", "length")


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """One sorted run of several: equal digests become one entry with the most characters, then the smallest id."""
    entries = np.concatenate(runs)
    order = np.lexsort((entries["doc_id"], -entries["chars"], entries["length"], entries["d3"], entries["d2"],
                        entries["d1"], entries["d0"]))
    entries = entries[order]
    first = np.ones(len(entries), bool)
    first[1:] = np.any([entries[c][1:] != entries[c][:-1] for c in SAME], axis=0)
    starts = np.flatnonzero(first)
    merged = entries[starts]
    merged["copies"] = np.add.reduceat(entries["copies"], starts) if len(starts) else merged["copies"]
    return merged


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, SHA-256 ``digest`` and ``length`` of the normalised text, and ``chars`` of the original."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.translate(None, WHITE_SPACE) for text in byte_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                 pa.array([len(text) for text in texts], pa.int64()),
                 pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64())],
                ["doc_id", "digest", "length", "chars"])

    return docs.select(docs["doc_id"].cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(
        digest, "doc_id long, digest binary, length long, chars long")


def _first_runs(digests: DataFrame, ranges: int) -> DataFrame:
    def write(run: int, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Ranges cut the 32 top bits of the digest evenly; entries are sorted, so each range is one slice.
        of = (entries["d0"] >> np.uint64(32)).astype(np.int64) * ranges >> 32
        cuts = np.flatnonzero(np.diff(of, prepend=-1))
        parts = [entries[a:b].tobytes() for a, b in itertools.pairwise([*cuts, len(entries)])]
        yield pa.RecordBatch.from_arrays([pa.array(of[cuts]), pa.array([run] * len(parts), pa.int64()),
                                          pa.array(parts, pa.binary())], ["range", "run", "entries"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = TaskContext.get().partitionId(), None
        for batch in batches:
            new = np.zeros(batch.num_rows, ENTRY)
            words = np.frombuffer(b"".join(batch.column("digest").to_pylist()), ">u8").reshape(-1, 4)
            for i in range(4):
                new[f"d{i}"] = words[:, i]
            for name in ("length", "chars", "doc_id"):
                new[name] = batch.column(name).to_numpy(zero_copy_only=False)
            new["copies"] = 1
            held = merge_runs([new] if held is None else [held, new])
            if len(held) >= RUN_ENTRIES:
                yield from write(run, held)
                held = None
        if held is not None and len(held):
            yield from write(run, held)

    return digests.mapInArrow(cut, "range long, run long, entries binary")


def merge_digests(digests: DataFrame) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id``, ``group_size``."""
    spark = digests.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-digests.count() // RANGE_ENTRIES))
    runs = _first_runs(digests, ranges)
    width = digests.rdd.getNumPartitions()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged = merge_runs([np.frombuffer(entries, ENTRY) for entries in group["entries"]])
        return pd.DataFrame({"range": group["range"].iloc[:1], "run": group["run"].iloc[:1] // FAN_IN,
                             "entries": [merged.tobytes()]})

    while True:  # at least one round, which also joins the runs that one task wrote in turn
        runs = runs.groupBy("range", F.floor(F.col("run") / FAN_IN).alias("next")).applyInPandas(
            lambda _, group: merge(group), "range long, run long, entries binary")
        width = -(-width // FAN_IN)
        if width <= 1:
            break

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("entries").to_pylist():
                entries = np.frombuffer(packed, ENTRY)
                words = np.stack([entries[f"d{i}"] for i in range(4)], axis=1).astype(">u8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.tobytes() for row in words], pa.binary()),
                     *(pa.array(entries[c].astype(np.int64)) for c in ("length", "doc_id", "copies"))],
                    ["digest", "length", "keep_id", "group_size"])

    return runs.mapInArrow(unpack, "digest binary, length long, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the one with the most characters stays, then the smallest ``doc_id``. A NULL text counts as
    empty, so all empty texts are one group. Rows without ``doc_id`` cannot be named and are left out; rows that
    share a ``doc_id`` share one fate. Other columns of ``docs`` are ignored.
    """
    digests = materialize(text_digests(docs))
    found = digests.join(merge_digests(digests), ["digest", "length"])
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi")
