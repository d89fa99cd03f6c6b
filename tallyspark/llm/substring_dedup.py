"""Removing repeated word sequences by relative Lempel-Ziv parsing.

The corpus is its own reference: its windows of ``WINDOW`` words are cut into content-defined blocks (see ``anchors``),
and an index says which document is the first to hold each block. A document is parsed against the blocks of all
smaller documents. Blocks that follow each other there join into one factor, as long as it gets. At the ends of
factors, where only part of a block is known, windows are looked up one by one. The factors are the duplicate spans.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.anchors import (RANGE_SCHEMA, anchored_ranges, merged_spans, of_each_row, repeated_ranges,
                                    with_lists)
from tallyspark.llm.text import byte_texts
from tallyspark.session import materialize, scratch_tables

WINDOW = 50  # words
GRAM = 12    # words by which a window is anchored


class Words:
    """The words of a text, and any run of them as bytes."""

    def __init__(self, text: bytes):
        self.words = text.split()
        self.joined = b" ".join(self.words)
        self.starts = [0, *itertools.accumulate(len(word) + 1 for word in self.words)]

    def run(self, first: int, end: int) -> bytes:
        return self.joined[self.starts[first]:self.starts[end] - 1]


def reference_blocks(docs: DataFrame, window: int) -> DataFrame:
    """The anchored ranges of every text's words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text")), strict=True):
                words = Words(text)
                units = np.fromiter(map(xxhash.xxh3_64_intdigest, words.words), np.uint64, len(words.words))
                if (ranges := anchored_ranges(units, window, GRAM)) is None:
                    continue
                bodies = [xxhash.xxh3_64_intdigest(words.run(a, b + window)) for a, b in zip(
                    ranges.first.tolist(), ranges.last.tolist(), strict=True)]
                parts.append((ranges.gram, np.array(bodies, np.uint64).view(np.int64), np.full(len(bodies), doc_id),
                              *(x.astype(np.int32) for x in ranges[1:])))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)],
                                                 ["gram", "body", "doc_id", "anchor", "first", "last"])

    return docs.mapInArrow(cut, RANGE_SCHEMA)


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Every window of the partly known blocks, with a hash of its words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, hashes = [], [], []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text")),
                                           of_each_row(batch.column("found"), "first", "last"), strict=True):
                words = Words(text)
                for first, last in zip(*(x.tolist() for x in found), strict=True):
                    ids += [doc_id] * (last - first + 1)
                    starts += range(first, last + 1)
                    hashes += [xxhash.xxh3_128_digest(words.run(at, at + window)) for at in range(first, last + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array(ids, pa.int64()),
                                              pa.array(starts, pa.int32())], ["words", "doc_id", "first"])

    return texts.mapInArrow(cut, "words binary, doc_id long, first int")


def known_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window that also starts in a smaller document, as ranges of starts: ``doc_id``, ``first``, ``last``."""
    docs = docs.select(docs["doc_id"].cast("long"), "text").where("doc_id IS NOT NULL")
    blocks = repeated_ranges(reference_blocks(docs, window))
    partly = blocks.where("varied AND first_doc = doc_id")
    with scratch_tables(docs.sparkSession) as write:
        windows = write(_windows(with_lists(docs, partly, ["first", "last"]), window))
        index = write(windows.groupBy("words").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where(
            "first_doc < last_doc").drop("last_doc"))
        at_ends = windows.join(index, "words").where("first_doc < doc_id")
        return materialize(blocks.where("first_doc < doc_id").select("doc_id", "first", "last").union(
            at_ends.select("doc_id", "first", F.col("first").alias("last"))))


def remove_known_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What stays of each text: ``doc_id``, ``kept`` (words joined by one space), ``n_words``, ``n_removed``, ``spans``.

    ``spans`` are the duplicate spans, as first word and number of words. A sequence stays in the smallest document
    that has it. Windows never cross documents, and are judged on the texts as they came. A NULL text has no words.
    Rows without ``doc_id`` are left out; rows repeated in full are one document and keep the same words.
    """
    known = known_windows(docs, window)
    schema = "doc_id long, kept string, n_words long, n_removed long, spans array<struct<first: long, words: long>>"
    span = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, found in zip(byte_texts(batch.column("text")), of_each_row(batch.column("found"), "first", "last"),
                                   strict=True):
                words = text.split()
                starts, ends = (x.tolist() for x in merged_spans(*found, window))
                rest = [w for a, b in zip([0, *ends], [*starts, None], strict=True) for w in words[a:b]]
                kept.append(b" ".join(rest).decode())
                sizes.append(len(words))
                removed.append(len(words) - len(rest))
                spans.append([{"first": a, "words": b - a} for a, b in zip(starts, ends, strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), *(
                pa.array(x, pa.int64()) for x in (sizes, removed)), pa.array(spans, span)],
                ["doc_id", "kept", "n_words", "n_removed", "spans"])

    whole = docs.select(docs["doc_id"].cast("long"), "text").where("doc_id IS NOT NULL")
    return with_lists(whole, known, ["first", "last"], "left").mapInArrow(cut, schema)
