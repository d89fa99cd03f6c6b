"""Removing repeated byte strings, decided by suffix sorting.

Every byte covered by a ``WINDOW``-byte string that also starts somewhere else goes. Windows are cut into
content-defined ranges (see ``anchors``). A range whose whole text recurs is settled at once. What remains are the
edges of repeated passages. There, blocks of ``BLOCK`` neighbouring windows are gathered by the bytes they all share;
these become one symbol, so that a window of 200 bytes is 16 symbols long. Sorting the suffixes of many such short
strings at a time puts equal windows side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.anchors import (RANGE_SCHEMA, anchored_ranges, merged_spans, of_each_row, repeated_ranges,
                                    with_lists)
from tallyspark.llm.suffix_array import suffix_array
from tallyspark.llm.text import byte_texts
from tallyspark.session import materialize, scratch_tables

WINDOW = 200   # bytes
GRAM = 32      # bytes by which a window is anchored
BLOCK = 16     # neighbouring windows settled together
SORTED = 2_000  # strings whose suffixes are sorted together, unless one core has more
CROWD = 4_096  # distinct strings around one core from which on windows are compared by hash, across tasks

_UNITS = np.array([xxhash.xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64)


def byte_ranges(docs: DataFrame, window: int) -> DataFrame:
    """The anchored ranges of every text's bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text")), strict=True):
                if (ranges := anchored_ranges(_UNITS[np.frombuffer(text, np.uint8)], window, GRAM)) is None:
                    continue
                bodies = [xxhash.xxh3_64_intdigest(text[a:b + window]) for a, b in zip(
                    ranges.first.tolist(), ranges.last.tolist(), strict=True)]
                parts.append((ranges.gram, np.array(bodies, np.uint64).view(np.int64), np.full(len(bodies), doc_id),
                              *(x.astype(np.int32) for x in ranges[1:])))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)],
                                                 ["gram", "body", "doc_id", "anchor", "first", "last"])

    return docs.mapInArrow(cut, RANGE_SCHEMA)


def _blocks(texts: DataFrame, window: int) -> DataFrame:
    """Blocks of the open ranges: hash of the ``core`` all its windows share, the bytes on its ``left`` and ``right``."""
    core_length = window - BLOCK + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text")),
                                           of_each_row(batch.column("found"), "anchor", "first", "last"), strict=True):
                for anchor, first, last in zip(*(x.tolist() for x in found), strict=True):
                    # Blocks are counted from the anchor, so equal windows fall into equal blocks.
                    for edge in range(anchor - (anchor - first) // BLOCK * BLOCK, last + BLOCK, BLOCK):
                        low, high, end = max(first, edge - BLOCK + 1), min(last, edge), edge + core_length
                        rows.append((xxhash.xxh3_128_digest(text[edge:end]), text[low:edge], text[end:high + window],
                                     doc_id, low))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (
                        pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int32()), strict=True)],
                    ["core", "left", "right", "doc_id", "low"])

    return texts.mapInArrow(cut, "core binary, left binary, right binary, doc_id long, low int")


def repeated_starts(strings: list[tuple[bytes, bytes, bytes]]) -> list[np.ndarray]:
    """For strings (core, left, right), the offsets at which a window starts that also starts in another string."""
    cores = {core: i for i, core in enumerate(dict.fromkeys(core for core, *_ in strings))}
    text = np.frombuffer(b"".join(left + b"\0" + right + b"\0" for _, left, right in strings), np.uint8) + np.int64(2)
    ends = np.cumsum([len(left) + len(right) + 2 for _, left, right in strings])
    begins = np.append(0, ends[:-1])
    text[ends - 1] = 1  # below every byte
    text[begins + [len(left) for _, left, _ in strings]] = [258 + cores[core] for core, *_ in strings]
    order = suffix_array(text)
    windows = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(BLOCK, np.int64)), BLOCK)[order]
    same = (windows[1:] == windows[:-1]).all(axis=1)
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [np.flatnonzero(repeated[a:b - BLOCK]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]


def _settled(strings: DataFrame) -> DataFrame:
    """Repeated windows ``doc_id``, ``first`` of strings that arrive sorted by core."""
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        starts = repeated_starts([row[:3] for row in rows])
        ids = np.repeat([row[3] for row in rows], [len(x) for x in starts])
        first = np.concatenate([x + row[4] for x, row in zip(starts, rows, strict=True)])
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(first, pa.int32())], ["doc_id", "first"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("core", "left", "right", "doc_id", "low")), strict=True):
                if len(held) >= SORTED and row[0] != held[-1][0]:
                    yield settle(held)
                    held = []
                held.append(row)
        if held:
            yield settle(held)

    return strings.mapInArrow(sort, "doc_id long, first int")


def _crowded(strings: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The same for cores with any number of strings: windows meet by their own bytes."""
    rows = strings.select("core", "doc_id", "low", "left", "right", F.explode(F.sequence(
        F.lit(0), F.length("left") + F.length("right") - (BLOCK - 1))).alias("skip"))
    ahead = F.length("left") - F.col("skip")
    rows = write(rows.select("core", ahead.alias("ahead"), F.concat(
        F.expr("substring(left, skip + 1)"), F.substring("right", F.lit(1), F.lit(BLOCK - 1) - ahead)).alias("around"),
        "doc_id", (F.col("low") + F.col("skip")).alias("first")))
    keys = ["core", "ahead", "around"]
    repeated = write(rows.groupBy(*keys).count().where("count > 1"))
    return rows.join(repeated, keys, "left_semi").select("doc_id", "first")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every repeated window, as ranges of starts: ``doc_id``, ``first``, ``last``."""
    docs = docs.select(docs["doc_id"].cast("long"), "text").where("doc_id IS NOT NULL")
    ranges = repeated_ranges(byte_ranges(docs, window))
    unsettled = ranges.where("varied AND first_doc = doc_id")
    keys = ["core", "left", "right"]
    with scratch_tables(docs.sparkSession) as write:
        blocks = write(_blocks(with_lists(docs, unsettled, ["anchor", "first", "last"]), window))
        strings = write(blocks.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "low")).alias("at")).select(
            *keys, "copies", "at.*"))
        whole = blocks.join(strings.where("copies > 1").select(*keys), keys, "left_semi")
        crowds = write(strings.groupBy("core").agg(F.count(F.lit(1)).alias("around")).where("around > 1"))
        varied = write(strings.join(crowds, "core"))
        by_core = varied.where(F.col("around") <= CROWD).repartition("core").sortWithinPartitions("core")
        windows = _settled(by_core).union(_crowded(varied.where(F.col("around") > CROWD), write))
        last = F.col("low") + F.length("left") + F.length("right") - (BLOCK - 1)
        return materialize(ranges.where("copies > 1").select("doc_id", "first", "last").union(
            whole.select("doc_id", F.col("low").alias("first"), last.alias("last"))).union(
            windows.select("doc_id", "first", F.col("first").alias("last"))))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What stays of each text: ``doc_id``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Windows never cross documents, and are judged on the texts as they came. NULL counts as empty. Rows without
    ``doc_id`` are left out; a fully repeated row counts as another document with the same text.
    """
    spans = repeated_spans(docs, window)
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, found in zip(byte_texts(batch.column("text")), of_each_row(batch.column("found"), "first", "last"),
                                   strict=True):
                starts, ends = merged_spans(*found, window)
                kept.append(b"".join(text[a:b] for a, b in zip(
                    [0, *ends.tolist()], [*starts.tolist(), None], strict=True)))
                sizes.append(len(text))
                spans.append(len(starts))
            removed = [size - len(rest) for size, rest in zip(sizes, kept, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *(
                    pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    whole = docs.select(docs["doc_id"].cast("long"), "text").where("doc_id IS NOT NULL")
    return with_lists(whole, spans, ["first", "last"], "left").mapInArrow(cut, schema)
