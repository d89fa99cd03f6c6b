"""Content-defined anchors: cut a sequence's windows into ranges that equal text cuts alike wherever it stands.

Every window of a fixed length has one anchor, the gram in it with the smallest hash. The choice looks at nothing
outside the window, so equal windows in two documents have their anchor at the same place. Neighbouring windows mostly
share an anchor; such a run of windows is one range. A window can only repeat if its anchor's gram repeats, which
leaves the ranges of unrepeated grams out of any further comparison, without loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize, scratch_tables

RANGE_SCHEMA = "gram long, body long, doc_id long, anchor int, first int, last int"
_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_AT_BITS = np.uint64(28)    # order keys hold 36 bits of hash, then the position, so ties go to the left


class Ranges(NamedTuple):
    """Runs of windows with one anchor: windows start at ``first`` to ``last``; ``gram`` is the anchor's hash."""

    gram: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    def powers(of: int) -> np.ndarray:
        steps = np.full(1 << bits, of, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` units at each position, from running sums of a polynomial modulo 2**64."""
    powers, inverse = _powers(max(14, len(units).bit_length()))
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers[:len(units)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * inverse[:len(units) - gram + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchored_ranges(units: np.ndarray, window: int, gram: int) -> Ranges | None:
    """The ranges of all windows of a sequence of random-looking 64-bit units; None if it is shorter than a window."""
    if len(units) < window:
        return None
    hashes = gram_hashes(units, gram)
    least = (hashes >> _AT_BITS << _AT_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, spans = window - gram + 1, 1
    while 2 * spans <= width:  # minimum over 1, 2, 4, ... positions, then over the exact width
        least = np.minimum(least[:-spans], least[spans:])
        spans *= 2
    if width > spans:
        least = np.minimum(least[:spans - width], least[width - spans:])
    anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    anchor = anchor[first]
    return Ranges(hashes[anchor].view(np.int64), anchor, first, np.append(first[1:], len(least)) - 1)


def repeated_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges that may hold repeated windows, of a table as in ``RANGE_SCHEMA``; ``body`` is the hash of all its units.

    Adds ``copies``, how many ranges have the same body, ``first_doc``, the smallest document among them, and
    ``varied``, whether the gram also anchors other bodies. Only then can a window repeat without its whole range.
    Sums are combined before they are shuffled, so a passage found everywhere costs one row per task.
    """
    with scratch_tables(ranges.sparkSession) as write:
        ranges = write(ranges)
        # Keys are written before they are joined: Spark splits a hot key's rows only between two plain shuffles.
        grams = write(ranges.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"))
        ranges = write(ranges.join(grams, "gram", "left_semi"))
        bodies = write(ranges.groupBy("gram", "body").agg(
            F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc")))
        varied = write(bodies.groupBy("gram").agg((F.count(F.lit(1)) > 1).alias("varied")))
        bodies = write(bodies.join(varied, "gram").where("copies > 1 OR varied"))
        return materialize(ranges.join(bodies, ["gram", "body"]))


def with_lists(docs: DataFrame, rows: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """``docs`` joined by ``doc_id`` with its own ``rows``, as an array of structs named ``found``.

    A document's list is no longer than the document.
    """
    lists = rows.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct(*columns)).alias("found"))
    return docs.join(lists, docs["doc_id"] == lists["of"], how).drop("of")


def of_each_row(column, *fields: str) -> Iterator[list[np.ndarray]]:
    """The given fields of an Arrow column of struct arrays, row by row; a NULL row has none."""
    offsets, values = column.offsets.to_numpy(), column.values
    parts = [values.field(field).to_numpy(zero_copy_only=False) for field in fields]
    for a, b in itertools.pairwise(offsets.tolist()):
        yield [part[a:b] for part in parts]


def merged_spans(first: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal stretches covered by windows that start anywhere from ``first`` to ``last``."""
    order = np.argsort(first, kind="stable")
    first, ends = first[order].astype(np.int64), np.maximum.accumulate(last[order].astype(np.int64) + window)
    new = np.append(True, first[1:] > ends[:-1])[:len(first)]
    return first[new], ends[np.append(new[1:], True)[:len(first)]]
