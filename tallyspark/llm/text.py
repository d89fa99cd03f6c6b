"""Helpers shared by the corpus operators: texts of Arrow batches as bytes, and word counts per document.

Words are runs of characters other than the six ASCII white-space characters. In UTF-8 none of those bytes occurs
inside a longer character, so ``bytes.split()`` cuts exactly these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def byte_texts(column) -> list[bytes]:
    """The strings of an Arrow column as UTF-8 bytes; NULL becomes the empty text."""
    return [b"" if value is None else value for value in column.cast(pa.large_binary()).to_pylist()]


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of each text (0 for NULL)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(text.split()) for text in byte_texts(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), sizes],
                                             ["doc_id", "source", "size"])

    return docs.select(docs["doc_id"].cast("long"), docs["source"].cast("string"), "text").mapInArrow(
        count, "doc_id long, source string, size long")
