"""Token totals kept up to date by signed changes.

The store holds deltas, not documents: each batch of changes is counted, summed by source, language and tokenizer
version, and appended. Totals are the sum of all committed deltas, so a batch costs only its own documents. A batch
counts once however often it is applied: its deltas are written under a fresh attempt, and only one attempt per
batch, named in the commit table after its deltas are complete, is ever read.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How these vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for that pattern, which goes over it again and again.
_LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")
KEYS = ("source", "lang", "tokenizer")
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a rank file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenCounter:
    """Numbers of tokens of texts, of any length and with any run of white space."""

    def __init__(self, version: str, ranks: dict[bytes, int]):
        self.words = tiktoken.Encoding(version, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding(version, pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> int:
        """``SPLIT`` makes one piece of a run of white space, without its last character if more text follows."""
        count = start = 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            count += len(self.words.encode_ordinary(text[start:run.start()])) + len(self.whole.encode_ordinary(text[run.start():end]))
            start = end
        return count + len(self.words.encode_ordinary(text[start:]))


def signed_counts(changes: DataFrame, vocabulary: str) -> DataFrame:
    """Change in ``documents`` and ``tokens`` by source, language and tokenizer version.

    ``changes`` has ``text``, ``source``, ``lang``, ``change`` and ``old_tokens``. An ``insert`` adds the text's tokens, a
    ``delete`` takes them away. A ``revise`` counts the new text in place of ``old_tokens``, and leaves the number
    of documents. NULL texts have no tokens, a NULL ``old_tokens`` counts as 0, and other changes are an error. Repeated
    rows count each, an empty table changes nothing, and other columns are ignored.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    version = os.path.basename(vocabulary).rsplit(".", 1)[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = TokenCounter(version, ranks)
        for batch in batches:
            texts, kinds, old = (batch.column(c).to_pylist() for c in ("text", "change", "old_tokens"))
            tokens = [size(text) if text else 0 for text in texts]
            sign = [{"insert": 1, "delete": -1, "revise": 0}[kind] for kind in kinds]
            delta = [s * n if s else n - (o or 0) for s, n, o in zip(sign, tokens, old, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("lang"), pa.array(sign, pa.int64()),
                                              pa.array(delta, pa.int64())], ["source", "lang", "documents", "tokens"])

    counted = changes.select("text", F.col("source").cast("string"), F.col("lang").cast("string"), "change",
                             F.col("old_tokens").cast("long")).mapInArrow(
        count, "source string, lang string, documents long, tokens long")
    return counted.withColumn("tokenizer", F.lit(version)).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _commits(spark: SparkSession, store: str) -> DataFrame:
    """The attempt that counts for each committed batch."""
    try:
        return spark.read.schema("batch string, attempt string").parquet(f"{store}/commits").groupBy("batch").agg(
            F.min("attempt").alias("attempt"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "batch string, attempt string")


def apply_batch(changes: DataFrame, store: str, batch: str, vocabulary: str) -> bool:
    """Add a batch of changes to the totals in ``store``; False if the batch had been committed before."""
    spark = changes.sparkSession
    if not _commits(spark, store).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    named = {"batch": F.lit(batch), "attempt": F.lit(attempt)}
    signed_counts(changes, vocabulary).withColumns(named).write.mode("append").parquet(f"{store}/deltas")
    spark.range(1).select(*[c.alias(n) for n, c in named.items()]).write.mode("append").parquet(f"{store}/commits")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` by source, language and tokenizer version, without groups that are gone."""
    deltas = spark.read.schema(DELTAS).parquet(f"{store}/deltas").join(_commits(spark, store), ["batch", "attempt"])
    totals = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 OR tokens <> 0")
