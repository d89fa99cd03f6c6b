"""The corpus pipeline: from raw documents to packed training sequences.

``run`` applies the stages in order to the ``documents`` table of a folder. Every stage gets what the one before it kept,
written as Parquet under the session's shared checkpoint folder. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.exact_dedup import drop_exact_duplicates
from tallyspark.llm.langid import keep_identified, train
from tallyspark.llm.mixing import mix_documents
from tallyspark.llm.packing import pack
from tallyspark.llm.simhash import drop_near_duplicates
from tallyspark.session import materialize
from tallyspark.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language; the model learns from the labelled ones among them."""
    return keep_identified(docs, train(docs))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by SimHash."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that each source comes near its share of words."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns every document, in pieces where it is long, to a training sequence."""
    return pack(docs)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", remove_exact_duplicates),
    ("near deduplication", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
