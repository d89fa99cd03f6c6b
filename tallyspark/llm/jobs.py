"""Entry points of the corpus jobs: ``job(spark, base_dir) -> DataFrame`` over whole tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.divergence import source_divergence
from tallyspark.llm.exact_dedup import exact_duplicates
from tallyspark.llm.html_extract import main_texts
from tallyspark.llm.jaccard_join import jaccard_groups
from tallyspark.llm.langid import identify, train
from tallyspark.llm.mixing import mix_counts
from tallyspark.llm.packing import pack
from tallyspark.llm.simhash import near_duplicates
from tallyspark.llm.substring_dedup import remove_known_words
from tallyspark.llm.suffix_dedup import remove_repeated_bytes
from tallyspark.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, alignment_summary
from tallyspark.llm.token_counts import apply_batch, token_totals, vocabulary_path
from tallyspark.llm.topk import top_k
from tallyspark.session import new_run_dir
from tallyspark.sources.tables import read_table


def corpus_token_totals(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens and documents by source and language: all documents arrive as one batch of inserts in a new store."""
    store = new_run_dir(spark, "token-counts")
    inserts = read_table(spark, base_dir, "documents").withColumns(
        {"change": F.lit("insert"), "old_tokens": F.lit(None).cast("long")})
    apply_batch(inserts, store, "documents", vocabulary or vocabulary_path())
    return token_totals(spark, store)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector, by integer inner product."""
    return top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def corpus_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    return mix_counts(read_table(spark, base_dir, "documents")).drop("repeats")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training sequence and place of every document."""
    return pack(read_table(spark, base_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is 200-byte strings found elsewhere, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def known_words_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat 50-word sequences of smaller documents, and a digest of the rest."""
    return remove_known_words(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by a checksum of their id, is held out of training."""
    docs = read_table(spark, base_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    return identify(docs.select("doc_id", "held_out", "text"), train(docs.where("NOT held_out"))).drop("text")


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return main_texts(read_table(spark, base_dir, "pages"))


def overlapping_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share at least 80 % of their five-word shingles, directly or through others."""
    return jaccard_groups(read_table(spark, base_dir, "documents"))


def source_vocabulary_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence(read_table(spark, base_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    ``tokenizers`` is the folder of the tokenizer files; it defaults to the environment variable TOKENIZER_DIR.
    """
    return alignment_summary(read_table(spark, base_dir, "documents"), vocabulary_path(tokenizers, BYTE_TOKENIZER),
                             vocabulary_path(tokenizers, PIECE_TOKENIZER))
