"""How far the sources of each language differ in their use of words, and which words set a source apart.

Word counts come from exact sparse vectors over the vocabulary of each language, summed by source. Documents that are read
together are merged first, so that a vectorizer meets a term a few times instead of at every use. All sources are
compared pairwise without filling in the words that one of them lacks: such a word has the same probability throughout a
source, so its share of the sum follows from the number of such words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.text import byte_texts
from tallyspark.session import materialize, new_run_dir, scratch_tables

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
PARTS = 1_000_000_000  # probabilities are whole billionths
MOST_TERMS = 250_000  # terms of one vectorizer, whose vocabulary the driver and every executor hold
SAMPLE = 64  # one in so many terms, chosen by hash, tells how large the vocabularies will be
LARGEST = 2 ** 31 - 1
#: Letters A-Z in lower case and a space for every other ASCII character; bytes of longer characters stay.
_SPACED = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(256))

#: Independent statement for DuckDB over the table ``documents``, filling in every word of every source.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
vocabulary AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
sizes AS (SELECT lang, count(term)::HUGEINT AS v, coalesce(sum(n), 0)::HUGEINT AS total
          FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN vocabulary USING (lang) GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN vocabulary USING (lang, term) GROUP BY ALL),
dense AS (SELECT g.lang, g.source, a.term, coalesce(c.n, 0) AS n, a.n AS lang_n
          FROM groups g JOIN vocabulary a USING (lang) LEFT JOIN counts c USING (lang, source, term)),
p AS (SELECT lang, source, term, dense.n, 1 + (1000000000 * (lang_n + 1)) // (total + v) AS q,
             1 + (1000000000 * (dense.n + 1)) // (sum(dense.n) OVER (PARTITION BY lang, source)::HUGEINT + v) AS p
      FROM dense JOIN sizes USING (lang)),
pairs AS (SELECT lang, a.source, 'pair' AS part, b.source AS item, ((a.p - b.p) * (a.p - b.p)) // b.p AS f
          FROM p a JOIN p b USING (lang, term) WHERE a.source <> b.source),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(f), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (((p - q) * (p - q)) // q)::BIGINT FROM p WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""


def _merged(document: np.ndarray, code: np.ndarray, source: np.ndarray, least_documents: int) -> tuple[np.ndarray, ...]:
    """Fewer rows that say the same of a batch: ``row`` and ``code`` of every entry, then ``source`` and ``times`` of every row.

    The first ``least_documents`` rows have no source (-1) and 0 ``times``; the n-th holds the terms of n documents or more. All
    others give the counts of one source: a term used 5 times stands in the source's rows of 4 ``times`` and of 1.
    """
    by_source = np.argsort(source, kind="stable")
    place = np.empty_like(by_source)
    place[by_source] = np.arange(len(source))
    uses = np.sort(code * np.int64(len(source)) + place[document])
    first = np.flatnonzero(np.diff(uses, prepend=-1))
    term, document = np.divmod(uses[first], len(source))
    documents, origin = np.bincount(term), source[by_source][document]
    starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(origin, prepend=-1) != 0))
    counts = np.add.reduceat(np.diff(first, append=len(uses)), starts) if len(starts) else starts
    term, origin, sources = term[starts], origin[starts], source.max() + 1
    digits = int(counts.max(initial=0)).bit_length()
    common = [np.flatnonzero(documents > n) for n in range(least_documents)]
    digit = [np.flatnonzero(counts >> n & 1) for n in range(digits)]
    return (np.concatenate([np.full(len(terms), n) for n, terms in enumerate(common)]
                           + [least_documents + n * sources + origin[at] for n, at in enumerate(digit)]),
            np.concatenate(common + [term[at] for at in digit]),
            np.concatenate([np.full(least_documents, -1), np.tile(np.arange(sources), digits)]),
            np.concatenate([np.zeros(least_documents, np.int64), np.repeat(1 << np.arange(digits), sources)]))


def _dealt(docs: DataFrame, parts: int, taken: int, least_documents: int = 0) -> DataFrame:
    """``lang``, ``source`` and each document's terms, dealt by hash into ``parts`` columns, of which the first ``taken``.

    Each language has its own vocabulary: its name and a NUL, which no term contains, come before the term. With
    ``least_documents``, documents read together are merged: each row's terms count as often as its ``times`` says, and rows
    of 0 ``times`` tell which terms so many documents have.
    """
    names = [f"terms{part}" for part in range(taken)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                text = rows.column("text").cast(pa.large_string())
                _, offsets, data = text.buffers()
                spaced = pa.LargeStringArray.from_buffers(
                    len(text), offsets, pa.py_buffer(data.to_pybytes().translate(_SPACED) if data else b""))
                split = pc.ascii_split_whitespace(spaced)
                words = split.flatten().dictionary_encode()
                row, code = pc.list_parent_indices(split).to_numpy(), words.indices.to_numpy()
                # A text that starts or ends between terms, or is empty, gives an empty word, which goes to no part.
                part = np.array([zlib.crc32(word) % parts if word else parts for word in byte_texts(words.dictionary)], np.uint16)
                used = part[code] < taken
                row, code, source, times = row[used], code[used], rows.column("source"), np.ones(len(text), np.int64)
                if least_documents:
                    sources = source.dictionary_encode()
                    row, code, source, times = _merged(row, code, sources.indices.to_numpy(), least_documents)
                    source = sources.dictionary.take(pa.array(source, mask=source < 0))
                order = np.lexsort((row, part[code]))
                ends = np.cumsum(np.bincount(part[code], minlength=taken))
                terms = pc.binary_join_element_wise(lang, words.dictionary.cast(lang.type), "\0")
                columns = []
                for i in range(taken):
                    own = order[ends[i - 1] if i else 0:ends[i]]
                    lengths = np.bincount(row[own], minlength=len(times))
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), terms.take(pa.array(code[own]))))
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(times)), source, pa.array(times), *columns],
                                                 ["lang", "source", "times", *names])

    return docs.select("lang", "source", "text").mapInArrow(
        deal, ", ".join(["lang string", "source string", "times long", *(f"{name} array<string>" for name in names)]))


def _summed(vectors: DataFrame) -> DataFrame:
    """Sums of the entries of each source's sparse ``vector`` rows, by ``index``, in parts to be added up."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column("group").unique():
                rows = batch.filter(pc.equal(batch.column("group"), group))
                index, at = np.unique(rows.column("indices").flatten().to_numpy(), return_inverse=True)
                times = np.repeat(rows.column("times").to_numpy(), pc.list_value_length(rows.column("indices")).to_numpy())
                counts = np.zeros(len(index), np.int64)
                np.add.at(counts, at, rows.column("values").flatten().to_numpy().astype(np.int64) * times)
                yield pa.RecordBatch.from_arrays([pa.repeat(group, len(index)), pa.array(index), pa.array(counts)],
                                                 ["group", "index", "count"])

    return vectors.select("group", "times", F.unwrap_udt("vector").alias("vector")).select(
        "group", "times", "vector.indices", "vector.values").mapInArrow(add, "group long, index int, count long")


def term_counts(docs: DataFrame, groups: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                most_terms: int = MOST_TERMS) -> tuple[DataFrame, DataFrame]:
    """How often each source uses each term that at least ``least_documents`` documents of the language have.

    ``groups`` numbers each ``lang`` and ``source`` as ``group``. Returns the counts, as ``group``, ``term`` and ``count`` without
    zeros, and the vocabulary, as ``term``, its number, ``lang`` and ``item``, the term itself. A vectorizer counts whole
    vocabularies, so terms are dealt by hash over as many vectorizers as keep each vocabulary near ``most_terms`` or below.
    """
    spark = docs.sparkSession
    least_documents = max(least_documents, 1)
    folder, found = new_run_dir(spark, "term-counts"), []

    def count(dealt: DataFrame, part: int) -> None:
        model = CountVectorizer(inputCol=f"terms{part}", outputCol="vector", minDF=least_documents, vocabSize=LARGEST).fit(
            dealt.where("times = 0"))
        names = pc.split_pattern(pa.array(model.vocabulary, pa.string()), "\0", max_splits=1, reverse=True)
        if not len(names):
            return
        found.append(part)
        first = part * (LARGEST + 1)
        materialize(spark.createDataFrame(pa.table({
            "term": pa.array(np.arange(first, first + len(names))), "lang": pc.list_element(names, 0),
            "item": pc.list_element(names, 1)})), f"{folder}/vocabulary/{part}")
        summed = _summed(model.transform(dealt.where("times > 0"))).groupBy("group", "index").agg(F.sum("count").alias("count"))
        materialize(summed.select("group", (F.col("index") + F.lit(first)).alias("term"), "count"), f"{folder}/counts/{part}")

    with scratch_tables(spark) as keep:
        sampled = _dealt(docs, SAMPLE, 1).select(F.explode(F.array_distinct("terms0")).alias("term"))
        kept = sampled.groupBy("term").count().where(F.col("count") >= least_documents).count()
        parts = 1 + kept * SAMPLE // most_terms
        dealt = keep(_dealt(docs, parts, parts, least_documents).join(groups, ["lang", "source"], "left"))
        for part in range(parts):
            count(dealt, part)  # by itself, so that the driver can drop each vocabulary before the next

    def table(name: str, schema: str) -> DataFrame:
        paths = [f"{folder}/{name}/{part}" for part in found]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    return table("counts", "group long, term long, count long"), table("vocabulary", "term long, lang string, item string")


def _probability(count: str, total: str) -> F.Column:
    """The smoothed probability of a term in billionths, at least 1, in exact arithmetic; decimals only where longs are too short."""
    return F.expr(f"1 + CASE WHEN {count} < {LARGEST} THEN (CAST({count} AS LONG) + 1) * {PARTS} DIV ({total} + terms) "
                  f"ELSE (CAST({count} + 1 AS DECIMAL(20, 0)) * {PARTS}BD) DIV CAST({total} + terms AS DECIMAL(20, 0)) END")


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) DIV {q}"


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      most_terms: int = MOST_TERMS) -> DataFrame:
    """For each language and source, how far all other sources are, and the ``top`` terms it uses more than the language does.

    Returns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other source or the term), ``value`` and
    ``rank``, by falling ``value``. A value is the squared difference of two probabilities over the second one, for pairs
    summed over all terms of the language. NULL texts, languages and sources count as empty. Repeated rows count as often
    as they occur, other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    named = materialize(docs.select("lang", "source").distinct().withColumn("group", F.monotonically_increasing_id()))
    counts, vocabulary = term_counts(docs, named, least_documents, most_terms)
    groups = materialize(named.join(vocabulary.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").join(
        counts.groupBy("group").agg(F.sum("count").alias("total")), "group", "left").fillna(0, ["terms", "total"]).withColumn(
        "lang_total", F.sum("total").over(Window.partitionBy("lang"))).withColumn(
        "rest", F.when(F.col("terms") > 0, _probability("0", "total"))))  # of every term that the source lacks
    used = materialize(counts.withColumn("in_lang", F.sum("count").over(Window.partitionBy("term"))).join(groups, "group").select(
        "group", "term", "rest", _probability("count", "total").alias("p"), _probability("in_lang", "lang_total").alias("q")))

    # Start as if no source used any term, then correct for terms used by the first, by the second, and by both.
    a, b = groups.alias("a"), groups.alias("b")
    others = (F.col("a.lang") == F.col("b.lang")) & (F.col("a.group") != F.col("b.group"))
    names = ["a.group", F.col("b.group").alias("other")]
    neither = _gap("a.rest", "b.rest")
    levels = used.groupBy("group", "p").count().join(groups, "group")

    there, back = [F.sum(F.expr(f"{_gap(f'{x}.p', f'{y}.p')} - {_gap(f'{x}.p', f'{y}.rest')} - {_gap(f'{x}.rest', f'{y}.p')} "
                                f"+ {_gap(f'{x}.rest', f'{y}.rest')}")) for x, y in ("ab", "ba")]
    shared = used.alias("a").join(used.alias("b"), F.expr("a.term = b.term AND a.group < b.group")).groupBy(*names).agg(
        there.alias("there"), back.alias("back"))
    shares = [
        a.join(b, others).select(*names, F.expr(f"coalesce(a.terms * ({neither}), 0)").alias("value")),
        levels.alias("a").join(b, others).select(*names, F.expr(f"a.count * ({_gap('a.p', 'b.rest')} - {neither})")),
        a.join(levels.alias("b"), others).select(*names, F.expr(f"b.count * ({_gap('a.rest', 'b.p')} - {neither})")),
        shared.selectExpr("stack(2, group, other, there, other, group, back)")]
    pairs = shares[0]
    for share in shares[1:]:
        pairs = pairs.union(share)
    pairs = pairs.groupBy("group", "other").agg(F.sum("value").alias("value")).join(
        named.select(F.col("group").alias("other"), F.col("source").alias("item")), "other")
    # Only terms that may be among the first need their names, which decide between equal values.
    falling = Window.partitionBy("group").orderBy(F.desc("value"))
    terms = used.where("p > q").select("group", "term", F.expr(_gap("p", "q")).alias("value")).withColumn(
        "rank", F.rank().over(falling)).where(F.col("rank") <= top).join(vocabulary.select("term", "item"), "term")
    ranked = [rows.withColumn("rank", F.row_number().over(falling.orderBy(F.desc("value"), "item"))).join(named, "group").select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))
