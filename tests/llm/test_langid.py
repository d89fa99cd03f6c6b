"""The language field against exact word-by-word messages, and on held-out texts of made-up languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import langid
from tallyspark.llm.langid import fit, identify, keep_identified, spread_lines, train, words_of
from tests.llm.rows import corpus, empty

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "gro", "ver"], "cc": ["ción", "ñe", "lo", "que"]}


def _text(rng, language, n):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    labels = [rng.choice(list(SYLLABLES)) for _ in range(150)]
    return fit([_text(rng, label, 40).encode() for label in labels], labels, steps=40)


def test_segments_give_the_same_probabilities_as_one_pass(model):
    rng = random.Random(2)
    texts = [" ".join(_text(rng, rng.choice(list(SYLLABLES)), rng.choice([1, 9, 70])) for _ in range(n)).encode()
             for n in (1, 2, 30, 5)]
    words = words_of(texts)
    found, at, switch = model.word_probabilities(words), 0, langid._switch(model.transitions)
    for size in words.sizes:
        potentials = np.exp(model.scores(words)[at:at + size])[None]
        even = np.full((1, 3), 1 / 3)
        forward, backward = langid._messages(potentials, switch, even, even)
        joint = (forward * backward)[0]
        assert np.allclose(found[at:at + size], joint / joint.sum(axis=1, keepdims=True), atol=1e-8)
        at += size


def test_words_of_a_mixed_text_get_their_own_language(model):
    rng = random.Random(5)
    text = " ".join(_text(rng, language, 20) for language in ("aa", "bb", "cc", "bb")).encode()
    best = model.word_probabilities(words_of([text])).argmax(axis=1)
    assert (best == np.repeat([0, 1, 2, 1], 20)).mean() > 0.95


def test_held_out_documents(spark):
    rng = random.Random(7)
    rows = [(i, _text(rng, label, rng.choice([5, 40, 3000 if i % 50 == 0 else 60])), label)
            for i, label in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs.where("doc_id % 3 > 0"), docs_per_language=60)
    found = identify(docs.where("doc_id % 3 = 0"), model)
    assert found.where(F.col("lang") == F.col("lang_pred")).count() >= 0.98 * found.count()
    assert found.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()


def test_every_one_of_many_languages_is_learned(spark):
    rng = random.Random(3)
    spoken = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)] for i in range(70)}
    text = lambda language, n: " ".join("".join(rng.choices(spoken[language], k=2)) for _ in range(n))
    rows = [(i, text(f"l{i % 70:02}", 50 if i % 9 else 200), f"l{i % 70:02}") for i in range(70 * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs.where("doc_id % 11 > 0"))
    assert model.languages == sorted(spoken)
    found = identify(docs.where("doc_id % 11 = 0"), model)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_many_languages_give_the_same_probabilities(model, monkeypatch):
    rng = random.Random(4)
    words = words_of([_text(rng, rng.choice(list(SYLLABLES)), n).encode() for n in (1, 64, 65, 300, 7, 129)])
    found = model.word_probabilities(words)
    monkeypatch.setattr(langid, "_FEW", 1)
    assert np.allclose(found, model.word_probabilities(words), atol=1e-8)


def test_odd_rows(spark, model):
    docs, rows = corpus(spark)
    found = identify(docs.withColumn("score", F.lit("x")), model)
    assert found.columns == [*docs.columns, "lang_pred", "score"]
    unlettered = {r[0] for r in rows if not any(c.isalpha() for c in r[1] or "")}
    assert {r.doc_id for r in found.where("lang_pred = 'und' AND score = 0").collect()} == unlettered
    nothing = train(empty(spark))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(empty(spark), model).collect() == []
    only = train(docs.withColumn("lang", F.lit("xx")))
    assert {r.lang_pred for r in identify(docs, only).collect()} == {"und", "xx"}


def test_documents_without_a_language_go(spark, model):
    docs, rows = corpus(spark)
    kept = keep_identified(docs.withColumn("lang_pred", F.lit("x")), model, 0.0)
    assert kept.columns == [*docs.columns, "lang_pred"]
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if any(c.isalpha() for c in r[1] or "")}


def test_documents_in_several_languages_stay(spark, model):
    rng = random.Random(6)
    text = " ".join(_text(rng, language, 30) for language in SYLLABLES)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert identify(docs, model).first().score < 0.5
    assert keep_identified(docs, model).count() == 1


def test_training_words_come_from_all_over_a_text(spark):
    texts = [" ".join(map(str, range(n))) for n in (0, 50, 96, 97, 5_000)] + ["x" * 640]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    *short, long, joined = (row[0].split() for row in rows.select(spread_lines(F.col("text"), 4)).collect())
    assert short[:3] == [text.split() for text in texts[:3]] and {short[3][0], short[3][-1]} == {"0", "96"}
    assert long == [str(start + i) for start in (0, 1658, 3317, 4976) for i in range(24)]
    assert joined == ["x" * 64] * 10


def test_fractions_and_powers_are_no_letters(model):
    assert model.label(["½ ² 3".encode(), "a".encode()])[0][0] == "und"
