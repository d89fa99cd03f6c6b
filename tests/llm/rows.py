"""Small corpora that the tests build, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, size long, hash string"
WORDS = ["alpha", "Beta", "gamma", "delta", "eps", "zeta", "éta", "theta", "iota", "kappa", "λ", "mu", "nu", "😀xi"]


def sentence(rng: random.Random, n: int) -> str:
    return rng.choice([" ", "\n", "  "]).join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def corpus(spark, seed: int = 0, n: int = 120):
    """Documents with copies, near copies, NULLs, blanks, one long text, a hot source and clashing extra columns."""
    rng = random.Random(seed)
    rows: list[tuple] = []
    for i in range(n):
        text = sentence(rng, rng.choice([1, 2, 5, 60, 200]))
        if i % 5 == 1:
            text = rng.choice(rows)[1]
        if i % 7 == 2 and text:
            text = text.replace(" ", "\t ", 3)
        if i % 11 == 3 and text:
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        text = {20: None, 21: "", 22: " \n", 23: None, 24: "  "}.get(i, text)
        rows.append((i * 3, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", "ç", None]), 7, "x"))
    rows.append((n * 3, sentence(rng, 9000), "en", "a", 7, "x"))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5), rows


def empty(spark):
    return spark.createDataFrame([], DOCS)
