"""Alignment of two tokenizers against whole texts encoded at once and cut at every shared end."""

import hashlib
import os
from collections import Counter

import pytest

from tallyspark.llm.token_alignment import (BYTE_TOKENIZER, PIECE_TOKENIZER, Aligner, align, alignment_summary, leaf_groups)
from tests.llm.rows import corpus, empty

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
ODD_TEXTS = ["<|endoftext|> and <s> </s>", "a \n  b\t c\n\n  d ", " ", "  ", "\n", "x▁y", "日本語 のテキスト、長い。", "é é ﬁ ①   　 z",
             "tabs\t\tand \x1c marks\x85 here", "a" * 300, " " * 5000 + "end", "it's we'll don 't", "x\x00y", "1234567 89", "😀😀 😀"]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*[open(path, "rb").read() for path in PATHS])


def _groups(aligner, text):
    """Groups of a text as lists of ids, from the ends of all tokens."""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    whole = b" " + text.encode()
    if not text or b"".join(aligner.bytes_a[i] for i in a) != whole or b"".join(aligner.bytes_b[i] for i in b) != whole:
        return []
    ends = []
    for ids, content in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        end = 0
        ends.append([end := end + len(content[i]) for i in ids])
    groups, shared = [], set(ends[0]) & set(ends[1])
    for side, ids in enumerate((a, b)):
        group, at = [], 0
        for i, end in zip(ids, ends[side], strict=True):
            group.append(i)
            if end in shared:
                if side:
                    groups[at][1].extend(group)
                else:
                    groups.append((group, []))
                group, at = [], at + 1
    return groups


def _text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_odd_texts(spark, aligner):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS)], "doc_id long, text string")
    found = {r.doc_id: r for r in align(docs, *PATHS).collect()}
    for i, text in enumerate(ODD_TEXTS):
        groups = _groups(aligner, text)
        assert found[i].groups == _text(groups), text
        assert found[i].links == Counter(a[-1] << 32 | b[-1] for a, b in groups)
        assert (found[i].n_a, found[i].n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
    assert found[0].n_a and not found[ODD_TEXTS.index("x▁y")].n_a


def test_summary_of_a_corpus(spark, aligner):
    docs, rows = corpus(spark, 2, 60)
    groups = {r[0]: _groups(aligner, r[1] or "") for r in rows}
    links = {d: [(a[-1], b[-1]) for a, b in g] for d, g in groups.items()}
    counts = Counter(link for found in links.values() for link in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = [(d, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
                 sum(counts[x] == best[x[1]] for x in links[d]), sum(counts[x] for x in links[d]),
                 hashlib.sha256(_text(g).encode()).hexdigest() if g else "") for d, g in groups.items()]
    found = alignment_summary(docs, *PATHS)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_intervals_are_halved_at_every_shared_end():
    for a, b in [([5], [5]), ([1, 2, 3, 9], [2, 4, 9]), ([1, 2, 3, 4], [1, 2, 3, 4]), ([7, 8], [1, 2, 3, 8]),
                 ([*range(1, 3001, 2), 3000], [*range(2, 3001, 2)])]:
        assert [a[i] for i, _ in leaf_groups(a, b)] == [b[j] for _, j in leaf_groups(a, b)] == sorted({*a} & {*b})


def test_no_documents_and_rows_without_text_or_id(spark):
    assert alignment_summary(empty(spark), *PATHS).collect() == []
    docs = spark.createDataFrame([(None, "a"), (1, None), (1, "a"), (2, "")], "doc_id long, text string")
    found = {(r.doc_id, r.n_groups, r.groups_sha256 == "") for r in alignment_summary(docs, *PATHS).collect()}
    assert found == {(None, 1, False), (1, 0, True), (1, 1, False), (2, 0, True)}
