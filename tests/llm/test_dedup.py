"""Exact and near deduplication against brute force."""

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash

from tallyspark.llm.components import connected_components
from tallyspark.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tallyspark.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.rows import corpus, empty


@pytest.mark.parametrize("seed", [0, 1])
def test_exact_duplicates_equal_grouping_by_normalised_text(spark, seed):
    docs, rows = corpus(spark, seed)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {(d, min(g)[1], len(g), d == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for _, d in g}
    found = exact_duplicates(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert found.count() == len(rows) and set(map(tuple, found.collect())) == expected
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {e[0] for e in expected if e[3]}


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if words else 0


@pytest.mark.parametrize("radius", [0, 2, 7])
def test_near_duplicates_equal_all_pairs(spark, radius):
    docs, rows = corpus(spark, 3)
    prints = {r[0]: _print(r[1]) for r in rows}
    root = {d: d for d in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    found = near_duplicates(docs, radius=radius)
    assert sorted(map(tuple, found.collect())) == sorted((d, f"{prints[d]:016x}", root[d]) for d in prints)
    if radius == 2:
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100 + i, 100) for i in range(30)] + [(7, 7), (200, 200), (1, 0)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200}


def test_no_documents(spark):
    assert exact_duplicates(empty(spark)).collect() == near_duplicates(empty(spark)).collect() == []
    assert drop_exact_duplicates(empty(spark)).collect() == drop_near_duplicates(empty(spark)).collect() == []
