"""Page splitting against plain-Python parsing of the same bodies."""

from __future__ import annotations

import json

import pytest

from tallyspark import jobs
from tests import brute


def _canon_rows(df, json_pos):
    out = []
    for r in df.collect():
        vals = list(r)
        vals[json_pos] = brute.canon(json.loads(vals[json_pos]))
        out.append(tuple(vals))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_graph_page_records(spark, request, folder):
    base = request.getfixturevalue(folder)
    actual = _canon_rows(jobs.graph_page_records(spark, base), 6)
    assert actual == sorted(brute.graph_page_records(base), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pos_page_records(spark, request, folder):
    base = request.getfixturevalue(folder)
    actual = _canon_rows(jobs.pos_page_records(spark, base), 6)
    assert actual == sorted(brute.pos_page_records(base), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_graph_lookup_records(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = []
    for r in brute.table(base, "graph_pages"):
        if r["kind"] not in ("ads", "posts"):
            continue
        body = brute.loads(r["body"])
        if isinstance(body, dict):
            expected += [(r["landing_id"], r["kind"], r["team"], k, brute.canon(v)) for k, v in body.items()]
    assert _canon_rows(jobs.graph_lookup_records(spark, base), 4) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sheet_page_records(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = sorted(((i["landing_id"], i["sheet"], i["batch_id"], i["page_no"], i["position"], i["record_id"],
                        brute.canon(i["fields"]), i["last_modified"]) for i in brute.sheet_items(base)), key=str)
    assert _canon_rows(jobs.sheet_page_records(spark, base), 6) == expected
