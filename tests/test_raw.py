"""Raw tables: text only, one row per source key, no page tokens, and values from the last landing."""

from __future__ import annotations

import os
import tempfile

from tallyspark.plans.golden import Golden
from tallyspark.plans.raw import raw_tables
from tallyspark.runs import run_raw_tables
from tallyspark.sources.warehouse import Warehouse
from tests import brute


def test_raw_tables(spark, odd):
    tables = raw_tables(Golden(spark, odd))
    for name, df in tables.items():
        assert all(f.dataType.simpleString() == "string" for f in df.schema.fields if f.name != "ingest_seq"), name
    orders = tables["raw_pos_orders"]
    feed = brute.table(odd, "order_feed")
    assert orders.count() == len({(r["shop_id"], r["id"]) for r in feed})
    last = {}
    for r in sorted(feed, key=lambda r: r["ingest_seq"]):
        if r["status"] is not None:
            last[(str(r["shop_id"]), str(r["id"]))] = str(r["status"])
    got = {(r.shop_id, r.id): r.status for r in orders.select("shop_id", "id", "status").collect()}
    assert {k: v for k, v in got.items() if v is not None} == last
    pages = tables["raw_fb_pages"]
    assert "access_token" not in pages.columns
    accounts = tables["raw_fb_adaccounts"]
    assert accounts.count() == accounts.select("id", "team").distinct().count()


def test_run_raw_tables_writes_versions(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    versions = run_raw_tables(spark, sf0001, root)
    assert set(versions.values()) == {0}
    assert Warehouse(spark, root).read("raw/raw_pos_orders").count() > 0
    wh = Warehouse(spark, root)
    stored = wh.read("raw/raw_pos_tags").count()
    assert wh.overwrite("raw/raw_pos_tags", wh.read("raw/raw_pos_tags").limit(0)) is None
    assert wh.read("raw/raw_pos_tags").count() == stored > 0
    assert wh.overwrite("raw/raw_pos_tags", wh.read("raw/raw_pos_tags").limit(1)) == 1
    assert wh.read("raw/raw_pos_tags").count() == 1
