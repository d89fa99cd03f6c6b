"""Stored fact tables: any order of loads, untouched partitions, interrupted loads, and reports on the same table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import facebook, google, refresh, reports
from tallyspark.plans.golden import Golden, fact_table, write_golden_tables
from tallyspark.plans.orders import flatten_orders, pos_orders_load
from tallyspark.runs import (run_fb_insights_restate, run_gg_insights_restate, run_pos_orders_backfill,
                             run_pos_orders_incremental)
from tallyspark.sources.facts import FactTable
from tests.compare import assert_same_rows

ROWS = "k long, day date, a string, b array<long>, seq long"
D1, D2, D3 = (dt.date(2024, 1, n) for n in (1, 2, 3))


@pytest.fixture
def root():
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")


def _files(folder):
    """Data files by partition, with their times of change."""
    return {name: {(f, os.stat(os.path.join(folder, name, f)).st_mtime_ns) for f in os.listdir(os.path.join(folder, name))}
            for name in os.listdir(folder) if "=" in name}


def _table(spark, root):
    return FactTable(spark, root, ["k"], "filed", F.col("day"))


def _rows(table):
    return sorted((r.k, r.day, r.a, r.b, r.filed) for r in table.read().collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_orders_loaded_in_any_order_equal_one_load(spark, odd, root, order):
    feed = spark.read.parquet(f"{odd}/order_feed.parquet")
    part = F.pmod(F.xxhash64("ingest_seq"), F.lit(3))
    table = fact_table(spark, root, "orders")
    for n in order:
        table.upsert(flatten_orders(feed.where(part == n)), "ingest_seq")
    expected = pos_orders_load(feed).toPandas()
    assert_same_rows(table.read().toPandas(), expected, json_columns=("product",))
    before = _files(f"{table.path}/data")
    assert table.upsert(flatten_orders(feed.limit(50)), "ingest_seq") == (0, 0)
    assert table.read().count() == len(expected) and len(before) == len(_files(f"{table.path}/data"))


def test_a_load_rewrites_only_dates_it_touches(spark, root):
    table = _table(spark, root)
    assert table.read() is None
    assert table.upsert(spark.createDataFrame([], ROWS), "seq") == (0, 0)
    first = [(1, D1, "x", [1], 5), (2, D2, "y", None, 6), (None, D3, "z", [], 7), (4, None, "w", None, 8)]
    assert table.upsert(spark.createDataFrame(first, ROWS), "seq") == (4, 0)
    before = _files(f"{root}/data")
    # An older value and a NULL lose, a newer one wins; a NULL key is a key like any other.
    later = [(2, None, "old", [3], 2), (2, None, None, None, 9), (None, D3, "new", None, 10)]
    assert table.upsert(spark.createDataFrame(later, ROWS), "seq") == (0, 2)
    after = _files(f"{root}/data")
    assert {name for name in after if after[name] != before[name]} == {"filed=2024-01-02", "filed=2024-01-03"}
    found = {r.k: (r.day, r.a, r.b, r.filed) for r in table.read().collect()}
    assert found == {1: (D1, "x", [1], D1), 2: (D2, "y", [3], D2), None: (D3, "new", [], D3), 4: (None, "w", None, None)}


def test_rows_move_between_dates_and_columns_may_be_added(spark, root):
    table = _table(spark, root)
    table.upsert(spark.createDataFrame([(1, D1, "x", None, 1), (2, D2, "y", None, 2)], ROWS), "seq")
    loaded = {r.k: r.loaded_at for r in table.read(bookkeeping=True).collect()}
    assert table.upsert(spark.createDataFrame([(1, D2, None, None, 3)], ROWS), "seq") == (0, 1)
    assert _rows(table) == [(1, D2, "x", None, D2), (2, D2, "y", None, D2)]
    again = {r.k: r.loaded_at for r in table.read(bookkeeping=True).collect()}
    assert again[1] > loaded[1] and again[2] == loaded[2]
    wider = spark.createDataFrame([(3, D3, "z", None, "new", 4), (1, D1, None, None, "n", 5)], ROWS.replace("seq", "c string, seq"))
    assert table.upsert(wider, "seq") == (1, 1)
    assert {(r.k, r.filed, r.c) for r in table.read().collect()} == {(1, D1, "n"), (2, D2, None), (3, D3, "new")}


def test_an_interrupted_load_is_finished_by_the_next_run(spark, root, monkeypatch):
    table = _table(spark, root)
    table.upsert(spark.createDataFrame([(1, D1, "x", None, 1)], ROWS), "seq")

    def fail(self, load):
        raise OSError("lost the cluster")

    with monkeypatch.context() as broken:
        broken.setattr(FactTable, "_put_in_place", fail)
        with pytest.raises(OSError, match="lost"):
            table.upsert(spark.createDataFrame([(1, D1, "y", None, 2)], ROWS), "seq")
    assert [r[2] for r in _rows(table)] == ["x"]
    table.upsert(spark.createDataFrame([(2, D2, "z", None, 3)], ROWS), "seq")
    assert [r[2] for r in _rows(table)] == ["y", "z"]


def test_reports_see_what_an_incremental_load_wrote(spark, sf001, root):
    now = dt.datetime(2024, 3, 31)
    run_pos_orders_backfill(spark, sf001, root, now - dt.timedelta(hours=6))
    g = Golden(spark, sf001, warehouse=root)
    before, files = reports.order_facts(g).count(), _files(f"{root}/golden/orders/data")
    run_pos_orders_incremental(spark, sf001, root, now)
    after = _files(f"{root}/golden/orders/data")
    assert reports.order_facts(Golden(spark, sf001, warehouse=root)).count() > before
    assert any(after[name] == files[name] for name in files)


def test_restated_insights_are_stored(spark, sf001, root):
    as_of = dt.date(2024, 3, 31)
    g = Golden(spark, sf001)
    early = F.col("fetched_at") < F.lit("2024-03-29").cast("timestamp_ntz")
    for name, flatten, landed, run, restated, columns in [
            ("fb_insights", facebook.flatten_insights, g.insight_feed, run_fb_insights_restate,
             lambda stored: refresh.fb_insights_restate(g, as_of, stored=stored), facebook.INSIGHT_COLUMNS),
            ("gg_insights", google.flatten_google_rows, g.landed("google_rows"), run_gg_insights_restate,
             lambda stored: refresh.gg_insights_restate(g, as_of, stored=stored), google.GG_INSIGHT_COLUMNS)]:
        table = fact_table(spark, root, name)
        table.upsert(flatten(landed.where(early)), "ingest_seq")
        before, files = table.read().toPandas(), _files(f"{table.path}/data")
        expected = restated(spark.createDataFrame(before, table.read().schema)).select(*columns).toPandas()
        assert sum(run(spark, sf001, root, as_of)) > 0
        assert_same_rows(table.read().toPandas(), expected, columns)
        after = _files(f"{table.path}/data")
        changed = {part for part in after if after[part] != files.get(part)}
        assert changed and changed <= {f"date=2024-03-{d}" for d in (28, 29, 30, 31)}
