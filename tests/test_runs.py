"""Persisted runs: versioned tables, the cursor and the sheet outbox."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from tallyspark import jobs
from tallyspark.runs import (raw_orders, run_account_sheet, run_leader_kpi_publish, run_pos_orders_backfill,
                             run_pos_orders_catchup, run_pos_orders_incremental, run_warning_sheets)
from tallyspark.plans.golden import fact_table
from tallyspark.sources.warehouse import Warehouse
from tests.compare import assert_same_rows


def _orders(spark, root):
    return fact_table(spark, root, "orders").read().drop("business_date").toPandas()


def test_incremental_runs_save_cursor_and_tables(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    wh = Warehouse(spark, root)
    now = dt.datetime(2024, 3, 31)
    run_pos_orders_backfill(spark, sf001, root, now - dt.timedelta(hours=1))
    assert wh.load_cursor("pos_orders") == now - dt.timedelta(hours=1)
    run_pos_orders_incremental(spark, sf001, root, now)
    assert wh.load_cursor("pos_orders") == now
    golden = _orders(spark, root)
    backfill = jobs.pos_orders_backfill(spark, sf001, now=now - dt.timedelta(hours=1))
    expected = jobs.pos_orders_incremental(spark, sf001, now=now, last_run=now - dt.timedelta(hours=1), stored=backfill)
    assert_same_rows(golden, expected.toPandas())
    raw = raw_orders(spark, root).read().drop("business_date")
    assert raw.count() == golden.shape[0]
    assert all(t.dataType.simpleString() == "string" for t in raw.schema.fields if t.name != "ingest_seq")


def test_catchup_saves_its_cursor_and_reports_missed_rows(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    wh = Warehouse(spark, root)
    start, cadence = dt.datetime(2024, 1, 1), dt.timedelta(minutes=15)
    missed = run_pos_orders_catchup(spark, sf0001, root, start, dt.datetime(2024, 4, 1, 0, 7))
    assert wh.load_cursor("pos_orders") == dt.datetime(2024, 4, 1)
    assert_same_rows(_orders(spark, root), jobs.pos_orders_cursor_catchup(spark, sf0001).toPandas())
    feed = pd.read_parquet(f"{sf0001}/order_feed.parquet", columns=["fetched_at", "updated_at"])
    runs = -((start - feed["fetched_at"]) // cadence)  # rounded up: the first run at or after the landing
    taken = runs.between(1, 91 * 96) & (feed["updated_at"] >= start + (runs - 1) * cadence - dt.timedelta(minutes=5))
    assert missed == (~taken).sum() > 0


def test_backfill_twice_is_unchanged(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    wh = Warehouse(spark, root)
    now = dt.datetime(2024, 3, 31)
    run_pos_orders_backfill(spark, sf001, root, now)
    once = _orders(spark, root)
    run_pos_orders_backfill(spark, sf001, root, now)
    assert_same_rows(_orders(spark, root), once)


def test_outboxes_hold_the_batches(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    wh = Warehouse(spark, root)
    run_leader_kpi_publish(spark, sf0001, root, size=50)
    leader = wh.read("_outbox/leader_kpi").toPandas()
    assert set(leader["sheet"]) == {"kpi_overview", "kpi_market", "kpi_team"} and (leader["n"] <= 50).all()
    run_warning_sheets(spark, sf0001, root)
    assert_same_rows(wh.read("_outbox/warnings").toPandas(), jobs.warning_sheet_change_sets(spark, sf0001).toPandas())
    run_account_sheet(spark, sf0001, root)
    accounts = wh.read("_outbox/account_board").toPandas()
    assert accounts["n"].sum() == jobs.account_status_sync(spark, sf0001).count() and (accounts["n"] <= 500).all()
