"""Reports over materialised golden tables equal reports computed from the landed tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyspark.functions.timefmt import ntz_lit
from tallyspark.plans import reports
from tallyspark.plans.golden import STORED_TABLES, Golden, write_golden_tables
from tallyspark.plans.orders import apply_order_rows
from tallyspark.runs import run_golden_refresh
from tests.compare import assert_same_rows


def test_reports_read_materialised_tables(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    write_golden_tables(spark, sf001, root)
    stored = Golden(spark, sf001, warehouse=root)
    fresh = Golden(spark, sf001)
    facts = reports.order_facts(stored)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(business_date" in plan
    assert_same_rows(facts.toPandas(), reports.order_facts(fresh).toPandas())
    assert_same_rows(reports.kpi_overview(stored).toPandas(), reports.kpi_overview(fresh).toPandas())


def test_refresh_upserts_only_what_landed(spark, odd):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    cutoff, end = dt.datetime(2024, 3, 31, 2), dt.datetime(2030, 1, 1)
    first = {c.table_name: c for c in run_golden_refresh(spark, odd, root, cutoff)}
    assert len(first) == len(STORED_TABLES) == 26 and all(c.changed == 0 and c.inserted == c.total for c in first.values())
    old = Golden(spark, odd, warehouse=root)
    old_accounts = {r["id"] for r in old.fb_accounts.collect()}
    old_sources = old.order_sources.toPandas()
    second = {c.table_name: c for c in run_golden_refresh(spark, odd, root, end)}
    assert all(c.total == first[name].total + c.inserted for name, c in second.items())
    assert second["pos_orders"].changed and second["fb_ad_insights"].changed and second["fb_ad_creatives"].inserted

    stored, fresh = Golden(spark, odd, warehouse=root), Golden(spark, odd)
    landed_before = F.col("fetched_at") < ntz_lit(cutoff)
    expected = apply_order_rows(apply_order_rows(None, fresh.order_feed.filter(landed_before)),
                                fresh.order_feed.filter(~landed_before)).toPandas()
    assert_same_rows(stored.orders.toPandas(), expected, json_columns=("product",))
    assert_same_rows(stored.fb_creatives.toPandas(), fresh.fb_creatives_patched.toPandas())
    assert_same_rows(stored.order_sources.toPandas(), old_sources)  # nothing landed, so no flag changed
    later = {r["id"] for r in Golden(spark, odd, since=cutoff).fb_accounts.collect()}
    assert {r["id"] for r in stored.fb_accounts.collect()} == later | old_accounts

    again = write_golden_tables(spark, odd, root, since=cutoff)
    assert [(c.inserted, c.changed, c.total) for c in again] == [(0, 0, second[c.table_name].total) for c in again]


def test_recent_orders_equal_those_of_the_whole_history(spark, odd):
    start = dt.datetime(2024, 3, 1, 17)
    created = F.col("inserted_at") >= ntz_lit(start)
    g = Golden(spark, odd)
    recent = g.orders_since(start).filter(created).toPandas()
    assert len(recent) and g.orders.count() > len(recent)
    assert_same_rows(recent, g.orders.filter(created).toPandas(), json_columns=("product",))
