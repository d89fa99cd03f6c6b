"""Scheduled runs that persist their results: raw and golden tables, cursors and sheet outboxes.

The functions in :mod:`tallyspark.jobs` return DataFrames; these runs wrap some of them with the writes
a deployment needs, in the order that keeps a failure harmless: tables first, the cursor only after the
golden write succeeded, and sheet change sets in one outbox version per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_AS_OF, DEFAULT_RULES, BusinessRules
from tallyspark.functions.timefmt import business_day, ntz_lit
from tallyspark.plans import facebook, google, orders, publishing, refresh, warnings
from tallyspark.plans.golden import Golden, LoadCounts, fact_table, write_golden_tables
from tallyspark.plans.raw import landed_order_text, raw_tables
from tallyspark.sources.facts import FactTable, Loaded
from tallyspark.sources.tables import read_table
from tallyspark.sources.warehouse import Warehouse

def raw_orders(spark: SparkSession, root: str, rules: BusinessRules = DEFAULT_RULES) -> FactTable:
    """The stored raw orders: landed values as text, under the same dates as the golden orders."""
    created = business_day(F.col("inserted_at").cast("timestamp_ntz"), rules.business_hours_offset)
    return FactTable(spark, f"{root.rstrip('/')}/raw/pos_orders", ("shop_id", "id"), "business_date", created)


def run_order_window(spark: SparkSession, base_dir: str, root: str, start: dt.datetime, end: dt.datetime,
                     rules: BusinessRules = DEFAULT_RULES) -> Loaded:
    """Upsert feed rows with ``start <= updated_at <= end`` into the raw and golden order tables.

    Only the creation dates of those orders are rewritten. Reports with ``warehouse=root`` read the same golden table.
    """
    feed = read_table(spark, base_dir, "order_feed")
    window = feed.filter((F.col("updated_at") >= ntz_lit(start)) & (F.col("updated_at") <= ntz_lit(end)))
    raw_orders(spark, root, rules).upsert(landed_order_text(window), "ingest_seq")
    return fact_table(spark, root, "orders", rules).upsert(orders.flatten_orders(window), "ingest_seq")


def run_pos_orders_incremental(spark: SparkSession, base_dir: str, root: str, now: dt.datetime,
                               rules: BusinessRules = DEFAULT_RULES) -> dt.datetime:
    """One incremental load from the saved cursor (minus the overlap) to ``now``; the cursor moves to
    ``now`` only after the golden write succeeded, so a failed run is simply retried."""
    wh = Warehouse(spark, root)
    start, end = orders.incremental_window(now, wh.load_cursor("pos_orders"), rules)
    run_order_window(spark, base_dir, root, start, end, rules)
    wh.save_cursor("pos_orders", now)
    return now


def run_pos_orders_backfill(spark: SparkSession, base_dir: str, root: str, now: dt.datetime,
                            rules: BusinessRules = DEFAULT_RULES) -> dt.datetime:
    """Replay the last days of the feed, then move the cursor to ``now``."""
    start, end = orders.backfill_window(now, rules)
    run_order_window(spark, base_dir, root, start, end, rules)
    Warehouse(spark, root).save_cursor("pos_orders", now)
    return now


def run_pos_orders_catchup(spark: SparkSession, base_dir: str, root: str, start: dt.datetime, end: dt.datetime,
                           cadence: dt.timedelta = dt.timedelta(minutes=15), rules: BusinessRules = DEFAULT_RULES) -> int:
    """Make up for all scheduled incremental loads between ``start`` and ``end`` in one run.

    Writes the golden orders, then moves the cursor to the last scheduled time. Returns how many feed rows none of the
    loads takes, because they landed later than the overlap or outside the span.
    """
    wh = Warehouse(spark, root)
    feed = read_table(spark, base_dir, "order_feed")
    taken = orders.catchup_applied_rows(feed, start, end, cadence, rules)
    fact_table(spark, root, "orders", rules).upsert(orders.flatten_orders(taken), "ingest_seq")
    wh.save_cursor("pos_orders", start + (end - start) // cadence * cadence)
    return orders.catchup_missed_rows(feed, start, end, cadence, rules)


def run_fb_insights_restate(spark: SparkSession, base_dir: str, root: str, as_of: dt.date = DEFAULT_AS_OF,
                            preset: str = "last_3d") -> Loaded:
    """Store restated Facebook insights of ``today`` or the ``last_3d``; all other dates keep their files."""
    rows = refresh.restated_fb_rows(Golden(spark, base_dir), as_of, preset)
    return fact_table(spark, root, "fb_insights").upsert(facebook.flatten_insights(rows), "ingest_seq")


def run_gg_insights_restate(spark: SparkSession, base_dir: str, root: str, as_of: dt.date = DEFAULT_AS_OF,
                            rules: BusinessRules = DEFAULT_RULES) -> Loaded:
    """Store restated Google insights of ``as_of``; all other dates keep their files."""
    rows = refresh.restated_google_rows(Golden(spark, base_dir), as_of)
    return fact_table(spark, root, "gg_insights").upsert(google.flatten_google_rows(rows, rules), "ingest_seq")


def run_golden_refresh(spark: SparkSession, base_dir: str, root: str, now: dt.datetime,
                       rules: BusinessRules = DEFAULT_RULES) -> list[LoadCounts]:
    """Upsert what landed since the last refresh and before ``now`` into all golden tables under ``root``.

    The cursor moves only after every table is written. Repeating a failed run changes nothing that it already wrote.
    """
    wh = Warehouse(spark, root)
    counts = write_golden_tables(spark, base_dir, root, rules, wh.load_cursor("golden_refresh"), now)
    wh.save_cursor("golden_refresh", now)
    return counts


def run_leader_kpi_publish(spark: SparkSession, base_dir: str, root: str, as_of: dt.date = DEFAULT_AS_OF,
                           size: int = DEFAULT_RULES.sheet_batch_size) -> int:
    """Write the batches that replace the leader KPI sheets as one outbox version; a failing input writes none.

    Like all publishing runs, this one reads the golden tables stored under ``root`` and builds only missing ones.
    """
    batches = publishing.kpi_sheet_changes(Golden(spark, base_dir, warehouse=root), as_of, size)
    return Warehouse(spark, root).write("_outbox/leader_kpi", batches)


def run_warning_sheets(spark: SparkSession, base_dir: str, root: str, as_of: dt.date = DEFAULT_AS_OF) -> int:
    """Write the batches that refresh the warning sheets as one outbox version; a failing input writes none."""
    return Warehouse(spark, root).write("_outbox/warnings", publishing.warning_sheet_changes(
        Golden(spark, base_dir, warehouse=root), as_of))


def run_funding_sheet(spark: SparkSession, base_dir: str, root: str, as_of: dt.date = DEFAULT_AS_OF) -> int:
    """Write the batches that replace the funding-period sheet as one outbox version; a failing input writes none."""
    changes = publishing.funding_sheet_changes(Golden(spark, base_dir, warehouse=root), as_of)
    return Warehouse(spark, root).write("_outbox/funding_periods", changes)


def run_account_sheet(spark: SparkSession, base_dir: str, root: str) -> int:
    """Write the batches that bring the ad-account sheet in line with the golden accounts as one outbox version."""
    changes = warnings.account_status_sync(Golden(spark, base_dir, warehouse=root))
    return Warehouse(spark, root).write("_outbox/account_board", warnings.sheet_change_batches(changes))


def run_raw_tables(spark: SparkSession, base_dir: str, root: str) -> dict[str, int | None]:
    """Write every raw table (landed values as text per source key) as a new version under ``root``.

    A source without landed rows keeps its stored table, and gives None.
    """
    wh = Warehouse(spark, root)
    return {name: wh.overwrite(f"raw/{name}", df) for name, df in raw_tables(Golden(spark, base_dir)).items()}
