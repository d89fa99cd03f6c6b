"""The golden tables of one warehouse folder, built lazily from its landed tables.

Reports need several golden tables at once. ``Golden`` builds each one once per instance, so a report
that reads golden orders twice reuses one plan and Spark reuses its shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES, BusinessRules
from tallyspark.functions.timefmt import business_day, ntz_lit
from tallyspark.operators.upsert import merge_keyed
from tallyspark.plans import facebook, google, orders, pos, sheets
from tallyspark.session import freed_shuffles, scratch_tables
from tallyspark.sources.facts import FactTable
from tallyspark.sources.tables import read_table
from tallyspark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredTable:
    """How a load run stores a golden table."""
    load: str                                     # name in load reports
    keys: tuple[str, ...]
    partition_by: str | None = None               # date column of facts, of which loads rewrite only touched partitions
    absent: Mapping[str, object] | None = None    # what stored rows missing from a batch take on
    landed: str = "true"                          # condition for rows that were landed, not added by the load


VANISHED_ACCOUNT = {"account_status": DEFAULT_RULES.vanished_account_status, "status_name": None}

# Every golden table by its attribute of ``Golden``.
STORED_TABLES = {
    "fb_accounts": StoredTable("fb_ad_accounts", ("id",), absent=VANISHED_ACCOUNT),
    "fb_insights": StoredTable("fb_ad_insights", facebook.INSIGHT_KEYS, "date"),
    "fb_campaigns": StoredTable("fb_ad_campaigns", ("campaign_id",)),
    "fb_adsets": StoredTable("fb_ad_adsets", ("adset_id",)),
    "fb_ads": StoredTable("fb_ad_ads", ("ad_id",)),
    "fb_creatives": StoredTable("fb_ad_creatives", ("creative_id",)),
    "fb_pages": StoredTable("fb_pages", ("team", "page_id")),
    "gg_accounts": StoredTable("gg_ad_accounts", ("id",)),
    "gg_insights": StoredTable("gg_ad_insights", google.GG_INSIGHT_KEYS, "date"),
    "orders": StoredTable("pos_orders", orders.ORDER_KEYS, "business_date"),
    "order_sources": StoredTable("pos_order_sources", pos.SOURCE_KEYS, absent={"updated_flag": -1},
                                 landed=f"shop_id IS DISTINCT FROM '{DEFAULT_RULES.placeholder_shop}'"),
    "tags": StoredTable("pos_tags", ("shop_id", "tag_id", "group_id")),
    "expenses": StoredTable("expense_approvals", ("request_no", "assignee")),
    "topups": StoredTable("topup_advances", ("request_no",)),
    "departments": StoredTable("departments", ("record_id",)),
    "rates": StoredTable("exchange_rates", ("record_id",)),
    "employee_kpis": StoredTable("employee_kpi", ("employee", "date")),
    "team_kpis": StoredTable("team_kpi", ("team", "date")),
    "marketers": StoredTable("marketer_map", ("record_id",)),
    "shops": StoredTable("shop_map", ("record_id",)),
    "team_regions": StoredTable("team_region_bridge", ("region", "team")),
    "source_owners": StoredTable("source_owners", ("record_id",)),
    "utm_registry": StoredTable("utm_registry", ("utm_source",)),
    "self_kpis": StoredTable("daily_self_kpi", ("record_id",)),
    "tiktok": StoredTable("tiktok_spend", ("record_id",)),
    "users": StoredTable("staff_directory", ("user_id",)),
}


def fact_table(spark: SparkSession, root: str, name: str, rules: BusinessRules = DEFAULT_RULES) -> FactTable:
    """The stored fact table ``name`` (orders or insights) that loads write and reports read."""
    table = STORED_TABLES[name]
    created = business_day(F.col("inserted_at"), rules.business_hours_offset) if name == "orders" else None
    return FactTable(spark, f"{root.rstrip('/')}/golden/{name}", table.keys, table.partition_by, created)


class Golden:
    """Golden tables derived from the landed tables under ``base_dir``.

    With ``warehouse``, tables that a load run materialised there (see :func:`write_golden_tables`) are
    read instead of recomputed, and date filters on facts prune their date partitions. Sheet-derived
    dimensions are read without the recent-days filter, as reports need all records.

    ``since`` (inclusive) and ``before`` (exclusive) limit landed rows by ``fetched_at``; tables without that time are
    read whole.
    """

    def __init__(self, spark: SparkSession, base_dir: str, rules: BusinessRules = DEFAULT_RULES,
                 warehouse: str | None = None, since: dt.datetime | None = None, before: dt.datetime | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.rules = rules
        self.warehouse = Warehouse(spark, warehouse) if warehouse else None
        self.since = since
        self.before = before

    def _pick(self, name: str, build) -> DataFrame:
        stored = self.stored(name)
        return stored if stored is not None else build()

    def stored(self, name: str) -> DataFrame | None:
        """The materialised golden table ``name``, or None."""
        if self.warehouse is None:
            return None
        if STORED_TABLES[name].partition_by:
            return fact_table(self.spark, self.warehouse.root, name, self.rules).read()
        return self.warehouse.read(f"golden/{name}")

    def landed(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.base_dir, name)
        if "fetched_at" not in rows.columns:
            return rows
        if self.since is not None:
            rows = rows.filter(F.col("fetched_at") >= ntz_lit(self.since))
        if self.before is not None:
            rows = rows.filter(F.col("fetched_at") < ntz_lit(self.before))
        return rows

    # landed tables
    @cached_property
    def order_feed(self) -> DataFrame:
        return self.landed("order_feed")

    @cached_property
    def insight_feed(self) -> DataFrame:
        return self.landed("insight_feed")

    @cached_property
    def graph_pages(self) -> DataFrame:
        return self.landed("graph_pages")

    @cached_property
    def pos_pages(self) -> DataFrame:
        return self.landed("pos_pages")

    @cached_property
    def sheet_pages(self) -> DataFrame:
        return self.landed("sheet_pages")

    @cached_property
    def board_pages(self) -> DataFrame:
        return self.landed("board_pages")

    # POS
    @cached_property
    def orders(self) -> DataFrame:
        return self._pick("orders", lambda: orders.pos_orders_load(self.order_feed))

    def orders_since(self, start: dt.datetime) -> DataFrame:
        """Golden orders, complete for those created at ``start`` (UTC) or later; older ones may be missing.

        Without a materialised table, only landed rows of orders with a version created since then are aggregated, so a
        week's report doesn't work through the whole order history.
        """
        if self.stored("orders") is not None:
            return self.orders
        feed = self.order_feed
        recent = feed.filter(F.col("inserted_at") >= ntz_lit(start)).select(
            F.col("shop_id").alias("of_shop"), F.col("id").alias("of_id")).distinct()
        same = F.col("shop_id").eqNullSafe(F.col("of_shop")) & F.col("id").eqNullSafe(F.col("of_id"))
        return orders.pos_orders_load(feed.join(recent, same, "left_semi"))

    @cached_property
    def order_sources(self) -> DataFrame:
        return self._pick("order_sources", lambda: pos.pos_order_sources_load(self.pos_pages, rules=self.rules))

    @cached_property
    def tags(self) -> DataFrame:
        return self._pick("tags", lambda: pos.pos_tags_load(self.pos_pages, self.rules))

    # Facebook
    @cached_property
    def fb_insights(self) -> DataFrame:
        return self._pick("fb_insights", lambda: facebook.fb_ad_insights_load(self.insight_feed))

    @cached_property
    def fb_accounts(self) -> DataFrame:
        return self._pick("fb_accounts", lambda: facebook.fb_ad_accounts_load(self.graph_pages, rules=self.rules))

    @cached_property
    def fb_campaigns(self) -> DataFrame:
        return self._pick("fb_campaigns", lambda: facebook.fb_ad_campaigns_load(self.graph_pages))

    @cached_property
    def fb_adsets(self) -> DataFrame:
        return self._pick("fb_adsets", lambda: facebook.fb_ad_adsets_load(self.graph_pages))

    @cached_property
    def fb_ads(self) -> DataFrame:
        return self._pick("fb_ads", lambda: facebook.fb_ad_ads_load(self.graph_pages))

    @cached_property
    def fb_creatives(self) -> DataFrame:
        return self._pick("fb_creatives", lambda: facebook.fb_ad_creatives_load(self.graph_pages))

    @cached_property
    def fb_creatives_patched(self) -> DataFrame:
        return facebook.fb_post_creatives_patch(self.fb_creatives, self.graph_pages)

    @cached_property
    def fb_pages(self) -> DataFrame:
        return self._pick("fb_pages", lambda: facebook.fb_pages_load(self.graph_pages))

    # Google
    @cached_property
    def gg_insights(self) -> DataFrame:
        return self._pick("gg_insights", lambda: google.gg_ad_insights_load(self.landed("google_rows"), self.rules))

    @cached_property
    def gg_accounts(self) -> DataFrame:
        return self._pick("gg_accounts", lambda: google.gg_ad_accounts_load(self.landed("google_customers")))

    # sheets
    @cached_property
    def shops(self) -> DataFrame:
        return self._pick("shops", lambda: sheets.shop_map_load(self.sheet_pages, self.rules))

    @cached_property
    def rates(self) -> DataFrame:
        return self._pick("rates", lambda: sheets.exchange_rates_load(self.sheet_pages, self.rules))

    @cached_property
    def team_regions(self) -> DataFrame:
        return self._pick("team_regions", lambda: sheets.team_region_bridge_load(self.sheet_pages, self.rules))

    @cached_property
    def source_owners(self) -> DataFrame:
        return self._pick("source_owners", lambda: sheets.source_owners_load(self.sheet_pages, None, self.rules))

    @cached_property
    def utm_registry(self) -> DataFrame:
        return self._pick("utm_registry", lambda: sheets.utm_registry_load(self.sheet_pages, None, self.rules))

    @cached_property
    def marketers(self) -> DataFrame:
        return self._pick("marketers", lambda: sheets.marketer_map_load(self.sheet_pages, self.rules))

    @cached_property
    def team_kpis(self) -> DataFrame:
        return self._pick("team_kpis", lambda: sheets.team_kpi_load(self.sheet_pages, None, self.rules))

    @cached_property
    def employee_kpis(self) -> DataFrame:
        return self._pick("employee_kpis", lambda: sheets.employee_kpi_load(self.sheet_pages, None, self.rules))

    @cached_property
    def self_kpis(self) -> DataFrame:
        return self._pick("self_kpis", lambda: sheets.daily_self_kpi_load(self.sheet_pages, self.rules))

    @cached_property
    def topups(self) -> DataFrame:
        return self._pick("topups", lambda: sheets.topup_advances_load(self.sheet_pages, self.rules))

    @cached_property
    def tiktok(self) -> DataFrame:
        return self._pick("tiktok", lambda: sheets.tiktok_spend_load(self.sheet_pages, self.rules))

    @cached_property
    def users(self) -> DataFrame:
        return self._pick("users", lambda: sheets.staff_directory_load(self.sheet_pages, self.rules))

    @cached_property
    def departments(self) -> DataFrame:
        return self._pick("departments", lambda: sheets.departments_load(self.sheet_pages, self.rules))

    @cached_property
    def expenses(self) -> DataFrame:
        return self._pick("expenses", lambda: sheets.expense_approvals_load(self.sheet_pages, self.rules))

    def board(self, sheet: str, mapping) -> DataFrame:
        return sheets.board(self.sheet_pages, sheet, mapping)


PARALLEL_LOADS = 8  # tables loaded at a time; most are too small to occupy a cluster


class LoadCounts(NamedTuple):
    """What one load run did to a stored golden table."""
    table_name: str
    inserted: int
    changed: int
    total: int


def _fact_rows(batches: Golden, name: str) -> DataFrame:
    """Landed rows of a fact table in its columns, with their arrival numbers."""
    if name == "orders":
        return orders.flatten_orders(batches.order_feed)
    if name == "fb_insights":
        return facebook.flatten_insights(batches.insight_feed)
    return google.flatten_google_rows(batches.landed("google_rows"), batches.rules)


def _store(wh: Warehouse, name: str, batches: Golden, keep: Callable[[DataFrame], DataFrame]) -> LoadCounts:
    """Upsert the batch of one golden table onto its stored version, counting new and changed rows while writing."""
    table = STORED_TABLES[name]
    if table.partition_by:
        facts = fact_table(wh.spark, wh.root, name, batches.rules)
        inserted, changed = facts.upsert(_fact_rows(batches, name), "ingest_seq")
        rows = facts.read()
        return LoadCounts(table.load, inserted, changed, 0 if rows is None else rows.count())
    stored = wh.read(f"golden/{name}")
    batch = keep(getattr(batches, name))
    patched = name == "fb_creatives"
    if batch.filter(table.landed).isEmpty() and (stored is None or not patched):
        return LoadCounts(table.load, 0, 0, 0 if stored is None else stored.count())
    merged = merge_keyed(stored, batch, table.keys, table.absent)
    if patched:
        merged = facebook.fb_post_creatives_patch(merged, batches.graph_pages)
    new = F.col("before").isNull()
    same = F.struct(*batch.columns).eqNullSafe(F.col("before"))
    counts = Observation()
    merged = merged.observe(counts, F.count_if(new).alias("inserted"), F.count_if(~new & ~same).alias("changed"),
                            F.count(F.lit(1)).alias("total")).drop("before")
    wh.write(f"golden/{name}", merged)
    return LoadCounts(table.load, **counts.get)


def write_golden_tables(spark: SparkSession, base_dir: str, root: str, rules: BusinessRules = DEFAULT_RULES,
                        since: dt.datetime | None = None, before: dt.datetime | None = None) -> list[LoadCounts]:
    """Upsert the rows landed from ``since`` until ``before`` into every golden table under ``root``.

    Of orders and insights only the dates that get new values are rewritten. Any other changed table gets a new version,
    so a failed load leaves the stored one as it was. An empty batch changes nothing.
    Otherwise accounts and order sources missing from the batch stay and are flagged, and creatives take the links of
    fetched posts. Orders carry a ``business_date`` partition column (the business day of ``inserted_at``) and insights
    are partitioned by ``date``, so trailing-window reports read only recent partitions.
    """
    batches = Golden(spark, base_dir, rules, since=since, before=before)
    wh = Warehouse(spark, root)
    with freed_shuffles(spark), scratch_tables(spark) as keep, ThreadPoolExecutor(PARALLEL_LOADS) as loads:
        return list(loads.map(lambda name: _store(wh, name, batches, keep), STORED_TABLES))
