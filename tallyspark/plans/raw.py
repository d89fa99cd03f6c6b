"""Raw tables: the landed values of each source as text, keyed by the source's own key.

Raw tables keep what the APIs returned before typing, so a golden table can be rebuilt or audited. Every
value is text (nested values as JSON, NULL kept NULL) and repeated keys keep each column's last non-null
value in arrival order. Page access tokens are never written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.jsonpath import variant_text
from tallyspark.operators.upsert import collapse_versions
from tallyspark.plans.golden import Golden
from tallyspark.sources.landed import entity_records, pos_records, sheet_records
from tallyspark.sources.sinks import as_text_columns, land_raw

# Top-level members kept per Graph entity kind (the fields the loads request).
GRAPH_FIELDS = {
    "adaccounts": ("id", "name", "currency", "balance", "account_status", "disable_reason",
                   "timezone_offset_hours_utc", "user_tasks"),
    "campaigns": ("id", "name", "account_id", "created_time", "updated_time", "status", "daily_budget",
                  "lifetime_budget", "budget_remaining", "objective"),
    "adsets": ("id", "name", "account_id", "created_time", "updated_time", "status", "daily_budget",
               "lifetime_budget", "budget_remaining", "campaign_id", "optimization_goal"),
    "ads": ("id", "name", "account_id", "campaign_id", "adset_id", "created_time", "updated_time", "status",
            "creative"),
    "adcreatives": ("id", "name", "status", "account_id", "actor_id", "call_to_action_type", "object_story_id",
                    "object_story_spec", "asset_feed_spec"),
    "pages": ("id", "name", "tasks", "category"),
}
# Raw key of each Graph kind: accounts and pages are listed per team.
GRAPH_KEYS = {"adaccounts": ("id", "team"), "pages": ("id", "team")}


def raw_graph(pages: DataFrame, kind: str) -> DataFrame:
    recs = entity_records(pages, kind)
    fields = GRAPH_FIELDS[kind]
    rows = recs.select(*[variant_text(F.try_variant_get("record", f'$["{f}"]', "variant")).alias(f) for f in fields],
                       F.col("team"), F.col("seq")).filter(F.col("id").isNotNull())
    keys = list(GRAPH_KEYS.get(kind, ("id",)))
    return collapse_versions(rows, keys, "seq")


def raw_pos(pages: DataFrame, kind: str, fields: Sequence[str]) -> DataFrame:
    recs = pos_records(pages, kind)
    rows = recs.select(*[variant_text(F.try_variant_get("record", f'$["{f}"]', "variant")).alias(f) for f in fields
                         if f != "shop_id"],
                       F.coalesce(variant_text(F.try_variant_get("record", "$.shop_id", "variant")),
                                  F.col("shop_id").cast("string")).alias("shop_id"),
                       F.struct("batch_id", "landing_id", "position").alias("seq"))
    return collapse_versions(rows.filter(F.col("id").isNotNull()), ["id", "shop_id"], "seq")


def raw_sheet(pages: DataFrame, sheet: str, key: str = "record_id") -> DataFrame:
    """Sheet records keyed by record id (named ``key``), the fields as JSON text."""
    recs = sheet_records(pages, sheet).select(F.col("record_id").alias(key), F.to_json("fields").alias("fields"),
                                              F.col("last_modified").cast("string").alias("last_modified"), "seq")
    return collapse_versions(recs, [key], "seq")


SHEETS = ("expense_approvals", "topup_advances", "departments", "exchange_rate", "kpi_employee", "kpi_team",
          "marketer_map", "shop_map", "mkt_sources", "self_kpi_daily", "tiktok_manual", "users")


ORDER_LANDING_COLUMNS = ("batch_id", "page_no", "fetched_at")


def landed_order_text(feed: DataFrame) -> DataFrame:
    """Landed order rows with all columns as text, and their arrival numbers."""
    return feed.select(*as_text_columns(feed, exclude=("ingest_seq", *ORDER_LANDING_COLUMNS)), "ingest_seq")


def raw_order_rows(feed: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The latest landed state of every order, all columns as text, upserted onto ``stored``."""
    return land_raw(stored, feed.drop(*ORDER_LANDING_COLUMNS), ["shop_id", "id"], "ingest_seq")


def raw_tables(g: Golden) -> dict[str, DataFrame]:
    """Every raw table by name, built from the landed tables of ``g``."""
    google_rows = g.landed("google_rows").withColumn("ad_id", F.col("ad_group_ad.ad.id")).withColumn(
        "date", F.col("segments.date"))
    customers = g.landed("google_customers").withColumn("id", F.col("customer_client.id"))
    out = {
        "raw_pos_orders": raw_order_rows(g.order_feed),
        "raw_fb_ad_insights": land_raw(None, g.insight_feed, ["ad_id", "date_start"], "ingest_seq"),
        "raw_gg_ad_insights": land_raw(None, google_rows, ["ad_id", "date"], "ingest_seq"),
        "raw_gg_ad_accounts": land_raw(None, customers, ["id", "team"], "ingest_seq"),
        "raw_pos_order_sources": raw_pos(g.pos_pages, "order_sources", (
            "id", "shop_id", "name", "custom_id", "link_source_id", "parent_id", "project_id", "inserted_at", "updated_at")),
        "raw_pos_tags": raw_pos(g.pos_pages, "tags", ("id", "name", "groups")),
        "raw_render_utm": raw_sheet(g.sheet_pages, "render_utm", "utm_source"),
    }
    for kind in GRAPH_FIELDS:
        out[f"raw_fb_{kind}"] = raw_graph(g.graph_pages, kind)
    for sheet in SHEETS:
        out[f"raw_{sheet}"] = raw_sheet(g.sheet_pages, sheet)
    return out
