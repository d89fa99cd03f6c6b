"""Google Ads golden tables: client accounts and daily ad insights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES, BusinessRules
from tallyspark.functions.money import scale_micros
from tallyspark.functions.text import query_param
from tallyspark.operators.upsert import first_per_key, upsert_coalesce

GG_ACCOUNT_COLUMNS = ("id", "name", "currency", "time_zone", "is_manager", "is_test_account", "status", "level",
                      "client_customer", "team", "mcc_id")


def gg_ad_accounts_load(customers: DataFrame) -> DataFrame:
    """One row per client account id from its first landed row (first manager and team win)."""
    cc = F.col("customer_client")
    rows = customers.select(
        cc["id"].cast("bigint").alias("id"), cc["descriptive_name"].alias("name"),
        cc["currency_code"].alias("currency"), cc["time_zone"].alias("time_zone"),
        cc["manager"].cast("int").alias("is_manager"), cc["test_account"].cast("int").alias("is_test_account"),
        cc["status"].alias("status"), cc["level"].cast("int").alias("level"),
        cc["client_customer"].alias("client_customer"), F.col("team"), F.col("mcc_id").cast("bigint").alias("mcc_id"),
        F.col("ingest_seq"),
    ).filter(F.col("id").isNotNull())
    return first_per_key(rows, ["id"], "ingest_seq", list(GG_ACCOUNT_COLUMNS[1:])).select(*GG_ACCOUNT_COLUMNS)


GG_INSIGHT_COLUMNS = ("account_id", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name",
                      "final_urls", "ad_type", "utm_source", "date", "spend", "clicks", "conversions", "average_cpm",
                      "average_cpe", "average_cpc", "average_time_on_site")
GG_INSIGHT_KEYS = ("ad_id", "date")


def flatten_google_rows(rows: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Golden-shaped Google rows with ``ingest_seq``: first final URL, its UTM source, money from micros."""
    ad = F.col("ad_group_ad.ad")
    m = F.col("metrics")
    url = F.get(ad["final_urls"], 0)
    return rows.select(
        F.col("customer_id").cast("bigint").alias("account_id"),
        F.col("campaign.id").cast("bigint").alias("campaign_id"), F.col("campaign.name").alias("campaign_name"),
        F.col("ad_group.id").cast("bigint").alias("adset_id"), F.col("ad_group.name").alias("adset_name"),
        ad["id"].cast("bigint").alias("ad_id"), ad["name"].alias("ad_name"),
        url.alias("final_urls"), ad["type"].alias("ad_type"), query_param(url, "utm_source").alias("utm_source"),
        F.try_to_date(F.col("segments.date")).alias("date"),
        scale_micros(m["cost_micros"], rules.micros_per_unit).alias("spend"),
        m["clicks"].cast("bigint").alias("clicks"), m["conversions"].cast("double").alias("conversions"),
        scale_micros(m["average_cpm"], rules.micros_per_unit).alias("average_cpm"),
        scale_micros(m["average_cpe"], rules.micros_per_unit).alias("average_cpe"),
        scale_micros(m["average_cpc"], rules.micros_per_unit).alias("average_cpc"),
        m["average_time_on_site"].cast("double").alias("average_time_on_site"),
        F.col("ingest_seq"),
    )


def apply_google_rows(stored: DataFrame | None, rows: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    golden = upsert_coalesce(stored, flatten_google_rows(rows, rules), list(GG_INSIGHT_KEYS), "ingest_seq",
                             [c for c in GG_INSIGHT_COLUMNS if c not in GG_INSIGHT_KEYS])
    return golden.select(*GG_INSIGHT_COLUMNS)


def gg_ad_insights_load(rows: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row per (ad_id, date); later landings restate earlier ones column by column."""
    return apply_google_rows(None, rows, rules)
