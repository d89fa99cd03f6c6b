"""Facebook Ads golden tables from landed Graph pages and daily insight rows.

Each entity kind becomes one keyed table: records are exploded from the landed bodies, given their
arrival order (landing id, position), flattened with native expressions, and collapsed per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES, BusinessRules
from tallyspark.functions.jsonpath import variant_number, variant_path, variant_text
from tallyspark.functions.text import account_id_with_prefix, creative_link, decode_account_status, post_link, utm_params
from tallyspark.functions.timefmt import to_utc
from tallyspark.operators.upsert import collapse_versions, first_per_key, last_per_key, upsert_coalesce
from tallyspark.sources.landed import entity_records, graph_lookup_members


def _field(name: str) -> Column:
    return F.try_variant_get(F.col("record"), f'$["{name}"]', "variant")


def _text(name: str) -> Column:
    return variant_text(_field(name))


def _list_json(name: str) -> Column:
    """A list member as compact JSON text (NULL when absent)."""
    value = _field(name)
    return F.when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), F.to_json(value))


# ---------------------------------------------------------------- accounts

ACCOUNT_COLUMNS = ("id", "name", "currency", "balance", "account_status", "disable_reason", "timezone",
                   "user_tasks", "team", "status_name")


def account_rows(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    recs = entity_records(pages, "adaccounts")
    status = F.round(variant_number(_field("account_status")), 0).try_cast("int")
    return recs.select(
        _text("id").alias("id"), _text("name").alias("name"), _text("currency").alias("currency"),
        variant_number(_field("balance")).alias("balance"),
        status.alias("account_status"),
        F.round(variant_number(_field("disable_reason")), 0).try_cast("int").alias("disable_reason"),
        variant_number(_field("timezone_offset_hours_utc")).alias("timezone"),
        _list_json("user_tasks").alias("user_tasks"),
        F.col("team"),
        decode_account_status(status, rules.account_status_names).alias("status_name"),
        F.col("seq"),
    ).filter(F.col("id").isNotNull())


def fb_ad_accounts_load(pages: DataFrame, stored: DataFrame | None = None,
                        rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row per account id from its first record (an account under two teams belongs to the first).

    Stored accounts absent from the pages are kept with the vanished status and no status name.
    """
    fresh = first_per_key(account_rows(pages, rules), ["id"], "seq", [c for c in ACCOUNT_COLUMNS if c != "id"])
    if stored is None:
        return fresh.select(*ACCOUNT_COLUMNS)
    vanished = (stored.join(fresh.select("id"), "id", "left_anti")
                .withColumn("account_status", F.lit(rules.vanished_account_status))
                .withColumn("status_name", F.lit(None).cast("string")))
    return fresh.select(*ACCOUNT_COLUMNS).unionByName(vanished.select(*ACCOUNT_COLUMNS))


# ---------------------------------------------------------------- insights

ACTION_METRICS = (
    ("page_engagement", "actions", "page_engagement"),
    ("landing_page_view", "actions", "landing_page_view"),
    ("page_like", "actions", "like"),
    ("post_reaction", "actions", "post_reaction"),
    ("link_click", "actions", "link_click"),
    ("post_share", "actions", "post"),
    ("post_comment", "actions", "comment"),
    ("messaging_first_reply", "actions", "onsite_conversion.messaging_first_reply"),
    ("total_messaging_connection", "actions", "onsite_conversion.total_messaging_connection"),
    ("fb_pixel_complete_registration", "actions", "offsite_conversion.fb_pixel_complete_registration"),
    ("website_ctr", "website_ctr", "link_click"),
    ("video_play", "video_play_actions", "video_view"),
    ("video_avg_time_watched", "video_avg_time_watched_actions", "video_view"),
    ("video_p25_watched", "video_p25_watched_actions", "video_view"),
    ("video_p50_watched", "video_p50_watched_actions", "video_view"),
    ("video_p75_watched", "video_p75_watched_actions", "video_view"),
    ("video_p95_watched", "video_p95_watched_actions", "video_view"),
    ("video_p100_watched", "video_p100_watched_actions", "video_view"),
)
BASE_METRICS = ("spend", "reach", "clicks", "impressions", "unique_clicks", "frequency")
DIMENSIONS = ("account_id", "team", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id",
              "ad_name", "objective", "optimization_goal")
INSIGHT_COLUMNS = (*DIMENSIONS, "date", *BASE_METRICS, *[m for m, _, _ in ACTION_METRICS])
INSIGHT_KEYS = ("ad_id", "date")


def action_value(actions: Column, action_type: str) -> Column:
    """Value of the last element of a ``[{action_type, value}]`` list with that type; absent is NULL."""
    last = F.try_element_at(F.filter(actions, lambda a: a["action_type"] == F.lit(action_type)), F.lit(-1))
    return last["value"].try_cast("double")


def flatten_insights(feed: DataFrame) -> DataFrame:
    """Golden-shaped insight rows with ``ingest_seq``: numbers parsed, action lists pivoted in place."""
    return feed.select(
        *[F.col(c) for c in DIMENSIONS],
        F.try_to_date(F.col("date_start")).alias("date"),
        *[F.col(m).try_cast("double").alias(m) for m in BASE_METRICS],
        *[action_value(F.col(src), kind).alias(name) for name, src, kind in ACTION_METRICS],
        F.col("ingest_seq"),
    )


def apply_insight_rows(stored: DataFrame | None, feed_rows: DataFrame) -> DataFrame:
    golden = upsert_coalesce(stored, flatten_insights(feed_rows), list(INSIGHT_KEYS), "ingest_seq",
                             [c for c in INSIGHT_COLUMNS if c not in INSIGHT_KEYS])
    return golden.select(*INSIGHT_COLUMNS)


def fb_ad_insights_load(feed: DataFrame) -> DataFrame:
    """One row per (ad_id, date); later rows restate earlier ones column by column."""
    return apply_insight_rows(None, feed)


# ---------------------------------------------------------------- campaigns, ad sets, ads

def _budget(name: str) -> Column:
    return variant_number(_field(name)).alias(name)


def _entity(pages: DataFrame, kind: str, key: str, columns: dict[str, Column]) -> DataFrame:
    recs = entity_records(pages, kind)
    rows = recs.select(*[c.alias(n) for n, c in columns.items()], F.col("team"), F.col("seq"))
    rows = rows.filter(F.col(key).isNotNull())
    out = [n for n in columns if n != key] + ["team"]
    return collapse_versions(rows, [key], "seq", out).select(*columns.keys(), "team")


CAMPAIGN_COLUMNS = ("campaign_id", "campaign_name", "account_id", "status", "objective", "daily_budget",
                    "lifetime_budget", "budget_remaining", "created_time_utc", "campaign_last_updated_time_utc", "team")


def fb_ad_campaigns_load(pages: DataFrame) -> DataFrame:
    return _entity(pages, "campaigns", "campaign_id", {
        "campaign_id": _text("id"), "campaign_name": _text("name"),
        "account_id": account_id_with_prefix(_text("account_id")), "status": _text("status"),
        "objective": _text("objective"), "daily_budget": _budget("daily_budget"),
        "lifetime_budget": _budget("lifetime_budget"), "budget_remaining": _budget("budget_remaining"),
        "created_time_utc": to_utc(_text("created_time")),
        "campaign_last_updated_time_utc": to_utc(_text("updated_time")),
    })


def fb_ad_adsets_load(pages: DataFrame) -> DataFrame:
    return _entity(pages, "adsets", "adset_id", {
        "adset_id": _text("id"), "adset_name": _text("name"),
        "account_id": account_id_with_prefix(_text("account_id")), "status": _text("status"),
        "campaign_id": _text("campaign_id"), "optimization_goal": _text("optimization_goal"),
        "daily_budget": _budget("daily_budget"), "lifetime_budget": _budget("lifetime_budget"),
        "budget_remaining": _budget("budget_remaining"),
        "created_time_utc": to_utc(_text("created_time")),
        "adset_last_updated_time_utc": to_utc(_text("updated_time")),
    })


def fb_ad_ads_load(pages: DataFrame) -> DataFrame:
    return _entity(pages, "ads", "ad_id", {
        "ad_id": _text("id"), "ad_name": _text("name"), "account_id": account_id_with_prefix(_text("account_id")),
        "status": _text("status"), "campaign_id": _text("campaign_id"), "adset_id": _text("adset_id"),
        "creative_id": variant_text(variant_path(F.col("record"), ["creative", "id"])),
        "created_time_utc": to_utc(_text("created_time")),
        "ad_last_updated_time_utc": to_utc(_text("updated_time")),
    })


# ---------------------------------------------------------------- creatives, posts, pages

CREATIVE_COLUMNS = ("creative_id", "creative_name", "account_id", "status", "actor_id", "call_to_action_type",
                    "object_story_id", "link", "object_type", "utm_source", "utm_medium", "utm_campaign",
                    "utm_term", "team")
LINK_COLUMNS = ("link", "object_type", "utm_source", "utm_medium", "utm_campaign", "utm_term")


def fb_ad_creatives_load(pages: DataFrame) -> DataFrame:
    """Creatives with their landing link, its origin and the link's UTM parameters."""
    link, origin = creative_link(F.col("record"))
    utm = utm_params(F.col("link"))
    recs = entity_records(pages, "adcreatives").select(
        _text("id").alias("creative_id"), _text("name").alias("creative_name"),
        account_id_with_prefix(_text("account_id")).alias("account_id"), _text("status").alias("status"),
        _text("actor_id").alias("actor_id"), _text("call_to_action_type").alias("call_to_action_type"),
        _text("object_story_id").alias("object_story_id"), link.alias("link"), origin.alias("object_type"),
        F.col("team"), F.col("seq"))
    recs = recs.select("*", *[c.alias(n) for n, c in utm.items()]).filter(F.col("creative_id").isNotNull())
    out = [c for c in CREATIVE_COLUMNS if c != "creative_id"]
    return collapse_versions(recs, ["creative_id"], "seq", out).select(*CREATIVE_COLUMNS)


def latest_posts(pages: DataFrame) -> DataFrame:
    """The last landed object per post id, with its resolved landing link."""
    members = graph_lookup_members(pages, ("posts",))
    posts = members.select(F.coalesce(F.try_variant_get("record", "$.id", "string"), F.col("member_key")).alias("post_id"),
                           F.col("record"), F.struct("landing_id", "position").alias("seq"))
    posts = posts.filter(F.try_variant_get("record", "$.id", "string").isNotNull())
    last = last_per_key(posts, ["post_id"], "seq", ["record"])
    return last.select("post_id", post_link(F.col("record")).alias("post_link"))


def fb_post_creatives_patch(creatives: DataFrame, pages: DataFrame) -> DataFrame:
    """Patch link, UTM fields and object type of creatives whose story post was fetched.

    Only creatives with a fetched post change; a NULL value from the post keeps the stored one.
    """
    posts = latest_posts(pages)
    c = creatives.alias("c")
    p = posts.alias("p")
    joined = c.join(p, F.col("c.object_story_id") == F.col("p.post_id"), "left")
    matched = F.col("p.post_id").isNotNull()
    new_utm = utm_params(F.col("p.post_link"))
    patched = {
        "link": F.coalesce(F.col("p.post_link"), F.col("c.link")),
        "object_type": F.lit("page_post"),
        **{k: F.coalesce(v, F.col(f"c.{k}")) for k, v in new_utm.items()},
    }
    cols = [F.when(matched, patched[n]).otherwise(F.col(f"c.{n}")).alias(n) if n in patched else F.col(f"c.{n}")
            for n in creatives.columns]
    return joined.select(*cols)


PAGE_COLUMNS = ("team", "page_id", "page_name", "user_tasks", "category", "has_page_token")


def fb_pages_load(pages: DataFrame) -> DataFrame:
    """One row per (team, page_id); only whether a page token exists is kept, never the token."""
    token = _text("access_token")
    recs = entity_records(pages, "pages").select(
        F.col("team"), _text("id").alias("page_id"), _text("name").alias("page_name"),
        _list_json("tasks").alias("user_tasks"), _text("category").alias("category"),
        (token.isNotNull() & (token != "")).alias("has_page_token"), F.col("seq"),
    ).filter(F.col("page_id").isNotNull())
    return collapse_versions(recs, ["team", "page_id"], "seq", list(PAGE_COLUMNS[2:])).select(*PAGE_COLUMNS)


def _last_action_sql(column: str, kind: str) -> str:
    return f"TRY_CAST(list_filter({column}, lambda a: a.action_type = '{kind}')[-1].value AS DOUBLE)"


# Independent statement of the golden Facebook insights for DuckDB over the landed ``insight_feed``
# view: one row per (ad_id, date), each column the value of its last non-null row by ingest_seq.
GOLDEN_FB_INSIGHTS_SQL = (
    "WITH flat AS (SELECT ingest_seq, " + ", ".join(DIMENSIONS)
    + ", TRY_CAST(date_start AS DATE) AS date, "
    + ", ".join(f"TRY_CAST({m} AS DOUBLE) AS {m}" for m in BASE_METRICS) + ", "
    + ", ".join(f"{_last_action_sql(src, kind)} AS {name}" for name, src, kind in ACTION_METRICS)
    + " FROM insight_feed) SELECT "
    + ", ".join(f"arg_max({c}, ingest_seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" if c not in INSIGHT_KEYS else c
                for c in INSIGHT_COLUMNS)
    + " FROM flat GROUP BY ad_id, date"
)
