"""Sheet synchronisation and data-quality warnings published for people to act on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_AS_OF, DEFAULT_RULES
from tallyspark.functions.money import source_label, status_change
from tallyspark.functions.timefmt import business_day, business_ts, ntz_lit
from tallyspark.operators.batching import batch_number, number_within, ordered_batch_items
from tallyspark.plans import sheets
from tallyspark.plans.golden import Golden


def _midnight(value: dt.date) -> Column:
    return ntz_lit(value)


# ---------------------------------------------------------------- account sheet sync

SYNC_COLUMNS = ("op", "record_id", "account_id", "account_name", "team", "status", "new_status", "changed",
                "user_tasks", "balance", "leader_id")


def account_status_sync(g: Golden) -> DataFrame:
    """Create and update rows that bring the published account sheet in line with golden accounts."""
    rules = g.rules
    board = g.board("account_board", sheets.ACCOUNT_BOARD_MAPPING).select(
        "record_id", F.col("account_id").alias("b_account_id"), F.col("status").alias("b_status"),
        F.col("team").alias("b_team"))
    lost = F.lit(rules.lost_access)
    acc = g.fb_accounts.select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name"), "team", "user_tasks", "balance",
        F.when(F.col("status_name").isNull() | (F.col("account_status") == rules.vanished_account_status), lost)
        .otherwise(F.col("status_name")).alias("fresh_status"))
    joined = acc.join(board, F.col("account_id").eqNullSafe(F.col("b_account_id")) & F.col("team").eqNullSafe(F.col("b_team")), "full")
    changed, new_status = status_change(F.col("b_status"), F.col("fresh_status"), rules.lost_access)
    merged = joined.select(
        "record_id", F.coalesce("account_id", "b_account_id").alias("account_id"), "account_name",
        F.coalesce("team", "b_team").alias("team"), F.col("b_status").alias("status"),
        new_status.alias("new_status"), changed.alias("changed"), "user_tasks", "balance")
    leaders = g.board("team_leaders", sheets.LEADER_MAPPING).select(
        F.col("team").alias("l_team"), "leader_id")
    merged = merged.join(leaders, F.col("team") == F.col("l_team"), "left").drop("l_team")
    is_create = F.col("record_id").isNull()
    return merged.select(
        F.when(is_create, F.lit("create")).otherwise(F.lit("update")).alias("op"),
        "record_id", "account_id",
        F.when(is_create, F.col("account_name")).alias("account_name"), "team",
        F.when(is_create, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        "new_status",
        F.when(~is_create, F.col("changed")).alias("changed"),
        "user_tasks", "balance", "leader_id")


def sheet_change_batches(changes: DataFrame, size: int = DEFAULT_RULES.sheet_batch_size) -> DataFrame:
    """Cut change rows into API payloads of at most ``size`` records per operation.

    Create records are ``{fields}``; update records are ``{record_id, fields}``; NULL fields are omitted.
    """
    create_fields = F.struct(*[F.col(c) for c in SYNC_COLUMNS if c not in ("op", "record_id", "changed")])
    update_fields = F.struct(*[F.col(c) for c in SYNC_COLUMNS if c not in ("op", "account_name", "record_id")])
    payload = F.when(F.col("op") == "create", F.to_json(F.struct(create_fields.alias("fields")))).otherwise(
        F.to_json(F.struct(F.col("record_id"), update_fields.alias("fields"))))
    rows = changes.withColumn("item", payload)
    numbered = number_within(rows, ["op"], [F.col("account_id").asc_nulls_first(), F.col("team").asc_nulls_first(),
                                            F.col("record_id").asc_nulls_first(), F.col("item")])
    batched = numbered.withColumn("batch_no", batch_number(F.col("row_no"), size))
    out = batched.groupBy("op", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.concat(F.lit("["), F.array_join(ordered_batch_items(F.col("item"), F.col("row_no")), ","), F.lit("]")).alias("payload"))
    return out.select("op", "batch_no", "n", "payload")


# ---------------------------------------------------------------- undeclared pages

UNDECLARED_COLUMNS = ("team", "ad_account", "campaign_name", "adset_name", "ad_name", "ad_id", "page_id", "reason")


def _ad_pages(g: Golden, *columns: str) -> DataFrame:
    """Distinct advertised ads (account, ad and further insight ``columns``) with the account's team and name and the
    page (creative actor) of the ad. Days are dropped before any join."""
    acc = g.fb_accounts.select(F.col("id").alias("a_id"), F.col("team").alias("a_team"),
                                                 F.col("name").alias("a_name"))
    ads = g.fb_ads.select(F.col("ad_id").alias("x_ad"), F.col("creative_id").alias("x_creative"))
    cr = g.fb_creatives.select(F.col("creative_id").alias("c_id"), F.col("actor_id"))
    rows = g.fb_insights.select("account_id", "ad_id", *columns).distinct()
    rows = rows.join(acc, F.col("account_id") == F.col("a_id"), "left")
    rows = rows.join(ads, F.col("ad_id") == F.col("x_ad"), "left")
    rows = rows.join(cr, F.col("x_creative") == F.col("c_id"), "left")
    return rows


def undeclared_page_ads(g: Golden, as_of: dt.date = DEFAULT_AS_OF, ignored_pages: tuple[str, ...] = ()) -> DataFrame:
    """Ads whose page is not a live POS source (this reason wins) or has no owner on ``as_of``."""
    rules = g.rules
    h = rules.business_hours_offset
    at = _midnight(as_of)
    declared = g.source_owners.filter((business_ts(F.col("from_at"), h) <= at) & (at <= business_ts(F.col("until_at"), h)))
    declared = declared.select(F.col("order_source_id").alias("d_id")).distinct().withColumn("declared", F.lit(True))
    pos_ids = g.order_sources.filter(F.col("updated_flag") != -1).select(F.col("id").alias("p_id")).distinct().withColumn("in_pos", F.lit(True))
    rows = _ad_pages(g, "campaign_name", "adset_name", "ad_name").filter(F.col("actor_id").isNotNull())
    if ignored_pages:
        rows = rows.filter(~F.col("actor_id").isin(*ignored_pages))
    rows = rows.join(pos_ids, F.col("actor_id") == F.col("p_id"), "left")
    rows = rows.join(declared, F.col("actor_id") == F.col("d_id"), "left")
    rows = rows.filter(F.col("in_pos").isNull() | F.col("declared").isNull())
    reason = F.when(F.col("in_pos").isNull(), F.lit(rules.reason_not_in_pos)).otherwise(F.lit(rules.reason_no_owner))
    return rows.select(F.col("a_team").alias("team"), F.col("a_name").alias("ad_account"), "campaign_name", "adset_name",
                       "ad_name", "ad_id", F.col("actor_id").alias("page_id"), reason.alias("reason")).distinct()


def _handled_today(g: Golden, sheet: str, mapping, id_col: str, as_of: dt.date) -> DataFrame:
    b = g.board(sheet, mapping)
    return b.filter((F.col("status") == g.rules.handled_status)
                    & (business_day(F.col("created"), g.rules.business_hours_offset) >= F.lit(as_of).cast("date"))).select(id_col).distinct()


QUEUE_COLUMNS = ("sheet", *UNDECLARED_COLUMNS[:-1], "reason", "status")


def undeclared_page_queue(g: Golden, as_of: dt.date = DEFAULT_AS_OF, ignored_pages: tuple[str, ...] = ()) -> DataFrame:
    """Rows for the two work sheets: unhandled ads, and new pending pages not handled today, not in POS
    and never declared."""
    ads = undeclared_page_ads(g, as_of, ignored_pages)
    handled_ads = _handled_today(g, "ads_board", sheets.ADS_BOARD_MAPPING, "ad_id", as_of)
    handled_pages = _handled_today(g, "pages_board", sheets.PAGES_BOARD_MAPPING, "page_id", as_of)
    ad_rows = ads.join(handled_ads, "ad_id", "left_anti").select(
        F.lit("ads").alias("sheet"), *UNDECLARED_COLUMNS, F.lit(None).cast("string").alias("status"))
    known = (g.order_sources.select(F.col("id").alias("page_id"))
             .unionByName(g.source_owners.select(F.col("order_source_id").alias("page_id")))
             .unionByName(handled_pages.select("page_id")).distinct())
    pages = ads.select("team", "page_id", "reason").distinct().join(known, "page_id", "left_anti")
    null_s = F.lit(None).cast("string")
    page_rows = pages.select(F.lit("pages").alias("sheet"), "team", null_s.alias("ad_account"),
                             null_s.alias("campaign_name"), null_s.alias("adset_name"), null_s.alias("ad_name"),
                             null_s.alias("ad_id"), "page_id", "reason", F.lit(g.rules.pending_status).alias("status"))
    return ad_rows.select(*QUEUE_COLUMNS).unionByName(page_rows.select(*QUEUE_COLUMNS))


# ---------------------------------------------------------------- source catalog

CATALOG_COLUMNS = ("shop_id", "label", "source_id", "parent_id", "link_source_id", "source_type", "status")


def order_source_catalog(g: Golden, default_shop: str | None = None,
                         name_overrides: dict[str, str] | None = None) -> DataFrame:
    """POS sources with parent label and status, plus advertised pages that POS does not know."""
    rules = g.rules
    src = g.order_sources
    a = src.alias("a")
    b = src.select(F.col("id").alias("b_id"), F.col("shop_id").alias("b_shop"), F.col("name").alias("b_name"))
    joined = a.join(b, (F.col("a.parent_id") == F.col("b_id")) & (F.col("a.shop_id") == F.col("b_shop")), "left")
    name = F.col("a.name")
    if name_overrides:
        overrides = F.create_map(*[F.lit(x) for kv in name_overrides.items() for x in kv])
        name = F.coalesce(F.try_element_at(overrides, F.col("a.id")), name)
    part1 = joined.select(
        F.col("a.shop_id").alias("shop_id"), source_label(F.col("b_name"), name).alias("label"),
        F.col("a.id").alias("source_id"), F.col("a.parent_id").alias("parent_id"),
        F.col("a.link_source_id").alias("link_source_id"), F.col("b_name").alias("source_type"),
        F.when(F.col("a.updated_flag") != -1, F.lit(rules.source_active)).otherwise(F.lit(rules.source_removed)).alias("status"))
    # NOT IN semantics: a NULL source id would make every page ambiguous, so then no page is listed.
    null_ids = src.select(F.count_if(F.col("id").isNull()).alias("n")).scalar()
    actors = g.fb_creatives.select(F.col("actor_id")).filter(F.col("actor_id").isNotNull()).distinct()
    unknown = actors.join(src.select(F.col("id").alias("actor_id")), "actor_id", "left_anti").filter(null_ids == 0)
    part2 = unknown.select(
        F.lit(default_shop).cast("string").alias("shop_id"), F.lit(None).cast("string").alias("label"),
        F.col("actor_id").alias("source_id"), F.lit("-1").alias("parent_id"),
        F.lit(None).cast("string").alias("link_source_id"), F.lit("Facebook").alias("source_type"),
        F.lit(rules.unknown_page_status).alias("status"))
    return part1.unionByName(part2)


# ---------------------------------------------------------------- other warnings

def unlinked_pages(g: Golden) -> DataFrame:
    """Distinct (team, page) of advertised pages missing from the linked pages of any team; an ad without
    a stored ad, creative or actor gives a NULL page."""
    rows = _ad_pages(g).select(F.col("a_team").alias("team"), F.col("actor_id").alias("page_id"))
    linked = g.fb_pages.select("page_id").distinct()
    missing = rows.join(linked, "page_id", "left_anti")
    return missing.select("team", "page_id").distinct().orderBy(F.col("team").asc_nulls_first(), F.col("page_id").asc_nulls_first())


def resigned_owner_sources(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current or future source assignments whose owner has resigned (open-ended ones do not count)."""
    rules = g.rules
    users = g.users.select(F.col("user_id"), F.col("status").alias("u_status"))
    rows = g.source_owners.join(users, F.col("mkt_employee_id") == F.col("user_id"), "left")
    rows = rows.filter((F.col("from_at") < F.col("until_at")) & (F.col("u_status") == rules.resigned_status)
                       & (business_ts(F.col("until_at"), rules.business_hours_offset) >= _midnight(as_of)))
    return rows.select(F.col("order_source_id").alias("source_id"), F.col("order_source_name").alias("source_name"),
                       "team", F.col("mkt_employee_id").alias("owner")).orderBy(F.col("team").asc_nulls_first())
