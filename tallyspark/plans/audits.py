"""Data-quality audits: rate coverage, overlapping owner assignments, untracked creatives and feed
lateness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timefmt import business_day, micros_between, ntz_lit
from tallyspark.operators.batching import number_within
from tallyspark.operators.joins import in_half_open
from tallyspark.plans.golden import Golden
from tallyspark.session import materialize


def fx_rate_coverage(g: Golden) -> DataFrame:
    """Currency days with no rate (gap) or several rates (overlap) over the span of order and ad days."""
    shops = g.shops.select(F.col("shop_id").alias("s_shop"), F.col("currency").alias("s_currency"))
    accounts = g.fb_accounts.select(F.col("id").alias("account_id"), "currency")

    def span(day):
        return F.min(day).alias("first_day"), F.max(day).alias("last_day")

    created = business_day(F.col("inserted_at"), g.rules.business_hours_offset)
    order_spans = g.orders.groupBy("shop_id", "order_currency").agg(*span(created)).join(
        shops, F.col("shop_id") == F.col("s_shop"), "left").withColumn("currency", F.coalesce("order_currency", "s_currency"))
    ad_spans = g.fb_insights.groupBy("account_id").agg(*span(F.col("date"))).join(accounts, "account_id", "left")
    columns = ["currency", "first_day", "last_day"]
    # Written once, so that each feed is read once: one row per currency.
    spans = materialize(order_spans.select(columns).unionByName(ad_spans.select(columns)).groupBy("currency").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    first_day = spans.select(F.min("first_day")).scalar()
    last_day = spans.select(F.max("last_day")).scalar()
    currencies = spans.where("currency IS NOT NULL")
    days = currencies.select("currency", F.explode(F.sequence(first_day, last_day)).alias("day"))
    rates = g.rates.select(F.col("currency").alias("r_currency"), "from_at", "until_at")
    joined = days.join(rates, (F.col("currency") == F.col("r_currency")) & in_half_open(F.col("day"), F.col("from_at"), F.col("until_at")), "left")
    counted = joined.groupBy("currency", "day").agg(F.count("r_currency").alias("n_rates"))
    return counted.filter(F.col("n_rates") != 1).withColumn(
        "issue", F.when(F.col("n_rates") == 0, F.lit("gap")).otherwise(F.lit("overlap")))


# Stands in for an open end when sorting interval ends (sheet times are capped well before it).
_OPEN_END = dt.datetime(9999, 12, 31)


def source_owner_overlaps(g: Golden) -> DataFrame:
    """Pairs of owner assignments of one source whose half-open validity intervals overlap.

    A sweep instead of a self join: assignments of a source are ranked by start; for each assignment
    ``a`` the later-starting ones that begin before ``a`` ends are exactly the ranks up to ``hi(a)``,
    the number of starts before ``a``'s end. ``hi`` comes from numbering the merged, sorted stream of
    starts and ends, so only candidate pairs are ever produced, never all pairs of a source.
    """
    owners = g.source_owners.filter(F.col("order_source_id").isNotNull() & F.col("from_at").isNotNull()).select(
        F.col("order_source_id").alias("src"), "record_id", "team", "from_at", "until_at")
    ranked = number_within(owners, ["src"], [F.col("from_at"), F.col("record_id")], "rank")
    end = F.coalesce(F.col("until_at"), ntz_lit(_OPEN_END))
    # Ends sort before starts at equal times: a start equal to an end does not overlap.
    starts = owners.select("src", F.col("from_at").alias("t"), F.lit(1).alias("kind"), "record_id")
    ends = owners.select("src", end.alias("t"), F.lit(0).alias("kind"), "record_id")
    merged = number_within(starts.unionByName(ends), ["src"], [F.col("t"), F.col("kind"), F.col("record_id")], "pos")
    ends_ranked = number_within(ends, ["src"], [F.col("t"), F.col("record_id")], "end_rank")
    hi = merged.filter(F.col("kind") == 0).join(ends_ranked.select("src", "record_id", "end_rank"), ["src", "record_id"]).select(
        "src", "record_id", (F.col("pos") - F.col("end_rank")).alias("hi"))
    a = ranked.join(hi, ["src", "record_id"])
    cand = a.select("src", F.col("record_id").alias("a_rec"), F.col("team").alias("a_team"), F.col("from_at").alias("a_from"),
                    F.col("until_at").alias("a_until"),
                    F.explode(F.sequence(F.col("rank") + 1, F.greatest(F.col("hi"), F.col("rank") + 1))).alias("b_rank"),
                    F.col("hi"))
    cand = cand.filter(F.col("b_rank") <= F.col("hi"))
    b = ranked.select(F.col("src").alias("b_src"), F.col("rank").alias("b_rank2"), F.col("record_id").alias("b_rec"),
                      F.col("team").alias("b_team"), F.col("from_at").alias("b_from"), F.col("until_at").alias("b_until"))
    pairs = cand.join(b, (F.col("src") == F.col("b_src")) & (F.col("b_rank") == F.col("b_rank2")))
    overlap = (F.col("b_until").isNull() | (F.col("a_from") < F.col("b_until"))) & \
              (F.col("a_until").isNull() | (F.col("b_from") < F.col("a_until")))
    pairs = pairs.filter(overlap)
    first = F.col("a_rec") < F.col("b_rec")
    return pairs.select(
        F.col("src").alias("order_source_id"),
        F.when(first, F.col("a_rec")).otherwise(F.col("b_rec")).alias("record_a"),
        F.when(first, F.col("b_rec")).otherwise(F.col("a_rec")).alias("record_b"),
        F.when(first, F.col("a_team")).otherwise(F.col("b_team")).alias("team_a"),
        F.when(first, F.col("b_team")).otherwise(F.col("a_team")).alias("team_b"),
        F.greatest(F.col("a_from"), F.col("b_from")).alias("overlap_start"),
        F.least(F.col("a_until"), F.col("b_until")).alias("overlap_end"))


def creative_tracking_gaps(g: Golden) -> DataFrame:
    """Creatives whose landing link lacks tracking: no link, no UTM source, or an unregistered one."""
    registry = g.utm_registry.select(F.col("utm_source").alias("r_code")).distinct().withColumn("registered", F.lit(True))
    cr = g.fb_creatives_patched.join(registry, F.col("utm_source") == F.col("r_code"), "left")
    issue = (F.when(F.col("link").isNull(), F.lit("no_link"))
             .when(F.col("utm_source").isNull(), F.lit("no_utm"))
             .when(F.col("registered").isNull(), F.lit("unregistered")))
    return cr.select("creative_id", "team", "link", "utm_source", issue.alias("issue")).filter(F.col("issue").isNotNull())


def _link_values(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``link`` and ``value`` (as text) of each row and link, in one pass over the table."""
    return table.select(F.inline(F.array(*[
        F.struct(F.lit(link).alias("link"), F.col(column).cast("string").alias("value")) for link, column in columns.items()])))


def reference_gaps(g: Golden) -> DataFrame:
    """Values that reports look up in another golden table and don't find there, with the number of rows that hold them.

    Values are counted before they are looked up, so a hot value is one row by then. NULL is never found.
    """
    holders = [
        (g.orders, {"order_shop": "shop_id", "order_utm": "p_utm_source", "order_marketer": "marketer_id"}),
        (g.fb_insights, {"fb_account": "account_id", "fb_ad": "ad_id"}), (g.fb_ads, {"fb_creative": "creative_id"}),
        (g.gg_insights, {"google_account": "account_id"}), (g.fb_accounts, {"account_team": "team"}),
        (g.source_owners, {"source_owner": "mkt_employee_id"})]
    found_in = [
        (g.shops, {"order_shop": "shop_id"}), (g.utm_registry, {"order_utm": "utm_source"}),
        (g.marketers, {"order_marketer": "marketer_id"}), (g.fb_accounts, {"fb_account": "id"}), (g.fb_ads, {"fb_ad": "ad_id"}),
        (g.fb_creatives, {"fb_creative": "creative_id"}), (g.gg_accounts, {"google_account": "id"}),
        (g.team_regions, {"account_team": "team"}), (g.users, {"source_owner": "user_id"})]
    used = reduce(DataFrame.unionByName, [_link_values(*held) for held in holders])
    known = reduce(DataFrame.unionByName, [_link_values(*held) for held in found_in])
    return used.groupBy("link", "value").agg(F.count(F.lit(1)).alias("n_rows")).join(known, ["link", "value"], "left_anti")


def _seconds_between(later: Column, earlier: Column) -> Column:
    return micros_between(earlier, later) / F.lit(1_000_000)


def feed_lateness_audit(g: Golden) -> DataFrame:
    """Per shop and landing day: landed rows, late landings beyond the re-read overlap, exact replays
    and re-read duplicates.

    Copies and re-reads are counted by keyed aggregates joined back on their keys (pre-aggregated, so
    a landing replayed many times is one row per key by then), never by a window over a group.
    """
    rules = g.rules
    feed = g.order_feed.select(
        "shop_id", "id", "ingest_seq", "updated_at",
        business_day(F.col("fetched_at"), rules.business_hours_offset).alias("landing_day"),
        _seconds_between(F.col("fetched_at"), F.col("updated_at")).alias("late_s"))
    overlap_s = rules.reread_overlap_minutes * 60
    per_seq = feed.groupBy("shop_id", "landing_day", "ingest_seq", "id", "updated_at").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("late_s") > overlap_s).alias("late"), F.max("late_s").alias("max_late"))
    seq_total = per_seq.groupBy(F.col("ingest_seq").alias("q_seq")).agg(F.sum("n").alias("seq_n"))
    versions = per_seq.groupBy(F.col("shop_id").alias("v_shop"), F.col("id").alias("v_id"), F.col("updated_at").alias("v_upd")).agg(
        F.count_distinct("ingest_seq").alias("n_seqs"))
    rows = per_seq.join(seq_total, F.col("ingest_seq") == F.col("q_seq"), "left")
    rows = rows.join(versions, (F.col("shop_id") == F.col("v_shop")) & (F.col("id") == F.col("v_id"))
                     & (F.col("updated_at") == F.col("v_upd")), "left")
    out = rows.groupBy("shop_id", "landing_day").agg(
        F.sum("n").alias("landed_rows"), F.sum("late").alias("late_rows"), F.max("max_late").alias("max_late"),
        F.sum(F.when(F.col("seq_n") > 1, F.col("n")).otherwise(0)).alias("replayed_rows"),
        F.sum(F.when(F.col("n_seqs") > 1, F.col("n")).otherwise(0)).alias("reread_rows"))
    return out.select("shop_id", "landing_day", F.col("landed_rows").cast("bigint"), F.col("late_rows").cast("bigint"),
                      F.when(F.col("max_late") > 0, F.floor("max_late")).cast("bigint").alias("max_late_seconds"),
                      F.col("replayed_rows").cast("bigint"), F.col("reread_rows").cast("bigint"))


# Independent statement for DuckDB over the landed ``order_feed`` view.
FEED_LATENESS_AUDIT_SQL = """
WITH f AS (
  SELECT *, CAST(fetched_at + INTERVAL 7 HOUR AS DATE) AS landing_day,
         epoch_us(fetched_at - updated_at) / 1000000.0 AS late_s,
         count(*) OVER (PARTITION BY ingest_seq) AS seq_n,
         count(DISTINCT ingest_seq) OVER (PARTITION BY shop_id, id, updated_at) AS n_seqs
  FROM order_feed)
SELECT shop_id, landing_day, count(*) AS landed_rows, count(*) FILTER (WHERE late_s > 300) AS late_rows,
       CASE WHEN max(late_s) > 0 THEN CAST(floor(max(late_s)) AS BIGINT) END AS max_late_seconds,
       count(*) FILTER (WHERE seq_n > 1) AS replayed_rows, count(*) FILTER (WHERE n_seqs > 1) AS reread_rows
FROM f GROUP BY 1, 2
"""
