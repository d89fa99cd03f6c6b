"""Work lists that keep the ad dimension tables fresh, lookup request batches, and restatements.

Only entities that are new or spending need a detail fetch; each list is a filter, an anti join and a
distinct union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_AS_OF
from tallyspark.operators.batching import batch_number, number_within, ordered_batch_items
from tallyspark.plans import facebook, google
from tallyspark.plans.facebook import GOLDEN_FB_INSIGHTS_SQL
from tallyspark.plans.golden import Golden


def _spending_since(insights: DataFrame, as_of: dt.date) -> DataFrame:
    return insights.filter((F.col("date") >= F.lit(as_of).cast("date")) & (F.col("spend") > 0))


def eligible_ad_accounts(g: Golden, excluded_teams: tuple[str, ...] = (),
                         known_managers: tuple[int, ...] | None = None) -> DataFrame:
    """Ad accounts whose insights are fetched: Facebook accounts that are active (1) or unsettled (3);
    Google accounts that are enabled, not managers, of a team that is set and not excluded, under a
    manager the deployment has credentials for (any manager when ``known_managers`` is None)."""
    fb = g.fb_accounts.filter(F.col("account_status").isin(1, 3)).select(
        F.lit("facebook").alias("channel"), F.col("id").alias("account_id"), "team",
        F.lit(None).cast("bigint").alias("mcc_id"))
    gg = g.gg_accounts.filter((F.col("status") == "ENABLED") & (F.col("is_manager") == 0) & F.col("team").isNotNull())
    if excluded_teams:
        gg = gg.filter(~F.col("team").isin(*excluded_teams))
    if known_managers is not None:
        gg = gg.filter(F.col("mcc_id").isin(*known_managers))
    gg = gg.select(F.lit("google").alias("channel"), F.col("id").cast("string").alias("account_id"), "team", "mcc_id")
    return fb.unionByName(gg)


def campaigns_to_refresh(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _spending_since(g.fb_insights, as_of).select("team", "campaign_id").distinct()


def adsets_to_refresh(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _spending_since(g.fb_insights, as_of).select("team", "adset_id").distinct()


def _account_team(g: Golden) -> DataFrame:
    return g.fb_accounts.select(F.col("id").alias("a_id"), F.col("team").alias("a_team"))


def ads_to_refresh(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ads seen in insights but missing from the ads table (with their account's team), plus ads
    spending on or after ``as_of`` (with the insight's team)."""
    ins = g.fb_insights
    missing = ins.select("account_id", "ad_id").join(g.fb_ads.select("ad_id"), "ad_id", "left_anti")
    missing = missing.join(_account_team(g), F.col("account_id") == F.col("a_id"), "left").select(
        F.col("a_team").alias("team"), "ad_id")
    spending = _spending_since(ins, as_of).select("team", "ad_id")
    return missing.unionByName(spending).distinct()


def creatives_to_refresh(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Creatives used by ads but missing from the creatives table (a NULL creative counts as missing),
    plus non-null creatives of ads spending on or after ``as_of``."""
    ads = g.fb_ads
    creatives = g.fb_creatives.select(F.col("creative_id").alias("c_id"))
    missing = ads.join(creatives, ads["creative_id"] == creatives["c_id"], "left_anti")
    missing = missing.join(_account_team(g), F.col("account_id") == F.col("a_id"), "left").select(
        F.col("a_team").alias("team"), "creative_id")
    spending = _spending_since(g.fb_insights, as_of).select("team", "ad_id")
    used = ads.filter(F.col("creative_id").isNotNull()).select(F.col("ad_id").alias("x_ad"), "creative_id")
    spending = spending.join(used, F.col("ad_id") == F.col("x_ad"), "inner").select("team", "creative_id")
    return missing.unionByName(spending).distinct()


def posts_to_resolve(g: Golden) -> DataFrame:
    """Story-post creatives that spent, lack a link and whose page has a token; one row per page row."""
    spent_ads = g.fb_insights.filter(F.col("spend") > 0).select("ad_id")
    spent = g.fb_ads.join(spent_ads, "ad_id", "left_semi").filter(F.col("creative_id").isNotNull()).select("creative_id").distinct()
    cr = g.fb_creatives.join(spent, "creative_id", "left_semi").filter(
        F.col("object_story_id").isNotNull() & F.col("link").isNull())
    pages = g.fb_pages.filter(F.col("has_page_token")).select(F.col("page_id"), F.col("team").alias("page_team"))
    out = cr.join(pages, cr["actor_id"] == pages["page_id"], "inner")
    return out.select("creative_id", "object_story_id", F.col("actor_id").alias("page_id"), F.col("page_team").alias("team"))


def ad_lookup_batches(g: Golden, as_of: dt.date = DEFAULT_AS_OF, size: int | None = None) -> DataFrame:
    """Ads to look up, cut per team into batches of at most ``size`` comma-joined ids (sorted as text)."""
    size = size or g.rules.lookup_batch_size
    ads = ads_to_refresh(g, as_of).select("team", "ad_id").distinct()
    numbered = number_within(ads, ["team"], [F.col("ad_id").asc_nulls_first()])
    batched = numbered.withColumn("batch_no", batch_number(F.col("row_no"), size))
    out = batched.groupBy("team", "batch_no").agg(
        F.array_join(ordered_batch_items(F.col("ad_id"), F.col("row_no")), ",").alias("ids"),
        F.count(F.lit(1)).cast("int").alias("n_ids"))
    return out


def restated_dates(as_of: dt.date, preset: str) -> list[dt.date]:
    """The dates that a date preset covers: ``as_of`` itself, or the three days before it."""
    if preset == "today":
        return [as_of]
    if preset == "last_3d":
        return [as_of - dt.timedelta(days=k) for k in (3, 2, 1)]
    raise ValueError(f"unknown preset {preset!r}")


def restated_fb_rows(g: Golden, as_of: dt.date, preset: str) -> DataFrame:
    """Landed Facebook rows of one date preset with positive spend."""
    texts = [d.isoformat() for d in restated_dates(as_of, preset)]
    return g.insight_feed.filter((F.col("date_preset") == preset) & F.col("date_start").isin(*texts)
                                 & (F.col("spend").try_cast("double") > 0))


def restated_google_rows(g: Golden, as_of: dt.date) -> DataFrame:
    """Landed Google rows of ``as_of``."""
    return g.landed("google_rows").filter(F.col("segments.date") == as_of.isoformat())


def fb_insights_restate(g: Golden, as_of: dt.date = DEFAULT_AS_OF, preset: str = "last_3d",
                        stored: DataFrame | None = None) -> DataFrame:
    """Reload the landed rows of one date preset with positive spend onto ``stored``; other dates stay as stored."""
    return _restate(stored, restated_fb_rows(g, as_of, preset), facebook.apply_insight_rows, restated_dates(as_of, preset),
                    facebook.INSIGHT_COLUMNS)


def gg_insights_restate(g: Golden, as_of: dt.date = DEFAULT_AS_OF, stored: DataFrame | None = None) -> DataFrame:
    """Reload the landed Google rows of ``as_of`` onto ``stored``; other dates stay as stored."""
    return _restate(stored, restated_google_rows(g, as_of), lambda s, r: google.apply_google_rows(s, r, g.rules), [as_of],
                    google.GG_INSIGHT_COLUMNS)


def _restate(stored, rows, apply, dates, columns):
    touched = F.col("date").isin(*[F.lit(d).cast("date") for d in dates])
    if stored is None:
        return apply(None, rows).select(*columns)
    kept = stored.filter(~touched | F.col("date").isNull())
    return kept.select(*columns).unionByName(apply(stored.filter(touched), rows).select(*columns))


# Independent statements for DuckDB over the landed ``insight_feed`` view.
CAMPAIGNS_TO_REFRESH_SQL = f"""
WITH golden AS ({GOLDEN_FB_INSIGHTS_SQL})
SELECT DISTINCT team, campaign_id FROM golden WHERE date >= DATE '2024-03-31' AND spend > 0
"""
ADSETS_TO_REFRESH_SQL = f"""
WITH golden AS ({GOLDEN_FB_INSIGHTS_SQL})
SELECT DISTINCT team, adset_id FROM golden WHERE date >= DATE '2024-03-31' AND spend > 0
"""
