"""Leader KPI reports: per-order facts, source resolution, team attribution, spend rollups and the daily
overview, market and team reports, plus spend per funding period.

Aggregates are computed before they are joined (per day, region or team), which keeps joins small and
prevents fan-out from multiplying money. Dimensions joined on a handful of keys (shops, rates, team
regions, accounts) are broadcast behind a size check, so a hot shop or team never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_AS_OF, BusinessRules
from tallyspark.functions.money import ads_ratio, close_rate, is_closed, order_sales_base
from tallyspark.functions.timefmt import business_day, business_ts, funding_period, ntz_lit
from tallyspark.operators.joins import in_half_open
from tallyspark.plans.golden import Golden
from tallyspark.session import materialize


def _date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


# ---------------------------------------------------------------- order facts

def order_fact_rows(g: Golden, as_of: dt.date | None = DEFAULT_AS_OF, rules: BusinessRules | None = None) -> DataFrame:
    """Untagged golden orders (of the trailing week unless ``as_of`` is None) with business day,
    VND sales, closed flag and the shop's region; one row per order, shop record and rate match.

    Columns: shop_id, order_id, sales, day, closed, marketer_id, region, account, order_sources,
    order_sources_name, p_utm_source, currency.
    """
    rules = rules or g.rules
    untagged = ~F.array_contains(F.col("tags_id"), F.lit(rules.excluded_tag))
    if as_of is None:
        orders = g.orders.filter(untagged)
    else:
        since = dt.datetime.combine(as_of - dt.timedelta(days=rules.kpi_lookback_days), dt.time())
        orders = g.orders_since(since - dt.timedelta(hours=rules.business_hours_offset)).filter(untagged)
        if "business_date" in orders.columns:
            # Materialised orders are partitioned by business date: prune to the window's partitions.
            orders = orders.filter(F.col("business_date") >= F.lit(since.date()))
        orders = orders.filter(business_ts(F.col("inserted_at"), rules.business_hours_offset)
                               >= ntz_lit(since))
    o = orders.withColumn("day", business_day(F.col("inserted_at"), rules.business_hours_offset)).alias("o")
    shops = g.shops.select("shop_id", "region", F.col("currency").alias("shop_currency")).alias("s")
    with_shop = o.join(shops, F.col("o.shop_id") == F.col("s.shop_id"), "left")
    with_shop = with_shop.select("o.*", "s.region", F.coalesce(F.col("o.order_currency"), F.col("s.shop_currency")).alias("currency"))
    rates = g.rates.select(F.col("currency").alias("r_currency"), "from_at", "until_at",
                                             F.col("exchange_rate_to_VND").alias("rate")).alias("r")
    cond = (F.col("currency") == F.col("r.r_currency")) & in_half_open(F.col("day"), F.col("r.from_at"), F.col("r.until_at"))
    joined = with_shop.join(rates, cond, "left")
    sales = order_sales_base(F.col("cod"), F.col("transfer_money"), F.col("fee_marketplace"), F.col("rate"),
                             F.col("currency"), rules)
    return joined.select(
        "shop_id", "order_id", sales.alias("sales"), "day", is_closed(F.col("status"), rules).alias("closed"),
        "marketer_id", "region", "account", "order_sources", "order_sources_name", "p_utm_source", "currency")


def order_facts(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct (order_id, sales, day, closed, marketer_id, region) of the trailing week; shop_id is not
    kept, so equal rows of two shops collapse."""
    return order_fact_rows(g, as_of).select("order_id", "sales", "day", "closed", "marketer_id", "region").distinct()


# ---------------------------------------------------------------- source resolution and attribution

def resolve_sources(rows: DataFrame, sources: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Add ``resolved_account`` to rows carrying shop_id, account and order_sources.

    First of: ``order_sources`` when ``account`` is NULL; the alias of ``account``; the id of every
    source of the same shop whose ``custom_id`` equals ``account`` (two give two rows); ``account``.
    Rows meet the few sources directly. Each (shop, custom id, source) is there once and aliased accounts match none, so
    no row is repeated and none has to be deduplicated.
    """
    aliases = {account: alias for account, alias in (aliases or {}).items() if alias is not None}
    matches = sources.select(F.col("shop_id").alias("s_shop"), F.col("custom_id").alias("s_account"),
                             F.coalesce("id", "custom_id").alias("s_id")).where("s_account IS NOT NULL").distinct()
    alias = F.lit(None).cast("string")
    if aliases:
        matches = matches.where(~F.col("s_account").isin(*aliases))
        alias = F.try_element_at(F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]), F.col("account"))
    by_order = F.when(F.col("account").isNull(), F.col("order_sources"))
    joined = rows.join(matches, (F.col("account") == F.col("s_account")) & (F.col("shop_id") == F.col("s_shop")), "left")
    return joined.withColumn("resolved_account", F.coalesce(by_order, alias, "s_id", "account")).drop(*matches.columns)


def order_source_resolution(g: Golden, aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per golden order and resolved source value."""
    orders = g.orders.select("shop_id", "order_id", "account", "order_sources")
    return resolve_sources(orders, g.order_sources, aliases).select("shop_id", "order_id", "account", "resolved_account")


def attribute_team(rows: DataFrame, g: Golden, rules: BusinessRules | None = None) -> DataFrame:
    """Add ``team`` to rows carrying p_utm_source, resolved_account, day and marketer_id.

    Team by priority: the UTM registry's, the source owner's on that business day, the marketer's.
    Each lookup fans out on several matches, as the sheets allow.
    """
    rules = rules or g.rules
    h = rules.business_hours_offset
    utm = g.utm_registry.select(F.col("utm_source").alias("u_code"), F.col("team").alias("u_team"))
    owners = g.source_owners.select(
        F.col("order_source_id").alias("w_source"), F.col("team").alias("w_team"),
        business_day(F.col("from_at"), h).alias("w_from"), business_day(F.col("until_at"), h).alias("w_until"))
    marketers = g.marketers.select(F.col("marketer_id").alias("m_id"), F.col("team").alias("m_team"))
    out = rows.join(utm, F.col("p_utm_source") == F.col("u_code"), "left")
    out = out.join(owners, (F.col("resolved_account") == F.col("w_source"))
                   & in_half_open(F.col("day"), F.col("w_from"), F.col("w_until")), "left")
    out = out.join(marketers, F.col("marketer_id") == F.col("m_id"), "left")
    team = F.coalesce(F.col("u_team"), F.col("w_team"), F.col("m_team"))
    return out.withColumn("team", team).drop("u_code", "u_team", "w_source", "w_team", "w_from", "w_until", "m_id", "m_team")


def order_team_attribution(g: Golden, aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per resolved order and attribution match, duplicates kept."""
    orders = g.orders.select("shop_id", "order_id", "account", "order_sources", "p_utm_source", "marketer_id",
                             business_day(F.col("inserted_at"), g.rules.business_hours_offset).alias("day"))
    resolved = resolve_sources(orders, g.order_sources, aliases)
    return attribute_team(resolved, g).select("shop_id", "order_id", "resolved_account", "team")


# ---------------------------------------------------------------- spend

def facebook_spend_rows(g: Golden, since: dt.date | None, converted: bool = True) -> DataFrame:
    """Golden Facebook insight rows (date >= ``since``) with the account's team and name, and the VND
    rate of the account currency on that date (NULL in a gap; an overlap fans out)."""
    ins = g.fb_insights
    if since is not None:
        ins = ins.filter(F.col("date") >= _date(since))
    acc = g.fb_accounts.select(F.col("id").alias("a_id"), F.col("team").alias("account_team"),
                                                 F.col("name").alias("account_name"), F.col("currency").alias("account_currency"))
    rows = ins.join(acc, F.col("account_id") == F.col("a_id"), "left").drop("a_id")
    if not converted:
        return rows
    rates = g.rates.select(F.col("currency").alias("r_currency"), "from_at", "until_at",
                                             F.col("exchange_rate_to_VND").alias("rate"))
    cond = (F.col("account_currency") == F.col("r_currency")) & in_half_open(F.col("date"), F.col("from_at"), F.col("until_at"))
    return rows.join(rates, cond, "left").drop("r_currency", "from_at", "until_at")


def _with_regions(rows: DataFrame, g: Golden) -> DataFrame:
    bridge = g.team_regions.select(F.col("team").alias("b_team"), "region")
    return rows.join(bridge, F.col("account_team") == F.col("b_team"), "left").drop("b_team")


def spend_rollup(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Spend per (channel, region, date, account team): Facebook in VND over the trailing week, Google
    unconverted over all dates; every region of a team gets the team's full spend."""
    since = as_of - dt.timedelta(days=g.rules.kpi_lookback_days)
    fb = _with_regions(facebook_spend_rows(g, since), g).select(
        F.lit("facebook").alias("channel"), "region", "date", F.col("account_team").alias("team"),
        (F.col("spend") * F.col("rate")).alias("amount"))
    gacc = g.gg_accounts.select(F.col("id").alias("a_id"), F.col("team").alias("account_team"))
    gg = g.gg_insights.join(gacc, F.col("account_id") == F.col("a_id"), "left")
    gg = _with_regions(gg, g).select(F.lit("google").alias("channel"), "region", "date",
                                     F.col("account_team").alias("team"), F.col("spend").cast("double").alias("amount"))
    return (fb.unionByName(gg).groupBy("channel", "region", "date", "team")
            .agg(F.sum("amount").alias("spend")))


def _order_kpis(facts: DataFrame, by: list[str]) -> DataFrame:
    return facts.groupBy(*by).agg(
        F.sum(F.col("sales") * F.col("closed")).alias("sales"),
        close_rate(F.sum("closed"), F.count(F.lit(1))).alias("close_rate"))


def _channel_sums(spend: DataFrame, by: list[str]) -> DataFrame:
    """Facebook and Google spend per ``by`` in one aggregation: ``fb``, ``google`` (each NULL when its
    rows are missing or all NULL) and ``fb_rows``, the number of Facebook rows."""
    is_fb = F.col("channel") == "facebook"
    return spend.groupBy(*by).agg(
        F.sum(F.when(is_fb, F.col("spend"))).alias("fb"),
        F.sum(F.when(F.col("channel") == "google", F.col("spend"))).alias("google"),
        F.count_if(is_fb).alias("fb_rows"))


def kpi_overview(g: Golden, as_of: dt.date = DEFAULT_AS_OF, facts: DataFrame | None = None,
                 spend: DataFrame | None = None) -> DataFrame:
    """Per business day with Facebook spend: sales, close rate, ad spend and ads ratio."""
    facts = order_fact_rows(g, as_of) if facts is None else facts
    spend = spend_rollup(g, as_of) if spend is None else spend
    daily = _order_kpis(facts.select("order_id", "sales", "day", "closed").distinct(), ["day"])
    sums = _channel_sums(spend, ["date"]).filter(F.col("fb_rows") > 0)
    out = sums.join(daily, sums["date"] == daily["day"], "left")
    ad_spend, ratio = ads_ratio(F.col("fb"), F.col("google"), F.col("sales"))
    return out.select("date", F.col("sales").cast("double").alias("sales"), "close_rate",
                      ad_spend.alias("ad_spend"), ratio.alias("ads_ratio"))


def kpi_by_market(g: Golden, as_of: dt.date = DEFAULT_AS_OF, facts: DataFrame | None = None,
                  spend: DataFrame | None = None) -> DataFrame:
    """Per region and business day with Facebook spend; NULL regions never match orders or Google."""
    facts = order_fact_rows(g, as_of) if facts is None else facts
    spend = spend_rollup(g, as_of) if spend is None else spend
    daily = _order_kpis(facts.select("order_id", "sales", "day", "closed", "marketer_id", "region").distinct(),
                        ["region", "day"]).withColumnRenamed("region", "o_region")
    # Google spend matches by plain equality, so a NULL region never takes Google spend.
    sums = _channel_sums(spend, ["region", "date"]).filter(F.col("fb_rows") > 0).withColumn(
        "google", F.when(F.col("region").isNotNull(), F.col("google")))
    out = sums.join(daily, (sums["region"] == daily["o_region"]) & (sums["date"] == daily["day"]), "left")
    ad_spend, ratio = ads_ratio(F.col("fb"), F.col("google"), F.col("sales"))
    return out.select("region", "date", F.col("sales").cast("double").alias("sales"), "close_rate",
                      ad_spend.alias("ad_spend"), ratio.alias("ads_ratio"))


TEAM_FACT_COLUMNS = ("order_id", "sales", "resolved_account", "order_sources", "order_sources_name", "p_utm_source",
                     "day", "closed", "marketer_id", "region")


def kpi_by_team(g: Golden, as_of: dt.date = DEFAULT_AS_OF, aliases: dict[str, str] | None = None,
                facts: DataFrame | None = None, spend: DataFrame | None = None) -> DataFrame:
    """Per region, business day and attributed team, driven by orders; groups without a closed order
    vanish. Sorted by date descending, then team with NULL first."""
    facts = materialize(order_fact_rows(g, as_of)) if facts is None else facts
    spend = spend_rollup(g, as_of) if spend is None else spend
    resolved = resolve_sources(facts, g.order_sources, aliases).select(*TEAM_FACT_COLUMNS).distinct()
    teamed = attribute_team(resolved, g)
    grouped = teamed.groupBy("region", "day", "team").agg(
        F.coalesce(F.sum(F.col("sales") * F.col("closed")), F.lit(0.0)).alias("sales"),
        F.sum("closed").alias("_closed"), F.count(F.lit(1)).alias("_n"))
    grouped = grouped.filter(F.col("_closed") > 0)
    sp = _channel_sums(spend, ["region", "date", "team"]).select(
        F.col("region").alias("s_region"), F.col("date").alias("s_date"), F.col("team").alias("s_team"), "fb", "google")
    out = grouped.join(sp, (F.col("region") == F.col("s_region")) & (F.col("day") == F.col("s_date"))
                       & (F.col("team") == F.col("s_team")), "left")
    ad_spend, ratio = ads_ratio(F.col("fb"), F.col("google"), F.col("sales"))
    return out.select("region", F.col("day").alias("date"), "team", F.col("sales").cast("double").alias("sales"),
                      close_rate(F.col("_closed"), F.col("_n")).alias("close_rate"),
                      ad_spend.alias("ad_spend"), ratio.alias("ads_ratio")).orderBy(
        F.col("date").desc(), F.col("team").asc_nulls_first())


REPORT_COLUMNS = ("report", "region", "date", "team", "sales", "close_rate", "ad_spend", "ads_ratio")


def leader_kpi_reports(g: Golden, as_of: dt.date = DEFAULT_AS_OF, aliases: dict[str, str] | None = None) -> DataFrame:
    """The overview, market and team reports from one set of order facts and one spend rollup.

    Facts and spend are checkpointed to the shared checkpoint folder, so the three reports read one
    computed copy and a lost executor recomputes nothing upstream of them.
    """
    facts = materialize(order_fact_rows(g, as_of))
    spend = materialize(spend_rollup(g, as_of))
    null_s = F.lit(None).cast("string")
    ov = kpi_overview(g, as_of, facts, spend).select(F.lit("overview").alias("report"), null_s.alias("region"), "date",
                                                     null_s.alias("team"), "sales", "close_rate", "ad_spend", "ads_ratio")
    mk = kpi_by_market(g, as_of, facts, spend).select(F.lit("market").alias("report"), "region", "date",
                                                      null_s.alias("team"), "sales", "close_rate", "ad_spend", "ads_ratio")
    tm = kpi_by_team(g, as_of, aliases, facts, spend).select(F.lit("team").alias("report"), *REPORT_COLUMNS[1:])
    return ov.unionByName(mk).unionByName(tm)


# ---------------------------------------------------------------- funding periods

def spend_by_funding_period(g: Golden, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per team, account name and funding period having a row in the trailing window: unconverted
    Facebook spend of the three days before the period starts.

    Each period is expanded into its three look-back dates and equi-joined with the daily spend per
    (team, account name, date), so no band join is needed.
    """
    since = as_of - dt.timedelta(days=g.rules.funding_lookback_days)
    rows = facebook_spend_rows(g, since, converted=False).select(
        F.col("account_team").alias("team"), "account_name", "date", "spend")
    start, length = funding_period(F.col("date"))
    periods = rows.select("team", "account_name", start.alias("period_start"), length.alias("period_days")).distinct()
    daily = (rows.filter(F.col("team").isNotNull() & F.col("account_name").isNotNull())
             .groupBy("team", "account_name", "date").agg(F.sum("spend").alias("day_spend")))
    lookback = periods.withColumn("lag", F.explode(F.array(F.lit(3), F.lit(2), F.lit(1))))
    lookback = lookback.withColumn("date", F.date_sub(F.col("period_start"), F.col("lag")))
    joined = lookback.join(daily, ["team", "account_name", "date"], "inner")
    out = joined.groupBy("team", "account_name", "period_start", "period_days").agg(F.sum("day_spend").alias("spend"))
    return out.select("team", "account_name", F.lit("Facebook").alias("channel"), "period_start",
                      F.date_sub(F.col("period_start"), 3).alias("spend_start"),
                      F.date_sub(F.col("period_start"), 1).alias("spend_end"), "spend",
                      F.col("period_days").cast("int").alias("period_days")).orderBy("team", "period_start")
