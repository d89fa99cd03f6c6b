"""Google loads, post-link patching, refresh lists and spend reconciliations against plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from tallyspark import jobs
from tallyspark.plans.golden import Golden
from tests import brute
from tests.compare import rows
from tests.test_loads import _first_param
from tests.test_reports import _dim

AS_OF = pd.Timestamp(2024, 3, 31)
H7 = pd.Timedelta(hours=7)


def _same(actual, expected, columns, digits=4):
    assert rows(actual, columns, digits) == rows(expected, columns, digits)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gg_ad_insights(spark, request, folder):
    base = request.getfixturevalue(folder)
    cols = ["account_id", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_name", "final_urls", "ad_type",
            "utm_source", "spend", "clicks", "conversions", "average_cpm", "average_cpe", "average_cpc", "average_time_on_site"]
    recs = []
    for r in brute.table(base, "google_rows"):
        ad = (r["ad_group_ad"] or {}).get("ad") or {}
        m = r["metrics"] or {}
        urls = ad.get("final_urls") or []
        url = urls[0] if urls else None
        micro = lambda v: None if v is None else Decimal(v) / Decimal(1_000_000)
        date = (r["segments"] or {}).get("date")
        recs.append({"key": (ad.get("id"), dt.date.fromisoformat(date) if date else None), "seq": r["ingest_seq"],
                     "account_id": r["customer_id"], "campaign_id": (r["campaign"] or {}).get("id"),
                     "campaign_name": (r["campaign"] or {}).get("name"), "adset_id": (r["ad_group"] or {}).get("id"),
                     "adset_name": (r["ad_group"] or {}).get("name"), "ad_name": ad.get("name"), "final_urls": url,
                     "ad_type": ad.get("type"), "utm_source": _first_param(url, "utm_source"),
                     "spend": micro(m.get("cost_micros")), "clicks": m.get("clicks"), "conversions": m.get("conversions"),
                     "average_cpm": micro(m.get("average_cpm")), "average_cpe": micro(m.get("average_cpe")),
                     "average_cpc": micro(m.get("average_cpc")), "average_time_on_site": m.get("average_time_on_site")})
    state = brute.upsert_last_non_null(recs, lambda r: r["key"], lambda r: r["seq"], cols)
    expected = pd.DataFrame([(k[0], k[1], *[v[c] for c in cols]) for k, v in state.items()], columns=["ad_id", "date", *cols])
    _same(jobs.gg_ad_insights_load(spark, base).toPandas(), expected, ["ad_id", "date", *cols], 6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gg_ad_accounts(spark, request, folder):
    base = request.getfixturevalue(folder)
    first = {}
    for r in sorted(brute.table(base, "google_customers"), key=lambda r: r["ingest_seq"]):
        cc = r["customer_client"] or {}
        if cc.get("id") is None or cc["id"] in first:
            continue
        b = lambda v: None if v is None else int(v)
        first[cc["id"]] = (cc["id"], cc.get("descriptive_name"), cc.get("currency_code"), cc.get("time_zone"),
                           b(cc.get("manager")), b(cc.get("test_account")), cc.get("status"), cc.get("level"),
                           cc.get("client_customer"), r["team"], r["mcc_id"])
    cols = ["id", "name", "currency", "time_zone", "is_manager", "is_test_account", "status", "level", "client_customer",
            "team", "mcc_id"]
    _same(jobs.gg_ad_accounts_load(spark, base).toPandas(), pd.DataFrame(list(first.values()), columns=cols), cols)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def golden(spark, request):
    base = request.getfixturevalue(request.param)
    g = Golden(spark, base)
    names = ("fb_insights", "fb_accounts", "fb_ads", "fb_creatives", "fb_pages", "rates", "gg_insights", "gg_accounts",
             "tiktok", "topups", "utm_registry")
    t = {n: getattr(g, n).toPandas() for n in names}
    for df in t.values():
        for c in df.columns:
            nn = df[c].dropna()
            if len(nn) and isinstance(nn.iloc[0], dt.date) and not isinstance(nn.iloc[0], dt.datetime):
                df[c] = pd.to_datetime(df[c])
    return base, t


def test_post_creatives_patch(spark, golden):
    base, t = golden
    posts = {}
    for r in sorted(brute.table(base, "graph_pages"), key=lambda r: r["landing_id"]):
        if r["kind"] != "posts":
            continue
        body = brute.loads(r["body"])
        if not isinstance(body, dict):
            continue
        for k, v in sorted(body.items()):
            if isinstance(v, dict) and v.get("id") is not None:
                posts[v["id"]] = v
    import re
    out = []
    for c in t["fb_creatives"].to_dict("records"):
        post = posts.get(c["object_story_id"]) if c["object_story_id"] is not None else None
        if post is not None:
            cta = brute.as_text(brute.path_get(post, ["call_to_action", "value", "link"]))
            urls = re.findall(r"(https?://\S+)", post.get("message") or "") if isinstance(post.get("message"), str) else []
            link = cta or (urls[-1] if urls else None)
            c["object_type"] = "page_post"
            if link is not None:
                c["link"] = link
            for p in ("utm_source", "utm_medium", "utm_campaign", "utm_term"):
                value = _first_param(link, p)
                if value is not None:
                    c[p] = value
        out.append(c)
    expected = pd.DataFrame(out)
    _same(jobs.fb_post_creatives_patch(spark, base).toPandas(), expected, list(expected.columns))


def test_ads_and_creatives_to_refresh(spark, golden):
    base, t = golden
    ins, ads, acc = t["fb_insights"], t["fb_ads"], _dim(t["fb_accounts"], "id")
    team_of = dict(zip(acc["id"], acc["team"]))
    spending = ins[(ins["date"] >= AS_OF) & (ins["spend"] > 0)]
    missing = ins[~ins["ad_id"].isin(set(ads["ad_id"]))]
    part1 = {(team_of.get(a), d) for a, d in zip(missing["account_id"], missing["ad_id"])}
    expected = part1 | set(zip(spending["team"], spending["ad_id"]))
    got = jobs.ads_to_refresh(spark, base).toPandas()
    _same(got, pd.DataFrame(sorted(expected, key=str), columns=["team", "ad_id"]), ["team", "ad_id"])
    known = set(t["fb_creatives"]["creative_id"])
    c1 = {(team_of.get(r.account_id), r.creative_id) for r in ads.itertuples() if pd.isna(r.creative_id) or r.creative_id not in known}
    used = dict(zip(ads["ad_id"], ads["creative_id"]))
    c2 = {(r.team, used[r.ad_id]) for r in spending.itertuples() if r.ad_id in used and not pd.isna(used[r.ad_id])}
    got = jobs.creatives_to_refresh(spark, base).toPandas()
    _same(got, pd.DataFrame(sorted(c1 | c2, key=str), columns=["team", "creative_id"]), ["team", "creative_id"])


def test_posts_to_resolve(spark, golden):
    base, t = golden
    spent_ads = set(t["fb_insights"][t["fb_insights"]["spend"] > 0]["ad_id"])
    ads = t["fb_ads"]
    spent = set(ads[ads["ad_id"].isin(spent_ads)]["creative_id"].dropna())
    cr = t["fb_creatives"]
    cr = cr[cr["creative_id"].isin(spent) & cr["object_story_id"].notna() & cr["link"].isna()]
    pages = t["fb_pages"][t["fb_pages"]["has_page_token"]]
    m = cr.merge(pages, left_on="actor_id", right_on="page_id")
    expected = m[["creative_id", "object_story_id", "actor_id", "team_y"]]
    expected.columns = ["creative_id", "object_story_id", "page_id", "team"]
    _same(jobs.posts_to_resolve(spark, base).toPandas(), expected, list(expected.columns))


def test_channel_spend_daily(spark, golden):
    base, t = golden
    acc = _dim(t["fb_accounts"][["id", "team", "currency"]], "id")
    fb = t["fb_insights"].merge(acc, left_on="account_id", right_on="id", how="left", suffixes=("", "_a"))
    fb["_row"] = range(len(fb))
    r = _dim(t["rates"], "currency")
    m = fb[fb["currency"].notna()].merge(r, on="currency")
    m = m[(m["from_at"] <= m["date"]) & (m["date"] < m["until_at"])]
    rest = fb[~fb["_row"].isin(m["_row"])].assign(exchange_rate_to_VND=float("nan"))
    fb = pd.concat([m, rest])
    parts = [pd.DataFrame({"channel": "facebook", "team": fb["team_a"], "date": fb["date"],
                           "spend": fb["spend"] * fb["exchange_rate_to_VND"]})]
    gacc = _dim(t["gg_accounts"][["id", "team"]], "id")
    gg = t["gg_insights"].merge(gacc, left_on="account_id", right_on="id", how="left")
    parts.append(pd.DataFrame({"channel": "google", "team": gg["team"], "date": gg["date"], "spend": gg["spend"].astype(float)}))
    tt = t["tiktok"]
    parts.append(pd.DataFrame({"channel": "tiktok", "team": tt["team"], "date": tt["date"].dt.normalize(), "spend": tt["spend"]}))
    allr = pd.concat(parts)
    g = allr.groupby(["channel", "team", "date"], dropna=False)
    expected = pd.DataFrame({"spend": g["spend"].sum(min_count=1), "n_rows": g.size()}).reset_index()
    cols = ["channel", "team", "date", "spend", "n_rows"]
    _same(jobs.channel_spend_daily(spark, base).toPandas(), expected, cols, 2)


def test_topup_vs_spend(spark, golden):
    base, t = golden
    tp = t["topups"]
    tp = tp[(tp["status"] == "APPROVED") & (tp["channel"] == "Facebook")].assign(day=lambda d: (d["date"] + H7).dt.normalize())
    top = tp.groupby(["team", "account_name", "day"], dropna=False)["amount"].sum(min_count=1).rename("topup").reset_index()
    acc = _dim(t["fb_accounts"][["id", "team", "name"]], "id")
    ins = t["fb_insights"].merge(acc, left_on="account_id", right_on="id", how="left", suffixes=("_i", ""))
    sp = ins.groupby(["team", "name", "date"], dropna=False)["spend"].sum(min_count=1).rename("spend").reset_index()
    sp.columns = ["team", "account_name", "day", "spend"]
    ok = lambda d: d["team"].notna() & d["account_name"].notna() & d["day"].notna()
    j = top[ok(top)].merge(sp[ok(sp)], on=["team", "account_name", "day"], how="outer")
    out = pd.concat([j, top[~ok(top)], sp[~ok(sp)]])
    out["gap"] = out["topup"].fillna(0) - out["spend"].fillna(0)
    cols = ["team", "account_name", "day", "topup", "spend", "gap"]
    _same(jobs.topup_vs_spend(spark, base).toPandas(), out[cols], cols, 2)


def test_creative_tracking_gaps(spark, golden):
    base, t = golden
    patched = jobs.fb_post_creatives_patch(spark, base).toPandas()
    registry = set(t["utm_registry"]["utm_source"].dropna())
    out = []
    for c in patched.itertuples():
        issue = "no_link" if c.link is None else "no_utm" if c.utm_source is None else \
            "unregistered" if c.utm_source not in registry else None
        if issue:
            out.append((c.creative_id, c.team, c.link, c.utm_source, issue))
    cols = ["creative_id", "team", "link", "utm_source", "issue"]
    _same(jobs.creative_tracking_gaps(spark, base).toPandas(), pd.DataFrame(out, columns=cols), cols)
