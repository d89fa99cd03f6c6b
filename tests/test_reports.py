"""Report logic against pandas re-implementations that take the golden tables as input."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tallyspark import jobs
from tallyspark.plans.golden import Golden
from tests.compare import rows

AS_OF = dt.date(2024, 3, 31)
H7 = pd.Timedelta(hours=7)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def golden(spark, request):
    base = request.getfixturevalue(request.param)
    g = Golden(spark, base)
    tables = {n: getattr(g, n).toPandas() for n in ("orders", "shops", "rates", "fb_insights", "fb_accounts", "gg_insights",
                                                    "gg_accounts", "team_regions", "order_sources", "utm_registry",
                                                    "source_owners", "marketers")}
    for t in tables.values():
        for c in t.columns:
            if t[c].dtype == object and len(t) and isinstance(t[c].dropna().iloc[0] if t[c].notna().any() else None, dt.date) \
                    and not isinstance(t[c].dropna().iloc[0], dt.datetime):
                t[c] = pd.to_datetime(t[c])
    return base, tables


def _dim(df, key):
    """A dimension for a left join: NULL keys never match in SQL, unlike pandas merges."""
    return df[df[key].notna()]


def _same(actual, expected, columns, digits=4):
    assert rows(actual, columns, digits) == rows(expected, columns, digits)


def _range_join(left, right, left_key, right_key, day_col):
    m = left.merge(right, left_on=left_key, right_on=right_key, how="left", indicator=False)
    ok = (m["from_at"] <= m[day_col]) & (m[day_col] < m["until_at"])
    matched = m[ok.fillna(False)]
    unmatched = left[~left.index.isin(matched["_row"])] if "_row" in left else None
    return matched, unmatched


def facts_frame(t, as_of=AS_OF):
    o = t["orders"].copy()
    o = o[o["tags_id"].apply(lambda ids: ids is not None and 64 not in list(ids))]
    if as_of is not None:
        o = o[o["inserted_at"] + H7 >= pd.Timestamp(as_of) - pd.Timedelta(days=7)]
    o["day"] = (o["inserted_at"] + H7).dt.normalize()
    shops = t["shops"][["shop_id", "region", "currency"]].rename(columns={"currency": "shop_currency"})
    o = o.merge(_dim(shops, "shop_id"), on="shop_id", how="left")
    o["ccy"] = o["order_currency"].where(o["order_currency"].notna(), o["shop_currency"])
    o["_row"] = np.arange(len(o))
    rates = t["rates"][["currency", "exchange_rate_to_VND", "from_at", "until_at"]]
    m = o.merge(_dim(rates, "currency"), left_on="ccy", right_on="currency", how="inner")
    m = m[(m["from_at"] <= m["day"]) & (m["day"] < m["until_at"])]
    rest = o[~o["_row"].isin(m["_row"])].assign(exchange_rate_to_VND=np.nan)
    f = pd.concat([m, rest], ignore_index=True)
    base = (f["cod"] + f["transfer_money"]) * f["exchange_rate_to_VND"]
    base = np.where(f["ccy"].isin(["USD", "KHR"]), base / 100, base)
    f["sales"] = base + f["fee_marketplace"]
    f["closed"] = np.where(f["status"].isin([0, 6, 7]), 0, 1)
    return f


def test_order_facts(spark, golden):
    base, t = golden
    f = facts_frame(t)
    cols = ["order_id", "sales", "day", "closed", "marketer_id", "region"]
    expected = f[cols].drop_duplicates()
    _same(jobs.order_facts(spark, base).toPandas(), expected, cols)


def spend_frame(t, as_of=AS_OF):
    ins = t["fb_insights"]
    ins = ins[ins["date"] >= pd.Timestamp(as_of) - pd.Timedelta(days=7)]
    acc = t["fb_accounts"][["id", "team", "currency"]].rename(columns={"team": "a_team"})
    fb = ins.merge(_dim(acc, "id"), left_on="account_id", right_on="id", how="left")
    fb = fb.merge(_dim(t["team_regions"].rename(columns={"team": "a_team"}), "a_team"), on="a_team", how="left")
    fb["_row"] = np.arange(len(fb))
    r = t["rates"][["currency", "exchange_rate_to_VND", "from_at", "until_at"]]
    m = fb[fb["currency"].notna()].merge(_dim(r, "currency"), on="currency", how="inner")
    m = m[(m["from_at"] <= m["date"]) & (m["date"] < m["until_at"])]
    rest = fb[~fb["_row"].isin(m["_row"])].assign(exchange_rate_to_VND=np.nan)
    fb = pd.concat([m, rest], ignore_index=True)
    fb["amount"] = fb["spend"] * fb["exchange_rate_to_VND"]
    fb["channel"] = "facebook"
    gacc = t["gg_accounts"][["id", "team"]].rename(columns={"team": "a_team"})
    gg = t["gg_insights"].merge(_dim(gacc, "id"), left_on="account_id", right_on="id", how="left")
    gg = gg.merge(_dim(t["team_regions"].rename(columns={"team": "a_team"}), "a_team"), on="a_team", how="left")
    gg["amount"] = gg["spend"].astype(float)
    gg["channel"] = "google"
    allr = pd.concat([fb[["channel", "region", "date", "a_team", "amount"]], gg[["channel", "region", "date", "a_team", "amount"]]])
    out = allr.groupby(["channel", "region", "date", "a_team"], dropna=False)["amount"].sum(min_count=1).reset_index()
    return out.rename(columns={"a_team": "team", "amount": "spend"})


def test_spend_rollup(spark, golden):
    base, t = golden
    _same(jobs.spend_rollup(spark, base).toPandas(), spend_frame(t), ["channel", "region", "date", "team", "spend"], 2)


def _kpis(facts, by):
    g = facts.assign(sc=facts["sales"] * facts["closed"]).groupby(by, dropna=False)
    return pd.DataFrame({"sales": g["sc"].sum(min_count=1), "close_rate": (g["closed"].sum() / g.size()).round(4)}).reset_index()


def test_kpi_overview(spark, golden):
    base, t = golden
    facts = facts_frame(t)[["order_id", "sales", "day", "closed"]].drop_duplicates()
    daily = _kpis(facts, ["day"])
    sp = spend_frame(t)
    fb = sp[sp["channel"] == "facebook"].groupby("date")["spend"].sum(min_count=1).rename("fb").reset_index()
    gg = sp[sp["channel"] == "google"].groupby("date")["spend"].sum(min_count=1).rename("gg").reset_index()
    out = fb.merge(daily, left_on="date", right_on="day", how="left").merge(gg, on="date", how="left")
    out["ad_spend"] = out["fb"].fillna(0) + out["gg"].fillna(0)
    out["ads_ratio"] = np.where(out["sales"].isna() | (out["sales"] == 0), 1.0, out["ad_spend"] / out["sales"])
    cols = ["date", "sales", "close_rate", "ad_spend", "ads_ratio"]
    _same(jobs.kpi_overview(spark, base).toPandas(), out[cols], cols, 2)


def test_kpi_by_market(spark, golden):
    base, t = golden
    facts = facts_frame(t)[["order_id", "sales", "day", "closed", "marketer_id", "region"]].drop_duplicates()
    daily = _kpis(facts[facts["region"].notna()], ["region", "day"])
    sp = spend_frame(t)
    fb = sp[sp["channel"] == "facebook"].groupby(["region", "date"], dropna=False)["spend"].sum(min_count=1).rename("fb").reset_index()
    gg = sp[(sp["channel"] == "google") & sp["region"].notna()].groupby(["region", "date"])["spend"].sum(min_count=1).rename("gg").reset_index()
    out = fb.merge(daily, left_on=["region", "date"], right_on=["region", "day"], how="left")
    out.loc[out["region"].isna(), ["sales", "close_rate"]] = np.nan
    out = out.merge(gg, on=["region", "date"], how="left")
    out.loc[out["region"].isna(), "gg"] = np.nan
    out["ad_spend"] = out["fb"].fillna(0) + out["gg"].fillna(0)
    out["ads_ratio"] = np.where(out["sales"].isna() | (out["sales"] == 0), 1.0, out["ad_spend"] / out["sales"])
    cols = ["region", "date", "sales", "close_rate", "ad_spend", "ads_ratio"]
    _same(jobs.kpi_by_market(spark, base).toPandas(), out[cols], cols, 2)


def test_spend_by_funding_period(spark, golden):
    base, t = golden
    ins = t["fb_insights"]
    ins = ins[ins["date"] >= pd.Timestamp(AS_OF) - pd.Timedelta(days=14)]
    acc = t["fb_accounts"][["id", "team", "name"]].rename(columns={"team": "a_team", "name": "account_name"})
    w = ins.merge(acc, left_on="account_id", right_on="id", how="left")
    wd = w["date"].dt.weekday
    off = np.where(wd <= 1, wd, np.where(wd <= 3, wd - 2, wd - 4))
    w["period_start"] = w["date"] - pd.to_timedelta(off, unit="D")
    w["period_days"] = np.where(wd <= 3, 2, 3)
    periods = w[["a_team", "account_name", "period_start", "period_days"]].drop_duplicates()
    out = []
    for p in periods.itertuples(index=False):
        if pd.isna(p.a_team) or pd.isna(p.account_name):
            continue
        s, e = p.period_start - pd.Timedelta(days=3), p.period_start - pd.Timedelta(days=1)
        sel = w[(w["a_team"] == p.a_team) & (w["account_name"] == p.account_name) & (w["date"] >= s) & (w["date"] <= e)]
        if len(sel):
            out.append((p.a_team, p.account_name, "Facebook", p.period_start, s, e, sel["spend"].sum(min_count=1), p.period_days))
    cols = ["team", "account_name", "channel", "period_start", "spend_start", "spend_end", "spend", "period_days"]
    _same(jobs.spend_by_funding_period(spark, base).toPandas(), pd.DataFrame(out, columns=cols), cols, 2)


def test_source_owner_overlaps(spark, golden):
    base, t = golden
    o = t["source_owners"]
    o = o[o["order_source_id"].notna() & o["from_at"].notna()]
    out = []
    recs = list(o.itertuples(index=False))
    for a in recs:
        for b in recs:
            if a.order_source_id != b.order_source_id or not a.record_id < b.record_id:
                continue
            if (pd.isna(b.until_at) or a.from_at < b.until_at) and (pd.isna(a.until_at) or b.from_at < a.until_at):
                ends = [x for x in (a.until_at, b.until_at) if not pd.isna(x)]
                out.append((a.order_source_id, a.record_id, b.record_id, a.team, b.team, max(a.from_at, b.from_at),
                            min(ends) if ends else None))
    cols = ["order_source_id", "record_a", "record_b", "team_a", "team_b", "overlap_start", "overlap_end"]
    _same(jobs.source_owner_overlaps(spark, base).toPandas(), pd.DataFrame(out, columns=cols), cols)


def test_ad_lookup_batches_cover_every_ad_once(spark, golden):
    base, _ = golden
    ads = jobs.ads_to_refresh(spark, base).toPandas()
    batches = jobs.ad_lookup_batches(spark, base, size=3).toPandas()
    expected = []
    for team, grp in ads.groupby("team", dropna=False):
        ids = sorted(grp["ad_id"].unique())
        for i in range(0, len(ids), 3):
            expected.append((team, i // 3, ",".join(ids[i:i + 3]), len(ids[i:i + 3])))
    cols = ["team", "batch_no", "ids", "n_ids"]
    _same(batches, pd.DataFrame(expected, columns=cols), cols)


def test_shop_sales_daily(spark, golden):
    base, t = golden
    f = facts_frame(t, None)
    f["sc"] = f["sales"] * f["closed"]
    g = f.groupby(["shop_id", "day"])
    expected = pd.DataFrame({"orders": g["order_id"].nunique(),
                             "closed_orders": f[f["closed"] == 1].groupby(["shop_id", "day"])["order_id"].nunique(),
                             "sales": g["sc"].sum(min_count=1)}).reset_index()
    expected["closed_orders"] = expected["closed_orders"].fillna(0)
    cols = ["shop_id", "day", "orders", "closed_orders", "sales"]
    _same(jobs.shop_sales_daily(spark, base).toPandas(), expected, cols, 2)


def _resolution(t):
    o = t["orders"][["shop_id", "order_id", "account", "order_sources"]]
    src = t["order_sources"][["shop_id", "custom_id", "id"]]
    out = []
    for r in o.itertuples(index=False):
        if pd.isna(r.account) and not pd.isna(r.order_sources):
            vals = [r.order_sources]
        else:
            ids = [] if pd.isna(r.account) else list(src[(src["custom_id"] == r.account) & (src["shop_id"] == r.shop_id)]["id"])
            vals = ids or [None if pd.isna(r.account) else r.account]
        out += [(r.shop_id, r.order_id, None if pd.isna(r.account) else r.account, v) for v in dict.fromkeys(vals)]
    return pd.DataFrame(out, columns=["shop_id", "order_id", "account", "resolved_account"])


def test_order_source_resolution(spark, golden):
    base, t = golden
    cols = ["shop_id", "order_id", "account", "resolved_account"]
    _same(jobs.order_source_resolution(spark, base).toPandas(), _resolution(t), cols)


def test_order_team_attribution(spark, golden):
    base, t = golden
    res = _resolution(t).merge(t["orders"][["shop_id", "order_id", "p_utm_source", "marketer_id", "inserted_at"]],
                               on=["shop_id", "order_id"])
    res["day"] = (res["inserted_at"] + H7).dt.normalize()
    utm = _dim(t["utm_registry"][["utm_source", "team"]].rename(columns={"team": "u"}), "utm_source")
    own = t["source_owners"][["order_source_id", "team", "from_at", "until_at"]].rename(columns={"team": "w"})
    own = own.assign(f=(own["from_at"] + H7).dt.normalize(), e=(own["until_at"] + H7).dt.normalize())
    mk = _dim(t["marketers"][["marketer_id", "team"]].rename(columns={"team": "m"}), "marketer_id")
    out = []
    for r in res.itertuples(index=False):
        us = list(utm[utm["utm_source"] == r.p_utm_source]["u"]) if not pd.isna(r.p_utm_source) else []
        ws = list(own[(own["order_source_id"] == r.resolved_account) & (own["f"] <= r.day) & (r.day < own["e"])]["w"]) \
            if not pd.isna(r.resolved_account) else []
        ms = list(mk[mk["marketer_id"] == r.marketer_id]["m"]) if not pd.isna(r.marketer_id) else []
        for u in us or [None]:
            for w in ws or [None]:
                for m in ms or [None]:
                    team = next((x for x in (u, w, m) if x is not None and not pd.isna(x)), None)
                    out.append((r.shop_id, r.order_id, r.resolved_account, team))
    cols = ["shop_id", "order_id", "resolved_account", "team"]
    _same(jobs.order_team_attribution(spark, base).toPandas(), pd.DataFrame(out, columns=cols), cols)


def test_eligible_accounts(spark, golden):
    base, t = golden
    fb = t["fb_accounts"]
    fb = fb[fb["account_status"].isin([1, 3])]
    gg = t["gg_accounts"]
    gg = gg[(gg["status"] == "ENABLED") & (gg["is_manager"] == 0) & gg["team"].notna() & (gg["team"] != "Team X")]
    expected = [("facebook", r.id, r.team, None) for r in fb.itertuples()] + \
               [("google", str(r.id), r.team, r.mcc_id) for r in gg.itertuples()]
    cols = ["channel", "account_id", "team", "mcc_id"]
    got = jobs.eligible_ad_accounts(spark, base, excluded_teams=("Team X",)).toPandas()
    _same(got, pd.DataFrame(expected, columns=cols), cols)


def test_kpi_by_team(spark, golden):
    base, t = golden
    f = facts_frame(t).merge(_resolution(t)[["shop_id", "order_id", "resolved_account"]], on=["shop_id", "order_id"])
    cols10 = ["order_id", "sales", "resolved_account", "order_sources", "order_sources_name", "p_utm_source", "day",
              "closed", "marketer_id", "region"]
    f = f[cols10].drop_duplicates()
    utm = _dim(t["utm_registry"][["utm_source", "team"]].rename(columns={"team": "u"}), "utm_source")
    own = t["source_owners"].assign(fd=lambda d: (d["from_at"] + H7).dt.normalize(), ud=lambda d: (d["until_at"] + H7).dt.normalize())
    mk = _dim(t["marketers"][["marketer_id", "team"]].rename(columns={"team": "m"}), "marketer_id")
    rows_ = []
    for r in f.itertuples(index=False):
        us = list(utm[utm["utm_source"] == r.p_utm_source]["u"]) if not pd.isna(r.p_utm_source) else []
        ws = list(own[(own["order_source_id"] == r.resolved_account) & (own["fd"] <= r.day) & (r.day < own["ud"])]["team"]) \
            if not pd.isna(r.resolved_account) else []
        ms = list(mk[mk["marketer_id"] == r.marketer_id]["m"]) if not pd.isna(r.marketer_id) else []
        for u in us or [None]:
            for w in ws or [None]:
                for m in ms or [None]:
                    team = next((x for x in (u, w, m) if x is not None and not pd.isna(x)), None)
                    rows_.append((r.region, r.day, team, r.sales, r.closed))
    df = pd.DataFrame(rows_, columns=["region", "date", "team", "sales", "closed"])
    df["sc"] = df["sales"] * df["closed"]
    g = df.groupby(["region", "date", "team"], dropna=False)
    grp = pd.DataFrame({"sales": g["sc"].sum(min_count=1).fillna(0.0), "closed": g["closed"].sum(), "n": g.size()}).reset_index()
    grp = grp[grp["closed"] > 0]
    grp["close_rate"] = (grp["closed"] / grp["n"]).round(4)
    sp = spend_frame(t)
    sums = sp.groupby(["region", "date", "team", "channel"], dropna=True)["spend"].sum(min_count=1).unstack("channel").reset_index()
    for c in ("facebook", "google"):
        if c not in sums:
            sums[c] = np.nan
    out = grp.merge(sums, on=["region", "date", "team"], how="left")
    out["ad_spend"] = out["facebook"].fillna(0) + out["google"].fillna(0)
    out["ads_ratio"] = np.where(out["sales"].isna() | (out["sales"] == 0), 1.0, out["ad_spend"] / out["sales"])
    cols = ["region", "date", "team", "sales", "close_rate", "ad_spend", "ads_ratio"]
    got = jobs.kpi_by_team(spark, base).toPandas()
    _same(got, out[cols], cols, 2)
    dates = list(got["date"])
    assert dates == sorted(dates, reverse=True)


def test_marketer_sales_daily(spark, golden):
    base, t = golden
    f = facts_frame(t, None)
    f["sc"] = f["sales"] * f["closed"]
    per_order = f.groupby(["marketer_id", "day", "shop_id", "order_id"], dropna=False).agg(
        sc=("sc", lambda s: s.sum(min_count=1)), closed=("closed", "max")).reset_index()
    g = per_order.groupby(["marketer_id", "day"], dropna=False)
    out = pd.DataFrame({"orders": g.size(), "closed_orders": g["closed"].sum(),
                        "sales": g["sc"].sum(min_count=1)}).reset_index()
    mk = t["marketers"]
    teams = {m: (grp["team"].dropna().unique()) for m, grp in mk.groupby("marketer_id")}
    out["team"] = [teams[m][0] if (not pd.isna(m) and m in teams and len(teams[m]) == 1) else None for m in out["marketer_id"]]
    cols = ["marketer_id", "day", "orders", "closed_orders", "sales", "team"]
    _same(jobs.marketer_sales_daily(spark, base).toPandas(), out[cols], cols, 2)
