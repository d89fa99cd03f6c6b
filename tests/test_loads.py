"""Golden loads against plain-Python re-implementations over the same landed rows."""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote_plus

import pytest

from tallyspark import jobs
from tallyspark.config import DEFAULT_RULES
from tallyspark.plans import pos
from tests import brute
from tests.compare import rows

FOLDERS = ["sf001", "odd"]


def _entity_records(base, kind):
    out = []
    for r in brute.table(base, "graph_pages"):
        if r["kind"] != kind:
            continue
        body = brute.loads(r["body"])
        if body is None:
            continue
        if isinstance(body, dict) and isinstance(body.get("data"), list):
            items = body["data"]
        elif isinstance(body, dict):
            items = [v for _, v in sorted(body.items()) if isinstance(v, dict) and v.get("id") is not None]
        else:
            items = []
        for i, rec in enumerate(items):
            out.append((r["landing_id"], i, r["team"], rec))
    return out


def _same(actual_df, expected, columns):
    import pandas as pd
    exp = pd.DataFrame(expected, columns=columns)
    assert rows(actual_df.toPandas(), columns) == rows(exp, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fb_ad_accounts(spark, request, folder):
    base = request.getfixturevalue(folder)
    names = dict(DEFAULT_RULES.account_status_names)
    first = {}
    for lid, pos, team, rec in sorted(_entity_records(base, "adaccounts"), key=lambda x: (x[0], x[1])):
        aid = brute.as_text(rec.get("id"))
        if aid is None or aid in first:
            continue
        status = brute.as_int(rec.get("account_status"))
        first[aid] = (aid, brute.as_text(rec.get("name")), brute.as_text(rec.get("currency")),
                      brute.as_num(rec.get("balance")), status, brute.as_int(rec.get("disable_reason")),
                      brute.as_num(rec.get("timezone_offset_hours_utc")),
                      brute.as_text(rec.get("user_tasks")) if isinstance(rec.get("user_tasks"), list) else None,
                      team, names.get(status))
    cols = ["id", "name", "currency", "balance", "account_status", "disable_reason", "timezone", "user_tasks", "team",
            "status_name"]
    _same(jobs.fb_ad_accounts_load(spark, base), list(first.values()), cols)


def _utc(text):
    if not isinstance(text, str):
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%dT%H:%M:%S"):
        try:
            t = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t
    return None


def _act(value):
    return None if value is None else (value if value.startswith("act_") else "act_" + value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fb_ad_campaigns(spark, request, folder):
    base = request.getfixturevalue(folder)
    cols = ["campaign_name", "account_id", "status", "objective", "daily_budget", "lifetime_budget", "budget_remaining",
            "created_time_utc", "campaign_last_updated_time_utc", "team"]
    recs = []
    for lid, pos, team, rec in _entity_records(base, "campaigns"):
        recs.append({"key": brute.as_text(rec.get("id")), "lid": lid, "pos": pos, "campaign_name": brute.as_text(rec.get("name")),
                     "account_id": _act(brute.as_text(rec.get("account_id"))), "status": brute.as_text(rec.get("status")),
                     "objective": brute.as_text(rec.get("objective")), "daily_budget": brute.as_num(rec.get("daily_budget")),
                     "lifetime_budget": brute.as_num(rec.get("lifetime_budget")),
                     "budget_remaining": brute.as_num(rec.get("budget_remaining")),
                     "created_time_utc": _utc(rec.get("created_time")),
                     "campaign_last_updated_time_utc": _utc(rec.get("updated_time")), "team": team})
    state = brute.upsert_last_non_null([r for r in recs if r["key"] is not None], lambda r: r["key"],
                                       lambda r: (r["lid"], r["pos"]), cols)
    expected = [(k, *[v[c] for c in cols]) for k, v in state.items()]
    _same(jobs.fb_ad_campaigns_load(spark, base), expected, ["campaign_id", *cols])


def _first_param(url, name):
    if url is None:
        return None
    query = url.split("#", 1)[0].split("?", 1)[1] if "?" in url else ""
    for part in query.split("&"):
        if "=" not in part or part.split("=", 1)[0] != name:
            continue
        value = unquote_plus(part.split("=", 1)[1])
        if value.strip():
            return value
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_fb_ad_creatives(spark, request, folder):
    base = request.getfixturevalue(folder)
    cols = ["creative_name", "account_id", "status", "actor_id", "call_to_action_type", "object_story_id", "link",
            "object_type", "utm_source", "utm_medium", "utm_campaign", "utm_term", "team"]
    recs = []
    for lid, pos, team, rec in _entity_records(base, "adcreatives"):
        spec = rec.get("object_story_spec") if isinstance(rec.get("object_story_spec"), dict) else {}
        data = spec.get("link_data") if isinstance(spec.get("link_data"), dict) and spec.get("link_data") else spec.get("video_data")
        link = brute.as_text(brute.path_get(data, ["call_to_action", "value", "link"])) if isinstance(data, dict) else None
        origin = "object_story_spec" if link else None
        if link is None:
            urls = brute.path_get(rec, ["asset_feed_spec", "link_urls"])
            if isinstance(urls, list) and urls and isinstance(urls[0], dict) and urls[0].get("website_url"):
                link, origin = urls[0]["website_url"], "asset_feed_spec"
        r = {"key": brute.as_text(rec.get("id")), "lid": lid, "pos": pos, "creative_name": brute.as_text(rec.get("name")),
             "account_id": _act(brute.as_text(rec.get("account_id"))), "status": brute.as_text(rec.get("status")),
             "actor_id": brute.as_text(rec.get("actor_id")), "call_to_action_type": brute.as_text(rec.get("call_to_action_type")),
             "object_story_id": brute.as_text(rec.get("object_story_id")), "link": link, "object_type": origin, "team": team}
        for p in ("utm_source", "utm_medium", "utm_campaign", "utm_term"):
            r[p] = _first_param(link, p)
        recs.append(r)
    state = brute.upsert_last_non_null([r for r in recs if r["key"] is not None], lambda r: r["key"],
                                       lambda r: (r["lid"], r["pos"]), cols)
    expected = [(k, *[v[c] for c in cols]) for k, v in state.items()]
    _same(jobs.fb_ad_creatives_load(spark, base), expected, ["creative_id", *cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_fb_pages(spark, request, folder):
    base = request.getfixturevalue(folder)
    cols = ["page_name", "user_tasks", "category", "has_page_token"]
    recs = []
    for lid, pos, team, rec in _entity_records(base, "pages"):
        token = rec.get("access_token")
        recs.append({"team": team, "page_id": brute.as_text(rec.get("id")), "lid": lid, "pos": pos,
                     "page_name": brute.as_text(rec.get("name")), "category": brute.as_text(rec.get("category")),
                     "user_tasks": brute.as_text(rec.get("tasks")) if isinstance(rec.get("tasks"), list) else None,
                     "has_page_token": bool(token)})
    state = brute.upsert_last_non_null([r for r in recs if r["page_id"] is not None], lambda r: (r["team"], r["page_id"]),
                                       lambda r: (r["lid"], r["pos"]), cols)
    expected = [(*k, *[v[c] for c in cols]) for k, v in state.items()]
    _same(jobs.fb_pages_load(spark, base), expected, ["team", "page_id", *cols])


def _clean_id(value):
    text = brute.as_text(value)
    return None if text is None else re.sub(r"^\s+|\s+$", "", text).split(".", 1)[0]


def _strip(value):
    text = brute.as_text(value)
    return None if text is None else re.sub(r"^\s+|\s+$", "", text)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pos_order_sources(spark, request, folder):
    base = request.getfixturevalue(folder)
    cols = ["name", "custom_id", "link_source_id", "parent_id", "project_id", "inserted_at", "updated_at"]
    snapshots = {}
    for r in brute.table(base, "pos_pages"):
        if r["kind"] != "order_sources":
            continue
        body = brute.loads(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        for i, rec in enumerate(data if isinstance(data, list) else []):
            shop = brute.as_text(rec.get("shop_id")) or str(r["shop_id"])
            row = {"id": _clean_id(rec.get("id")), "shop_id": _strip(shop), "name": _strip(rec.get("name")),
                   "custom_id": _strip(rec.get("custom_id")), "link_source_id": _clean_id(rec.get("link_source_id")),
                   "parent_id": _clean_id(rec.get("parent_id")), "project_id": _strip(rec.get("project_id")),
                   "inserted_at": _utc(_strip(rec.get("inserted_at"))), "updated_at": _utc(_strip(rec.get("updated_at")))}
            snapshots.setdefault(r["batch_id"], []).append(((r["landing_id"], i), row))
    state, flags = {}, {}
    for batch in sorted(snapshots):
        recs = [row for _, row in sorted(snapshots[batch], key=lambda x: x[0])]
        recs += [{"id": sid, "shop_id": "*", "name": name} for sid, name in DEFAULT_RULES.placeholder_sources]
        for row in recs:
            cur = state.setdefault((row["id"], row["shop_id"]), {c: None for c in cols})
            for c in cols:
                if row.get(c) is not None:
                    cur[c] = row[c]
        seen = {(row["id"], row["shop_id"]) for row in recs}
        flags = {k: (0 if k in seen else -1) for k in state}
    expected = [(k[0], k[1], *[v[c] for c in cols], flags[k]) for k, v in state.items()]
    _same(jobs.pos_order_sources_load(spark, base), expected, ["id", "shop_id", *cols, "updated_flag"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_pos_tags(spark, request, folder):
    base = request.getfixturevalue(folder)
    recs = []
    for r in brute.table(base, "pos_pages"):
        if r["kind"] != "tags":
            continue
        body = brute.loads(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        for i, tag in enumerate(data if isinstance(data, list) else []):
            groups = tag.get("groups") if isinstance(tag.get("groups"), list) and tag.get("groups") else [None]
            for j, grp in enumerate(groups):
                def clean(v):
                    t = brute.as_text(v)
                    return None if t in ("nan", "None", "NaN") else t
                tid = tag.get("id")
                gid = grp.get("id") if isinstance(grp, dict) else None
                recs.append({"key": (str(r["shop_id"]), tid if isinstance(tid, int) else None,
                                     gid if isinstance(gid, int) else None), "order": (r["landing_id"], i, j),
                             "tag_name": clean(tag.get("name")), "group_name": clean(grp.get("name")) if isinstance(grp, dict) else None})
    state = brute.upsert_last_non_null(recs, lambda r: r["key"], lambda r: r["order"], ["tag_name", "group_name"])
    expected = [(k[0], k[1], v["tag_name"], k[2], v["group_name"]) for k, v in state.items()]
    _same(jobs.pos_tags_load(spark, base), expected, ["shop_id", "tag_id", "tag_name", "group_id", "group_name"])


def _sheet_state(base, sheet, mapping, key, keep_rec=True, recent=None):
    recs = []
    for item in brute.sheet_items(base, sheet):
        fields = item["fields"] if isinstance(item["fields"], dict) else {}
        if recent is not None:
            modified = brute.ms_to_ts(fields.get("Last Modified Date"))
            if modified is None or not modified > recent:
                continue
        row = {"record_id": item["record_id"], "order": (item["batch_id"], item["page_no"], item["position"])}
        for name, path, kind in mapping:
            value = brute.path_get(fields, path)
            row[name] = {"text": brute.as_text, "num": brute.as_num, "int": brute.as_int, "ms": brute.ms_to_ts}[kind](value)
        recs.append(row)
    cols = [m[0] for m in mapping] + (["record_id"] if keep_rec else [])
    return brute.upsert_last_non_null(recs, key, lambda r: r["order"], [c for c in cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_shop_map(spark, request, folder):
    from tallyspark.plans.sheets import SHOP_MAPPING
    base = request.getfixturevalue(folder)
    state = _sheet_state(base, "shop_map", SHOP_MAPPING, lambda r: r["record_id"])
    cols = ["shop_id", "shop_name", "region", "currency", "timezone"]
    expected = [(k, *[v[c] for c in cols]) for k, v in state.items()]
    _same(jobs.shop_map_load(spark, base), expected, ["record_id", *cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_exchange_rates(spark, request, folder):
    from tallyspark.plans.sheets import RATE_MAPPING
    base = request.getfixturevalue(folder)
    state = _sheet_state(base, "exchange_rate", RATE_MAPPING, lambda r: r["record_id"])
    cols = ["currency", "exchange_rate_to_VND", "from_at", "until_at"]
    expected = [(k, *[v[c] for c in cols]) for k, v in state.items()]
    _same(jobs.exchange_rates_load(spark, base), expected, ["record_id", *cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_kpi_recent(spark, request, folder):
    from tallyspark.plans.sheets import TEAM_KPI_MAPPING
    base = request.getfixturevalue(folder)
    state = _sheet_state(base, "kpi_team", TEAM_KPI_MAPPING, lambda r: (r["team"], r["date"]),
                         recent=dt.datetime(2024, 3, 24))
    expected = [(k[0], k[1], v["kpi_sales"], v["kpi_expense"], v["record_id"]) for k, v in state.items()]
    _same(jobs.team_kpi_load(spark, base), expected, ["team", "date", "kpi_sales", "kpi_expense", "record_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_region_bridge(spark, request, folder):
    base = request.getfixturevalue(folder)
    pairs = set()
    for item in brute.sheet_items(base, "shop_map"):
        fields = item["fields"] if isinstance(item["fields"], dict) else {}
        region = brute.as_text(fields.get("Region"))
        teams = fields.get("Các Team phụ trách")
        teams = teams if isinstance(teams, list) and teams else [None]
        pairs |= {(region, brute.as_text(t)) for t in teams}
    _same(jobs.team_region_bridge_load(spark, base), sorted(pairs, key=str), ["region", "team"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_expense_approvals(spark, request, folder):
    from tallyspark.plans.sheets import EXPENSE_MAPPING
    base = request.getfixturevalue(folder)
    recs = []
    for item in brute.sheet_items(base, "expense_approvals"):
        fields = item["fields"] if isinstance(item["fields"], dict) else {}
        base_row = {"record_id": item["record_id"]}
        for name, path, kind in EXPENSE_MAPPING:
            if name == "assignees":
                continue
            value = brute.path_get(fields, path)
            base_row[name] = {"text": brute.as_text, "num": brute.as_num, "ms": brute.ms_to_ts}[kind](value)
        if base_row["team"] is not None and not base_row["team"].startswith("Team"):
            base_row["team"] = "Team " + base_row["team"]
        people = fields.get("Chi phí tính cho (những) ai?")
        people = people if isinstance(people, list) and people else [None]
        for j, p in enumerate(people):
            recs.append({**base_row, "assignee": brute.as_text(p.get("email")) if isinstance(p, dict) else None,
                         "order": (item["batch_id"], item["page_no"], item["position"], j)})
    cols = ["record_id", "date", "status", "team", "requester", "amount", "currency", "expense_group_1",
            "expense_group_2", "description"]
    state = brute.upsert_last_non_null(recs, lambda r: (r["request_no"], r["assignee"]), lambda r: r["order"], cols)
    expected = [(k[0], k[1], *[v[c] for c in cols]) for k, v in state.items()]
    _same(jobs.expense_approvals_load(spark, base), expected, ["request_no", "assignee", *cols])


def test_empty_source_snapshot_keeps_stored_flags(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pos_pages.parquet")
    stored = pos.pos_order_sources_load(pages)
    again = pos.pos_order_sources_load(pages.limit(0), stored)
    flags = lambda df: {(r.shop_id, r.id): r.updated_flag for r in df.collect()}
    assert flags(again) == flags(stored) and set(flags(stored).values()) == {0, -1}
