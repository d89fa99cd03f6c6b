"""Remaining sheet loads and reports against plain-Python re-implementations."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from tallyspark import jobs
from tallyspark.plans import sheets
from tests import brute
from tests.compare import rows
from tests.test_loads import _sheet_state

FOLDERS = ["sf001", "odd"]
RECENT = dt.datetime(2024, 3, 24)


def _same(actual_df, expected, columns, digits=4):
    exp = pd.DataFrame(expected, columns=columns)
    assert rows(actual_df.toPandas(), columns, digits) == rows(exp, columns, digits)


def _team(v):
    return None if v is None else (v if v.startswith("Team") else "Team " + v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_simple_sheet_loads(spark, request, folder):
    base = request.getfixturevalue(folder)
    cases = [
        ("departments", sheets.DEPARTMENT_MAPPING, jobs.departments_load, ["department_name", "leader"]),
        ("marketer_map", sheets.MARKETER_MAPPING, jobs.marketer_map_load, ["employee_name", "marketer_id", "team", "email"]),
    ]
    for sheet, mapping, job, cols in cases:
        state = _sheet_state(base, sheet, mapping, lambda r: r["record_id"])
        _same(job(spark, base), [(k, *[v[c] for c in cols]) for k, v in state.items()], ["record_id", *cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_sheet_loads(spark, request, folder):
    base = request.getfixturevalue(folder)
    state = _sheet_state(base, "mkt_sources", sheets.SOURCE_OWNER_MAPPING, lambda r: r["record_id"], recent=RECENT)
    cols = list(sheets.SOURCE_OWNER_COLUMNS[1:])
    _same(jobs.source_owners_load(spark, base), [(k, *[v[c] for c in cols]) for k, v in state.items()], ["record_id", *cols])
    state = _sheet_state(base, "kpi_employee", sheets.EMPLOYEE_KPI_MAPPING, lambda r: (r["employee"], r["date"]), recent=RECENT)
    _same(jobs.employee_kpi_load(spark, base),
          [(k[0], k[1], v["team"], v["kpi_sales"], v["kpi_expense"], v["record_id"]) for k, v in state.items()],
          ["employee", "date", "team", "kpi_sales", "kpi_expense", "record_id"])
    state = _sheet_state(base, "render_utm", sheets.UTM_MAPPING, lambda r: r["record_id"], keep_rec=False, recent=RECENT)
    cols = list(sheets.UTM_COLUMNS[1:])
    _same(jobs.utm_registry_load(spark, base), [(k, *[v[c] for c in cols]) for k, v in state.items()], ["utm_source", *cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_sheet_loads_with_a_step(spark, request, folder):
    base = request.getfixturevalue(folder)
    state = _sheet_state(base, "topup_advances", sheets.TOPUP_MAPPING, lambda r: r["request_no"])
    cols = [c for c in sheets.TOPUP_COLUMNS if c != "request_no"]
    expected = [(k, *[(_team(v[c]) if c == "team" else v[c]) for c in cols]) for k, v in state.items()]
    # The prefix is applied per record before the upsert; a prefixed team equals the upsert of prefixed teams.
    _same(jobs.topup_advances_load(spark, base), expected, ["request_no", *cols])

    recs = []
    for item in brute.sheet_items(base, "self_kpi_daily"):
        f = item["fields"] if isinstance(item["fields"], dict) else {}
        kpi = brute.as_num(f.get("KPI Ngày"))
        if kpi is None:
            continue
        recs.append({"record_id": item["record_id"], "order": (item["batch_id"], item["page_no"], item["position"]),
                     "date": brute.ms_to_ts(f.get("Ngày")), "employee_name": brute.as_text(brute.path_get(f, ["Nhân sự", 0, "name"])),
                     "email": brute.as_text(brute.path_get(f, ["enterprise_email", 0, "text"])), "kpi_sales": kpi,
                     "team": brute.as_text(f.get("Team"))})
    cols = ["date", "employee_name", "email", "kpi_sales", "team"]
    state = brute.upsert_last_non_null(recs, lambda r: r["record_id"], lambda r: r["order"], cols)
    _same(jobs.daily_self_kpi_load(spark, base), [(k, *[v[c] for c in cols]) for k, v in state.items()], ["record_id", *cols])

    state = _sheet_state(base, "tiktok_manual", sheets.TIKTOK_MAPPING, lambda r: r["record_id"])
    cols = list(sheets.TIKTOK_COLUMNS[1:])
    expected = [(k, *[(v[c] + dt.timedelta(hours=7) if c == "date" and v[c] is not None else v[c]) for c in cols])
                for k, v in state.items()]
    _same(jobs.tiktok_spend_load(spark, base), expected, ["record_id", *cols])

    recs = []
    for item in brute.sheet_items(base, "users"):
        f = item["fields"] if isinstance(item["fields"], dict) else {}
        r = {"record_id": item["record_id"], "order": (item["batch_id"], item["page_no"], item["position"])}
        for name, path, kind in sheets.USER_MAPPING:
            r[name] = brute.as_text(brute.path_get(f, path))
        if r["avatar_url"] is not None:
            r["avatar_url"] = re.sub(r"image_size=\d+x\d+", "image_size=500x500", r["avatar_url"])
        recs.append(r)
    cols = [c for c in sheets.USER_COLUMNS if c != "user_id"]
    state = brute.upsert_last_non_null(recs, lambda r: r["user_id"], lambda r: r["order"], cols)
    _same(jobs.staff_directory_load(spark, base), [(k, *[v[c] for c in cols]) for k, v in state.items()], ["user_id", *cols])


@pytest.mark.parametrize("folder", FOLDERS)
def test_sheet_recent_changes(spark, request, folder):
    base = request.getfixturevalue(folder)
    latest = {}
    for item in sorted(brute.sheet_items(base, "mkt_sources"), key=lambda i: (i["batch_id"], i["page_no"], i["position"])):
        latest[item["record_id"]] = item
    expected = []
    for rid, item in latest.items():
        f = item["fields"] if isinstance(item["fields"], dict) else {}
        modified = brute.ms_to_ts(f.get("Last Modified Date"))
        if modified is not None and modified > RECENT:
            expected.append((rid, brute.canon(f), modified))
    got = [(r.record_id, brute.canon(json.loads(r.fields)), r.modified) for r in jobs.sheet_recent_changes(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_serial_dates_of_typed_fields_only(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{base}/board_pages.parquet").where("sheet = 'promo_calendar'").orderBy(
        "batch_id", "page_no", "landing_id").collect()
    latest = {}
    for page in pages:
        for item in (json.loads(page.body).get("data") or {}).get("items") or []:
            latest[item["record_id"]] = item.get("fields") or {}
    expected = {}
    for record_id, fields in latest.items():
        for name in ("Từ ngày", "Đến ngày"):
            try:
                cell = fields.get(name)
                serial = None if isinstance(cell, bool) else float(cell)
            except (TypeError, ValueError):
                serial = None
            expected["promo_calendar", record_id, name] = serial
    got = jobs.serial_date_decode(spark, base).collect()
    assert {(r.sheet, r.record_id, r.field): r.serial for r in got} == expected and len(got) == len(expected)
    for r in got:
        if r.serial is None:
            assert r.decoded is None
        elif abs(r.serial) < 700_000:
            gap = r.decoded - dt.datetime(1900, 1, 1) - dt.timedelta(days=r.serial - 2)
            assert abs(gap.total_seconds()) < 1e-3


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_sales_equal_summing_order_lines(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = {}
    for o in jobs.pos_orders_load(spark, base).select("shop_id", "order_id", "status", "tags_id", "product").collect():
        if o.tags_id is None or 64 in o.tags_id or o.status in (0, 6, 7):
            continue
        for line in json.loads(o.product) if o.product else []:
            row = expected.setdefault((o.shop_id, line.get("product_id")), [set(), 0, 0, 0])
            n = line.get("quantity") or 0
            row[0].add(o.order_id)
            row[1] += n
            row[2] += n * (line.get("retail_price") or 0)
            row[3] += n if o.status == 5 else 0
    got = {(r.shop_id, r.product_id): tuple(r)[2:] for r in jobs.product_sales(spark, base).collect()}
    assert got == {k: (len(o), u, g, b, b / u if u else None) for k, (o, u, g, b) in expected.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    golden = jobs.pos_orders_load(spark, base).toPandas()
    got = jobs.order_value_quantiles(spark, base).toPandas()
    for r in got.itertuples():
        values = sorted(golden[(golden["shop_id"] == r.shop_id) & golden["total_price"].notna()]["total_price"])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_sheet_change_batches_round_trip(spark, sf001):
    changes = jobs.account_status_sync(spark, sf001).toPandas()
    batches = jobs.sheet_change_batches(spark, sf001, size=3).toPandas()
    assert (batches["n"] <= 3).all()
    items = {op: [rec for p in grp.sort_values("batch_no")["payload"] for rec in json.loads(p)]
             for op, grp in batches.groupby("op")}
    for op, grp in changes.groupby("op"):
        assert len(items[op]) == len(grp)
    for rec in items.get("update", []):
        assert "record_id" in rec and "account_name" not in rec["fields"]
    for rec in items.get("create", []):
        assert set(rec) == {"fields"} and "changed" not in rec["fields"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_campaign_and_marketer_reports(spark, request, folder):
    base = request.getfixturevalue(folder)
    ins = jobs.fb_ad_insights_load(spark, base).toPandas()
    names = jobs.fb_ad_campaigns_load(spark, base).toPandas()[["campaign_id", "campaign_name"]]
    g = ins.groupby(["campaign_id", "date"], dropna=False)
    exp = pd.DataFrame({c: g[c].sum(min_count=1) for c in ("spend", "impressions", "clicks", "link_click", "messaging_first_reply")})
    exp["ads"] = g["ad_id"].nunique()
    exp = exp.reset_index().merge(names, on="campaign_id", how="left")
    mfr = exp["messaging_first_reply"]
    exp["cost_per_message"] = (exp["spend"] / mfr).where(mfr.notna() & (mfr != 0))
    cols = ["campaign_id", "date", "campaign_name", "spend", "impressions", "clicks", "link_click",
            "messaging_first_reply", "ads", "cost_per_message"]
    assert rows(jobs.campaign_performance_daily(spark, base).toPandas(), cols) == rows(exp[cols], cols)
