"""Sheet batches, raw orders, page returns and link gaps against plain Python over their inputs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import publishing
from tallyspark.plans.golden import Golden
from tallyspark.sources.tables import read_table
from tests.compare import assert_same_rows

UNDECLARED = ("team", "ad_account", "campaign_name", "adset_name", "ad_name", "ad_id", "page_id", "reason")


def _sent(batches, sheet):
    """Deleted ids and created fields of a sheet, in the order of the steps; deletes must come first."""
    steps = sorted(r for r in map(tuple, batches.collect()) if r[0] == sheet)
    assert [r[1] for r in steps] == list(range(1, len(steps) + 1))
    assert [r[2] for r in steps] == sorted((r[2] for r in steps), reverse=True)
    records = {"delete": [], "create": []}
    for _, _, op, n, payload in steps:
        assert len(json.loads(payload)) == n
        records[op] += json.loads(payload)
    return records["delete"], [r["fields"] for r in records["create"]]


def _board_ids(spark, base, sheet):
    """Record ids on the pages of the sheet's latest fetch."""
    pages = read_table(spark, base, "board_pages").filter(f"sheet = '{sheet}'").collect()
    latest = max((p.fetched_at for p in pages), default=None)
    items = [item for p in pages if p.fetched_at == latest for item in json.loads(p.body)["data"].get("items") or []]
    return sorted({item["record_id"] for item in items})


def _by_text(row, names):
    return [(row[n] is not None, row[n] or "") for n in names]


def test_kpi_sheets_are_replaced(spark, sf0001):
    batches = jobs.kpi_sheet_change_sets(spark, sf0001, size=7)
    reports = [r.asDict() for r in jobs.leader_kpi_publish(spark, sf0001).collect()]
    headers = {"Thị trường": "region", "Team": "team", "Doanh số": "sales", "Tỉ lệ chốt": "close_rate",
               "Chi tiêu Ads": "ad_spend", "%Ads": "ads_ratio"}
    for report, sheet in (("overview", "kpi_overview"), ("market", "kpi_market"), ("team", "kpi_team")):
        deleted, created = _sent(batches, sheet)
        assert deleted == _board_ids(spark, sf0001, sheet)
        rows = sorted((r for r in reports if r["report"] == report),
                      key=lambda r: (-r["date"].toordinal(), _by_text(r, ["team", "region"])))
        assert len(rows) == len(created) and rows
        for row, fields in zip(rows, created):
            day = dt.datetime.combine(row["date"], dt.time(), dt.timezone.utc)
            assert fields.pop("Ngày") == day.timestamp() * 1000
            expected = {h: row[c] for h, c in headers.items() if row[c] is not None}
            assert fields.keys() == expected.keys()
            assert all(v == expected[h] or abs(v - expected[h]) <= 1e-6 * abs(expected[h]) for h, v in fields.items())


def test_funding_sheet_is_replaced(spark, sf0001):
    g = Golden(spark, sf0001)
    # The tables hold no pages of this sheet, so those of another one stand in for what it holds now.
    g.board_pages = g.board_pages.filter("sheet = 'kpi_team'").withColumn("sheet", F.lit(publishing.FUNDING_SHEET))
    deleted, created = _sent(publishing.funding_sheet_changes(g, size=5), publishing.FUNDING_SHEET)
    assert deleted == _board_ids(spark, sf0001, "kpi_team") and deleted
    rows = sorted(jobs.spend_by_funding_period(spark, sf0001).collect(),
                  key=lambda r: (r.team, r.period_start, r.account_name))

    def millis(day):
        return int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp() * 1000)

    expected = [{"Team": r.team, "Kỳ nạp": millis(r.period_start), "TKQC": r.account_name, "Kênh": "Facebook",
                 "Ngày bắt đầu tính chi tiêu": millis(r.spend_start), "Ngày kết thúc tính chi tiêu": millis(r.spend_end),
                 "Số ngày của kỳ": r.period_days} for r in rows]
    spends = [fields.pop("Tổng chi tiêu 3 ngày gần nhất") for fields in created]
    assert created == expected and created
    assert spends == pytest.approx([r.spend for r in rows])


def test_warning_sheets_are_refreshed(spark, sf0001):
    batches = jobs.warning_sheet_change_sets(spark, sf0001)
    queue = [r.asDict() for r in jobs.undeclared_page_queue(spark, sf0001).collect()]
    deleted, created = _sent(batches, "ads")
    ads = sorted((r for r in queue if r["sheet"] == "ads"), key=lambda r: _by_text(r, UNDECLARED))
    assert created == [{c: r[c] for c in UNDECLARED if r[c] is not None} for r in ads]
    held = jobs.sheet_page_records(spark, sf0001).filter("sheet = 'ads_board'").collect()
    assert deleted == (sorted({r.record_id for r in held}) if ads else [])
    deleted, created = _sent(batches, "pages")
    assert deleted == [] and len(created) == sum(r["sheet"] == "pages" for r in queue)
    deleted, created = _sent(batches, "resigned_sources")
    owners = [r.owner for r in jobs.resigned_owner_sources(spark, sf0001).collect()]
    assert Counter(r["Nhân sự phụ trách hiện tại"][0]["id"] for r in created) == Counter(owners)
    for sheet in ("source_catalog", "unlinked_pages", "resigned_sources"):
        assert _sent(batches, sheet)[0] == _board_ids(spark, sf0001, sheet)
    assert len(_sent(batches, "source_catalog")[1]) == jobs.order_source_catalog(spark, sf0001).count()
    assert len(_sent(batches, "unlinked_pages")[1]) == jobs.unlinked_pages(spark, sf0001).count()


def test_raw_orders_keep_the_last_values(spark, odd):
    feed = read_table(spark, odd, "order_feed")
    found = jobs.raw_order_rows(spark, odd)
    plain = ["shop_id", "id", "status", "note", "cod", "account", "bill_full_name"]
    expected = defaultdict(dict)
    for row in sorted(feed.select(*plain, "ingest_seq").collect(), key=lambda r: r.ingest_seq):
        expected[row.shop_id, row.id].update({c: str(row[c]) for c in plain if row[c] is not None})
    assert found.count() == len(expected)
    assert Counter(tuple(r) for r in found.select(*plain).collect()) == Counter(
        tuple(e.get(c) for c in plain) for e in expected.values())
    assert all(kind == "string" for _, kind in found.dtypes) and not {"ingest_seq", "fetched_at"} & set(found.columns)


def test_page_returns_add_up(spark, sf0001):
    found = jobs.page_ad_returns(spark, sf0001).toPandas()
    assert not found.duplicated(["page_id", "day"]).any()
    spend = jobs.channel_spend_daily(spark, sf0001).filter("channel = 'facebook'").toPandas()
    sales = jobs.shop_sales_daily(spark, sf0001).toPandas()
    pages = jobs.fb_ad_ads_load(spark, sf0001).join(jobs.fb_ad_creatives_load(spark, sf0001), "creative_id")
    advertised = {r.actor_id for r in pages.select("actor_id").distinct().collect()} | {None}
    assert set(found[found["ad_spend"].notna()]["page_id"].astype(object).where(lambda p: p.notna(), None)) <= advertised

    def daily(table, day, column):
        totals = table.groupby(day)[column].sum()
        return pd.DataFrame({"day": totals.index, "total": totals.to_numpy(float)}).query("total != 0")

    assert_same_rows(daily(found, "day", "ad_spend"), daily(spend, "date", "spend"), digits=2)
    for column in ("orders", "closed_orders", "sales"):
        assert_same_rows(daily(found, "day", column), daily(sales, "day", column), digits=2)


def test_link_gaps_are_the_unknown_values(spark, sf0001):
    found = {(r.link, r.value): r.n_rows for r in jobs.reference_gaps(spark, sf0001).collect()}
    links = {
        "order_shop": (jobs.pos_orders_load, "shop_id", jobs.shop_map_load, "shop_id"),
        "order_marketer": (jobs.pos_orders_load, "marketer_id", jobs.marketer_map_load, "marketer_id"),
        "fb_ad": (jobs.fb_ad_insights_load, "ad_id", jobs.fb_ad_ads_load, "ad_id"),
        "fb_creative": (jobs.fb_ad_ads_load, "creative_id", jobs.fb_ad_creatives_load, "creative_id"),
        "google_account": (jobs.gg_ad_insights_load, "account_id", jobs.gg_ad_accounts_load, "id"),
        "account_team": (jobs.fb_ad_accounts_load, "team", jobs.team_region_bridge_load, "team")}
    for link, (holder, column, target, key) in links.items():
        known = {r[0] for r in target(spark, sf0001).select(key).collect()} - {None}
        used = Counter(r[0] for r in holder(spark, sf0001).select(column).collect())
        expected = {None if v is None else str(v): n for v, n in used.items() if v not in known}
        assert {value: n for (of, value), n in found.items() if of == link} == expected
