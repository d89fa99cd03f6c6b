"""Reports as request batches for the published sheets, under the sheets' own headers.

Every run replaces a sheet: it deletes the records that the sheet holds now, then creates the rows of the new report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_AS_OF, DEFAULT_RULES
from tallyspark.functions.timefmt import to_epoch_ms
from tallyspark.plans import reports, warnings
from tallyspark.plans.golden import Golden
from tallyspark.sources.landed import sheet_records
from tallyspark.sources.sinks import current_records, record_items, replace_batches

# Published sheet of each leader report.
KPI_SHEETS = {"overview": "kpi_overview", "market": "kpi_market", "team": "kpi_team"}
FUNDING_SHEET = "funding_periods"


def person_cell(user_id: Column) -> Column:
    """A person cell value: ``[{"id": user_id}]`` (also for a NULL id)."""
    return F.array(F.struct(user_id.alias("id")))


def kpi_sheet_changes(g: Golden, as_of: dt.date = DEFAULT_AS_OF, size: int = DEFAULT_RULES.sheet_batch_size) -> DataFrame:
    """Batches that replace the overview, market and team sheets; the newest day is created first."""
    item = record_items({
        "Ngày": to_epoch_ms(F.col("date")), "Thị trường": F.col("region"), "Team": F.col("team"), "Doanh số": F.col("sales"),
        "Tỉ lệ chốt": F.col("close_rate"), "Chi tiêu Ads": F.col("ad_spend"), "%Ads": F.col("ads_ratio")})
    sheet = F.create_map(*[F.lit(text) for pair in KPI_SHEETS.items() for text in pair])[F.col("report")]
    creates = reports.leader_kpi_reports(g, as_of).select(sheet.alias("sheet"), item.alias("item"), "date", "team", "region")
    order = [F.col("date").desc(), F.col("team").asc_nulls_first(), F.col("region").asc_nulls_first()]
    return replace_batches(current_records(g.board_pages, list(KPI_SHEETS.values())), creates, order, size)


def _creates(sheet: str, rows: DataFrame, headers: dict[str, str], cells: dict[str, Column] | None = None) -> DataFrame:
    """New records of one sheet. ``headers`` names each column's header; rows sort by these columns in turn."""
    values = {header: (cells or {}).get(column, F.col(column)) for column, header in headers.items()}
    return rows.select(F.lit(sheet).alias("sheet"), record_items(values).alias("item"),
                       F.array(*[F.col(c).cast("string") for c in headers]).alias("sort_key"))


def funding_sheet_changes(g: Golden, as_of: dt.date = DEFAULT_AS_OF, size: int = DEFAULT_RULES.sheet_batch_size) -> DataFrame:
    """Batches that replace the sheet of ad spend before each funding period, by team and period."""
    periods = reports.spend_by_funding_period(g, as_of)
    dates = {c: to_epoch_ms(F.col(c)) for c in ("period_start", "spend_start", "spend_end")}
    creates = _creates(FUNDING_SHEET, periods, {
        "team": "Team", "period_start": "Kỳ nạp", "account_name": "TKQC", "channel": "Kênh",
        "spend_start": "Ngày bắt đầu tính chi tiêu", "spend_end": "Ngày kết thúc tính chi tiêu",
        "spend": "Tổng chi tiêu 3 ngày gần nhất", "period_days": "Số ngày của kỳ"}, dates)
    return replace_batches(current_records(g.board_pages, (FUNDING_SHEET,)), creates, [F.col("sort_key")], size)


def warning_sheet_changes(g: Golden, as_of: dt.date = DEFAULT_AS_OF, size: int = DEFAULT_RULES.sheet_batch_size) -> DataFrame:
    """Batches that refresh the warning sheets.

    The sheet of undeclared ads is replaced only when there are new ads, so that people can finish the old ones; new
    pending pages are added to those on their sheet; the other sheets are always replaced.
    """
    queue = warnings.undeclared_page_queue(g, as_of)
    ads = _creates("ads", queue.filter(F.col("sheet") == "ads"), {c: c for c in warnings.UNDECLARED_COLUMNS})
    pages = _creates("pages", queue.filter(F.col("sheet") == "pages"), {
        "team": "team", "page_id": "page_id", "reason": "reason", "status": "Trạng thái"})
    catalog = _creates("source_catalog", warnings.order_source_catalog(g), {
        "shop_id": "Shop ID", "label": "Tên nguồn chuyển đổi", "source_id": "ID nguồn", "parent_id": "parent_id",
        "link_source_id": "link_source_id", "source_type": "Loại nguồn", "status": "Trạng thái"})
    unlinked = _creates("unlinked_pages", warnings.unlinked_pages(g), {"team": "Team", "page_id": "Page ID"})
    resigned = _creates("resigned_sources", warnings.resigned_owner_sources(g, as_of), {
        "team": "Team", "source_id": "ID", "source_name": "Tên nguồn đơn hàng", "owner": "Nhân sự phụ trách hiện tại"},
        {"owner": person_cell(F.col("owner"))})
    old_ads = sheet_records(g.sheet_pages, "ads_board").select(F.lit("ads").alias("sheet"), "record_id").filter(
        F.col("record_id").isNotNull()).distinct().join(ads.select("sheet").distinct(), "sheet", "left_semi")
    current = current_records(g.board_pages, ("source_catalog", "unlinked_pages", "resigned_sources")).unionByName(old_ads)
    creates = ads.unionByName(pages).unionByName(catalog).unionByName(unlinked).unionByName(resigned)
    return replace_batches(current, creates, [F.col("sort_key")], size)
