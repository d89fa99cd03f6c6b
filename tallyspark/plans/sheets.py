"""Golden tables of the hosted spreadsheets: approvals, rates, targets, mappings and directories.

Each load is a declared mapping from loose sheet fields to typed columns, a key, and at most one extra
step (a team prefix, an explode, a drop of empty targets, a business-hour shift or a URL rewrite).
Field names are the sheets' own headers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_AS_OF, DEFAULT_RULES, BusinessRules
from tallyspark.functions.jsonpath import variant_number, variant_path, variant_text
from tallyspark.functions.text import resize_avatar_url, team_with_prefix
from tallyspark.functions.timefmt import business_ts, epoch_ms_capped, ntz_lit
from tallyspark.operators.upsert import collapse_versions
from tallyspark.sources.landed import sheet_records
from tallyspark.sources.sheets import latest_records, load_sheet, modified_after, project_mapping


def _recent(as_of, rules):
    return None if as_of is None else (as_of, rules.sheet_recent_days)


# Expense approvals: one row per request and assignee, each with the full amount.
EXPENSE_MAPPING = (
    ("request_no", ["Request No.", "text"], "text"),
    ("date", ["Submitted at"], "ms"),
    ("status", ["Status"], "text"),
    ("team", ["Chi phí cho team nào?", 0], "text"),
    ("requester", ["Người đề nghị", 0, "email"], "text"),
    ("assignees", ["Chi phí tính cho (những) ai?"], "list"),
    ("amount", ["Số tiền"], "num"),
    ("currency", ["Số tiền-Currency"], "text"),
    ("expense_group_1", ["Loại chi phí"], "text"),
    ("expense_group_2", ["Chi phí cụ thể"], "text"),
    ("description", ["Nội dung đề nghị thanh toán"], "text"),
)
EXPENSE_COLUMNS = ("record_id", "request_no", "assignee", "date", "status", "team", "requester", "amount",
                   "currency", "expense_group_1", "expense_group_2", "description")


def expense_approvals_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    rows = project_mapping(sheet_records(pages, "expense_approvals"), EXPENSE_MAPPING, rules=rules)
    exploded = rows.select("*", F.posexplode_outer("assignees").alias("assignee_pos", "assignee_cell"))
    exploded = exploded.select(
        "record_id", "request_no",
        variant_text(variant_path(F.col("assignee_cell"), ["email"])).alias("assignee"),
        "date", "status", team_with_prefix(F.col("team")).alias("team"), "requester", "amount", "currency",
        "expense_group_1", "expense_group_2", "description",
        F.struct(F.col("seq"), F.col("assignee_pos")).alias("seq"))
    keys = ["request_no", "assignee"]
    return collapse_versions(exploded, keys, "seq", [c for c in EXPENSE_COLUMNS if c not in keys]).select(*EXPENSE_COLUMNS)


TOPUP_MAPPING = (
    ("request_no", ["Request No.", "text"], "text"),
    ("status", ["Status"], "text"),
    ("approval_process", ["Approval steps"], "text"),
    ("team", ["Team Marketing"], "text"),
    ("channel", ["Kênh chạy"], "text"),
    ("currency", ["Loại tiền tệ"], "text"),
    ("date", ["Ngày nạp"], "ms"),
    ("requester", ["Requester", 0, "email"], "text"),
    ("account_name", ["Tên TK chạy Ads"], "text"),
    ("amount", ["Số tiền thực nạp"], "num"),
)
TOPUP_COLUMNS = ("record_id", "request_no", "status", "approval_process", "team", "channel", "currency", "date",
                 "requester", "account_name", "amount")


def topup_advances_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    rows = project_mapping(sheet_records(pages, "topup_advances"), TOPUP_MAPPING, rules=rules)
    rows = rows.withColumn("team", team_with_prefix(F.col("team")))
    return collapse_versions(rows, ["request_no"], "seq", [c for c in TOPUP_COLUMNS if c != "request_no"]).select(*TOPUP_COLUMNS)


DEPARTMENT_MAPPING = (
    ("department_name", ["department_name"], "text"),
    ("leader", ["leader_email", 0, "text"], "text"),
)


def departments_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    return load_sheet(pages, "departments", DEPARTMENT_MAPPING, ["record_id"],
                      ["record_id", "department_name", "leader"], rules=rules)


RATE_MAPPING = (
    ("currency", ["Tiền tệ"], "text"),
    ("exchange_rate_to_VND", ["Tỉ giá VND"], "num"),
    ("from_at", ["Từ ngày"], "ms"),
    ("until_at", ["Đến ngày"], "ms"),
)


def exchange_rates_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    return load_sheet(pages, "exchange_rate", RATE_MAPPING, ["record_id"],
                      ["record_id", "currency", "exchange_rate_to_VND", "from_at", "until_at"], rules=rules)


EMPLOYEE_KPI_MAPPING = (
    ("team", ["Team"], "text"),
    ("date", ["Ngày"], "ms"),
    ("employee", ["Nhân sự", 0, "email"], "text"),
    ("kpi_sales", ["KPI Doanh số"], "int"),
    ("kpi_expense", ["KPI Ngân sách Ads"], "int"),
)


def employee_kpi_load(pages: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF,
                      rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    return load_sheet(pages, "kpi_employee", EMPLOYEE_KPI_MAPPING, ["employee", "date"],
                      ["employee", "date", "team", "kpi_sales", "kpi_expense", "record_id"],
                      _recent(as_of, rules), rules)


TEAM_KPI_MAPPING = (
    ("team", ["Team"], "text"),
    ("date", ["Ngày"], "ms"),
    ("kpi_sales", ["KPI Doanh số"], "int"),
    ("kpi_expense", ["KPI Ngân sách Ads"], "int"),
)


def team_kpi_load(pages: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF,
                  rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    return load_sheet(pages, "kpi_team", TEAM_KPI_MAPPING, ["team", "date"],
                      ["team", "date", "kpi_sales", "kpi_expense", "record_id"], _recent(as_of, rules), rules)


MARKETER_MAPPING = (
    ("employee_name", ["Nhân viên", 0, "name"], "text"),
    ("marketer_id", ["marketer_id"], "text"),
    ("team", ["Team"], "text"),
    ("email", ["email", 0, "text"], "text"),
)


def marketer_map_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    return load_sheet(pages, "marketer_map", MARKETER_MAPPING, ["record_id"],
                      ["record_id", "employee_name", "marketer_id", "team", "email"], rules=rules)


SHOP_MAPPING = (
    ("shop_id", ["Shop id"], "text"),
    ("shop_name", ["Tên Shop"], "text"),
    ("region", ["Region"], "text"),
    ("currency", ["Tiền tệ"], "text"),
    ("timezone", ["Múi giờ"], "int"),
)


def shop_map_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    return load_sheet(pages, "shop_map", SHOP_MAPPING, ["record_id"],
                      ["record_id", "shop_id", "shop_name", "region", "currency", "timezone"], rules=rules)


BRIDGE_MAPPING = (
    ("region", ["Region"], "text"),
    ("teams", ["Các Team phụ trách"], "list"),
)


def team_region_bridge_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (region, team) pairs of the shop sheet; a shop without teams gives (region, NULL)."""
    rows = project_mapping(sheet_records(pages, "shop_map"), BRIDGE_MAPPING, keep=(), rules=rules)
    pairs = rows.select("region", F.explode_outer("teams").alias("cell"))
    return pairs.select("region", variant_text(F.col("cell")).alias("team")).distinct()


SOURCE_OWNER_MAPPING = (
    ("order_source_id", ["ID Nguồn đơn hàng"], "text"),
    ("order_source_name", ["Tên nguồn đơn hàng (*)", 0, "text"], "text"),
    ("mkt_employee", ["employee_email", 0, "text"], "text"),
    ("from_at", ["Từ ngày"], "ms"),
    ("until_at", ["Đến ngày"], "ms"),
    ("team", ["Team"], "text"),
    ("product", ["Sản phẩm"], "text"),
    ("mkt_employee_id", ["Nhân sự Marketing", 0, "id"], "text"),
)
SOURCE_OWNER_COLUMNS = ("record_id", "order_source_id", "order_source_name", "mkt_employee", "from_at", "until_at",
                        "team", "product", "mkt_employee_id")


def source_owners_load(pages: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF,
                       rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    return load_sheet(pages, "mkt_sources", SOURCE_OWNER_MAPPING, ["record_id"], SOURCE_OWNER_COLUMNS,
                      _recent(as_of, rules), rules)


UTM_MAPPING = (
    ("form_subinfo", ["Nhóm quảng cáo"], "text"),
    ("form", ["Form Content"], "text"),
    ("channel", ["Kênh"], "text"),
    ("ldp_url", ["Landing Page URL", "link"], "text"),
    ("order_source_name", ["Nguồn đơn hàng", 0, "text"], "text"),
    ("order_source_id", ["ID Nguồn đơn hàng", 0, "text"], "text"),
    ("mkt_employee_id", ["Người tạo", "id"], "text"),
    ("product", ["Sản phẩm"], "text"),
    ("team", ["Team"], "text"),
)
UTM_COLUMNS = ("utm_source", "form_subinfo", "form", "channel", "ldp_url", "order_source_name", "order_source_id",
               "mkt_employee_id", "product", "team")


def utm_registry_load(pages: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF,
                      rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """The UTM registry: the record id is the UTM source code."""
    records = sheet_records(pages, "render_utm")
    if as_of is not None:
        records = modified_after(records, as_of, rules.sheet_recent_days, rules)
    rows = project_mapping(records, UTM_MAPPING, rules=rules).withColumnRenamed("record_id", "utm_source")
    return collapse_versions(rows, ["utm_source"], "seq", list(UTM_COLUMNS[1:])).select(*UTM_COLUMNS)


SELF_KPI_MAPPING = (
    ("date", ["Ngày"], "ms"),
    ("employee_name", ["Nhân sự", 0, "name"], "text"),
    ("email", ["enterprise_email", 0, "text"], "text"),
    ("kpi_sales", ["KPI Ngày"], "num"),
    ("team", ["Team"], "text"),
)
SELF_KPI_COLUMNS = ("record_id", "date", "employee_name", "email", "kpi_sales", "team")


def daily_self_kpi_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Self-set daily targets; records without a target are dropped before the upsert."""
    rows = project_mapping(sheet_records(pages, "self_kpi_daily"), SELF_KPI_MAPPING, rules=rules)
    rows = rows.dropna(subset=["kpi_sales"])
    return collapse_versions(rows, ["record_id"], "seq", list(SELF_KPI_COLUMNS[1:])).select(*SELF_KPI_COLUMNS)


TIKTOK_MAPPING = (
    ("date", ["Ngày"], "ms"),
    ("team", ["Team"], "text"),
    ("spend", ["Chi phí"], "num"),
    ("employee_id", ["Nhân sự", 0, "id"], "text"),
    ("employee_email", ["Nhân sự", 0, "email"], "text"),
    ("creator_id", ["Người tạo", "id"], "text"),
    ("creator_email", ["Người tạo", "email"], "text"),
)
TIKTOK_COLUMNS = ("record_id", "date", "team", "spend", "employee_id", "employee_email", "creator_id", "creator_email")


def tiktok_spend_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Manual TikTok spend; the entry date is shifted to business hours."""
    rows = project_mapping(sheet_records(pages, "tiktok_manual"), TIKTOK_MAPPING, rules=rules)
    rows = rows.withColumn("date", business_ts(F.col("date"), rules.business_hours_offset))
    return collapse_versions(rows, ["record_id"], "seq", list(TIKTOK_COLUMNS[1:])).select(*TIKTOK_COLUMNS)


USER_MAPPING = (
    ("user_id", ["user_id"], "text"),
    ("employee_name", ["employee_name"], "text"),
    ("enterprise_email", ["enterprise_email"], "text"),
    ("department", ["department", 0, "text"], "text"),
    ("status", ["status"], "text"),
    ("mobile", ["mobile"], "text"),
    ("job_title", ["job_title"], "text"),
    ("gender", ["gender"], "text"),
    ("avatar_url", ["user", 0, "avatar_url"], "text"),
)
USER_COLUMNS = ("user_id", "employee_name", "enterprise_email", "department", "status", "mobile", "job_title",
                "gender", "avatar_url", "record_id")


def staff_directory_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    rows = project_mapping(sheet_records(pages, "users"), USER_MAPPING, rules=rules)
    rows = rows.withColumn("avatar_url", resize_avatar_url(F.col("avatar_url")))
    return collapse_versions(rows, ["user_id"], "seq", list(USER_COLUMNS[1:])).select(*USER_COLUMNS)


def sheet_recent_changes(pages: DataFrame, as_of: dt.date = DEFAULT_AS_OF, sheet: str = "mkt_sources",
                         rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Latest version of each record of ``sheet`` modified within the recent days (by its own field)."""
    latest = latest_records(pages, sheet)
    modified = variant_path(F.col("fields"), ["Last Modified Date"])
    start = dt.datetime.combine(as_of - dt.timedelta(days=rules.sheet_recent_days), dt.time())
    out = latest.select("record_id", F.to_json("fields").alias("fields"),
                        epoch_ms_capped(variant_number(modified), rules.timestamp_cap).alias("modified"))
    return out.filter(F.col("modified") > ntz_lit(start))


# Published boards read back by the reports (latest version of each record).
def board(pages: DataFrame, sheet: str, mapping) -> DataFrame:
    return project_mapping(latest_records(pages, sheet), mapping, keep=("record_id",))


ACCOUNT_BOARD_MAPPING = (
    ("account_id", ["ID TKQC"], "text"),
    ("status", ["Trạng thái TKQC"], "text"),
    ("team", ["Team"], "text"),
    ("account_name", ["Tên TKQC"], "text"),
)
ADS_BOARD_MAPPING = (
    ("ad_id", ["ad_id"], "text"),
    ("created", ["Ngày tạo"], "ms"),
    ("status", ["Trạng thái"], "text"),
)
PAGES_BOARD_MAPPING = (
    ("page_id", ["page_id"], "text"),
    ("team", ["team"], "text"),
    ("created", ["Ngày tạo"], "ms"),
    ("status", ["Trạng thái"], "text"),
)
LEADER_MAPPING = (
    ("leader_id", ["Leader", 0, "id"], "text"),
    ("team", ["Team"], "text"),
)
