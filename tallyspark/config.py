"""Business constants shared by the jobs, gathered in one immutable object.

Every job takes a ``BusinessRules`` argument (defaulting to ``DEFAULT_RULES``) instead of hard-coding
account ids, tag ids or labels, so a deployment can override any of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default report date of the jobs: the last day of the landed data.
DEFAULT_AS_OF = dt.date(2024, 3, 31)
DEFAULT_NOW = dt.datetime(2024, 3, 31, 0, 0, 0)


@dataclass(frozen=True)
class BusinessRules:
    # Fixed shift from stored UTC times to the business day (UTC+7).
    business_hours_offset: int = 7
    # POS tag that marks orders excluded from sales reports.
    excluded_tag: int = 64
    # Order statuses that do not count as closed: new, canceled, deleted.
    open_statuses: tuple[int, ...] = (0, 6, 7)
    # Currencies whose POS amounts are stored in hundredths.
    minor_unit_currencies: tuple[str, ...] = ("USD", "KHR")
    # Order statuses that end the delivery funnel (received, returned, canceled, deleted,
    # partly returned, paid); any other status, or none, is an open order.
    settled_statuses: tuple[int, ...] = (3, 5, 6, 7, 15, 16)
    # Re-read overlap of the incremental order load, and the default cursor age.
    reread_overlap_minutes: int = 5
    default_cursor_age_minutes: int = 20
    backfill_days: int = 3
    # Look-back of the KPI reports and of the funding-period report, in days.
    kpi_lookback_days: int = 7
    funding_lookback_days: int = 14
    # Sheet loads read only records modified within this many days.
    sheet_recent_days: int = 7
    # Timestamps from the sheets are capped at this instant.
    timestamp_cap: dt.datetime = dt.datetime(2038, 1, 1)
    # Spreadsheet request batch size and ad lookup batch size.
    sheet_batch_size: int = 500
    lookup_batch_size: int = 50
    # Google Ads money is reported in micros.
    micros_per_unit: int = 1_000_000
    # Labels written to published sheets.
    lost_access: str = "Mất quyền truy cập"
    handled_status: str = "Đã xử lý"
    pending_status: str = "Chờ xử lý"
    reason_not_in_pos: str = "Page chưa tích hợp vào POS"
    reason_no_owner: str = "Page chưa khai báo nhân sự phụ trách"
    source_active: str = "Bình thường"
    source_removed: str = "Đã gỡ khởi POS"
    unknown_page_status: str = "Page đã tiêu tiền nhưng chưa link vào POS"
    resigned_status: str = "Resigned"
    # Placeholder order sources added to every source snapshot under shop '*': id and name.
    placeholder_sources: tuple[tuple[str, str], ...] = (
        ("-403", "Đơn hàng không có nguồn đơn"),
        ("-404", "Đã có dòng trên bảng UTM nhưng chưa chọn nguồn đơn"),
        ("-405", "Page chạy quảng cáo chưa được link vào POS"),
    )
    placeholder_shop: str = "*"
    # Facebook ad account status codes and their names.
    account_status_names: tuple[tuple[int, str], ...] = (
        (1, "ACTIVE"),
        (2, "DISABLED"),
        (3, "UNSETTLED"),
        (7, "PENDING_RISK_REVIEW"),
        (8, "PENDING_SETTLEMENT"),
        (9, "IN_GRACE_PERIOD"),
        (100, "PENDING_CLOSURE"),
        (101, "CLOSED"),
        (201, "ANY_ACTIVE"),
        (202, "ANY_CLOSED"),
    )
    # Status given to stored accounts that vanished from the landed pages.
    vanished_account_status: int = -1
    # Tag and group names read as missing.
    null_tokens: tuple[str, ...] = ("nan", "None", "NaN")
    extra: dict = field(default_factory=dict)


DEFAULT_RULES = BusinessRules()
