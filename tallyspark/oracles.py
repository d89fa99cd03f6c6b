"""Independent SQL statements of what some jobs return, by job name.

Each statement runs on DuckDB over the landed tables registered as views under their own names; the
tests compare it with the Spark job. The statements live beside the code of their jobs.
"""
from tallyspark.plans.audits import FEED_LATENESS_AUDIT_SQL
from tallyspark.plans.facebook import GOLDEN_FB_INSIGHTS_SQL
from tallyspark.plans.orders import (BACKFILL_ORDERS_SQL, CURSOR_CATCHUP_ORDERS_SQL, GOLDEN_ORDERS_SQL,
                                     INCREMENTAL_ORDERS_SQL)
from tallyspark.plans.refresh import ADSETS_TO_REFRESH_SQL, CAMPAIGNS_TO_REFRESH_SQL
from tallyspark.streaming.jobs import ORDER_STATUS_BOARD_SQL, SPEND_BOARD_SQL

ORACLE_SQL: dict[str, str] = {
    "pos_orders_load": GOLDEN_ORDERS_SQL,
    "upsert_coalesce": GOLDEN_ORDERS_SQL,
    "pos_orders_stream_upsert": GOLDEN_ORDERS_SQL,
    "pos_orders_incremental": INCREMENTAL_ORDERS_SQL,
    "pos_orders_backfill": BACKFILL_ORDERS_SQL,
    "pos_orders_cursor_catchup": CURSOR_CATCHUP_ORDERS_SQL,
    "order_status_stream_counts": ORDER_STATUS_BOARD_SQL,
    "feed_lateness_audit": FEED_LATENESS_AUDIT_SQL,
    "fb_ad_insights_load": GOLDEN_FB_INSIGHTS_SQL,
    "campaigns_to_refresh": CAMPAIGNS_TO_REFRESH_SQL,
    "adsets_to_refresh": ADSETS_TO_REFRESH_SQL,
    "ad_spend_stream_totals": SPEND_BOARD_SQL,
}
