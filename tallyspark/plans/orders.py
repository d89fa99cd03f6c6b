"""POS orders: flatten landed order versions and upsert them into the golden orders table.

The golden table has one row per (shop_id, order_id). Landed rows apply in ``ingest_seq`` order and
NULL never overwrites, which :func:`tallyspark.operators.upsert.upsert_coalesce` computes as one keyed
aggregation. The incremental, backfill and scheduled catch-up loads differ only in which feed rows they
take.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_NOW, DEFAULT_RULES, BusinessRules
from tallyspark.functions.text import split_return_reason
from tallyspark.functions.timefmt import EPOCH, micros_between, ntz_lit, to_utc
from tallyspark.operators.upsert import upsert_coalesce

ORDER_KEYS = ("shop_id", "order_id")

AMOUNTS = ("total_price", "cod", "transfer_money", "partner_fee", "total_discount", "money_to_collect",
           "fee_marketplace", "total_price_after_sub_discount")

# Golden order columns in table order (keys first).
ORDER_COLUMNS = (
    "shop_id", "order_id", "status", "delivery_status", "order_currency", "account", "order_sources",
    "order_sources_name", "p_utm_source", "marketer_id", "marketer_name", "marketer_email", "tags_id",
    "returned_reason", "returned_reason_detail", "extend_code", "partner_name", "first_delivery_at",
    "warehouse_name", "province_id", "shipping_address", "product", "note", "bill_full_name",
    "bill_phone_number", *AMOUNTS, "inserted_at", "updated_at", "sent_time", "receive_time",
    "returned_time", "partial_return_time", "collect_money_time",
)

# Delivery milestones: column, required previous status (None for any), new status.
MILESTONES = (
    ("sent_time", None, 2),
    ("receive_time", 2, 3),
    ("returned_time", 4, 5),
    ("partial_return_time", 4, 15),
    ("collect_money_time", 3, 16),
)


def status_transition_time(histories: Column, old: int | None, new: int | None) -> Column:
    """``updated_at`` of the first history element, in array order, matching old → new (None = any)."""
    def matches(h):
        cond = F.lit(True)
        if old is not None:
            cond = cond & (h["status"]["old"] == F.lit(old))
        if new is not None:
            cond = cond & (h["status"]["new"] == F.lit(new))
        return cond
    return F.get(F.filter(histories, matches), 0)["updated_at"]


def tag_ids(tags: Column) -> Column:
    """Non-null tag ids in list order; ``[]`` when the list is NULL."""
    ids = F.transform(F.filter(tags, lambda t: t["id"].isNotNull()), lambda t: t["id"].cast("bigint"))
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def flatten_orders(feed: DataFrame) -> DataFrame:
    """One golden-shaped row per landed order row, plus ``ingest_seq``."""
    reason, detail = split_return_reason(F.col("returned_reason_name"))
    cols = {
        "shop_id": F.col("shop_id").cast("string"),
        "order_id": F.col("id").cast("string"),
        "status": F.col("status").cast("int"),
        "delivery_status": F.col("status_name"),
        "order_currency": F.col("order_currency"),
        "account": F.col("account"),
        "order_sources": F.col("order_sources"),
        "order_sources_name": F.col("order_sources_name"),
        "p_utm_source": F.col("p_utm_source"),
        "marketer_id": F.col("marketer.fb_id"),
        "marketer_name": F.col("marketer.name"),
        "marketer_email": F.col("marketer.email"),
        "tags_id": tag_ids(F.col("tags")),
        "returned_reason": reason,
        "returned_reason_detail": detail,
        "extend_code": F.col("partner.extend_code"),
        "partner_name": F.col("partner.partner_name"),
        "first_delivery_at": to_utc(F.col("partner.first_delivery_at")),
        "warehouse_name": F.col("warehouse_info.name"),
        "province_id": F.col("shipping_address.province_id"),
        "shipping_address": F.col("shipping_address.full_address"),
        "product": F.to_json(F.col("items")),
        "note": F.col("note"),
        "bill_full_name": F.col("bill_full_name"),
        "bill_phone_number": F.col("bill_phone_number"),
        **{a: F.col(a).cast("bigint") for a in AMOUNTS},
        "inserted_at": F.col("inserted_at").cast("timestamp_ntz"),
        "updated_at": F.col("updated_at").cast("timestamp_ntz"),
    }
    for name, old, new in MILESTONES:
        cols[name] = status_transition_time(F.col("histories"), old, new).cast("timestamp_ntz")
    return feed.select(*[c.alias(n) for n, c in cols.items()], F.col("ingest_seq"))


def apply_order_rows(stored: DataFrame | None, feed_rows: DataFrame) -> DataFrame:
    """Flatten ``feed_rows`` and upsert them onto ``stored`` (None for an empty table)."""
    golden = upsert_coalesce(stored, flatten_orders(feed_rows), list(ORDER_KEYS), "ingest_seq",
                             [c for c in ORDER_COLUMNS if c not in ORDER_KEYS])
    return golden.select(*ORDER_COLUMNS)


def pos_orders_load(feed: DataFrame) -> DataFrame:
    """Golden orders from the whole landed feed."""
    return apply_order_rows(None, feed)


def _ts(value: dt.datetime) -> Column:
    return ntz_lit(value)


def incremental_window(now: dt.datetime = DEFAULT_NOW, last_run: dt.datetime | None = None,
                       rules: BusinessRules = DEFAULT_RULES) -> tuple[dt.datetime, dt.datetime]:
    """(from, to) of an incremental load: ``last_run - overlap`` to ``now``, both inclusive."""
    if last_run is None:
        last_run = now - dt.timedelta(minutes=rules.default_cursor_age_minutes)
    return last_run - dt.timedelta(minutes=rules.reread_overlap_minutes), now


def backfill_window(now: dt.datetime = DEFAULT_NOW, rules: BusinessRules = DEFAULT_RULES) -> tuple[dt.datetime, dt.datetime]:
    """(from, to) of a backfill: the last ``backfill_days`` days plus the overlap, both inclusive."""
    return now - dt.timedelta(days=rules.backfill_days, minutes=rules.reread_overlap_minutes), now


def load_updated_between(feed: DataFrame, stored: DataFrame | None, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Upsert feed rows with ``start <= updated_at <= end`` onto ``stored``; the filter reaches the scan."""
    window = feed.filter((F.col("updated_at") >= _ts(start)) & (F.col("updated_at") <= _ts(end)))
    return apply_order_rows(stored, window)


def pos_orders_incremental(feed: DataFrame, stored: DataFrame | None = None, now: dt.datetime = DEFAULT_NOW,
                           last_run: dt.datetime | None = None, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    start, end = incremental_window(now, last_run, rules)
    return load_updated_between(feed, stored, start, end)


def pos_orders_backfill(feed: DataFrame, stored: DataFrame | None = None, now: dt.datetime = DEFAULT_NOW,
                        rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    start, end = backfill_window(now, rules)
    return load_updated_between(feed, stored, start, end)


def catchup_run_index(fetched_at: Column, start: dt.datetime, cadence: dt.timedelta) -> Column:
    """Index k of the scheduled run that picks up a row: t_(k-1) < fetched_at <= t_k."""
    step_us = int(cadence.total_seconds() * 1_000_000)
    offset_us = micros_between(ntz_lit(start), fetched_at)
    return (F.floor((offset_us - 1) / F.lit(step_us)) + 1).cast("bigint")


def catchup_applied_rows(feed: DataFrame, start: dt.datetime, end: dt.datetime, cadence: dt.timedelta,
                         rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Feed rows that the scheduled incremental runs apply, with their run index ``run_k``.

    Run k (at t_k = start + k·cadence, while t_k <= end) takes rows landed in (t_(k-1), t_k] whose
    ``updated_at`` is at least t_(k-1) minus the overlap. Because each run applies its rows in
    ``ingest_seq`` order and NULL never overwrites, the result of all runs equals one upsert of these
    rows in (run, ingest_seq) order, so the schedule needs no loop over runs.
    """
    k = catchup_run_index(F.col("fetched_at"), start, cadence)
    last_k = int((end - start) / cadence)
    step_us = int(cadence.total_seconds() * 1_000_000)
    overlap_us = rules.reread_overlap_minutes * 60 * 1_000_000
    start_us = int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    prev_t_us = F.lit(start_us) + (k - 1) * F.lit(step_us)
    updated_us = micros_between(ntz_lit(EPOCH), F.col("updated_at"))
    return (feed.withColumn("run_k", k)
            .filter((F.col("run_k") >= 1) & (F.col("run_k") <= last_k))
            .filter(updated_us >= prev_t_us - F.lit(overlap_us)))


def pos_orders_cursor_catchup(feed: DataFrame, start: dt.datetime = dt.datetime(2024, 1, 1),
                              end: dt.datetime = dt.datetime(2024, 4, 1), cadence: dt.timedelta = dt.timedelta(minutes=15),
                              rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Golden orders after every scheduled incremental run between ``start`` and ``end``."""
    applied = catchup_applied_rows(feed, start, end, cadence, rules)
    ordered = applied.withColumn("ingest_seq", F.struct("run_k", "ingest_seq"))
    golden = upsert_coalesce(None, flatten_orders(ordered), list(ORDER_KEYS), "ingest_seq",
                             [c for c in ORDER_COLUMNS if c not in ORDER_KEYS])
    return golden.select(*ORDER_COLUMNS)


def catchup_missed_rows(feed: DataFrame, start: dt.datetime = dt.datetime(2024, 1, 1),
                        end: dt.datetime = dt.datetime(2024, 4, 1), cadence: dt.timedelta = dt.timedelta(minutes=15),
                        rules: BusinessRules = DEFAULT_RULES) -> int:
    """Number of feed rows that no scheduled run applies (late beyond the overlap, or outside the span)."""
    applied = catchup_applied_rows(feed, start, end, cadence, rules).count()
    return feed.count() - applied


def upsert_after_cutoff(feed: DataFrame, cutoff: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Golden orders from rows fetched before ``cutoff``, then the later rows upserted onto them."""
    before = feed.filter(F.col("fetched_at") < _ts(cutoff))
    after = feed.filter(~(F.col("fetched_at") < _ts(cutoff)))
    return apply_order_rows(pos_orders_load(before), after)


# Independent statement of the golden orders for DuckDB over the landed ``order_feed`` view: every
# column is the value of its last non-null landed row by ingest_seq.
GOLDEN_ORDERS_SQL_TEMPLATE = """
WITH flat AS (
  SELECT CAST(shop_id AS VARCHAR) AS shop_id, CAST(id AS VARCHAR) AS order_id, ingest_seq,
         status, status_name AS delivery_status, order_currency, account, order_sources, order_sources_name,
         p_utm_source, marketer.fb_id AS marketer_id, marketer.name AS marketer_name,
         marketer.email AS marketer_email,
         COALESCE(list_transform(list_filter(tags, lambda t: t.id IS NOT NULL), lambda t: t.id), []::BIGINT[]) AS tags_id,
         string_split(returned_reason_name, '/')[1] AS returned_reason,
         string_split(returned_reason_name, '/')[2] AS returned_reason_detail,
         partner.extend_code AS extend_code, partner.partner_name AS partner_name,
         TRY_CAST(partner.first_delivery_at AS TIMESTAMP) AS first_delivery_at,
         warehouse_info.name AS warehouse_name, shipping_address.province_id AS province_id,
         shipping_address.full_address AS shipping_address, to_json(items) AS product, note, bill_full_name,
         bill_phone_number, total_price, cod, transfer_money, partner_fee, total_discount, money_to_collect,
         fee_marketplace, total_price_after_sub_discount, inserted_at, updated_at,
         list_filter(histories, lambda h: h.status.new = 2)[1].updated_at AS sent_time,
         list_filter(histories, lambda h: h.status.old = 2 AND h.status.new = 3)[1].updated_at AS receive_time,
         list_filter(histories, lambda h: h.status.old = 4 AND h.status.new = 5)[1].updated_at AS returned_time,
         list_filter(histories, lambda h: h.status.old = 4 AND h.status.new = 15)[1].updated_at AS partial_return_time,
         list_filter(histories, lambda h: h.status.old = 3 AND h.status.new = 16)[1].updated_at AS collect_money_time
  FROM order_feed
  WHERE {where}
)
SELECT shop_id, order_id,
  arg_max(status, ingest_seq) FILTER (WHERE status IS NOT NULL) AS status,
  arg_max(delivery_status, ingest_seq) FILTER (WHERE delivery_status IS NOT NULL) AS delivery_status,
  arg_max(order_currency, ingest_seq) FILTER (WHERE order_currency IS NOT NULL) AS order_currency,
  arg_max(account, ingest_seq) FILTER (WHERE account IS NOT NULL) AS account,
  arg_max(order_sources, ingest_seq) FILTER (WHERE order_sources IS NOT NULL) AS order_sources,
  arg_max(order_sources_name, ingest_seq) FILTER (WHERE order_sources_name IS NOT NULL) AS order_sources_name,
  arg_max(p_utm_source, ingest_seq) FILTER (WHERE p_utm_source IS NOT NULL) AS p_utm_source,
  arg_max(marketer_id, ingest_seq) FILTER (WHERE marketer_id IS NOT NULL) AS marketer_id,
  arg_max(marketer_name, ingest_seq) FILTER (WHERE marketer_name IS NOT NULL) AS marketer_name,
  arg_max(marketer_email, ingest_seq) FILTER (WHERE marketer_email IS NOT NULL) AS marketer_email,
  arg_max(tags_id, ingest_seq) AS tags_id,
  arg_max(returned_reason, ingest_seq) FILTER (WHERE returned_reason IS NOT NULL) AS returned_reason,
  arg_max(returned_reason_detail, ingest_seq) FILTER (WHERE returned_reason_detail IS NOT NULL) AS returned_reason_detail,
  arg_max(extend_code, ingest_seq) FILTER (WHERE extend_code IS NOT NULL) AS extend_code,
  arg_max(partner_name, ingest_seq) FILTER (WHERE partner_name IS NOT NULL) AS partner_name,
  arg_max(first_delivery_at, ingest_seq) FILTER (WHERE first_delivery_at IS NOT NULL) AS first_delivery_at,
  arg_max(warehouse_name, ingest_seq) FILTER (WHERE warehouse_name IS NOT NULL) AS warehouse_name,
  arg_max(province_id, ingest_seq) FILTER (WHERE province_id IS NOT NULL) AS province_id,
  arg_max(shipping_address, ingest_seq) FILTER (WHERE shipping_address IS NOT NULL) AS shipping_address,
  arg_max(product, ingest_seq) FILTER (WHERE product IS NOT NULL) AS product,
  arg_max(note, ingest_seq) FILTER (WHERE note IS NOT NULL) AS note,
  arg_max(bill_full_name, ingest_seq) FILTER (WHERE bill_full_name IS NOT NULL) AS bill_full_name,
  arg_max(bill_phone_number, ingest_seq) FILTER (WHERE bill_phone_number IS NOT NULL) AS bill_phone_number,
  arg_max(total_price, ingest_seq) FILTER (WHERE total_price IS NOT NULL) AS total_price,
  arg_max(cod, ingest_seq) FILTER (WHERE cod IS NOT NULL) AS cod,
  arg_max(transfer_money, ingest_seq) FILTER (WHERE transfer_money IS NOT NULL) AS transfer_money,
  arg_max(partner_fee, ingest_seq) FILTER (WHERE partner_fee IS NOT NULL) AS partner_fee,
  arg_max(total_discount, ingest_seq) FILTER (WHERE total_discount IS NOT NULL) AS total_discount,
  arg_max(money_to_collect, ingest_seq) FILTER (WHERE money_to_collect IS NOT NULL) AS money_to_collect,
  arg_max(fee_marketplace, ingest_seq) FILTER (WHERE fee_marketplace IS NOT NULL) AS fee_marketplace,
  arg_max(total_price_after_sub_discount, ingest_seq) FILTER (WHERE total_price_after_sub_discount IS NOT NULL)
    AS total_price_after_sub_discount,
  arg_max(inserted_at, ingest_seq) FILTER (WHERE inserted_at IS NOT NULL) AS inserted_at,
  arg_max(updated_at, ingest_seq) FILTER (WHERE updated_at IS NOT NULL) AS updated_at,
  arg_max(sent_time, ingest_seq) FILTER (WHERE sent_time IS NOT NULL) AS sent_time,
  arg_max(receive_time, ingest_seq) FILTER (WHERE receive_time IS NOT NULL) AS receive_time,
  arg_max(returned_time, ingest_seq) FILTER (WHERE returned_time IS NOT NULL) AS returned_time,
  arg_max(partial_return_time, ingest_seq) FILTER (WHERE partial_return_time IS NOT NULL) AS partial_return_time,
  arg_max(collect_money_time, ingest_seq) FILTER (WHERE collect_money_time IS NOT NULL) AS collect_money_time
FROM flat
GROUP BY shop_id, order_id
"""

GOLDEN_ORDERS_SQL = GOLDEN_ORDERS_SQL_TEMPLATE.format(where="TRUE")
INCREMENTAL_ORDERS_SQL = GOLDEN_ORDERS_SQL_TEMPLATE.format(
    where="updated_at BETWEEN TIMESTAMP '2024-03-30 23:35:00' AND TIMESTAMP '2024-03-31 00:00:00'")
BACKFILL_ORDERS_SQL = GOLDEN_ORDERS_SQL_TEMPLATE.format(
    where="updated_at BETWEEN TIMESTAMP '2024-03-27 23:55:00' AND TIMESTAMP '2024-03-31 00:00:00'")

# Golden orders after the scheduled 15-minute incremental runs of 2024-01-01 to 2024-04-01: a row is
# applied by run k = ceil((fetched_at - start) / cadence) when its updated_at is at least the previous
# run time minus the five-minute overlap; runs apply in order.
CURSOR_CATCHUP_ORDERS_SQL = GOLDEN_ORDERS_SQL_TEMPLATE.replace("ingest_seq,\n         status,", "run_order AS ingest_seq,\n         status,", 1).replace(
    "FROM order_feed\n  WHERE {where}",
    """FROM (
    SELECT *, k * 1000000000000 + ingest_seq AS run_order FROM (
      SELECT *, CAST(ceil(epoch_us(fetched_at - TIMESTAMP '2024-01-01 00:00:00') / 900000000.0) AS BIGINT) AS k
      FROM order_feed)
    WHERE k BETWEEN 1 AND 8736
      AND updated_at >= TIMESTAMP '2024-01-01 00:00:00' + to_microseconds((k - 1) * 900000000) - INTERVAL 5 MINUTE)""")
