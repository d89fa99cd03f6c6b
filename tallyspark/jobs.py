"""Entry points of every job: ``job(spark, base_dir, **params) -> DataFrame``.

``base_dir`` is the folder holding the landed parquet tables (``order_feed.parquet`` and so on). Each
function builds its plan lazily; nothing is collected to the Spark driver. Jobs that keep durable state
(streams, cursors) write under the session's ``spark.checkpoint.dir``. Leader reports take a ``warehouse`` folder whose
materialised golden tables they read instead of the landed ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.config import DEFAULT_AS_OF, DEFAULT_NOW, DEFAULT_RULES, BusinessRules
from tallyspark.plans import analytics, audits, facebook, orders, pos, publishing, raw, refresh, reports, serial, sheets, warnings
from tallyspark.plans.golden import Golden, write_golden_tables
from tallyspark.session import job_dir, new_run_dir
from tallyspark.sources import landed
from tallyspark.streaming import jobs as streams
from tallyspark.streaming.snapshots import file_version


def _g(spark: SparkSession, base_dir: str, rules: BusinessRules = DEFAULT_RULES, warehouse: str | None = None) -> Golden:
    return Golden(spark, base_dir, rules, warehouse)


# ---------------------------------------------------------------- landed pages

def graph_page_records(spark, base_dir):
    return landed.graph_page_records(_g(spark, base_dir).graph_pages)


def graph_lookup_records(spark, base_dir):
    return landed.graph_lookup_records(_g(spark, base_dir).graph_pages)


def pos_page_records(spark, base_dir):
    return landed.pos_page_records(_g(spark, base_dir).pos_pages)


def sheet_page_records(spark, base_dir):
    return landed.sheet_page_records(_g(spark, base_dir).sheet_pages)


# ---------------------------------------------------------------- ad and POS golden loads

def fb_ad_accounts_load(spark, base_dir, stored: DataFrame | None = None, rules: BusinessRules = DEFAULT_RULES):
    return facebook.fb_ad_accounts_load(_g(spark, base_dir).graph_pages, stored, rules)


def fb_ad_insights_load(spark, base_dir):
    return _g(spark, base_dir).fb_insights


def fb_ad_campaigns_load(spark, base_dir):
    return _g(spark, base_dir).fb_campaigns


def fb_ad_adsets_load(spark, base_dir):
    return _g(spark, base_dir).fb_adsets


def fb_ad_ads_load(spark, base_dir):
    return _g(spark, base_dir).fb_ads


def fb_ad_creatives_load(spark, base_dir):
    return _g(spark, base_dir).fb_creatives


def fb_post_creatives_patch(spark, base_dir):
    return _g(spark, base_dir).fb_creatives_patched


def fb_pages_load(spark, base_dir):
    return _g(spark, base_dir).fb_pages


def gg_ad_accounts_load(spark, base_dir):
    return _g(spark, base_dir).gg_accounts


def gg_ad_insights_load(spark, base_dir):
    return _g(spark, base_dir).gg_insights


def pos_orders_load(spark, base_dir):
    return _g(spark, base_dir).orders


def pos_orders_incremental(spark, base_dir, now: dt.datetime = DEFAULT_NOW, last_run: dt.datetime | None = None,
                           stored: DataFrame | None = None, rules: BusinessRules = DEFAULT_RULES):
    return orders.pos_orders_incremental(_g(spark, base_dir).order_feed, stored, now, last_run, rules)


def pos_orders_backfill(spark, base_dir, now: dt.datetime = DEFAULT_NOW, stored: DataFrame | None = None,
                        rules: BusinessRules = DEFAULT_RULES):
    return orders.pos_orders_backfill(_g(spark, base_dir).order_feed, stored, now, rules)


def pos_orders_cursor_catchup(spark, base_dir, start: dt.datetime = dt.datetime(2024, 1, 1),
                              end: dt.datetime = dt.datetime(2024, 4, 1), cadence: dt.timedelta = dt.timedelta(minutes=15),
                              rules: BusinessRules = DEFAULT_RULES):
    return orders.pos_orders_cursor_catchup(_g(spark, base_dir).order_feed, start, end, cadence, rules)


def golden_tables_refresh(spark, base_dir, cutoff: dt.datetime = dt.datetime(2024, 3, 31, 2), root: str | None = None,
                          rules: BusinessRules = DEFAULT_RULES):
    """New, changed and total rows of every golden table after loading what landed before ``cutoff``, then the rest.

    The tables are stored under ``root`` (default: a new folder under ``spark.checkpoint.dir``).
    """
    root = root or new_run_dir(spark, "golden")
    first = write_golden_tables(spark, base_dir, root, rules, before=cutoff)
    second = write_golden_tables(spark, base_dir, root, rules, since=cutoff)
    report = [(run, *counts) for run, tables in enumerate((first, second), 1) for counts in tables]
    return spark.createDataFrame(report, "run int, table_name string, inserted long, changed long, total long")


def raw_order_rows(spark, base_dir, stored: DataFrame | None = None):
    return raw.raw_order_rows(_g(spark, base_dir).order_feed, stored)


def upsert_coalesce(spark, base_dir, cutoff: dt.datetime = dt.datetime(2024, 3, 1)):
    return orders.upsert_after_cutoff(_g(spark, base_dir).order_feed, cutoff)


def pos_order_sources_load(spark, base_dir, stored: DataFrame | None = None, rules: BusinessRules = DEFAULT_RULES):
    return pos.pos_order_sources_load(_g(spark, base_dir).pos_pages, stored, rules)


def pos_tags_load(spark, base_dir):
    return _g(spark, base_dir).tags


# ---------------------------------------------------------------- sheet loads

def expense_approvals_load(spark, base_dir):
    return sheets.expense_approvals_load(_g(spark, base_dir).sheet_pages)


def topup_advances_load(spark, base_dir):
    return _g(spark, base_dir).topups


def departments_load(spark, base_dir):
    return sheets.departments_load(_g(spark, base_dir).sheet_pages)


def exchange_rates_load(spark, base_dir):
    return _g(spark, base_dir).rates


def employee_kpi_load(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return sheets.employee_kpi_load(_g(spark, base_dir).sheet_pages, as_of)


def team_kpi_load(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return sheets.team_kpi_load(_g(spark, base_dir).sheet_pages, as_of)


def marketer_map_load(spark, base_dir):
    return _g(spark, base_dir).marketers


def shop_map_load(spark, base_dir):
    return _g(spark, base_dir).shops


def team_region_bridge_load(spark, base_dir):
    return _g(spark, base_dir).team_regions


def source_owners_load(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return sheets.source_owners_load(_g(spark, base_dir).sheet_pages, as_of)


def utm_registry_load(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return sheets.utm_registry_load(_g(spark, base_dir).sheet_pages, as_of)


def daily_self_kpi_load(spark, base_dir):
    return _g(spark, base_dir).self_kpis


def tiktok_spend_load(spark, base_dir):
    return _g(spark, base_dir).tiktok


def staff_directory_load(spark, base_dir):
    return _g(spark, base_dir).users


def sheet_recent_changes(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, sheet: str = "mkt_sources"):
    return sheets.sheet_recent_changes(_g(spark, base_dir).sheet_pages, as_of, sheet)


def serial_date_decode(spark, base_dir, serial_fields: dict[str, tuple[str, ...]] | None = None):
    g = _g(spark, base_dir)
    return serial.serial_date_cells(g.sheet_pages.unionByName(g.landed("board_pages")), serial_fields)


# ---------------------------------------------------------------- KPI reports

def order_facts(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF,
                warehouse: str | None = None):
    return reports.order_facts(_g(spark, base_dir, warehouse=warehouse), as_of)


def order_source_resolution(spark, base_dir, aliases: dict[str, str] | None = None):
    return reports.order_source_resolution(_g(spark, base_dir), aliases)


def order_team_attribution(spark, base_dir, aliases: dict[str, str] | None = None):
    return reports.order_team_attribution(_g(spark, base_dir), aliases)


def spend_rollup(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF,
                 warehouse: str | None = None):
    return reports.spend_rollup(_g(spark, base_dir, warehouse=warehouse), as_of)


def kpi_overview(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF,
                 warehouse: str | None = None):
    return reports.kpi_overview(_g(spark, base_dir, warehouse=warehouse), as_of)


def kpi_by_market(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF,
                  warehouse: str | None = None):
    return reports.kpi_by_market(_g(spark, base_dir, warehouse=warehouse), as_of)


def kpi_by_team(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, aliases: dict[str, str] | None = None,
                warehouse: str | None = None):
    return reports.kpi_by_team(_g(spark, base_dir, warehouse=warehouse), as_of, aliases)


def leader_kpi_publish(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, aliases: dict[str, str] | None = None,
                       warehouse: str | None = None):
    return reports.leader_kpi_reports(_g(spark, base_dir, warehouse=warehouse), as_of, aliases)


def kpi_sheet_change_sets(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, size: int = DEFAULT_RULES.sheet_batch_size,
                          warehouse: str | None = None):
    return publishing.kpi_sheet_changes(_g(spark, base_dir, warehouse=warehouse), as_of, size)


def funding_sheet_change_set(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, size: int = DEFAULT_RULES.sheet_batch_size,
                             warehouse: str | None = None):
    return publishing.funding_sheet_changes(_g(spark, base_dir, warehouse=warehouse), as_of, size)


def spend_by_funding_period(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF,
                            warehouse: str | None = None):
    return reports.spend_by_funding_period(_g(spark, base_dir, warehouse=warehouse), as_of)


# ---------------------------------------------------------------- sheet sync and warnings

def account_status_sync(spark, base_dir):
    return warnings.account_status_sync(_g(spark, base_dir))


def sheet_change_batches(spark, base_dir, size: int = DEFAULT_RULES.sheet_batch_size):
    return warnings.sheet_change_batches(warnings.account_status_sync(_g(spark, base_dir)), size)


def warning_sheet_change_sets(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return publishing.warning_sheet_changes(_g(spark, base_dir), as_of)


def undeclared_page_ads(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, ignored_pages: tuple[str, ...] = ()):
    return warnings.undeclared_page_ads(_g(spark, base_dir), as_of, ignored_pages)


def undeclared_page_queue(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, ignored_pages: tuple[str, ...] = ()):
    return warnings.undeclared_page_queue(_g(spark, base_dir), as_of, ignored_pages)


def order_source_catalog(spark, base_dir, default_shop: str | None = None, name_overrides: dict[str, str] | None = None):
    return warnings.order_source_catalog(_g(spark, base_dir), default_shop, name_overrides)


def unlinked_pages(spark, base_dir):
    return warnings.unlinked_pages(_g(spark, base_dir))


def resigned_owner_sources(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return warnings.resigned_owner_sources(_g(spark, base_dir), as_of)


# ---------------------------------------------------------------- refresh work lists

def eligible_ad_accounts(spark, base_dir, excluded_teams: tuple[str, ...] = (), known_managers: tuple[int, ...] | None = None):
    return refresh.eligible_ad_accounts(_g(spark, base_dir), excluded_teams, known_managers)


def campaigns_to_refresh(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return refresh.campaigns_to_refresh(_g(spark, base_dir), as_of)


def adsets_to_refresh(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return refresh.adsets_to_refresh(_g(spark, base_dir), as_of)


def ads_to_refresh(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return refresh.ads_to_refresh(_g(spark, base_dir), as_of)


def creatives_to_refresh(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return refresh.creatives_to_refresh(_g(spark, base_dir), as_of)


def posts_to_resolve(spark, base_dir):
    return refresh.posts_to_resolve(_g(spark, base_dir))


def ad_lookup_batches(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, size: int | None = None):
    return refresh.ad_lookup_batches(_g(spark, base_dir), as_of, size)


def fb_insights_restate(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, preset: str = "last_3d",
                        stored: DataFrame | None = None):
    return refresh.fb_insights_restate(_g(spark, base_dir), as_of, preset, stored)


def gg_insights_restate(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF, stored: DataFrame | None = None):
    return refresh.gg_insights_restate(_g(spark, base_dir), as_of, stored)


# ---------------------------------------------------------------- analytics and audits

def channel_spend_daily(spark, base_dir):
    return analytics.channel_spend_daily(_g(spark, base_dir))


def team_kpi_attainment(spark, base_dir, as_of: dt.date = DEFAULT_AS_OF):
    return analytics.team_kpi_attainment(_g(spark, base_dir), as_of)


def employee_kpi_attainment(spark, base_dir):
    return analytics.employee_kpi_attainment(_g(spark, base_dir))


def topup_vs_spend(spark, base_dir):
    return analytics.topup_vs_spend(_g(spark, base_dir))


def order_delivery_funnel(spark, base_dir):
    return analytics.order_delivery_funnel(_g(spark, base_dir))


def return_reason_summary(spark, base_dir):
    return analytics.return_reason_summary(_g(spark, base_dir))


def campaign_performance_daily(spark, base_dir):
    return analytics.campaign_performance_daily(_g(spark, base_dir))


def shop_sales_daily(spark, base_dir):
    return analytics.shop_sales_daily(_g(spark, base_dir))


def page_ad_returns(spark, base_dir):
    return analytics.page_ad_returns(_g(spark, base_dir))


def marketer_sales_daily(spark, base_dir):
    return analytics.marketer_sales_daily(_g(spark, base_dir))


def daily_active_ads_approx(spark, base_dir):
    return analytics.daily_active_ads(_g(spark, base_dir))


def product_sales(spark, base_dir):
    return analytics.product_sales(_g(spark, base_dir))


def order_value_quantiles(spark, base_dir):
    return analytics.order_value_quantiles(_g(spark, base_dir))


def fx_rate_coverage(spark, base_dir):
    return audits.fx_rate_coverage(_g(spark, base_dir))


def source_owner_overlaps(spark, base_dir):
    return audits.source_owner_overlaps(_g(spark, base_dir))


def creative_tracking_gaps(spark, base_dir):
    return audits.creative_tracking_gaps(_g(spark, base_dir))


def reference_gaps(spark, base_dir):
    return audits.reference_gaps(_g(spark, base_dir))


def feed_lateness_audit(spark, base_dir):
    return audits.feed_lateness_audit(_g(spark, base_dir))


# ---------------------------------------------------------------- streams

def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stream_root(spark, job: str, path: str, run_dir: str | None) -> str:
    """Where a stream keeps its state: ``run_dir``, or a folder for its input under ``spark.checkpoint.dir``.

    A stream over a folder takes up new files. One over a single file starts afresh when that file was replaced.
    """
    return run_dir or job_dir(spark, job, path + file_version(spark, path))


def pos_orders_stream_upsert(spark, base_dir, run_dir: str | None = None, max_files_per_trigger: int | None = None):
    """Stream what the order feed gained since the last run into golden orders and return the current golden table.

    State is kept under ``run_dir``, by default a folder for the feed under ``spark.checkpoint.dir``.
    """
    feed = f"{base_dir}/order_feed.parquet"
    root = _stream_root(spark, "pos_orders_stream", feed, run_dir)
    _run_to_end(streams.run_order_stream(spark, feed, root, max_files_per_trigger=max_files_per_trigger))
    return streams.current_orders(spark, root)


def order_status_stream_counts(spark, base_dir, run_dir: str | None = None, max_files_per_trigger: int | None = None):
    """Orders and their cash on delivery by shop and status, from the streamed order table."""
    return streams.order_status_board(pos_orders_stream_upsert(spark, base_dir, run_dir, max_files_per_trigger))


def ad_spend_stream_totals(spark, base_dir, run_dir: str | None = None, max_files_per_trigger: int | None = None):
    """Ad spend and active ads by team and date, from the streamed insights."""
    feed = f"{base_dir}/insight_feed.parquet"
    root = _stream_root(spark, "ad_spend_stream", feed, run_dir)
    _run_to_end(streams.run_insight_stream(spark, feed, root, max_files_per_trigger=max_files_per_trigger))
    return streams.spend_board(streams.current_insights(spark, root))
