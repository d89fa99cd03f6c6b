"""Plan shape: no Python UDFs or cartesian products, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from tallyspark import jobs

STATELESS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and n not in (
    "pos_orders_stream_upsert", "order_status_stream_counts", "ad_spend_stream_totals", "new_run_dir",
    "Golden", "DataFrame", "SparkSession", "BusinessRules")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STATELESS)
def test_no_python_udf_or_cartesian(spark, sf0001, name):
    fn = getattr(jobs, name)
    if getattr(fn, "__module__", "") != jobs.__name__:
        pytest.skip("not a job")
    plan = _plan(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_window_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.pos_orders_incremental(spark, sf0001))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = _plan(jobs.order_delivery_funnel(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "note" not in scan.split("ReadSchema:")[1]
