"""Streams fed in several files, stopped and restarted, end equal to the batch loads."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyspark import jobs
from tallyspark.plans.orders import ORDER_COLUMNS, ORDER_KEYS, flatten_orders
from tallyspark.sources.tables import read_table
from tallyspark.streaming import changes
from tallyspark.streaming import jobs as streams
from tallyspark.streaming.changes import ChangeLog
from tests.compare import assert_same_rows


def _split_feed(base: str, name: str, parts: int) -> str:
    """Land a table as several files in arrival (ingest_seq) order, oldest first."""
    folder = tempfile.mkdtemp(prefix="run-")
    t = pq.read_table(f"{base}/{name}.parquet").sort_by("ingest_seq")
    step = -(-t.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_order_stream_restart_equals_batch(spark, sf0001):
    folder = _split_feed(sf0001, "order_feed", 4)
    staging = tempfile.mkdtemp(prefix="run-")
    root = os.path.join(staging, "orders")
    files = sorted(os.listdir(folder))
    landing = tempfile.mkdtemp(prefix="run-")
    # Land two files, run, then land the rest and restart from the same checkpoint.
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(landing, f))
    q = streams.run_order_stream(spark, landing, root, max_files_per_trigger=1, compact_every=3)
    q.awaitTermination()
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(landing, f))
    q = streams.run_order_stream(spark, landing, root, max_files_per_trigger=1, compact_every=3)
    q.awaitTermination()
    golden = streams.current_orders(spark, root).toPandas()
    expected = jobs.pos_orders_load(spark, sf0001).toPandas()
    assert_same_rows(golden, expected)
    board = streams.order_status_board(streams.current_orders(spark, root)).toPandas()
    expected_board = expected.groupby(["shop_id", "status"], dropna=False).agg(
        orders=("order_id", "size"), cod_total=("cod", lambda s: s.sum(min_count=1))).reset_index()
    assert_same_rows(board, expected_board, ["shop_id", "status", "orders", "cod_total"])


def _files(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names}


@pytest.mark.parametrize("compact_every", [2, 100])
@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_micro_batches_in_any_order_and_replayed_equal_the_batch_load(spark, request, table, compact_every):
    base = request.getfixturevalue(table)
    feed = read_table(spark, base, "order_feed")
    root = tempfile.mkdtemp(prefix="run-")
    log = ChangeLog(spark, root, ORDER_KEYS, compact_every)
    assert log.read() is None
    parts = [feed.where(f"pmod(hash(ingest_seq), 3) = {i}") for i in (2, 0, 1)]
    for number, part in enumerate(parts):
        before = _files(root)
        log.append(flatten_orders(part), "ingest_seq", number)
        after = _files(root)
        assert before.items() <= after.items()  # what was stored stays as it is
    log.append(flatten_orders(parts[2]), "ingest_seq", 2)
    log.append(flatten_orders(parts[0]), "ingest_seq", 0)
    found = log.read().select(*ORDER_COLUMNS).toPandas()
    assert_same_rows(found, jobs.pos_orders_load(spark, base).toPandas(), json_columns=("product",))


def test_a_micro_batch_writes_its_own_rows_only(spark, sf0001):
    feed = flatten_orders(read_table(spark, sf0001, "order_feed"))
    root = tempfile.mkdtemp(prefix="run-")
    log = ChangeLog(spark, root, ORDER_KEYS)
    log.append(feed, "ingest_seq", 0)
    log.append(feed.limit(1), "ingest_seq", 1)
    assert spark.read.parquet(f"{root}/changes/after=-1").where("batch = 1").count() == 1


def test_large_micro_batches_are_dealt_over_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(changes, "ROWS_A_TASK", 50)
    feed = flatten_orders(read_table(spark, sf0001, "order_feed"))
    root = tempfile.mkdtemp(prefix="run-")
    log = ChangeLog(spark, root, ORDER_KEYS)
    log.append(feed, "ingest_seq", 0)
    written = [pq.read_metadata(path).num_rows for path in _files(root) if path.endswith(".parquet")]
    assert sum(written) == feed.select(*ORDER_KEYS).distinct().count() > 200 and max(written) < 100
    assert "Exchange" not in log.read()._jdf.queryExecution().executedPlan().toString()  # one micro-batch needs no merging


def test_insight_stream_board(spark, sf0001):
    folder = _split_feed(sf0001, "insight_feed", 3)
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "ins")
    q = streams.run_insight_stream(spark, folder, root, max_files_per_trigger=1)
    q.awaitTermination()
    board = streams.spend_board(streams.current_insights(spark, root)).toPandas()
    golden = jobs.fb_ad_insights_load(spark, sf0001).toPandas()
    expected = golden.groupby(["team", "date"], dropna=False).agg(
        spend=("spend", lambda s: s.sum(min_count=1)), ads=("ad_id", "count"),
        ads_with_spend=("spend", lambda s: int((s > 0).sum()))).reset_index()
    assert_same_rows(board, expected, ["team", "date", "spend", "ads", "ads_with_spend"])


def test_a_replaced_feed_file_is_read_again(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-")
    feed = pq.read_table(os.path.join(sf0001, "order_feed.parquet"))
    for rows in (40, 90):
        pq.write_table(feed.slice(0, rows), os.path.join(base, "order_feed.parquet"))
        found = jobs.pos_orders_stream_upsert(spark, base).toPandas()
        assert_same_rows(found, jobs.pos_orders_load(spark, base).toPandas(), json_columns=("product",))
