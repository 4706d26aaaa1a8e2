"""Test that streams match their specification regardless of arrival order, batching or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    timestamp_at,
    land,
    page,
    rows,
    make_snapshot,
    run_specification,
    write_shop,
)
from tillstone.session import run_concurrently
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Warehouse
from tillstone.streaming import alerts, loads, totals
from tillstone.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = [
    (loads.incremental_ingest, "cart_pages"),
    (loads.stream_product_ingest, "product_pages"),
    (loads.stream_user_load, "user_snapshots"),
    (totals.stream_category_mart, "cart_pages"),
    (totals.stream_hourly_cart_volume, "cart_pages"),
    (alerts.stream_failure_alerts, "raw_api_ingestion_log"),
    (alerts.stream_inventory_alerts, "raw_cart_items"),
]


def crash_on_next_batch(patch, after_publishing):
    """Inject a failure before a micro-batch publishes, or between publishing and Spark's commit."""
    original_publish = Warehouse.publish

    def publish_and_crash(self, *outputs, progress=None, **kwargs):
        if after_publishing or not progress:
            original_publish(self, *outputs, progress=progress, **kwargs)
        if progress:
            raise OSError("power cut")

    patch.setattr(Warehouse, "publish", publish_and_crash)


@pytest.mark.parametrize(
    ("job", "table"), STREAMS, ids=lambda value: getattr(value, "__name__", "")
)
def test_out_of_order_arrival_with_crashes(
    spark, tmp_path, warehouse_dir, monkeypatch, job, table
):
    monkeypatch.setattr("tillstone.sources.warehouse.MAX_FOLDERS", 2)
    tables = generate_edge_case_tables(seed=1)
    source_rows = tables[table]
    data_dir = write_shop(tmp_path / "in", **(tables | {table: source_rows[0::4]}))
    for batch_index, after_publishing in ((1, True), (2, False)):
        with monkeypatch.context() as patch:
            crash_on_next_batch(patch, after_publishing)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, data_dir, warehouse_dir, ONE_FILE_PER_BATCH)
        land(data_dir, table, source_rows[batch_index::4])
    land(data_dir, table, source_rows[3::4])

    expected = run_specification(data_dir, job.__name__)
    assert_results_equal(
        job(spark, data_dir, warehouse_dir, ONE_FILE_PER_BATCH), expected
    )
    published_tables = Warehouse(spark, warehouse_dir).tables()
    assert_results_equal(
        job(spark, data_dir, warehouse_dir, ONE_FILE_PER_BATCH), expected
    )
    assert Warehouse(spark, warehouse_dir).tables() == published_tables


def test_replayed_and_redelivered_pages_are_quarantined_once(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    carts = [{"id": 1, "products": [{"id": 1}, {"id": 2}]}, {"id": 2, "products": [{}]}]
    pages = [page("carts", 1, 1, 0, carts), page("carts", 2, 1, 100, [], status=503)]
    data_dir = write_shop(tmp_path / "in", cart_pages=pages)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_on_next_batch(patch, after_publishing=True)
        loads.incremental_ingest(spark, data_dir, warehouse_dir)
    land(data_dir, "cart_pages", pages)
    loads.incremental_ingest(spark, data_dir, warehouse_dir)

    shop = Shop(spark, data_dir, warehouse_dir)
    assert rows(
        shop.warehouse.read("quarantine.cart_pages"), "fetch_id", "pos", "reason"
    ) == [
        (1, 1, "product_id: null_key"),
        (2, None, "unreadable page, status 503"),
    ]
    assert rows(shop.audit_log, "load_id", "target_table", "rows_loaded") == [
        (batch_id, *target)
        for batch_id in (0, 1)
        for target in [("raw.raw_cart_items", 2), ("raw.raw_carts", 1)]
    ]


def test_concurrent_streams_share_audit_log(spark, odd_dir, warehouse_dir):
    jobs = (loads.incremental_ingest, loads.stream_product_ingest)
    run_concurrently(
        spark, *(partial(job, spark, odd_dir, warehouse_dir) for job in jobs)
    )
    log_ids = rows(Shop(spark, warehouse_dir).audit_log, "log_id")
    assert (
        len(log_ids) == len(set(log_ids)) == Shop(spark, odd_dir).audit_log.count() + 3
    )


def test_rejected_snapshots_are_recorded_with_reason(spark, tmp_path, warehouse_dir):
    snapshots = [
        make_snapshot(1, [{"id": 1}], 1),
        make_snapshot(2, [{"id": 2}], 3),
        make_snapshot(3, [{}], 1),
    ]
    data_dir = write_shop(tmp_path / "in", user_snapshots=snapshots)
    assert rows(loads.stream_user_load(spark, data_dir, warehouse_dir), "user_id") == [
        (1,)
    ]
    rejected_df = Warehouse(spark, warehouse_dir).read(loads.REJECTED_SNAPSHOTS_TABLE)
    assert rows(rejected_df, "snapshot_id", "reason") == [
        (2, "the snapshot declares 3 but holds 1"),
        (3, "the snapshot is unfit (user_id: null_key)"),
    ]


def test_late_arriving_failure_merges_two_alert_windows(spark, tmp_path, warehouse_dir):
    def make_failure(log_id, minutes):
        return {
            "log_id": log_id,
            "source_name": "feed",
            "status": "FAILED",
            "finished_at": timestamp_at(minutes=minutes),
        }

    data_dir = write_shop(
        tmp_path / "in",
        raw_api_ingestion_log=[make_failure(5, 0), make_failure(6, 120)],
    )
    assert alerts.stream_failure_alerts(spark, data_dir, warehouse_dir).count() == 2
    land(data_dir, "raw_api_ingestion_log", [make_failure(4, 60)])
    merged_df = alerts.stream_failure_alerts(spark, data_dir, warehouse_dir)
    assert rows(merged_df) == [
        ("feed", timestamp_at(minutes=0), timestamp_at(minutes=120), 3, 4)
    ]


def test_stream_with_trigger_interval_processes_new_files(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_shop(tmp_path / "in", cart_pages=[page("carts", 1, 1, 0, [{}])])
    warehouse = Warehouse(spark, warehouse_dir)
    with ThreadPoolExecutor(1) as pool:
        trigger_config = Pace(interval="100 milliseconds")
        future = pool.submit(
            totals.stream_hourly_cart_volume,
            spark,
            data_dir,
            warehouse_dir,
            trigger_config,
        )

        def wait_for_batch(batch_id):
            deadline = time.monotonic() + 120
            while warehouse.progress("hourly_cart_volume") != batch_id:
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.1)

        try:
            wait_for_batch(0)
            land(data_dir, "cart_pages", [page("carts", 2, 2, 0, [{}, {}])])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result(), "responses", "carts") == [(2, 3)]


def test_missing_checkpoint_raises_error(spark, empty_dir, warehouse_dir):
    Warehouse(spark, warehouse_dir).publish(progress={"failure_alerts": 3})
    assert not Path(warehouse_dir, "_streams").exists()
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        alerts.stream_failure_alerts(spark, empty_dir, warehouse_dir)
