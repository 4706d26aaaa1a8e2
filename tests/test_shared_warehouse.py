"""Test that repeated loads, streams and repairs on a shared warehouse cause no lost updates."""

import pytest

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
from tillstone.ingest.audit import ingestion_log
from tillstone.ingest.carts import ingest_carts, upsert_cart_lines
from tillstone.ingest.service import live_api_pull
from tillstone.models.jobs import dim_users, fct_sales
from tillstone.models.lineage import LAYER_OF, Models
from tillstone.plans.refresh import full_refresh
from tillstone.reports.loads import load_health
from tillstone.sources.shop import Shop
from tillstone.streaming.alerts import stream_failure_alerts, stream_inventory_alerts
from tillstone.streaming.loads import (
    incremental_ingest,
    stream_product_ingest,
    stream_user_load,
)


def make_cart_pull(pull_id, cart_id, *product_ids):
    """Build a complete single-cart pull, reusing ``pull_id`` as the user ID and fetch ID."""
    cart = {
        "id": cart_id,
        "userId": pull_id,
        "products": [{"id": product_id} for product_id in product_ids],
    }
    return [page("carts", pull_id, pull_id, 0, [cart], 1)]


def make_product_pull(pull_id, **fields):
    return [
        page("products", 10 * pull_id, pull_id, 0, [{"id": 1, **fields}]),
        page("products", 10 * pull_id + 1, pull_id, 100, []),
    ]


@pytest.mark.parametrize("rewrite", [dim_users])
def test_stale_snapshot_does_not_overwrite_newer_user(run, data_dir, rewrite):
    land(
        data_dir,
        "user_snapshots",
        [make_snapshot(9, [{"id": 1, "firstName": "New"}], 1)],
    )
    run(stream_user_load)
    land(
        data_dir,
        "user_snapshots",
        [make_snapshot(5, [{"id": 2, "firstName": "Other"}], 1)],
    )
    run(rewrite)
    land(
        data_dir,
        "user_snapshots",
        [make_snapshot(3, [{"id": 1, "firstName": "Old"}], 1)],
    )
    assert rows(run(stream_user_load), "user_id", "first_name") == [
        (1, "New"),
        (2, "Other"),
    ]


@pytest.mark.parametrize("rewrite", [full_refresh])
def test_stale_page_does_not_overwrite_newer_cart(run, data_dir, rewrite):
    land(data_dir, "cart_pages", make_cart_pull(9, 1, 900))
    run(incremental_ingest)
    run(rewrite)
    land(data_dir, "cart_pages", make_cart_pull(3, 1, 300))
    assert rows(run(incremental_ingest), "user_id") == [(9,)]
    assert rows(run(Shop).lines, "product_id") == [(900,)]


@pytest.mark.parametrize(
    ("job", "table", "load"),
    [
        (upsert_cart_lines, "cart_pages", "pull_id"),
    ],
)
def test_incremental_load_matches_full_load(
    spark, tmp_path, warehouse_dir, job, table, load
):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_shop(tmp_path / "in", **(tables | {table: []}))
    for batch_index in (1, 2, 0):
        land(
            data_dir,
            table,
            [row for row in tables[table] if row[load] % 3 == batch_index],
        )
        result_df = job(spark, data_dir, warehouse_dir)
    assert_results_equal(result_df, run_specification(data_dir, job.__name__))


def test_refresh_logs_each_load_once_and_updates_catalog(
    spark, run, data_dir, warehouse_dir
):
    land(data_dir, "product_pages", make_product_pull(1, title="First"))
    land(data_dir, "user_pages", [page("users", 1, 1, 0, [{"id": 1}], 1)])
    land(data_dir, "user_snapshots", [make_snapshot(1, [{"id": 2}, {"id": 3}], 2)])
    run(full_refresh)
    land(
        data_dir,
        "product_pages",
        [page("products", 15, 1, 700, []), *make_product_pull(2, title="Second")],
    )
    land(data_dir, "cart_pages", make_cart_pull(1, 1, 1))
    run(full_refresh)
    assert rows(run(ingestion_log), "target_table", "load_id", "rows_loaded") == [
        ("raw.raw_cart_items", 1, 1),
        ("raw.raw_carts", 1, 1),
        ("raw.raw_products", 1, 1),
        ("raw.raw_products", 2, 1),
        ("raw.raw_users", 1, 2),
    ]
    assert (
        load_health(spark, warehouse_dir)
        .filter("target_table = 'raw.raw_products'")
        .first()
        .runs
        == 2
    )
    new_session = spark.newSession()
    models = Models(run(Shop))
    assert rows(new_session.table("staging.stg_products"), "product_title") == [
        ("Second",)
    ]
    for model, layer in LAYER_OF.items():
        assert_results_equal(new_session.table(f"{layer}.{model}"), models[model])


def test_batch_with_only_error_pages_is_logged_as_failed(run, data_dir):
    land(data_dir, "product_pages", [page("products", 1, 1, 0, [], status=503)])
    run(stream_product_ingest)
    assert rows(run(Shop).audit_log, "status", "error_message") == [
        ("FAILED", "no page could be loaded: 1 unreadable, 0 wholly unfit")
    ]
