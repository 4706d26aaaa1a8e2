"""Test consecutive runs against one warehouse and the catalog state between them."""

import json
from urllib.parse import parse_qs, urlsplit

from tests.support import land, page, rows, write_shop
from tests.test_shared_warehouse import make_cart_pull
from tests.test_sources import SERVICE_URL, make_fake_client
from tillstone.ingest.carts import ingest_carts
from tillstone.models.jobs import fct_sales
from tillstone.plans.build import build_warehouse
from tillstone.plans.live import live_refresh
from tillstone.sources.http import PageClient
from tillstone.sources.shop import Shop
from tillstone.streaming.alerts import FAILURE_ALERTS_TABLE
from tillstone.streaming.loads import incremental_ingest


def test_pull_is_not_reingested_after_old_pages_expire(spark, tmp_path, warehouse_dir):
    pages = [
        page("carts", 1, 1, 0, [{"id": 1}], 101),
        page("carts", 2, 1, 100, [], 101),
    ]
    for num_retained in (2, 1):
        data_dir = write_shop(
            tmp_path / str(num_retained), cart_pages=pages[-num_retained:]
        )
        ingest_carts(spark, data_dir, warehouse_dir)
    assert rows(Shop(spark, warehouse_dir).audit_log, "status") == [("SUCCESS",)] * 2


def test_load_preserves_catalog_entries_owned_by_another_warehouse(
    spark, run, data_dir, tmp_path
):
    run(build_warehouse, catalog_prefix="moved_")
    build_warehouse(
        spark, data_dir, str(tmp_path / "successor"), catalog_prefix="moved_"
    )
    land(data_dir, "cart_pages", make_cart_pull(1, 1, 11))
    run(ingest_carts)
    assert spark.newSession().table("moved_staging.stg_carts").count() == 0


def test_live_refresh_updates_fact_table_and_failure_alerts(
    spark, data_dir, warehouse_dir
):
    def run_live_refresh(products_by_offset):
        """Refresh from a fake API that reports 300 carts but serves only the given offsets."""

        def fake_get(url, timeout):
            parsed_url = urlsplit(url)
            product_ids = products_by_offset.get(
                int(parse_qs(parsed_url.query)["skip"][0])
            )
            if parsed_url.path != "/carts" or product_ids is None:
                return 404, ""
            cart = {
                "id": 1,
                "products": [{"id": product_id} for product_id in product_ids],
            }
            return 200, json.dumps({"carts": [cart], "total": 300})

        client = PageClient(connections=2, get=fake_get)
        sales_df = live_refresh(
            spark, SERVICE_URL, warehouse_dir, data_dir, client=client
        )
        return rows(sales_df, "cart_id", "product_id")

    land(
        data_dir, "raw_cart_items", [{"cart_id": 9, "line_number": 1, "product_id": 90}]
    )
    land(data_dir, "cart_pages", make_cart_pull(1, 8, 80))
    assert run_live_refresh({0: [11, 12, 13], 100: [21], 300: [31]}) == [
        (1, 21),
        (9, 90),
    ]
    assert run_live_refresh({0: [41, 42], 200: [51]}) == [(1, 41), (1, 42), (9, 90)]
    alerts_df = Shop(spark, warehouse_dir, warehouse_dir).warehouse.read(
        FAILURE_ALERTS_TABLE
    )
    assert rows(alerts_df, "source_name", "failures") == [
        ("shop_products_api", 2),
        ("shop_users_api", 2),
    ]


def test_live_refresh_bootstraps_empty_warehouse(spark, warehouse_dir):
    assert (
        live_refresh(
            spark, SERVICE_URL, warehouse_dir, client=make_fake_client(2, 2)
        ).count()
        == 0
    )
    shop = Shop(spark, warehouse_dir)
    assert [df.count() for df in (shop.products, shop.users, shop.carts)] == [2, 2, 2]
