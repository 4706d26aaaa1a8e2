"""Tests for warehouse state after successful and failed batch loads."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_results_equal,
    timestamp_at,
    land,
    page,
    rows,
    run_specification,
    write_shop,
)
from tillstone.ingest import audit
from tillstone.ingest.carts import ingest_carts
from tillstone.quality.landing import check_manifest_count
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Warehouse


def read_json_lines(warehouse, table):
    files = [
        file
        for folder in warehouse.tables()[table].folders
        for file in Path(warehouse.folder.path(folder)).glob("part-*")
    ]
    return [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def get_audit_rows(shop):
    return rows(shop.audit_log, "load_id", "target_table", "status", "rows_loaded")


def fail_writes_to(monkeypatch, failing_table):
    original_write = Warehouse.write

    def write_or_fail(self, table, output):
        if table == failing_table:
            raise OSError("disk full")
        return original_write(self, table, output)

    monkeypatch.setattr(Warehouse, "write", write_or_fail)


def test_cart_load_is_atomic_when_line_write_fails(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    cart = {"id": 1, "userId": 5, "products": [{"id": 7}, {"id": 7}]}
    data_dir = write_shop(tmp_path / "in", cart_pages=[page("carts", 1, 1, 0, [cart])])
    shop = Shop(spark, data_dir, warehouse_dir)
    ingest_carts(spark, data_dir, warehouse_dir)
    assert read_json_lines(shop.warehouse, "snapshots.cart_items")[0]["price"] is None
    updated_cart = {"id": 1, "userId": 6, "products": [{"id": 8}]}
    land(data_dir, "cart_pages", [page("carts", 2, 2, 0, [updated_cart])])

    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to(patch, "raw.raw_cart_items")
        ingest_carts(spark, data_dir, warehouse_dir)
    assert rows(shop.carts, "user_id") == [(5,)]
    assert rows(shop.lines, "line_number", "product_id") == [(1, 7), (2, 7)]
    assert (
        shop.audit_log.filter(
            "status = 'FAILED' AND error_message LIKE '%disk full%'"
        ).count()
        == 2
    )

    assert rows(
        ingest_carts(spark, data_dir, warehouse_dir), "user_id", "stored_lines"
    ) == [(6, 2)]
    assert rows(shop.lines, "line_number", "product_id") == [(1, 8), (2, 7)]


@pytest.mark.parametrize("shop_name", ["sample_dir", "odd_dir"])
def test_audit_rows_are_appended_after_existing_rows(
    spark, request, shop_name, warehouse_dir
):
    data_dir = request.getfixturevalue(shop_name)
    appended_df = audit.ingestion_log(spark, data_dir, warehouse_dir)
    assert_results_equal(
        appended_df.drop("log_id", "error_message"),
        run_specification(data_dir, "load_outcomes"),
    )
    assert all(
        bool(message) == (status == "FAILED")
        for status, message in rows(appended_df, "status", "error_message")
    )
    before = rows(Shop(spark, data_dir).audit_log)
    after = rows(
        Shop(spark, data_dir, warehouse_dir).audit_log.drop("load_kind", "load_id")
    )
    assert after[: len(before)] == before
    assert len({row[0] for row in after}) == len(before) + appended_df.count()


def test_audit_log_rejects_unknown_status(spark, odd_dir, warehouse_dir):
    shop = Shop(spark, odd_dir, warehouse_dir)
    invalid_status_df = shop.audit_log.filter("status = 'success'").selectExpr(
        "*", "'pull' AS load_kind", "1L AS load_id"
    )
    with pytest.raises(Exception, match="not a load status: success"):
        audit.append_to_log(shop, invalid_status_df)
    assert_results_equal(
        shop.audit_log.drop("load_kind", "load_id"), Shop(spark, odd_dir).audit_log
    )
