"""Test JSON parsing and conversion to typed column values."""

import json
from datetime import date

from tests.support import page, rows, make_snapshot, write_shop
from tillstone.ingest.service import paged_source_scan
from tillstone.quality.landing import check_manifest_count, conform_schema


def product_page(*members):
    """Build a product page from raw JSON members, preserving numeric literals exactly."""
    records = ", ".join(f'{{"id": {n}, {member}}}' for n, member in enumerate(members))
    return page("products", 1, 1, 0, []) | {"body": f'{{"products": [{records}]}}'}


def test_conform_schema_reports_reason_for_each_violation(spark, tmp_path):
    products = [
        {"id": 1, "rating": 9.994, "title": "😀" * 255},
        {"id": 2, "rating": 9.996, "title": "😀" * 256},
        {"price": "n/a", "stock": 2147483647.5},
    ]
    carts = [{"id": 2**63, "products": [{"id": 1}, {"id": 1, "quantity": True}, None]}]
    users = [
        {"id": 1, "birthDate": birth_date}
        for birth_date in ("2000-2-29", "1900-2-29", "2000-02", "2000-01-01T")
    ]
    data_dir = write_shop(
        tmp_path,
        product_pages=[page("products", 1, 1, 0, products)],
        cart_pages=[page("carts", 1, 1, 0, carts)],
        user_pages=[page("users", 1, 1, 0, users)],
    )
    assert rows(conform_schema(spark, data_dir).drop("fetch_id")) == [
        ("raw_cart_items", 0, 2, "quantity", "not_a_number"),
        ("raw_cart_items", 0, 3, "product_id", "null_key"),
        ("raw_carts", 0, 0, "cart_id", "overflow"),
        ("raw_products", 1, 0, "rating", "overflow"),
        ("raw_products", 1, 0, "title", "too_long"),
        ("raw_products", 2, 0, "price", "not_a_number"),
        ("raw_products", 2, 0, "product_id", "null_key"),
        ("raw_products", 2, 0, "stock", "overflow"),
        *(("raw_users", pos, 0, "birth_date", "bad_date") for pos in (1, 2, 3)),
    ]


def test_body_must_be_single_valid_json_object(spark, tmp_path):
    # Synthetic, deliberately malformed bodies; only the last is a valid JSON object.
    bodies = [
        '{"users": [1]} x',
        '{"users": [1]}{}',
        '{"users": [1]}]',
        "{'users': [1]}",
        "[{}]",
        '{"users": [1]},0] junk',
        '{"users": [1]},{"_seal": 1}]',
        '{"users": [NaN]}',
        '{"other": [1,], "users": [1]}',
        "null",
        "",
        ' {"users": [1]}\n',
    ]
    snapshots = [
        make_snapshot(n, [], 0) | {"body": body} for n, body in enumerate(bodies)
    ]
    report_df = check_manifest_count(
        spark, write_shop(tmp_path, user_snapshots=snapshots)
    )
    assert [row[-1] for row in rows(report_df)] == ["unreadable"] * 11 + ["undeclared"]
    pages = [
        page("users", n, n, 0, []) | {"body": body} for n, body in enumerate(bodies)
    ]
    result_df = paged_source_scan(
        spark, write_shop(tmp_path / "pages", user_pages=pages)
    )
    assert rows(result_df, "pull_id") == [(11,)]
