"""Test the models and their data quality assertions on a dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_results_equal,
    timestamp_at,
    rows,
    run_specification,
    write_shop,
)
from tillstone.functions.money import exact_mean
from tillstone.models.lineage import LAYER_OF, Models
from tillstone.plans.build import build_warehouse
from tillstone.quality import checks
from tillstone.quality.suite import (
    ASSERTIONS,
    Assertion,
    evaluate_assertions,
    run_suite,
)
from tillstone.sources.shop import Shop

# cart_id -> (user_id, [(product_id, quantity, total, discounted_total), ...])
CARTS = {
    10: (2, [(1, 3, "30", "27"), (1, 4, "40", "36"), (2, 1, "20", "20")]),
    11: (2, [(3, 10, "10", "9.5")]),
    12: (1, []),
    13: (1, [(5, 6, "15", "15")]),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    lines = [
        {
            "cart_id": cart_id,
            "line_number": line_number,
            "product_id": product_id,
            "quantity": quantity,
            "total": Decimal(total),
            "discounted_total": Decimal(discounted),
            "ingested_at": timestamp_at(days=line_number),
        }
        for cart_id, (_, items) in CARTS.items()
        for line_number, (product_id, quantity, total, discounted) in enumerate(
            items, start=1
        )
    ]
    carts = [
        {
            "cart_id": cart_id,
            "user_id": user_id,
            "total_quantity": sum(item[1] for item in items),
            "total": sum(Decimal(item[2]) for item in items),
            "discounted_total": sum(Decimal(item[3]) for item in items),
        }
        for cart_id, (user_id, items) in CARTS.items()
    ]
    data_dir = write_shop(
        tmp_path_factory.mktemp("by_hand"),
        raw_products=[
            {"product_id": n, "stock": stock}
            for n, stock in enumerate([2, 5, 50, 1, None], 1)
        ],
        raw_users=[{"user_id": n, "first_name": "A", "email": ""} for n in (1, 2, 3)],
        raw_carts=carts,
        raw_cart_items=lines,
    )
    return Shop(spark, data_dir)


def test_sales_are_attributed_to_cart_user_unless_as_written(shop):
    assert [row[2] for row in rows(Models(shop).fct_sales)] == [2, 2, 2, 2, 1]
    assert [row[2] for row in rows(Models(shop, as_written=True).fct_sales)] == [
        1,
        2,
        3,
        1,
        1,
    ]


def test_inventory_risk_excludes_unsold_products_from_mean(shop):
    risks = rows(
        Models(shop).mart_inventory_risk,
        "product_id",
        "total_quantity_sold",
        "inventory_risk_level",
    )
    assert risks == [
        (1, 7, "high_risk"),
        (2, 1, "medium_risk"),
        (3, 10, "low_risk"),
        (4, None, "medium_risk"),
        (5, 6, "low_risk"),
    ]


def test_customer_totals_include_empty_carts(shop):
    customers_df = Models(shop).mart_customer_performance.drop(
        "email", "address_city", "address_country"
    )
    assert rows(customers_df) == [
        (1, "A ", 2, 6, 15, 15, Decimal("7.50")),
        (2, "A ", 2, 18, 100, Decimal("92.50"), Decimal("46.25")),
        (3, "A ", 0, None, None, None, None),
    ]


def test_exact_mean_avoids_double_rounding(spark):
    mean_exprs = [
        exact_mean(total, count, "decimal(5,2)")
        for total, count in [
            ("100.00", "20001"),
            ("0.01", "2"),
            ("-0.01", "2"),
            ("1", "0"),
        ]
    ]
    assert tuple(spark.range(1).selectExpr(*mean_exprs).first()) == (
        0,
        Decimal("0.01"),
        Decimal("-0.01"),
        None,
    )


def test_all_39_assertions_pass_on_clean_data(shop):
    result = run_suite(shop)
    assert result.ok
    assert result.report.count() == len(set(ASSERTIONS)) == 39


def test_legacy_summaries_fail_uniqueness_checks(shop):
    failed_df = evaluate_assertions(Models(shop, as_written=True)).filter(
        "status = 'fail'"
    )
    assert rows(failed_df, "model_name", "check_name", "failures") == [
        ("int_product_sales_summary", "unique", 1),
        ("int_user_cart_summary", "unique", 2),
        ("mart_customer_performance", "unique", 2),
        ("mart_inventory_risk", "unique", 1),
        ("mart_product_performance", "unique", 1),
    ]


def test_checks_and_assertions_accept_arbitrary_tables(spark):
    child_df = spark.sql(
        "SELECT explode(array('a', 'a', 'A', '', '', NULL, NULL, NULL, NULL)) AS code"
    )
    parent_df = spark.sql("SELECT explode(array('a', NULL)) AS code")
    assertions = [
        Assertion("child", "code", "not_null"),
        Assertion("child", "code", "relationships", "parent"),
        Assertion("child", "code", "unique"),
    ]
    report_df = evaluate_assertions(
        {"child": child_df, "parent": parent_df}, assertions
    )
    assert rows(report_df, "check_name", "failures") == [
        ("not_null", 4),
        ("relationships", 3),
        ("unique", 2),
    ]
    assert checks.find_null_rows(child_df, "code").count() == 4
    assert rows(
        checks.find_orphan_rows(child_df, "code", parent_df.toDF("id"), "id")
    ) == [("",), ("",), ("A",)]
    assert rows(checks.find_duplicate_keys(child_df, ["code"])) == [("", 2), ("a", 2)]
    assert rows(checks.find_unaccepted_rows(child_df, "code", ["a", ""])) == [("A",)]


def test_build_materializes_marts_and_registers_all_models(
    spark, odd_dir, warehouse_dir
):
    for _ in range(2):
        build_warehouse(spark, odd_dir, warehouse_dir, catalog_prefix="shop_")
    stored_tables = Shop(spark, odd_dir, warehouse_dir).warehouse.tables()
    assert set(stored_tables) == {
        f"marts.{model}" for model, layer in LAYER_OF.items() if layer == "marts"
    }
    for model, layer in LAYER_OF.items():
        assert_results_equal(
            spark.table(f"{layer}_{model}"), run_specification(odd_dir, model)
        )
        assert_results_equal(
            spark.newSession().table(f"shop_{layer}.{model}"),
            run_specification(odd_dir, model),
        )
