"""Reconciliation checks that quantify discrepancies between related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.money import to_money, money_sum_or_zero
from tillstone.models.intermediate import join_cart_customers
from tillstone.models.lineage import LAYERS, Models
from tillstone.operators.relational import with_columns, union_by_name, aggregate_by
from tillstone.sources.shop import Shop


def reconcile_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts whose header and lines differ in count, quantity, gross or discounted total."""
    shop = Shop(spark, data_dir)
    line_totals = aggregate_by(
        shop.lines,
        "cart_id",
        lines="count(*)",
        quantity="sum(quantity)",
        gross="sum(total)",
        discounted="sum(discounted_total)",
    )
    headers = with_columns(shop.carts, has_header="true")
    comparison = headers.join(line_totals, "cart_id", "full").selectExpr(
        "cart_id",
        "total_products",
        "coalesce(lines, 0) AS line_count",
        "total_quantity",
        "coalesce(quantity, 0) AS line_quantity",
        "total",
        f"{to_money('coalesce(gross, 0)')} AS line_total",
        "discounted_total",
        f"{to_money('coalesce(discounted, 0)')} AS line_discounted_total",
        """CASE
            WHEN has_header IS NULL THEN 'no_header'
            WHEN lines IS NULL THEN 'no_lines'
            ELSE 'mismatch'
        END AS issue""",
    )
    return comparison.filter(
        """NOT (total_products <=> line_count AND total_quantity <=> line_quantity
            AND total <=> line_total AND discounted_total <=> line_discounted_total)"""
    )


def check_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose totals differ from those recomputed from price, quantity and discount."""
    expected = with_columns(
        Shop(spark, data_dir).lines,
        expected_total=to_money("price * quantity"),
        expected_discounted_total=to_money(
            "total * (100 - discount_percentage) * 0.01"
        ),
    )
    differences = expected.selectExpr(
        "cart_id",
        "line_number",
        "expected_total",
        "expected_discounted_total",
        f"{to_money('total - expected_total')} AS total_gap",
        f"{to_money('discounted_total - expected_discounted_total')} AS discounted_gap",
    )
    return differences.filter("total_gap != 0 OR discounted_gap != 0")


def reconcile_mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences between the category, product and customer mart totals.

    The category mart includes every line. The product mart excludes unknown products. The
    customer mart aggregates cart headers instead, so it omits orphaned lines, inherits any errors
    in the header totals, and excludes carts without a matching customer.
    """
    shop = Shop(spark, data_dir)
    headers = shop.carts.withColumnRenamed("total_quantity", "quantity")
    subtotals = union_by_name(
        [
            _sum_by_parent_match(shop.lines, shop.products, "product_id"),
            _sum_by_parent_match(shop.lines, shop.carts, "cart_id"),
            _sum_by_parent_match(headers, shop.users, "user_id"),
        ]
    )

    def sum_for_key(key: str, amount_expr: str) -> str:
        return f"sum(IF(parent_key = '{key}', {amount_expr}, 0))"

    return aggregate_by(
        subtotals,
        "measure",
        category_total=to_money(sum_for_key("product_id", "known + unknown")),
        product_total=to_money(sum_for_key("product_id", "known")),
        customer_total=to_money(sum_for_key("user_id", "known")),
        unknown_product=to_money(sum_for_key("product_id", "unknown")),
        no_header=to_money(sum_for_key("cart_id", "unknown")),
        header_gap=to_money(
            f"{sum_for_key('user_id', 'known + unknown')} - {sum_for_key('cart_id', 'known')}"
        ),
        no_customer=to_money(sum_for_key("user_id", "unknown")),
    )


def _sum_by_parent_match(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Sum each measure separately for rows with and without a matching parent."""
    measures = {
        "quantity": "quantity",
        "gross": "total",
        "discounted": "discounted_total",
    }
    sums = aggregate_by(
        child_df,
        join_key,
        **{name: f"sum({column})" for name, column in measures.items()},
    )
    joined = sums.join(
        parent_df.selectExpr(join_key, "true AS found"), join_key, "left"
    )
    measure_exprs = [
        f"""struct('{name}' AS measure,
            {money_sum_or_zero(f"IF(found, {name}, 0)")} AS known,
            {money_sum_or_zero(f"IF(found, 0, {name})")} AS unknown)"""
        for name in measures
    ]
    totals = joined.selectExpr(f"array({', '.join(measure_exprs)}) AS measures")
    return totals.selectExpr(f"'{join_key}' AS parent_key", "inline(measures)")


def customer_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales misattributed by the legacy warehouse for each customer.

    The legacy warehouse joined lines to users on the line number instead of the cart's user id.
    """
    shop = Shop(spark, data_dir)
    lines = shop.lines.join(
        join_cart_customers(shop.carts, shop.users), "cart_id", "left"
    )
    attributions = lines.selectExpr(
        "stack(2, user_id, true, bigint(line_number), false) AS (user_id, is_true)",
        "user_id = line_number AS agrees",
        "discounted_total",
    )
    user_totals = aggregate_by(
        attributions,
        "user_id",
        true_lines="count_if(is_true)",
        legacy_lines="count_if(NOT is_true)",
        agreeing_lines="count_if(is_true AND agrees)",
        true_revenue=money_sum_or_zero("IF(is_true, discounted_total, 0)"),
        legacy_revenue=money_sum_or_zero("IF(is_true, 0, discounted_total)"),
    )
    matched_totals = user_totals.join(shop.users.select("user_id"), "user_id")
    return with_columns(
        matched_totals, revenue_gap=to_money("legacy_revenue - true_revenue")
    )


def compare_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each table's row count and its number of rows with no match in the other.

    Duplicate rows are matched one to one. Only a SHA-256 digest of each row is shuffled.
    """
    row_json_expr = """to_json(struct(*), map('timestampFormat', "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))"""
    digest_expr = f"unhex(sha2({row_json_expr}, 256)) AS digest"
    digests = old_df.selectExpr(digest_expr, "true AS is_old").union(
        new_df.selectExpr(digest_expr, "false")
    )
    return aggregate_by(
        aggregate_by(
            digests, "digest", old="count_if(is_old)", new="count_if(NOT is_old)"
        ),
        old_rows="coalesce(sum(old), 0)",
        new_rows="coalesce(sum(new), 0)",
        only_old="coalesce(sum(greatest(old - new, 0)), 0)",
        only_new="coalesce(sum(greatest(new - old, 0)), 0)",
    )


def migration_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each mart that change when the legacy warehouse's bugs are fixed."""
    shop = Shop(spark, data_dir)
    legacy_models = Models(shop, as_written=True)
    corrected_models = Models(shop)
    return union_by_name(
        compare_tables(legacy_models[mart], corrected_models[mart]).selectExpr(
            f"'{mart}' AS model_name", "*"
        )
        for mart in LAYERS["marts"]
    )
