"""Marts: one fact table, two dimensions and four summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.functions.money import exact_mean, money_sum
from tillstone.models.intermediate import LINE_SALES_AGGREGATES, with_category
from tillstone.operators.relational import scalar_aggregate, aggregate_by

LINE_KEY = ("cart_id", "line_number")
LINE_AMOUNTS = (
    "price",
    "quantity",
    "item_total",
    "discount_percentage",
    "discounted_total",
)
PRODUCT_LABELS = ("product_id", "product_title", "category", "brand")


def build_sales_fact(enriched_lines: DataFrame, *extra_exprs: str) -> DataFrame:
    """Build the sales fact table with one row per cart line, appending any ``extra_exprs``."""
    location_cols = ("user_city", "address_country AS user_country")
    return enriched_lines.selectExpr(
        *LINE_KEY,
        "user_id",
        *PRODUCT_LABELS,
        *LINE_AMOUNTS,
        *location_cols,
        "ingested_at",
        *extra_exprs,
    )


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension from staged products, excluding raw payloads."""
    descriptive_cols = (
        "product_id",
        "product_title",
        "description",
        "category",
        "brand",
        "sku",
    )
    numeric_cols = ("price", "discount_percentage", "rating", "stock", "weight")
    return products.select(*descriptive_cols, *numeric_cols, "ingested_at")


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Build the user dimension, excluding raw payloads, maiden names and image URLs."""
    return users.drop("raw_json", "maiden_name", "image_url")


def build_category_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and mean discount by category (null for unknown products).

    Each product has one category, so lines are pre-aggregated by product. This shrinks the join to
    the size of the catalog and turns the distinct count of products into a plain count.
    """
    product_sales = aggregate_by(
        lines,
        "product_id",
        **LINE_SALES_AGGREGATES,
        discount_sum="sum(discount_percentage)",
        discounts="count(discount_percentage)",
        lines="count(*)",
    )
    return aggregate_by(
        with_category(product_sales, products),
        "category",
        total_quantity_sold="sum(total_quantity_sold)",
        gross_revenue=money_sum("gross_revenue"),
        discounted_revenue=money_sum("discounted_revenue"),
        average_discount_percentage=exact_mean(
            "sum(discount_sum)", "sum(discounts)", "decimal(5,2)"
        ),
        number_of_product="sum(lines)",
        number_of_cart_lines="sum(lines)",
        number_of_distinct_products="count(*)",
    )


def build_inventory_risk(product_performance: DataFrame) -> DataFrame:
    """Classify each product's stockout risk.

    Risk is high if stock is below the product's units sold, and medium if it is below the mean
    units sold per product. The mean excludes unsold products, and null stock is low risk.
    """
    mean_sold = scalar_aggregate(
        product_performance,
        "try_divide(CAST(sum(total_quantity_sold) AS decimal(20,0)), count(total_quantity_sold))",
    )
    return product_performance.withColumn("mean_sold", mean_sold).selectExpr(
        *PRODUCT_LABELS,
        "current_stock",
        "total_quantity_sold",
        "gross_revenue",
        "rating",
        """CASE
            WHEN current_stock < total_quantity_sold THEN 'high_risk'
            WHEN current_stock < mean_sold THEN 'medium_risk'
            ELSE 'low_risk'
        END AS inventory_risk_level""",
    )
