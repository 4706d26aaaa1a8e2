"""Product sales and inventory risk reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr

from tillstone.functions.dates import DAY_MICROS
from tillstone.models.lineage import Models
from tillstone.models.marts import PRODUCT_LABELS, build_inventory_risk
from tillstone.operators.ordered import scan, assign_range_slices, sum_before
from tillstone.operators.relational import (
    with_columns,
    scalar_aggregate,
    aggregate_by,
    top_n,
)
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop

# ABC thresholds: exclusive upper bounds on the cumulative revenue share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

COVER_PERIOD_DAYS = 30


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top catalog products by discounted revenue."""
    products = Models(Shop(spark, data_dir)).mart_product_performance
    product_sales = products.select(
        *PRODUCT_LABELS, "total_quantity_sold", "discounted_revenue"
    )
    return top_n(product_sales, count, desc("discounted_revenue"), asc("product_id"))


def at_risk_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a high or medium stockout risk."""
    risks = build_inventory_risk(
        materialize(Models(Shop(spark, data_dir)).mart_product_performance)
    )
    at_risk = risks.filter("inventory_risk_level != 'low_risk'")
    return at_risk.drop("brand", "gross_revenue", "rating")


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each category's top products by revenue, with their share of the category total.

    Spark applies the rank limit in every task before the shuffle, so a large category sends only
    ``count`` rows per task to its window partition.
    """
    products = Models(Shop(spark, data_dir)).mart_product_performance
    product_sales = products.filter("discounted_revenue IS NOT NULL")
    rank_expr = "row_number() OVER (PARTITION BY category ORDER BY discounted_revenue DESC, product_id)"
    top_ranked = with_columns(product_sales, place=rank_expr).filter(
        f"place <= {count}"
    )
    totals = aggregate_by(
        product_sales, "category", category_revenue="sum(discounted_revenue)"
    )
    totals = totals.withColumnRenamed("category", "total_of")
    return top_ranked.join(totals, expr("category <=> total_of")).selectExpr(
        "product_id",
        "category",
        "place",
        "product_title",
        "discounted_revenue",
        "try_divide(double(discounted_revenue), double(category_revenue)) AS revenue_share",
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    products = Models(Shop(spark, data_dir)).mart_product_performance
    product_sales = products.filter("discounted_revenue > 0").selectExpr(
        "product_id", "discounted_revenue", "-discounted_revenue AS descending"
    )
    order_by = ["descending", "product_id"]
    product_sales = assign_range_slices(product_sales, [], order_by)
    ranked = scan(
        product_sales,
        [],
        order_by,
        ahead=sum_before("1"),
        earned=sum_before("discounted_revenue"),
    )
    return ranked.withColumn(
        "total", scalar_aggregate(product_sales, "sum(discounted_revenue)")
    ).selectExpr(
        "product_id",
        "ahead + 1 AS place",
        "discounted_revenue",
        "double(earned + discounted_revenue) / double(total) AS cumulative_share",
        f"""CASE
            WHEN earned * 100 < total * {CLASS_A_PERCENT} THEN 'A'
            WHEN earned * 100 < total * {CLASS_B_PERCENT} THEN 'B'
            ELSE 'C'
        END AS abc_class""",
    )


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's days of cover and 30-day shortfall from its last 30 days of sales.

    The lookback period ends on the date of the latest line, not today.
    """
    shop = Shop(spark, data_dir)
    latest_micros = shop.lines.selectExpr(
        "coalesce(unix_micros(max(ingested_at)), 0)"
    ).first()[0]
    start_micros = (latest_micros // DAY_MICROS - COVER_PERIOD_DAYS + 1) * DAY_MICROS
    recent_lines = shop.lines.filter(f"ingested_at >= timestamp_micros({start_micros})")
    units_sold = aggregate_by(recent_lines, "product_id", units="sum(quantity)")
    products = with_columns(
        shop.products.join(units_sold, "product_id", "left"),
        units="coalesce(units, 0)",
        available="IF(stock < 0, 0, stock)",
    )
    return products.selectExpr(
        "product_id",
        "stock AS current_stock",
        "units AS units_30d",
        f"IF(units > 0, {COVER_PERIOD_DAYS}D * available / units, NULL) AS cover_days",
        "IF(units < available, 0, units - available) AS shortfall",
    )
