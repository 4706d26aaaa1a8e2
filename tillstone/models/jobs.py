"""One job per model. Views are returned directly; marts are written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.models.lineage import Models
from tillstone.models.marts import build_inventory_risk
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop


def rebuild_mart(shop: Shop, mart_name: str) -> DataFrame:
    """Overwrite a mart in the warehouse and return the stored table."""
    return shop.warehouse.replace(f"marts.{mart_name}", Models(shop)[mart_name])


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged products."""
    return Models(Shop(spark, data_dir)).stg_products


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged users, with full names."""
    return Models(Shop(spark, data_dir)).stg_users


def stg_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged cart headers."""
    return Models(Shop(spark, data_dir)).stg_carts


def stg_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged cart lines."""
    return Models(Shop(spark, data_dir)).stg_cart_items


def int_cart_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines enriched with brand, category and customer location."""
    return Models(Shop(spark, data_dir)).int_cart_items_enriched


def int_product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales and the load date of its latest cart line."""
    return Models(Shop(spark, data_dir)).int_product_sales_summary


def int_user_cart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cart count, spending and load time."""
    return Models(Shop(spark, data_dir)).int_user_cart_summary


def int_cart_items_enriched_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy enriched cart lines, which join customers on line number."""
    return Models(Shop(spark, data_dir), as_written=True).int_cart_items_enriched


def int_product_sales_summary_as_written(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the legacy product summary, with one row per product and load date."""
    return Models(Shop(spark, data_dir), as_written=True).int_product_sales_summary


def int_user_cart_summary_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy user summary, with one row per customer and cart size."""
    return Models(Shop(spark, data_dir), as_written=True).int_user_cart_summary


def fct_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact table: one row per cart line, with its product and customer."""
    return rebuild_mart(Shop(spark, data_dir, warehouse_dir), "fct_sales")


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension."""
    return rebuild_mart(Shop(spark, data_dir, warehouse_dir), "dim_products")


def dim_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension."""
    return rebuild_mart(Shop(spark, data_dir, warehouse_dir), "dim_users")


def mart_category_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the summary of units, revenue and discount per category."""
    return rebuild_mart(
        Shop(spark, data_dir, warehouse_dir), "mart_category_performance"
    )


def mart_product_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the summary of units, revenue and discount per catalog product."""
    return rebuild_mart(
        Shop(spark, data_dir, warehouse_dir), "mart_product_performance"
    )


def mart_customer_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the summary of carts, units and spending per customer."""
    return rebuild_mart(
        Shop(spark, data_dir, warehouse_dir), "mart_customer_performance"
    )


def mart_inventory_risk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stockout risk rating per product."""
    shop = Shop(spark, data_dir, warehouse_dir)
    # Product sales are read twice, so materialize them to avoid aggregating the lines again.
    inventory_risk = build_inventory_risk(
        materialize(Models(shop).mart_product_performance)
    )
    return shop.warehouse.replace("marts.mart_inventory_risk", inventory_risk)
