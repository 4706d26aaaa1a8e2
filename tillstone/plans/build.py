"""Build all three model layers in one run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.money import to_money, money_sum
from tillstone.maintenance.facts import FACT_MARKERS
from tillstone.models.intermediate import summarise_product_sales
from tillstone.models.lineage import LAYER_OF, LAYERS, Models
from tillstone.models.marts import build_category_performance, build_inventory_risk
from tillstone.operators.relational import union_by_name, aggregate_by
from tillstone.plans.catalog import register_layers
from tillstone.schemas import RAW_TABLES
from tillstone.session import run_concurrently
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import StoredTable

DISCOUNTED_COLUMNS = ("discounted_total", "discounted_revenue")

# Maps each intermediate view to the mart that materializes its rows, keys and amounts.
MART_BY_MODEL = {
    "int_cart_items_enriched": "fct_sales",
    "int_product_sales_summary": "mart_product_performance",
    "int_user_cart_summary": "mart_customer_performance",
}

# Marts that are built only after their upstream mart has been written.
DOWNSTREAM_MARTS = (
    "mart_category_performance",
    "mart_product_performance",
    "mart_inventory_risk",
)


def build_models(
    shop: Shop, as_written: bool = False, catalog_prefix: str | None = None
) -> dict[str, DataFrame]:
    """Atomically replace the seven marts, update the catalog, and return every model.

    The result is intended for row counts and tests. Each intermediate view in it is replaced by
    its materialized mart to avoid recomputing the joins.
    """
    shop = shop.settled()
    warehouse = shop.warehouse
    models = Models(shop, as_written)
    checkpoints = dict.fromkeys(FACT_MARKERS, warehouse.version())

    def write_mart(mart: str, df: DataFrame) -> dict[str, StoredTable]:
        stored_table = warehouse.write(f"marts.{mart}", df)
        downstream = {}
        if mart == "fct_sales":
            downstream = _build_product_aggregates(
                models, warehouse.scan(stored_table), as_written
            )
        elif mart == "mart_product_performance":
            # Build the risk mart from the written table to avoid aggregating all lines twice more.
            downstream = {
                "mart_inventory_risk": build_inventory_risk(
                    warehouse.scan(stored_table)
                )
            }
        return {f"marts.{mart}": stored_table} | write_marts(downstream)

    def write_marts(marts: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        results = run_concurrently(
            shop.spark, *(partial(write_mart, *mart) for mart in marts.items())
        )
        return {name: table for result in results for name, table in result.items()}

    marts = write_marts(
        {mart: models[mart] for mart in LAYERS["marts"] if mart not in DOWNSTREAM_MARTS}
    )
    warehouse.publish(replace=marts, progress=checkpoints)
    if not shop.is_dry_run:
        register_layers(shop, catalog_prefix, as_written)
    built_models = register_session_views(shop, models)
    return built_models | {
        view: built_models[mart] for view, mart in MART_BY_MODEL.items()
    }


def _build_product_aggregates(
    models: Models, fact: DataFrame, as_written: bool
) -> dict[str, DataFrame]:
    """Build the two marts that aggregate cart lines by product.

    The fact table's last join colocates each product's lines, so partial aggregation does most of
    the work before the shuffle. The fact table is used in place of the staged lines unless a
    duplicate key has caused join fan-out.
    """
    lines = models.stg_cart_items
    products = models.stg_products
    if fact.count() == lines.count():
        lines = fact.drop("category").withColumnRenamed("item_total", "total")
    sales = summarise_product_sales(products, lines, as_written)
    return {
        "mart_category_performance": build_category_performance(lines, products),
        "mart_product_performance": sales.drop("ingested_at"),
    }


def register_session_views(
    shop: Shop, models: Models | None = None
) -> dict[str, DataFrame]:
    """Register a built warehouse's models as temporary views named ``<layer>_<model>``."""
    models = models or Models(shop)
    built_models = {}
    for model, layer in LAYER_OF.items():
        built_models[model] = (
            shop.warehouse.read(f"marts.{model}") if layer == "marts" else models[model]
        )
        built_models[model].createOrReplaceTempView(f"{layer}_{model}")
    return built_models


def compute_table_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's layer, row count and total discounted amount, where applicable."""

    def build_discounted_sum_expr(df: DataFrame) -> str:
        columns = [name for name in DISCOUNTED_COLUMNS if name in df.columns]
        return money_sum(columns[0]) if columns else to_money("NULL")

    return union_by_name(
        aggregate_by(
            df,
            layer=f"'{LAYER_OF.get(name, 'raw')}'",
            table_name=f"'{name}'",
            row_count="count(*)",
            discounted_sum=build_discounted_sum_expr(df),
        )
        for name, df in tables.items()
    )


def get_raw_tables(shop: Shop) -> dict[str, DataFrame]:
    """Return the four keyed raw tables by name."""
    return {name: shop.table(name) for name in RAW_TABLES}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_written: bool = False,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Build the staging and intermediate views and the mart tables, and report their sizes.

    Unless this is a dry run, each layer is also registered as a schema in the Spark catalog,
    prefixed with ``catalog_prefix`` if given. Later builds and refreshes keep these schemas current.
    """
    built_models = build_models(
        Shop(spark, data_dir, warehouse_dir), as_written, catalog_prefix
    )
    return compute_table_metrics(built_models).selectExpr(
        "layer",
        "table_name AS model_name",
        "IF(layer = 'marts', 'table', 'view') AS materialized",
        "row_count",
        "discounted_sum",
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every raw table and model without writing anything."""
    shop = Shop(spark, data_dir)
    models = Models(shop)
    tables = get_raw_tables(shop) | {model: models[model] for model in LAYER_OF}
    return compute_table_metrics(tables).drop("discounted_sum")
