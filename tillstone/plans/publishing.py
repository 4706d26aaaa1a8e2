"""Publish a warehouse to the Spark catalog and verify what other sessions can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.ingest.carts import run_cart_load
from tillstone.models.lineage import LAYER_OF
from tillstone.operators.relational import union_by_name
from tillstone.plans.build import build_models, compute_table_metrics
from tillstone.plans.refresh import refresh
from tillstone.session import prepare
from tillstone.sources.catalog import Catalog
from tillstone.sources.scratch import new_scratch_path
from tillstone.sources.shop import Shop

# A temporary warehouse must not take over a persistent warehouse's catalog names.
DRY_RUN_PREFIX = "dry_run_"


def measure_published_models(shop: Shop, stage: str) -> DataFrame:
    """Compute each model's metrics through the catalog in a new session, and save the report."""
    reader_session = prepare(shop.spark.newSession())
    catalog = Catalog(shop.warehouse)
    qualified_names = {
        model: f"{catalog.schema(layer)}.{model}" for model, layer in LAYER_OF.items()
    }
    table_types = ", ".join(
        f"'{model}', '{reader_session.catalog.getTable(name).tableType}'"
        for model, name in qualified_names.items()
    )
    report = compute_table_metrics(
        {model: reader_session.table(name) for model, name in qualified_names.items()}
    ).selectExpr(
        f"'{stage}' AS stage",
        "layer",
        "table_name AS model_name",
        f"IF(map({table_types})[table_name] = 'VIEW', 'view', 'table') AS materialized",
        "row_count",
        "discounted_sum",
    )
    return shop.warehouse.replace(f"quality.catalog_when_{stage}", report)


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Publish all models to the catalog, refresh them, and report what other sessions read.

    Metrics are captured after building from the stored tables (``built``), after loading carts
    (``loaded``) and after a full refresh (``refreshed``). Views reflect each load immediately,
    while marts are updated on each build.
    """
    if warehouse_dir is None:
        warehouse_dir = new_scratch_path(spark, "warehouse")
        catalog_prefix = catalog_prefix or DRY_RUN_PREFIX
    shop = Shop(spark, data_dir, warehouse_dir)
    build_models(shop, catalog_prefix=catalog_prefix)
    build_metrics = measure_published_models(shop, "built")
    run_cart_load(shop)
    load_metrics = measure_published_models(shop, "loaded")
    refresh(shop)
    return union_by_name(
        [build_metrics, load_metrics, measure_published_models(shop, "refreshed")]
    )
