"""Live API to sales fact pipeline: crawling, loads, streams and maintenance on one warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.ingest.loading import start_warehouse
from tillstone.ingest.products import run_product_load
from tillstone.ingest.service import DEFAULT_CLIENT, land_pulls, plan_next_pulls
from tillstone.ingest.users import run_user_refresh
from tillstone.maintenance.payloads import purge_stale_lines
from tillstone.plans.build import build_models
from tillstone.session import run_concurrently
from tillstone.sources.http import PageClient
from tillstone.sources.scratch import scratch_scope
from tillstone.sources.shop import Shop
from tillstone.streaming.alerts import stream_failure_alerts
from tillstone.streaming.loads import incremental_ingest


def run_cycle(shop: Shop, pulls: DataFrame, client: PageClient) -> None:
    """Execute pulls, load the landed data, purge stale lines and raise alerts for failures.

    Each step picks up all unprocessed input, so this also resumes an interrupted cycle.
    """
    spark = shop.spark
    warehouse_dir = shop.warehouse.folder.location
    with scratch_scope(spark):
        land_pulls(pulls, shop, client)
        try:
            run_concurrently(
                spark,
                partial(run_product_load, shop),
                partial(run_user_refresh, shop),
                partial(incremental_ingest, spark, warehouse_dir, warehouse_dir),
            )
            purge_stale_lines(spark, warehouse_dir, warehouse_dir)
        finally:
            stream_failure_alerts(spark, warehouse_dir, warehouse_dir)


def refresh_from_service(
    shop: Shop,
    cycles: Iterable[DataFrame],
    client: PageClient,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Run a cycle for each DataFrame of pulls, build the models, and return the sales fact table."""
    for pulls in cycles:
        run_cycle(shop, pulls, client)
    return build_models(shop, catalog_prefix=catalog_prefix)["fct_sales"].drop(
        "ingested_at"
    )


def live_refresh(
    spark: SparkSession,
    base_url: str,
    warehouse_dir: str,
    data_dir: str | None = None,
    cycles: int = 1,
    catalog_prefix: str | None = None,
    client: PageClient = DEFAULT_CLIENT,
) -> DataFrame:
    """Pull and load every feed from the live service, then rebuild and return the sales fact table.

    Products and users are loaded per pull. Carts are streamed per page, so an interrupted pull
    still loads the carts it fetched. If ``data_dir`` is given, a new warehouse is seeded from its
    raw tables and audit log; its pages are not read.
    """
    if data_dir:
        start_warehouse(Shop(spark, data_dir, warehouse_dir))
    shop = Shop(spark, warehouse_dir, warehouse_dir)
    pulls = (plan_next_pulls(shop, base_url) for _ in range(cycles))
    return refresh_from_service(shop, pulls, client, catalog_prefix)
