"""Scheduled refresh: load all feeds, then rebuild and test the models.

Every step is idempotent and publishes its tables atomically, so an interrupted run can be resumed
by rerunning it on the same warehouse. Completed loads are skipped.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.ingest.carts import run_cart_load
from tillstone.ingest.loading import refused_loads
from tillstone.ingest.products import run_product_load
from tillstone.ingest.users import run_user_refresh
from tillstone.models.lineage import LAYERS
from tillstone.operators.relational import union_by_name, aggregate_by
from tillstone.plans.build import build_models, compute_table_metrics, get_raw_tables
from tillstone.plans.catalog import register_layers
from tillstone.quality.suite import REPORT_TABLE, run_suite
from tillstone.schemas import (
    CART_FEED,
    LINES,
    PRODUCT_FEED,
    RAW_TABLES,
    USER_FEED,
    Feed,
    RawTable,
)
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Catalog
from tillstone.sources.shop import Shop

logger = logging.getLogger(__name__)

FEED_LOADERS = {
    PRODUCT_FEED: run_product_load,
    CART_FEED: run_cart_load,
    USER_FEED: run_user_refresh,
}

RUN_COUNTS = ("pulls_taken", "pulls_failed", "rows_loaded", "keys_won")

TABLE_SIZES_TABLE = "quality.table_sizes"
SOURCE_TABLES = tuple(table.stored_as for table in RAW_TABLES.values())
OUTPUT_TABLES = (
    *(f"marts.{mart}" for mart in LAYERS["marts"]),
    REPORT_TABLE,
    TABLE_SIZES_TABLE,
)
# Progress key for the source and output table fingerprints of the last completed refresh.
REFRESHED_STATE = "refreshed_state"


@dataclass(frozen=True)
class RefreshResult:
    """A run's report, with counts of the rejected loads and failed assertions remaining after it."""

    report: DataFrame
    failed_loads: int
    failed_assertions: int

    @property
    def ok(self) -> bool:
        return self.failed_loads == 0 and self.failed_assertions == 0


def refresh(shop: Shop) -> RefreshResult:
    """Run or resume a refresh, and report the size and failures of each raw table and model.

    Rejected loads are skipped; failed assertions do not block publishing.
    """
    _, failed_loads = _load_feeds(shop)
    failed_assertions = _rebuild_and_test_models(shop)
    sizes = shop.warehouse.read(TABLE_SIZES_TABLE)
    failures = aggregate_by(
        shop.warehouse.read(REPORT_TABLE).withColumnRenamed("model_name", "table_name"),
        "table_name",
        failed_checks="count_if(status = 'fail')",
        failures="sum(failures)",
    )
    report = sizes.join(failures, "table_name", "left").selectExpr(
        *sizes.columns,
        "coalesce(failed_checks, 0) AS failed_checks",
        "coalesce(failures, 0) AS failures",
    )
    return RefreshResult(report, failed_loads, failed_assertions)


def catch_up(shop: Shop) -> RefreshResult:
    """Like :func:`refresh`, but rebuild only if a table has changed, and report what was loaded."""
    warehouse = shop.warehouse
    start_version = warehouse.version()
    load_results, failed_loads = _load_feeds(shop)
    if warehouse.progress(REFRESHED_STATE) != [
        _fingerprint_tables(shop, SOURCE_TABLES),
        _fingerprint_tables(shop, OUTPUT_TABLES),
    ]:
        failed_assertions = _rebuild_and_test_models(shop)
    else:
        failed_assertions = (
            warehouse.read(REPORT_TABLE).filter("status = 'fail'").count()
        )
        if not Catalog(warehouse).is_listed():
            register_layers(shop)
    loads_by_table = {feed.table: loads for feed, loads in load_results.items()} | {
        LINES: load_results[CART_FEED]
    }
    run_counts = [
        counts
        for table, loads in loads_by_table.items()
        if loads is not None
        for counts in _compute_run_counts(shop, table, loads, start_version)
    ]
    sizes = warehouse.read(TABLE_SIZES_TABLE).filter("layer = 'raw'").drop("layer")
    zero_counts = sizes.selectExpr(
        "table_name", *(f"0L AS {metric}" for metric in RUN_COUNTS)
    )
    totals = {metric: f"sum({metric})" for metric in RUN_COUNTS}
    report = aggregate_by(
        union_by_name([zero_counts, *run_counts]), "table_name", **totals
    ).join(sizes, "table_name")
    return RefreshResult(report, failed_loads, failed_assertions)


def _load_feeds(shop: Shop) -> tuple[dict[Feed, DataFrame | None], int]:
    """Load new data; return each feed's load results and the total of pulls still rejected."""

    def load_feed(feed: Feed) -> tuple[DataFrame | None, int]:
        return FEED_LOADERS[feed](shop), refused_loads(shop, feed.pages)

    load_results, rejected_counts = zip(
        *run_concurrently(
            shop.spark, *(partial(load_feed, feed) for feed in FEED_LOADERS)
        )
    )
    if any(rejected_counts):
        logger.warning(
            "%d loads were refused; the audit log says why", sum(rejected_counts)
        )
    return dict(zip(FEED_LOADERS, load_results)), sum(rejected_counts)


def _rebuild_and_test_models(shop: Shop) -> int:
    """Build and test all models, save table metrics, and return the number of failed assertions."""
    source_fingerprint = _fingerprint_tables(shop, SOURCE_TABLES)
    shop = shop.settled()
    models = build_models(shop)
    suite_result, _ = run_concurrently(
        shop.spark,
        lambda: run_suite(shop, models),
        lambda: shop.warehouse.publish(
            replace={
                TABLE_SIZES_TABLE: compute_table_metrics(get_raw_tables(shop) | models)
            }
        ),
    )
    shop.warehouse.note(
        REFRESHED_STATE, [source_fingerprint, _fingerprint_tables(shop, OUTPUT_TABLES)]
    )
    return suite_result.failed


def _fingerprint_tables(shop: Shop, table_names: tuple[str, ...]) -> str:
    """Return a hash that changes whenever any job writes one of the named tables."""
    tables = shop.warehouse.tables()
    folders = [
        folder
        for name in table_names
        if name in tables
        for folder in tables[name].folders
    ]
    return hashlib.sha256(" ".join(folders).encode()).hexdigest()


def _compute_run_counts(
    shop: Shop, table: RawTable, loads: DataFrame, start_version: int
) -> list[DataFrame]:
    """Return ``RUN_COUNTS`` increments: one row per load and one per key last written by the run."""

    def select_counts(df: DataFrame, **count_exprs: str) -> DataFrame:
        columns = (
            f"bigint({count_exprs.get(name, 0)}) AS {name}" for name in RUN_COUNTS
        )
        return df.selectExpr(f"'{table.name}' AS table_name", *columns)

    count_column = "line_count" if table is LINES else "record_count"
    successful_loads = loads.filter("status = 'SUCCESS'").selectExpr(
        "load_id AS _load_id"
    )
    written_rows = shop.table(table.name, hidden=True).filter(
        f"_written > {start_version}"
    )
    return [
        select_counts(
            loads,
            pulls_taken="1",
            pulls_failed="status = 'FAILED'",
            rows_loaded=f"IF(status = 'SUCCESS', {count_column}, 0)",
        ),
        select_counts(
            written_rows.join(successful_loads, "_load_id", "left_semi"), keys_won="1"
        ),
    ]


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load products, carts and users, rebuild and test all models, and report on every table."""
    return refresh(Shop(spark, data_dir, warehouse_dir)).report


def resume_refresh(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Resume an interrupted refresh from its persisted state and return the category mart."""
    shop = Shop(spark, data_dir, warehouse_dir)
    refresh(shop)
    return shop.warehouse.read("marts.mart_category_performance")


def incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new pulls and pulls with late-arriving pages, then update the models and test results.

    Returns, per raw table, this run's counts of processed pulls, rejected pulls, loaded records and
    keys last written by those records, plus the table's size. A run with no changes writes nothing.
    """
    return catch_up(Shop(spark, data_dir, warehouse_dir)).report
