"""Streaming alerts that remain correct for arbitrarily late-arriving data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.dates import HOUR_MICROS, utc_hour
from tillstone.ingest.audit import QUARANTINE_LOG_TABLE
from tillstone.operators.ordered import scan, sum_before
from tillstone.operators.relational import (
    filter_by_keys,
    with_columns,
    hash_input_files,
    create_empty_df,
    aggregate_by,
)
from tillstone.schemas import AUDIT_LOG, LINES, PRODUCTS
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Output, Warehouse
from tillstone.streaming.runner import (
    CATCH_UP_PACE,
    Pace,
    BatchUpdate,
    read_landing_stream,
    read_or_empty,
    run_stream,
)

# Bursts are keyed by first_log_id. A burst merged into another remains as a tombstone (0 failures).
FAILURE_ALERTS_TABLE = "live.failure_alerts"
FAILURE_SCHEMA = (
    "source_name string, first_failed_at timestamp, last_failed_at timestamp, "
    "failures bigint, first_log_id bigint"
)

# One row per product with sales: total units sold, stock at the last evaluation, and any alert.
INVENTORY_ALERTS_TABLE = "live.inventory_alerts"
INVENTORY_SCHEMA = """product_id bigint, units bigint, stock int,
    alert struct<ingested_at: timestamp, cart_id: bigint, line_number: int, units_sold: bigint>"""
WATCHED_CATALOG_MARKER = "watched_catalog"
WATCHED_LINES_TABLE = "live.watched_lines"
SALE_ORDER = ("ingested_at", "cart_id", "line_number")


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Raise one alert per burst of a feed's failures; a gap of over an hour ends a burst.

    The alerts table is the only state: a late failure can extend a burst or merge two. A batch
    updates only the bursts for its sources that fall within an hour of its time range. Rows
    quarantined before the stream processes them are ignored; existing alerts are not retracted.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    failures = read_landing_stream(shop, AUDIT_LOG, pace).filter("status = 'FAILED'")

    def read_current_bursts() -> DataFrame:
        return read_or_empty(shop, FAILURE_ALERTS_TABLE, FAILURE_SCHEMA).filter(
            "failures > 0"
        )

    def build_update(batch: DataFrame, _: int) -> BatchUpdate:
        if (audit_store := shop.place_of(AUDIT_LOG)).has(QUARANTINE_LOG_TABLE):
            quarantined = audit_store.read(
                QUARANTINE_LOG_TABLE, only=batch.select("log_id")
            )
            batch = batch.join(quarantined, batch.columns, "left_anti")
        batch, time_range = materialize_with_metrics(
            batch,
            start="unix_micros(min(finished_at))",
            end="unix_micros(max(finished_at))",
        )
        if time_range["start"] is None:
            return BatchUpdate()
        nearby_bursts = read_current_bursts().filter(
            f"""last_failed_at >= timestamp_micros({time_range["start"] - HOUR_MICROS})
            AND first_failed_at <= timestamp_micros({time_range["end"] + HOUR_MICROS})"""
        )
        nearby_bursts = nearby_bursts.join(batch, "source_name", "left_semi")
        merged = merge_failure_bursts(nearby_bursts, batch)
        tombstones = with_columns(
            nearby_bursts.join(merged, "first_log_id", "left_anti"), failures="0L"
        )
        return BatchUpdate(
            merge={
                FAILURE_ALERTS_TABLE: Output(
                    merged.unionByName(tombstones), keys=("first_log_id",)
                )
            }
        )

    run_stream(
        shop,
        "failure_alerts",
        failures.select("log_id", "source_name", "finished_at"),
        build_update,
        pace,
    )
    return read_current_bursts()


def merge_failure_bursts(bursts: DataFrame, failures: DataFrame) -> DataFrame:
    """Merge failed log rows into the existing bursts.

    Failures within one clock hour always share a burst, so they are pre-aggregated. The window
    then processes at most two rows per source and hour, however often a source fails.
    """
    aggregations = {
        "first_failed_at": "min(first_failed_at)",
        "last_failed_at": "max(last_failed_at)",
        "failures": "sum(failures)",
        "first_log_id": "min(first_log_id)",
    }
    failure_intervals = with_columns(
        failures,
        hour=utc_hour("finished_at"),
        first_failed_at="finished_at",
        last_failed_at="finished_at",
        failures="1",
        first_log_id="log_id",
    )
    intervals = (
        aggregate_by(failure_intervals, "source_name", "hour", **aggregations)
        .drop("hour")
        .unionByName(bursts)
    )
    window_spec = "PARTITION BY source_name ORDER BY first_failed_at, first_log_id ROWS"
    previous_end = f"max(last_failed_at) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    intervals = with_columns(
        intervals, gap=f"unix_micros(first_failed_at) - unix_micros({previous_end})"
    )
    intervals = with_columns(
        intervals,
        burst=f"count_if(gap > {HOUR_MICROS}) OVER ({window_spec} UNBOUNDED PRECEDING)",
    )
    return aggregate_by(intervals, "source_name", "burst", **aggregations).drop("burst")


def stream_inventory_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Report the cart line at which each product's units sold first exceeded its stock.

    Units sold are kept as a running total. A product's lines are rescanned only if it is oversold
    and its alert is new, may have moved earlier, or was based on a stock level that has changed.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    lines = read_landing_stream(shop, LINES.name, pace).filter(
        "ingested_at IS NOT NULL AND quantity > 0"
    )
    sales = lines.select("product_id", *SALE_ORDER, "quantity")
    checksum_cache: dict[int, int] = {}

    def get_stock_snapshot() -> StockSnapshot:
        stock_levels = shop.products.select("product_id", "stock")
        if (files_hash := hash_input_files(stock_levels)) not in checksum_cache:
            checksum_cache[files_hash] = stock_levels.selectExpr(
                "nvl(bit_xor(xxhash64(*)), 0)"
            ).first()[0]
        return StockSnapshot(stock_levels, checksum_cache[files_hash])

    if get_stock_snapshot().changed(shop.warehouse):
        update = _update_inventory_alerts(
            shop.warehouse, get_stock_snapshot(), create_empty_df(spark, sales.schema)
        )
        shop.warehouse.publish(merge=update.merge, progress=update.progress)

    def build_update(batch: DataFrame, _: int) -> BatchUpdate:
        return _update_inventory_alerts(shop.warehouse, get_stock_snapshot(), batch)

    run_stream(shop, "inventory_alerts", sales, build_update, pace)
    alerts = read_or_empty(shop, INVENTORY_ALERTS_TABLE, INVENTORY_SCHEMA).filter(
        "alert IS NOT NULL"
    )
    alerts = alerts.selectExpr("product_id", "stock AS current_stock", "alert.*")
    return alerts.withColumnRenamed("ingested_at", "crossed_at")


class StockSnapshot(NamedTuple):
    """Stock levels for every catalog product, with a checksum over all rows."""

    rows: DataFrame
    checksum: int

    def changed(self, warehouse: Warehouse) -> bool:
        """Return whether stock levels have changed since the stored alerts were computed."""
        return warehouse.progress(WATCHED_CATALOG_MARKER) not in (None, self.checksum)


def _update_inventory_alerts(
    warehouse: Warehouse, stock: StockSnapshot, sales: DataFrame
) -> BatchUpdate:
    """Build the update for new sales and any stock changes, recomputing the affected alerts."""
    staged_sales = warehouse.write(
        WATCHED_LINES_TABLE, Output(sales, keys=PRODUCTS.keys)
    )
    history = warehouse.scan(staged_sales)
    products = materialize(_find_affected_products(warehouse, stock, history))
    to_recompute = products.filter("units > stock AND alert IS NULL").select(
        "product_id", "stock"
    )
    if warehouse.has(WATCHED_LINES_TABLE):
        history = history.union(
            warehouse.read(WATCHED_LINES_TABLE, only=to_recompute.select("product_id"))
        )
    stockouts = find_first_stockouts(history.join(to_recompute, "product_id"))
    updated = with_columns(
        products.join(stockouts, "product_id", "left"), alert="nvl(alert, crossing)"
    )
    return BatchUpdate(
        append={WATCHED_LINES_TABLE: staged_sales},
        merge={
            INVENTORY_ALERTS_TABLE: Output(updated.drop("crossing"), keys=PRODUCTS.keys)
        },
        progress={WATCHED_CATALOG_MARKER: stock.checksum},
    )


def _find_affected_products(
    warehouse: Warehouse, stock: StockSnapshot, sales: DataFrame
) -> DataFrame:
    """Return products with new sales or stock changes, clearing any alert that may be stale."""
    if stock.changed(warehouse):
        previous_stock = warehouse.read(INVENTORY_ALERTS_TABLE).selectExpr(
            "product_id", "stock AS watched"
        )
        stock_changes = previous_stock.join(stock.rows, "product_id", "left").filter(
            "NOT stock <=> watched"
        )
        sales = sales.unionByName(
            stock_changes.select("product_id"), allowMissingColumns=True
        )
    earliest_sale = f"min(struct({', '.join(SALE_ORDER)}, 0L AS units_sold))"
    affected = materialize(
        aggregate_by(sales, "product_id", added="sum(quantity)", earliest=earliest_sale)
    )
    keys = affected.select("product_id")
    existing = create_empty_df(warehouse.spark, INVENTORY_SCHEMA)
    if warehouse.has(INVENTORY_ALERTS_TABLE):
        existing = warehouse.read(INVENTORY_ALERTS_TABLE, only=keys)
    affected = affected.join(
        existing.withColumnRenamed("stock", "watched"), "product_id", "left"
    )
    return affected.join(
        filter_by_keys(stock.rows, keys), "product_id", "left"
    ).selectExpr(
        "product_id",
        "nvl(units, 0) + nvl(added, 0) AS units",
        "stock",
        "IF(stock = watched AND earliest > alert, alert, NULL) AS alert",
    )


def find_first_stockouts(sales: DataFrame) -> DataFrame:
    """Return the first line per product at which the running quantity exceeds its ``stock``."""
    running_totals = scan(
        sales, ["product_id"], SALE_ORDER, sold=sum_before("quantity")
    )
    return running_totals.filter(
        "sold + quantity > stock AND (sold <= stock OR sold = 0)"
    ).selectExpr(
        "product_id",
        f"struct({', '.join(SALE_ORDER)}, sold + quantity AS units_sold) AS crossing",
    )
