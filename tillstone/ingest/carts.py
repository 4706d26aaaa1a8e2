"""Ingest carts into a header table and a line item table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.money import money_sum
from tillstone.ingest.batches import LOAD_ORDER, Batch, validate_pulls
from tillstone.ingest.loading import run_load
from tillstone.ingest.records import (
    explode_cart_lines,
    extract_landed_records,
    filter_valid_records,
)
from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.schemas import CART_FEED, CARTS
from tillstone.sources.shop import Shop
from tillstone.sources.snapshots import packed_if_large, record_snapshot, row_snapshot


def run_cart_load(shop: Shop) -> DataFrame | None:
    """Load all new, complete cart pulls and save this run's carts and lines as JSON snapshots."""

    def validate(pages: DataFrame) -> Batch:
        batch = validate_pulls(pages, CART_FEED)
        snapshots = {
            "snapshots.carts": record_snapshot(batch.records, *LOAD_ORDER),
            "snapshots.cart_items": row_snapshot(
                explode_cart_lines(batch.records, *LOAD_ORDER)
            ),
        }
        return replace(batch, snapshots=packed_if_large(snapshots, batch.loads))

    return run_load(shop, CART_FEED.pages, validate)


def carts_with_line_totals(shop: Shop) -> DataFrame:
    """Join cart headers to their stored line count and discounted total, dropping the payload."""
    line_totals = aggregate_by(
        shop.lines,
        "cart_id",
        stored_lines="count(*)",
        line_discounted_total=money_sum("discounted_total"),
    )
    carts = shop.carts.drop("raw_json").join(line_totals, "cart_id", "left")
    return with_columns(carts, stored_lines="coalesce(stored_lines, 0)")


def extract_landed_lines(pages: DataFrame) -> DataFrame:
    """Extract lines from valid carts on readable pages, prefixed with ``fetch_id`` and ``pos``."""
    carts = filter_valid_records(
        extract_landed_records(pages, CART_FEED, payloads=False)
    )
    return explode_cart_lines(carts, "fetch_id", "pos")


def ingest_carts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the paginated cart feed and return the header table with each cart's line count.

    The latest record for each cart replaces its header. Totals are stored as given by the source.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    run_cart_load(shop)
    return carts_with_line_totals(shop).drop("line_discounted_total")


def upsert_cart_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the paginated cart feed and return the line item table.

    Lines are upserted by cart and position and never deleted, so a cart that shrinks keeps its
    stale trailing lines until ``purge_stale_lines`` runs. Headers are loaded in the same run.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    run_cart_load(shop)
    return shop.lines


def normalize_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the header row for every valid landed cart record."""
    records = extract_landed_records(
        Shop(spark, data_dir).table(CART_FEED.pages), CART_FEED
    )
    return filter_valid_records(records).select("fetch_id", "pos", *CARTS.columns)


def explode_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the numbered line items of every valid landed cart record."""
    return extract_landed_lines(Shop(spark, data_dir).table(CART_FEED.pages))


def json_snapshot_roundtrip(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the line items of every landed cart version to a JSON snapshot and read it back."""
    shop = Shop(spark, data_dir, warehouse_dir)
    lines = extract_landed_lines(shop.table(CART_FEED.pages))
    return shop.warehouse.replace("snapshots.landed_cart_items", row_snapshot(lines))
