"""Product change history and point-in-time prices, which upserts would otherwise overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.ingest.batches import LOAD_ORDER, validate_pulls
from tillstone.ingest.carts import extract_landed_lines
from tillstone.ingest.records import extract_landed_records, filter_valid_records
from tillstone.operators.ordered import first_after, last_before, scan, sum_before
from tillstone.operators.relational import aggregate_by
from tillstone.schemas import CART_FEED, PRODUCT_FEED, PRODUCTS
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop

TRACKED_COLUMNS = ("price", "discount_percentage", "category")
OBSERVED_ORDER = ("observed_at", "fetch_id", "pos")


def get_product_observations(shop: Shop, *columns: str) -> DataFrame:
    """Return all known product states. The stored state has a null timestamp, so it sorts first."""
    landed_df = filter_valid_records(
        extract_landed_records(
            shop.table(PRODUCT_FEED.pages), PRODUCT_FEED, payloads=False
        )
    )
    landed_df = landed_df.withColumnRenamed("ingested_at", "observed_at")
    stored_df = shop.products.select("product_id", *columns)
    observations_df = landed_df.select("product_id", *OBSERVED_ORDER, *columns)
    return observations_df.unionByName(stored_df, allowMissingColumns=True)


def product_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each product's price, discount and category."""
    shop = Shop(spark, data_dir, warehouse_dir)
    state_expr = f"struct({', '.join(TRACKED_COLUMNS)})"
    observations_df = materialize(get_product_observations(shop, *TRACKED_COLUMNS))
    with_previous_df = scan(
        observations_df,
        ["product_id"],
        OBSERVED_ORDER,
        previous=last_before(state_expr),
    )
    changes_df = materialize(
        with_previous_df.filter(f"NOT (previous <=> {state_expr})").drop("previous")
    )
    versions_df = scan(
        changes_df,
        ["product_id"],
        OBSERVED_ORDER,
        earlier=sum_before("1"),
        valid_to=first_after("observed_at"),
    )
    history_df = versions_df.selectExpr(
        "product_id",
        "int(earlier + 1) AS version",
        *TRACKED_COLUMNS,
        "observed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return shop.warehouse.replace("maintenance.product_history", history_df)


def line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed line's price with the catalog price as of its cart's fetch time.

    The as-of join unions prices and lines into one timeline per product and forward-fills the
    latest price, so each line matches at most one price.
    """
    shop = Shop(spark, data_dir)
    prices_df = get_product_observations(shop, "price").selectExpr(
        "product_id",
        *OBSERVED_ORDER,
        "false AS is_line",
        "struct(price, IF(observed_at IS NULL, 'stored', 'page') AS source) AS offer",
    )
    lines_df = extract_landed_lines(shop.table(CART_FEED.pages)).selectExpr(
        "fetch_id",
        "pos",
        "line_number",
        "cart_id",
        "product_id",
        "price AS line_price",
        "ingested_at AS observed_at",
        "true AS is_line",
    )
    timeline_df = materialize(lines_df.unionByName(prices_df, allowMissingColumns=True))
    order_cols = ["observed_at", "is_line", "fetch_id", "pos", "line_number"]
    priced_lines_df = scan(
        timeline_df, ["product_id"], order_cols, known=last_before("offer")
    ).filter("is_line")
    return priced_lines_df.selectExpr(
        *lines_df.drop("observed_at", "is_line").columns,
        "known.price AS catalog_price",
        "coalesce(known.source, 'none') AS price_source",
        "line_price - known.price AS price_gap",
    )


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged records in each product pull.

    Records are compared by a SHA-256 digest of their columns, which keeps long descriptions out
    of the shuffles.
    """
    shop = Shop(spark, data_dir)
    columns = ", ".join(field.column for field in PRODUCTS.fields)
    digest_expr = f"unhex(sha2(to_json(struct({columns})), 256))"
    state_expr = f"struct(price, stock, {digest_expr} AS digest) AS state"
    loaded_df = validate_pulls(
        shop.table(PRODUCT_FEED.pages), PRODUCT_FEED, payloads=False
    ).records
    states_df = loaded_df.selectExpr("product_id", *LOAD_ORDER, state_expr).unionByName(
        shop.products.selectExpr("product_id", state_expr), allowMissingColumns=True
    )
    with_previous_df = scan(
        materialize(states_df),
        ["product_id"],
        LOAD_ORDER,
        previous=last_before("state"),
    )
    return aggregate_by(
        with_previous_df.filter("load_id IS NOT NULL").withColumnRenamed(
            "load_id", "pull_id"
        ),
        "pull_id",
        rows_loaded="count(*)",
        inserted="count_if(previous IS NULL)",
        updated="count_if(previous.digest != state.digest)",
        unchanged="count_if(previous.digest = state.digest)",
        price_changes="count_if(previous IS NOT NULL AND NOT (previous.price <=> state.price))",
        stock_changes="count_if(previous IS NOT NULL AND NOT (previous.stock <=> state.stock))",
    )
