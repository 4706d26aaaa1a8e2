"""Running totals of the cart feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions import json
from tillstone.functions.dates import utc_hour
from tillstone.functions.money import to_money
from tillstone.ingest.carts import extract_landed_lines
from tillstone.ingest.records import parse_unique_responses
from tillstone.models.intermediate import with_category
from tillstone.operators.relational import with_columns, union_by_name, aggregate_by
from tillstone.operators.upsert import get_latest_per_key
from tillstone.schemas import CART_FEED, LINES
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Output
from tillstone.streaming.runner import (
    CATCH_UP_PACE,
    Pace,
    BatchUpdate,
    read_landing_stream,
    read_or_empty,
    run_stream,
    unseen,
)

CATEGORY_TOTALS_TABLE = "live.category_totals"
COUNTED_LINES_TABLE = "live.category_lines"

HOURLY_VOLUME_TABLE = "live.hourly_cart_volume"
HOURLY_SCHEMA = (
    "hour_start timestamp, responses bigint, unreadable_responses bigint, "
    "carts bigint, lines bigint"
)
COUNTED_RESPONSES_TABLE = "live.counted_responses"

# Maps each measure in the category table to the cart line column it sums.
CATEGORY_MEASURES = {
    "total_quantity_sold": "quantity",
    "gross_revenue": "total",
    "discounted_revenue": "discounted_total",
}


def stream_category_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Incrementally update category totals as carts land.

    Each line's contribution is stored. A batch adds new or updated lines and retracts the
    versions they supersede, so unchanged lines are never re-aggregated.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    warehouse = shop.warehouse
    initial_lines = _compute_line_contributions(
        with_columns(shop.lines, fetch_id="bigint(NULL)", pos="int(NULL)"), shop
    )
    warehouse.create_missing(
        {
            COUNTED_LINES_TABLE: Output(
                initial_lines.repartitionByRange(*LINES.keys), keys=LINES.keys
            ),
            CATEGORY_TOTALS_TABLE: _aggregate_category_totals(
                [_to_signed_deltas(initial_lines, 1)]
            ),
        }
    )

    def build_update(pages: DataFrame, _: int) -> BatchUpdate:
        latest_lines = get_latest_per_key(
            extract_landed_lines(pages), LINES.keys, ["fetch_id", "pos"]
        )
        incoming = materialize(_compute_line_contributions(latest_lines, shop))
        join_keys = list(LINES.keys)
        existing = warehouse.read(COUNTED_LINES_TABLE, only=incoming.select(*join_keys))
        joined = incoming.join(
            existing.selectExpr(*join_keys, "struct(*) AS replaced"), join_keys, "left"
        )
        upserts = materialize(
            joined.filter("replaced IS NULL OR version > replaced.version")
        )
        superseded = upserts.filter("replaced IS NOT NULL").select("replaced.*")
        totals = [
            warehouse.read(CATEGORY_TOTALS_TABLE),
            _to_signed_deltas(upserts, 1),
            _to_signed_deltas(superseded, -1),
        ]
        return BatchUpdate(
            replace={CATEGORY_TOTALS_TABLE: _aggregate_category_totals(totals)},
            merge={
                COUNTED_LINES_TABLE: Output(upserts.drop("replaced"), keys=LINES.keys)
            },
        )

    run_stream(
        shop,
        "category_mart",
        read_landing_stream(shop, CART_FEED.pages, pace),
        build_update,
        pace,
    )
    totals = warehouse.read(CATEGORY_TOTALS_TABLE)
    return totals.select("category", "number_of_cart_lines", *CATEGORY_MEASURES)


def _compute_line_contributions(lines: DataFrame, shop: Shop) -> DataFrame:
    """Return each line's category, measures and version.

    Lines seeded from the stored table have null version fields, which sort lowest.
    """
    return with_category(lines, shop.products).selectExpr(
        *LINES.keys,
        "category",
        *CATEGORY_MEASURES.values(),
        "struct(fetch_id, pos) AS version",
    )


def _to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Convert lines to signed deltas, counting non-null values so that an empty sum stays null."""
    columns = ["category", f"{sign}L AS number_of_cart_lines"]
    for name, column in CATEGORY_MEASURES.items():
        columns.append(f"{sign}L * {column} AS {name}")
        columns.append(f"IF({column} IS NULL, 0, {sign}L) AS {name}_values")
    return lines.selectExpr(*columns)


def _aggregate_category_totals(partial_totals: list[DataFrame]) -> DataFrame:
    measures = {"number_of_cart_lines": "sum(number_of_cart_lines)"}
    for name, column in CATEGORY_MEASURES.items():
        sum_expr = f"IF(sum({name}_values) > 0, sum({name}), NULL)"
        measures[name] = sum_expr if column == "quantity" else to_money(sum_expr)
        measures[f"{name}_values"] = f"sum({name}_values)"
    return aggregate_by(union_by_name(partial_totals), "category", **measures).filter(
        "number_of_cart_lines > 0"
    )


def stream_hourly_cart_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Count the cart feed's responses, unreadable responses, carts and lines per hour.

    A response may be redelivered or arrive arbitrarily late, so no watermark can safely expire its
    ID. Deduplication therefore uses a table of processed responses rather than the state store.
    """
    shop = Shop(spark, data_dir, warehouse_dir)

    def build_update(pages: DataFrame, _: int) -> BatchUpdate:
        new_responses = unseen(
            shop,
            COUNTED_RESPONSES_TABLE,
            materialize(_compute_response_volumes(pages)),
            "fetch_id",
        )
        volumes = read_or_empty(shop, HOURLY_VOLUME_TABLE, HOURLY_SCHEMA).unionByName(
            new_responses.rows.drop("fetch_id")
        )
        aggregations = {
            name: f"sum({name})" for name in volumes.columns if name != "hour_start"
        }
        return BatchUpdate(
            replace={
                HOURLY_VOLUME_TABLE: aggregate_by(volumes, "hour_start", **aggregations)
            },
            append={COUNTED_RESPONSES_TABLE: new_responses},
        )

    pages = read_landing_stream(shop, CART_FEED.pages, pace)
    run_stream(shop, "hourly_cart_volume", pages, build_update, pace)
    return read_or_empty(shop, HOURLY_VOLUME_TABLE, HOURLY_SCHEMA)


def _compute_response_volumes(pages: DataFrame) -> DataFrame:
    """Return the hour bucket and volume counts for each distinct response."""
    carts_expr = json.get_field(
        "document", CART_FEED.entity, "array<struct<products:array<struct<>>>>"
    )
    line_counts_expr = f"transform(coalesce({carts_expr}, array()), cart -> nvl(array_size(cart.products), 0))"
    return with_columns(
        parse_unique_responses(pages), sizes=line_counts_expr
    ).selectExpr(
        "fetch_id",
        f"{utc_hour('fetched_at')} AS hour_start",
        "1 AS responses",
        "int(document IS NULL) AS unreadable_responses",
        "array_size(sizes) AS carts",
        "aggregate(sizes, 0L, (found, size) -> found + size) AS lines",
    )
