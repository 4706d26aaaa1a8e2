"""Incremental loads of pages and snapshots as they land, without waiting for the pull to finish.

Upserts keep the record from the latest response, so results are unaffected by arrival order,
batching or duplicate deliveries. A batch looks up and writes only its own keys, regardless of
table size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.ingest import records
from tillstone.ingest.audit import LOG_TABLE, audit_rows, write_log_rows
from tillstone.ingest.batches import STREAM_BATCH, Batch, validate_snapshots
from tillstone.ingest.carts import carts_with_line_totals
from tillstone.ingest.loading import merges
from tillstone.ingest.versions import BY_RESPONSE, changed_since
from tillstone.models.marts import build_user_dimension
from tillstone.models.staging import stage_users
from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.schemas import CART_FEED, LINES, PRODUCT_FEED, USERS, Feed
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Output
from tillstone.streaming.runner import (
    CATCH_UP_PACE,
    Pace,
    BatchUpdate,
    read_landing_stream,
    run_stream,
    unseen,
)

USER_DIMENSION_TABLE = "marts.dim_users"
REJECTED_SNAPSHOTS_TABLE = "quarantine.user_snapshots"


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Upsert carts and their lines as pages land; return the cart headers with line totals."""
    shop = Shop(spark, data_dir, warehouse_dir)
    _stream_pages(shop, CART_FEED, pace)
    return carts_with_line_totals(shop)


def stream_product_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Upsert products as pages land, preserving first-seen timestamps; return the table."""
    shop = Shop(spark, data_dir, warehouse_dir)
    _stream_pages(shop, PRODUCT_FEED, pace)
    return shop.products.drop("raw_json")


def stream_user_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Load user snapshots as they land, quarantine rejected ones, and return the user dimension.

    The dimension is derived from the raw table, so users loaded by other jobs are backfilled first.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    warehouse = shop.warehouse

    def build_dimension_output(users: DataFrame) -> Output:
        return Output(build_user_dimension(stage_users(users)), keys=USERS.keys)

    dimension_exists = warehouse.has(USER_DIMENSION_TABLE)
    pending_users = (
        changed_since(shop, USERS, USER_DIMENSION_TABLE)
        if dimension_exists
        else shop.table(USERS.name, missing_ok=True)
    )
    if not (dimension_exists and pending_users.isEmpty()):
        warehouse.publish(
            merge={USER_DIMENSION_TABLE: build_dimension_output(pending_users)}
        )
        warehouse.note(USER_DIMENSION_TABLE, warehouse.version())

    def build_update(snapshots: DataFrame, _: int) -> BatchUpdate:
        batch = validate_snapshots(snapshots)
        base_version = warehouse.version()
        users = warehouse.write(
            USERS.stored_as, merges(shop, batch, BY_RESPONSE)[USERS.stored_as]
        )
        rejected = batch.loads.filter("status = 'FAILED'").selectExpr(
            "load_id AS snapshot_id",
            "started_at AS landed_at",
            "error_message AS reason",
        )
        return BatchUpdate(
            merge={
                USERS.stored_as: users,
                USER_DIMENSION_TABLE: build_dimension_output(
                    warehouse.scan(users).filter(f"_written > {base_version}")
                ),
            },
            append={
                REJECTED_SNAPSHOTS_TABLE: partial(
                    unseen, shop, REJECTED_SNAPSHOTS_TABLE, rejected, "snapshot_id"
                )
            },
            progress={USER_DIMENSION_TABLE: warehouse.version() + 1},
        )

    run_stream(
        shop,
        "user_load",
        read_landing_stream(shop, "user_snapshots", pace),
        build_update,
        pace,
    )
    return warehouse.read(USER_DIMENSION_TABLE)


def _stream_pages(shop: Shop, feed: Feed, pace: Pace) -> None:
    """Upsert each batch's valid records, quarantine the rest and write an audit log entry."""
    quarantine_table = f"quarantine.{feed.pages}"

    def build_update(pages: DataFrame, batch_id: int) -> BatchUpdate:
        parsed = records.with_records(records.parse_unique_responses(pages), feed)
        parsed = with_columns(
            parsed,
            readable="document IS NOT NULL",
            body="IF(document IS NULL, body, NULL)",
        )
        parsed = materialize(parsed.drop("document"))
        metadata_columns = (
            "pull_id AS load_id",
            "page_skip",
            "fetch_id",
            "fetched_at AS ingested_at",
        )
        flattened = records.flatten_records(parsed, *metadata_columns)
        batch = Batch(
            feed,
            STREAM_BATCH,
            _build_batch_outcome(parsed, feed, batch_id),
            records.filter_valid_records(flattened),
        )
        return BatchUpdate(
            merge=merges(shop, batch, BY_RESPONSE),
            append={
                quarantine_table: partial(
                    unseen,
                    shop,
                    quarantine_table,
                    _get_rejected_records(parsed, flattened),
                    "fetch_id",
                )
            },
            land={
                LOG_TABLE: partial(
                    write_log_rows, shop, audit_rows(batch.loads, feed, batch.kind)
                )
            },
        )

    run_stream(
        shop,
        f"{feed.entity}_ingest",
        read_landing_stream(shop, feed.pages, pace),
        build_update,
        pace,
    )
    tables = (feed.table, LINES) if feed.line_array else (feed.table,)
    read_initial_table = partial(shop.table, missing_ok=True, hidden=True)
    shop.warehouse.create_missing(
        {table.stored_as: partial(read_initial_table, table.name) for table in tables}
    )


def _get_rejected_records(pages: DataFrame, flattened_records: DataFrame) -> DataFrame:
    """Return unreadable pages (null ``pos``) and invalid records, each with a rejection reason."""
    unreadable_pages = pages.filter("NOT readable").selectExpr(
        "fetch_id",
        "int(NULL) AS pos",
        "fetched_at",
        "concat('unreadable page, status ', coalesce(string(http_status), 'none')) AS reason",
        "body AS content",
    )
    invalid_records = flattened_records.filter("array_size(refusals) > 0").selectExpr(
        "fetch_id",
        "pos",
        "ingested_at",
        records.first_validation_error("refusals"),
        "raw_json",
    )
    return unreadable_pages.union(invalid_records)


def _build_batch_outcome(pages: DataFrame, feed: Feed, batch_id: int) -> DataFrame:
    """Summarize a batch as one load, marked FAILED if no page is usable (e.g. during an outage)."""
    pages = with_columns(
        pages,
        usable="""readable
            AND (array_size(records) = 0 OR exists(records, r -> array_size(r.refusals) = 0))""",
        records="filter(records, r -> array_size(r.refusals) = 0)",
    )
    return aggregate_by(
        pages,
        load_id=f"{batch_id}L",
        status="IF(NOT any(usable), 'FAILED', 'SUCCESS')",
        record_count="coalesce(sum(array_size(records)), 0)",
        line_count=(
            f"coalesce(sum({records.LINE_COUNT_EXPR}), 0)" if feed.line_array else "0"
        ),
        started_at="coalesce(min(fetched_at), current_timestamp())",
        finished_at="coalesce(max(fetched_at), current_timestamp())",
        error_message="""IF(NOT any(usable), concat('no page could be loaded: ',
            count_if(NOT readable), ' unreadable, ', count_if(readable), ' wholly unfit'), NULL)""",
    )
