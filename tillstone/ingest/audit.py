"""Append-only audit log with one row per load and target table, plus one per changed outcome."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.text import literal
from tillstone.ingest.batches import (
    PULL,
    SNAPSHOT,
    STREAM_BATCH,
    get_pull_outcomes,
    validate_snapshots,
)
from tillstone.operators.relational import filter_by_keys, with_columns, union_by_name
from tillstone.operators.upsert import get_latest_per_key
from tillstone.schemas import (
    AUDIT_LOG,
    CART_FEED,
    FEEDS,
    LINES,
    LOAD_STATUSES,
    PRODUCT_FEED,
    USER_FEED,
    Feed,
)
from tillstone.session import run_concurrently
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import StoredTable, get_landing_path

logger = logging.getLogger(__name__)

LOG_TABLE = f"raw.{AUDIT_LOG}"
QUARANTINE_LOG_TABLE = f"quarantine.{AUDIT_LOG}"
MAX_LOG_ID_KEY = "highest_log_id"
LOAD_KEY = ("load_id", "load_kind", "target_table")
OUTCOME_COLUMNS = (
    "source_name",
    "target_table",
    "status",
    "rows_loaded",
    "started_at",
    "finished_at",
)

# Log IDs use a fixed stride with a distinct offset per source, so concurrent loads never collide.
SOURCES = tuple(
    name for feed in FEEDS.values() for name in (feed.source_name, feed.stream_name)
)

_start_lock = threading.Lock()


def audit_rows(loads: DataFrame, feed: Feed, kind: str) -> DataFrame:
    """Build one audit row per load, plus a second for the line table if the feed has line items."""
    count_cols = {feed.table.stored_as: "record_count"}
    if feed.line_array:
        count_cols[LINES.stored_as] = "line_count"
    targets = ", ".join(
        f"'{table}', int({column})" for table, column in count_cols.items()
    )
    return loads.selectExpr(
        "load_id",
        f"'{kind}' AS load_kind",
        f"{literal(feed.stream_name if kind == STREAM_BATCH else feed.source_name)} AS source_name",
        f"stack({len(count_cols)}, {targets}) AS (target_table, rows_loaded)",
        "status",
        "started_at",
        "finished_at",
        "error_message",
    )


def write_log_rows(shop: Shop, rows: DataFrame) -> StoredTable:
    """Assign IDs to new audit rows and stage them for publishing.

    A row is skipped if the latest entry for its load has the same status and row count, so reruns
    and pages that do not change the outcome add no rows. A status other than SUCCESS or FAILED
    fails the write.
    """
    rows = with_columns(
        rows,
        status=f"""IF(status IN {LOAD_STATUSES}, status,
            raise_error(concat('not a load status: ', coalesce(status, 'null'))))""",
    )
    log_df = shop.table(AUDIT_LOG, missing_ok=True)
    if "load_id" in log_df.columns:
        latest = get_latest_per_key(
            filter_by_keys(log_df, rows.select(*LOAD_KEY)), LOAD_KEY, ["log_id"]
        )
        rows = rows.join(latest, [*LOAD_KEY, "status", "rows_loaded"], "left_anti")
    _, max_id = run_concurrently(
        shop.spark,
        lambda: start_log(shop, log_df),
        lambda: get_max_log_id(shop, log_df),
    )
    stride = len(SOURCES) + 1
    offset = f"array_position(array{SOURCES}, source_name)"
    log_id = f"({max_id // stride + 1}L + monotonically_increasing_id()) * {stride} + {offset} AS log_id"
    return shop.warehouse.write(
        LOG_TABLE,
        rows.selectExpr(
            log_id, *OUTCOME_COLUMNS, "error_message", "load_kind", "load_id"
        ),
    )


def start_log(shop: Shop, stored: DataFrame) -> None:
    """Initialize the warehouse audit log from the input log if it does not exist yet."""
    with _start_lock:
        if not shop.warehouse.folder.exists(get_landing_path(LOG_TABLE)):
            shop.warehouse.publish(
                land={LOG_TABLE: with_columns(stored, _inherited="true")}
            )


def get_max_log_id(shop: Shop, stored: DataFrame) -> int:
    """Return the maximum log ID, saving it as a high-water mark so later scans skip older rows."""
    high_water_mark = shop.warehouse.progress(MAX_LOG_ID_KEY) or 0
    max_id = (
        stored.filter(f"log_id > {high_water_mark}")
        .selectExpr("max(log_id)")
        .first()[0]
    )
    if max_id is not None:
        shop.warehouse.note(MAX_LOG_ID_KEY, max_id)
    return max_id or high_water_mark


def append_to_log(shop: Shop, rows: DataFrame) -> None:
    """Write and publish audit rows without modifying existing rows."""
    shop.warehouse.publish(land={LOG_TABLE: write_log_rows(shop, rows)})


def try_logging(step: Callable[..., Any], *args) -> Any:
    """Run a logging step without letting it fail the load. The next run backfills missing rows."""
    try:
        return step(*args)
    except Exception:
        logger.exception("could not append to the audit log")
        return None


def ingestion_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record the outcome of every landed product pull, cart pull and user snapshot.

    Loads write their own audit rows; running this job separately backfills any that are missing.
    Returns the latest row for each of these loads and its target tables.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    outcomes = run_concurrently(
        spark,
        lambda: get_pull_outcomes(shop.table(PRODUCT_FEED.pages), PRODUCT_FEED),
        lambda: get_pull_outcomes(shop.table(CART_FEED.pages), CART_FEED),
        lambda: validate_snapshots(shop.table("user_snapshots", missing_ok=True)).loads,
    )
    load_kinds = {PRODUCT_FEED: PULL, CART_FEED: PULL, USER_FEED: SNAPSHOT}
    append_to_log(
        shop, union_by_name(map(audit_rows, outcomes, load_kinds, load_kinds.values()))
    )
    source_filter = " OR ".join(
        f"source_name = '{feed.source_name}' AND load_kind = '{kind}'"
        for feed, kind in load_kinds.items()
    )
    latest = get_latest_per_key(
        shop.audit_log.filter(f"load_id IS NOT NULL AND ({source_filter})"),
        LOAD_KEY,
        ["log_id"],
    )
    return latest.select("load_id", "log_id", *OUTCOME_COLUMNS, "error_message")
