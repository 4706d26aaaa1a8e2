"""Validate landed JSON before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions import json
from tillstone.ingest import records
from tillstone.ingest.batches import parse_snapshots
from tillstone.ingest.pulls import PULL_KEY, get_latest_responses
from tillstone.operators.relational import (
    with_columns,
    repartition_small_scan,
    union_by_name,
    aggregate_by,
)
from tillstone.schemas import FEEDS, LINES, Feed
from tillstone.sources.shop import Shop


def check_manifest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user snapshot's declared count with its actual record count."""
    snapshots = parse_snapshots(Shop(spark, data_dir).table("user_snapshots"))
    return snapshots.select("snapshot_id", "declared_count", "actual_count", "verdict")


def check_pull_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pull's distinct record count matches the total declared by the service.

    Offset pagination does not give a consistent snapshot: a missing page is reported as
    ``mismatch``, and a source that changed mid-pull as ``too_few_ids``. All pages are counted,
    regardless of the feed's stop condition.
    """
    shop = Shop(spark, data_dir)
    ids = union_by_name(
        _extract_page_record_ids(shop.table(feed.pages), feed)
        for feed in FEEDS.values()
    )
    pull_counts = aggregate_by(
        ids,
        *PULL_KEY,
        pages="count_if(opens_page)",
        unreadable_pages="count_if(NOT readable)",
        declared_total="max(declared_total)",
        records="count(pos)",
        distinct_ids="count(DISTINCT id)",
    )
    responses = union_by_name(
        shop.table(feed.pages).selectExpr(
            f"'{feed.entity}' AS entity", "pull_id", "fetch_id"
        )
        for feed in FEEDS.values()
    )
    attempts = aggregate_by(responses, *PULL_KEY, attempts="count(DISTINCT fetch_id)")
    return pull_counts.join(attempts, list(PULL_KEY)).selectExpr(
        *PULL_KEY,
        "pages",
        "unreadable_pages",
        "attempts - pages AS retries",
        "declared_total",
        "records",
        "distinct_ids",
        """CASE
            WHEN unreadable_pages > 0 THEN 'unreadable'
            WHEN declared_total IS NULL THEN 'undeclared'
            WHEN records != declared_total THEN 'mismatch'
            WHEN distinct_ids < records THEN 'too_few_ids'
            ELSE 'ok'
        END AS verdict""",
    )


def _extract_page_record_ids(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record in each page's latest attempt, or a single row if it has none."""
    parsed_pages = with_columns(
        get_latest_responses(pages, feed),
        declared_total=records.declared_count("total"),
        ids=records.record_ids(feed.entity),
    )
    ids = parsed_pages.selectExpr(
        *PULL_KEY, "readable", "declared_total", "posexplode_outer(ids) AS (pos, id)"
    )
    return with_columns(ids, opens_page="coalesce(pos, 0) = 0")


def find_invalid_values(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value in a feed's readable pages that is invalid for its target column."""
    validated = records.with_records(
        records.parse_unique_responses(pages), feed, payloads=False
    )
    record_errors = records.unnest(
        validated, "records.refusals", "refusals", "fetch_id"
    )
    return record_errors.selectExpr("fetch_id", "pos", "inline(refusals)").selectExpr(
        f"IF(line_number = 0, '{feed.table.name}', '{LINES.name}') AS target_table", "*"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed value that its raw table would reject, with the reason."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        find_invalid_values(shop.table(feed.pages), feed) for feed in FEEDS.values()
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect top-level fields added, removed or changed in type relative to the stored payloads."""
    shop = Shop(spark, data_dir)
    map_type = "map<string,variant>"
    field_dfs = []
    for feed in FEEDS.values():
        stored = repartition_small_scan(shop.table(feed.table.name).select("raw_json"))
        stored = with_columns(
            stored, fields=json.members(json.parse_object("raw_json"), map_type)
        )
        pages = records.parse_unique_responses(shop.table(feed.pages))
        landed = records.unnest(
            pages,
            json.get_field("document", feed.entity, f"array<{map_type}>"),
            "fields",
        )
        for is_stored, payloads in ((True, stored), (False, landed)):
            labels = (f"'{feed.entity}' AS entity", f"{is_stored} AS is_stored")
            field_dfs.append(
                payloads.selectExpr(*labels, "explode_outer(fields) AS (name, content)")
            )
    fields = with_columns(
        union_by_name(field_dfs).filter("name IS NOT NULL"),
        field_name="name",
        json_type=json.type_name("content"),
    )
    field_counts = aggregate_by(
        fields,
        "entity",
        "field_name",
        "json_type",
        stored_records="count_if(is_stored)",
        landed_records="count_if(NOT is_stored)",
    )
    drift = "CASE 0 WHEN stored_records THEN 'new' WHEN landed_records THEN 'gone' ELSE 'known' END"
    return with_columns(field_counts, drift=drift)
