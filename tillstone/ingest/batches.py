"""Validate landed loads and extract their records.

A load is a pull, a snapshot or an extract. Each is accepted or rejected as a whole before any
table is modified.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillstone.functions import conform, json
from tillstone.ingest import records
from tillstone.ingest.pulls import get_latest_responses, resolve_pulls
from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.schemas import USER_FEED, Feed
from tillstone.sources.scratch import COMPACT_CODEC, materialize
from tillstone.sources.warehouse import Outputs

LOAD_ORDER = ("load_id", "page_skip", "pos")
RECORD_ORDER = (*LOAD_ORDER, "fetch_id")

# Load kinds. Each has its own ID sequence.
PULL = "pull"
SNAPSHOT = "snapshot"
STREAM_BATCH = "batch"

COUNT_CHECK_EXPR = """CASE
    WHEN actual_count IS NULL THEN 'unreadable'
    WHEN actual_count = 0 THEN 'empty'
    WHEN declared_count IS NULL THEN 'undeclared'
    WHEN declared_count != actual_count THEN 'mismatch'
    ELSE 'ok'
END"""

_SNAPSHOT_ERROR_EXPR = """CASE verdict
    WHEN 'unreadable' THEN 'the snapshot is no JSON object'
    WHEN 'empty' THEN 'the snapshot holds no users'
    WHEN 'undeclared' THEN 'the snapshot declares no count'
    WHEN 'mismatch'
        THEN concat('the snapshot declares ', declared_count, ' but holds ', actual_count)
    ELSE concat('the snapshot is unfit (', refusal, ')')
END"""


@dataclass(frozen=True)
class Batch:
    """The validated loads of one feed.

    ``loads`` has one row per load: ``load_id``, ``status``, ``record_count``, ``line_count``,
    ``started_at``, ``finished_at`` and ``error_message``. ``records`` contains the records from
    successful loads, with the target table's columns and the ``RECORD_ORDER`` columns.
    ``snapshots`` are published along with the tables.
    """

    feed: Feed
    kind: str
    loads: DataFrame
    records: DataFrame
    snapshots: Outputs = field(default_factory=dict)

    @property
    def record_kind(self) -> str:
        """The load kind that each record's ``load_id`` refers to. Stream batches contain pulls."""
        return SNAPSHOT if self.kind == SNAPSHOT else PULL


def validate_pulls(pages: DataFrame, feed: Feed, payloads: bool = True) -> Batch:
    """Accept pulls whose pages are all present, readable and free of invalid records."""
    valid_pages, pulls = resolve_pulls(_validate_pages(pages, feed, payloads), feed)
    metadata_cols = (
        "pull_id AS load_id",
        "page_skip",
        "fetch_id",
        "fetched_at AS ingested_at",
    )
    loads = pulls.withColumnRenamed("pull_id", "load_id")
    return Batch(
        feed, PULL, loads, records.flatten_records(valid_pages, *metadata_cols)
    )


def get_pull_outcomes(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the same ``loads`` as :func:`validate_pulls` without retaining any records."""
    _, pulls = resolve_pulls(
        _validate_pages(pages, feed, payloads=False).drop("records"), feed
    )
    return pulls.withColumnRenamed("pull_id", "load_id")


def _validate_pages(pages: DataFrame, feed: Feed, payloads: bool) -> DataFrame:
    return with_columns(
        records.with_records(get_latest_responses(pages, feed), feed, payloads),
        line_count=records.LINE_COUNT_EXPR if feed.line_array else "0L",
        refusal=records.first_validation_error(),
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate and parse user snapshots, comparing declared and actual record counts.

    Adds ``elements``, both counts and the check result in ``verdict``. A snapshot may contain
    every user, so it is never parsed into a single variant.
    """
    parsed = with_columns(
        snapshots.dropDuplicates(["snapshot_id"]),
        head=json.parse_envelope("body", "total_users string"),
    )
    body = json.protect_numbers("IF(head IS NULL, NULL, body)")
    with_counts = with_columns(
        with_columns(parsed, elements=json.elements(body, USER_FEED.entity)),
        declared_count=conform.cast_to_type("head.total_users", "bigint"),
        actual_count="IF(head IS NULL, NULL, bigint(coalesce(array_size(elements), 0)))",
    )
    return with_columns(with_counts, verdict=COUNT_CHECK_EXPR)


def explode_snapshots(snapshots: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode snapshots into (``pos``, ``element``) rows and rebalance them across partitions.

    An empty snapshot still produces one row.
    """
    parsed = parse_snapshots(snapshots)
    return parsed.selectExpr(
        *keep_cols, "posexplode_outer(elements) AS (pos, element)"
    ).hint("rebalance")


def validate_snapshots(snapshots: DataFrame) -> Batch:
    """Accept user snapshots that match their declared count and contain only valid records."""
    users = explode_snapshots(
        snapshots,
        "snapshot_id AS load_id",
        "landed_at",
        "declared_count",
        "actual_count",
    )
    serialized_users = with_columns(
        users,
        page_skip="0",
        fetch_id="load_id",
        raw_json=json.to_lossless_json("element", USER_FEED.secrets),
    )
    return validate_users(serialized_users, SNAPSHOT)


def validate_users(users: DataFrame, kind: str) -> Batch:
    """Validate each user's ``raw_json``, then validate each load from its records and counts.

    Every input row includes its load's ``landed_at``, ``declared_count`` and ``actual_count``. An
    empty load is represented by a single row with a null ``pos``.
    """
    load_cols = ("load_id", "landed_at", "declared_count", "actual_count")
    parsed = with_columns(
        users,
        source=f"try_cast(parse_json(raw_json) AS {records.build_feed_schema(USER_FEED)})",
    )
    conformed = materialize(
        with_columns(
            parsed, user=records.build_record_struct(USER_FEED, "source", "raw_json")
        ).selectExpr(
            *dict.fromkeys([*load_cols, *RECORD_ORDER]),
            "user.columns.*",
            "raw_json",
            f"IF(pos IS NULL, NULL, {records.first_validation_error('user.refusals')}) AS refusal",
        ),
        COMPACT_CODEC,
    )
    first_error = (
        "min_by(refusal, struct(page_skip, pos)) FILTER (WHERE refusal IS NOT NULL)"
    )
    load_checks = with_columns(
        aggregate_by(conformed, *load_cols, refusal=first_error),
        verdict=COUNT_CHECK_EXPR,
    )
    loads = materialize(_summarize_snapshot_loads(load_checks))
    accepted = conformed.join(
        loads.filter("status = 'SUCCESS'"), "load_id", "left_semi"
    )
    return Batch(
        USER_FEED, kind, loads, accepted.withColumnRenamed("landed_at", "ingested_at")
    )


def _summarize_snapshot_loads(load_checks: DataFrame) -> DataFrame:
    return with_columns(load_checks, error_message=_SNAPSHOT_ERROR_EXPR).selectExpr(
        "load_id",
        "IF(error_message IS NULL, 'SUCCESS', 'FAILED') AS status",
        "IF(error_message IS NULL, actual_count, 0) AS record_count",
        "0L AS line_count",
        "landed_at AS started_at",
        "landed_at AS finished_at",
        "error_message",
    )
