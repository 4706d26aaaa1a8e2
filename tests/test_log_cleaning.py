"""Tests for audit log cleanup alongside the loads that write it and the stream that reads it."""

import pytest

from tests.support import assert_results_equal, timestamp_at, land, page, rows
from tillstone.ingest.audit import QUARANTINE_LOG_TABLE
from tillstone.maintenance.log import clean_ingestion_log
from tillstone.schemas import AUDIT_LOG
from tillstone.sources.shop import Shop
from tillstone.streaming.alerts import stream_failure_alerts

# (target table, status, duration in minutes, expected target table, expected outcome)
CASES = [
    ("staging.raw_carts", "SUCCESS", 0, "raw.raw_carts", "relabelled"),
    ("staging.raw_carts", "SUCCESS", 0, "raw.raw_carts", "relabelled"),
    ("staging.staging.x", "FAILED", 1, "raw.staging.x", "relabelled"),
    ("Staging.raw_carts", "SUCCESS", 1, "Staging.raw_carts", "kept"),
    ("staging_raw_carts", "SUCCESS", 1, "staging_raw_carts", "kept"),
    ("staging.raw_users", "success", -1, "raw.raw_users", "bad_status"),
    ("raw.raw_users", "FAILED ", 1, "raw.raw_users", "bad_status"),
    ("staging.raw_users", "FAILED", -1, "raw.raw_users", "bad_times"),
]
OUTCOMES = [(log_id, "outlet", *case[3:]) for log_id, case in enumerate(CASES, start=1)]


@pytest.fixture(autouse=True)
def old_log(data_dir):
    common_fields = {
        "source_name": "outlet",
        "rows_loaded": 5,
        "started_at": timestamp_at(),
    }
    log_rows = [
        dict(
            common_fields,
            log_id=log_id,
            target_table=target,
            status=status,
            finished_at=timestamp_at(minutes=n),
        )
        for log_id, (target, status, n, *_) in enumerate(CASES, start=1)
    ]
    land(data_dir, AUDIT_LOG, log_rows)


def test_cleanup_keeps_or_quarantines_each_row_and_is_idempotent(run):
    original_df = run(Shop).audit_log.drop("target_table")
    assert rows(run(clean_ingestion_log)) == OUTCOMES
    shop = run(Shop)
    log_df = shop.audit_log
    quarantine_df = shop.warehouse.read(QUARANTINE_LOG_TABLE)
    assert rows(log_df, "log_id") == [(1,), (2,), (3,), (4,), (5,)]
    assert_results_equal(
        log_df.union(quarantine_df.drop("outcome")).select(original_df.columns),
        original_df,
    )
    version = shop.warehouse.version()
    assert rows(run(clean_ingestion_log)) == OUTCOMES
    assert shop.warehouse.version() == version


def test_failed_write_leaves_audit_log_unchanged(run, failing_write):
    original_df = run(Shop).audit_log
    with failing_write(QUARANTINE_LOG_TABLE):
        run(clean_ingestion_log)
    assert_results_equal(run(Shop).audit_log.select(original_df.columns), original_df)
    assert rows(run(clean_ingestion_log)) == OUTCOMES
