"""Load health, outage and volume anomaly reports based on the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.ordered import first_after, scan, trailing
from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.schemas import LOAD_STATUSES
from tillstone.sources.shop import Shop

FEED_KEY = ("source_name", "target_table")
LOG_ORDER = ("finished_at", "log_id")

# Number of preceding loads in the baseline. Keep it odd so the median is the middle element.
BASELINE_LOAD_COUNT = 7
ANOMALY_FACTOR = 2


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, volume and latest status for each source and target."""
    return aggregate_by(
        Shop(spark, data_dir).audit_log,
        *FEED_KEY,
        runs="count(*)",
        successes="count_if(status = 'SUCCESS')",
        failures="count_if(status = 'FAILED')",
        rows_loaded="sum(IF(status = 'SUCCESS', rows_loaded, 0))",
        last_success_at="max(IF(status = 'SUCCESS', finished_at, NULL))",
        latest_status="max_by(status, struct(finished_at, log_id))",
    )


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed loads into outages per source and target, with recovery times.

    Failures are grouped by the next successful load, which is null for an ongoing outage.
    """
    loads = Shop(spark, data_dir).audit_log.filter(f"status IN {LOAD_STATUSES}")
    loads = scan(
        loads.selectExpr(*FEED_KEY, *LOG_ORDER, "status = 'FAILED' AS failed"),
        FEED_KEY,
        LOG_ORDER,
        recovery=first_after("IF(failed, NULL, struct(finished_at, log_id))"),
    )
    outages = aggregate_by(
        loads.filter("failed"),
        *FEED_KEY,
        "recovery",
        first_log_id="min_by(log_id, struct(finished_at, log_id))",
        failures="count(*)",
        first_failed_at="min(finished_at)",
        last_failed_at="max(finished_at)",
    )
    return outages.selectExpr(
        "first_log_id",
        *FEED_KEY,
        "failures",
        "first_failed_at",
        "last_failed_at",
        "recovery.finished_at AS recovered_at",
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful loads with under half or over twice the previous seven's median row count."""
    loads = Shop(spark, data_dir).audit_log.filter("status = 'SUCCESS'")
    loads = loads.select("log_id", *FEED_KEY, "finished_at", "rows_loaded")
    loads = trailing(
        loads, FEED_KEY, LOG_ORDER, "rows_loaded", BASELINE_LOAD_COUNT, "earlier"
    )
    loads_with_baseline = loads.filter(
        f"array_size(earlier) = {BASELINE_LOAD_COUNT}"
    ).selectExpr(
        "log_id",
        *FEED_KEY,
        "finished_at",
        "rows_loaded",
        f"get(sort_array(earlier), {BASELINE_LOAD_COUNT // 2}) AS usual_rows",
    )
    direction_expr = f"""CASE
        WHEN {ANOMALY_FACTOR}L * rows_loaded < usual_rows THEN 'low'
        WHEN rows_loaded > {ANOMALY_FACTOR}L * usual_rows THEN 'high'
    END"""
    return with_columns(loads_with_baseline, direction=direction_expr).filter(
        "direction IS NOT NULL"
    )
