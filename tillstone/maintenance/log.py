"""Audit log cleanup, so that each feed has one valid history.

Landed log files are never rewritten, since a stream would reprocess their rows as new. Cleaned
rows are published as a table that supersedes all landed rows up to a ``log_id`` watermark.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.ingest.audit import (
    LOG_TABLE,
    QUARANTINE_LOG_TABLE,
    get_max_log_id,
    start_log,
)
from tillstone.operators.relational import with_columns, create_empty_df
from tillstone.schemas import LANDED_LOG_SCHEMA, LOAD_STATUSES
from tillstone.session import run_concurrently
from tillstone.sources.shop import LOG_CLEANUP_WATERMARK, Shop
from tillstone.sources.warehouse import (
    Output,
    Outputs,
    Warehouse,
    drop_internal_columns,
)

# Legacy target names are prefixed with the layer that loads used to write to.
OLD_LAYER, RAW_LAYER = "staging.", "raw."

VALID_OUTCOMES = ("kept", "relabelled")


def validate_log(log: DataFrame) -> DataFrame:
    """Validate each log row independently, correcting ``target_table`` and adding ``outcome``."""
    is_legacy = f"startswith(target_table, '{OLD_LAYER}')"
    renamed_target = (
        f"concat('{RAW_LAYER}', substring(target_table, {len(OLD_LAYER) + 1}))"
    )
    return with_columns(
        log,
        target_table=f"IF({is_legacy}, {renamed_target}, target_table)",
        outcome=f"""CASE
            WHEN status IS NULL OR status NOT IN {LOAD_STATUSES} THEN 'bad_status'
            WHEN finished_at < started_at THEN 'bad_times'
            WHEN {is_legacy} THEN 'relabelled'
            ELSE 'kept'
        END""",
    )


def clean_ingestion_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fix legacy target names in the audit log and quarantine rows with invalid status or times.

    Returns the stored outcome of every row. Both tables are updated atomically, and later runs
    validate only newly logged rows. Do not run it while a load is writing to the log.
    """
    shop = Shop(spark, data_dir, warehouse_dir)
    warehouse, log = shop.warehouse, shop.audit_log
    watermark = warehouse.progress(LOG_CLEANUP_WATERMARK)
    max_log_id = get_max_log_id(shop, log)
    if watermark is None:
        tables, _ = run_concurrently(
            spark,
            partial(_write_validated_log, warehouse, log),
            partial(start_log, shop, log),
        )
        warehouse.publish(replace=tables, progress={LOG_CLEANUP_WATERMARK: max_log_id})
    elif max_log_id > watermark:
        tables = _write_validated_log(warehouse, log.filter(f"log_id > {watermark}"))
        warehouse.publish(append=tables, progress={LOG_CLEANUP_WATERMARK: max_log_id})
    output_cols = ("log_id", "source_name", "target_table")
    valid_df = warehouse.read(LOG_TABLE, hidden=True).selectExpr(
        *output_cols, "_outcome AS outcome"
    )
    return valid_df.union(
        warehouse.read(QUARANTINE_LOG_TABLE).select(*output_cols, "outcome")
    )


def _write_validated_log(warehouse: Warehouse, log: DataFrame) -> Outputs:
    """Write valid and invalid rows in one pass. Only the quarantine table exposes ``outcome``."""
    empty_log_df = drop_internal_columns(
        create_empty_df(warehouse.spark, LANDED_LOG_SCHEMA)
    )
    validated_df = validate_log(empty_log_df.unionByName(log, allowMissingColumns=True))
    flagged_df = with_columns(
        validated_df, _outcome="outcome", valid=f"outcome IN {VALID_OUTCOMES}"
    )
    written = warehouse.write(LOG_TABLE, Output(flagged_df, partition_by=("valid",)))
    return {
        LOG_TABLE: warehouse.partition(
            written, "valid=true", flagged_df.drop("outcome", "valid").schema
        ),
        QUARANTINE_LOG_TABLE: warehouse.partition(
            written, "valid=false", validated_df.schema
        ),
    }
