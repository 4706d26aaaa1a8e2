"""Column profiling and source freshness checks for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.sketches import distinct_estimate
from tillstone.operators.relational import (
    with_columns,
    scalar_aggregate,
    union_by_name,
    aggregate_by,
)
from tillstone.schemas import RAW_TABLES
from tillstone.sources.shop import Shop

# Loads are scheduled monthly, so anything older than the longest month is stale.
MAX_AGE_HOURS = 31 * 24


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty string and distinct counts and max length in one pass."""
    profiles = []
    for name, data_type in df.dtypes:
        column = f"`{name}`"
        is_string = data_type == "string"
        empty_count = f"count_if({column} = '')" if is_string else "bigint(NULL)"
        max_length = f"max(length({column}))" if is_string else "int(NULL)"
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        profiles.append(
            f"""struct('{name}' AS column_name, count(*) AS row_count,
                count(*) - count({column}) AS null_count, {empty_count} AS empty_count,
                {max_length} AS max_length, {distinct_estimate(hash_expr)} AS distinct_values)"""
        )
    return df.selectExpr(f"array({', '.join(profiles)}) AS all").selectExpr(
        "inline(all)"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four raw tables. Only the distinct counts are estimates."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        profile_columns(shop.table(name)).selectExpr(f"'{name}' AS table_name", "*")
        for name in RAW_TABLES
    )


def source_freshness(
    spark: SparkSession, data_dir: str, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Report the age of each raw table's rows and of its last successful load.

    Age is measured from the latest entry of the audit log, so the report is reproducible.
    """
    shop = Shop(spark, data_dir)
    as_of = scalar_aggregate(shop.audit_log, "max(finished_at)")
    cutoff = f"timestamp_micros(unix_micros(as_of) - {max_age_hours} * 3600000000)"
    table_stats = union_by_name(
        aggregate_by(
            shop.table(name).withColumn("as_of", as_of),
            table_name=f"'{name}'",
            newest_at="max(ingested_at)",
            row_count="count(*)",
            undated_rows="count_if(ingested_at IS NULL)",
            stale_rows=f"count_if(ingested_at < {cutoff})",
        )
        for name in RAW_TABLES
    )
    target_tables = tuple(
        f"{schema}.{name}" for schema in ("raw", "staging") for name in RAW_TABLES
    )
    successful_loads = with_columns(
        shop.audit_log.filter(
            f"status = 'SUCCESS' AND target_table IN {target_tables}"
        ),
        table_name="substring_index(target_table, '.', -1)",
    )
    latest_loads = aggregate_by(
        successful_loads, "table_name", last_success_at="max(finished_at)"
    )
    report = table_stats.join(latest_loads, "table_name", "left").withColumn(
        "as_of", as_of
    )
    return report.selectExpr(
        "table_name",
        "as_of",
        *table_stats.columns[1:],
        "last_success_at",
        f"coalesce(last_success_at >= {cutoff}, false) AS is_fresh",
    )
