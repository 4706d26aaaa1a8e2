"""Generic data quality checks. Each returns the failing rows, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tillstone.models.lineage import Models
from tillstone.operators.relational import union_by_name, aggregate_by
from tillstone.schemas import LOAD_STATUSES
from tillstone.sources.shop import Shop

# Columns that must be non-null even though the loads accept nulls: (model, column, row id).
REQUIRED_COLUMNS = (
    ("stg_users", "email", "user_id"),
    ("dim_users", "email", "user_id"),
    ("stg_carts", "user_id", "cart_id"),
    ("fct_sales", "user_id", "cart_id"),
)

CANDIDATE_KEYS = (
    ("raw_products", ("product_id",)),
    ("raw_products", ("sku",)),
    ("raw_users", ("user_id",)),
    ("raw_users", ("email",)),
    ("raw_cart_items", ("cart_id", "line_number")),
    ("raw_cart_items", ("cart_id", "product_id")),
)

# (child model, column, parent model)
FOREIGN_KEYS = (
    ("stg_carts", "user_id", "stg_users"),
    ("stg_cart_items", "cart_id", "stg_carts"),
    ("stg_cart_items", "product_id", "stg_products"),
)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null. Empty strings do not count as null."""
    return df.filter(isnull(column))


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_records`` count. Keys containing a null are ignored."""
    non_null_rows = df.dropna(subset=list(columns))
    return aggregate_by(non_null_rows, *columns, n_records="count(*)").filter(
        "n_records > 1"
    )


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent.select(col(parent_column).alias(column))
    return (
        child.filter(isnotnull(column))
        .join(parent_keys, column, "left_anti")
        .select(*child.columns)
    )


def find_unaccepted_rows(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return rows whose non-null value does not exactly match any of ``accepted_values``."""
    return df.filter(~col(column).isin(*accepted_values))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users, carts and sales rows that fail a not-null assertion."""
    models = Models(Shop(spark, data_dir))
    return union_by_name(
        find_null_rows(models[model], column).selectExpr(
            *_build_label_exprs(model, column),
            f"{row_id} AS row_id",
            _build_line_number_expr(models[model]),
        )
        for model, column, row_id in REQUIRED_COLUMNS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values of each candidate key in the raw tables."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        find_duplicate_keys(shop.table(table), key).selectExpr(
            f"'{table}' AS table_name",
            f"'{','.join(key)}' AS key_columns",
            f"concat_ws(',', {', '.join(f'string({column})' for column in key)}) AS key_value",
            "n_records",
        )
        for table, key in CANDIDATE_KEYS
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carts and lines whose user, cart or product does not exist."""
    models = Models(Shop(spark, data_dir))
    return union_by_name(
        find_orphan_rows(models[child], column, models[parent], column).selectExpr(
            *_build_label_exprs(child, column),
            "cart_id",
            _build_line_number_expr(models[child]),
            f"{column} AS missing_id",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audit rows whose status is not exactly SUCCESS or FAILED."""
    invalid_rows = find_unaccepted_rows(
        Shop(spark, data_dir).audit_log, "status", LOAD_STATUSES
    )
    return invalid_rows.select(
        "log_id", "source_name", "target_table", "status", "finished_at"
    )


def _build_label_exprs(model: str, column: str) -> tuple[str, str]:
    return f"'{model}' AS model_name", f"'{column}' AS column_name"


def _build_line_number_expr(df: DataFrame) -> str:
    return "line_number" if "line_number" in df.columns else "0 AS line_number"
