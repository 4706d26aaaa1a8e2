"""Staging models: raw tables with the column names used by downstream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.functions.text import full_name
from tillstone.schemas import CARTS, LINES, PRODUCTS, USERS, RawTable

# Select expressions that replace raw columns in staging. None drops the column.
_COLUMN_OVERRIDES = {
    PRODUCTS: {"title": "title AS product_title"},
    USERS: {
        "last_name": f"{full_name('first_name', 'last_name')} AS full_name",
        "address_line": None,
    },
}


def get_staging_columns(table: RawTable) -> list[str]:
    """Return the select expressions that stage a raw table."""
    columns = (
        _COLUMN_OVERRIDES.get(table, {}).get(name, name) for name in table.columns
    )
    return [column for column in columns if column]


def stage_products(products: DataFrame) -> DataFrame:
    """Stage products, renaming ``title`` to ``product_title``."""
    return products.selectExpr(*get_staging_columns(PRODUCTS))


def stage_users(users: DataFrame) -> DataFrame:
    """Stage users, replacing ``last_name`` with ``full_name`` and dropping the street address."""
    return users.selectExpr(*get_staging_columns(USERS))


def stage_carts(carts: DataFrame) -> DataFrame:
    """Stage cart headers unchanged."""
    return carts.selectExpr(*get_staging_columns(CARTS))


def stage_lines(lines: DataFrame) -> DataFrame:
    """Stage cart lines unchanged."""
    return lines.selectExpr(*get_staging_columns(LINES))
