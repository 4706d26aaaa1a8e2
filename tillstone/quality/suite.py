"""Data quality suite of 39 key and relationship assertions across the three model layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstone.models.lineage import LAYER_OF, Models
from tillstone.operators.relational import with_columns, union_by_name, aggregate_by
from tillstone.sources.shop import Shop

logger = logging.getLogger(__name__)

REPORT_TABLE = "quality.assertions"


@dataclass(frozen=True)
class Assertion:
    """A ``not_null``, ``unique`` or ``relationships`` check on a column.

    A ``relationships`` check references the column of the same name in ``parent``.
    """

    model: str
    column: str
    check: str
    parent: str | None = None


# The parent model referenced by each foreign key.
_PARENT_MODEL_BY_KEY = {
    "product_id": "stg_products",
    "user_id": "stg_users",
    "cart_id": "stg_carts",
}


def _build_assertions(
    model: str, key: str = "", filled: str = "", known: str = ""
) -> list[Assertion]:
    """Build a model's assertions from space-separated column names.

    ``key`` columns must be non-null and unique, ``filled`` columns must be non-null, and ``known``
    columns are foreign keys whose non-null values must exist in the parent model.
    """
    return [
        *(Assertion(model, column, "not_null") for column in f"{key} {filled}".split()),
        *(Assertion(model, column, "unique") for column in key.split()),
        *(
            Assertion(model, column, "relationships", _PARENT_MODEL_BY_KEY[column])
            for column in known.split()
        ),
    ]


ASSERTIONS = (
    *_build_assertions("stg_products", key="product_id"),
    *_build_assertions("stg_users", key="user_id", filled="email"),
    *_build_assertions("stg_carts", key="cart_id", filled="user_id", known="user_id"),
    *_build_assertions("stg_cart_items", known="cart_id product_id"),
    *_build_assertions(
        "int_cart_items_enriched",
        filled="cart_id line_number product_id",
        known="cart_id product_id user_id",
    ),
    *_build_assertions(
        "int_product_sales_summary", key="product_id", known="product_id"
    ),
    *_build_assertions("int_user_cart_summary", key="user_id", known="user_id"),
    *_build_assertions("fct_sales", filled="cart_id line_number product_id user_id"),
    *_build_assertions("dim_products", key="product_id"),
    *_build_assertions("dim_users", key="user_id", filled="email"),
    *_build_assertions("mart_product_performance", key="product_id"),
    *_build_assertions("mart_customer_performance", key="user_id"),
    *_build_assertions(
        "mart_inventory_risk", key="product_id", filled="inventory_risk_level"
    ),
)


def evaluate_assertions(
    models: Mapping[str, DataFrame] | Models,
    assertions: Sequence[Assertion] = ASSERTIONS,
) -> DataFrame:
    """Return one row per assertion with its ``failures`` count and ``status``.

    Each model is scanned once and all assertions share one shuffle, which counts the rows per
    column value in each model. Nulls, duplicates and orphaned keys are derived from those counts.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    models_by_column: dict[str, list[str]] = {}
    compared_columns = set()
    for assertion in assertions:
        for model in filter(None, (assertion.model, assertion.parent)):
            if model not in models_by_column.setdefault(assertion.column, []):
                models_by_column[assertion.column].append(model)
            if assertion.check != "not_null":
                compared_columns.add((model, assertion.column))

    model_names = dict.fromkeys(
        model for names in models_by_column.values() for model in names
    )
    values = union_by_name(
        _unpivot_checked_columns(name, models[name], models_by_column, compared_columns)
        for name in model_names
    )
    model_indices = range(max(map(len, models_by_column.values())))
    counts = aggregate_by(
        values,
        "field",
        "number",
        "text",
        **{f"in_{i}": f"count_if(slot = {i})" for i in model_indices},
    )
    result_exprs = [
        f"""struct(
            '{LAYER_OF.get(assertion.model, "other")}' AS layer, '{assertion.model}' AS model_name,
            '{assertion.column}' AS column_name, '{assertion.check}' AS check_name,
            coalesce({_build_failure_count_expr(assertion, models_by_column)}, 0) AS failures)"""
        for assertion in assertions
    ]
    report = counts.selectExpr(f"array({', '.join(result_exprs)}) AS all").selectExpr(
        "inline(all)"
    )
    return with_columns(report, status="IF(failures = 0, 'pass', 'fail')")


def _unpivot_checked_columns(
    model: str,
    df: DataFrame,
    models_by_column: dict[str, list[str]],
    compared_columns: set[tuple[str, str]],
) -> DataFrame:
    """Unpivot a model's checked columns, keeping only nulls where ``not_null`` is the sole check."""
    dtypes = dict(df.dtypes)
    stack_rows = []
    for column_index, (column, model_names) in enumerate(models_by_column.items()):
        if model in model_names:
            is_integer = dtypes[column] in ("int", "bigint")
            number_expr, text_expr = (
                (column, "NULL") if is_integer else ("NULL", column)
            )
            filter_expr = (
                "true" if (model, column) in compared_columns else f"{column} IS NULL"
            )
            model_index = model_names.index(model)
            stack_rows.append(
                f"{column_index}, {model_index}, bigint({number_expr}), string({text_expr}), {filter_expr}"
            )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (field, slot, number, text, needed)"
    return df.selectExpr(stack_expr).filter("needed")


def _build_failure_count_expr(
    assertion: Assertion, models_by_column: dict[str, list[str]]
) -> str:
    model_names = models_by_column[assertion.column]
    count_column = f"in_{model_names.index(assertion.model)}"
    is_null = "(number IS NULL AND text IS NULL)"
    if assertion.check == "not_null":
        weight, is_violation = count_column, is_null
    elif assertion.check == "unique":
        weight = "1"
        is_violation = f"NOT {is_null} AND {count_column} > 1"
    elif assertion.check == "relationships":
        weight = count_column
        is_violation = f"NOT {is_null} AND in_{model_names.index(assertion.parent)} = 0"
    else:
        raise ValueError(f"unknown check {assertion.check}")
    column_index = list(models_by_column).index(assertion.column)
    return f"sum({weight}) FILTER (WHERE field = {column_index} AND {is_violation})"


@dataclass(frozen=True)
class SuiteResult:
    """The stored report and failed assertion count for a suite run."""

    report: DataFrame
    failed: int

    @property
    def ok(self) -> bool:
        return self.failed == 0


def run_suite(shop: Shop, models: Mapping[str, DataFrame] | None = None) -> SuiteResult:
    """Run all assertions, on prebuilt models if given, and write the report to the warehouse."""
    report = shop.warehouse.replace(
        REPORT_TABLE, evaluate_assertions(models or Models(shop))
    )
    failed_count = report.filter("status = 'fail'").count()
    if failed_count:
        logger.warning("%d of %d assertions failed", failed_count, len(ASSERTIONS))
    return SuiteResult(report, failed_count)


def quality_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run and report all key and relationship assertions without stopping on failures."""
    return run_suite(Shop(spark, data_dir, warehouse_dir)).report
