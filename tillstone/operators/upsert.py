"""Key-based deduplication, upserts and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstone.operators.positions import (
    is_file_scan,
    with_positions,
    exclude_positions,
)
from tillstone.operators.relational import with_columns, aggregate_by


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **overrides: str
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, including nulls.

    ``overrides`` maps columns to aggregate expressions to use instead of the latest value. Rows are
    partially aggregated before the shuffle, so a skewed key shuffles only one row per task.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in overrides
    ]
    latest_expr = (
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
    )
    grouped = aggregate_by(df, *keys, _last=latest_expr, **overrides)
    columns = dict.fromkeys([*df.columns, *overrides])
    return grouped.selectExpr(
        *(f"_last.{name}" if name in value_columns else name for name in columns)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    by_position: bool = False,
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted. ``changes`` must have one row per key.

    Columns in ``preserve`` keep their existing value, even if null. No rows are deleted. Only the
    changed keys are joined to the target. If ``changes`` is materialized, Spark knows its size and
    broadcasts a small batch instead of shuffling the target. With ``by_position``, the matched rows
    of a Parquet scan are located eagerly, which avoids shuffling the target for large batches too.
    """
    keys = list(keys)
    if by_position and is_file_scan(target):
        positioned = with_positions(target)
        unchanged = exclude_positions(
            positioned, positioned.join(changes, keys, "left_semi")
        )
    else:
        unchanged = target.join(changes.select(*keys), keys, "left_anti")
    if preserve:
        existing = target.selectExpr(*keys, f"struct({', '.join(preserve)}) AS _stored")
        matched = existing.join(changes.select(*keys), keys, "left_semi")
        preserve_exprs = {
            name: f"IF(_stored IS NULL, {name}, _stored.{name})" for name in preserve
        }
        changes = with_columns(changes.join(matched, keys, "left"), **preserve_exprs)
    return unchanged.selectExpr(*target.columns).union(
        changes.selectExpr(*target.columns)
    )


def get_changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``after`` that are new or differ in any column, with their ``change_type``."""
    values_expr = (
        f"struct({', '.join(name for name in after.columns if name not in keys)})"
    )
    joined = after.join(
        before.selectExpr(*keys, f"{values_expr} AS _before"), list(keys), "left"
    )
    return joined.filter(f"NOT (_before <=> {values_expr})").selectExpr(
        *after.columns, "IF(_before IS NULL, 'insert', 'update') AS change_type"
    )
