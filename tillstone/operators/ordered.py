"""Skew-resistant running aggregates and lag/lead lookups within a key.

A window partitioned by a key sorts all of that key's rows in a single task. These operators split
the ordered rows into slices of bounded size instead. One window runs within each slice, and a
second runs over partial aggregates (one row per key and slice) to propagate values across slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.sources.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over each row's preceding rows, or its following rows if ``backwards``.

    The SQL templates define the window function, the partial aggregate per slice, and how to
    combine the result from the row's own slice (``near``) with that from other slices (``far``).
    """

    value: str
    window: str
    summary: str
    combine: str
    backwards: bool = False


def sum_before(expr: str) -> RunningAggregate:
    """Sum ``expr`` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        expr, "sum({value})", "sum({value})", "coalesce({near}, 0) + coalesce({far}, 0)"
    )


def max_before(expr: str) -> RunningAggregate:
    """Take the maximum of ``expr`` over the preceding rows."""
    return RunningAggregate(
        expr, "max({value})", "max({value})", "greatest({near}, {far})"
    )


def last_before(expr: str) -> RunningAggregate:
    """Take the last non-null value of ``expr`` in the preceding rows."""
    summary = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        expr, "last({value}, true)", summary, "coalesce({near}, {far})"
    )


def first_after(expr: str) -> RunningAggregate:
    """Take the first non-null value of ``expr`` in the following rows."""
    summary = "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        expr, "last({value}, true)", summary, "coalesce({near}, {far})", backwards=True
    )


def assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows evenly by (keys, order) and add the partition id as ``SLICE_COLUMN``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    Input that already has the column is returned unchanged: callers may supply any slice id that
    is non-decreasing in sort order and bounds the number of rows per key and slice.
    """
    if SLICE_COLUMN in rows.columns:
        return rows
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **carries: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed within each key in ascending ``order``.

    The order must have no ties within a key; nulls sort first. Null keys form their own group, and
    empty ``keys`` treats the whole table as one group. The result keeps ``SLICE_COLUMN``, so later
    scans in the same order can reuse the slices.
    """
    rows = assign_range_slices(rows, keys, order)
    sort_key = f"struct({', '.join(order)})"
    partial_aggs = {}
    offset_exprs = {}
    output_exprs = {}
    for name, agg in carries.items():
        offset_col = f"_far_{name}"
        partial_aggs[offset_col] = agg.summary.format(
            value=agg.value, position=sort_key
        )
        offset_exprs[offset_col] = agg.window.format(
            value=offset_col
        ) + _build_preceding_window(keys, [SLICE_COLUMN], agg.backwards)
        local_expr = agg.window.format(value=agg.value)
        local_expr += _build_preceding_window(
            [*keys, SLICE_COLUMN], order, agg.backwards
        )
        output_exprs[name] = agg.combine.format(near=local_expr, far=offset_col)
    offsets = with_columns(
        aggregate_by(rows, *keys, SLICE_COLUMN, **partial_aggs), **offset_exprs
    )
    return with_columns(
        _join_slice_offsets(rows, offsets, keys, list(offset_exprs)), **output_exprs
    ).drop(*offset_exprs)


def scan_short_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **carries: RunningAggregate,
) -> DataFrame:
    """Compute :func:`scan` with plain windows, for keys already known to have few enough rows."""
    output_exprs = {}
    for name, agg in carries.items():
        local_expr = agg.window.format(value=agg.value) + _build_preceding_window(
            keys, order, agg.backwards
        )
        output_exprs[name] = agg.combine.format(near=local_expr, far="NULL")
    return with_columns(rows, **output_exprs)


def trailing(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    expr: str,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the previous ``window_size`` values of a non-nullable ``expr``, oldest first."""
    rows = assign_range_slices(rows, keys, order)
    slice_keys = [*keys, SLICE_COLUMN]
    reverse_rank = (
        f"row_number() OVER ({_build_window_spec(slice_keys, order, backwards=True)})"
    )
    slice_tails = aggregate_by(
        with_columns(rows, _from_end=reverse_rank).filter(
            f"_from_end <= {window_size}"
        ),
        *slice_keys,
        _far=f"sort_array(collect_list(struct(_from_end, {expr} AS value)), false).value",
    )
    preceding_slices = _build_preceding_window(keys, [SLICE_COLUMN], rows=window_size)
    preceding_tails = with_columns(
        slice_tails, _far=f"flatten(collect_list(_far){preceding_slices})"
    )
    local_expr = f"collect_list({expr}){_build_preceding_window(slice_keys, order, rows=window_size)}"
    joined = with_columns(
        _join_slice_offsets(rows, preceding_tails, keys, ["_far"]), _near=local_expr
    )
    trailing_expr = f"reverse(slice(reverse(concat(coalesce(_far, array()), _near)), 1, {window_size}))"
    return with_columns(joined, **{output_col: trailing_expr}).drop("_far", "_near")


def _build_window_spec(
    partition_cols: Sequence[str], order: Sequence[str], backwards: bool
) -> str:
    direction = " DESC NULLS LAST" if backwards else ""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(column + direction for column in order)}"


def _build_preceding_window(
    partition_cols: Sequence[str],
    order: Sequence[str],
    backwards=False,
    rows: int | str = "UNBOUNDED",
) -> str:
    frame = f"ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING"
    return f" OVER ({_build_window_spec(partition_cols, order, backwards)} {frame})"


def _join_slice_offsets(
    rows: DataFrame, offsets: DataFrame, keys: Sequence[str], offset_cols: list[str]
) -> DataFrame:
    """Left join the values propagated from other slices. Only keys that span slices can match."""
    join_keys = [*keys, SLICE_COLUMN]
    non_null_offsets = offsets.filter(
        " OR ".join(f"{column} IS NOT NULL" for column in offset_cols)
    )
    non_null_offsets = non_null_offsets.selectExpr(
        *(f"{name} AS _to_{name}" for name in join_keys), *offset_cols
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _to_{name}" for name in join_keys)
    )
    return rows.join(non_null_offsets, join_condition, "left").drop(
        *(f"_to_{name}" for name in join_keys)
    )
