"""Exact decimal aggregates."""

from __future__ import annotations

from tillstone.schemas import MONEY_SUM


def to_money(value: str) -> str:
    """Cast a value to the decimal type used for all monetary totals."""
    return f"CAST({value} AS {MONEY_SUM})"


def money_sum(value: str) -> str:
    """Sum a monetary amount, returning null if there are no non-null values."""
    return to_money(f"sum({value})")


def money_sum_or_zero(value: str) -> str:
    """Sum a monetary amount, returning 0 if there are no non-null values."""
    return to_money(f"coalesce(sum({value}), 0)")


def exact_mean(total: str, count: str, data_type: str) -> str:
    """Return ``total / count`` rounded to the scale of ``data_type``, with ties away from zero.

    The result is null if there are no values. ``avg`` would round the mean to six decimal places
    first, which can cause a double-rounding error.
    """
    return f"CAST(try_divide({to_money(total)}, {count}) AS {data_type})"
