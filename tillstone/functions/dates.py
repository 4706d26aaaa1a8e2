"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _floor_micros(timestamp: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_floor_micros(timestamp, HOUR_MICROS)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({_floor_micros(timestamp, DAY_MICROS)} DIV {DAY_MICROS}))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"
