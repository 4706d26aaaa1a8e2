"""Deterministic train/test split for evaluating models on unseen data."""

from __future__ import annotations

HOLD_OUT_EVERY = 5


def is_holdout(key: str, modulus: int | None) -> str:
    """Return a SQL predicate for the test set: ids divisible by ``modulus``; false for 0 or None."""
    return f"({key} % {modulus} = 0)" if modulus else "false"
