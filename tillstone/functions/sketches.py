"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

# 2^14 buckets: at most 16 KB per sketch, with a standard error of about 0.8%.
LOG_BUCKETS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate a group's non-null values into a HyperLogLog sketch."""
    return f"hll_sketch_agg({value}, {LOG_BUCKETS})"


def distinct_estimate(value: str) -> str:
    """Estimate the number of distinct non-null values in a group; 0 if there are none."""
    return f"hll_sketch_estimate({distinct_sketch(value)})"
