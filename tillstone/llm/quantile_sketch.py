"""A mergeable quantile sketch stored as table rows, with DDSketch-style logarithmic buckets.

A sketch is a set of ``(bucket, n)`` rows. Merging sums the counts, so it is exact, supports
map-side aggregation and does not depend on row order or partitioning. Sketches of separate
crawls can be stored and merged later. The quantile error is at most ``ACCURACY * (value + UNIT)``,
and values up to a billion need fewer than 1,400 buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.operators.relational import with_columns, aggregate_by

ACCURACY = 0.01
UNIT = 0.001
_LOG_BUCKET_WIDTH = 2 * math.log1p(ACCURACY)


def build_sketches(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Build one sketch of a numeric column per group, ignoring null and negative values."""
    bucket_expr = f"int(round(log1p({value_col} / {UNIT}D) / {_LOG_BUCKET_WIDTH}D))"
    return aggregate_by(
        with_columns(df.filter(f"{value_col} >= 0"), bucket=bucket_expr),
        *keys,
        "bucket",
        n="count(*)",
    )


def merge(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by the given grouping keys."""
    return aggregate_by(sketches, *keys, "bucket", n="sum(n)")


def estimate_quantiles(
    sketches: DataFrame, *keys: str, **quantiles: float
) -> DataFrame:
    """Return each group's count ``n`` and the quantiles requested as ``name=probability``."""
    window = Window.partitionBy(*keys)
    cumulative_df = merge(sketches, *keys).withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    quantile_exprs = {
        name: f"expm1(min(IF(reached >= {probability}D * total, bucket, NULL)) * {_LOG_BUCKET_WIDTH}D) * {UNIT}D"
        for name, probability in quantiles.items()
    }
    return aggregate_by(cumulative_df, *keys, n="sum(n)", **quantile_exprs)
