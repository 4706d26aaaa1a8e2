"""Helpers for common DataFrame operations, with expressions passed as SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

RUN_LENGTH = 1024
KEY_RANGES = 32


def aggregate_by(rows: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by columns and compute aggregates, given as ``name="SQL expression"``."""
    aggregates = [
        F.expr(f"{measure} AS `{name}`") for name, measure in measures.items()
    ]
    return rows.groupBy(*keys).agg(*aggregates)


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as ``name="SQL expression"``."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def scalar_aggregate(rows: DataFrame, measure: str) -> Column:
    """Return a global aggregate as a scalar subquery, usable as a column in any DataFrame."""
    return rows.selectExpr(measure).scalar()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _get_input_files(rows: DataFrame):
    """Return a scan's input file paths as a JVM sequence, without copying them to Python."""
    array_seq = getattr(rows.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    return array_seq.unsafeWrapArray(rows._jdf.inputFiles())


def count_input_files(rows: DataFrame) -> int:
    """Return the number of input files in a scan."""
    return _get_input_files(rows).size()


def hash_input_files(rows: DataFrame) -> int:
    """Hash a scan's input file list for change detection."""
    return _get_input_files(rows).hashCode()


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the URL-encoded ``path`` of each input file in a scan, including empty files."""
    spark = rows.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths = spark._jsparkSession.createDataset(_get_input_files(rows), encoder)
    return DataFrame(paths.toDF(), spark).toDF("path")


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few input files across all cores before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if count_input_files(rows) * 2 <= parallelism
        else rows
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how="left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a summary grouped by those keys.

    Adaptive query execution broadcasts the summary if it is small at runtime, and otherwise splits
    the skewed partitions of ``rows``. Skew join optimization requires a shuffle directly under each
    side of the join, and a summary already partitioned by the keys would not get one.
    ``greatest(k, k)`` equals ``k``, but hides that partitioning from the planner.
    """
    return rows.join(
        with_columns(summary, **{k: f"greatest({k}, {k})" for k in keys}),
        list(keys),
        how,
    )


def filter_by_keys(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi join rows to ``lookup``, a materialized key table whose first column is an integer.

    A join alone would read every row, so the lookup values are also summarized as a few range
    predicates that let a Parquet scan skip row groups and pages. Values are bucketed on a log scale
    in steps of about 6%, giving at most 1,400 ranges before the closest ones are merged.
    """
    key = lookup.columns[0]
    bucketed = with_columns(
        lookup.dropna(subset=key),
        scale=f"floor(16 * signum({key}) * log1p(abs(double({key}))))",
    )
    ranges = sorted(
        row[1:]
        for row in aggregate_by(
            bucketed, "scale", low=f"min({key})", high=f"max({key})"
        ).collect()
    )
    if not ranges:
        return rows.limit(0)
    gaps = sorted(
        ((a[1], b[0]) for a, b in pairwise(ranges)), key=lambda gap: gap[0] - gap[1]
    )
    bounds = sorted([ranges[0][0], *chain(*gaps[: KEY_RANGES - 1]), ranges[-1][1]])
    range_predicate = " OR ".join(
        f"{key} >= {low} AND {key} <= {high}" for low, high in batched(bounds, 2)
    )
    return (
        rows.filter(range_predicate)
        .join(lookup, lookup.columns, "left_semi")
        .select(rows.columns)
    )


def top_n(rows: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1 in a leading ``place`` column.

    Each task keeps only its local top ``n`` rows, which avoids a full global sort.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def explode_range(
    rows: DataFrame, start: str, end: str, output_column: str
) -> DataFrame:
    """Repeat each row per integer from ``start`` to ``end`` inclusive, added as ``output_column``.

    Long ranges are split into chunks and rebalanced before being exploded, so no task has to hold
    an entire range.
    """
    chunks = rows.filter(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence(bigint({start}), bigint({end}), {RUN_LENGTH})) AS _run"
    )
    sequence_expr = f"sequence(_run, least(_run + {RUN_LENGTH - 1}, {end}))"
    return (
        chunks.hint("rebalance")
        .selectExpr("*", f"explode({sequence_expr}) AS {output_column}")
        .drop("_run")
    )
