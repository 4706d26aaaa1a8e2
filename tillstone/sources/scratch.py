"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstone.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet codec for rows with JSON payloads, which it compresses much better than the default codec.
COMPACT_CODEC = "zstd"

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_location(spark: SparkSession) -> str:
    """Return the checkpoint folder or, if none is set, a fallback that all executors can access."""
    location = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return location
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    spark_warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if spark_warehouse_dir.startswith(("file:", "/")):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return spark_warehouse_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when its scope or the application ends."""
    return f"{_scope.get() or get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder on shared storage, which is deleted on exit."""
    location = get_shared_location(spark)
    run_key = (spark.sparkContext.applicationId, location)
    if run_key not in _run_folders:
        _run_folders[run_key] = Folder(spark, location).create_temporary("tillstone")
    return _run_folders[run_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate results on exit. Required for long-running streams."""
    with Folder(spark, get_run_folder(spark)).borrow("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable per-query shuffle file cleanup in this context, unless the session already sets it.

    Without cleanup, shuffle files stay on executor disks until garbage collection removes them.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and return a scan of the result.

    This truncates the lineage. Unlike a checkpoint, the Parquet copy provides size statistics for
    join planning and supports column pruning.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, codec: str | None = None, **metrics: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect the named aggregate metrics in the same pass."""
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *aggregates), codec)
    return materialized_df, observation.get


class LoopState:
    """Materialized state of a loop. Only the latest iteration is kept, and is deleted on exit."""

    def __init__(self):
        self._held = ExitStack()

    def __enter__(self) -> LoopState:
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()

    def advance(self, rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
        """Run :func:`materialize_with_metrics`, then delete the previous iteration's output."""
        spark = rows.sparkSession
        with self._held.pop_all():
            folder = self._held.enter_context(
                Folder(spark, get_run_folder(spark)).borrow("pass")
            )
            token = _scope.set(folder)
            try:
                return materialize_with_metrics(rows, **metrics)
            finally:
                _scope.reset(token)
