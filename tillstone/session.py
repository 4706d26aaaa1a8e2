"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import io
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from importlib.resources import files
from threading import Lock
from typing import Any
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillstone.sources.files import Folder
from tillstone.sources.scratch import get_run_folder

REQUIRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, a partition is considered skewed only above five times the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Shuffled JSON is expensive to parse for its size, so limit coalescing of small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # These three cut planning time: a refresh builds many plans and generates hundreds of classes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def prepare(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the required and extra settings to a session without overriding values already set."""
    for key, value in {**REQUIRED_SETTINGS, **(extra_settings or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, which may not have it installed."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package = files("tillstone")
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w") as archive:
            pending = [(package.name, package)]
            while pending:
                path, entry = pending.pop()
                if entry.is_dir():
                    pending += [
                        (f"{path}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif path.endswith(".py"):
                    archive.writestr(path, entry.read_bytes())
        folder = Folder(spark, get_run_folder(spark))
        folder.create_file("tillstone-modules.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.qualified("tillstone-modules.zip"))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for a standalone run. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return prepare(
        builder.config(map={**APPLICATION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so that their Spark tasks can overlap.

    Results are returned in input order. If an action fails, its exception is raised after the
    others finish.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
