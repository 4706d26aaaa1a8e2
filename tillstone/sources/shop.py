"""Read the shop's tables from their current locations using their declared schemas."""

from __future__ import annotations

import threading
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.relational import create_empty_df, union_by_name
from tillstone.schemas import (
    AUDIT_LOG,
    CARTS,
    LANDED_LOG_SCHEMA,
    LINES,
    PRODUCTS,
    RAW_TABLES,
    TABLE_SCHEMAS,
    USERS,
)
from tillstone.session import prepare, run_concurrently
from tillstone.sources.catalog import follow_changes
from tillstone.sources.scratch import new_scratch_path
from tillstone.sources.warehouse import (
    Warehouse,
    get_landing_path,
    drop_internal_columns,
)

# Progress marker for the log_id up to which the cleaned log supersedes the landed log rows.
LOG_CLEANUP_WATERMARK = "log_cleaned_to"


class Shop:
    """A job's input and output locations.

    ``data_dir`` either holds each table as ``<name>.parquet`` (a file or a folder) or is itself a
    warehouse. Jobs write to ``warehouse_dir``, which defaults to an empty temporary warehouse that
    lasts until the application exits. A raw table is read from the warehouse once it exists there,
    so the copy in ``data_dir`` is only its initial state. Landed pages are read from both.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = prepare(spark)
        self.is_dry_run = not warehouse_dir
        self._input = Warehouse(spark, data_dir)
        self._output = (
            Warehouse(spark, warehouse_dir, follow_changes) if warehouse_dir else None
        )
        if self._output and self._output.folder.qualified(
            "."
        ) == self._input.folder.qualified("."):
            self._input = self._output
        self._output_lock = threading.Lock()
        self._settled: dict[str, DataFrame] = {}

    @property
    def warehouse(self) -> Warehouse:
        with self._output_lock:
            if self._output is None:
                self._output = Warehouse(
                    self.spark, new_scratch_path(self.spark, "warehouse")
                )
        return self._output

    @property
    def _places(self) -> list[Warehouse]:
        return [
            warehouse
            for warehouse in dict.fromkeys([self._output, self._input])
            if warehouse
        ]

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS.name)

    @property
    def users(self) -> DataFrame:
        return self.table(USERS.name)

    @property
    def carts(self) -> DataFrame:
        return self.table(CARTS.name)

    @property
    def lines(self) -> DataFrame:
        return self.table(LINES.name)

    @property
    def audit_log(self) -> DataFrame:
        return self.table(AUDIT_LOG)

    def settled(self) -> Shop:
        """Return a copy with upserts resolved once, for repeated read-only use of raw tables."""
        merged_tables = {
            name: stored
            for name, table in RAW_TABLES.items()
            if name not in self._settled
            and (stored := self.warehouse.tables().get(table.stored_as))
            and stored.merged
            and len(stored.folders) > 1
        }
        tasks = (
            partial(self.warehouse.settle, stored) for stored in merged_tables.values()
        )
        shop = copy(self)
        shop._settled = self._settled | dict(
            zip(merged_tables, run_concurrently(self.spark, *tasks))
        )
        return shop

    def place_of(self, name: str) -> Warehouse:
        """Return the warehouse that holds the current rows of a raw table."""
        return (
            self._output
            if self._output and self._output.has(f"raw.{name}")
            else self._input
        )

    def table(
        self, name: str, missing_ok: bool = False, hidden: bool = False
    ) -> DataFrame:
        """Return the current rows of a raw or landed table.

        ``missing_ok`` treats a missing table as empty, as needed for an initial load. ``hidden``
        includes the table's internal columns, if any.
        """
        if name in self._settled:
            return (
                self._settled[name]
                if hidden
                else drop_internal_columns(self._settled[name])
            )
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        input_path = f"{name}.parquet"
        warehouses = [] if name in RAW_TABLES else self._places_with_landed(name)
        if warehouses and name == AUDIT_LOG:
            return self._log_of(warehouses[0])
        paths = [
            warehouse.folder.path(get_landing_path(name)) for warehouse in warehouses
        ]
        if not paths and (warehouse := self.place_of(name)).has(f"raw.{name}"):
            return warehouse.read(f"raw.{name}", hidden=hidden)
        if not (paths or missing_ok) or self._input.folder.exists(input_path):
            paths.append(self._input.folder.path(input_path))
        if not paths:
            return create_empty_df(self.spark, TABLE_SCHEMAS[name])
        return union_by_name([reader.parquet(path) for path in paths])

    def _places_with_landed(self, name: str) -> list[Warehouse]:
        return [
            warehouse
            for warehouse in self._places
            if warehouse.folder.exists(get_landing_path(name))
        ]

    def _log_of(self, warehouse: Warehouse) -> DataFrame:
        """Return the cleaned audit log plus the rows that landed after the cleanup watermark."""
        folder = warehouse.folder.path(get_landing_path(AUDIT_LOG))
        landed_df = drop_internal_columns(
            self.spark.read.schema(LANDED_LOG_SCHEMA).parquet(folder)
        )
        if (watermark := warehouse.progress(LOG_CLEANUP_WATERMARK)) is None:
            return landed_df
        cleaned_df = warehouse.read(f"raw.{AUDIT_LOG}").filter(f"log_id <= {watermark}")
        return cleaned_df.unionByName(landed_df.filter(f"log_id > {watermark}"))

    def stream(self, name: str, **options: str) -> DataFrame:
        """Stream a table's files as they land in the data folder or the warehouse."""
        input_path = f"{name}.parquet"
        schema = TABLE_SCHEMAS[name]
        input_exists = self._input.folder.exists(input_path)
        if name in RAW_TABLES and not input_exists:
            raise FileNotFoundError(
                f"{name} can only be streamed from files that land in {input_path}"
            )
        if name == AUDIT_LOG:
            schema = LANDED_LOG_SCHEMA
        streams = []
        for warehouse in [self._input] if self.is_dry_run else self._places:
            # A glob pattern can refer to a single file, or to a folder that does not exist yet.
            paths = (
                [input_path, get_landing_path(name)]
                if warehouse is self._input
                else [get_landing_path(name)]
            )
            reader = self.spark.readStream.schema(schema).options(**options)
            stream_df = reader.parquet(warehouse.folder.path(f"{{{','.join(paths)}}}"))
            if name == AUDIT_LOG and (input_exists or warehouse is not self._input):
                # Skip the rows that seeded the warehouse's log; they are read from the data folder.
                stream_df = stream_df.filter("_inherited IS NULL")
            streams.append(drop_internal_columns(stream_df))
        return union_by_name(streams)
