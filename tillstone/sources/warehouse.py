"""File-based table storage with atomic multi-table commits.

Spark cannot overwrite a Parquet folder that it is reading, and a failed overwrite loses the data.
Every write therefore goes to a new folder, and a versioned manifest, written last, lists the
folders that make up each table. Until that manifest exists, readers see the previous version.

Pages and the audit log are append-only. They are kept in plain landing folders for streaming reads.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstone.operators.positions import with_positions, exclude_positions
from tillstone.operators.relational import (
    filter_by_keys,
    with_columns,
    union_by_name,
    aggregate_by,
)
from tillstone.operators.upsert import upsert
from tillstone.session import run_concurrently
from tillstone.sources.files import Folder
from tillstone.sources.scratch import COMPACT_CODEC

MANIFESTS_DIR = "_manifests"
# Compaction runs when a table has more than this many folders of similar size.
MAX_FOLDERS = 8

_PARTITION_PATTERN = re.compile(r"/[^/]*=.*")
_commit_lock = threading.Lock()


@dataclass(frozen=True)
class Output:
    """A DataFrame and its write options.

    With ``json_schema``, ``rows`` is a single text column of JSON lines, read back with that
    schema. JSON files may be ``gzipped``. Files are sorted by ``keys`` to enable data skipping on
    selective key lookups.
    """

    rows: DataFrame
    partition_by: tuple[str, ...] = ()
    json_schema: StructType | None = None
    keys: tuple[str, ...] = ()
    gzipped: bool = False


class StoredTable(NamedTuple):
    """A table's data folders, oldest first. If ``merged``, reads return the latest row per key."""

    folders: list[str]
    sizes: list[int]
    format: str
    schema: dict
    keys: list[str]
    merged: bool = False

    def part(self, start: int, end: int | None = None) -> StoredTable:
        return self._replace(
            folders=self.folders[start:end], sizes=self.sizes[start:end]
        )

    def after(self, previous: StoredTable) -> StoredTable:
        return self._replace(
            folders=previous.folders + self.folders, sizes=previous.sizes + self.sizes
        )


# Callables are evaluated at write time, concurrently with the other table writes.
Content = (
    DataFrame | Output | StoredTable | Callable[[], DataFrame | Output | StoredTable]
)
Outputs = Mapping[str, Content]


def get_landing_path(table: str) -> str:
    """Return a table's landing folder, relative to the warehouse root."""
    return f"landing/{table.removeprefix('raw.')}"


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop the internal columns, whose names start with an underscore."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


class Warehouse:
    """A set of tables named ``layer.table`` under one root location.

    Only one job at a time may write a given table. Multiple applications may share a warehouse only
    on a file system where rename fails if the target exists, such as HDFS. ``on_change`` is called
    with the warehouse and the names of the newly published tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_change: Callable[
            [Warehouse, Collection[str]], None
        ] = lambda warehouse, tables: None,
    ):
        self.spark = spark
        self._on_change = on_change
        self.folder = Folder(spark, location)
        self._latest = {"version": 0, "tables": {}, "progress": {}}

    def tables(self) -> dict[str, StoredTable]:
        """Return the currently published tables by name."""
        return _parse_manifest_tables(self._manifest())

    def has(self, table: str) -> bool:
        return table in self.tables()

    def version(self) -> int:
        """Return the current manifest version, which increments on every commit."""
        return self._manifest()["version"]

    def progress(self, name: str) -> Any:
        """Return the latest JSON value of a progress marker, or None if it is not set."""
        return self._manifest()["progress"].get(name)

    def note(self, name: str, value: Any) -> None:
        """Commit a progress marker without changing any table."""
        self._commit(lambda tables: None, {name: value})

    def read(
        self, table: str, only: DataFrame | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read a table's current snapshot. Later writes do not affect the returned DataFrame.

        ``only`` filters the scan to the given values of the table's leading key columns. ``hidden``
        includes the internal columns, which a job that rewrites the table must preserve.
        """
        tables = self.tables()
        if table not in tables:
            raise KeyError(f"no table {table} in {self.folder.location}")
        df = self.scan(tables[table], only)
        return df if hidden else drop_internal_columns(df)

    def replace(self, table: str, content: DataFrame | Output) -> DataFrame:
        """Overwrite a single table and read it back."""
        self.publish(replace={table: content})
        return self.read(table)

    def publish(
        self,
        replace: Outputs | None = None,
        append: Outputs | None = None,
        merge: Outputs | None = None,
        land: Outputs | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Write the given tables, then commit them atomically with the progress markers.

        ``merge`` rows must be unique per key and are upserted without rewriting the table. Missing
        tables are created. ``land`` rows become visible just before the commit, so a job that is
        retried after an interruption may find them already present.
        """
        replace, merge, land = replace or {}, merge or {}, land or {}
        staged = self._write_all({**replace, **(append or {}), **merge, **land})
        for table in land:
            with _commit_lock:
                self.folder.move_files(
                    *staged.pop(table).folders, get_landing_path(table)
                )

        def apply_changes(tables: dict[str, StoredTable]) -> None:
            for table, stored in staged.items():
                stored = stored._replace(merged=table in merge)
                is_incremental = table in tables and table not in replace
                tables[table] = (
                    stored.after(tables[table]) if is_incremental else stored
                )

        tables = self._commit(apply_changes, progress)
        for table in staged:
            self._compact(table, tables[table])
        self._on_change(self, staged)

    def create_missing(self, outputs: Outputs) -> None:
        """Create tables with their initial rows, skipping any that already exist."""
        existing = self.tables()
        staged = self._write_all(
            {name: outputs[name] for name in outputs if name not in existing}
        )
        if staged:
            self._commit(lambda tables: tables.update(staged | tables))
            self._on_change(self, staged)

    def write(self, table: str, content: Content) -> StoredTable:
        """Stage rows in a new folder, which is not visible to readers until it is published."""
        content = content() if callable(content) else content
        if isinstance(content, StoredTable):
            return content
        output = content if isinstance(content, Output) else Output(content)
        folder = f"{table.replace('.', '/')}/{uuid.uuid4().hex}"
        is_json = output.json_schema is not None
        df = (
            output.rows.sortWithinPartitions(*output.keys)
            if output.keys
            else output.rows
        )
        codec = ("gzip" if output.gzipped else "none") if is_json else COMPACT_CODEC
        writer = df.write.format("text" if is_json else "parquet").option(
            "compression", codec
        )
        writer.partitionBy(*output.partition_by).save(self.folder.path(folder))
        return StoredTable(
            [folder],
            [self.folder.size(folder)],
            "json" if is_json else "parquet",
            (output.json_schema if is_json else output.rows.schema).jsonValue(),
            list(output.keys),
        )

    def partition(
        self, staged: StoredTable, name: str, schema: StructType
    ) -> StoredTable:
        """Return one ``column=value`` partition of a staged write, to publish as its own table."""
        folder = f"{staged.folders[0]}/{name}"
        self.folder.create_folder(folder)
        return staged._replace(
            folders=[folder],
            sizes=[self.folder.size(folder)],
            schema=schema.jsonValue(),
        )

    def scan(self, stored: StoredTable, only: DataFrame | None = None) -> DataFrame:
        """Read a staged or published table, applying any upserts at read time."""
        if not stored.merged or len(stored.folders) == 1:
            schema = StructType.fromJson(stored.schema)
            reader = (
                self.spark.read.format(stored.format)
                .schema(schema)
                .option("mode", "FAILFAST")
            )
            df = reader.load([self.folder.path(name) for name in stored.folders])
            df = df if df.columns == schema.names else df.select(*schema.names)
            return df if only is None else filter_by_keys(df, only)
        folder_dfs = [
            with_columns(self.scan(stored.part(i, i + 1)), _folder=str(i))
            for i in range(len(stored.folders))
        ]
        if only is not None:
            return _get_latest_records(
                filter_by_keys(union_by_name(folder_dfs), only), stored.keys
            ).drop("_folder")
        changes_df = union_by_name(folder_dfs[1:])
        if len(folder_dfs) > 2:
            changes_df = _get_latest_records(changes_df, stored.keys)
        return upsert(folder_dfs[0], changes_df, stored.keys).drop("_folder")

    def settle(self, stored: StoredTable) -> DataFrame:
        """Read a merged table like :meth:`scan`, but find superseded rows eagerly for reuse."""
        folder_dfs = [
            with_columns(
                with_positions(self.scan(stored.part(i, i + 1))), _folder=str(i)
            )
            for i in range(len(stored.folders))
        ]
        newer_keys_df = union_by_name(folder_dfs[1:]).selectExpr(
            *stored.keys, "_folder AS _later"
        )
        older_df = union_by_name(folder_dfs[:-1])
        superseded_df = older_df.join(newer_keys_df, stored.keys).filter(
            "_folder < _later"
        )
        current_df = exclude_positions(older_df, superseded_df).drop("_folder")
        return current_df.union(folder_dfs[-1].select(current_df.columns))

    def superseded(self) -> list[str]:
        """List folders from old versions and failed writes, for a retention policy to delete.

        The warehouse never deletes them itself, because an active reader may still need them.
        Call this only while no job is writing, and do not delete the manifests.
        """
        published = (
            name for stored in self.tables().values() for name in stored.folders
        )
        referenced = {_PARTITION_PATTERN.sub("", name) for name in published}
        table_roots = sorted({name.rpartition("/")[0] for name in referenced})
        folders = [
            f"{root}/{version}"
            for root in table_roots
            for version in self.folder.names(root)
        ]
        return [self.folder.path(name) for name in folders if name not in referenced]

    def _write_all(self, outputs: Outputs) -> dict[str, StoredTable]:
        writes = (
            partial(self.write, table, content) for table, content in outputs.items()
        )
        return dict(zip(outputs, run_concurrently(self.spark, *writes), strict=True))

    def _compact(self, table: str, stored: StoredTable) -> None:
        """Rewrite recent folders into one using size-tiered compaction.

        A folder is eligible only once the combined size of the newer folders reaches its own. Each
        row is thus rewritten O(log n) times, and deltas are compacted before outgrowing the table.
        """
        sizes = stored.sizes
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(sizes) - start > MAX_FOLDERS:
            df = self.scan(stored.part(start))
            df = df.repartitionByRange(*stored.keys) if stored.keys else df
            compacted = self.write(table, Output(df, keys=stored.keys))._replace(
                merged=stored.merged
            )
            self._commit(
                lambda tables: tables.update(
                    {table: compacted.after(stored.part(0, start))}
                )
            )

    def _commit(
        self,
        update_fn: Callable[[dict[str, StoredTable]], None],
        progress: Mapping | None = None,
    ) -> dict[str, StoredTable]:
        """Write the next manifest, retrying if another process commits that version first."""
        while True:
            with _commit_lock, suppress(FileExistsError):
                old_manifest = self._manifest()
                tables = _parse_manifest_tables(old_manifest)
                update_fn(tables)
                new_manifest = {
                    "version": old_manifest["version"] + 1,
                    "tables": {
                        name: stored._asdict() for name, stored in tables.items()
                    },
                    "progress": {**old_manifest["progress"], **(progress or {})},
                }
                self.folder.create_text(
                    _get_manifest_path(new_manifest["version"]),
                    json.dumps(new_manifest),
                )
                self._latest = new_manifest
                return tables

    def _manifest(self) -> dict:
        """Return the latest manifest, using exponential search to avoid a directory listing."""
        latest = self._latest
        version, step = latest["version"], 1
        while step:
            if self.folder.exists(_get_manifest_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version != latest["version"]:
            latest = self._latest = json.loads(
                self.folder.read_text(_get_manifest_path(version))
            )
        return latest


def _get_latest_records(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's latest row by ``_folder``, aggregating per column to allow pruning."""
    aggregates = {
        name: f"max_by(`{name}`, _folder)" for name in df.columns if name not in keys
    }
    return aggregate_by(df, *keys, **aggregates).select(df.columns)


def _parse_manifest_tables(manifest: dict) -> dict[str, StoredTable]:
    return {name: StoredTable(**entry) for name, entry in manifest["tables"].items()}


def _get_manifest_path(version: int) -> str:
    return f"{MANIFESTS_DIR}/{version:012d}.json"
