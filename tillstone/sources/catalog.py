"""Register warehouse tables in the Spark catalog and keep them in sync with their current files.

Each catalog entry is updated in a single statement, and only after its table has been published,
so it stays readable even if a load or build fails.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import StructType

from tillstone.functions.text import literal
from tillstone.schemas import CARTS, LINES, PRODUCTS, USERS, RawTable
from tillstone.sources.warehouse import Warehouse

PREFIX_MARKER = "catalog_prefix"


class Catalog:
    """Manages one schema per warehouse layer. Schema comments identify the owning warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark

    @property
    def _comment(self) -> str:
        return f"The warehouse at {self._warehouse.folder.qualified('.')}"

    def schema(self, layer: str) -> str:
        return f"`{self._warehouse.progress(PREFIX_MARKER) or ''}{layer}`"

    def is_listed(self) -> bool:
        """Return whether the warehouse is registered in the catalog and still owns its schemas."""
        if self._warehouse.progress(PREFIX_MARKER) is None:
            return False
        catalog = self._spark.catalog
        raw = self.schema("raw")
        return (
            catalog.databaseExists(raw)
            and catalog.getDatabase(raw).description == self._comment
        )

    def claim(self, layers: Iterable[str], prefix: str | None = None) -> None:
        """Create or take ownership of each layer's schema. ``prefix`` defaults to the saved one."""
        saved_prefix = self._warehouse.progress(PREFIX_MARKER)
        if saved_prefix is None or prefix not in (None, saved_prefix):
            self._warehouse.note(PREFIX_MARKER, prefix or "")
        for schema in map(self.schema, layers):
            self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
            self._spark.sql(f"COMMENT ON SCHEMA {schema} IS {literal(self._comment)}")

    def define_view(self, layer: str, view: str, sql: str) -> None:
        name = f"{self.schema(layer)}.{view}"
        command = "ALTER" if self._spark.catalog.tableExists(name) else "CREATE"
        self._spark.sql(f"{command} VIEW {name} AS {sql}")

    def point_table(self, layer: str, table: str) -> None:
        """Create or update an external table over the folder of the table's last full write."""
        name = f"{self.schema(layer)}.{table}"
        catalog = self._spark.catalog
        stored = self._warehouse.tables()[f"{layer}.{table}"]
        location = self._warehouse.folder.qualified(stored.folders[0])
        if not catalog.tableExists(name):
            fields = [
                f
                for f in StructType.fromJson(stored.schema)
                if not f.name.startswith("_")
            ]
            catalog.createTable(name, location, stored.format, StructType(fields))
        elif catalog.getTable(name).tableType == "EXTERNAL":
            self._spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
        else:
            raise ValueError(
                f"{name} is taken; drop it or choose another catalog prefix"
            )


def follow_changes(warehouse: Warehouse, changed: Collection[str]) -> None:
    """Sync newly published raw tables and marts to the catalog, if the warehouse is registered."""
    # Update line items before cart headers so that readers never see a cart without its lines.
    raw_tables = [
        table for table in (PRODUCTS, USERS, LINES, CARTS) if table.stored_as in changed
    ]
    marts = [
        name.removeprefix("marts.") for name in changed if name.startswith("marts.")
    ]
    catalog = Catalog(warehouse)
    if not ((raw_tables or marts) and catalog.is_listed()):
        return
    for table in raw_tables:
        catalog.define_view("raw", table.name, build_current_rows_sql(warehouse, table))
    for mart in marts:
        if warehouse.spark.catalog.tableExists(f"{catalog.schema('marts')}.{mart}"):
            catalog.point_table("marts", mart)


def build_current_rows_sql(warehouse: Warehouse, table: RawTable) -> str:
    """Build a query that reads a raw table's current rows directly from its Parquet files."""
    stored = warehouse.tables().get(table.stored_as)
    folders = stored.folders if stored else [f"{table.name}.parquet"]
    base, *deltas = (
        f"parquet.`{warehouse.folder.qualified(folder)}`" for folder in folders
    )
    columns = ", ".join(table.columns)
    keys = ", ".join(table.keys)
    if not deltas:
        return f"SELECT {columns} FROM {base}"
    changes_sql = " UNION ALL ".join(
        f"SELECT {columns}, {i} AS _folder FROM {delta}"
        for i, delta in enumerate(deltas)
    )
    return f"""
        SELECT {columns} FROM {base} ANTI JOIN ({changes_sql}) USING ({keys})
        UNION ALL
        SELECT latest.* FROM (
            SELECT max_by(struct({columns}), _folder) AS latest
            FROM ({changes_sql}) GROUP BY {keys})"""
