"""Register a warehouse's layers in the Spark catalog for other sessions and tools."""

from __future__ import annotations

from functools import partial

from tillstone.models.lineage import LAYERS, build_view_definitions
from tillstone.schemas import RAW_TABLES
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Catalog, build_current_rows_sql
from tillstone.sources.shop import Shop


def register_layers(
    shop: Shop, prefix: str | None = None, as_written: bool = False
) -> None:
    """Register a built warehouse's ``raw``, ``staging``, ``intermediate`` and ``marts`` schemas.

    Marts are external tables and the rest are views, so no data is copied. After registration,
    every job that writes a raw table or replaces a mart also updates its catalog entry. The schema
    name ``prefix`` namespaces multiple warehouses and is persisted for later calls.
    """
    catalog = Catalog(shop.warehouse)
    catalog.claim(("raw", *LAYERS), prefix)
    views = {
        "raw": {
            name: build_current_rows_sql(shop.place_of(name), table)
            for name, table in RAW_TABLES.items()
        },
        **build_view_definitions(
            catalog.schema("raw"), catalog.schema("staging"), as_written
        ),
    }
    for layer, definitions in views.items():
        tasks = (
            partial(catalog.define_view, layer, *view) for view in definitions.items()
        )
        run_concurrently(shop.spark, *tasks)
    run_concurrently(
        shop.spark, *(partial(catalog.point_table, "marts", m) for m in LAYERS["marts"])
    )
