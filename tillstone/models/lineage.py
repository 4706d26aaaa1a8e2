"""Model lineage: dependencies between the models and on the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tillstone.models import intermediate, marts, staging
from tillstone.schemas import CARTS, LINES, PRODUCTS, USERS
from tillstone.sources.shop import Shop

LAYERS = {
    "staging": ("stg_products", "stg_users", "stg_carts", "stg_cart_items"),
    "intermediate": (
        "int_cart_items_enriched",
        "int_product_sales_summary",
        "int_user_cart_summary",
    ),
    "marts": (
        "fct_sales",
        "dim_products",
        "dim_users",
        "mart_category_performance",
        "mart_product_performance",
        "mart_customer_performance",
        "mart_inventory_risk",
    ),
}

LAYER_OF = {model: layer for layer, models in LAYERS.items() for model in models}


def build_view_definitions(
    raw_schema: str, staging_schema: str, as_written: bool = False
) -> dict[str, dict[str, str]]:
    """Return the SQL for the staging and intermediate views, keyed by layer and model name."""
    products, users, carts, lines = (
        f"{staging_schema}.{model}" for model in LAYERS["staging"]
    )
    enriched_sql = intermediate.enriched_lines_sql(
        lines, products, carts, users, as_written
    )
    definitions = {
        "staging": [
            f"SELECT {', '.join(staging.get_staging_columns(table))} FROM {raw_schema}.{table.name}"
            for table in (PRODUCTS, USERS, CARTS, LINES)
        ],
        "intermediate": [
            f"SELECT * EXCEPT ({', '.join(intermediate.MATCH_FLAGS)}) FROM ({enriched_sql})",
            intermediate.product_sales_sql(products, lines, as_written),
            intermediate.user_carts_sql(users, carts, as_written),
        ],
    }
    return {
        layer: dict(zip(LAYERS[layer], queries))
        for layer, queries in definitions.items()
    }


class Models:
    """A shop's 14 models as lazy DataFrames, accessible by attribute or by name.

    With ``as_written``, the intermediate models and downstream marts match the legacy warehouse.
    """

    def __init__(self, shop: Shop, as_written: bool = False):
        self._shop = shop
        self._as_written = as_written

    def __getitem__(self, model: str) -> DataFrame:
        if model not in LAYER_OF:
            raise KeyError(f"no model is named {model}")
        return getattr(self, model)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self._shop.products)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stage_users(self._shop.users)

    @cached_property
    def stg_carts(self) -> DataFrame:
        return staging.stage_carts(self._shop.carts)

    @cached_property
    def stg_cart_items(self) -> DataFrame:
        return staging.stage_lines(self._shop.lines)

    @cached_property
    def int_cart_items_enriched(self) -> DataFrame:
        enriched = intermediate.enrich_lines(
            self.stg_cart_items,
            self.stg_products,
            self.stg_carts,
            self.stg_users,
            self._as_written,
        )
        return enriched.drop(*intermediate.MATCH_FLAGS)

    @cached_property
    def int_product_sales_summary(self) -> DataFrame:
        return intermediate.summarise_product_sales(
            self.stg_products, self.stg_cart_items, self._as_written
        )

    @cached_property
    def int_user_cart_summary(self) -> DataFrame:
        return intermediate.summarise_user_carts(
            self.stg_users, self.stg_carts, self._as_written
        )

    @cached_property
    def fct_sales(self) -> DataFrame:
        return marts.build_sales_fact(self.int_cart_items_enriched)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.build_product_dimension(self.stg_products)

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.build_user_dimension(self.stg_users)

    @cached_property
    def mart_category_performance(self) -> DataFrame:
        return marts.build_category_performance(self.stg_cart_items, self.stg_products)

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return self.int_product_sales_summary.drop("ingested_at")

    @cached_property
    def mart_customer_performance(self) -> DataFrame:
        return self.int_user_cart_summary.drop("ingested_at")

    @cached_property
    def mart_inventory_risk(self) -> DataFrame:
        return marts.build_inventory_risk(self.mart_product_performance)
