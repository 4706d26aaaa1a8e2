"""Schemas for the stored and landed tables, and their JSON field-to-column mappings."""

from __future__ import annotations

from dataclasses import dataclass

MONEY_SUM = "decimal(22,2)"


@dataclass(frozen=True)
class Field:
    """A typed column populated from the JSON field at the dotted ``path``."""

    column: str
    type: str
    path: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class RawTable:
    """A keyed table in the raw layer. ``preserved`` columns are never changed by an update."""

    name: str
    keys: tuple[str, ...]
    fields: tuple[Field, ...]
    leading: tuple[str, ...] = ()
    trailing: tuple[str, ...] = ("raw_json string", "ingested_at timestamp")
    preserved: tuple[str, ...] = ()

    @property
    def definitions(self) -> list[str]:
        field_definitions = [f"{field.column} {field.type}" for field in self.fields]
        return [*self.leading, *field_definitions, *self.trailing]

    @property
    def columns(self) -> list[str]:
        return [definition.split()[0] for definition in self.definitions]

    @property
    def schema(self) -> str:
        return ", ".join(self.definitions)

    @property
    def stored_as(self) -> str:
        return f"raw.{self.name}"


# Column names, types, length limits and source fields of the four keyed raw tables.
PRODUCTS = RawTable(
    "raw_products",
    keys=("product_id",),
    fields=(
        Field("product_id", "bigint", "id", required=True),
        Field("title", "string", "title", max_length=255),
        Field("description", "string", "description"),
        Field("category", "string", "category", max_length=255),
        Field("price", "decimal(10,2)", "price"),
        Field("discount_percentage", "decimal(5,2)", "discountPercentage"),
        Field("rating", "decimal(3,2)", "rating"),
        Field("stock", "int", "stock"),
        Field("brand", "string", "brand", max_length=255),
        Field("sku", "string", "sku", max_length=255),
        Field("weight", "int", "weight"),
    ),
    preserved=("ingested_at",),
)

USERS = RawTable(
    "raw_users",
    keys=("user_id",),
    fields=(
        Field("user_id", "bigint", "id", required=True),
        Field("first_name", "string", "firstName", max_length=255),
        Field("last_name", "string", "lastName", max_length=255),
        Field("maiden_name", "string", "maidenName", max_length=255),
        Field("age", "int", "age"),
        Field("gender", "string", "gender", max_length=50),
        Field("email", "string", "email"),
        Field("phone", "string", "phone"),
        Field("username", "string", "username", max_length=255),
        Field("birth_date", "date", "birthDate"),
        Field("image_url", "string", "image"),
        Field("address_line", "string", "address.address"),
        Field("address_city", "string", "address.city", max_length=255),
        Field("address_state", "string", "address.state", max_length=255),
        Field("address_country", "string", "address.country", max_length=255),
        Field("company_name", "string", "company.name"),
    ),
)

CARTS = RawTable(
    "raw_carts",
    keys=("cart_id",),
    fields=(
        Field("cart_id", "bigint", "id", required=True),
        Field("user_id", "bigint", "userId"),
        Field("total", "decimal(12,2)", "total"),
        Field("discounted_total", "decimal(12,2)", "discountedTotal"),
        Field("total_products", "int", "totalProducts"),
        Field("total_quantity", "int", "totalQuantity"),
    ),
)

LINES = RawTable(
    "raw_cart_items",
    keys=("cart_id", "line_number"),
    leading=("cart_id bigint", "line_number int"),
    fields=(
        Field("product_id", "bigint", "id", required=True),
        Field("title", "string", "title"),
        Field("price", "decimal(12,2)", "price"),
        Field("quantity", "int", "quantity"),
        Field("total", "decimal(12,2)", "total"),
        Field("discount_percentage", "decimal(5,2)", "discountPercentage"),
        Field("discounted_total", "decimal(12,2)", "discountedTotal"),
        Field("thumbnail", "string", "thumbnail"),
    ),
    trailing=("ingested_at timestamp",),
)

RAW_TABLES = {table.name: table for table in (PRODUCTS, USERS, CARTS, LINES)}

AUDIT_LOG = "raw_api_ingestion_log"
LOAD_STATUSES = ("SUCCESS", "FAILED")

PAGE_SCHEMA = (
    "fetch_id bigint, pull_id bigint, page_skip int, fetched_at timestamp, "
    "http_status int, body string"
)

TABLE_SCHEMAS = {
    **{name: table.schema for name, table in RAW_TABLES.items()},
    AUDIT_LOG: (
        "log_id bigint, source_name string, target_table string, status string, "
        "rows_loaded int, started_at timestamp, finished_at timestamp, error_message string"
    ),
    "product_pages": PAGE_SCHEMA,
    "cart_pages": PAGE_SCHEMA,
    "user_pages": PAGE_SCHEMA,
    "user_snapshots": "snapshot_id bigint, landed_at timestamp, body string",
}

# Maps each landed table to its (load id, row id) columns.
LANDED_IDS = {
    "product_pages": ("pull_id", "fetch_id"),
    "cart_pages": ("pull_id", "fetch_id"),
    "user_pages": ("pull_id", "fetch_id"),
    "user_snapshots": ("snapshot_id", "snapshot_id"),
}

# The warehouse audit log adds the load kind and id, and flags rows inherited from the input log.
LANDED_LOG_SCHEMA = (
    f"{TABLE_SCHEMAS[AUDIT_LOG]}, load_kind string, load_id bigint, _inherited boolean"
)

PAGE_SIZE = 100


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for one entity of the paginated API.

    ``entity`` is also the name of the record array in a response. Pagination always stops at an
    empty page; ``last_page`` is an additional SQL stop condition over ``page_skip``, the reported
    ``total``, ``records_before`` and ``page_records``. ``secrets`` are sensitive top-level keys
    that are never stored.
    """

    entity: str
    pages: str
    table: RawTable
    last_page: str = "false"
    line_array: str | None = None
    secrets: tuple[str, ...] = ()

    @property
    def source_name(self) -> str:
        return f"shop_{self.entity}_api"

    @property
    def stream_name(self) -> str:
        return f"shop_{self.entity}_stream"


PRODUCT_FEED = Feed("products", "product_pages", PRODUCTS)
CART_FEED = Feed(
    "carts",
    "cart_pages",
    CARTS,
    f"page_skip + {PAGE_SIZE}L >= total",
    line_array="products",
)
USER_FEED = Feed(
    "users",
    "user_pages",
    USERS,
    "records_before + page_records >= total",
    secrets=("password",),
)

FEEDS = {feed.entity: feed for feed in (PRODUCT_FEED, CART_FEED, USER_FEED)}
