"""Helpers for building small shop datasets and comparing results."""

import json
import math
import re
import uuid
from datetime import UTC, datetime, timedelta
from decimal import MAX_PREC, Context, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillstone.schemas import TABLE_SCHEMAS
from tillstone.specifications import Specifications

START = datetime(2026, 1, 1, tzinfo=UTC)
SPECIFICATIONS = Specifications()

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(**offset):
    """Return the UTC timestamp at the given offset from the start of 2026."""
    return START + timedelta(**offset)


def page(entity, fetch_id, pull_id, skip, records, total=None, status=200):
    """Build a paginated API response fetched ``fetch_id`` minutes after ``START``."""
    body = {entity: records} if total is None else {entity: records, "total": total}
    return {
        "fetch_id": fetch_id,
        "pull_id": pull_id,
        "page_skip": skip,
        "fetched_at": timestamp_at(minutes=fetch_id),
        "http_status": status,
        "body": json.dumps(body),
    }


def make_snapshot(snapshot_id, users, declared_count):
    """Build a user snapshot that landed ``snapshot_id`` hours after ``START``."""
    body = {"source": "shop_users", "extracted_at": "2026-01-01T02:00:00.5+02:00"}
    body |= {"total_users": declared_count, "users": users}
    return {
        "snapshot_id": snapshot_id,
        "landed_at": timestamp_at(hours=snapshot_id),
        "body": json.dumps(body, indent=4),
    }


def make_cart_lines(products_by_cart):
    """Build cart lines from a mapping of cart ids to product ids."""
    return [
        {"cart_id": cart_id, "line_number": line_number, "product_id": product_id}
        for cart_id, products in products_by_cart.items()
        for line_number, product_id in enumerate(products, start=1)
    ]


def land(folder, table, rows):
    """Append rows to a table as a new Parquet file. Missing columns default to null."""
    columns = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", TABLE_SCHEMAS[table])
    schema = pa.schema(
        (
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _TYPES[type_name]
            ),
        )
        for name, type_name, precision, scale in columns
    )
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streams skip hidden files, so write then rename to avoid exposing a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".landing")
    (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_shop(folder, **tables):
    """Write all shop tables and return the data directory. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        land(folder, table, tables.pop(table, []))
    assert not tables, f"unknown tables {sorted(tables)}"
    return str(folder)


def query(data_dir, sql):
    """Run a DuckDB query against the shop tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_specification(data_dir, name):
    """Run a job's SQL specification against the shop tables and return the result."""
    return query(data_dir, SPECIFICATIONS.statement(name))


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with JSON payloads normalized."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    normalized_rows = [
        tuple(
            _normalize_value(name, row[name]) for name in columns or table.column_names
        )
        for row in table.to_pylist()
    ]
    return sorted(
        normalized_rows,
        key=lambda row: [(v is None, v) for v in row if type(v) is not float],
    )


def canonical_json(text):
    """Return the canonical form of a JSON string without losing numeric precision."""
    decimal_context = Context(prec=MAX_PREC)
    parsed = json.loads(text, parse_int=Decimal, parse_float=Decimal)
    return json.dumps(
        parsed,
        sort_keys=True,
        default=lambda number: {
            "#": str(decimal_context.normalize(decimal_context.plus(number)))
        },
    )


def _normalize_value(column, value):
    if column != "raw_json":
        return value
    try:
        return canonical_json(value)
    except ValueError:
        return value


def assert_results_equal(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    exact_cols = [field.name for field in actual.schema if field.type != pa.float64()]
    assert rows(actual, *exact_cols) == rows(expected, *exact_cols)
    for column in set(actual.column_names) - set(exact_cols):
        for actual_row, expected_row in zip(
            rows(actual, *exact_cols, column), rows(expected, *exact_cols, column)
        ):
            if None in (actual_row[-1], expected_row[-1]):
                assert actual_row == expected_row
            else:
                assert math.isclose(
                    actual_row[-1], expected_row[-1], rel_tol=1e-9, abs_tol=1e-12
                ), actual_row
