"""Parse landed JSON documents into typed records.

Each page of 100 records is parsed into one variant. Records stay nested in the page row while they
are cast and validated, so validating a cart or a page needs no shuffle.
A record is *valid* if it has an id and every value, including line values, conforms to its column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.functions import conform, json
from tillstone.operators.relational import with_columns
from tillstone.schemas import LINES, Feed

LINE_COUNT_EXPR = (
    "aggregate(records, 0L, (found, record) -> found + array_size(record.lines))"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``document``: the parsed body, null unless the status is 200 and it is a JSON object."""
    return with_columns(
        pages, document=json.parse_object("IF(http_status = 200, body, NULL)")
    )


def parse_unique_responses(pages: DataFrame) -> DataFrame:
    """Deduplicate responses by ``fetch_id`` and add the parsed ``document``."""
    return parse_pages(pages.dropDuplicates(["fetch_id"]))


def with_records(documents: DataFrame, feed: Feed, payloads: bool = True) -> DataFrame:
    """Add ``records``, an array of :func:`build_record_struct`; empty if there is no record array.

    If ``payloads`` is false, ``raw_json`` is left null and the records are not re-serialised.
    """
    source_records = json.get_field(
        "document", feed.entity, f"array<{build_feed_schema(feed)}>"
    )
    raw_json = (
        record_texts(feed.entity, feed.secrets)
        if payloads
        else "array()::array<string>"
    )
    record_struct = build_record_struct(feed, "source", "payload")
    records = (
        f"zip_with({source_records}, {raw_json}, (source, payload) -> {record_struct})"
    )
    return with_columns(documents, records=f"coalesce({records}, array())")


def close(documents: DataFrame) -> DataFrame:
    """Drop ``body`` and ``document`` after extraction, since they may contain secrets."""
    return documents.drop("body", "document")


def record_texts(array_key: str, drop_keys: tuple[str, ...] = ()) -> str:
    """Return SQL for each record's JSON text, excluding the top-level ``drop_keys``."""
    body = json.protect_numbers("IF(document IS NULL, NULL, body)")
    return f"transform({json.elements(body, array_key)}, one -> {json.to_lossless_json('one', drop_keys)})"


def record_ids(array_key: str) -> str:
    """Return SQL for the id of each record in the document; non-numeric ids become null."""
    elements = json.get_field("document", array_key, "array<struct<id:string>>")
    return f"transform({elements}, element -> {conform.cast_to_type('element.id', 'bigint')})"


def declared_count(key: str) -> str:
    """Return SQL for a count field of the document; null if it is missing or non-numeric."""
    return conform.cast_to_type(json.get_field("document", key, "string"), "bigint")


def first_validation_error(errors: str = "flatten(records.refusals)") -> str:
    """Return SQL that formats the first validation error as ``column: reason``; null if none."""
    return (
        f"get(transform({errors}, one -> concat(one.column_name, ': ', one.reason)), 0)"
    )


def build_feed_schema(feed: Feed) -> str:
    """Build the struct type that reads all mapped fields of a feed record as strings."""
    paths = [field.path for field in feed.table.fields]
    if feed.line_array is None:
        return conform.build_source_schema(paths)
    line_schema = conform.build_source_schema(field.path for field in LINES.fields)
    return conform.build_source_schema(paths, f"{feed.line_array}:array<{line_schema}>")


def build_record_struct(feed: Feed, source: str, payload: str) -> str:
    """Build a struct of typed ``columns``, ``raw_json``, errors (``refusals``) and any ``lines``."""
    fields = feed.table.fields
    base_fields = f"typed AS columns, {payload} AS raw_json"
    errors = conform.validation_errors(fields, source, "typed")
    if feed.line_array is None:
        record = f"struct({base_fields}, {errors} AS refusals)"
    else:
        errors = f"concat({errors}, flatten(items.refusals))"
        record = f"struct({base_fields}, {errors} AS refusals, items.columns AS lines)"
        record = _let(
            "items", _build_line_structs(f"{source}.{feed.line_array}"), record
        )
    return _let("typed", conform.build_typed_struct(fields, source), record)


def _build_line_structs(elements: str) -> str:
    errors = conform.validation_errors(
        LINES.fields, "item", "line", line_number="place + 1"
    )
    line_struct = f"struct(line AS columns, {errors} AS refusals)"
    line_struct = _let(
        "line", conform.build_typed_struct(LINES.fields, "item"), line_struct
    )
    return f"transform(coalesce({elements}, array()), (item, place) -> {line_struct})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that ``value`` is evaluated only once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def unnest(df: DataFrame, array_expr: str, alias: str, *keep_cols: str) -> DataFrame:
    """Explode an array into rows of ``keep_cols``, a zero-based ``pos`` and the element.

    For a plain explode the optimizer pushes down an inferred non-empty filter, which would parse
    every document two more times. An outer explode plus a filter gives the same rows without it.
    """
    exploded = df.selectExpr(
        *keep_cols, f"posexplode_outer({array_expr}) AS (pos, {alias})"
    )
    return exploded.filter("pos IS NOT NULL")


def flatten_records(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``records`` into one row per record, with the typed columns at the top level."""
    records = unnest(documents, "records", "record", *keep_cols)
    return records.selectExpr("*", "record.columns.*", "record.*").drop(
        "record", "columns"
    )


def extract_landed_records(
    pages: DataFrame, feed: Feed, payloads: bool = True
) -> DataFrame:
    """Extract all records from parseable pages, including retries and invalid records."""
    documents = with_records(parse_unique_responses(pages), feed, payloads)
    return flatten_records(documents, "fetch_id", "fetched_at AS ingested_at")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have no validation errors."""
    return records.filter("array_size(refusals) = 0").drop("refusals")


def explode_cart_lines(carts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode cart records into lines, numbered from 1 per record, with ``keep_cols`` first."""
    lines = carts.selectExpr(
        *keep_cols, "cart_id", "ingested_at", "posexplode(lines) AS (place, line)"
    )
    return lines.selectExpr(
        *keep_cols, "cart_id", "place + 1 AS line_number", "line.*", "ingested_at"
    )
