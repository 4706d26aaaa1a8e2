"""Read user snapshot files, each a multi-line JSON envelope wrapping an array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions import json
from tillstone.functions.conform import cast_to_type
from tillstone.operators.relational import (
    with_columns,
    count_input_files,
    list_input_files,
)
from tillstone.session import prepare
from tillstone.sources.scratch import materialize_with_metrics
from tillstone.sources.shop import Shop

MALFORMED_FILES_TABLE = "quarantine.snapshot_files"

# Text fields are read as variants to distinguish JSON strings from other value types.
ENVELOPE_FIELDS = "source variant, extracted_at string, total_users string"
RECORD_SCHEMA = "struct<id:string, email:variant, address:struct<city:variant>>"


def read_envelopes(
    spark: SparkSession, folder: str, fields: str, array_key: str
) -> DataFrame:
    """Return the ``file`` name, ``envelope`` fields and array ``elements`` of each non-empty file.

    Files may be of any size. ``envelope`` is null if the file is not a JSON object.
    """
    files_df = prepare(spark).read.schema("value string").text(folder, wholetext=True)
    parsed_df = with_columns(
        files_df,
        file="_metadata.file_name",
        envelope=json.parse_envelope("value", fields),
    )
    elements_expr = json.elements("IF(envelope IS NULL, NULL, value)", array_key)
    return with_columns(parsed_df, elements=elements_expr).drop("value")


def json_envelope_scan(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract user records from a folder of snapshot files, each named after its snapshot id.

    Malformed files produce no rows and are recorded in the warehouse's quarantine table.
    """
    files_df = read_envelopes(spark, folder, ENVELOPE_FIELDS, "users")
    records_df = files_df.selectExpr(
        "file",
        """CASE
            WHEN envelope IS NULL THEN 'no JSON object'
            WHEN elements IS NULL THEN 'no users array'
        END AS reason""",
        "try_cast(substring_index(file, '.', 1) AS bigint) AS snapshot_id",
        f"{json.string_or_null('envelope.source')} AS source",
        f"{cast_to_type('envelope.extracted_at', 'timestamp')} AS extracted_at",
        f"{cast_to_type('envelope.total_users', 'bigint')} AS total_users",
        "elements",
    )
    records_df = records_df.selectExpr(
        "*", "posexplode_outer(elements) AS (pos, one)"
    ).drop("elements")
    typed_df = with_columns(
        with_columns(
            records_df.hint("rebalance"), one=f"try_cast(one AS {RECORD_SCHEMA})"
        ),
        user_id=cast_to_type("one.id", "bigint"),
        email=json.string_or_null("one.email"),
        address_city=json.string_or_null("one.address.city"),
    )
    users_df, metrics = materialize_with_metrics(
        typed_df.drop("one"), files="count_if(coalesce(pos, 0) = 0)"
    )
    malformed_df = users_df.filter("reason IS NOT NULL").select("file", "reason")
    if metrics["files"] < count_input_files(files_df):
        malformed_df = malformed_df.union(
            _find_empty_files(files_df, users_df.filter("coalesce(pos, 0) = 0"))
        )
    Shop(spark, folder, warehouse_dir).warehouse.publish(
        replace={MALFORMED_FILES_TABLE: malformed_df}
    )
    return users_df.filter("pos IS NOT NULL").select(
        *("snapshot_id", "pos", "source", "extracted_at", "total_users"),
        *("user_id", "email", "address_city"),
    )


def _find_empty_files(files_df: DataFrame, non_empty_df: DataFrame) -> DataFrame:
    """Find empty files using the input file listing, since Spark returns no rows for them."""
    name_expr = "substring_index(path, '/', -1) AS file"
    return (
        list_input_files(files_df)
        .selectExpr(name_expr, "'empty' AS reason")
        .join(non_empty_df, "file", "left_anti")
    )
