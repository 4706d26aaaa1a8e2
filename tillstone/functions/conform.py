"""Expressions that cast JSON field strings to typed columns and report validation errors."""

from __future__ import annotations

from collections.abc import Iterable

from tillstone.schemas import Field

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def cast_to_type(text: str, data_type: str) -> str:
    """Cast a string to ``data_type``, returning null for invalid values.

    Numbers are rounded to the type's scale with ties away from zero, including for integer types.
    Dates may omit leading zeros. Timestamps must include a UTC offset.
    """
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return f"try_cast(try_cast({text} AS decimal(19,0)) AS {data_type})"
    patterns = {
        "date": DATE_PATTERN,
        "timestamp": TIMESTAMP_PATTERN,
        "double": NUMBER_PATTERN,
    }
    if data_type in patterns:
        return f"IF({text} RLIKE r'{patterns[data_type]}', try_cast({text} AS {data_type}), NULL)"
    return f"try_cast({text} AS {data_type})"


def build_source_schema(paths: Iterable[str], *extra_fields: str) -> str:
    """Build a struct schema that reads each dotted path in a record as a string."""
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths.setdefault(name, []).extend([rest] if rest else [])
    fields = [
        f"{name}:{build_source_schema(rest) if rest else 'string'}"
        for name, rest in subpaths.items()
    ]
    return f"struct<{','.join([*fields, *extra_fields])}>"


def build_typed_struct(fields: Iterable[Field], source: str) -> str:
    """Build a struct of typed columns from a struct read with :func:`build_source_schema`."""
    columns = [
        f"{cast_to_type(f'{source}.{field.path}', field.type)} AS {field.column}"
        for field in fields
    ]
    return f"struct({', '.join(columns)})"


def validation_errors(
    fields: Iterable[Field], source: str, typed: str, line_number: str = "0"
) -> str:
    """Return an array with one (line_number, column_name, reason) struct per invalid value."""
    cases = []
    for field in fields:
        branches = [
            f"WHEN {condition} THEN struct({line_number} AS line_number, "
            f"'{field.column}' AS column_name, {reason} AS reason)"
            for condition, reason in _build_validation_rules(field, source, typed)
        ]
        if branches:
            cases.append(f"CASE {' '.join(branches)} END")
    return f"filter(array({', '.join(cases)}), refusal -> refusal IS NOT NULL)"


def _build_validation_rules(
    field: Field, source: str, typed: str
) -> list[tuple[str, str]]:
    text = f"{source}.{field.path}"
    cast_failed = f"{typed}.{field.column} IS NULL AND {text} IS NOT NULL"
    rules = [(f"{text} IS NULL", "'null_key'")] if field.required else []
    if field.max_length is not None:
        rules.append((f"length({text}) > {field.max_length}", "'too_long'"))
    elif field.type == "date":
        rules.append((cast_failed, "'bad_date'"))
    elif field.type != "string":
        rules.append(
            (
                cast_failed,
                f"IF({text} RLIKE r'{NUMBER_PATTERN}', 'overflow', 'not_a_number')",
            )
        )
    return rules
