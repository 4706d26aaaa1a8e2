"""Strict JSON parsing using Spark's variant type, which preserves decimal precision."""

from __future__ import annotations

import json
from collections.abc import Sequence

from tillstone.functions.text import literal

# Spark's streaming JSON parser accepts non-standard syntax unless these options are disabled.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# A variant stores numbers with an exponent or more than 38 digits as doubles. To round-trip them
# exactly, encode them as strings wrapped in a sentinel (a Unicode noncharacter).
_NUMBER_SENTINEL = "\ufdd0"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_EXACT_NUMBER_PATTERN = r"-?[\d.]{1,38}+(?![\d.eE])"
_NEXT_INEXACT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_EXACT_NUMBER_PATTERN})*+)([\d.eE+-]++)'
)


def parse_object(text: str) -> str:
    """Parse a document for :func:`get_field`; null unless the input is exactly one JSON object.

    Spark's parser stops after the first value and would accept trailing garbage. To detect this,
    the input is parsed as the first of two array elements. The second is its hash, which the input
    cannot contain. Variants are limited to 128 MB; use :func:`parse_envelope` for documents that
    may be larger.
    """
    parsed = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_complete = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text})"
    is_object = "try_variant_get(pair, '$[0]', 'struct<>') IS NOT NULL"
    return f"get(filter(array({parsed}), pair -> {is_complete} AND {is_object}), 0)"


def parse_envelope(text: str, fields: str) -> str:
    """Parse selected fields of a JSON document of any size into a struct.

    The result is null unless the input is exactly one JSON object. ``fields`` declares each field
    as ``string`` or ``variant``. Other fields are checked for valid syntax and discarded.
    """
    wrapped = f"""concat('[', {text}, ',{{"_seal":', xxhash64({text}), '}}]')"""
    parsed = f"from_json({wrapped}, {literal(f'array<struct<{fields}, _seal string>>')}, {_STRICT_JSON_OPTIONS})"
    is_complete = f"get(pair, 1)._seal = string(xxhash64({text}))"
    return f"get(get(filter(array({parsed}), pair -> {is_complete}), 0), 0)"


def elements(text: str, key: str) -> str:
    """Extract a top-level array as variants from valid JSON of any size; null if there is none."""
    return f"from_json({text}, {literal(f'`{key}` array<variant>')}).`{key}`"


def protect_numbers(text: str) -> str:
    """Escape numbers in valid JSON that would lose precision when parsed as a variant.

    :func:`to_lossless_json` restores them.
    """
    return f"""regexp_replace({text}, r'{_NEXT_INEXACT_NUMBER_PATTERN}', '$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"')"""


def to_lossless_json(value: str, drop_keys: Sequence[str] = ()) -> str:
    """Serialize a variant to JSON, restoring numbers escaped by :func:`protect_numbers`.

    ``drop_keys`` are removed from the top level only; nested keys are preserved.
    """
    exprs = [f"to_json({value})", "'null'"]
    if drop_keys:
        key_list = ", ".join(map(literal, drop_keys))
        exprs.insert(
            0,
            f"to_json(map_filter({object_entries(value)}, (name, _) -> name NOT IN ({key_list})))",
        )
    return f"""regexp_replace(coalesce({", ".join(exprs)}), '"{_NUMBER_SENTINEL}([-+.0-9eE]+){_NUMBER_SENTINEL}"', '$1')"""


def get_field(document: str, key: str, data_type: str) -> str:
    """Extract a top-level field of a parsed document; null if it is missing or cannot be cast.

    When read as ``string``, strings are returned unchanged and other values as JSON text.
    """
    path = f'$[0]["{key}"]'
    return f"try_variant_get({document}, {literal(path)}, {literal(data_type)})"


def members(document: str, data_type: str) -> str:
    """Cast an entire parsed document to a struct or map."""
    return f"try_variant_get({document}, '$[0]', {literal(data_type)})"


def array_length(document: str, key: str) -> str:
    """Return the length of a top-level array, or 0 if the document has no such array."""
    return f"coalesce(array_size({get_field(document, key, 'array<struct<>>')}), 0)"


def string_or_null(value: str) -> str:
    """Return a variant's string value, or null if it is not a string."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def object_entries(value: str) -> str:
    """Return a variant's fields as a map, or null if it is not an object."""
    return f"try_cast({value} AS map<string,variant>)"


def object_keys(value: str) -> str:
    """Return a variant's top-level keys without copying values, or null if it is not an object."""
    return f"map_keys(try_cast({value} AS map<string,struct<>>))"


def has_key_anywhere(compact_json: str, keys: Sequence[str]) -> str:
    """Check whether ``to_json`` output contains any of the keys at any nesting depth.

    ``to_json`` escapes quotes inside strings, so a quoted name preceded by ``{`` or ``,`` and
    followed by ``:`` can only be a key.
    """
    tokens = [
        f"{prefix}{json.dumps(key, ensure_ascii=False)}:"
        for key in keys
        for prefix in "{,"
    ]
    conditions = [f"contains({compact_json}, {literal(token)})" for token in tokens]
    return f"({' OR '.join(conditions) or 'false'})"


def type_name(value: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    return f"""CASE
        WHEN try_cast({value} AS struct<>) IS NOT NULL THEN 'object'
        WHEN try_cast({value} AS array<struct<>>) IS NOT NULL THEN 'array'
        ELSE coalesce(
            map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')
                [schema_of_variant({value})],
            'number')
    END"""
