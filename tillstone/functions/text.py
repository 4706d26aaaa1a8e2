"""String expressions."""

from __future__ import annotations

import string


def literal(text: str) -> str:
    """Escape and quote a Python string as a Spark SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def full_name(first: str, last: str) -> str:
    """Join first and last names with a space, without trimming. Nulls become empty strings."""
    return f"concat_ws('', {first}, ' ', {last})"


def normalize_text(text: str) -> str:
    """Trim spaces and lowercase ASCII letters only, returning null if the result is empty."""
    lowercased = f"translate(trim({text}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"nullif({lowercased}, '')"


def extract_digits(text: str) -> str:
    """Extract the digits 0-9 from a string, returning null if there are none."""
    return f"nullif(regexp_replace({text}, '[^0-9]+', ''), '')"
