"""SQL expressions that extract URL components. They never fail on malformed URLs."""

from __future__ import annotations

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Matches the top-level domain, or a country-code second-level domain such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"


def _extract(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, r'{pattern}'), '')"


def extract_host(url: str) -> str:
    """Extract the lowercase host, or null."""
    return _extract(f"lower({url})", _HOST_PATTERN)


def extract_public_suffix(host: str) -> str:
    """Extract the host's public suffix, such as ``de`` or ``co.uk``, or null."""
    return _extract(host, rf"\.({_SUFFIX_PATTERN})")


def extract_domain(host: str) -> str:
    """Extract the registrable domain (the public suffix plus one label), or null."""
    return _extract(host, rf"(?:^|\.)([^.]+\.{_SUFFIX_PATTERN})")
