"""Regex matching for secret detection: fixed rules, and candidates for the model to classify."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from tillstone.llm.secret_network import AFTER, BEFORE, Example


class Finding(NamedTuple):
    """A half-open range of code points. The full regex match begins at ``start - lead``."""

    kind: str
    start: int
    end: int
    lead: int = 0

    @classmethod
    def of(cls, kind: str, match: re.Match) -> Finding:
        start, end = match.span(match.lastindex)
        return cls(kind, start, end, start - match.start())

    def overlaps(self, other: Finding) -> bool:
        return self.start < other.end and other.start < self.end

    def in_context(self, text: str) -> Example:
        before = text[max(0, self.start - BEFORE) : self.start]
        after = text[self.end : self.end + AFTER]
        return Example(self.kind, before, text[self.start : self.end], after)


# Each entry is (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Long opaque tokens, values following a credential keyword, and passwords embedded in URLs.
CANDIDATE_PATTERNS = {
    "opaque": (r"([A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2})", 16),
    "named": (
        r"""(?i)(?:(?:auth|credentials?|key|pass(?:phrase|wd|word)?|pwd|secret|token)"""
        r"""["']? *[:=]>? *["']?|(?:basic|bearer) )([!#-&(-+\--:<-~]{6,})""",
        6,
    ),
    "address": (r"://[^\s:/@]+:([^\s/@]{6,})@", 6),
}


def search(
    column: pa.Array, patterns: dict[str, tuple[str, int]]
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield each matching row's index, text and findings, sorted by start, then pattern order.

    Findings of the same kind are the leftmost non-overlapping matches. Rows are prefiltered with
    Arrow's linear-time regex engine.
    """
    match_masks = [
        pc.match_substring_regex(column, pattern).to_pylist()
        for pattern, _ in patterns.values()
    ]
    for row_idx, match_flags in enumerate(zip(*match_masks)):
        if any(match_flags):
            text = column[row_idx].as_buffer().to_pybytes().decode(errors="replace")
            findings = [
                Finding.of(kind, match)
                for (kind, (pattern, min_length)), has_match in zip(
                    patterns.items(), match_flags
                )
                if has_match
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
            yield row_idx, text, sorted(findings, key=lambda finding: finding.start)
