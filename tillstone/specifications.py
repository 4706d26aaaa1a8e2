"""Reference SQL queries for validating job results with DuckDB.

Each ``sql`` folder in the package holds one ``SELECT`` per file, written for clarity rather than
speed. A query references input tables by name, and other queries by their file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_READS_DIRECTIVE_PATTERN = re.compile(r"^-- reads (\w+) as (\w+)$", re.MULTILINE)


class Specifications:
    """Reference queries loaded from this package and any extra folders."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for folder in folders
            for file in folder.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build the complete SQL for the named query, with its dependencies as CTEs.

        The directive ``-- reads raw_carts as loaded_carts`` makes a query and its dependencies
        read the result of ``loaded_carts`` instead of the ``raw_carts`` input table.
        """
        overrides = dict(_READS_DIRECTIVE_PATTERN.findall(self._texts[name]))
        ctes: dict[str, str] = {}
        for replacement in overrides.values():
            self._collect(replacement, {}, ctes)
        self._collect(name, overrides, ctes)
        clauses = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {clauses}\nSELECT * FROM {name}"

    def _collect(
        self, name: str, overrides: dict[str, str], ctes: dict[str, str]
    ) -> None:
        sql = self._texts[name]
        for source in _SOURCE_TABLE_PATTERN.findall(sql):
            if source not in self._texts or source in ctes:
                continue
            if _READS_DIRECTIVE_PATTERN.search(self._texts[source]):
                ctes[source] = self.statement(source)
            else:
                self._collect(source, overrides, ctes)
        for table, replacement in overrides.items():
            sql = re.sub(rf"\b(FROM|JOIN) {table}\b", rf"\1 {replacement}", sql)
        ctes[name] = sql
