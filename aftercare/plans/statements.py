"""DuckDB reference queries for validating job output against a second engine.

Each ``<name>.sql`` file alongside the jobs contains one SELECT over the source tables. A ``-- uses: a, b`` line
declares dependencies on other statements, which are included as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlStatements:
    """Loads SQL statements from this package and any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path) -> None:
        roots = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file for root in roots for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{query})"
            for cte_name, query in self._with_inputs(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_inputs(self, name: str) -> dict[str, str]:
        query = self._files[name].read_text(encoding="utf-8")
        dependencies = {}
        for line in _USES_PATTERN.findall(query):
            for dependency in line.split(", "):
                dependencies |= self._with_inputs(dependency)
        return dependencies | {name: query}
