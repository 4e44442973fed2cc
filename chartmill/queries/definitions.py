"""Build DuckDB statements from the queries' ``.sql`` files, to run against a snapshot's tables.

A file can select from other files by name if it declares them as dependencies in a ``-- uses: a, b`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies, keyed by name with dependencies first."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    definitions = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            definitions |= _load_with_dependencies(dependency)
    return definitions | {name: sql}


def build_sql_definition(name: str) -> str:
    """Build a self-contained statement for the named file, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
