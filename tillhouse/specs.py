"""Reference SQL that defines the expected query results.

Each file in a package's `sql` folder defines one result in the DuckDB dialect, written for clarity rather than
scale. Tests compare each query against the file of the same name. A `-- uses: a, b` line declares
dependencies on other SQL files; all other referenced tables come from an extract.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_spec(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def spec_sql(name: str) -> str:
    """Return self-contained reference SQL for the named query, with its dependencies prepended as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> Iterator[str]:
    for dependencies in _USES_PATTERN.findall(_read_sql(name)):
        for dependency in dependencies.split(", "):
            yield from _resolve_dependencies(dependency)
    yield name
