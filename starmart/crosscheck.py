"""Reference SQL for cross-checking query results on a second engine (DuckDB).

Each statement is a file in the ``sql`` directory of the package that implements it, and references
the input tables by name. It is written for clarity, not speed. A ``-- uses: a, b`` line declares
dependencies on other SQL files.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all SQL statements, including both queries and shared CTEs."""
    return set(_files())


def sql(name: str) -> str:
    """Load the SQL statement ``name`` with its dependencies included."""
    return complete(_files()[name].read_text())


def complete(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql_text: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql_text))):
            if name not in ctes:
                cte_sql = _files()[name].read_text()
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
