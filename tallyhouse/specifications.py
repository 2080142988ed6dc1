"""Load the DuckDB reference queries that define each job's expected output from the raw tables.

The queries live in the ``sql`` directory of each job's package. They are written for clarity, with
explicit fan-out joins, and the tests compare the Spark jobs against them. A
``-- uses: one, other`` directive lets a query reference other queries as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_specification(name: str) -> str:
    """Load the query in ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(query, dependencies)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text()


def _collect_dependencies(query: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            if name not in dependencies:
                sql = _read_sql(name)
                _collect_dependencies(sql, dependencies)
                dependencies[name] = sql
