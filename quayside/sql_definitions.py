"""DuckDB reference queries that the tests compare job results against.

Each package keeps its queries in a ``sql`` folder, one file per result. They read the input tables
by name. A ``-- uses: a, b`` line makes other queries available as CTEs named after their files,
and ``{{name}}`` inlines one, so that it sees tables redefined in the enclosing scope. Files whose
names start with an underscore are helpers used only by other queries.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Build the query's transitive dependency graph."""
    lines = re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
    graph = {name: [dependency for line in lines for dependency in line.split(", ")]}
    for dependency in graph[name]:
        graph |= _resolve_dependencies(dependency)
    return graph


def names() -> list[str]:
    """List the jobs that have a reference query."""
    return sorted(name for name in _SQL_FILES if not name.startswith("_"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that computes the job's result."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})" for cte_name in cte_names
    )
    ctes = re.sub(r"\{\{(\w+)\}\}", lambda match: build_statement(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"
