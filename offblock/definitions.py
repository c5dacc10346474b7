"""Reference definitions of the job outputs, in plain DuckDB SQL.

Each package stores these queries in its ``sql`` directory, one file per result. They favour readability over
scalability, and the tests compare job outputs against them. A query may reference the five sources and any
other query as tables.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text().strip()
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all results that have a SQL definition."""
    return sorted(_load_statements())


def sql(name: str) -> str:
    """Return the definition as a single query over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the statement and its transitive dependencies in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
