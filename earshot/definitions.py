"""Reference SQL definitions of job results, in the DuckDB dialect.

Each job has a `.sql` file alongside it that specifies its output without optimising for scale.
Tests validate the jobs against these definitions. A definition may reference another by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    return list(_load_definitions())


def sql(name: str) -> str:
    """Return the definition `name` as a single SQL statement over the source tables."""
    return prepend_definitions(f"SELECT * FROM {name}")


def prepend_definitions(query: str) -> str:
    """Prepend the definitions that `query` depends on as CTEs, in dependency order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql_text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_text):
            if name in _load_definitions() and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{sql_text})" for name, sql_text in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})" if dependencies else query
