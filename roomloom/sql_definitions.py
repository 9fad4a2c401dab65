"""Reference definitions of the jobs in plain DuckDB SQL, written for clarity rather than scale.

Each ``.sql`` file is stored next to the job it describes and may query other definitions as tables.
A ``-- Reads x as y.`` comment substitutes definition ``x`` for table ``y`` in the file and all of
its dependencies. The tests compare every job's output with its definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, in topological order."""
    sql, ctes = _load_sql_files()[name], {}
    for definition, table in re.findall(
        r"^-- Reads (\w+) as (\w+)\.$", sql, re.MULTILINE
    ):
        ctes |= _resolve_dependencies(definition) | {
            table: f"SELECT * FROM {definition}\n"
        }
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if table in _load_sql_files() and table not in ctes:
            ctes |= _resolve_dependencies(table)
    return ctes | {name: sql}


def names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a single query over the input tables, with the definition's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
