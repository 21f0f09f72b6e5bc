"""Reference SQL for validating job results in DuckDB.

Each package has one ``sql/<name>.sql`` file per result. A statement reads the raw tables, which the
caller registers as views, and may reference other statements by their file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SOURCE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the statements that ``sql`` transitively depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for name in _SOURCE_NAME.findall(sql):
        if name in _read_sql_files():
            dependencies |= _resolve_dependencies(_read_sql_files()[name]) | {
                name: _read_sql_files()[name]
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Make ``sql`` self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statement})"
        for name, statement in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def names() -> list[str]:
    return sorted(_read_sql_files())


def get_statement(name: str) -> str:
    """Return the self-contained SQL for the result called ``name``."""
    return inline_dependencies(_read_sql_files()[name])
