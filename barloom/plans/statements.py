"""DuckDB reference statements, stored alongside the queries, that define each query's expected result in simple SQL.

A ``{{name}}`` placeholder inlines another statement as a subquery. The subquery reads the tables in scope, so an
enclosing ``WITH bars`` CTE applies the same logic to a different set of bars.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def list_statement_names() -> set[str]:
    """Return the names of all statements, including shared subqueries."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Recursively expand placeholders into a self-contained query over views named after the input tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{build_statement(match[1])})",
        _load_sql_files()[name],
    )


@cache
def _load_sql_files() -> dict[str, str]:
    entries = [
        entry
        for topic in files(__package__).iterdir()
        if topic.is_dir()
        for entry in topic.iterdir()
    ]
    return {
        entry.name[:-4]: entry.read_text("utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }
