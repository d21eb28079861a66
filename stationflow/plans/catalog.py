"""Lookup of predefined queries and their SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every topic's ``queries`` module, keyed by name."""
    topics = sorted(path.parent.name for path in _PLANS_DIR.glob("*/queries.py"))
    return {
        name: function
        for module in (
            import_module(f"{__package__}.{topic}.queries") for topic in topics
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statement(name: str) -> str | None:
    """Return a query's SQL as one statement over the input tables, or None if it has no SQL file.

    If a file starts with ``-- uses: a, b``, the named files are included as CTEs.
    """
    if not any(_PLANS_DIR.glob(f"*/{name}.sql")):
        return None
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = next(_PLANS_DIR.glob(f"*/{cte_name}.sql")).read_text()
        if uses_match := re.match(r"-- uses: (.+)", sql):
            for dependency in uses_match[1].split(", "):
                collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
