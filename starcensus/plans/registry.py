"""Discover the named queries and load the reference SQL for their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from starcensus.plans import (
    catalog,
    fetches,
    insights,
    predictions,
    searches,
    site,
    streams,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("starcensus.plans") / "sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            fetches,
            windows,
            site,
            searches,
            insights,
            streams,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_expected_sql() -> dict[str, str]:
    """Load one DuckDB statement, over views of the tables, for each query expressible in SQL."""
    return {
        file.name.removesuffix(".sql"): _build_statement(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def load_partial_sql(name: str) -> str:
    """Load the DuckDB statement for a query where only some columns are expressible in SQL."""
    return _build_statement(
        (_SQL_DIR / "partial" / f"{name}.sql").read_text(encoding="utf-8")
    )


def _build_statement(query: str) -> str:
    """Prepend the shared CTEs that a query declares with ``-- uses:``."""
    cte_sql = ",\n".join(_resolve_ctes(query, {}).values())
    return f"WITH RECURSIVE\n{cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query


def _resolve_ctes(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in resolved:
                cte_sql = (_SQL_DIR / "common" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                _resolve_ctes(cte_sql, resolved)[name] = cte_sql.rstrip()
    return resolved
