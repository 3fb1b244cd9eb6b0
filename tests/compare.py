"""Comparing a query's result with what DuckDB computes from the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "repos",
    "repos_legacy",
    "fetch_log",
    "search_hits",
    "crawl_windows",
    "window_marks",
    "crawl_runs",
    "saved_searches",
)

_DUCKDB_TYPES = {
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
    "array<bigint>": "BIGINT[]",
}


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """An in-memory database with a view of each table in the folder."""
    database = duckdb.connect()
    for table in TABLES:
        database.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return database


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path) -> None:
    with connect(data_dir) as database:
        expected = database.sql(sql)
        types = [
            (name, _DUCKDB_TYPES.get(kind, kind.upper()))
            for name, kind in result.dtypes
        ]
        assert types == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """The same rows in any order. Doubles may differ by what the order of summing explains."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for ours, theirs in zip(actual, expected):
        assert all(map(_same_value, ours, theirs)), f"got {ours}, expected {theirs}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _same_value(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(rows: DataFrame) -> int:
    """Compute the rows, and count what all exchanges of their plan wrote."""

    def written(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return written(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return written(plan.plan())
        own = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        below = sum(written(children.apply(index)) for index in range(children.size()))
        return below + (own.get().value() if own.isDefined() else 0)

    rows.collect()
    return written(rows._jdf.queryExecution().executedPlan())
