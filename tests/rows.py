"""Helpers for building small test tables. All test names, bodies and numbers are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcensus.schemas import FETCH_LOG, REPOS, STRING_LIST, Table

NOON = datetime(2026, 7, 11, 12)
FULL_DATE_RANGE = (date(2007, 1, 1), date(2026, 6, 30))

# External repository schemas: lists are stored as strings, and the legacy one has only 27 columns.
TEXT_REPOS = Table(
    "repos",
    {
        name: "string" if dtype == STRING_LIST else dtype
        for name, dtype in REPOS.columns.items()
    },
)
LEGACY_REPOS = Table("repos_legacy", dict(list(TEXT_REPOS.columns.items())[:27]))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    STRING_LIST: pa.list_(pa.string()),
    "struct<login: string>": pa.struct([("login", pa.string())]),
    "struct<spdx_id: string>": pa.struct([("spdx_id", pa.string())]),
}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    rows = list(rows)
    return (
        spark.createDataFrame(make_arrow_table(table, rows), table.ddl)
        if rows
        else table.empty(spark)
    )


def make_df_from_tuples(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    columns = dict(column.split() for column in ddl.split(", "))
    return make_df(
        spark, Table("simple", columns), [dict(zip(columns, row)) for row in rows]
    )


def write_parquet(
    folder: Path, table: Table, rows: Iterable[dict], name: str | None = None
) -> str:
    """Write ``<name>.parquet`` to a folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{name or table.name}.parquet"
    )
    return str(folder)


def write_landing_file(
    folder: Path, rows: Iterable[dict], table: Table = FETCH_LOG
) -> str:
    """Add a file to a landing folder, with a later modification time than the existing files."""
    file_index = len(list(folder.glob("*.parquet")))
    write_parquet(folder, table, rows, f"{file_index:04d}")
    mtime = NOON.timestamp() + file_index
    os.utime(folder / f"{file_index:04d}.parquet", (mtime, mtime))
    return str(folder)


def corrupt_file(path: Path) -> None:
    """Zero out a file, preserving its size and mtime so that only jobs that read it fail."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def repo(repo_id: int, **columns) -> dict:
    defaults = {
        "full_name": f"o/r{repo_id}",
        "stars": 10,
        "created_at": datetime(2020, 6, 15),
    }
    return {"repo_id": repo_id, **defaults, **columns}


def make_search_hit(hit_id: int, repo_id: int, **fields) -> dict:
    defaults = {
        "full_name": f"o/r{repo_id}",
        "fetched_at": NOON + timedelta(minutes=hit_id),
    }
    return {"hit_id": hit_id, "id": repo_id, **defaults, **fields}


def make_leaf_window(
    star_min: int,
    star_max: int,
    date_range: tuple[date, date] = FULL_DATE_RANGE,
    **columns,
) -> dict:
    bounds = {
        "star_min": star_min,
        "star_max": star_max,
        "date_min": date_range[0],
        "date_max": date_range[1],
    }
    return {
        **bounds,
        "total_count": 0,
        "fetched": 0,
        "done_at": NOON,
        "interior": False,
        **columns,
    }


def make_enrichment_attempt(
    seq: int, name: str, status: int | None = 200, body: object = "{}", **columns
) -> dict:
    """Build an enrichment fetch log row. The body is JSON-encoded unless it is a string or None."""
    return {
        "seq": seq,
        "run_id": "run-1",
        "source": "enrich",
        "request_key": name,
        "attempt": 1,
        "status": status,
        "fetched_at": NOON + timedelta(seconds=seq),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_window_key(
    star_min: int = 10, star_max: int = 19, date_range: tuple = FULL_DATE_RANGE
) -> str:
    return f"stars:{star_min}..{star_max} fork:false created:{date_range[0]}..{date_range[1]}"


def make_search_page(
    seq: int, items: list, total: int | None = None, **columns
) -> dict:
    """Build a fetch log row for a successful search. The ``page`` column defaults to 1."""
    body = {"total_count": len(items) if total is None else total, "items": items}
    return make_enrichment_attempt(
        seq,
        make_window_key(),
        **{"body": body, "source": "search", "page": 1, **columns},
    )


def make_search_item(repo_id: int, **fields) -> dict:
    return {"id": repo_id, "full_name": f"o/r{repo_id}", **fields}
