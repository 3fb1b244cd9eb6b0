"""Schemas for the catalog and crawl tables.

Timestamps are ``timestamp_ntz`` in UTC, so no result depends on the session's time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

STRING_LIST = "array<string>"

# Sequence numbers that differ only in this many low-order bits share a partition.
SERIAL_BITS = 20


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, its columns with their SQL types, and its primary key.

    ``defaults`` holds non-null SQL default values for columns missing from older files.

    A stored table is partitioned by its key, or by the SQL expressions in ``partition_by``, which
    derive from the key. A ``bucketed`` table is bucketed by its key so joins can avoid a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    bucketed: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = [
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")

    def project(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns, in order, cast to the declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            ]
        )


def partition_by_serial(column: str) -> tuple[str]:
    """Build a ``partition_by`` for a sequential column, so each batch touches few partitions."""
    return (f"shiftright({column}, {SERIAL_BITS})",)


# Listing owns these columns; enrichment never writes them.
CORE_COLUMNS = {
    "repo_id": "bigint",
    "full_name": "string",
    "owner": "string",
    "name": "string",
    "description": "string",
    "stars": "int",
    "forks": "int",
    "open_issues": "int",
    "watchers": "int",
    "language": "string",
    "topics": STRING_LIST,
    "license": "string",
    "homepage": "string",
    "size_kb": "int",
    "default_branch": "string",
    "archived": "boolean",
    "is_fork": "boolean",
    "html_url": "string",
    "created_at": "timestamp_ntz",
    "pushed_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "source_synced_at": "timestamp_ntz",
}

# Enrichment owns these columns. A row is pending enrichment until eco_synced_at is set.
ECO_COLUMNS = {
    "eco_synced_at": "timestamp_ntz",
    "eco_language": "string",
    "eco_license": "string",
    "eco_topics": STRING_LIST,
    "eco_dependencies": "string",
    "eco_subscribers": "int",
    "eco_total_commits": "int",
    "eco_total_committers": "int",
    "eco_dds": "double",
    "eco_tags_count": "int",
    "eco_files": STRING_LIST,
    "eco_scorecard_score": "double",
}

# Columns populated from a metadata document: all but the sync timestamp and the reserved column.
ENRICHMENT_VALUES = tuple(
    name for name in ECO_COLUMNS if name not in ("eco_synced_at", "eco_dependencies")
)

# A window is a star range combined with a creation date range. All four bounds are inclusive.
BOUND_COLUMNS = {
    "star_min": "int",
    "star_max": "int",
    "date_min": "date",
    "date_max": "date",
}
BOUNDS = tuple(BOUND_COLUMNS)

REPOS = Table("repos", CORE_COLUMNS | ECO_COLUMNS, key=("repo_id",), bucketed=True)

REPOS_LEGACY = Table("repos_legacy", REPOS.columns, key=REPOS.key)

CRAWL_WINDOWS = Table(
    "crawl_windows",
    BOUND_COLUMNS
    | {
        "total_count": "int",
        "fetched": "int",
        "done_at": "timestamp_ntz",
        "interior": "boolean",
    },
    key=BOUNDS,
    defaults={"interior": "false"},
)

WINDOW_MARKS = Table(
    "window_marks", {"mark_id": "bigint", **CRAWL_WINDOWS.columns}, ("mark_id",)
)

FETCH_LOG = Table(
    "fetch_log",
    {
        "seq": "bigint",
        "run_id": "string",
        "source": "string",
        "request_key": "string",
        "page": "int",
        "attempt": "int",
        "status": "int",
        "retry_after_s": "int",
        "reset_epoch": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    key=("seq",),
)

SEARCH_HITS = Table(
    "search_hits",
    {
        "hit_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "id": "bigint",
        "full_name": "string",
        "name": "string",
        "description": "string",
        "owner": "struct<login: string>",
        "stargazers_count": "int",
        "forks_count": "int",
        "open_issues_count": "int",
        "watchers_count": "int",
        "language": "string",
        "topics": STRING_LIST,
        "license": "struct<spdx_id: string>",
        "homepage": "string",
        "size": "int",
        "default_branch": "string",
        "archived": "boolean",
        "fork": "boolean",
        "html_url": "string",
        "created_at": "timestamp_ntz",
        "pushed_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    key=("hit_id",),
)

CRAWL_RUNS = Table(
    "crawl_runs",
    {
        "run_id": "string",
        "command": "string",
        "min_stars": "int",
        "max_stars": "int",
        "date_from": "date",
        "date_to": "date",
        "polite": "boolean",
        "started_at": "timestamp_ntz",
    },
    key=("run_id",),
)

SAVED_SEARCHES = Table(
    "saved_searches",
    {"search_id": "bigint", "q": "string", "lang": "string", "topics": STRING_LIST},
    key=("search_id",),
)

QUARANTINE = Table(
    "quarantine",
    {
        name: FETCH_LOG.columns[name]
        for name in ("seq", "run_id", "source", "request_key", "fetched_at", "body")
    },
    key=("seq",),
    partition_by=partition_by_serial("seq"),
)

SEARCH_INDEX = Table(
    "search_index",
    {
        name: CORE_COLUMNS[name]
        for name in (
            "full_name",
            "stars",
            "forks",
            "language",
            "description",
            "html_url",
            "topics",
        )
    },
)
