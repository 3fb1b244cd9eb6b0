"""Catalog storage for repositories, crawl checkpoints and quarantined responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.operators import merge, quality
from starcensus.operators.joins import filter_by_keys
from starcensus.schemas import CRAWL_WINDOWS, QUARANTINE, REPOS, Table
from starcensus.sizing import is_tiny
from starcensus.sources.files import Folder
from starcensus.sources.tables import (
    TOMBSTONE_COLUMN,
    Layout,
    Merge,
    TableFolder,
    Upserts,
    as_merge,
    with_tombstones,
)

LIST_VIOLATIONS = Table(
    "list_breaches", {"repo_id": "bigint", "rule": "string", "stamp": "timestamp_ntz"}
)

# Repositories are keyed by id but enriched by name. This secondary index avoids a full scan.
NAME_INDEX = Table(
    "name_index",
    {"full_name": "string", "repo_id": "bigint"},
    key=("full_name", "repo_id"),
    partition_by=("full_name",),
)


class Catalog(TableFolder):
    """A catalog snapshot taken when opened. Opening writes nothing; missing tables read as empty.

    A folder with plain ``repos.parquet`` and ``crawl_windows.parquet`` tables, in the current or
    an older schema, is also a valid catalog. Those files are read in place and never modified.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        for table in (REPOS, CRAWL_WINDOWS):
            parquet_name = f"{table.name}.parquet"
            if table.name not in self._layouts and self.folder.exists(parquet_name):
                self._layouts[table.name] = Layout(table, imported=parquet_name)

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Catalog:
        """Open an existing catalog. Raise if missing, so a mistyped path is not read as empty."""
        catalog = cls(spark, path)
        if not catalog.folder.exists():
            raise FileNotFoundError(f"no such folder: {path}")
        return catalog

    def restore(
        self, repos_path: str | None = None, windows_path: str | None = None
    ) -> None:
        """Initialize the catalog from external tables without copying them.

        Tables that the catalog already has are kept, so a restore never overwrites later changes.
        """
        imports = {
            table.name: Layout(table, imported=Folder(self.spark, path).path())
            for table, path in ((REPOS, repos_path), (CRAWL_WINDOWS, windows_path))
            if path and table.name not in self._layouts
        }
        for layout in imports.values():
            if not Folder(self.spark, layout.imported).exists():
                raise FileNotFoundError(f"no table to restore at {layout.imported}")
        if imports:
            self._publish(imports, {})

    def partition_import(self) -> None:
        """Bucket a large imported ``repos`` table, so that later steps read it without a shuffle.

        The first write would rewrite the table anyway, but each lookup until then would shuffle it.
        """
        if self._layout(REPOS).imported and not is_tiny(self.repos()):
            self.commit(replace={REPOS: self.repos()})

    def bearers(self, names_df: DataFrame) -> DataFrame:
        """Look up repositories by current name and return their ``repo_id`` and ``full_name``."""
        names_df = names_df.select("full_name")
        if self.is_current(NAME_INDEX):
            return self.lookup(NAME_INDEX, names_df)
        return filter_by_keys(self.repos().select(*NAME_INDEX.columns), names_df)

    def audit(self) -> DataFrame:
        """Return one row per repository and violated rule. Migration does not change the result."""
        violations_df = self.read(LIST_VIOLATIONS) if self.is_current(REPOS) else None
        return quality.audit(self.read_unmigrated(REPOS), violations_df)

    def repos(self) -> DataFrame:
        return self.read(REPOS)

    def windows(self) -> DataFrame:
        return self.read(CRAWL_WINDOWS)

    def quarantine(self) -> DataFrame:
        return self.read(QUARANTINE)

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL against this catalog's ``repos`` and ``crawl_windows`` as temp views."""
        for table in (REPOS, CRAWL_WINDOWS):
            self.read(table).createOrReplaceTempView(table.name)
        return self.spark.sql(query)

    def _write(
        self, replace: Mapping[Table, DataFrame], upsert: Upserts
    ) -> dict[str, Layout]:
        """On ``repos`` writes, update the name index and save violations that migration erases."""
        replace, upsert = dict(replace), dict(upsert)
        replacement_dfs = [
            df for table, df in replace.items() if table.name == REPOS.name
        ]
        if (replacement_dfs or REPOS in upsert) and self._layout(REPOS).imported:
            replace[LIST_VIOLATIONS] = quality.find_list_violations(
                self.read_unmigrated(REPOS)
            )
        if replacement_dfs:
            replace[NAME_INDEX] = replacement_dfs[0]
        elif REPOS in upsert:
            repos_merge = as_merge(REPOS, upsert[REPOS])
            if not self.is_current(NAME_INDEX):
                replace[NAME_INDEX] = repos_merge.apply(
                    self.repos(), repos_merge.changes
                )
            elif repos_merge.changes.columns != merge.ANSWER_EDIT_COLUMNS:
                upsert[NAME_INDEX] = self._renames(repos_merge)
        return super()._write(replace, upsert)

    def _renames(self, repos_merge: Merge) -> DataFrame:
        """Return only the index entries a merge inserts or deletes; most rows keep their names."""
        before_df = self.fetch(REPOS, repos_merge.changes, list(NAME_INDEX.columns))
        padded_df = before_df.unionByName(
            REPOS.empty(self.spark), allowMissingColumns=True
        )
        after_df = NAME_INDEX.project(repos_merge.apply(padded_df, repos_merge.changes))
        return (
            with_tombstones(after_df, before_df)
            .groupBy(*NAME_INDEX.key)
            .agg(
                F.count("*").alias("sides"),
                F.max(TOMBSTONE_COLUMN).alias(TOMBSTONE_COLUMN),
            )
            .where("sides = 1")
        )
