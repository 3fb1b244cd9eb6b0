"""Access to a folder containing a catalog and its related crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus import schemas
from starcensus.operators.responses import decode
from starcensus.schemas import Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import read_landed
from starcensus.sources.migration import migrate, read_with_merged_schema
from starcensus.sources.scratch import scratch_path


class Dataset:
    """Read-only access to a catalog folder and its additional ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.catalog = Catalog.existing(spark, path)

    def path(self, table: Table) -> str:
        return self.catalog.folder.path(f"{table.name}.parquet")

    def repos(self) -> DataFrame:
        return self.catalog.repos()

    def windows(self) -> DataFrame:
        return self.catalog.windows()

    def legacy_repos(self) -> DataFrame:
        legacy_df = read_with_merged_schema(self.spark, self.path(schemas.REPOS_LEGACY))
        return migrate(legacy_df, schemas.REPOS_LEGACY)

    def fetch_log(self) -> DataFrame:
        return self._landed(schemas.FETCH_LOG)

    def decoded_log(self) -> DataFrame:
        return decode(self.fetch_log())

    def search_hits(self) -> DataFrame:
        return self._landed(schemas.SEARCH_HITS)

    def window_marks(self) -> DataFrame:
        return self._landed(schemas.WINDOW_MARKS)

    def crawl_runs(self) -> DataFrame:
        return self._landed(schemas.CRAWL_RUNS)

    def saved_searches(self) -> DataFrame:
        return self._landed(schemas.SAVED_SEARCHES)

    def working_copy(self) -> str:
        """Branch this catalog into a scratch catalog that a job can modify, and return its path."""
        path = scratch_path(self.spark, "catalog")
        self.catalog.branch(path)
        return path

    def legacy_copy(self) -> str:
        """Create a scratch catalog from the legacy repositories and this dataset's checkpoints."""
        path = scratch_path(self.spark, "catalog")
        table_paths = self.path(schemas.REPOS_LEGACY), self.path(schemas.CRAWL_WINDOWS)
        Catalog(self.spark, path).restore(*table_paths)
        return path

    def _landed(self, table: Table) -> DataFrame:
        return read_landed(self.spark, self.path(table), table)
