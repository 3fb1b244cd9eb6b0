"""Append-only history in plain partitioned Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.operators.joins import filter_by_keys
from starcensus.schemas import Table
from starcensus.sources.files import Folder

# Maximum number of keys to push down to the Parquet reader. More would hit most pages anyway.
MAX_PUSHED_KEYS = 1000


class Ledger:
    """An append-only table of immutable records, partitioned by the date of ``fetched_at``.

    A batch retried after a crash is appended again, so readers must tolerate duplicates. Each file
    is sorted by the ``sorted_by`` column, if one is given.
    """

    def __init__(
        self, folder: Folder, table: Table, sorted_by: str | None = None
    ) -> None:
        self._folder = folder
        self._table = table
        self._sorted_by = sorted_by
        self._name = f"history/{table.name}"
        self._filed = Table(table.name, {**table.columns, "day": "date"})

    def append(self, rows: DataFrame) -> None:
        output_df = self._table.project(rows).withColumn(
            "day", F.expr("CAST(fetched_at AS date)")
        )
        output_df = output_df.hint("rebalance", "day")
        if self._sorted_by:
            output_df = output_df.sortWithinPartitions("day", self._sorted_by)
        output_df.write.parquet(self._folder.path(self._name), "append", "day")

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """Read all rows, or prune to the date partitions in the single-column ``days``."""
        if not self._folder.exists(self._name):
            return self._table.empty(self._folder.spark)
        df = self._folder.read_table(self._filed, self._name)
        if days is not None:
            df = df.where(
                F.col("day").isin([day for (day,) in days.distinct().collect()])
            )
        return df.drop("day")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return rows across all dates whose ``sorted_by`` value is in ``keys``.

        Small key sets are pushed down so that Parquet page indexes can skip non-matching pages.
        Larger sets are joined against a full scan.
        """
        keys = keys.select(self._sorted_by).distinct()
        collected_keys = keys.take(MAX_PUSHED_KEYS + 1)
        if len(collected_keys) > MAX_PUSHED_KEYS:
            return filter_by_keys(self.read(), keys)
        return self.read().where(
            F.col(self._sorted_by).isin([key for (key,) in collected_keys])
        )
