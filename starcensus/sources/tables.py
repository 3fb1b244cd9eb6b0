"""A directory of Parquet tables that are committed together atomically.

The manifest maps each table partition to its data directory. An upsert is a plain copy-on-write
Spark job: it merges its rows into the affected partitions and rewrites them. Readers only need to
scan files, reading one version of each partition.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from dataclasses import replace as changed
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.operators.joins import filter_by_keys, with_known_size
from starcensus.operators.ranking import get_newer_records
from starcensus.schemas import Table
from starcensus.session import run_concurrently
from starcensus.sizing import (
    estimated_bytes,
    has_known_size,
    is_plain_scan,
    is_tiny,
    source_bytes,
)
from starcensus.sources import partitions
from starcensus.sources.migration import migrate, read_with_merged_schema
from starcensus.sources.partitions import PARTITION_COLUMN
from starcensus.sources.scratch import materialize
from starcensus.sources.versions import VersionedFolder

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"

# Sentinel partition that no key hashes to. An empty table writes a file here to record its schema.
_EMPTY = -1


class Merge(NamedTuple):
    """Materialized changes with the table's key, and a function applying them to existing rows."""

    changes: DataFrame
    apply: Callable[[DataFrame, DataFrame], DataFrame]


Upserts = Mapping[Table, DataFrame | Merge]


@dataclass(frozen=True)
class Layout:
    """A table's storage layout, mapping each data directory to its live partitions.

    An ``imported`` table was written by another program, possibly with an older schema. It has no
    partitions until its first change rewrites it.
    """

    table: Table
    imported: str | None = None
    count: int = 1
    folders: Mapping[str, Sequence[int]] = field(default_factory=dict)
    size: int = 0
    version: int = 0

    def names(self, partition_ids: Collection[int] | None = None) -> dict[int, str]:
        """Map stored partition IDs to subdirectories, optionally limited to ``partition_ids``."""
        return {
            partition_id: f"{folder}/{PARTITION_COLUMN}={partition_id}"
            for folder, live_ids in self.folders.items()
            for partition_id in live_ids
            if partition_ids is None or partition_id in partition_ids
        }


def with_tombstones(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Build an upsert that writes ``df`` and deletes any of ``keys`` not present in it."""
    return df.unionByName(
        keys.withColumn(TOMBSTONE_COLUMN, F.lit(True)), allowMissingColumns=True
    )


def as_merge(table: Table, change: DataFrame | Merge) -> Merge:
    """Wrap a DataFrame in a ``Merge`` that overwrites by key. Return a ``Merge`` unchanged."""
    if isinstance(change, Merge):
        return change

    def overwrite_by_key(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        keys = with_known_size(changes_df.select(F.struct(*table.key).alias("_key")))
        unchanged_df = existing_df.join(
            keys, F.struct(*table.key) == F.col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.where(~F.col(TOMBSTONE_COLUMN)).select(*existing_df.columns)
        )

    tombstone_expr = (
        f"{TOMBSTONE_COLUMN} IS TRUE" if TOMBSTONE_COLUMN in change.columns else "false"
    )
    changes_table = Table(table.name, {**table.columns, TOMBSTONE_COLUMN: "boolean"})
    changes_df = changes_table.project(
        change.withColumn(TOMBSTONE_COLUMN, F.expr(tombstone_expr))
    )
    return Merge(
        changes_df if is_plain_scan(changes_df) else materialize(changes_df),
        overwrite_by_key,
    )


class TableFolder:
    """A set of tables and job progress metadata, committed together as one version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = VersionedFolder(spark, path)
        self.folder = self._versions.folder
        self._layouts = {
            name: Layout(**layout | {"table": Table(**layout["table"])})
            for name, layout in self._versions.manifest.get("tables", {}).items()
        }
        self._imports: dict[str, DataFrame] = {}
        self._retired: deque[tuple[float, str]] = deque()

    @property
    def version(self) -> int:
        return self._versions.number

    @property
    def progress(self) -> dict:
        return self._versions.manifest.get("progress", {})

    def tables(self) -> list[Table]:
        return [layout.table for layout in self._layouts.values()]

    def table(self, name: str) -> Table:
        """Return the definition of the named table."""
        if name not in self._layouts:
            raise ValueError(
                f"no table {name}; the folder has: {', '.join(sorted(self._layouts))}"
            )
        return self._layouts[name].table

    def is_current(self, table: Table) -> bool:
        """Return whether the table exists and all its files use the current schema."""
        return table.name in self._layouts and not self._layouts[table.name].imported

    def written_in(self, table: Table) -> int:
        """Return the version that last modified the table, or 0 if there is none."""
        return self._layout(table).version

    def read(self, table: Table, default: DataFrame | None = None) -> DataFrame:
        """Read the table in the current schema. If missing, return ``default`` or an empty table."""
        return (
            self._read(table)
            if default is None or table.name in self._layouts
            else default
        )

    def read_unmigrated(self, table: Table) -> DataFrame:
        """Like ``read``, but imported tables keep their columns and string-encoded lists."""
        import_path = self._layout(table).imported
        return self._import(import_path) if import_path else self.read(table)

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read the partitions written after ``version``."""
        folders = self._layout(table).folders
        newer_folders = [
            name for name in folders if self._versions.number_of(name) > version
        ]
        return self._read(
            table,
            {partition_id for name in newer_folders for partition_id in folders[name]},
        )

    def read_all_versions(self, table: Table) -> DataFrame:
        """Read all of the table's files in this directory, including superseded ones."""
        folders = (
            name for name in self.folder.names("data") if f"-{table.name}-" in name
        )
        paths = [
            path for name in folders for path in self._parts_in(f"data/{name}").values()
        ]
        return (
            self.folder.read_table(table, *paths) if paths else table.empty(self.spark)
        )

    def read_partitions(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the partitions that ``keys`` hash to. ``keys`` must have the partitioning columns."""
        layout = self._layout(table)
        if len(layout.names()) < 2:
            return self._read(table)
        return self._read(
            table, partitions.collect_partition_ids(layout.table, layout.count, keys)
        )

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return rows matching ``keys``, using partition pruning. Duplicate keys are allowed."""
        return filter_by_keys(self.read_partitions(table, keys), keys)

    def fetch(
        self, table: Table, keys: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize a ``lookup`` by full key. Buckets are never shuffled, even for many keys."""
        layout = self._layout(table)
        keys = with_known_size(keys.select(*table.key))
        partition_ids = (
            partitions.collect_partition_ids(table, layout.count, keys)
            if layout.count > 1
            else {0}
        )
        with self._in_place(table, partition_ids) as existing_df:
            matched_df = existing_df.join(keys, list(table.key), "left_semi")
            return materialize(matched_df.select(*columns or table.columns))

    def newer(self, table: Table, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Materialize the latest record per key in ``df``, if it is newer than the stored one."""
        return materialize(
            get_newer_records(df, self.read_partitions(table, df), table.key, order_by)
        )

    def commit(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        upsert: Upserts | None = None,
        progress: Mapping[str, object] | None = None,
        steps: Sequence[Callable[[], Upserts]] = (),
    ) -> None:
        """Commit the next version. Rows to upsert must be unique on their table's key.

        ``steps`` compute additional upserts for disjoint sets of tables. They run concurrently and
        all read the previous version. If one fails, the others' output is deleted, so repeated
        failures do not accumulate orphaned files.
        """
        writes = [partial(self._write, replace or {}, upsert or {})]
        writes += [lambda step=step: self._write({}, step()) for step in steps]
        with self.folder.undone_on_error():
            results = run_concurrently(self.spark, dict(enumerate(writes))).values()
        self._publish(
            {name: layout for layouts in results for name, layout in layouts.items()},
            progress or {},
        )

    def branch(self, path: str) -> None:
        """Shallow-clone this version to ``path``. The clone reads these files until it rewrites them."""
        self._successor(path, self.tables())._publish({}, self.progress)

    def copy(self, path: str, tables: Sequence[Table]) -> None:
        """Like ``branch``, but deep-clone the live rows of ``tables`` into new files."""
        target = self._successor(path, tables)
        target.commit(
            {table: target.read(table) for table in tables}, progress=self.progress
        )

    def superseded(self) -> list[str]:
        """List data directories the current version no longer references, without deleting them."""
        referenced, unreferenced = self._needed(), []
        for folder in (f"data/{name}" for name in self.folder.names("data")):
            if self._versions.number_of(folder) <= self.version:
                candidates = (
                    self._parts_in(folder).values()
                    if folder in referenced
                    else [folder]
                )
                unreferenced += [
                    self.folder.path(name)
                    for name in candidates
                    if name not in referenced
                ]
        return unreferenced

    def reclaim(self, retention_s: float = 0) -> None:
        """Delete only paths this instance wrote and superseded at least ``retention_s`` seconds ago."""
        while self._retired and time.monotonic() - self._retired[0][0] >= retention_s:
            self.folder.remove_own(self._retired.popleft()[1])

    def _write(
        self, replace: Mapping[Table, DataFrame], upsert: Upserts
    ) -> dict[str, Layout]:
        writes = {
            table.name: partial(write, table, data)
            for write, tables in ((self._replaced, replace), (self._upserted, upsert))
            for table, data in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def _replaced(self, table: Table, df: DataFrame, size: int | None = None) -> Layout:
        df = table.project(df)
        if size is None:
            df = df if has_known_size(df) else materialize(df)
            size = _estimate_output_bytes(df)
        layout = Layout(table, count=partitions.choose_partition_count(table, size))
        return self._with_written(
            layout, partitions.repartition_for_write(table, layout.count, df)
        )

    def _upserted(self, table: Table, change: DataFrame | Merge) -> Layout:
        """Rewrite the affected partitions, or the whole table if it needs repartitioning."""
        old_layout = self._layout(table)
        if isinstance(change, DataFrame) and self._is_first_load(table, change):
            inserts_df = (
                change.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
                if TOMBSTONE_COLUMN in change.columns
                else change
            )
            return self._replaced(table, inserts_df)
        changes_df, apply_changes = as_merge(table, change)
        size = (
            source_bytes(self._read(table)) if old_layout.imported else old_layout.size
        )
        size = max(size, _estimate_output_bytes(changes_df))
        if not self.is_current(table) or not partitions.is_partition_count_acceptable(
            table, old_layout.count, size
        ):
            return self._replaced(
                table, apply_changes(self._read(table), changes_df), size
            )

        affected_ids = partitions.collect_partition_ids(
            table, old_layout.count, changes_df
        )
        if not affected_ids:
            return old_layout
        replaced_ids = affected_ids | {_EMPTY}
        folders = {
            name: sorted(set(live_ids) - replaced_ids)
            for name, live_ids in old_layout.folders.items()
        }
        retained_layout = changed(
            old_layout,
            table=table,
            folders={name: live_ids for name, live_ids in folders.items() if live_ids},
            size=old_layout.size - source_bytes(self._read(table, replaced_ids)),
        )
        with self._in_place(table, affected_ids) as existing_df:
            merged_df = apply_changes(existing_df, changes_df)
            if not (table.bucketed and isinstance(change, Merge)):
                merged_df = partitions.repartition_for_write(
                    table, old_layout.count, merged_df
                )
            return self._with_written(retained_layout, merged_df)

    def _is_first_load(self, table: Table, df: DataFrame) -> bool:
        """Return whether the table is missing, or is empty and ``df`` is too large to write twice."""
        if table.name not in self._layouts:
            return True
        return self._layout(table).names().keys() == {_EMPTY} and not is_tiny(df)

    def _with_written(self, layout: Layout, df: DataFrame) -> Layout:
        data_dir = self._versions.new_data_folder(layout.table.name)
        partitions.write_partitions(
            layout.table, layout.count, df, self.folder.path(data_dir)
        )
        if not layout.folders and not self._parts_in(data_dir):
            empty_df = layout.table.empty(self.spark)
            empty_df.write.parquet(
                self.folder.path(f"{data_dir}/{PARTITION_COLUMN}={_EMPTY}")
            )
        return changed(
            layout,
            folders={**layout.folders, data_dir: sorted(self._parts_in(data_dir))},
            size=max(layout.size, 0) + self.folder.size(data_dir),
            version=self.version + 1,
        )

    def _publish(
        self, layouts: Mapping[str, Layout], progress: Mapping[str, object]
    ) -> None:
        merged_layouts = {**self._layouts, **layouts}
        previously_referenced = self._needed()
        self._versions.commit(
            {
                "tables": {
                    name: asdict(layout) for name, layout in merged_layouts.items()
                },
                "progress": {**self.progress, **progress},
            }
        )
        self._layouts = merged_layouts
        # Queue partitions before their parent directory, since deleting it releases ownership.
        superseded = sorted(
            filter(self.folder.is_own, previously_referenced - self._needed()),
            reverse=True,
        )
        self._retired.extend((time.monotonic(), name) for name in superseded)

    def _successor(self, path: str, tables: Sequence[Table]) -> TableFolder:
        """Return a new ``TableFolder`` that references ``tables`` and continues from this version."""
        target = type(self)(self.spark, path)
        resolve_path = self.folder.path
        if target.version:
            raise FileExistsError(f"{path} already holds tables")
        target._versions.number = self.version
        for layout in map(self._layout, tables):
            target._layouts[layout.table.name] = changed(
                layout,
                imported=layout.imported and resolve_path(layout.imported),
                folders={
                    resolve_path(folder): live_ids
                    for folder, live_ids in layout.folders.items()
                },
            )
        return target

    def _needed(self) -> set[str]:
        table_paths = (
            (*layout.folders, *layout.names().values())
            for layout in self._layouts.values()
        )
        return {self._versions.manifest_name}.union(*table_paths)

    def _parts_in(self, folder: str) -> dict[int, str]:
        partition_dirs = (
            name
            for name in self.folder.names(folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        )
        return {
            int(name.removeprefix(f"{PARTITION_COLUMN}=")): f"{folder}/{name}"
            for name in partition_dirs
        }

    def _layout(self, table: Table) -> Layout:
        return self._layouts.get(table.name) or Layout(table)

    def _read(
        self, table: Table, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        layout = self._layout(table)
        if layout.imported:
            return migrate(self._import(layout.imported), table)
        paths = layout.names(partition_ids).values()
        return (
            self.folder.read_table(table, *paths) if paths else table.empty(self.spark)
        )

    @contextmanager
    def _in_place(
        self, table: Table, partition_ids: Collection[int]
    ) -> Iterator[DataFrame]:
        layout = self._layout(table)
        paths = {
            partition_id: self.folder.path(name)
            for partition_id, name in layout.names(partition_ids).items()
        }
        if not (table.bucketed and paths):
            yield self._read(table, partition_ids)
            return
        with partitions.read_buckets(
            self.spark, table, layout.count, paths
        ) as bucketed_df:
            yield bucketed_df

    def _import(self, name: str) -> DataFrame:
        if name not in self._imports:
            self._imports[name] = read_with_merged_schema(
                self.spark, self.folder.pattern(name)
            )
        return self._imports[name]


def _estimate_output_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, capped at the size of the sources.

    The estimate accounts for column pruning, but multiplies the sizes of a join's inputs.
    """
    return min(source_bytes(df), estimated_bytes(df))
