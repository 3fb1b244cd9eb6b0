"""Export the catalog as size-capped shards by star count and creation date, for range queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcensus.operators.placement import WindowGrid
from starcensus.operators.population import filter_in_scope
from starcensus.operators.window_tree import plan_windows
from starcensus.schemas import BOUND_COLUMNS, REPOS, Table
from starcensus.scope import Scope
from starcensus.sources.catalog import Catalog
from starcensus.sources.files import Folder
from starcensus.sources.versions import new_release

MANIFEST = Table(
    "manifest",
    {"shard": "int", **BOUND_COLUMNS, "shard_rows": "bigint", "oversize": "boolean"},
)
SHARDS = Table("shards", {**REPOS.columns, "shard": "int"})


def export_shards(
    spark: SparkSession,
    catalog_dir: str,
    out_dir: str,
    scope: Scope,
    parts: int = 256,
    rows_per_file: int = 1_000_000,
) -> Folder:
    """Replace the export in ``out_dir``. Each shard holds at most ``1 / parts`` of the rows.

    The exception is a single star count on a single day, which cannot be split and is marked
    ``oversize``. Each shard is a partition directory, and large ones are written by multiple tasks.
    """
    repos = Catalog.existing(spark, catalog_dir).repos()
    scoped_repos = filter_in_scope(repos, scope)
    row_count = scoped_repos.count()
    max_shard_rows = max(1, -(-row_count // parts))
    n_tasks = max(spark.sparkContext.defaultParallelism, row_count // rows_per_file)
    target_file_rows = min(
        rows_per_file, max(max_shard_rows, row_count // (4 * n_tasks))
    )
    # A tree level has fewer than ``parts`` split nodes, which bounds this unpartitioned window.
    shard_id = F.row_number().over(Window.orderBy("star_min", "date_min"))
    leaves = plan_windows(repos, replace(scope, cap=max_shard_rows)).where(
        "NOT interior AND total_count > 0"
    )
    manifest = leaves.withColumns(
        {
            "shard": shard_id,
            "shard_rows": F.col("total_count"),
            "oversize": F.col("truncated"),
        }
    )
    with new_release(spark, out_dir) as release:
        MANIFEST.project(manifest).write.parquet(release.path(MANIFEST.name))
        salt = F.expr(f"pmod(xxhash64(repo_id), ceil(shard_rows / {target_file_rows}))")
        sharded_repos = WindowGrid(read_manifest(release)).inside(scoped_repos)
        SHARDS.project(sharded_repos.repartition(n_tasks, "shard", salt)).write.parquet(
            release.path(SHARDS.name), partitionBy="shard"
        )
    return release


def read_manifest(release: Folder) -> DataFrame:
    return release.read_table(MANIFEST, MANIFEST.name)


def read_shards(release: Folder) -> DataFrame:
    """Read all exported rows, including the ``shard`` column."""
    return release.read_table(SHARDS, SHARDS.name)


def read_range(release: Folder, scope: Scope) -> DataFrame:
    """Read the exported rows within ``scope``, pruning shards that do not overlap it."""
    overlapping = read_manifest(release).where(
        f"""star_min <= {scope.max_stars} AND star_max >= {scope.min_stars}
            AND date_min <= DATE '{scope.last_day}' AND date_max >= DATE '{scope.first_day}'"""
    )
    shard_ids = [row.shard for row in overlapping.select("shard").collect()]
    repos = read_shards(release).where(F.col("shard").isin(shard_ids))
    return filter_in_scope(repos, scope).select(*REPOS.columns)
