"""Catalog maintenance jobs: migrate the schema and merge data from other sources."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.operators import checkpoints, merge
from starcensus.operators.responses import normalize_hits
from starcensus.operators.window_tree import completed_subtrees
from starcensus.schemas import BOUNDS, CRAWL_WINDOWS, REPOS, SEARCH_HITS, WINDOW_MARKS
from starcensus.scope import Scope
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import read_landed
from starcensus.sources.scratch import materialize
from starcensus.sources.tables import Merge


def migrate_catalog(spark: SparkSession, catalog_dir: str) -> Catalog:
    """Migrate both catalog tables to the current schema, creating them if missing. Idempotent."""
    catalog = Catalog(spark, catalog_dir)
    migrate_outdated_tables(catalog)
    return catalog


def migrate_outdated_tables(catalog: Catalog) -> None:
    """Write whichever of ``REPOS`` and ``CRAWL_WINDOWS`` is missing or still in imported form."""
    outdated = [
        table for table in (REPOS, CRAWL_WINDOWS) if not catalog.is_current(table)
    ]
    if outdated:
        catalog.commit(replace={table: catalog.read(table) for table in outdated})


def merge_hits(spark: SparkSession, hits_dir: str, catalog_dir: str) -> DataFrame:
    """Upsert decoded search hits and return the updated catalog with each row's ``action``."""
    catalog = Catalog(spark, catalog_dir)
    actions = upsert_hits(catalog, read_landed(spark, hits_dir, SEARCH_HITS))
    return catalog.repos().join(actions, "repo_id", "left").fillna({"action": "kept"})


def upsert_hits(catalog: Catalog, hits: DataFrame) -> DataFrame:
    """Upsert the latest hit per id and return its ``action``: ``inserted`` or ``updated``."""
    edits = materialize(merge.latest_listing_edits(normalize_hits(hits), ["hit_id"]))
    existing = catalog.fetch(REPOS, edits, ["repo_id"]).withColumn(
        "action", F.lit("updated")
    )
    catalog.commit(upsert={REPOS: Merge(edits, merge.apply_edits)})
    return (
        edits.select("repo_id")
        .join(existing, "repo_id", "left")
        .fillna({"action": "inserted"})
    )


def merge_other_catalog(
    spark: SparkSession, other: DataFrame, catalog_dir: str, other_name: str = "other"
) -> DataFrame:
    """Merge newer data from another catalog and return the result with provenance columns."""
    catalog = Catalog(spark, catalog_dir)
    merged = merge.merge_catalogs(
        catalog.repos(), other, names=(REPOS.name, other_name)
    )
    return _replace_repos(catalog, merged)


def merge_checkpoint_writes(
    spark: SparkSession, checkpoint_writes_dir: str, catalog_dir: str
) -> DataFrame:
    """Merge later checkpoint writes into the catalog and return the resulting checkpoints."""
    catalog = Catalog(spark, catalog_dir)
    upsert_checkpoints(catalog, read_landed(spark, checkpoint_writes_dir, WINDOW_MARKS))
    return catalog.windows()


def upsert_checkpoints(catalog: Catalog, checkpoint_writes: DataFrame) -> DataFrame:
    """Upsert checkpoints and return each window's ``action``: ``inserted`` or ``updated``."""
    existing = catalog.fetch(
        CRAWL_WINDOWS, checkpoint_writes.select(*BOUNDS).distinct()
    )
    catalog.commit(
        upsert={CRAWL_WINDOWS: checkpoints.merge_marks(existing, checkpoint_writes)}
    )
    updated = existing.selectExpr(*BOUNDS, "'updated' AS action")
    window_keys = checkpoint_writes.select(*BOUNDS).distinct()
    return window_keys.join(updated, list(BOUNDS), "left").fillna(
        {"action": "inserted"}
    )


def record_completed_subtrees(
    spark: SparkSession, catalog_dir: str, scope: Scope, done_at: datetime
) -> DataFrame:
    """Add and return the interior checkpoints that let a resumed crawl skip completed subtrees."""
    catalog = Catalog(spark, catalog_dir)
    windows = catalog.windows()
    subtrees = materialize(
        completed_subtrees(windows.where("done_at IS NOT NULL"), scope)
    )
    checkpoint_writes = checkpoints.build_checkpoints(
        subtrees.withColumn("interior", F.lit(True)), done_at
    )
    catalog.commit(upsert={CRAWL_WINDOWS: checkpoint_writes})
    return subtrees


def _replace_repos(catalog: Catalog, annotated: DataFrame) -> DataFrame:
    """Overwrite the repositories, including the provenance columns, which other readers ignore."""
    table = replace(REPOS, columns=dict(annotated.dtypes) | REPOS.columns)
    catalog.commit(replace={table: annotated})
    return catalog.read(table)
