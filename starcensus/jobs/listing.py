"""Listing jobs: ingest landed search pages into the catalog, and resume a window crawl."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcensus.operators import checkpoints, merge, responses, visits
from starcensus.operators.checkpoints import PAGE_OUTLINES
from starcensus.operators.placement import WindowGrid
from starcensus.operators.population import filter_in_scope
from starcensus.operators.visits import VISITED
from starcensus.operators.window_tree import pending_windows, plan_windows
from starcensus.schemas import (
    BOUND_COLUMNS,
    BOUNDS,
    CORE_COLUMNS,
    CRAWL_WINDOWS,
    QUARANTINE,
    REPOS,
    Table,
)
from starcensus.scope import Scope
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import read_new_files
from starcensus.sources.scratch import materialize, temporary_scratch
from starcensus.sources.tables import TOMBSTONE_COLUMN, Merge, Upserts

# The log position that each repository's listing came from.
LISTED_AT = Table(
    "listed_at",
    {"repo_id": "bigint", "seq": "bigint", "position": "int"},
    key=("repo_id",),
)
DRAINED = Table(
    "drained",
    {**BOUND_COLUMNS, "position": "int", "page": "int", **CORE_COLUMNS},
    key=(*BOUNDS, "position"),
)


def enumerate_catalog(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    file_format: str = "parquet",
) -> Catalog:
    """Upsert the repositories from all landed search pages, and checkpoint the completed windows.

    Enrichment data is preserved, invalid pages are quarantined, and a rerun parses only new files.
    """
    catalog = Catalog(spark, catalog_dir)
    steps = newer_listings, checkpoint_changes
    _ingest_new_pages(catalog, "enumerate", landing_dir, file_format, *steps)
    return catalog


def checkpoint_listing(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    file_format: str = "parquet",
) -> Catalog:
    """Checkpoint the windows completed by the landed pages, without modifying repositories.

    Use this when the pages' repositories are stored separately. Idempotent.
    """
    catalog = Catalog(spark, catalog_dir)
    _ingest_new_pages(
        catalog, "checkpoint", landing_dir, file_format, checkpoint_changes
    )
    return catalog


def newer_listings(catalog: Catalog, decoded: DataFrame) -> Upserts:
    """Build the listing upserts for a log batch. The highest ``seq`` wins across all batches."""
    updates = catalog.newer(LISTED_AT, responses.sightings(decoded), merge.PAGE_ORDER)
    return {
        REPOS: Merge(merge.listing_edits(updates), merge.apply_edits),
        LISTED_AT: updates,
    }


def checkpoint_changes(catalog: Catalog, decoded: DataFrame) -> Upserts:
    """Build the checkpoint upserts for the windows in a log batch and for their ancestors.

    Earlier pages are read only for these windows. A batch that completes a subtree also checkpoints
    every ancestor it completes, whether the ancestor's probe is in this batch or an earlier one.
    """
    new_outlines = checkpoints.page_outlines(
        responses.get_search_pages(decoded)
    ).dropDuplicates(["seq"])
    outlines = new_outlines
    visited = VISITED.empty(catalog.spark)
    has_history = catalog.is_current(VISITED)
    if has_history:
        new_outlines = materialize(new_outlines)
        if new_outlines.isEmpty():
            return {}
        outlines = new_outlines.unionByName(
            catalog.lookup(PAGE_OUTLINES, new_outlines.select(*BOUNDS))
        )
    summaries = materialize(
        visits.summarize_visits(checkpoints.window_states(outlines))
    )
    if has_history:
        visited = catalog.read_partitions(
            VISITED, visits.get_ancestor_partition_keys(summaries)
        )
        summaries = materialize(visits.with_ancestors(summaries, visited))

    window_keys = summaries.select(*BOUNDS).union(visits.get_child_windows(summaries))
    windows = catalog.lookup(CRAWL_WINDOWS, window_keys)
    resolved = materialize(visits.resolve_checkpoints(summaries, visited, windows))
    checkpoint_writes = resolved.where("is_changed").selectExpr(
        *BOUNDS, "checkpoint.*", f"checkpoint IS NULL AS {TOMBSTONE_COLUMN}"
    )
    return {
        PAGE_OUTLINES: new_outlines,
        VISITED: resolved,
        CRAWL_WINDOWS: checkpoint_writes,
    }


def resume_enumeration(
    spark: SparkSession, catalog_dir: str, scope: Scope, done_at: datetime
) -> Catalog:
    """Complete the window crawl of a scope, using the catalog's own rows as the source.

    Completed subtrees are skipped. The remaining windows are split and their rows written to the
    ``drained`` table. Rows and checkpoints are committed atomically, so a window is never
    checkpointed before its rows are stored or its child windows are checkpointed.
    """
    catalog = Catalog(spark, catalog_dir)
    repos = catalog.repos()
    windows = catalog.windows()
    pending = materialize(pending_windows(plan_windows(repos, scope), windows, scope))
    if not pending.isEmpty():
        leaf_grid = WindowGrid(
            pending.where("NOT interior AND total_count > 0").select(*BOUNDS)
        )
        checkpoint_writes = checkpoints.build_checkpoints(pending, done_at, scope.cap)
        catalog.commit(
            replace={
                CRAWL_WINDOWS: checkpoints.merge_marks(windows, checkpoint_writes)
            },
            upsert={DRAINED: leaf_grid.drain(filter_in_scope(repos, scope), scope.cap)},
        )
    return catalog


def _ingest_new_pages(
    catalog: Catalog,
    reader: str,
    landing_dir: str,
    file_format: str,
    *steps: Callable[[Catalog, DataFrame], Upserts],
) -> None:
    with temporary_scratch(catalog.spark):
        log, file_upserts = read_new_files(catalog, reader, landing_dir, file_format)
        if file_upserts:
            pages = log.where(f"{responses.IS_SEARCH} AND status = 200")
            decoded = materialize(responses.decode(pages))
            catalog.commit(
                upsert={QUARANTINE: responses.rejected(decoded), **file_upserts},
                steps=[partial(step, catalog, decoded) for step in steps],
            )
