"""Queries for building and maintaining the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starcensus.jobs import (
    archive,
    crawl,
    enrichment,
    follow_up,
    listing,
    maintenance,
    publish,
    refresh,
)
from starcensus.operators import quality, summaries
from starcensus.operators.scans import assign_ntiles
from starcensus.plans.period import AS_OF
from starcensus.schemas import (
    CRAWL_WINDOWS,
    FETCH_LOG,
    REPOS,
    REPOS_LEGACY,
    SEARCH_HITS,
)
from starcensus.sources.catalog import Catalog
from starcensus.sources.dataset import Dataset
from starcensus.sources.scratch import scratch_path


def migrate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy catalog migrated to the current schema."""
    return maintenance.migrate_catalog(
        spark, Dataset(spark, data_dir).legacy_copy()
    ).repos()


def enumerate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after upserting the landed search pages."""
    dataset = Dataset(spark, data_dir)
    return listing.enumerate_catalog(
        spark, dataset.path(FETCH_LOG), dataset.working_copy()
    ).repos()


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after enriching pending repositories from the landed responses."""
    dataset = Dataset(spark, data_dir)
    catalog_dir = dataset.working_copy()
    enrichment.enrich_catalog(spark, dataset.path(FETCH_LOG), catalog_dir)
    return Catalog(spark, catalog_dir).repos()


def enrich_in_limited_runs(
    spark: SparkSession, data_dir: str, runs: int = 3, limit: int = 500
) -> DataFrame:
    """Run consecutive enrichment batches capped at ``limit`` and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    catalog_dir = dataset.working_copy()
    run_outcomes = [
        enrichment.enrich_catalog(spark, dataset.path(FETCH_LOG), catalog_dir, limit)
        .outcomes()
        .selectExpr(f"{run} AS run", "position", "repo_id", "full_name", "outcome")
        for run in range(1, runs + 1)
    ]
    return reduce(DataFrame.unionByName, run_outcomes)


def crawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after applying search pages and metadata responses in arrival order."""
    dataset = Dataset(spark, data_dir)
    return crawl.crawl_catalog(
        spark, dataset.path(FETCH_LOG), dataset.working_copy()
    ).repos()


def crawl_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's starting and ending enrichment queue size, additions and retries."""
    return crawl.report_runs(spark, Dataset(spark, data_dir).path(FETCH_LOG), data_dir)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full scheduled refresh on the legacy catalog and return the published metrics."""
    dataset = Dataset(spark, data_dir)
    release = refresh.scheduled_refresh(
        spark,
        dataset.path(FETCH_LOG),
        scratch_path(spark, "catalog"),
        scratch_path(spark, "site"),
        AS_OF,
        restore_repos=dataset.path(REPOS_LEGACY),
        restore_windows=dataset.path(CRAWL_WINDOWS),
    )
    return publish.read_summary_metrics(release)


def upsert_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded search hits and return the catalog with each row's merge action."""
    dataset = Dataset(spark, data_dir)
    return maintenance.merge_hits(
        spark, dataset.path(SEARCH_HITS), dataset.working_copy()
    )


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current and legacy catalogs, taking each column group from the fresher source."""
    dataset = Dataset(spark, data_dir)
    return maintenance.merge_other_catalog(
        spark, dataset.legacy_repos(), dataset.working_copy(), REPOS_LEGACY.name
    )


def compact_catalog(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Upsert hits and checkpoints over several runs, compacting and reporting storage each time."""
    dataset = Dataset(spark, data_dir)
    hits = assign_ntiles(dataset.search_hits(), "hit_id", runs, "run")
    checkpoints = assign_ntiles(dataset.window_marks(), "mark_id", runs, "run")
    action_counts = "count_if(action = 'inserted') AS inserted, count_if(action = 'updated') AS superseded"
    catalog, reports = Catalog(spark, dataset.working_copy()), []
    for run in range(1, runs + 1):
        run_filter = f"run = {run}"
        merge_results = {
            (REPOS, "stars"): maintenance.upsert_hits(catalog, hits.where(run_filter)),
            (CRAWL_WINDOWS, "fetched"): maintenance.upsert_checkpoints(
                catalog, checkpoints.where(run_filter)
            ),
        }
        catalog = archive.compact_catalog(
            spark, catalog.folder.path(), scratch_path(spark, "run")
        )
        reports += [
            archive.storage_report(catalog, *table_and_column)
            .withColumn(
                "written", actions.selectExpr(f"struct({action_counts})").scalar()
            )
            .selectExpr(f"{run} AS run", "*")
            for table_and_column, actions in merge_results.items()
        ]
    metrics = "live_rows", "written.*", "control_total", "stored_rows", "stored_bytes"
    return reduce(DataFrame.union, reports).select("run", "table_name", *metrics)


def compact_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed responses the crawled catalog depends on and what each contributes."""
    landing_path = Dataset(spark, data_dir).path(FETCH_LOG)
    return archive.compact_fetch_log(
        spark, landing_path, data_dir, scratch_path(spark, "archive")
    )


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog size, enrichment progress, fork count, star range and completed windows."""
    dataset = Dataset(spark, data_dir)
    return summaries.catalog_stats(dataset.repos(), dataset.windows())


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the crawl's invariants."""
    return Dataset(spark, data_dir).catalog.audit()


def catalog_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which repositories in either catalog were seen again or absent from a full recrawl."""
    dataset = Dataset(spark, data_dir)
    return follow_up.check_presence(
        spark,
        dataset.path(FETCH_LOG),
        dataset.path(SEARCH_HITS),
        [data_dir, dataset.legacy_copy()],
        scratch_path(spark, "missing"),
    )


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories added, removed or changed since the legacy catalog."""
    dataset = Dataset(spark, data_dir)
    return quality.catalog_diff(dataset.legacy_repos(), dataset.repos())


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names shared by several repositories, which would all get the same enrichment data."""
    return quality.name_collisions(Dataset(spark, data_dir).repos())


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per repository with a duplicate name, flagging names that are likely stale."""
    return quality.find_repos_with_duplicate_names(Dataset(spark, data_dir).repos())


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repositories with mismatches between search and the metadata service."""
    return quality.source_disagreement(Dataset(spark, data_dir).repos())
