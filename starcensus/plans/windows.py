"""Named queries for planning, resuming and validating the window crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.jobs import follow_up, listing, maintenance, shards
from starcensus.operators import (
    checkpoints,
    coverage,
    population,
    responses,
    window_checks,
    window_tree,
)
from starcensus.operators.joins import join_lookup
from starcensus.plans.period import AS_OF, SCOPE
from starcensus.schemas import FETCH_LOG, WINDOW_MARKS
from starcensus.scope import Scope
from starcensus.sources.dataset import Dataset
from starcensus.sources.scratch import scratch_path


def select_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the crawl's target population, with star bands and their priorities."""
    return population.select_population(Dataset(spark, data_dir).repos(), SCOPE)


def run_band_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing run's star bands in crawl order, with the repositories in each band."""
    dataset = Dataset(spark, data_dir)
    return population.run_band_plan(dataset.crawl_runs(), dataset.repos())


def plan_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the window tree that splits the population to fit the search result cap."""
    return window_tree.plan_windows(Dataset(spark, data_dir).repos(), SCOPE)


def pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that a resumed crawl still has to visit."""
    dataset = Dataset(spark, data_dir)
    plan_df = window_tree.plan_windows(dataset.repos(), SCOPE)
    return window_tree.pending_windows(plan_df, dataset.windows(), SCOPE)


def resume_enumeration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete an interrupted crawl and return the resulting checkpoints."""
    catalog_dir = Dataset(spark, data_dir).working_copy()
    return listing.resume_enumeration(spark, catalog_dir, SCOPE, AS_OF).windows()


def drain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate search pagination over the repositories in each stored leaf window."""
    dataset = Dataset(spark, data_dir)
    return window_checks.drain_windows(dataset.repos(), dataset.windows())


def checkpoints_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that each run fully paginated, split or left open."""
    pages_df = responses.get_search_pages(Dataset(spark, data_dir).decoded_log())
    states_df = checkpoints.window_states(checkpoints.page_outlines(pages_df))
    return states_df.drop(
        "last_seq", "first_fetched_at", "last_fetched_at", "incomplete"
    )


def checkpoint_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log's fully paginated windows and completed splits, and return all checkpoints."""
    dataset = Dataset(spark, data_dir)
    return listing.checkpoint_listing(
        spark, dataset.path(FETCH_LOG), dataset.working_copy()
    ).windows()


def plan_top_up_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered work list of gaps in completed-window coverage up to the reporting date."""
    marks_path = Dataset(spark, data_dir).path(WINDOW_MARKS)
    out_dir = scratch_path(spark, "top-up")
    return follow_up.plan_top_up(
        spark, data_dir, out_dir, Scope(last_day=AS_OF.date()), marks_path
    )


def merge_window_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later checkpoint writes into the stored checkpoints and return the result."""
    dataset = Dataset(spark, data_dir)
    return maintenance.merge_checkpoint_writes(
        spark, dataset.path(WINDOW_MARKS), dataset.working_copy()
    )


def completed_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return missing interior checkpoints whose child windows are both complete."""
    dataset = Dataset(spark, data_dir)
    catalog_dir = dataset.working_copy()
    maintenance.merge_checkpoint_writes(spark, dataset.path(WINDOW_MARKS), catalog_dir)
    return maintenance.record_completed_subtrees(spark, catalog_dir, SCOPE, AS_OF)


def write_capped_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shards and return each exported repository with its shard."""
    release = shards.export_shards(
        spark, data_dir, scratch_path(spark, "shards"), SCOPE
    )
    exported_df = join_lookup(
        shards.read_shards(release), shards.read_manifest(release), ["shard"]
    )
    return exported_df.select("repo_id", *shards.MANIFEST.columns)


def window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each completed window's counts against the current catalog."""
    dataset = Dataset(spark, data_dir)
    return window_checks.reconcile_counts(dataset.repos(), dataset.windows())


def uncovered_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories that are not covered by any completed window."""
    dataset = Dataset(spark, data_dir)
    return window_checks.uncovered_repos(dataset.repos(), dataset.windows(), SCOPE)


def overlapping_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed leaf windows that overlap, meaning a range was crawled more than once."""
    return window_checks.overlapping_leaves(
        _load_merged_windows(Dataset(spark, data_dir))
    )


def true_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crawl coverage per cell without double-counting overlapping windows."""
    return coverage.true_coverage(
        _load_merged_windows(Dataset(spark, data_dir)), AS_OF.date()
    )


def _load_merged_windows(data: Dataset) -> DataFrame:
    return checkpoints.merge_marks(data.windows(), data.window_marks())
