"""Named streaming queries. Each runs until all landed files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.schemas import (
    CORE_COLUMNS,
    ENRICHMENT_VALUES,
    FETCH_LOG,
    SEARCH_HITS,
    WINDOW_MARKS,
)
from starcensus.sources.dataset import Dataset
from starcensus.sources.scratch import scratch_path
from starcensus.streaming import ingest, monitors, sightings


def stream_enumerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new catalog from incoming search pages and return its core columns."""
    log_path = Dataset(spark, data_dir).path(FETCH_LOG)
    catalog = ingest.stream_enumerate(spark, log_path, scratch_path(spark, "catalog"))
    return catalog.repos().select(*CORE_COLUMNS)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming enrichment responses and return each repository's enrichment columns."""
    dataset = Dataset(spark, data_dir)
    catalog = ingest.stream_enrich(
        spark, dataset.path(FETCH_LOG), dataset.working_copy()
    )
    return catalog.repos().select(
        "repo_id", "full_name", "eco_synced_at", *ENRICHMENT_VALUES
    )


def stream_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous crawl and return the resulting catalog's repositories."""
    dataset = Dataset(spark, data_dir)
    return ingest.stream_crawl(
        spark, dataset.path(FETCH_LOG), dataset.working_copy()
    ).repos()


def stream_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous crawl's change feed: each write's post-image and changed columns."""
    dataset = Dataset(spark, data_dir)
    return ingest.stream_catalog_changes(
        spark, dataset.path(FETCH_LOG), dataset.working_copy()
    )


def stream_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each known listing window's state: finished, skipped, waiting, open or unvisited."""
    dataset = Dataset(spark, data_dir)
    return ingest.stream_crawl_frontier(
        spark, dataset.path(FETCH_LOG), dataset.working_copy()
    )


def stream_facet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain topic and language totals as search hits overwrite repository records."""
    hits_path = Dataset(spark, data_dir).path(SEARCH_HITS)
    return sightings.stream_facet_totals(
        spark, hits_path, data_dir, _new_state_path(spark)
    )


def stream_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 1,000 repositories as search hits arrive."""
    hits_path = Dataset(spark, data_dir).path(SEARCH_HITS)
    return sightings.stream_top_repos(
        spark, hits_path, data_dir, _new_state_path(spark)
    )


def stream_band_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect search hits that move a repository to another star band."""
    hits_path = Dataset(spark, data_dir).path(SEARCH_HITS)
    return sightings.stream_band_crossings(spark, hits_path, _new_state_path(spark))


def stream_fetch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, errors and rate limits in one-hour windows that slide every 15 minutes."""
    log_path = Dataset(spark, data_dir).path(FETCH_LOG)
    return monitors.stream_fetch_rates(spark, log_path, _new_state_path(spark))


def stream_failing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repository names whose enrichment fails repeatedly across runs."""
    log_path = Dataset(spark, data_dir).path(FETCH_LOG)
    return monitors.stream_failing_names(spark, log_path, _new_state_path(spark))


def stream_enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search hit to the first response for its repository name within one day."""
    dataset = Dataset(spark, data_dir)
    hits_path = dataset.path(SEARCH_HITS)
    log_path = dataset.path(FETCH_LOG)
    return monitors.stream_enrichment_lag(
        spark, hits_path, log_path, _new_state_path(spark)
    )


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed windows and fetched and missed repositories per star band."""
    marks_path = Dataset(spark, data_dir).path(WINDOW_MARKS)
    return monitors.stream_crawl_progress(
        spark, marks_path, data_dir, _new_state_path(spark)
    )


def _new_state_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")
