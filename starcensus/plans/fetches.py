"""Fetch log queries: decoded responses, the enrichment queue and service health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.jobs import decoding
from starcensus.operators import fetch_stats, queue, responses
from starcensus.schemas import FETCH_LOG
from starcensus.sources.dataset import Dataset
from starcensus.sources.scratch import scratch_path


def decode_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each landed search page into one typed row per repository."""
    landing_path = Dataset(spark, data_dir).path(FETCH_LOG)
    return decoding.decode_search_pages(
        spark, landing_path, scratch_path(spark, "quarantine")
    )


def decode_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each landed metadata document into a typed row."""
    landing_path = Dataset(spark, data_dir).path(FETCH_LOG)
    return decoding.decode_documents(
        spark, landing_path, scratch_path(spark, "quarantine")
    )


def classify_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetch attempt by outcome and whether it is retryable."""
    return responses.classify_attempts(Dataset(spark, data_dir).decoded_log())


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reasons responses are quarantined."""
    return responses.rejection_reasons(Dataset(spark, data_dir).decoded_log())


def stale_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously synced repositories whose enrichment is stale, with the reason."""
    dataset = Dataset(spark, data_dir)
    return queue.stale(dataset.repos(), responses.normalize_hits(dataset.search_hits()))


def next_enrichment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next pending repositories to fetch, excluding the current run's failures."""
    dataset = Dataset(spark, data_dir)
    return queue.get_next_batch(
        dataset.repos(), skip=queue.get_current_run_failures(dataset.fetch_log())
    )


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the enrichment queue per star band: response received, failing or not attempted."""
    dataset = Dataset(spark, data_dir)
    return queue.backlog(dataset.repos(), dataset.decoded_log())


def retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metadata service errors and the resulting backoff time per run."""
    return fetch_stats.retry_stats(Dataset(spark, data_dir).fetch_log())


def enrich_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the repository names marked as synced or skipped in each run."""
    return fetch_stats.run_summary(Dataset(spark, data_dir).decoded_log())


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's usage of the services' request quotas."""
    dataset = Dataset(spark, data_dir)
    return fetch_stats.quota_usage(dataset.fetch_log(), dataset.crawl_runs())


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals in which most requests to a service failed."""
    return fetch_stats.outage_episodes(Dataset(spark, data_dir).fetch_log())
