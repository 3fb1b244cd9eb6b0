"""Streams that merge landed responses into the catalog, regardless of file arrival order.

Each micro-batch reads and writes only the partitions that contain its ids, names and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.jobs.crawl import commit_log, filter_unapplied
from starcensus.jobs.enrichment import build_enrichment_upserts
from starcensus.jobs.listing import checkpoint_changes, newer_listings
from starcensus.jobs.replaying import CHANGE_FEED, SEALED_SEQ_KEY, filter_unsealed
from starcensus.jobs.sealing import build_late_row_upserts, seal_overdue
from starcensus.operators import queue, responses, visits
from starcensus.operators.changes import FEED_COLUMNS
from starcensus.schemas import BOUND_COLUMNS, FETCH_LOG, QUARANTINE, REPOS, Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.scratch import materialize_result
from starcensus.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_foreach_batch,
)
from starcensus.streaming.work_queue import prune_successful_attempts, publish_queue

# The log sequence number of the latest enrichment result for each repository name.
ANSWERED_AT = Table(
    "answered_at", {"full_name": "string", "seq": "bigint"}, key=("full_name",)
)

WINDOW_QUEUE = Table(
    "window_queue",
    {"rank": "bigint", **BOUND_COLUMNS, "state": "string", "band_lo": "int"},
)


def stream_enumerate(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Catalog:
    """Upsert repositories from incoming search pages, which may arrive out of order."""
    catalog = Catalog(spark, catalog_dir)

    def process_batch(decoded: DataFrame) -> None:
        quarantine_upserts = {QUARANTINE: responses.rejected(decoded)}
        catalog.commit(
            upsert=quarantine_upserts, steps=[lambda: newer_listings(catalog, decoded)]
        )

    pages = _read_search_page_stream(spark, landing_dir, options)
    run_foreach_batch(
        "enumerate", pages, catalog, process_batch, options, responses.decode
    )
    return catalog


def stream_enrich(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Catalog:
    """Apply the latest enrichment result by name to each repository, even if already synced."""
    catalog = Catalog(spark, catalog_dir)

    def process_batch(decoded: DataFrame) -> None:
        newer_results = catalog.newer(ANSWERED_AT, responses.answers(decoded), ["seq"])
        upserts = {ANSWERED_AT: newer_results, QUARANTINE: responses.rejected(decoded)}
        catalog.commit(
            upsert=upserts,
            steps=[lambda: build_enrichment_upserts(catalog, newer_results)],
        )

    fetch_log = options.read(spark, landing_dir, FETCH_LOG)
    terminal_responses = fetch_log.where(
        f"{responses.IS_ENRICH} AND status IN (200, 404)"
    )
    run_foreach_batch(
        "enrich", terminal_responses, catalog, process_batch, options, responses.decode
    )
    return catalog


def stream_crawl(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> Catalog:
    """Apply search pages and enrichment results on arrival, and update the fetcher's ``work_queue``.

    Completed windows and splits are checkpointed with their repositories. A late-arriving file
    corrects the effects of later rows. The batch job and this stream share their progress state,
    so either can resume from the other.
    """
    catalog = Catalog(spark, catalog_dir)

    def process_batch(decoded: DataFrame) -> None:
        repos_version = catalog.written_in(REPOS)
        changed_ids = commit_log(
            catalog,
            filter_unapplied(catalog, decoded),
            build_late_row_upserts(catalog, decoded),
        )
        publish_queue(
            catalog,
            queue.attempts(filter_unsealed(catalog, decoded)),
            changed_ids,
            repos_version,
        )
        if seal_overdue(catalog, options.max_lateness):
            prune_successful_attempts(catalog, catalog.progress[SEALED_SEQ_KEY])

    fetch_log = options.read(spark, landing_dir, FETCH_LOG)
    run_foreach_batch(
        "crawl", fetch_log, catalog, process_batch, options, responses.decode
    )
    return catalog


def stream_catalog_changes(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Apply the crawl log and publish every write to ``change_feed`` for downstream replicas.

    Late-arriving files also correct the feed. The feed must be enabled from the start of the crawl.
    After that the catalog maintains it, whichever crawl job or stream applies the log.
    """
    catalog = Catalog(spark, catalog_dir)
    if not catalog.is_current(CHANGE_FEED):
        if "last_seq" in catalog.progress:
            raise ValueError(f"{catalog_dir} has been crawled without a change feed")
        catalog.commit(replace={CHANGE_FEED: CHANGE_FEED.empty(spark)})

    def process_batch(decoded: DataFrame) -> None:
        commit_log(
            catalog,
            filter_unapplied(catalog, decoded),
            build_late_row_upserts(catalog, decoded),
        )
        seal_overdue(catalog, options.max_lateness)

    fetch_log = options.read(spark, landing_dir, FETCH_LOG)
    run_foreach_batch(
        "catalog_changes", fetch_log, catalog, process_batch, options, responses.decode
    )
    return catalog.read(CHANGE_FEED).select(*FEED_COLUMNS)


def stream_crawl_frontier(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Checkpoint windows as their pages arrive, and update the fetcher's ``window_queue``.

    Return the state of every known window. Repositories are written by a separate job.
    """
    catalog = Catalog(spark, catalog_dir)

    def get_frontier() -> DataFrame:
        return visits.build_frontier(catalog.windows(), catalog.read(visits.VISITED))

    def process_batch(decoded: DataFrame) -> None:
        quarantine_upserts = {QUARANTINE: responses.rejected(decoded)}
        catalog.commit(
            upsert=quarantine_upserts,
            steps=[lambda: checkpoint_changes(catalog, decoded)],
        )
        catalog.commit(
            replace={WINDOW_QUEUE: visits.rank_pending_windows(get_frontier())}
        )

    pages = _read_search_page_stream(spark, landing_dir, options)
    run_foreach_batch(
        "crawl_frontier", pages, catalog, process_batch, options, responses.decode
    )
    return materialize_result(spark, get_frontier)


def _read_search_page_stream(
    spark: SparkSession, landing_dir: str, options: StreamOptions
) -> DataFrame:
    fetch_log = options.read(spark, landing_dir, FETCH_LOG)
    return fetch_log.where(f"{responses.IS_SEARCH} AND status = 200")
