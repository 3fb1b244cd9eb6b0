"""Maintain the fetcher's next batch of names without ranking the whole catalog each time.

The catalog caches the *head* of the queue, which spans many batches. Only repositories changed by
newly applied log rows can enter or leave it. All pending rows are re-ranked only when the head
cannot fill a batch, or when another job has written repositories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.operators import queue
from starcensus.schemas import REPOS, Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.scratch import materialize

HEAD_SIZE = 40 * queue.BATCH_SIZE

LAST_ATTEMPTS = Table(
    "last_attempts",
    {"run_id": "string", "full_name": "string", "seq": "bigint", "answered": "boolean"},
    key=("run_id", "full_name"),
    partition_by=("run_id",),
)
NEWEST_ATTEMPT = Table(
    "newest_attempt",
    {"run_id": "string", "fetched_at": "timestamp_ntz", "seq": "bigint"},
)
WORK_QUEUE = Table(
    "work_queue",
    {"position": "int", "repo_id": "bigint", "full_name": "string", "stars": "int"},
)
QUEUE_HEAD = Table("queue_head", WORK_QUEUE.columns)

_QUEUE_COLUMNS = ["repo_id", "full_name", "stars", "eco_synced_at"]


def publish_queue(
    catalog: Catalog, attempts: DataFrame, changed_ids: DataFrame, since: int
) -> None:
    """Commit the next batch of pending names, excluding those that failed in the current run.

    ``changed_ids`` holds the ids of all repositories written after version ``since``.
    """
    stored_attempt = catalog.read(NEWEST_ATTEMPT)
    latest_attempt = materialize(
        queue.newest_attempt(
            NEWEST_ATTEMPT.project(attempts).unionByName(stored_attempt)
        )
    )
    newer_attempts = catalog.newer(
        LAST_ATTEMPTS, LAST_ATTEMPTS.project(attempts), ["seq"]
    )
    unresolved = catalog.read_partitions(LAST_ATTEMPTS, latest_attempt).where(
        "NOT answered"
    )
    failed_names = materialize(
        queue.get_failed_names(
            queue.filter_same_run(
                unresolved.unionByName(newer_attempts), latest_attempt
            )
        )
    )

    batch = None
    has_all_pending = catalog.progress.get("queue_is_whole")
    if catalog.progress.get("queue_follows") == since:
        head = materialize(
            queue.get_next_batch(
                _get_queue_candidates(catalog, changed_ids, has_all_pending), HEAD_SIZE
            )
        )
        has_all_pending = has_all_pending and head.count() < HEAD_SIZE
        batch = materialize(
            queue.get_next_batch(_as_pending(head), queue.BATCH_SIZE, failed_names)
        )
    if batch is None or not has_all_pending and batch.count() < queue.BATCH_SIZE:
        head = materialize(queue.get_next_batch(catalog.repos(), HEAD_SIZE))
        has_all_pending = head.count() < HEAD_SIZE
        batch = queue.get_next_batch(catalog.repos(), queue.BATCH_SIZE, failed_names)
    catalog.commit(
        replace={NEWEST_ATTEMPT: latest_attempt, QUEUE_HEAD: head, WORK_QUEUE: batch},
        upsert={LAST_ATTEMPTS: newer_attempts},
        progress={
            "queue_follows": catalog.written_in(REPOS),
            "queue_is_whole": has_all_pending,
        },
    )


def prune_successful_attempts(catalog: Catalog, through_seq: int) -> None:
    """Drop successful attempts up to ``through_seq``. They only serve to supersede earlier failures."""
    should_retain = ~F.col("answered") | (F.col("seq") > through_seq)
    catalog.commit(
        replace={LAST_ATTEMPTS: catalog.read(LAST_ATTEMPTS).where(should_retain)}
    )


def _get_queue_candidates(
    catalog: Catalog, changed_ids: DataFrame, has_all_pending: bool
) -> DataFrame:
    """Merge changed rows into the head. Rows past a partial head have unknown rank and are dropped."""
    head = _as_pending(catalog.read(QUEUE_HEAD))
    changed_repos = catalog.fetch(REPOS, changed_ids, _QUEUE_COLUMNS)
    if not has_all_pending:
        sort_key = F.expr("struct(stars IS NULL, -bigint(stars), full_name, repo_id)")
        changed_repos = changed_repos.where(
            sort_key <= head.select(F.max(sort_key)).scalar()
        )
    return head.join(changed_ids, "repo_id", "left_anti").unionByName(changed_repos)


def _as_pending(head: DataFrame) -> DataFrame:
    return head.withColumn("eco_synced_at", F.lit(None).cast("timestamp_ntz")).select(
        _QUEUE_COLUMNS
    )
