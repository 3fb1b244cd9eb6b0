"""Combined crawl job: apply search pages and metadata responses in ``seq`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.functions.numbers import total
from starcensus.jobs.listing import checkpoint_changes
from starcensus.jobs.replaying import APPLIED, CHANGE_FEED, Replay, filter_unsealed
from starcensus.jobs.sealing import build_late_row_upserts, seal_overdue
from starcensus.operators import responses, serials
from starcensus.operators.fetch_stats import WAS_RETRIED, retry_stats
from starcensus.operators.joins import filter_by_keys
from starcensus.operators.ranking import get_latest_records
from starcensus.operators.responses import IS_ENRICH, IS_RATE_LIMIT, IS_SERVER_ERROR
from starcensus.operators.run_ledger import build_run_ledger
from starcensus.operators.summaries import catalog_stats
from starcensus.schemas import FETCH_LOG, QUARANTINE, REPOS, Table, partition_by_serial
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import read_landed, read_new_files
from starcensus.sources.scratch import (
    materialize,
    materialize_result,
    temporary_scratch,
)
from starcensus.sources.tables import Upserts

# Backoff time depends on the preceding errors, which may arrive late, so it cannot be tracked as a
# running total. Instead, store the attempts that were followed by a wait, without their bodies.
WAITS = Table(
    "waits",
    {name: dtype for name, dtype in FETCH_LOG.columns.items() if name != "body"},
    key=("seq",),
    partition_by=partition_by_serial("seq"),
)

_COUNTER_CONDITIONS = {
    "server_errors": f"{IS_ENRICH} AND {IS_SERVER_ERROR}",
    "rate_limit_hits": f"{IS_ENRICH} AND {IS_RATE_LIMIT}",
    "retries": f"{IS_ENRICH} AND {WAS_RETRIED}",
    "late_rows": "seq < last_seq",
}


def crawl_catalog(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    until_seq: int | None = None,
    file_format: str = "parquet",
    max_lateness: int | None = None,
) -> Catalog:
    """Apply new log rows to the catalog, up to ``until_seq`` if given.

    The result is equivalent to applying all rows in ``seq`` order, regardless of file arrival
    order. A row is reported as late if a higher ``seq`` was applied before it. Files fully
    processed by an earlier run are skipped.

    ``max_lateness`` declares how far a row may lag behind the highest ``seq``. State for older rows
    is dropped, and any that still arrive are recorded in the ``passed_over`` table.
    """
    catalog = Catalog(spark, catalog_dir)
    with temporary_scratch(spark):
        log, file_upserts = read_new_files(catalog, "crawl", landing_dir, file_format)
        if until_seq is not None:
            log, file_upserts = log.where(F.col("seq") <= until_seq), {}
        if file_upserts or until_seq is not None:
            decoded = materialize(responses.decode(filter_unapplied(catalog, log)))
            commit_log(
                catalog,
                decoded,
                {**file_upserts, **build_late_row_upserts(catalog, log)},
            )
    seal_overdue(catalog, max_lateness)
    return catalog


def crawl_report(catalog: Catalog) -> DataFrame:
    """Return one row with catalog size and progress, metadata errors and retries, and late rows."""
    counts = {
        name: F.lit(catalog.progress.get(name, 0)).cast("bigint")
        for name in _COUNTER_CONDITIONS
    }
    total_wait = retry_stats(catalog.read(WAITS)).select(total("retry_wait_s"))
    return (
        catalog_stats(catalog.repos(), catalog.windows())
        .select("total_repos", "enriched", "windows_done")
        .withColumns(counts | {"retry_wait_s": total_wait.scalar()})
    )


def report_runs(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Report, per run, how the unapplied log rows would change the catalog. Read-only."""
    catalog = Catalog.existing(spark, catalog_dir)
    log = read_landed(spark, landing_dir, file_format=file_format)

    def build_ledger() -> DataFrame:
        return build_run_ledger(
            catalog.repos(),
            materialize(responses.decode(filter_unapplied(catalog, log))),
        )

    return materialize_result(spark, build_ledger)


def read_changes_since(catalog: Catalog, version: int) -> DataFrame:
    """Return the change feed rows that a replica at ``version`` must upsert to catch up."""
    if not catalog.is_current(CHANGE_FEED):
        raise ValueError("this catalog keeps no change feed")
    changes = catalog.read_since(CHANGE_FEED, version).where(F.col("version") > version)
    return REPOS.project(get_latest_records(changes, ["repo_id"], ["seq"]))


def filter_unapplied(catalog: Catalog, log: DataFrame) -> DataFrame:
    """Return the rows after the last applied ``seq``, plus earlier rows not yet applied."""
    last_seq = catalog.progress.get("last_seq")
    if last_seq is None:
        return log
    log = filter_unsealed(catalog, log)
    earlier = log.where(F.col("seq") <= last_seq)
    later = log.where(F.col("seq") > last_seq)
    unseen_seqs = materialize(
        serials.find_unseen_serials(
            earlier, "seq", _lookup_applied_intervals(catalog, earlier)
        )
    )
    return (
        later
        if unseen_seqs.isEmpty()
        else later.unionByName(filter_by_keys(earlier, unseen_seqs))
    )


def commit_log(
    catalog: Catalog, decoded: DataFrame, extra_upserts: Upserts | None = None
) -> DataFrame:
    """Commit decoded, unapplied rows and their derived state, and return the affected repo ids.

    Repositories, checkpoints, quarantine and counters are committed atomically, so a window is
    never checkpointed before its repositories are stored, and no row is counted twice.
    """
    last_seq = F.lit(catalog.progress.get("last_seq")).cast("bigint")
    counts = (
        decoded.select("seq", "source", "status", "attempt", last_seq.alias("last_seq"))
        .distinct()
        .selectExpr(
            "max(greatest(seq, last_seq)) AS last_seq",
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in _COUNTER_CONDITIONS.items()
            ),
        )
        .first()
    )
    if counts.last_seq is None:
        if extra_upserts:
            catalog.commit(upsert=extra_upserts)
        return REPOS.empty(catalog.spark).select("repo_id")

    def build_tracking_upserts() -> Upserts:
        return {
            APPLIED: serials.merge_into_intervals(
                decoded, "seq", _lookup_applied_intervals(catalog, decoded)
            ),
            WAITS: WAITS.project(
                decoded.where(_COUNTER_CONDITIONS["retries"])
            ).distinct(),
            QUARANTINE: responses.rejected(decoded),
        }

    catalog.partition_import()
    replay = Replay(catalog, decoded, is_late=counts.late_rows > 0)
    progress = {
        name: catalog.progress.get(name, 0) + counts[name]
        for name in _COUNTER_CONDITIONS
    }
    catalog.commit(
        upsert=extra_upserts,
        progress=progress | {"last_seq": counts.last_seq},
        steps=[
            *replay.steps(),
            lambda: checkpoint_changes(catalog, decoded),
            build_tracking_upserts,
        ],
    )
    return replay.ids


def _lookup_applied_intervals(catalog: Catalog, log: DataFrame) -> DataFrame:
    return catalog.lookup(APPLIED, serials.get_block_keys(log, "seq"))
