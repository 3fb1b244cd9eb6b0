"""Streams that monitor the crawl: request rates, failing names, enrichment lag and progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.operators import (
    checkpoints,
    fetch_stats,
    lag,
    queue,
    responses,
    serials,
)
from starcensus.operators.joins import filter_by_keys
from starcensus.operators.ranking import get_newer_records
from starcensus.schemas import (
    BOUNDS,
    CRAWL_WINDOWS,
    FETCH_LOG,
    SEARCH_HITS,
    WINDOW_MARKS,
    Table,
    partition_by_serial,
)
from starcensus.sources.ledger import Ledger
from starcensus.sources.scratch import materialize
from starcensus.sources.tables import TableFolder, with_tombstones
from starcensus.streaming.ingest import ANSWERED_AT
from starcensus.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_foreach_batch,
    open_stream_state,
)

# How often, in state versions, resolved failures are pruned from the state.
FORGET_EVERY = 100

COUNTED_SERIALS = serials.define_interval_table("counted")
FETCH_RATES = Table(
    "fetch_rates",
    {
        "source": "string",
        "period_start": "timestamp_ntz",
        "attempts": "bigint",
        "responses_200": "bigint",
        "rate_limited": "bigint",
        "server_errors": "bigint",
        "network_errors": "bigint",
    },
    key=("source", "period_start"),
    partition_by=("CAST(period_start AS date)",),
)
_ATTEMPT_COLUMNS = {
    "seq": "bigint",
    "full_name": "string",
    "status": "int",
    "fetched_at": "timestamp_ntz",
}
FAILURES = Table(
    "failures",
    {**_ATTEMPT_COLUMNS, "run_id": "string"},
    key=("seq",),
    partition_by=partition_by_serial("seq"),
)
FAILURE_COUNTS = Table(
    "tallies",
    {
        "full_name": "string",
        "run_id": "string",
        "answer": "bigint",
        "attempts": "bigint",
        "first_failed_at": "timestamp_ntz",
        "last_failed_at": "timestamp_ntz",
        "seq": "bigint",
        "status": "int",
    },
    key=("full_name", "run_id"),
    partition_by=("full_name",),
)
FAILING_NAMES = Table(
    "failing_names",
    {
        "full_name": "string",
        "attempts": "bigint",
        "runs": "bigint",
        "first_failed_at": "timestamp_ntz",
        "last_failed_at": "timestamp_ntz",
        "last_status": "int",
    },
    key=("full_name",),
)
RESPONSES = Table("responses", _ATTEMPT_COLUMNS)
LAG_PAIRS = Table(
    "lag_pairs",
    {"hit_id": "bigint", "repo_id": "bigint", **_ATTEMPT_COLUMNS, "lag_s": "bigint"},
    key=("hit_id",),
    partition_by=partition_by_serial("hit_id"),
)
SIGHTINGS = Table(
    "sightings", {name: LAG_PAIRS.columns[name] for name in lag.SIGHTING_COLUMNS}
)
LAST_MARKS = Table("last_marks", WINDOW_MARKS.columns, key=BOUNDS)
PROGRESS = Table(
    "progress",
    {
        "band_lo": "int",
        "windows_done": "bigint",
        "reported": "bigint",
        "fetched": "bigint",
        "lost": "bigint",
        "last_done_at": "timestamp_ntz",
    },
)


def stream_fetch_rates(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain ``fetch_rates`` incrementally; each batch writes only the periods it changed.

    Requests that arrive weeks late still count, so there is no watermark. For deduplication, counted
    ``seq`` values are stored as intervals, and each batch reads only those near its own values.
    """
    state = TableFolder(spark, state_dir)
    count_columns = [
        name for name in FETCH_RATES.columns if name not in FETCH_RATES.key
    ]

    def process_batch(attempts: DataFrame) -> None:
        counted = materialize(
            state.lookup(COUNTED_SERIALS, serials.get_block_keys(attempts, "seq"))
        )
        unseen = attempts.distinct().join(
            serials.find_unseen_serials(attempts, "seq", counted), "seq", "left_semi"
        )
        batch_rates = materialize(fetch_stats.fetch_rates(unseen))
        rates = (
            state.lookup(FETCH_RATES, batch_rates.select(*FETCH_RATES.key))
            .unionByName(batch_rates)
            .groupBy(*FETCH_RATES.key)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        state.commit(
            upsert={
                FETCH_RATES: rates,
                COUNTED_SERIALS: serials.merge_into_intervals(attempts, "seq", counted),
            }
        )

    fetch_log = options.read(spark, landing_dir, FETCH_LOG)
    attempts = fetch_log.select("seq", "source", "status", "fetched_at")
    run_foreach_batch("fetch_rates", attempts, state, process_batch, options)
    return state.read(FETCH_RATES)


def stream_failing_names(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain ``failing_names`` incrementally, re-evaluating only the names in each batch.

    Consecutive failures are stored as one count per name and run, which each batch increments.
    Individual failures are needed only to detect redeliveries and to recount when an enrichment
    result arrives after later failures.
    """
    state = TableFolder(spark, state_dir)

    def process_batch(attempts: DataFrame) -> None:
        names = attempts.select("full_name")
        stored_results = materialize(state.lookup(ANSWERED_AT, names))
        stored_counts = materialize(state.lookup(FAILURE_COUNTS, names))
        batch_results = ANSWERED_AT.project(attempts.where("answered"))
        newer_results = materialize(
            get_newer_records(batch_results, stored_results, ["full_name"], ["seq"])
        )
        results = stored_results.unionByName(newer_results)
        failures = FAILURES.project(attempts.where("NOT answered")).distinct()
        failures = failures.join(
            state.lookup(FAILURES, failures.select("seq")), "seq", "left_anti"
        )
        new_failures = materialize(queue.filter_unresolved_failures(failures, results))

        # A result resets its name's counts to the failures that followed it. Some of those
        # failures are already stored only if the result arrived late.
        unresolved = FAILURES.empty(spark)
        with_last_failure = newer_results.join(
            stored_counts.selectExpr("full_name", "seq AS last_failure"), "full_name"
        )
        min_late_seq = (
            with_last_failure.where("seq < last_failure").agg(F.min("seq")).first()[0]
        )
        if min_late_seq is not None:
            recent = state.read(FAILURES).where(F.col("seq") > min_late_seq)
            unresolved = queue.filter_unresolved_failures(
                filter_by_keys(recent, newer_results.select("full_name")), newer_results
            )
        new_counts = queue.count_failures_by_run(unresolved.unionByName(new_failures))
        latest_results = results.groupBy("full_name").agg(F.max("seq").alias("answer"))
        ongoing_counts = (
            stored_counts.withColumnRenamed("answer", "since")
            .join(latest_results, "full_name", "left")
            .where("since <=> answer")
        )
        counts = materialize(
            queue.merge_failure_counts(
                new_counts.unionByName(ongoing_counts.select(*new_counts.columns))
            ).join(latest_results, "full_name", "left")
        )
        name_updates = with_tombstones(
            queue.failing_names(counts), stored_counts.select("full_name")
        )
        state.commit(
            upsert={
                FAILING_NAMES: name_updates,
                FAILURES: new_failures,
                FAILURE_COUNTS: counts,
                ANSWERED_AT: newer_results,
            }
        )
        if state.version % FORGET_EVERY == 0:
            all_results = state.read(ANSWERED_AT)
            tables_to_prune = (FAILURES, FAILURE_COUNTS)
            state.commit(
                {
                    t: queue.filter_unresolved_failures(state.read(t), all_results)
                    for t in tables_to_prune
                }
            )

    def decode_attempts(batch: DataFrame) -> DataFrame:
        return queue.attempts(responses.decode(batch))

    enrichment_log = options.read(spark, landing_dir, FETCH_LOG).where(
        responses.IS_ENRICH
    )
    run_foreach_batch(
        "failing_names", enrichment_log, state, process_batch, options, decode_attempts
    )
    return state.read(FAILING_NAMES)


def stream_enrichment_lag(
    spark: SparkSession,
    hits_dir: str,
    landing_dir: str,
    state_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain ``lag_pairs``, which matches each sighting to its first response within a day.

    Either side can be arbitrarily late, which rules out a stream-stream join with watermarks.
    Instead, each batch matches its own sightings and rematches the stored ones that its responses
    could have followed. History is partitioned by day, and a batch reads only the relevant days.
    """
    state = TableFolder(spark, state_dir)
    sighting_ledger = Ledger(state.folder, SIGHTINGS)
    response_ledger = Ledger(state.folder, RESPONSES)

    def process_batch(batch: DataFrame) -> None:
        new_responses = RESPONSES.project(batch.where("seq IS NOT NULL")).distinct()
        new_sightings = SIGHTINGS.project(batch.where("hit_id IS NOT NULL")).distinct()
        affected_sightings = lag.find_candidate_sightings(
            sighting_ledger.read, new_responses
        )
        sightings = materialize(new_sightings.unionByName(affected_sightings))
        candidates = lag.find_candidate_responses(
            response_ledger.read, sightings
        ).unionByName(new_responses)
        state.commit(upsert={LAG_PAIRS: lag.enrichment_lag(sightings, candidates)})
        sighting_ledger.append(new_sightings)
        response_ledger.append(new_responses)

    events = lag.select_sightings(
        options.read(spark, hits_dir, SEARCH_HITS)
    ).unionByName(
        lag.select_responses(options.read(spark, landing_dir, FETCH_LOG)),
        allowMissingColumns=True,
    )
    run_foreach_batch("enrichment_lag", events, state, process_batch, options)
    return state.read(LAG_PAIRS).select("hit_id", "repo_id", "seq", "status", "lag_s")


def stream_crawl_progress(
    spark: SparkSession,
    marks_dir: str,
    catalog_dir: str,
    state_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain ``progress`` per star band as window checkpoints are written.

    Each batch subtracts the leaf windows it overwrites and adds its own. All windows are rescanned
    only if that removes a band's most recently completed leaf.
    """
    state = open_stream_state(spark, catalog_dir, state_dir)
    windows = state.windows()

    def process_batch(checkpoint_writes: DataFrame) -> None:
        newer_writes = state.newer(LAST_MARKS, checkpoint_writes, ["mark_id"])
        bounds = newer_writes.select(*BOUNDS)
        overwritten = (
            state.lookup(table, bounds) for table in (CRAWL_WINDOWS, LAST_MARKS)
        )
        previous_progress = state.read(PROGRESS, checkpoints.band_progress(windows))
        progress = materialize(
            checkpoints.adjust_progress(
                previous_progress, checkpoints.merge_marks(*overwritten), newer_writes
            )
        )
        if not progress.where("last_done_at IS NULL").isEmpty():
            merged = checkpoints.merge_marks(
                windows, state.read(LAST_MARKS).unionByName(newer_writes)
            )
            progress = checkpoints.band_progress(merged)
        state.commit(replace={PROGRESS: progress}, upsert={LAST_MARKS: newer_writes})

    checkpoint_stream = options.read(spark, marks_dir, WINDOW_MARKS)
    run_foreach_batch(
        "crawl_progress", checkpoint_stream, state, process_batch, options
    )
    return state.read(PROGRESS, checkpoints.band_progress(windows))
