"""The enrichment queue: pending repositories, batch selection and failure tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.bands import band_floor
from starcensus.functions.numbers import total
from starcensus.operators.joins import join_lookup
from starcensus.operators.ranking import get_latest_records, top_n
from starcensus.operators.responses import IS_ENRICH, decode
from starcensus.scope import MAX_ATTEMPTS

BATCH_SIZE = 500


def pending(repos: DataFrame) -> DataFrame:
    return repos.where("eco_synced_at IS NULL")


def get_pending_names(repos: DataFrame) -> DataFrame:
    """Return the distinct names of the pending repositories."""
    return pending(repos).select("full_name").distinct()


def get_next_batch(
    repos: DataFrame, n: int = BATCH_SIZE, skip: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` pending repositories by stars, excluding any ``full_name`` in ``skip``."""
    candidates = pending(repos).select("repo_id", "full_name", "stars")
    if skip is not None:
        candidates = join_lookup(
            candidates, skip.select("full_name"), ["full_name"], "left_anti"
        )
    batch = top_n(
        candidates, [F.desc_nulls_last("stars"), "full_name", "repo_id"], n, "position"
    )
    return batch.select("position", "repo_id", "full_name", "stars")


def stale(repos: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the repositories whose enrichment is stale, with the reasons.

    Enriched rows are never requeued automatically. ``sightings`` are normalized search hits.
    """
    latest_sightings = get_latest_records(
        sightings, ["repo_id"], ["hit_id"]
    ).selectExpr("repo_id", "full_name AS seen_name", "pushed_at AS seen_push")
    reasons = """array_compact(array(
        IF(seen_name != full_name, 'renamed', NULL),
        IF(greatest(seen_push, pushed_at) > eco_synced_at, 'pushed_since', NULL),
        IF(eco_subscribers IS NULL, 'no_values', NULL)
    ))"""
    return (
        repos.where("eco_synced_at IS NOT NULL")
        .join(latest_sightings, "repo_id", "left")
        .selectExpr(
            "repo_id",
            "coalesce(seen_name, full_name) AS full_name",
            "stars",
            "eco_synced_at",
            f"{reasons} AS reasons",
        )
        .where("size(reasons) > 0")
    )


def attempts(decoded_log: DataFrame) -> DataFrame:
    """Select the enrichment attempts from a decoded log, without their payloads."""
    return decoded_log.where(IS_ENRICH).selectExpr(
        "seq", "run_id", "request_key AS full_name", "status", "fetched_at", "answered"
    )


def newest_attempt(attempt_log: DataFrame) -> DataFrame:
    """Return the most recent attempt, which identifies the *current* run."""
    projected = attempt_log.select("run_id", "fetched_at", "seq")
    return projected.orderBy(F.desc("fetched_at"), F.desc("seq")).limit(1)


def filter_same_run(rows: DataFrame, attempt: DataFrame) -> DataFrame:
    """Return the rows with the same ``run_id`` as the single-row ``attempt``."""
    return rows.where(F.col("run_id") == attempt.select("run_id").scalar())


def get_failed_names(attempt_log: DataFrame) -> DataFrame:
    """Return the names whose latest attempt failed to get an answer."""
    return (
        get_latest_records(attempt_log, ["full_name"], ["seq"])
        .where("NOT answered")
        .select("full_name")
    )


def get_current_run_failures(log: DataFrame) -> DataFrame:
    """Apply ``get_failed_names`` to the current run, parsing only that run's response bodies."""
    enrichment_log = log.where(IS_ENRICH)
    return get_failed_names(
        attempts(
            decode(filter_same_run(enrichment_log, newest_attempt(enrichment_log)))
        )
    )


def backlog(repos: DataFrame, decoded_log: DataFrame) -> DataFrame:
    """Count pending repositories per star band, split into answered, failing and untried."""
    name_status = (
        attempts(decoded_log)
        .groupBy("full_name")
        .agg(F.bool_or("answered").alias("has_answer"))
    )
    # Enriched rows need no name lookup, so they are aggregated to one row per band before the join.
    name_counts = repos.groupBy(
        band_floor("stars").alias("band_lo"),
        F.expr("IF(eco_synced_at IS NULL, full_name, NULL)").alias("full_name"),
    ).agg(F.count("*").alias("bearers"))
    conditions = {
        "repos": "true",
        "pending": "full_name IS NOT NULL",
        "answered": "has_answer",
        "failing": "NOT has_answer",
        "untried": "full_name IS NOT NULL AND has_answer IS NULL",
    }
    return (
        name_counts.join(name_status, "full_name", "left")
        .groupBy("band_lo")
        .agg(
            *[
                total(F.expr(f"IF({condition}, bearers, 0)")).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def filter_unresolved_failures(failures: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the failed attempts with no later answer for the same name."""
    last_answer = answers.groupBy("full_name").agg(F.max("seq").alias("_answer"))
    return (
        join_lookup(failures, last_answer, ["full_name"], "left", spread_by="seq")
        .where("_answer IS NULL OR seq > _answer")
        .drop("_answer")
    )


def count_failures_by_run(failures: DataFrame) -> DataFrame:
    """Deduplicate and aggregate the output of ``filter_unresolved_failures`` by name and run."""
    deduplicated = failures.select(
        "seq", "run_id", "full_name", "status", "fetched_at"
    ).distinct()
    timestamp_exprs = ("fetched_at AS first_failed_at", "fetched_at AS last_failed_at")
    return merge_failure_counts(
        deduplicated.selectExpr("*", "1L AS attempts", *timestamp_exprs)
    )


def merge_failure_counts(failure_counts: DataFrame) -> DataFrame:
    return failure_counts.groupBy("full_name", "run_id").agg(
        F.sum("attempts").alias("attempts"),
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.max("seq").alias("seq"),
        F.max_by("status", "seq").alias("status"),
    )


def failing_names(
    failure_counts: DataFrame, min_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the names with at least ``min_attempts`` consecutive failures.

    ``failure_counts`` is the output of ``count_failures_by_run``.
    """
    return (
        failure_counts.groupBy("full_name")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count("*").alias("runs"),
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.max_by("status", "seq").alias("last_status"),
        )
        .where(f"attempts >= {min_attempts}")
    )
