"""Fetch metrics for the search and metadata services: retries, run results, quotas and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcensus.functions.numbers import total
from starcensus.functions.times import (
    epoch_seconds,
    add_seconds,
    slot_number,
    slot_start,
)
from starcensus.operators.joins import join_lookup
from starcensus.operators.queue import attempts
from starcensus.operators.responses import (
    IS_ENRICH,
    IS_NETWORK_ERROR,
    IS_RATE_LIMIT,
    IS_SEARCH,
    IS_SERVER_ERROR,
)
from starcensus.operators.scans import (
    BLOCK_COLUMN,
    max_before,
    range_blocks,
    prefix_scan,
    sum_before,
)
from starcensus.scope import MAX_ATTEMPTS

# Fetcher backoff in seconds after a request's first, second and subsequent errors, and the
# default wait when a rate-limited response gives no retry time.
BACKOFF_S = (1, 2, 4)
RATE_LIMIT_WAIT_S = 30

# Request quotas: per minute for search, per hour for enrichment.
SEARCH_QUOTA = 30
ENRICH_QUOTA = 5_000
POLITE_ENRICH_QUOTA = 15_000

RETRY_COUNTERS = ("server_errors", "rate_limit_hits", "retries", "retry_wait_s")

_IS_ERROR = f"({IS_NETWORK_ERROR} OR {IS_SERVER_ERROR})"

WAS_RETRIED = f"attempt < {MAX_ATTEMPTS} AND ({_IS_ERROR} OR {IS_RATE_LIMIT})"


def _count_if(condition: str, alias: str) -> Column:
    return F.expr(f"count_if({condition}) AS {alias}")


def error_counts() -> list[Column]:
    """Return the ``server_errors`` and ``rate_limit_hits`` aggregates for deduplicated attempts."""
    return [
        _count_if(IS_SERVER_ERROR, "server_errors"),
        _count_if(IS_RATE_LIMIT, "rate_limit_hits"),
    ]


def retry_stats(log: DataFrame) -> DataFrame:
    """Aggregate the metadata service's errors, rate limits, retries and wait time per run.

    A request's total backoff depends only on its number of retried errors, so it is enough to
    group attempts by their request's first attempt and count them.
    """
    until_reset_s = F.col("reset_epoch") - epoch_seconds(F.col("fetched_at"))
    rate_limit_wait = (
        F.when(F.expr("retry_after_s > 0"), F.expr("bigint(retry_after_s) + 1"))
        .when(until_reset_s > 0, until_reset_s + 1)
        .otherwise(RATE_LIMIT_WAIT_S)
    )
    can_retry = f"attempt < {MAX_ATTEMPTS}"
    key_cols = ["run_id", "request_key"]
    deduped = (
        log.where(IS_ENRICH)
        .withColumn(
            "limit_s",
            F.when(F.expr(f"{can_retry} AND {IS_RATE_LIMIT}"), rate_limit_wait),
        )
        .select("seq", *key_cols, "attempt", "status", "limit_s")
        .distinct()
    )
    start_seq = F.expr("IF(attempt = 1, seq, NULL)")
    requests = (
        prefix_scan(
            range_blocks(deduped, [*key_cols, "seq"]),
            key_cols,
            ["seq"],
            opened=max_before(start_seq),
        )
        .groupBy(*key_cols, F.coalesce(start_seq, "opened"))
        .agg(
            *error_counts(),
            _count_if(f"{can_retry} AND {_IS_ERROR}", "backoffs"),
            F.count("limit_s").alias("limit_waits"),
            total("limit_s").alias("limit_s"),
        )
    )
    # Each increment in the backoff schedule applies to that retry and all later ones.
    backoff_s = " + ".join(
        f"{delay - prev_delay} * greatest(backoffs - {step}, 0)"
        for step, (prev_delay, delay) in enumerate(zip((0, *BACKOFF_S), BACKOFF_S))
    )
    return requests.groupBy("run_id").agg(
        F.sum("server_errors").alias("server_errors"),
        F.sum("rate_limit_hits").alias("rate_limit_hits"),
        F.expr("sum(backoffs + limit_waits) AS retries"),
        F.expr(f"double(sum({backoff_s} + limit_s)) AS retry_wait_s"),
    )


def run_summary(decoded: DataFrame) -> DataFrame:
    """Count each run's enrichment attempts, and its repository names by final outcome."""
    outcomes = (
        attempts(decoded)
        .drop("fetched_at")
        .distinct()
        .groupBy("run_id", "full_name")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("answered", "seq").alias("answered"),
            F.max_by("status", "seq").alias("status"),
        )
    )
    return outcomes.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"),
        _count_if("answered", "stamped"),
        _count_if("status = 404", "not_found"),
        _count_if("NOT answered", "failed"),
    )


def quota_usage(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the peak rolling attempt count with the quota, per run and service.

    Each attempt emits +1 at its fetch time and -1 one period later, so the rolling count is a
    running sum. The sum is computed with a prefix scan over one-minute blocks.
    """
    group_cols = ["run_id", "source"]
    period_s = F.expr(f"IF({IS_SEARCH}, 60, 3600)")
    deltas = (
        log.where(f"{IS_SEARCH} OR {IS_ENRICH}")
        .select("seq", *group_cols, "fetched_at")
        .distinct()
        .withColumn("expires_at", add_seconds(F.col("fetched_at"), period_s))
        .selectExpr(
            *group_cols, "stack(2, fetched_at, 1, expires_at, -1) AS (moment, change)"
        )
        .groupBy(*group_cols, "moment")
        .agg(F.sum("change").alias("change"), _count_if("change > 0", "made"))
        .withColumn(BLOCK_COLUMN, slot_number(F.col("moment"), 60))
    )
    peaks = (
        prefix_scan(deltas, group_cols, ["moment"], earlier=sum_before(F.col("change")))
        .where("made > 0")
        .groupBy(*group_cols)
        .agg(
            F.sum("made").alias("attempts"),
            F.expr("max(earlier + change) AS peak"),
            F.expr("min_by(moment, struct(-(earlier + change), moment)) AS peak_at"),
        )
    )
    quota = f"IF({IS_SEARCH}, {SEARCH_QUOTA}, IF(polite, {POLITE_ENRICH_QUOTA}, {ENRICH_QUOTA}))"
    return peaks.join(runs.select("run_id", "polite"), "run_id", "left").selectExpr(
        *group_cols,
        "attempts",
        "peak",
        "peak_at",
        f"{quota} AS quota",
        f"peak / {quota} AS usage",
    )


def outage_episodes(log: DataFrame, slot_s: int = 300) -> DataFrame:
    """Find outages: consecutive time slots where at least half of a service's attempts failed."""
    slot_cols = ["source", "slot"]
    slotted_log = log.select(
        "seq",
        "source",
        "request_key",
        slot_number(F.col("fetched_at"), slot_s).alias("slot"),
        F.expr(_IS_ERROR).alias("failed"),
    )
    # With one row per outage slot, partition size is bounded by the time range, not by traffic.
    row_num = F.row_number().over(Window.partitionBy("source").orderBy("slot"))
    outage_slots = (
        slotted_log.drop("request_key")
        .distinct()
        .groupBy(*slot_cols)
        .agg(F.count("*").alias("attempts"), _count_if("failed", "errors"))
        .where("2 * errors >= attempts")
        .withColumn("episode", F.col("slot") - row_num)
    )
    failures = slotted_log.where("failed").select(*slot_cols, "request_key").distinct()
    failed_key_counts = (
        join_lookup(failures, outage_slots, slot_cols, spread_by="request_key")
        .groupBy("source", "episode")
        .agg(F.count_distinct("request_key").alias("keys_hit"))
    )
    return (
        outage_slots.groupBy("source", "episode")
        .agg(
            slot_start(F.min("slot"), slot_s).alias("started_at"),
            slot_start(F.max("slot") + 1, slot_s).alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("errors").alias("errors"),
        )
        .join(failed_key_counts, ["source", "episode"])
        .drop("episode")
    )


def fetch_rates(
    log: DataFrame, window_duration: str = "1 hour", slide_duration: str = "15 minutes"
) -> DataFrame:
    """Count attempts and their outcomes per service and sliding window."""
    return (
        log.select("seq", "source", "status", "fetched_at")
        .distinct()
        .groupBy(
            "source",
            F.window("fetched_at", window_duration, slide_duration)["start"].alias(
                "period_start"
            ),
        )
        .agg(
            F.count("*").alias("attempts"),
            _count_if("status = 200", "responses_200"),
            _count_if(IS_RATE_LIMIT, "rate_limited"),
            _count_if(IS_SERVER_ERROR, "server_errors"),
            _count_if(IS_NETWORK_ERROR, "network_errors"),
        )
    )
