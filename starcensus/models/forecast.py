"""Forecast completion times for listing and enrichment from their throughput so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcensus.functions.numbers import or_zero
from starcensus.functions.times import add_seconds, seconds_between
from starcensus.operators import queue
from starcensus.operators.fetch_stats import (
    ENRICH_QUOTA,
    POLITE_ENRICH_QUOTA,
    SEARCH_QUOTA,
)
from starcensus.operators.merge import PAGE_ORDER
from starcensus.operators.ranking import get_latest_records
from starcensus.operators.responses import IS_SEARCH, sightings
from starcensus.operators.window_tree import pending_windows, plan_windows
from starcensus.scope import Scope
from starcensus.sources.scratch import materialize

# A name still unanswered after this many runs tried it is excluded from the remaining work.
STUCK_AFTER_RUNS = 3

_DAY_S = 86_400
_Z_90 = 1.645
_HORIZON_DAYS = 36_500


def forecast_completion(
    repos: DataFrame,
    windows: DataFrame,
    responses: DataFrame,
    runs: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Return one row per service with its remaining requests, throughput and expected end time.

    Only a request's first success counts as progress; errors, retries and duplicates are overhead.
    Enrichment work and progress are measured against the queue: pending names plus those of new
    repositories in the log. Remaining enrichment includes the names that listing is projected to
    discover at its current yield, and enrichment never finishes before listing.

    Throughput is progress per calendar day, including idle days. The earliest and latest end times
    form a 90% prediction interval based on daily variance. ``days_at_quota`` is the time remaining
    at full quota usage with the same attempts per request. End times are null if there has been no
    progress or if they are more than a century away.
    """
    columns = (
        "seq",
        "run_id",
        "source",
        "request_key",
        "page",
        "status",
        "fetched_at",
        "answered",
    )
    responses = materialize(responses)
    attempts = materialize(
        responses.selectExpr(*columns, "valid OR answered AS succeeded").distinct()
    )
    queued = materialize(_get_enrichment_queue(repos, responses))
    backlog = _count_remaining_listing(repos, windows, scope).unionByName(
        _count_remaining_enrichment(queued, attempts)
    )
    is_polite = runs.where("command != 'enumerate'").selectExpr(
        "max_by(polite, struct(started_at, run_id))"
    )
    hourly_quota = (
        F.when(F.expr(IS_SEARCH), SEARCH_QUOTA * 60)
        .when(is_polite.scalar(), POLITE_ENRICH_QUOTA)
        .otherwise(ENRICH_QUOTA)
    )
    remaining = F.col("remaining")
    days = F.col("days_left")
    throughput = F.col("requests_per_day")
    # The margin covers both future daily variance and sampling error in the throughput estimate.
    margin = _Z_90 * F.try_divide(
        F.col("daily_deviation") * F.sqrt(days + days * days / F.col("days_seen")),
        throughput,
    )
    projected_names = F.round(
        F.col("listed") * _listing_metric(F.try_divide(remaining, F.col("done")))
    )
    durations = {
        "days_left": days,
        "fewest_days": F.when(days > margin, days - margin).otherwise(days * 0),
        "most_days": days + margin,
    }
    clamped_durations = {
        name: F.when(F.isnotnull(name), F.greatest(name, _listing_metric(F.col(name))))
        for name in durations
    }
    return (
        backlog.join(_compute_throughput(attempts, queued), "source", "left")
        .withColumn("remaining", remaining + or_zero(projected_names).cast("bigint"))
        .withColumn(
            "days_left",
            F.when(remaining == 0, 0).otherwise(F.try_divide(remaining, throughput)),
        )
        .withColumns(durations)
        .withColumns(clamped_durations)
        .select(
            F.expr(f"IF({IS_SEARCH}, 'listing', 'enrichment') AS phase"),
            "remaining",
            "stuck",
            "error_rate",
            "attempts_per_request",
            "requests_per_day",
            "days_left",
            _timestamp_after_days(days).alias("expected_end"),
            _timestamp_after_days(F.col("fewest_days")).alias("earliest_end"),
            _timestamp_after_days(F.col("most_days")).alias("latest_end"),
            (F.expr("remaining * attempts_per_request") / hourly_quota / 24).alias(
                "days_at_quota"
            ),
        )
    )


def _listing_metric(value: Column) -> Column:
    """Return the listing row's value on both the listing and enrichment rows."""
    return F.max(F.when(F.expr(IS_SEARCH), value)).over(Window.partitionBy())


def _get_enrichment_queue(repos: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the names to enrich. ``listed`` flags those that come only from logged pages."""
    latest_sightings = get_latest_records(sightings(responses), ["repo_id"], PAGE_ORDER)
    new_names = latest_sightings.join(repos, "repo_id", "left_anti").selectExpr(
        "full_name", "true AS listed"
    )
    names = new_names.union(queue.pending(repos).selectExpr("full_name", "false"))
    return names.groupBy("full_name").agg(F.bool_and("listed").alias("listed"))


def _count_remaining_listing(
    repos: DataFrame, windows: DataFrame, scope: Scope
) -> DataFrame:
    return pending_windows(plan_windows(repos, scope), windows, scope).selectExpr(
        "'search' AS source",
        "coalesce(sum(requests), 0) AS remaining",
        "0L AS stuck",
        "0L AS listed",
    )


def _count_remaining_enrichment(queued: DataFrame, attempts: DataFrame) -> DataFrame:
    attempts_by_name = (
        queue.attempts(attempts)
        .groupBy("full_name")
        .agg(
            F.bool_or("answered").alias("answered"),
            F.count_distinct("run_id").alias("runs"),
        )
    )
    return queued.join(attempts_by_name, "full_name", "left").selectExpr(
        "'enrich' AS source",
        f"count_if(answered IS NULL OR NOT answered AND runs < {STUCK_AFTER_RUNS}) AS remaining",
        f"count_if(NOT answered AND runs >= {STUCK_AFTER_RUNS}) AS stuck",
        "count_if(listed) AS listed",
    )


def _compute_throughput(attempts: DataFrame, queued: DataFrame) -> DataFrame:
    daily_stats = (
        attempts.groupBy("source", "request_key", "page")
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(NOT succeeded) AS errors"),
            F.expr("CAST(min(IF(succeeded, fetched_at, NULL)) AS date) AS done_on"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
        .join(
            queued.withColumnRenamed("full_name", "request_key"), "request_key", "left"
        )
        .withColumn(
            "done_on", F.expr(f"IF({IS_SEARCH} OR listed IS NOT NULL, done_on, NULL)")
        )
        .groupBy("source", "done_on")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("errors").alias("errors"),
            F.expr("double(count(done_on)) AS done"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    elapsed_s = seconds_between(F.min("first_at"), F.max("last_at")).cast("double")
    return (
        daily_stats.groupBy("source")
        .agg(
            F.expr("sum(errors) / sum(attempts) AS error_rate"),
            F.expr("try_divide(sum(attempts), sum(done)) AS attempts_per_request"),
            F.expr("sum(done) AS done"),
            F.expr("sum(done * done) AS squares"),
            F.expr("datediff(date(max(last_at)), date(min(first_at))) + 1 AS dates"),
            F.greatest(elapsed_s / _DAY_S, F.lit(1.0)).alias("days_seen"),
            F.max("last_at").alias("last_at"),
        )
        .selectExpr(
            "*",
            "done / days_seen AS requests_per_day",
            "sqrt(greatest(squares / dates - pow(done / dates, 2), 0)) AS daily_deviation",
        )
    )


def _timestamp_after_days(days: Column) -> Column:
    log_end = F.max("last_at").over(Window.partitionBy())
    return F.when(days <= _HORIZON_DAYS, add_seconds(log_end, F.round(days * _DAY_S)))
