"""Compute end-of-run statistics for every run in a log, without replaying it run by run.

A repository is inserted once and first enriched at most once, so the catalog's totals at any
point are running sums of those two events.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.numbers import or_zero, total
from starcensus.operators import responses
from starcensus.operators.fetch_stats import RETRY_COUNTERS, retry_stats
from starcensus.operators.merge import build_name_intervals, get_name_assignments
from starcensus.operators.scans import asof_join, range_blocks, prefix_scan, sum_before
from starcensus.sources.scratch import materialize

_START_OF_LOG = -(2**63)
_EVENTS = ("inserted", "newly_stamped", "lost_answers")


def build_run_ledger(repos: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return each run's before and after catalog totals, event counts and retry counts.

    ``repos`` is the catalog before the decoded log is applied. Runs may interleave, so the totals
    include changes from concurrent runs. ``lost_answers`` counts metadata responses whose name
    matched no repository on arrival.
    """
    initial_total, initial_enriched = repos.agg(
        F.count("*"), F.count("eco_synced_at")
    ).first()
    running_totals = prefix_scan(
        range_blocks(_count_events_by_seq(repos, decoded), ["seq"]),
        [],
        ["seq"],
        added=sum_before(F.col("inserted")),
        stamped=sum_before(F.col("newly_stamped")),
    )
    runs = running_totals.groupBy("run_id").agg(
        F.expr(
            f"{initial_total - initial_enriched} + min_by(added - stamped, seq) AS pending_before"
        ),
        F.expr(f"{initial_total} + max(added + inserted) AS total_repos"),
        F.expr(f"{initial_enriched} + max(stamped + newly_stamped) AS enriched"),
        *(F.sum(name).alias(name) for name in _EVENTS),
    )
    return runs.join(retry_stats(decoded), "run_id", "left").select(
        "run_id",
        "pending_before",
        "total_repos",
        "enriched",
        F.expr("total_repos - enriched AS pending_after"),
        *_EVENTS,
        *(or_zero(name).alias(name) for name in RETRY_COUNTERS),
    )


def _count_events_by_seq(repos: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return one row per ``seq`` in the log, with its run ID and a count for each event type."""
    sightings = responses.sightings(decoded)
    metadata_responses = (
        responses.answers(decoded).select("full_name", "seq").distinct()
    )
    name_intervals = materialize(
        build_name_intervals(
            repos,
            get_name_assignments(sightings),
            metadata_responses.select("full_name").distinct(),
        )
        .withColumn("since", F.coalesce("since", F.lit(_START_OF_LOG)))
        .selectExpr("repo_id", "full_name", "since AS seq", "seq AS until")
    )
    inserted = (
        sightings.groupBy("repo_id")
        .agg(F.min("seq").alias("seq"))
        .join(repos.select("repo_id"), "repo_id", "left_anti")
    )
    enriched = _get_first_responses(name_intervals, metadata_responses).join(
        repos.where("eco_synced_at IS NOT NULL").select("repo_id"),
        "repo_id",
        "left_anti",
    )
    events = [
        df.select("seq", F.lit(1).alias(name))
        for name, df in zip(
            _EVENTS,
            (
                inserted,
                enriched,
                _find_unmatched_responses(name_intervals, metadata_responses),
            ),
        )
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return materialize(
        reduce(union_by_name, events, decoded.select("seq", "run_id"))
        .groupBy("seq")
        .agg(
            F.max("run_id").alias("run_id"),
            *(total(name).alias(name) for name in _EVENTS),
        )
    )


def _get_first_responses(
    name_intervals: DataFrame, metadata_responses: DataFrame
) -> DataFrame:
    """Return the ``seq`` of each repository's first metadata response, under any of its names."""
    return (
        asof_join(
            name_intervals,
            metadata_responses,
            "full_name",
            "seq",
            "repo_id",
            "seq",
            forward=True,
        )
        .where("event.seq <= until")
        .groupBy("repo_id")
        .agg(F.min("event.seq").alias("seq"))
    )


def _find_unmatched_responses(
    name_intervals: DataFrame, metadata_responses: DataFrame
) -> DataFrame:
    """Return the metadata responses that arrived while no repository had the requested name."""
    deltas = (
        name_intervals.selectExpr(
            "full_name", "stack(2, seq, 1, until, -1) AS (seq, change)"
        )
        .groupBy("full_name", "seq")
        .agg(F.sum("change").alias("change"))
    )
    timeline = deltas.unionByName(metadata_responses, allowMissingColumns=True)
    order = ["seq", "change"]
    blocks = range_blocks(timeline, ["full_name", *order])
    running_counts = prefix_scan(
        blocks, ["full_name"], order, bearers=sum_before(F.col("change"))
    )
    return running_counts.where("change IS NULL AND bearers = 0")
