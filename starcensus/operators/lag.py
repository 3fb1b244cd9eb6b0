"""Enrichment lag: the time from a repository's search hit (sighting) to its metadata response."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.times import seconds_between
from starcensus.operators.joins import filter_by_keys
from starcensus.operators.responses import IS_ENRICH
from starcensus.operators.scans import asof_join

SIGHTING_COLUMNS = ("hit_id", "repo_id", "full_name", "fetched_at")

# Reads the stored rows for the dates in a single-column DataFrame.
ByDay = Callable[[DataFrame], DataFrame]

_DAY_S = 86_400
_DAY = "CAST(fetched_at AS date)"


def select_sightings(hits: DataFrame) -> DataFrame:
    return hits.withColumnRenamed("id", "repo_id").select(*SIGHTING_COLUMNS)


def select_responses(log: DataFrame) -> DataFrame:
    """Select metadata responses with status 200 or 404, regardless of body content."""
    return log.where(f"{IS_ENRICH} AND status IN (200, 404)").selectExpr(
        "seq", "request_key AS full_name", "status", "fetched_at"
    )


def enrichment_lag(sightings: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each sighting to the next response for its name within 24 hours, or nulls if none."""
    joined = asof_join(
        sightings.distinct(),
        responses,
        "full_name",
        "fetched_at",
        "hit_id",
        "seq",
        forward=True,
    )
    lag_s = seconds_between(F.col("fetched_at"), F.col("event.fetched_at"))
    matched_response = F.struct(
        "event.seq", "event.status", F.floor(lag_s).cast("bigint").alias("lag_s")
    )
    return joined.withColumn("found", F.when(lag_s <= _DAY_S, matched_response)).select(
        *SIGHTING_COLUMNS, "found.*"
    )


def find_candidate_responses(read_responses: ByDay, sightings: DataFrame) -> DataFrame:
    """Return responses that match a sighting's name on the same or the next day."""
    return _filter_by_name_and_day(
        read_responses, sightings, f"array({_DAY}, {_DAY} + 1)"
    )


def find_candidate_sightings(read_sightings: ByDay, responses: DataFrame) -> DataFrame:
    """Return sightings that match a response's name on the same or the previous day."""
    return _filter_by_name_and_day(
        read_sightings, responses, f"array({_DAY}, {_DAY} - 1)"
    )


def _filter_by_name_and_day(
    read_by_day: ByDay, events: DataFrame, days_expr: str
) -> DataFrame:
    keys = events.selectExpr("full_name", f"explode({days_expr}) AS _day")
    candidates = read_by_day(keys.select("_day")).selectExpr("*", f"{_DAY} AS _day")
    return filter_by_keys(candidates, keys).drop("_day")
