"""Validation of stored checkpoints against the catalog and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcensus.functions.windows import area, window_struct
from starcensus.operators.checkpoints import done_leaves
from starcensus.operators.overlaps import count_overlaps
from starcensus.operators.placement import HAS_VALID_BOUNDS, WindowGrid, with_created_on
from starcensus.operators.population import filter_searchable
from starcensus.schemas import BOUNDS
from starcensus.scope import RESULT_CAP, Scope


def drain_windows(
    repos: DataFrame, windows: DataFrame, cap: int = RESULT_CAP
) -> DataFrame:
    """Simulate search pagination per completed leaf. ``fetched < total_count`` means lost rows."""
    grid = WindowGrid(done_leaves(windows).select(*BOUNDS))
    searchable = filter_searchable(repos).select(
        "repo_id", "full_name", "stars", "created_on"
    )
    return (
        grid.drain(searchable, cap)
        .join(grid.count(searchable, "total_count"), list(BOUNDS))
        .selectExpr(
            *BOUNDS,
            "repo_id",
            "position",
            "page",
            "total_count",
            f"int(least(total_count, {cap})) AS fetched",
        )
    )


def reconcile_counts(repos: DataFrame, windows: DataFrame) -> DataFrame:
    """Compare each completed leaf's reported and fetched counts with its current catalog count."""
    leaves = done_leaves(windows).select(*BOUNDS, "total_count", "fetched")
    return (
        WindowGrid(leaves)
        .count(with_created_on(repos), "stored")
        .selectExpr(
            "*",
            "IF(total_count < fetched, 0, bigint(total_count) - fetched) AS lost",
            "stored - fetched AS drift",
            f"(total_count > {RESULT_CAP}) IS TRUE AS truncated",
        )
    )


def uncovered_repos(repos: DataFrame, windows: DataFrame, scope: Scope) -> DataFrame:
    """Return repositories not covered by any completed leaf, with a ``reason`` for each."""
    reason_expr = f"""CASE
        WHEN stars IS NULL OR created_on IS NULL THEN 'no_position'
        WHEN stars BETWEEN {scope.bands[0][0]} AND {scope.max_stars}
            AND created_on BETWEEN DATE '{scope.first_day}' AND DATE '{scope.last_day}'
        THEN 'not_crawled'
        ELSE 'out_of_scope'
    END AS reason"""
    points = with_created_on(repos).select(
        "repo_id", "full_name", "stars", "created_on"
    )
    return (
        WindowGrid(done_leaves(windows).select(*BOUNDS))
        .outside(points)
        .selectExpr("*", reason_expr)
    )


def overlapping_leaves(windows: DataFrame) -> DataFrame:
    """Return overlapping completed leaves, flagging those contained in another as ``redundant``."""
    leaves = done_leaves(windows).where(HAS_VALID_BOUNDS).select(*BOUNDS)
    redundant_expr = f"largest_shared = {area(window_struct(*BOUNDS))} AS redundant"
    return count_overlaps(leaves).selectExpr("*", redundant_expr)
