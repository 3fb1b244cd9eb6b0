"""Partition the skewed (stars, creation date) space into windows with bounded row counts.

Each star band is a root. A window whose row count exceeds the cap is bisected, by stars while it
spans several values and then by days. A window of one star value and one day cannot be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcensus.functions.numbers import total
from starcensus.functions.windows import (
    area,
    can_split,
    bisection_path,
    bisect_window,
    in_lower_half,
    page_count,
    spans_stars,
    window_struct,
)
from starcensus.operators.joins import join_lookup
from starcensus.operators.population import filter_in_scope
from starcensus.schemas import BOUNDS
from starcensus.scope import Scope
from starcensus.sizing import repartition_small_input
from starcensus.sources.scratch import materialize

_WINDOW_BOUNDS = window_struct(*BOUNDS)


def plan_windows(repos: DataFrame, scope: Scope) -> DataFrame:
    """Return every node of the window tree with its row count, including empty nodes.

    The catalog is scanned once into a histogram, so a dense point costs no more than a sparse
    one. Each histogram count is then rolled up to all windows that contain it.
    """
    histogram = materialize(
        filter_in_scope(repos, scope).groupBy("stars", "created_on").count()
    )
    star_counts = histogram.groupBy("stars").agg(F.sum("count").alias("count"))
    per_star = _with_root(star_counts, "stars", scope)
    star_path = bisection_path(
        "root", "stars", "root.date_min", _star_levels(scope), spans_stars
    )
    star_nodes = per_star.selectExpr(
        "stars",
        "root.date_min AS created_on",
        "count",
        "root.star_min AS band_lo",
        f"posexplode({star_path}) AS (depth, node)",
    )

    # Only star values that exceed the cap on their own are split by days.
    over_cap = star_nodes.where(f"NOT {spans_stars('node')} AND count > {scope.cap}")
    day_nodes = (
        histogram.join(over_cap.select("stars", "band_lo", "depth"), "stars")
        .join(_build_day_paths(repos.sparkSession, scope), "created_on")
        .selectExpr("*", "posexplode(spans) AS (level, span)")
        .selectExpr(
            "stars",
            "created_on",
            "count",
            "band_lo",
            "depth + level AS depth",
            f"{window_struct('stars', 'stars', 'span.date_min', 'span.date_max')} AS node",
        )
    )

    # Compute both child counts on the parent, so empty children are emitted without a join.
    lower, upper = bisect_window("node")
    lower_count = f"IF({in_lower_half('node', 'stars', 'created_on')}, count, 0)"
    children = (
        star_nodes.where(spans_stars("node"))
        .unionByName(day_nodes.where(can_split("node")))
        .selectExpr("band_lo", "depth", "node.*", "count", f"{lower_count} AS below")
        .groupBy("band_lo", "depth", *BOUNDS)
        .agg(F.sum("count").alias("count"), F.sum("below").alias("below"))
        .where(f"count > {scope.cap}")
        .selectExpr("*", f"{_WINDOW_BOUNDS} AS node")
        .selectExpr(
            "band_lo",
            "depth + 1 AS depth",
            f"stack(2, {lower}, below, {upper}, count - below) AS (node, total_count)",
        )
    )
    nodes = _build_root_windows(per_star, scope).unionByName(children)
    return nodes.selectExpr(
        "node.*",
        "band_lo",
        "depth",
        "total_count",
        f"total_count > {scope.cap} AND {can_split('node')} AS interior",
        f"total_count > {scope.cap} AND NOT {can_split('node')} AS truncated",
    )


def pending_windows(plan: DataFrame, windows: DataFrame, scope: Scope) -> DataFrame:
    """Return the plan nodes that a resumed crawl must visit, with the request count for each.

    A node is complete if a checkpoint exactly matches its bounds or those of an ancestor.
    """
    done = windows.where("done_at IS NOT NULL").selectExpr(
        f"{_WINDOW_BOUNDS} AS node", "done_at"
    )
    request_count = f"IF(interior, 1, {page_count('total_count', scope.cap)})"
    path_nodes = _with_root(plan, "star_min", scope).selectExpr(
        "*", f"explode({_path_to_min_corner('depth')}) AS node"
    )
    return (
        join_lookup(path_nodes, done, ["node"], "left", spread_by=_WINDOW_BOUNDS)
        .groupBy(*BOUNDS, "total_count", "interior")
        .agg(F.count("done_at").alias("checkpoints"))
        .where("checkpoints = 0")
        .selectExpr(*BOUNDS, "total_count", "interior", f"{request_count} AS requests")
    )


def completed_subtrees(recorded: DataFrame, scope: Scope) -> DataFrame:
    """Return tree nodes that are missing from ``recorded`` but whose children are both complete.

    Each recorded node propagates its area and count to its ancestors, stopping at the nearest
    recorded one. Contributions to an ancestor never overlap, so it is complete if and only if they
    sum to its area.
    """
    path = _path_to_min_corner(_star_levels(scope) + _day_levels(scope))
    ancestor_path = (
        f"slice(path, 1, int(greatest(array_position(path, {_WINDOW_BOUNDS}) - 1, 0)))"
    )
    ancestors = (
        _with_root(repartition_small_input(recorded), "star_min", scope)
        .selectExpr(*BOUNDS, "total_count", f"{path} AS path")
        .selectExpr(
            *BOUNDS, "total_count", f"posexplode({ancestor_path}) AS (level, node)"
        )
    )
    recorded_nodes = recorded.selectExpr(
        f"{_WINDOW_BOUNDS} AS node", "true AS is_recorded"
    )
    max_recorded_level = F.expr("max(IF(is_recorded, level, -1))").over(
        Window.partitionBy(*BOUNDS)
    )
    return (
        join_lookup(
            ancestors, recorded_nodes, ["node"], "left", spread_by=_WINDOW_BOUNDS
        )
        .withColumn("barrier", max_recorded_level)
        .where("level > barrier")
        .groupBy("node")
        .agg(
            F.expr(f"sum({area(_WINDOW_BOUNDS)}) AS filled"),
            total("total_count").alias("count"),
        )
        .where(f"filled = {area('node')}")
        .selectExpr("node.*", "count AS total_count")
    )


def _with_root(df: DataFrame, stars_col: str, scope: Scope) -> DataFrame:
    """Add the ``root`` window of the band containing ``stars_col``, dropping unmatched rows."""
    roots = ", ".join(_full_date_range_window(lo, hi, scope) for lo, hi in scope.bands)
    return df.selectExpr("*", f"explode(array({roots})) AS root").where(
        f"{stars_col} BETWEEN root.star_min AND root.star_max"
    )


def _build_root_windows(per_star: DataFrame, scope: Scope) -> DataFrame:
    lower_bounds = ", ".join(f"({lo})" for lo, _ in scope.bands)
    all_bands = per_star.sparkSession.sql(
        f"SELECT * FROM VALUES {lower_bounds} AS bands(stars)"
    )
    return (
        per_star.unionByName(
            _with_root(all_bands, "stars", scope), allowMissingColumns=True
        )
        .groupBy("root")
        .agg(total("count").alias("total_count"))
        .selectExpr(
            "root.star_min AS band_lo", "0 AS depth", "root AS node", "total_count"
        )
    )


def _build_day_paths(spark: SparkSession, scope: Scope) -> DataFrame:
    """Return the nested date ranges containing each day in scope, for any single star value."""
    path = bisection_path(
        _full_date_range_window(0, 0, scope), "0", "created_on", _day_levels(scope)
    )
    days = spark.range(scope.days).selectExpr(
        f"DATE '{scope.first_day}' + int(id) AS created_on"
    )
    return days.selectExpr("created_on", f"{path} AS spans")


def _full_date_range_window(star_min: int, star_max: int, scope: Scope) -> str:
    return window_struct(
        star_min, star_max, f"DATE '{scope.first_day}'", f"DATE '{scope.last_day}'"
    )


def _path_to_min_corner(levels: str | int) -> str:
    """Build the SQL for the bisection path from the root to a window's minimum corner.

    A window that is a tree node appears on its own path.
    """
    return bisection_path("root", "star_min", "date_min", levels)


def _star_levels(scope: Scope) -> int:
    return max(hi - lo for lo, hi in scope.bands).bit_length()


def _day_levels(scope: Scope) -> int:
    return (scope.days - 1).bit_length()
