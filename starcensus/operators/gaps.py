"""Coverage gaps: star/date rectangles outside all completed windows, for the fetcher to backfill.

Checkpoints match on exact bounds, so extending the end date would restart the whole crawl. Gaps
contain only the remaining work. They are derived from the corners of the uncovered area, which
avoids a self-join of the leaf windows regardless of overlap. Within this module, days are offsets
from the scope's first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcensus.functions.bands import band_array
from starcensus.functions.windows import area, window_struct
from starcensus.operators.checkpoints import done_leaves
from starcensus.operators.coverage import star_edges
from starcensus.operators.placement import HAS_VALID_BOUNDS, WindowGrid
from starcensus.operators.population import filter_in_scope
from starcensus.operators.scans import with_global_rank
from starcensus.schemas import BOUNDS
from starcensus.scope import Scope
from starcensus.sources.scratch import materialize

# Days per sweep block. Each block and its preceding day are packed into one bitmask.
_BLOCK_DAYS = 30


def plan_backfill(windows: DataFrame, repos: DataFrame, scope: Scope) -> DataFrame:
    """Rank gaps by crawl priority, highest band first, with their area and stored row count."""
    gaps = WindowGrid(materialize(find_coverage_gaps(windows, scope)))
    gaps_with_counts = gaps.count(filter_in_scope(repos, scope), "known_repos")
    return with_global_rank(
        gaps_with_counts, "lo", ["star_min", "date_min"]
    ).selectExpr(
        *BOUNDS,
        "rank AS priority",
        f"{area(window_struct(*BOUNDS))} AS area",
        "known_repos",
    )


def find_coverage_gaps(windows: DataFrame, scope: Scope) -> DataFrame:
    """Return the band ``lo`` and bounds of each part of ``scope`` that no completed leaf covers.

    A gap is a maximal range of uncovered days, merged across adjacent star values in a band that
    share exactly that range. Star values between two corners form a strip with identical coverage.
    """
    corners = materialize(_uncovered_corners(done_leaves(windows), scope))
    band_window = Window.partitionBy("lo").orderBy("edge")
    strips = (
        corners.select("lo", "edge")
        .distinct()
        .withColumn("strip", F.row_number().over(band_window))
        .withColumn("next_edge", F.lead("edge").over(band_window))
    )
    day_boundaries = _pair_endpoints(
        corners.join(strips, ["lo", "edge"]), "day", "strip"
    ).selectExpr("lo", "day", "explode(sequence(strip, beyond - 1)) AS strip")
    date_range_window = Window.partitionBy("lo", "day", "beyond").orderBy("strip")
    return (
        _pair_endpoints(day_boundaries, "strip", "day")
        .join(strips, ["lo", "strip"])
        .withColumn("series", F.col("strip") - F.row_number().over(date_range_window))
        .groupBy("lo", "day", "beyond", "series")
        .agg(
            F.min("edge").alias("star_min"), (F.max("next_edge") - 1).alias("star_max")
        )
        .withColumn("date_min", F.date_add(F.lit(scope.first_day), F.col("day")))
        .withColumn("date_max", F.date_add(F.lit(scope.first_day), F.col("beyond") - 1))
        .select("lo", *BOUNDS)
    )


def _pair_endpoints(points: DataFrame, partition_col: str, order_col: str) -> DataFrame:
    """Pair alternating start and end points into intervals with an exclusive end in ``beyond``."""
    window_spec = Window.partitionBy("lo", partition_col).orderBy(order_col)
    return (
        points.withColumn("beyond", F.lead(order_col).over(window_spec))
        .withColumn("nth", F.row_number().over(window_spec))
        .where("nth % 2 = 1")
        .drop("nth")
    )


def _uncovered_corners(leaves: DataFrame, scope: Scope) -> DataFrame:
    """Return the uncovered area's corners: the symmetric difference of band and covered corners."""
    band_corners = (
        leaves.sparkSession.range(1, numPartitions=1)
        .select(F.inline(band_array(scope.bands)))
        .selectExpr("lo", "explode(array(lo, hi + 1)) AS edge")
        .selectExpr("*", f"explode(array(0, {scope.days})) AS day")
    )
    all_corners = _covered_corners(leaves, scope).unionByName(band_corners)
    return (
        all_corners.groupBy("lo", "edge", "day")
        .count()
        .where("count = 1")
        .drop("count")
    )


def _covered_corners(leaves: DataFrame, scope: Scope) -> DataFrame:
    """Find the covered area's corners with a sweep line along the star axis.

    A corner occurs where coverage changes for exactly one of two consecutive days.
    """
    origin = f"DATE '{scope.first_day}'"
    clipped = leaves.select("*", F.inline(band_array(scope.bands))).selectExpr(
        "lo",
        "greatest(star_min, lo) AS star_min",
        "least(star_max, hi) AS star_max",
        f"greatest(datediff(date_min, {origin}), 0) AS date_min",
        f"least(datediff(date_max, {origin}), {scope.days - 1}) AS date_max",
    )
    block_starts = (
        f"sequence(date_min - date_min % {_BLOCK_DAYS}, date_max + 1, {_BLOCK_DAYS})"
    )
    bits = range(_BLOCK_DAYS + 1)
    depth_deltas = [
        F.expr(
            f"sum(IF(block + {bit} - 1 BETWEEN date_min AND date_max, change, 0)) AS day_{bit}"
        )
        for bit in bits
    ]
    block_window = Window.partitionBy("lo", "block").orderBy("edge")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    coverage_mask = " + ".join(f"IF(day_{bit} > 0, {1 << bit}, 0)" for bit in bits)
    corner_offsets = f"""filter(
        sequence(0, {_BLOCK_DAYS - 1}), n -> getbit(changed, n) != getbit(changed, n + 1)
    )"""
    return (
        star_edges(clipped.where(HAS_VALID_BOUNDS))
        .withColumn("block", F.explode(F.expr(block_starts)))
        .groupBy("lo", "block", "edge")
        .agg(*depth_deltas)
        .withColumns(
            {f"day_{bit}": F.sum(f"day_{bit}").over(running_window) for bit in bits}
        )
        .selectExpr("lo", "block", "edge", f"{coverage_mask} AS covered")
        .withColumn("before", F.lag("covered", 1, 0).over(block_window))
        .withColumn("changed", F.expr("covered ^ before"))
        .where("changed != 0")
        .selectExpr("*", f"explode({corner_offsets}) AS turn")
        .selectExpr("lo", "edge", "block + turn AS day")
    )
