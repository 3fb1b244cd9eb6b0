"""Crawl coverage grid: the crawled fraction of each (star band, creation month) cell."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcensus.functions.bands import band_array, band_floor
from starcensus.functions.numbers import clamp, round_scaled, total
from starcensus.operators.checkpoints import done_leaves
from starcensus.operators.placement import HAS_VALID_BOUNDS
from starcensus.scope import BAND_EDGES, BAND_LABELS, FIRST_DAY, star_bands

_MONTH_LABEL = "date_format(month, 'yyyy-MM') AS month"


def band_month_density(repos: DataFrame) -> DataFrame:
    """Count repositories per star band and creation month, skipping null creation dates.

    Repositories below the lowest band are assigned to band 0.
    """
    month = F.expr("trunc(CAST(created_at AS date), 'month') AS month")
    return (
        repos.where("created_at IS NOT NULL")
        .groupBy(band_floor("stars").alias("lo"), month)
        .agg(F.count("*").alias("repos"))
    )


def coverage_grid(repos: DataFrame, windows: DataFrame, as_of: date) -> DataFrame:
    """Return the repository count and crawled fraction of each cell.

    The grid extends to ``as_of`` or the newest repository, whichever is later. Overlapping leaf
    windows are double-counted and the fraction is capped at 1. ``true_coverage`` counts them once.
    """
    density = band_month_density(repos)
    # Referencing the counts here lets both consumers of density reuse one scan and one shuffle.
    latest_repo_month = F.expr("max(IF(repos > 0, month, NULL))")
    last_month = density.select(
        F.greatest(latest_repo_month, F.lit(as_of)).alias("last_day")
    )
    clipped_end = F.least("date_max", F.last_day(last_month.scalar()))
    crawled_area = _split_by_month(
        _split_by_band(done_leaves(windows).withColumn("date_max", clipped_end))
    ).selectExpr("lo", "month", "bigint(star_max - star_min + 1) * days AS crawled")
    cells = _fill_cells(_build_cells(last_month), density, crawled_area)
    label = F.map_from_arrays(F.lit(list(BAND_EDGES)), F.lit(list(BAND_LABELS)))[
        F.col("lo")
    ]
    return cells.select(
        "lo",
        "hi",
        label.alias("label"),
        F.expr(_MONTH_LABEL),
        "repos",
        round_scaled(F.expr("least(crawled / area, 1)"), 2).alias("cov"),
    )


def coverage_levels(grid: DataFrame) -> DataFrame:
    """Assign each cell a log-scaled level from 0 to 4 and classify empty cells by coverage."""
    max_repos = F.max("repos").over(Window.partitionBy())
    level = clamp(F.ceil(4 * F.log(F.col("repos") + 1) / F.log(max_repos + 1)), 1, 4)
    state = """CASE
        WHEN repos > 0 THEN 'populated'
        WHEN cov >= 0.5 THEN 'scanned'
        WHEN cov > 0 THEN 'partial'
        ELSE 'uncrawled'
    END AS state"""
    return grid.select(
        "lo",
        "month",
        "repos",
        F.when(F.expr("repos > 0"), level).otherwise(0).cast("int").alias("level"),
        F.expr(state),
    )


def true_coverage(windows: DataFrame, as_of: date) -> DataFrame:
    """Return each cell's area, plus the union area and summed area of its completed leaf windows.

    Runs a sweep line along the star axis: a leaf increments the overlap depth of its days at
    ``star_min`` and decrements it after ``star_max``. Each leaf therefore costs two rows per cell
    it intersects, regardless of how many other leaves it overlaps.
    """
    last_day = F.last_day(F.lit(as_of))
    leaves = _split_by_band(
        done_leaves(windows).withColumn("date_max", F.least("date_max", last_day))
    )
    summed_area = _split_by_month(leaves).selectExpr(
        "lo", "month", "bigint(star_max - star_min + 1) * days AS summed"
    )
    day_conditions = {
        f"day_{n}": f"{n} BETWEEN begins AND begins + days - 1" for n in range(31)
    }
    cell_window = Window.partitionBy("lo", "month").orderBy("edge")
    running_window = cell_window.rowsBetween(Window.unboundedPreceding, 0)
    covered_days = sum(
        (F.sum(day).over(running_window) > 0).cast("bigint") for day in day_conditions
    )
    width = F.lead("edge").over(cell_window) - F.col("edge")
    covered_area = (
        _split_by_month(star_edges(leaves))
        .withColumn("begins", F.expr("greatest(datediff(date_min, month), 0)"))
        .groupBy("lo", "month", "edge")
        .agg(
            *(
                F.expr(f"sum(IF({cond}, change, 0)) AS {day}")
                for day, cond in day_conditions.items()
            )
        )
        .select("lo", "month", (width * covered_days).alias("covered"))
    )
    calendar = windows.sparkSession.range(1, numPartitions=1).select(
        last_day.alias("last_day")
    )
    return _fill_cells(_build_cells(calendar), covered_area, summed_area).selectExpr(
        "lo", _MONTH_LABEL, "area", "covered", "summed"
    )


def star_edges(leaves: DataFrame) -> DataFrame:
    """Merge the star intervals of leaf windows with the same band ``lo`` and date range.

    Returns each merged interval's boundaries as ``edge``, with ``change`` set to 1 at the
    inclusive start and -1 at the exclusive end.
    """
    group_cols = ["lo", "date_min", "date_max"]
    depth = F.sum("change").over(Window.partitionBy(*group_cols).orderBy("edge"))
    return (
        leaves.selectExpr(
            *group_cols, "stack(2, star_min, 1, star_max + 1, -1) AS (edge, change)"
        )
        .groupBy(*group_cols, "edge")
        .agg(F.sum("change").alias("change"))
        .withColumn("depth", depth)
        .withColumn("change", F.expr("int(depth > 0) - int(depth > change)"))
        .where("change != 0")
    )


def _split_by_band(windows: DataFrame) -> DataFrame:
    """Clip each window to the grid and split it into one row per overlapping band ``lo``."""
    return (
        windows.select("*", F.inline(band_array(star_bands())))
        .selectExpr(
            "lo",
            "greatest(star_min, lo) AS star_min",
            "least(star_max, hi) AS star_max",
            f"greatest(date_min, DATE '{FIRST_DAY}') AS date_min",
            "date_max",
        )
        .where(HAS_VALID_BOUNDS)
    )


def _split_by_month(date_ranges: DataFrame) -> DataFrame:
    """Explode ``date_min..date_max`` into one row per ``month``, with the overlap in ``days``."""
    return date_ranges.selectExpr(
        "*",
        "explode(sequence(trunc(date_min, 'month'), date_max, INTERVAL 1 MONTH)) AS month",
    ).selectExpr(
        "*",
        "datediff(least(date_max, last_day(month)), greatest(date_min, month)) + 1 AS days",
    )


def _build_cells(calendar: DataFrame) -> DataFrame:
    """Build all cells and their areas through the month of the single-row ``calendar.last_day``."""
    bands = calendar.select(
        F.lit(FIRST_DAY).alias("date_min"),
        F.last_day("last_day").alias("date_max"),
        F.inline(band_array(star_bands())),
    ).where("date_min <= date_max")
    return _split_by_month(bands).selectExpr(
        "lo", "hi", "month", "bigint(hi - lo + 1) * days AS area"
    )


def _fill_cells(cells: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Sum the metric columns of ``metric_dfs`` per cell, filling missing values with zero."""
    combined = cells
    for metric_df in metric_dfs:
        combined = combined.unionByName(metric_df, allowMissingColumns=True)
    sums = [
        total(name).alias(name)
        for name in combined.columns
        if name not in cells.columns
    ]
    return (
        combined.groupBy("lo", "month")
        .agg(F.max("hi").alias("hi"), F.max("area").alias("area"), *sums)
        .where("area IS NOT NULL")
    )
