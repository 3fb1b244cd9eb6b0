"""Select a crawl's target repositories by star band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.bands import band_array, find_band
from starcensus.operators.placement import WindowGrid, with_created_on
from starcensus.schemas import BOUNDS
from starcensus.scope import BAND_EDGES, FIRST_DAY, STAR_CEILING, Scope, star_bands

_MAX_INT = 2**31 - 1


def filter_searchable(repos: DataFrame) -> DataFrame:
    """Filter out forks, which search never returns, and add ``created_on``."""
    return with_created_on(repos.where("is_fork IS NOT TRUE"))


def filter_in_scope(repos: DataFrame, scope: Scope) -> DataFrame:
    """Return the searchable repositories in scope. Filters are pushed down to the Parquet scan."""
    return filter_searchable(repos).where(
        f"""stars >= {scope.bands[0][0]} AND stars <= {scope.max_stars}
            AND created_at >= TIMESTAMP_NTZ '{scope.first_day} 00:00:00'
            AND created_at <= TIMESTAMP_NTZ '{scope.last_day} 23:59:59.999999'"""
    )


def select_population(repos: DataFrame, scope: Scope) -> DataFrame:
    """Return the repositories in scope, each with its star band and that band's crawl priority."""
    return (
        filter_in_scope(repos, scope)
        .withColumn("band", find_band("stars", scope.bands))
        .selectExpr(
            "repo_id",
            "full_name",
            "stars",
            "created_on",
            "band.lo AS band_lo",
            "band.hi AS band_hi",
            "band.priority",
        )
    )


def get_run_bands(runs: DataFrame) -> DataFrame:
    """Return each listing run's root windows: star bands clipped to its options, highest first."""
    options = runs.where("command IN ('enumerate', 'crawl')").selectExpr(
        "run_id",
        f"coalesce(min_stars, {BAND_EDGES[0]}) AS min_stars",
        f"coalesce(nullif(max_stars, 0), {STAR_CEILING}) AS max_stars",
        f"coalesce(date_from, DATE '{FIRST_DAY}') AS date_min",
        "coalesce(date_to, CAST(started_at AS date)) AS date_max",
    )
    overlapping_bands = F.filter(
        band_array(star_bands(max_stars=_MAX_INT)[::-1]),
        lambda band: F.greatest(band.lo, "min_stars") <= F.least(band.hi, "max_stars"),
    )
    return options.select(
        "*", F.posexplode(overlapping_bands).alias("index", "band")
    ).selectExpr(
        "run_id",
        "index + 1 AS priority",
        "greatest(band.lo, min_stars) AS star_min",
        "least(band.hi, max_stars) AS star_max",
        "date_min",
        "date_max",
    )


def run_band_plan(runs: DataFrame, repos: DataFrame) -> DataFrame:
    """Return ``get_run_bands`` with repository counts, computed once per distinct window."""
    bands = get_run_bands(runs)
    repo_counts = WindowGrid(bands.select(*BOUNDS).distinct()).count(
        filter_searchable(repos), "repos"
    )
    return bands.join(repo_counts, list(BOUNDS)).select(
        "run_id", "priority", *BOUNDS, "repos"
    )
