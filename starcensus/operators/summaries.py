"""Summary metrics, star ranking and chart aggregations for the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.functions.numbers import fraction_of_max, total
from starcensus.operators.checkpoints import done_leaves
from starcensus.operators.ranking import contenders, star_order, top_n
from starcensus.schemas import SEARCH_INDEX

RANKING_SIZE = 1000
CHART_YEARS = (2007, 2100)


def chart_aggregates() -> list[Column]:
    """Return the aggregates shared by all charts: the ``repos`` count and total ``stars``."""
    return [F.count("*").alias("repos"), total("stars").alias("stars")]


def catalog_counts(repos: DataFrame) -> DataFrame:
    """Return one row with the catalog size, enrichment progress, fork count and star range.

    All values are 0 for empty input.
    """
    return repos.selectExpr(
        "count(*) AS total_repos",
        "count(eco_synced_at) AS enriched",
        "count_if(eco_synced_at IS NULL) AS pending",
        "count_if(is_fork) AS forks",
        "coalesce(min(stars), 0) AS min_stars",
        "coalesce(max(stars), 0) AS max_stars",
    )


def catalog_stats(repos: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``catalog_counts`` plus the number of completed leaf windows."""
    windows_done = done_leaves(windows).selectExpr("count(*)").scalar()
    return catalog_counts(repos).withColumn("windows_done", windows_done)


def select_ranking_columns(repos: DataFrame) -> DataFrame:
    """Select ``repo_id`` and the seven ranking display columns, filling nulls with defaults."""
    return repos.selectExpr(
        "repo_id",
        "full_name",
        "coalesce(stars, 0) AS stars",
        "coalesce(forks, 0) AS forks",
        "coalesce(language, '') AS language",
        "coalesce(description, '') AS description",
        "coalesce(html_url, '') AS html_url",
        "coalesce(topics, array()) AS topics",
    )


def rank_top_repos(repos: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    """Return the ranking columns and ``rank`` of the ``n`` most-starred repositories."""
    return top_n(select_ranking_columns(contenders(repos, n)), star_order(), n)


def top_repos(repos: DataFrame, n: int = RANKING_SIZE) -> DataFrame:
    return rank_top_repos(repos, n).select("rank", *SEARCH_INDEX.columns)


def language_distribution(repos: DataFrame, n: int = 40) -> DataFrame:
    """Return the ``n`` most used languages, with ``share`` relative to the largest count."""
    counts = repos.where("language != ''").groupBy("language").agg(*chart_aggregates())
    ranked = top_n(counts, [F.desc("repos"), "language"], n)
    return ranked.withColumn("share", fraction_of_max(F.col("repos")))


def topic_counts(repos: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most used topics. Topics are not deduplicated within a repository."""
    exploded = repos.selectExpr("stars", "explode(topics) AS topic").where(
        "topic != ''"
    )
    return top_n(
        exploded.groupBy("topic").agg(*chart_aggregates()),
        [F.desc("repos"), "topic"],
        n,
    )


def yearly_trends(
    repos: DataFrame, chart_years: tuple[int, int] = CHART_YEARS
) -> DataFrame:
    """Aggregate repositories and stars by creation year, with shares only for ``chart_years``."""
    by_year = repos.where("created_at IS NOT NULL").groupBy(
        F.year("created_at").alias("year")
    )
    in_chart_range = F.col("year").between(*chart_years)
    return by_year.agg(*chart_aggregates()).select(
        "*",
        fraction_of_max(F.when(in_chart_range, F.col("repos"))).alias("repos_share"),
        fraction_of_max(F.when(in_chart_range, F.col("stars"))).alias("stars_share"),
    )
