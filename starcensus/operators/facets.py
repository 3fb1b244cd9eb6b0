"""Language and topic facets for filtering repository lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcensus.operators.ranking import star_order, top_per_group
from starcensus.operators.search import RESULT_PAGE_SIZE, SavedFilters
from starcensus.operators.summaries import (
    RANKING_SIZE,
    rank_top_repos,
    chart_aggregates,
)

LANGUAGE_CHIPS = 12
TOPIC_CHIPS = 16

_CHIPS = f"IF(facet = 'language', {LANGUAGE_CHIPS}, {TOPIC_CHIPS})"


def facet_values(df: DataFrame, *keep_cols: str, repeats: bool) -> DataFrame:
    """Explode into one row per non-empty language or topic. ``repeats`` keeps duplicate topics."""
    topics = "topics" if repeats else "array_distinct(topics)"
    values = f"concat(array(language), coalesce({topics}, array()))"
    return (
        df.selectExpr(*keep_cols, f"posexplode({values}) AS (index, value)")
        .where("value != ''")
        .selectExpr("IF(index = 0, 'language', 'topic') AS facet", "value", *keep_cols)
    )


def facet_totals(df: DataFrame) -> DataFrame:
    """Return the occurrence count and total stars for each language and topic."""
    return (
        facet_values(df, "stars", repeats=True)
        .groupBy("facet", "value")
        .agg(*chart_aggregates())
    )


def adjust_totals(totals: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Incrementally update ``facet_totals`` from the removed and added rows."""
    decrements = facet_values(removed, "stars", repeats=True).selectExpr(
        "facet", "value", "-1L AS repos", "-bigint(stars) AS stars"
    )
    increments = facet_values(added, "stars", repeats=True).withColumn(
        "repos", F.lit(1)
    )
    return (
        totals.unionByName(decrements)
        .unionByName(increments)
        .groupBy("facet", "value")
        .agg(F.sum("repos").alias("repos"), F.expr("coalesce(sum(stars), 0) AS stars"))
        .where("repos > 0")
    )


def top_facets(repos: DataFrame, repo_limit: int = RANKING_SIZE) -> DataFrame:
    """Rank facet values in the ``repo_limit`` most-starred repositories.

    ``shown`` flags the values displayed as filter chips.
    """
    rank_window = Window.partitionBy("facet").orderBy(F.desc("repos"), "value")
    return (
        facet_totals(rank_top_repos(repos, repo_limit))
        .select(
            "facet", "value", "repos", F.row_number().over(rank_window).alias("rank")
        )
        .selectExpr("*", f"rank <= {_CHIPS} AS shown")
    )


def search_facets(df: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the most frequent languages and topics across all matches of each saved search."""
    filters = SavedFilters(searches)
    facet_counts = (
        facet_values(filters.match(df), "filter_id", repeats=False)
        .groupBy("filter_id", "facet", "value")
        .agg(F.count("*").alias("repos"))
    )
    max_chips = max(LANGUAGE_CHIPS, TOPIC_CHIPS)
    return filters.per_search(
        top_per_group(
            facet_counts, ["filter_id", "facet"], [F.desc("repos"), "value"], max_chips
        )
        .where(f"rank <= {_CHIPS}")
        .select("filter_id", "facet", "rank", "value", "repos")
    )


def facet_rankings(df: DataFrame, n: int = RESULT_PAGE_SIZE) -> DataFrame:
    """Return the top ``n`` ranking rows by stars and the total count per language and topic."""
    facet_cols = ["facet", "value"]
    repo_cols = ["repo_id", "full_name", "stars"]
    repo_facets = facet_values(df, *repo_cols, repeats=False)
    totals = repo_facets.groupBy(*facet_cols).agg(F.count("*").alias("total"))
    ranked = top_per_group(repo_facets, facet_cols, star_order(), n)
    return ranked.join(totals, facet_cols).select(
        *facet_cols, "rank", *repo_cols, "total"
    )
