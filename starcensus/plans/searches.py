"""Named queries for search and facets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcensus.jobs import deploy, search_index
from starcensus.operators import facets, search
from starcensus.operators.summaries import rank_top_repos, select_ranking_columns
from starcensus.sources.dataset import Dataset
from starcensus.sources.scratch import scratch_path


def export_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the search index and read it back from its files."""
    release = search_index.export_index(spark, data_dir, scratch_path(spark, "index"))
    return search_index.read_index(release)


def search_repos(
    spark: SparkSession,
    data_dir: str,
    text: str = " Front ",
    language: str = "Pyrel",
    topics: Sequence[str] = ("web",),
) -> DataFrame:
    """Export a new index and return the most-starred matches for one search."""
    index_dir = scratch_path(spark, "index")
    search_index.export_index(spark, data_dir, index_dir)
    return search_index.search_index(spark, index_dir, text, language, topics)


def serve_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the index as one file and return how far each saved search scans to fill its page."""
    served_index = deploy.serve_index(spark, data_dir, scratch_path(spark, "site"))
    searches_df = Dataset(spark, data_dir).saved_searches()
    return search.compute_scan_depths(
        deploy.read_index_in_file_order(served_index), searches_df
    )


def saved_search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact match count for each saved search."""
    return search.compute_search_totals(*_load_search_inputs(spark, data_dir))


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 most-starred matches for each saved search."""
    return search.get_search_results(*_load_search_inputs(spark, data_dir))


def fallback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's results for each saved search when the index is unavailable."""
    dataset = Dataset(spark, data_dir)
    return search.get_fallback_results(
        rank_top_repos(dataset.repos()), dataset.saved_searches()
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent languages and topics among each saved search's matches."""
    return facets.search_facets(*_load_search_inputs(spark, data_dir))


def top_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return language and topic counts for the top 1,000 repositories."""
    return facets.top_facets(Dataset(spark, data_dir).repos())


def facet_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 most-starred repositories for each language and topic."""
    return facets.facet_rankings(
        select_ranking_columns(Dataset(spark, data_dir).repos())
    )


def _load_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return select_ranking_columns(dataset.repos()), dataset.saved_searches()
