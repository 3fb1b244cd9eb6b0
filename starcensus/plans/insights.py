"""Named queries for rankings, history, the topic graph and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.operators import history, sketches, standings, topic_graph
from starcensus.plans.period import AS_OF, SCOPE
from starcensus.sources.dataset import Dataset


def global_star_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's global star rank, rank within its language and percentile."""
    return standings.global_star_rank(Dataset(spark, data_dir).repos())


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and summary metrics of each owner."""
    return standings.owner_leaderboard(Dataset(spark, data_dir).repos())


def star_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the inequality of the star distribution within each language."""
    return standings.star_concentration(Dataset(spark, data_dir).repos())


def language_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of new repositories per year."""
    return standings.language_share_by_year(
        Dataset(spark, data_dir).repos(), AS_OF.year
    )


def rising_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 fastest-growing topics among newly created repositories."""
    return standings.rising_topics(Dataset(spark, data_dir).repos(), SCOPE.last_day)


def repo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each repository's name, language, license and archive flag."""
    return history.repo_history(Dataset(spark, data_dir).search_hits())


def star_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 repositories that gained the most stars in each week."""
    dataset = Dataset(spark, data_dir)
    return history.star_movers(dataset.search_hits(), dataset.repos())


def name_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories that are linked by renames and reused names."""
    dataset = Dataset(spark, data_dir)
    hits_df = dataset.search_hits().withColumnRenamed("id", "repo_id")
    return history.name_lineage(dataset.legacy_repos(), dataset.repos(), hits_df)


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-occurring topics for each topic."""
    return topic_graph.related_topics(Dataset(spark, data_dir).repos())


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster topics that are connected by frequent co-occurrence."""
    return topic_graph.topic_clusters(Dataset(spark, data_dir).repos())


def topic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by PageRank in the co-occurrence graph."""
    return topic_graph.topic_centrality(Dataset(spark, data_dir).repos())


def frequent_topic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four topics."""
    return topic_graph.frequent_topic_sets(Dataset(spark, data_dir).repos())


def approx_owners_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct owners per topic."""
    return sketches.estimate_owners_per_topic(Dataset(spark, data_dir).repos())


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate star percentiles per language."""
    return sketches.compute_star_quantiles(Dataset(spark, data_dir).repos())


def approx_frequent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent topics across search hits."""
    return sketches.estimate_frequent_topics(Dataset(spark, data_dir).search_hits())


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative counts of distinct repositories seen."""
    return sketches.estimate_weekly_reach(Dataset(spark, data_dir).search_hits())
