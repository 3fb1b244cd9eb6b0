"""Named queries that each train a model on the catalog and apply it to the same catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.models import activity, forecast, inflation, profiles, text_votes
from starcensus.operators.checkpoints import merge_marks
from starcensus.plans.period import AS_OF, SCOPE
from starcensus.sources.dataset import Dataset


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a language for every repository, including those without one."""
    return text_votes.predict_language(Dataset(spark, data_dir).repos())


def suggest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three popular topics for each repository that has none."""
    return text_votes.suggest_topics(Dataset(spark, data_dir).repos())


def predict_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a security score for every enriched repository."""
    return activity.predict_scorecard(Dataset(spark, data_dir).repos(), AS_OF.date())


def predict_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each repository by its similarity to archived repositories."""
    return activity.predict_archived(Dataset(spark, data_dir).repos(), AS_OF.date())


def cluster_health_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into five health profiles, from solo projects to large communities."""
    return profiles.health_profiles(Dataset(spark, data_dir).repos())


def detect_inflated_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repositories and owners whose star counts are anomalous given their activity."""
    dataset = Dataset(spark, data_dir)
    return inflation.inflated_stars(dataset.repos(), dataset.search_hits())


def forecast_crawl_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when listing and enrichment will complete, based on throughput so far."""
    dataset = Dataset(spark, data_dir)
    windows_df = merge_marks(dataset.windows(), dataset.window_marks())
    return forecast.forecast_completion(
        dataset.repos(), windows_df, dataset.decoded_log(), dataset.crawl_runs(), SCOPE
    )
