"""Named queries for the site's ranking, charts, coverage map and project health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcensus.jobs import deploy, publish
from starcensus.operators import coverage, health, summaries
from starcensus.plans.period import AS_OF
from starcensus.sources.dataset import Dataset
from starcensus.sources.scratch import materialize, scratch_path

LANGUAGES_BY_STARS = """
    WITH richest AS (
        SELECT language, count(*) AS repos, sum(stars) AS stars
        FROM repos
        GROUP BY language
        ORDER BY stars DESC NULLS LAST, language NULLS LAST
        LIMIT 20
    )
    SELECT row_number() OVER (ORDER BY stars DESC NULLS LAST, language NULLS LAST) AS rank, *
    FROM richest
"""


def publish_site_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight site data files and return an inventory of their contents."""
    release = publish.publish_site(spark, data_dir, scratch_path(spark, "site"), AS_OF)
    return publish.build_inventory(release)


def deploy_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the legacy catalog, then the current one, and compare the values served."""
    site_dir = scratch_path(spark, "site")
    served_dfs = []
    for catalog_dir in (Dataset(spark, data_dir).legacy_copy(), data_dir):
        deploy.deploy_site(spark, catalog_dir, site_dir, AS_OF)
        served_dfs.append(
            materialize(
                deploy.read_served_values(deploy.get_served_folder(spark, site_dir))
            )
        )
    return deploy.compare_values(*served_dfs)


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most-starred repositories."""
    return summaries.top_repos(Dataset(spark, data_dir).repos())


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 most used languages."""
    return summaries.language_distribution(Dataset(spark, data_dir).repos())


def language_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 languages by total stars, using ad-hoc SQL on the catalog."""
    return Dataset(spark, data_dir).catalog.sql(LANGUAGES_BY_STARS)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repository counts and stars by creation year."""
    return summaries.yearly_trends(Dataset(spark, data_dir).repos())


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most used topics with their total stars."""
    return summaries.topic_counts(Dataset(spark, data_dir).repos())


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repository count and fraction crawled per star band and month."""
    dataset = Dataset(spark, data_dir)
    return coverage.coverage_grid(dataset.repos(), dataset.windows(), AS_OF.date())


def coverage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the color level and state of each cell in the coverage map."""
    return coverage.coverage_levels(coverage_grid(spark, data_dir))


def dds_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the development distribution score (DDS) histogram for the bus-factor chart."""
    return health.dds_histogram(Dataset(spark, data_dir).repos())


def file_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched repositories that contain each type of governance file."""
    return health.file_adoption(Dataset(spark, data_dir).repos())


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of usable enrichments and the count and mean of security scores."""
    return health.health_summary(Dataset(spark, data_dir).repos())


def health_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate health metrics by language and star band, with subtotals."""
    return health.health_cube(Dataset(spark, data_dir).repos())


def bus_factor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-starred active repositories that depend on few contributors."""
    return health.bus_factor_risk(Dataset(spark, data_dir).repos(), AS_OF.date())
