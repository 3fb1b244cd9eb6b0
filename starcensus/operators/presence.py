"""Infer whether stored repositories still exist, since the catalog does not track deletions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.operators.placement import WindowGrid
from starcensus.operators.population import filter_searchable
from starcensus.operators.ranking import get_latest_records
from starcensus.operators.scans import range_blocks, prefix_scan, sum_before
from starcensus.schemas import BOUNDS
from starcensus.sources.scratch import materialize

_LISTING_COLUMNS = (
    "repo_id",
    "full_name",
    "stars",
    "created_at",
    "is_fork",
    "source_synced_at",
)


def get_latest_listings(*catalogs: DataFrame) -> DataFrame:
    """Return each id's latest listing for ``classify_presence``. Ties go to the earlier catalog."""
    listings = [
        repos.select(*_LISTING_COLUMNS, F.lit(-index).alias("precedence"))
        for index, repos in enumerate(catalogs)
    ]
    if len(listings) == 1:
        return listings[0].drop("precedence")
    combined = reduce(DataFrame.unionByName, listings)
    return get_latest_records(
        combined, ["repo_id"], ["source_synced_at", "precedence"]
    ).drop("precedence")


def classify_presence(
    repos: DataFrame, sightings: DataFrame, visits: DataFrame
) -> DataFrame:
    """Derive each repository's ``status`` from ``(repo_id, fetched_at)`` rows and ``window_states``.

    A repository is ``seen`` if it has any sighting. Otherwise it is ``missing`` if a window that
    contains it was fully listed after its ``source_synced_at``, and ``unchecked`` if not. Windows
    truncated at the result cap or flagged incomplete by search cannot prove absence and are ignored.
    """
    complete_visits = visits.where(
        "state = 'done' AND distinct_ids >= total_count AND NOT incomplete"
    )
    relistings = materialize(
        complete_visits.selectExpr(*BOUNDS, "first_fetched_at AS moment")
    )
    last_seen = sightings.groupBy("repo_id").agg(
        F.max("fetched_at").alias("last_seen_at")
    )
    return (
        repos.join(last_seen, "repo_id", "left")
        .join(_count_later_relistings(repos, relistings), "repo_id", "left")
        .selectExpr(
            "repo_id",
            "full_name",
            """CASE WHEN last_seen_at IS NOT NULL THEN 'seen'
                WHEN relistings > 0 THEN 'missing' ELSE 'unchecked' END AS status""",
            "last_seen_at",
            "coalesce(relistings, 0) AS relistings",
        )
    )


def _count_later_relistings(repos: DataFrame, relistings: DataFrame) -> DataFrame:
    """Count the relistings of each repository's windows after its ``source_synced_at``.

    Uses a prefix scan over each window's timeline, so a row joins once per window, not per visit.
    Null timestamps sort first, and a repository sorts after a visit with the same timestamp.
    """
    repo_windows = WindowGrid(relistings.select(*BOUNDS).distinct()).inside(
        filter_searchable(repos)
    )
    timeline = repo_windows.selectExpr(
        *BOUNDS, "source_synced_at AS moment", "repo_id"
    ).unionByName(
        relistings.groupBy(*BOUNDS, "moment").count(), allowMissingColumns=True
    )
    order_by = ["moment", "repo_id"]
    blocks = range_blocks(timeline, [*BOUNDS, *order_by])
    return (
        prefix_scan(
            blocks, BOUNDS, order_by, reverse=True, later=sum_before(F.col("count"))
        )
        .where("repo_id IS NOT NULL")
        .groupBy("repo_id")
        .agg(F.sum("later").alias("relistings"))
    )
