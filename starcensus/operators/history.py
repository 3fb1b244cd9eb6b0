"""Change history that catalog upserts discard: versions, star count changes and renames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.bands import band_floor
from starcensus.operators.components import connected_components
from starcensus.operators.joins import HotKeys, join_lookup
from starcensus.operators.ranking import get_latest_records, top_per_group
from starcensus.operators.responses import normalize_hits
from starcensus.operators.scans import (
    last_before,
    max_before,
    range_blocks,
    prefix_scan,
    sum_before,
    sum_over_key,
)
from starcensus.sources.scratch import materialize

VERSIONED_COLUMNS = ("full_name", "language", "license", "archived")


def repo_history(
    hits: DataFrame, tracked_cols: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 repository history, with a new version whenever a tracked column changes.

    Hits are ordered by event time, so late-arriving records are sequenced correctly.
    """
    order_cols = ["seen_at", "hit_id"]
    states = normalize_hits(hits).selectExpr(
        "repo_id",
        "source_synced_at AS seen_at",
        "hit_id",
        f"struct({', '.join(tracked_cols)}) AS state",
    )
    blocks = range_blocks(states.distinct(), ["repo_id", *order_cols])
    one = F.lit(1)
    with_previous = prefix_scan(
        blocks,
        ["repo_id"],
        order_cols,
        previous=last_before(F.col("state")),
        hits_before=sum_before(one),
        all_hits=sum_over_key(one),
    )
    version_starts = materialize(
        with_previous.where("state IS DISTINCT FROM previous").drop("previous")
    )
    with_successor = prefix_scan(
        version_starts,
        ["repo_id"],
        order_cols,
        reverse=True,
        successor=last_before(F.struct("seen_at", "hits_before")),
        versions_after=sum_before(one),
        versions=sum_over_key(one),
    )
    return with_successor.selectExpr(
        "repo_id",
        "int(versions - versions_after) AS version",
        "state.*",
        "seen_at AS valid_from",
        "successor.seen_at AS valid_to",
        "coalesce(successor.hits_before, all_hits) - hits_before AS hits",
    )


def star_readings(hits: DataFrame) -> DataFrame:
    """Return the hits with a non-null star count."""
    return hits.where("stargazers_count IS NOT NULL").selectExpr(
        "hit_id",
        "id AS repo_id",
        "full_name",
        "stargazers_count AS stars",
        "fetched_at",
    )


def star_movers(hits: DataFrame, repos: DataFrame, n: int = 100) -> DataFrame:
    """Return each week's top ``n`` repositories by stars gained since their last observed week."""
    readings = star_readings(hits).selectExpr(
        "*", "trunc(CAST(fetched_at AS date), 'week') AS week"
    )
    # ``get_latest_records`` leaves one row per repository and week, regardless of the hit count.
    weekly_latest = get_latest_records(
        readings, ["repo_id", "week"], ["fetched_at", "hit_id"]
    ).selectExpr(
        "*", "lag(stars) OVER (PARTITION BY repo_id ORDER BY week) AS last_closing"
    )
    gains = (
        weekly_latest.join(
            repos.selectExpr("repo_id", "stars AS stored"), "repo_id", "left"
        )
        .selectExpr("*", "coalesce(last_closing, stored) AS previous_stars")
        .selectExpr("*", "bigint(stars) - previous_stars AS gain")
        .where("gain > 0")
    )
    return top_per_group(gains, ["week"], [F.desc("gain"), "repo_id"], n).select(
        "week", "rank", "repo_id", "full_name", "previous_stars", "stars", "gain"
    )


def band_crossings(readings: DataFrame) -> DataFrame:
    """Return the ``star_readings`` whose band differs from the repository's previous reading.

    Readings are processed in arrival order. A reading fetched before an earlier arrival is
    dropped as stale, so it neither produces a crossing nor updates the current band.
    """
    key_cols, order_cols = ["repo_id"], ["hit_id"]
    deduped = readings.select("hit_id", "repo_id", "stars", "fetched_at").distinct()
    blocks = range_blocks(deduped, key_cols + order_cols)
    fresh_readings = (
        prefix_scan(
            blocks, key_cols, order_cols, newest=max_before(F.col("fetched_at"))
        )
        .where("newest IS NULL OR fetched_at >= newest")
        .withColumn("to_band", band_floor("stars"))
    )
    return (
        prefix_scan(
            fresh_readings,
            key_cols,
            order_cols,
            from_band=last_before(F.col("to_band")),
        )
        .where("from_band != to_band")
        .select("hit_id", "repo_id", "from_band", "to_band", "stars", "fetched_at")
    )


def name_lineage(*sources: DataFrame) -> DataFrame:
    """Group repositories into connected components by shared current or former names.

    Each source must have ``repo_id`` and ``full_name``. Repositories with a single, unshared name
    are excluded. Those sharing a name are linked to their minimum ``repo_id`` rather than pairwise.
    """
    pairs = reduce(
        DataFrame.unionByName, [df.select("repo_id", "full_name") for df in sources]
    )
    repo_names = pairs.where("full_name != ''")
    min_repo_ids = repo_names.groupBy("full_name").agg(
        F.min("repo_id").alias("first_bearer")
    )
    edges = materialize(
        HotKeys(repo_names, ["full_name"])
        .join(repo_names.distinct(), min_repo_ids)
        .drop("full_name")
    )

    components = connected_components(
        edges.selectExpr("repo_id AS a", "first_bearer AS b")
    )
    # Count each name only for its minimum repo_id to avoid double-counting within a lineage.
    members = materialize(
        edges.groupBy("repo_id")
        .agg(
            F.count("*").alias("own_names"),
            F.expr("count_if(repo_id = first_bearer) AS led"),
        )
        .join(components.withColumnRenamed("vertex", "repo_id"), "repo_id", "left")
        .where("own_names > 1 OR component IS NOT NULL")
        .selectExpr("*", "coalesce(component, repo_id) AS lineage_id")
    )
    lineages = members.groupBy("lineage_id").agg(
        F.count("*").alias("lineage_repos"), F.sum("led").alias("lineage_names")
    )
    return join_lookup(members, lineages, ["lineage_id"]).select(
        "repo_id", "lineage_id", "lineage_repos", "lineage_names", "own_names"
    )
