"""Estimates from mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcensus.functions.lists import distinct_entries, fill_null_entries

# 2^14 registers give a standard error of 0.8%. Small sets are stored as lists and are nearly exact.
_HLL_BITS = 14


def estimate_owners_per_topic(repos: DataFrame) -> DataFrame:
    """Return the exact repository count and approximate distinct owner count per topic."""
    owner_sketch = F.hll_sketch_agg(F.expr("nullif(owner, '')"), _HLL_BITS)
    return (
        repos.select("owner", F.explode(distinct_entries("topics")).alias("topic"))
        .groupBy("topic")
        .agg(
            F.count("*").alias("repos"),
            F.hll_sketch_estimate(owner_sketch).alias("owners"),
        )
    )


def compute_star_quantiles(
    repos: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute star percentiles per language and overall (the row with a null language).

    Star counts have low cardinality, so a histogram serves as the sketch. Unlike a quantile
    summary it is exact, and it is merged by many tasks rather than one per language.
    """
    histogram = (
        repos.where("stars IS NOT NULL")
        .selectExpr("coalesce(language, '') AS language", "stars")
        .groupingSets([["language", "stars"], ["stars"]], "language", "stars")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY language ORDER BY stars) AS reached",
            "sum(count) OVER (PARTITION BY language) AS repos",
        )
    )
    quantiles = [
        F.expr(
            f"min(IF(100 * reached >= {percentile} * repos, stars, NULL)) AS p{percentile}"
        )
        for percentile in percentiles
    ]
    return histogram.groupBy("language", "repos").agg(*quantiles)


def estimate_frequent_topics(hits: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate which topics make up at least ``min_share`` of all topic occurrences in the hits.

    A frequent-items sketch with 16 / ``min_share`` counters has an error below a quarter of that
    share, regardless of the number of rare topics.
    """
    max_topics = int(1 / min_share) + 1
    topics = hits.select(
        "hit_id", distinct_entries(fill_null_entries("topics")).alias("topics")
    )
    return (
        topics.distinct()
        .selectExpr("explode(topics) AS topic")
        .selectExpr(
            f"approx_top_k(topic, {2 * max_topics}, {16 * max_topics}) AS top",
            "count(*) AS total",
        )
        .selectExpr("inline(top) AS (topic, occurrences)", "total")
        .where(F.col("occurrences") >= F.col("total") * min_share)
    )


def estimate_weekly_reach(hits: DataFrame) -> DataFrame:
    """Count hits per day and estimate daily, rolling 7-day and cumulative distinct repositories.

    One HLL sketch is built per day. Longer periods are unions of the daily sketches, so the
    unpartitioned windows process only one row per calendar day.
    """
    daily = (
        hits.selectExpr("hit_id", "id", "CAST(fetched_at AS date) AS day")
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("hits"), F.hll_sketch_agg("id", _HLL_BITS).alias("seen")
        )
    )

    def estimate_distinct_repos(start_offset_days: int):
        window = Window.orderBy(F.unix_date("day")).rangeBetween(start_offset_days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("seen").over(window))

    return daily.select(
        "day",
        "hits",
        F.hll_sketch_estimate("seen").alias("repos_day"),
        estimate_distinct_repos(-6).alias("repos_week"),
        estimate_distinct_repos(Window.unboundedPreceding).alias("repos_to_date"),
    )
