"""Project health: bus factor, governance files and security scores.

The developer distribution score (DDS) is low when few people wrote most commits. An enrichment
is *usable* if it has a subscriber count; a name that was not found is marked as processed but is
not usable.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.bands import band_floor
from starcensus.functions.lists import list_or_empty
from starcensus.functions.numbers import (
    clamp,
    finite_or_null,
    round_scaled,
    fraction_of_max,
)
from starcensus.functions.text import or_empty
from starcensus.operators.ranking import star_order, top_n
from starcensus.operators.scans import (
    range_blocks,
    with_global_rank,
    prefix_scan,
    sum_before,
    sum_over_key,
)

DDS_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
DDS_BUCKET_WIDTH = 0.2
RISKY_DDS = 0.2
EXPECTED_FILES = ("contributing", "license", "readme", "security")

HAS_USABLE_ENRICHMENT = "eco_subscribers IS NOT NULL"


def dds_histogram(repos: DataFrame) -> DataFrame:
    """Count repositories with usable enrichment in five DDS buckets, including empty buckets.

    Out-of-range scores are clamped to the first or last bucket. Because of floating-point
    division, exactly 0.6 falls in the third bucket rather than the fourth.
    """
    buckets = list(enumerate(zip(DDS_EDGES, DDS_EDGES[1:])))
    scores = (
        repos.where(HAS_USABLE_ENRICHMENT)
        .select(finite_or_null("eco_dds").alias("dds"))
        .dropna()
    )
    bucket = F.floor(clamp(F.col("dds") / DDS_BUCKET_WIDTH, 0, len(buckets) - 1))
    counts = scores.select(bucket.alias("bucket")).selectExpr(
        *[f"count_if(bucket = {index}) AS in_{index}" for index, _ in buckets]
    )
    stack_args = ", ".join(
        f"{index}, {lo}D, {hi}D, in_{index}" for index, (lo, hi) in buckets
    )
    histogram = counts.selectExpr(
        f"stack({len(buckets)}, {stack_args}) AS (bucket, lo, hi, repos)"
    )
    return histogram.withColumn("share", fraction_of_max(F.col("repos")))


def file_adoption(repos: DataFrame) -> DataFrame:
    """Compute each governance file type's adoption rate among usable rows that list any files."""
    files = repos.where(HAS_USABLE_ENRICHMENT).selectExpr(
        "posexplode(eco_files) AS (index, kind)"
    )
    # Every non-empty array has exactly one element at index 0, even if it is an empty string, so
    # counting those yields the denominator in the same pass.
    file_counts = files.groupBy("kind").agg(
        F.expr("count_if(kind != '') AS present"),
        F.expr("count_if(index = 0) AS firsts"),
    )
    rate = round_scaled(F.expr("present / lists"), 3)
    return (
        with_global_rank(
            file_counts, "present", ["kind"], lists=sum_over_key(F.col("firsts"))
        )
        .where("present > 0")
        .select("kind", "present", rate.alias("rate"), F.expr("int(rank) AS rank"))
    )


def health_summary(repos: DataFrame) -> DataFrame:
    """Return one row with the usable enrichment count and the count and mean of security scores."""
    score = finite_or_null("eco_scorecard_score")
    return repos.agg(
        F.count("eco_subscribers").alias("enriched_stats"),
        F.count(score).alias("scorecard_count"),
        F.coalesce(round_scaled(F.avg(score), 2), F.lit(0.0)).alias("scorecard_avg"),
    )


def health_cube(repos: DataFrame) -> DataFrame:
    """Aggregate health metrics by language and star band. A null dimension marks a subtotal."""
    repo_metrics = repos.select(
        or_empty("language").alias("language"),
        band_floor("stars").alias("band_lo"),
        F.expr(f"{HAS_USABLE_ENRICHMENT} AS usable"),
        F.expr(
            f"{HAS_USABLE_ENRICHMENT} AND array_contains(eco_files, 'security') AS secured"
        ),
        F.when(F.expr(HAS_USABLE_ENRICHMENT), finite_or_null("eco_dds")).alias("dds"),
        finite_or_null("eco_scorecard_score").alias("score"),
    )
    cell_key = F.struct("language", "band_lo").alias("cell")
    aggregates = repo_metrics.cube("language", "band_lo").agg(
        F.count("*").alias("repos"),
        F.count_if("usable").alias("usable"),
        F.count_if("secured").alias("with_security"),
        F.avg("score").alias("score_avg"),
    )
    grouping_sets = [
        ["language", "band_lo", "dds"],
        ["language", "dds"],
        ["band_lo", "dds"],
        ["dds"],
    ]
    histogram = (
        repo_metrics.where("dds IS NOT NULL")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .count()
        .select(cell_key, F.col("dds").alias("value"), "count")
    )
    joined = aggregates.select(cell_key, "*").join(
        _medians_from_histogram(histogram), "cell", "left"
    )
    return joined.select(
        "language",
        "band_lo",
        "repos",
        "usable",
        "with_security",
        "dds_median",
        "score_avg",
    )


def _medians_from_histogram(histogram: DataFrame) -> DataFrame:
    """Compute each cell's exact median. ``median()`` would buffer a cell's values in one task."""
    blocks = range_blocks(histogram, ["cell", "value"])
    count = F.col("count")
    return (
        prefix_scan(
            blocks,
            ["cell"],
            ["value"],
            below=sum_before(count),
            size=sum_over_key(count),
        )
        .where("2 * below <= size AND size <= 2 * (below + count)")
        .groupBy("cell")
        .agg(F.expr("min(value) / 2 + max(value) / 2 AS dds_median"))
    )


def bus_factor_risk(repos: DataFrame, as_of: date, n: int = 1000) -> DataFrame:
    """Return the ``n`` most-starred non-archived repositories with a DDS below ``RISKY_DDS``."""
    at_risk = repos.where(f"archived IS NOT TRUE AND {HAS_USABLE_ENRICHMENT}").where(
        finite_or_null("eco_dds") < RISKY_DDS
    )
    details = at_risk.select(
        "repo_id",
        "full_name",
        F.expr("coalesce(stars, 0) AS stars"),
        "eco_dds",
        "eco_total_committers",
        F.datediff(F.lit(as_of), F.expr("CAST(pushed_at AS date)")).alias("idle_days"),
        F.array_except(F.lit(list(EXPECTED_FILES)), list_or_empty("eco_files")).alias(
            "missing_files"
        ),
        "owner",
    )
    top_repos = top_n(details, star_order(), n)
    owner_counts = (
        at_risk.where("owner != ''")
        .groupBy("owner")
        .agg(F.count("*").alias("owner_at_risk"))
    )
    return top_repos.join(owner_counts, "owner", "left").drop("owner")
