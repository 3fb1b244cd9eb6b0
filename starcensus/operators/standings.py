"""Catalog-wide rankings and statistics for repositories, owners, languages and topics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.lists import distinct_entries
from starcensus.operators.joins import HotKeys
from starcensus.operators.placement import with_created_on
from starcensus.operators.ranking import top_n
from starcensus.operators.scans import (
    range_blocks,
    with_global_rank,
    prefix_scan,
    assign_serial_blocks,
    sum_before,
)
from starcensus.scope import FIRST_DAY


def global_star_rank(repos: DataFrame) -> DataFrame:
    """Rank repositories by stars overall and per language, adding the fraction with fewer stars."""
    order = ["negated", "full_name", "repo_id"]
    blocks = range_blocks(
        repos.selectExpr(
            "repo_id",
            "full_name",
            "-bigint(coalesce(stars, 0)) AS negated",
            "coalesce(language, '') AS language",
        ),
        order,
    ).selectExpr("*", "int(-negated) AS stars")
    preceding_count = sum_before(F.lit(1))
    ranked = prefix_scan(
        prefix_scan(blocks, [], order, overall=preceding_count),
        ["language"],
        order,
        in_language=preceding_count,
    )

    histogram = assign_serial_blocks(blocks.groupBy("stars").count(), "stars")
    repo_count = blocks.selectExpr("count(*)").scalar()
    shares = prefix_scan(
        histogram, [], ["stars"], below=sum_before(F.col("count"))
    ).select("stars", (F.col("below") / repo_count).alias("share_below"))
    return (
        HotKeys(blocks, ["stars"])
        .join(ranked, shares)
        .selectExpr(
            "repo_id",
            "stars",
            "overall + 1 AS rank",
            "IF(language != '', in_language + 1, NULL) AS language_rank",
            "share_below",
        )
    )


def owner_leaderboard(repos: DataFrame) -> DataFrame:
    """Build a profile of every owner, ranked by total stars.

    The h-index comes from a histogram, so even the largest owner needs one row per star value.
    """
    repos_with_owner = repos.where("owner != ''")
    profiles = (
        repos_with_owner.groupBy("owner", F.expr("coalesce(stars, 0) AS stars"))
        .agg(F.count("*").alias("count"), F.min("full_name").alias("full_name"))
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY owner ORDER BY stars DESC) AS at_least"
        )
        .groupBy("owner")
        .agg(
            F.expr("sum(count) AS repos"),
            F.expr("sum(count * stars) AS stars"),
            F.expr("max_by(full_name, stars) AS top_repo"),
            F.expr("int(greatest(max(least(at_least, stars)), 0)) AS h_index"),
        )
    )
    main_languages = (
        repos_with_owner.where("language != ''")
        .groupBy("owner", "language")
        .count()
        .groupBy("owner")
        .agg(F.expr("min_by(language, struct(-count, language)) AS main_language"))
    )
    return with_global_rank(
        profiles.join(main_languages, "owner", "left"), "stars", ["owner"]
    ).select("owner", "rank", "repos", "stars", "top_repo", "main_language", "h_index")


def star_concentration(repos: DataFrame) -> DataFrame:
    """Compute star concentration metrics per language, over repositories with at least one star.

    All three metrics come from a histogram of star values. The Gini coefficient needs no self-join:
    to sum the pairwise differences, add each value per row below it and subtract it per row above.
    """
    running_window = "OVER (PARTITION BY language ORDER BY value DESC)"
    language_window = "OVER (PARTITION BY language)"
    histogram = (
        repos.where("stars > 0")
        .groupBy(
            F.expr("coalesce(language, '') AS language"),
            F.expr("bigint(stars) AS value"),
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) {running_window} - count AS rows_above",
            f"sum(count * value) {running_window} - count * value AS stars_above",
            f"sum(count) {language_window} AS repos",
            f"sum(count * value) {language_window} AS stars",
        )
    )
    gini_term = (
        "CAST(value * count AS decimal(19, 0)) * (repos - count - 2 * rows_above)"
    )
    top_percent_count = "least(count, greatest((repos + 99) div 100 - rows_above, 0))"
    doubled_gap_to_half = "greatest(stars - 2 * stars_above, 0)"
    top_half_count = (
        f"least(count, ({doubled_gap_to_half} + 2 * value - 1) div (2 * value))"
    )
    return histogram.groupBy("language", "repos", "stars").agg(
        F.expr(f"double(sum({gini_term})) / repos / stars AS gini"),
        F.expr(f"sum(value * {top_percent_count}) / stars AS top_percent_share"),
        F.expr(f"sum({top_half_count}) AS half_repos"),
    )


def language_share_by_year(
    repos: DataFrame, last_year: int, first_year: int = FIRST_DAY.year
) -> DataFrame:
    """Compute each language's yearly share of new repositories, from the year it first appears."""
    language_counts = (
        repos.where(
            f"language != '' AND year(created_at) BETWEEN {first_year} AND {last_year}"
        )
        .groupBy("language", F.year("created_at").alias("year"))
        .agg(F.count("*").alias("repos"))
    )
    yearly_totals = language_counts.groupBy("year").agg(
        F.sum("repos").alias("all_repos")
    )
    running_window = "OVER (PARTITION BY language ORDER BY year)"
    return (
        language_counts.groupBy("language")
        .agg(F.expr("map_from_entries(collect_list(struct(year, repos))) AS by_year"))
        .selectExpr(
            "*", f"explode(sequence(array_min(map_keys(by_year)), {last_year})) AS year"
        )
        .join(
            F.broadcast(yearly_totals), "year", "left"
        )  # Safe to broadcast: one row per year
        .selectExpr(
            "language", "year", "coalesce(by_year[year], 0) AS repos", "all_repos"
        )
        .selectExpr("*", "coalesce(repos / all_repos, 0) AS share")
        .selectExpr(
            "language",
            "year",
            "repos",
            f"sum(repos) {running_window} AS running_repos",
            "share",
            f"share - lag(share) {running_window} AS share_change",
        )
    )


def rising_topics(repos: DataFrame, last_day: date, n: int = 100) -> DataFrame:
    """Return the top ``n`` topics by year-over-year growth in new repositories as of ``last_day``."""
    end_exclusive = F.lit(last_day + timedelta(days=1))
    created_on = F.col("created_on")

    def count_created_in_year(years_back: int):
        start = F.add_months(end_exclusive, -12 * (years_back + 1))
        return F.count_if(
            (created_on >= start)
            & (created_on < F.add_months(end_exclusive, -12 * years_back))
        )

    growing_topics = (
        with_created_on(repos.where("created_at IS NOT NULL"))
        .select("created_on", F.explode(distinct_entries("topics")).alias("topic"))
        .groupBy("topic")
        .agg(
            count_created_in_year(1).alias("earlier"),
            count_created_in_year(0).alias("recent"),
            F.min(created_on).alias("first_created"),
        )
        .where("recent >= 2 AND recent > earlier")
        .selectExpr(
            "topic",
            "earlier",
            "recent",
            "(recent + 1) / (earlier + 1) AS growth",
            "first_created",
        )
    )
    return top_n(growing_topics, [F.desc("growth"), F.desc("recent"), "topic"], n)
