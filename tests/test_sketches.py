"""Tests that compare sketch estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from starcensus.operators import sketches
from starcensus.plans import insights
from starcensus.sources.dataset import Dataset


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return str(request.getfixturevalue(request.param))


def approx_count(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_owners_per_topic(spark, data_dir):
    owners_by_topic = defaultdict(list)
    for owner, topics in (
        Dataset(spark, data_dir).repos().select("owner", "topics").collect()
    ):
        for topic in set(topics or ()) - {""}:
            owners_by_topic[topic].append(owner)
    actual = insights.approx_owners_per_topic(spark, data_dir).collect()
    assert {row.topic: row[1:] for row in actual} == {
        topic: (len(owners), approx_count(len(set(owners) - {None, ""})))
        for topic, owners in owners_by_topic.items()
    }


def test_star_quantiles(spark, data_dir):
    stars_by_language = defaultdict(list)
    sorted_repos = (
        Dataset(spark, data_dir).repos().where("stars IS NOT NULL").orderBy("stars")
    )
    for language, stars in sorted_repos.select("language", "stars").collect():
        stars_by_language[language or ""].append(stars)
        stars_by_language[None].append(stars)
    actual = insights.approx_star_quantiles(spark, data_dir).collect()
    assert {row.language: row.repos for row in actual} == {
        key: len(v) for key, v in stars_by_language.items()
    }
    for language, repo_count, *estimates in actual:
        tolerance = 0.001 * repo_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(stars_by_language[language], estimate) + 1
            max_rank = bisect_right(stars_by_language[language], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * repo_count
                <= max_rank + tolerance
            )


def test_frequent_topics(spark, data_dir):
    topics_by_hit = dict(
        Dataset(spark, data_dir).search_hits().select("hit_id", "topics").collect()
    )
    exact_counts = Counter(
        topic
        for topics in topics_by_hit.values()
        for topic in set(topics or ())
        if topic
    )
    total = exact_counts.total()
    actual = insights.approx_frequent_topics(spark, data_dir).collect()
    assert {row.topic for row in actual} >= {
        topic for topic in exact_counts if exact_counts[topic] >= 0.002 * total
    }
    for row in actual:
        assert row.total == total and exact_counts[row.topic] >= 0.001 * total
        assert abs(row.occurrences - exact_counts[row.topic]) <= 0.0005 * total


def test_frequent_topics_when_cardinality_exceeds_sketch_capacity(spark):
    topic_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' ELSE string(id) END"
    hits = spark.range(300_000).selectExpr(
        "id AS hit_id", f"array({topic_expr}) AS topics"
    )
    actual = {
        row.topic: row.occurrences
        for row in sketches.estimate_frequent_topics(hits).collect()
    }
    assert actual == pytest.approx({"hot": 100_000, "warm": 1000}, abs=150)


def test_weekly_reach(spark, data_dir):
    hits = (
        Dataset(spark, data_dir)
        .search_hits()
        .select("hit_id", "id", "fetched_at")
        .collect()
    )
    hits_by_day = defaultdict(dict)
    for hit_id, repo_id, fetched_at in hits:
        hits_by_day[fetched_at.date()][hit_id] = repo_id

    def compute_reach(end_day, days: int):
        window_hits = [
            hits_by_day[day]
            for day in hits_by_day
            if end_day - timedelta(days) < day <= end_day
        ]
        return approx_count(
            len(
                {
                    repo_id
                    for daily_hits in window_hits
                    for repo_id in daily_hits.values()
                }
            )
        )

    actual = {
        row.day: row[1:]
        for row in insights.approx_weekly_reach(spark, data_dir).collect()
    }
    assert actual == {
        day: (
            len(daily_hits),
            compute_reach(day, 1),
            compute_reach(day, 7),
            compute_reach(day, 9999),
        )
        for day, daily_hits in hits_by_day.items()
    }
