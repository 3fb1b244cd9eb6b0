"""Tests for rankings, charts, health metrics and search using handwritten rows."""

from __future__ import annotations

import pytest

from starcensus.operators import health, quality, search, summaries
from starcensus.plans import searches
from starcensus.plans.registry import load_expected_sql
from starcensus.schemas import REPOS, SAVED_SEARCHES
from tests.compare import assert_matches_sql
from tests.rows import NOON, LEGACY_REPOS, make_df, repo, values


def test_top_n_breaks_ties_by_ascending_name(spark):
    rows = [
        repo(1, full_name="b", language="b", topics=["b"]),
        repo(2, full_name="a", language="B"),
        repo(3, stars=None, topics=["a", "c", "c", ""]),
    ]
    repos = make_df(spark, REPOS, rows)
    assert values(summaries.top_repos(repos, 1), "full_name") == ["a"]
    assert values(summaries.language_distribution(repos, 1), "language") == ["B"]
    topics = summaries.topic_counts(repos, 2)
    assert values(topics, "rank", "topic", "repos", "stars") == [
        (1, "c", 2, 0),
        (2, "a", 1, 0),
    ]


def test_health_metrics_use_separate_denominators(spark):
    synced_fields = {"eco_synced_at": NOON}
    repos = make_df(
        spark,
        REPOS,
        [
            repo(
                1, **synced_fields, eco_subscribers=10, eco_files=["readme", "security"]
            ),
            repo(
                2,
                **synced_fields,
                eco_subscribers=20,
                eco_files=["readme"],
                eco_scorecard_score=0.285,
            ),
            repo(3, **synced_fields, eco_subscribers=0),
            repo(4, **synced_fields),
            repo(5),
        ],
    )
    assert summaries.catalog_counts(repos).first().enriched == 4
    assert tuple(health.health_summary(repos).first()) == (3, 1, 0.28)
    adoption = values(health.file_adoption(repos), "rank", "kind", "present", "rate")
    assert adoption == [(1, "readme", 2, 1), (2, "security", 1, 0.5)]


def test_dds_bucket_edges(spark):
    scores = [-0.1, 0.2, 0.6, 0.6, 1.0, None, float("nan")]
    rows = [
        repo(repo_id, eco_subscribers=1, eco_dds=dds)
        for repo_id, dds in enumerate(scores)
    ]
    histogram = health.dds_histogram(
        make_df(spark, REPOS, [*rows, repo(9, eco_dds=0.7)])
    )
    assert [row.repos for row in histogram.orderBy("bucket").collect()] == [
        1,
        1,
        2,
        0,
        1,
    ]


def test_audit_supports_legacy_and_migrated_schemas(spark):
    valid_row = repo(1, owner="o", name="r1")
    legacy_df = make_df(
        spark, LEGACY_REPOS, [valid_row | {"topics": '["a"', "eco_synced_at": NOON}]
    )
    assert values(quality.audit(legacy_df), "rule") == ["bad_topics", "health_missing"]
    migrated_df = make_df(spark, REPOS, [valid_row | {"topics": ["", None]}])
    assert values(quality.audit(migrated_df), "rule") == ["repeated_topic"]


@pytest.fixture(scope="module")
def index(spark):
    rows = [
        repo(1, description="a_b 100%", language="Pyrel", topics=["web", "cli"]),
        repo(2, description="axb", language="pyrel", topics=["ML"]),
        repo(3, description="x" * 50_000 + " Éditeur", topics=["web"]),
    ]
    return summaries.select_ranking_columns(make_df(spark, REPOS, rows))


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [1, 2, 3]),
        ({"text": " 　"}, [1, 2, 3]),
        ({"text": "a_b"}, [1]),
        ({"text": "%"}, [1]),
        ({"text": " éDITEUR\n"}, [3]),
        ({"text": "ml"}, [2]),
        ({"text": "webacli"}, []),
        ({"text": "r2axb"}, []),
        ({"language": "Pyrel"}, [1]),
        ({"topics": ["cli", "web"]}, [1]),
        ({"topics": ["ml"]}, []),
    ],
)
def test_search_filters(index, options, expected):
    assert values(index.where(search.matches(**options)), "repo_id") == expected


def test_search_total_includes_matches_beyond_limit(index):
    results = search.search(index, topics=["web"], limit=1)
    assert values(results, "rank", "full_name", "total") == [(1, "o/r1", 2)]


def test_fallback_search_does_not_lowercase_topics(spark, index):
    saved_searches = make_df(spark, SAVED_SEARCHES, [{"search_id": 1, "q": "ML"}])
    assert values(search.get_search_results(index, saved_searches), "repo_id") == [2]
    assert search.get_fallback_results(index, saved_searches).isEmpty()


def test_substring_join_matches_sql_above_phrase_scan_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(search, "MAX_SCANNED_PHRASES", 1)
    totals = searches.saved_search_totals(spark, str(odd_dir))
    assert_matches_sql(totals, load_expected_sql()["saved_search_totals"], odd_dir)
