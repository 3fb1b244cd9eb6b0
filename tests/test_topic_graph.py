from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from starcensus.operators import topic_graph
from starcensus.plans import insights
from starcensus.plans.registry import load_expected_sql
from starcensus.schemas import REPOS
from starcensus.sources.dataset import Dataset
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_df, repo, values


@pytest.mark.parametrize("query", [insights.related_topics, insights.topic_clusters])
@pytest.mark.parametrize(("data", "short_list"), [("odd_dir", 2), ("sample_dir", 5)])
def test_long_list_handling_preserves_edges(
    request, spark, monkeypatch, query, data, short_list
):
    monkeypatch.setattr(topic_graph, "SHORT_LIST", short_list)
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        query(spark, str(data_dir)), load_expected_sql()[query.__name__], data_dir
    )


def test_long_list_handling_and_shuffle_join_preserve_centrality(
    spark, odd_dir, monkeypatch
):
    repos = Dataset(spark, str(odd_dir)).repos()
    expected = topic_graph.topic_centrality(repos, iterations=3).collect()
    monkeypatch.setattr(topic_graph, "SHORT_LIST", 2)
    monkeypatch.setattr(topic_graph, "fits_broadcast", lambda df: False)
    scores = topic_graph.topic_centrality(repos, iterations=3).collect()
    assert_same_rows(scores, expected)
    assert sum(row.score for row in scores) == pytest.approx(1)


def test_oversized_topic_list_avoids_pair_explosion(spark):
    oversized_topics = ["a", "b", *(f"t{i}" for i in range(60_000))]
    rows = [
        repo(0, topics=oversized_topics),
        repo(1, topics=["a", "b"]),
        repo(2, topics=["b", "a"]),
    ]
    repos = make_df(spark, REPOS, rows)
    related = values(topic_graph.related_topics(repos), "topic", "related", "together")
    assert related == [("a", "b", 3), ("b", "a", 3)]
    assert values(topic_graph.frequent_topic_sets(repos), "topics", "repos") == [
        (["a", "b"], 3)
    ]
    assert topic_graph.topic_centrality(repos, iterations=1).count() == len(
        oversized_topics
    )


@pytest.mark.parametrize("own_carriers", [0, 1])
def test_oversized_topic_list_shared_by_two_repos_avoids_pair_explosion(
    spark, own_carriers
):
    oversized_topics = [f"t{i:05d}" for i in range(60_000)]
    single_topic_repos = [
        repo(-i, topics=[topic])
        for i, topic in enumerate(oversized_topics * own_carriers)
    ]
    repos = make_df(
        spark,
        REPOS,
        [
            repo(1, topics=oversized_topics),
            repo(2, topics=oversized_topics),
            *single_topic_repos,
        ],
    )
    related = topic_graph.related_topics(repos, n=2)
    assert values(related.where("topic = 't00001'"), "related") == ["t00000", "t00002"]
    assert related.count() == 2 * len(oversized_topics)
    clusters = (
        topic_graph.topic_clusters(repos)
        .groupBy("cluster", "cluster_size", "links")
        .count()
    )
    assert clusters.collect() == [("t00000", 60_000, 59_999, 60_000)]


def test_equivalent_topics_and_long_lists_match_brute_force_counts(spark, monkeypatch):
    monkeypatch.setattr(topic_graph, "SHORT_LIST", 4)
    rng = random.Random(0)
    topic_groups = ["a", "bmx", "c", "dn", "e", "fghij", "k", "l"]
    topic_lists = [
        sorted("".join(rng.sample(topic_groups, rng.randint(1, 4)))) for _ in range(25)
    ]
    repos = make_df(
        spark,
        REPOS,
        [repo(repo_id, topics=topics) for repo_id, topics in enumerate(topic_lists)],
    )

    pair_counts = Counter(
        pair for topics in topic_lists for pair in permutations(topics, 2)
    )
    expected = []
    for topic in "".join(topic_groups):
        neighbors = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == topic and n > 1
        )
        for rank, (negated_count, neighbor) in enumerate(neighbors[:3], 1):
            union_count = sum(
                topic in topics or neighbor in topics for topics in topic_lists
            )
            expected.append(
                (topic, rank, neighbor, -negated_count, -negated_count / union_count)
            )
    assert_same_rows(topic_graph.related_topics(repos, n=3).collect(), expected)

    itemset_counts = Counter(
        itemset
        for topics in topic_lists
        for size in (2, 3, 4)
        for itemset in combinations(topics, size)
    )
    expected = [
        (list(itemset), len(itemset), n, 10 * n)
        for itemset, n in itemset_counts.items()
        if n >= 3
    ]
    assert_same_rows(topic_graph.frequent_topic_sets(repos).collect(), expected)
