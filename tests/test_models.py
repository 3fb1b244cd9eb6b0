"""Tests for model accuracy on held-out rows and behaviour on edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starcensus.models import activity, forecast, inflation, profiles, text_votes
from starcensus.operators.responses import decode
from starcensus.plans import predictions
from starcensus.plans.registry import discover_queries
from starcensus.schemas import CRAWL_RUNS, CRAWL_WINDOWS, FETCH_LOG, REPOS, SEARCH_HITS
from starcensus.scope import Scope
from starcensus.sources.dataset import Dataset
from tests.compare import assert_same_rows, count_shuffled_rows
from tests.rows import (
    NOON,
    make_enrichment_attempt,
    make_df,
    make_search_hit,
    make_search_item,
    make_search_page,
    repo,
    make_df_from_tuples,
    values,
)

AS_OF = date(2026, 8, 1)
MODELS = [name for name in discover_queries() if hasattr(predictions, name)]


@pytest.fixture(scope="module")
def repos(spark, sample_dir):
    return Dataset(spark, str(sample_dir)).repos()


def join_ground_truth(predicted, repos, column: str):
    truth = repos.select("repo_id", F.col(column).alias("truth"))
    return predicted.join(truth, "repo_id").toArrow().to_pandas()


def replace_test_labels(repos, column: str, label: str):
    return repos.withColumn(column, F.expr(f"IF(repo_id % 5 = 0, {label}, {column})"))


def test_language_prediction_beats_majority_class_baseline(repos):
    predicted = text_votes.predict_language(repos)
    rows = join_ground_truth(predicted, repos, "language")
    test = rows[rows.role == "test"]
    majority_class = rows[rows.role == "train"].truth.mode()[0]
    accuracy = (test.predicted == test.truth).mean()
    assert accuracy > (test.truth == majority_class).mean() + 0.4
    assert test.confidence.mean() == pytest.approx(accuracy, abs=0.1)
    assert rows.predicted.notna().all() and rows.confidence.between(0, 1).all()

    masked_result = text_votes.predict_language(
        replace_test_labels(repos, "language", "'Other'")
    )
    assert_same_rows(
        masked_result.drop("role").collect(), predicted.drop("role").collect()
    )


def test_topic_suggestions_beat_popularity_baseline(repos):
    rows = join_ground_truth(text_votes.suggest_topics(repos), repos, "topics")
    assert (rows.groupby("repo_id").topic.nunique() == 3).all()
    train_topics = repos.where("repo_id % 5 != 0").select(F.explode("topics")).collect()
    top_topics = {topic for (topic,), _ in Counter(train_topics).most_common(3)}
    test_groups = [group for _, group in rows[rows.role == "test"].groupby("repo_id")]
    hit_rate = np.mean(
        [bool(set(group.topic) & set(group.truth.iloc[0])) for group in test_groups]
    )
    assert (
        hit_rate
        > np.mean(
            [bool(top_topics & set(group.truth.iloc[0])) for group in test_groups]
        )
        + 0.3
    )


def test_rows_without_text_fall_back_to_most_frequent_labels(spark):
    rows = [
        repo(1, language="b", topics=["x"]),
        repo(2, language="a", topics=["y", "x"]),
        repo(3),
    ]
    repos = make_df(spark, REPOS, rows)
    assert values(text_votes.predict_language(repos), "predicted") == ["a"] * 3
    assert values(text_votes.suggest_topics(repos), "rank", "topic") == [
        (1, "x"),
        (2, "y"),
    ]


def test_scorecard_prediction_beats_mean_baseline(repos):
    predicted = activity.predict_scorecard(repos, AS_OF)
    rows = join_ground_truth(predicted, repos, "eco_scorecard_score")
    test = rows[rows.role == "test"]
    mean = rows[rows.role == "train"].truth.mean()
    assert np.linalg.norm(test.predicted - test.truth) < 0.6 * np.linalg.norm(
        mean - test.truth
    )

    relabeled = replace_test_labels(repos, "eco_scorecard_score", "9")
    masked_result = activity.predict_scorecard(relabeled, AS_OF)
    assert_same_rows(
        masked_result.drop("role").collect(), predicted.drop("role").collect()
    )


def test_archived_risk_has_high_auc_and_is_calibrated(repos):
    rows = join_ground_truth(activity.predict_archived(repos, AS_OF), repos, "archived")
    test = rows[rows.role == "test"].astype({"truth": bool})
    archived = test[test.truth].risk.to_numpy()
    active = test[~test.truth].risk.to_numpy()
    assert (archived[:, None] > active).mean() > 0.85
    assert test.risk.mean() == pytest.approx(test.truth.mean(), abs=0.05)


def test_archived_prediction_works_in_session_with_observed_metrics(repos):
    row_count = repos.observe(Observation(), F.count("*")).count()
    assert len(activity.predict_archived(repos, AS_OF).collect()) == row_count


@pytest.mark.parametrize("column", ["archived", "topics"])
def test_held_out_labels_do_not_leak_into_predictions(repos, column):
    predict, label = {
        "archived": (lambda df: activity.predict_archived(df, AS_OF), "NOT archived"),
        "topics": (text_votes.suggest_topics, "array('other')"),
    }[column]
    masked_result = predict(replace_test_labels(repos, column, label))
    assert_same_rows(
        masked_result.drop("role").collect(), predict(repos).drop("role").collect()
    )


def test_many_weak_votes_outweigh_per_token_top_labels(spark):
    # Each word has six exclusive labels with three rows each, and one shared label with two rows.
    examples = [(f"word{w}", f"own{w}-{n}") for w in "abcdefgh" for n in range(6)] * 3
    examples += [(f"word{w}", "common") for w in "abcdefgh"] * 2
    train_df = make_df_from_tuples(spark, "word string, label string", examples)
    model = text_votes.fit_label_shares(
        train_df.selectExpr("array(word) AS tokens", "array(label) AS labels")
    )
    input_df = train_df.agg(
        F.lit(1).alias("repo_id"), F.collect_set("word").alias("tokens")
    )
    assert values(text_votes.rank_labels(input_df, model, 1), "label") == ["common"]


@pytest.mark.parametrize("broadcast_rows", [0, 40, 10**6])
def test_label_ranks_match_reference_at_any_broadcast_limit(
    cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(text_votes, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    model = [
        (f"w{word}", f"l{label}", rng.randint(1, 4) / 8)
        for word in range(30)
        for label in rng.sample(range(12), rng.randint(1, 8))
    ]
    token_sets = (
        {f"w{int(40 ** rng.random())}" for _ in range(n % 7)} for n in range(80)
    )
    input_rows = list(enumerate(map(sorted, token_sets)))
    expected = []
    for key, tokens in input_rows:
        shares = defaultdict(list)
        for token, label, share in model:
            if token in tokens:
                shares[label].append(share)
        top_labels = sorted(
            shares, key=lambda label: (-sum(s**4 for s in shares[label]), label)
        )[:3]
        expected += [
            (key, rank, label, max(shares[label]))
            for rank, label in enumerate(top_labels, 1)
        ]
    ranked = text_votes.rank_labels(
        make_df_from_tuples(
            cluster, "repo_id bigint, tokens array<string>", input_rows
        ),
        make_df_from_tuples(cluster, "token string, label string, share double", model),
        3,
    )
    assert values(ranked, "repo_id", "rank", "label", "confidence") == expected


def make_similar_repos(session, size: int):
    """Build repositories with identical text, spread across 49 languages and 49 topics."""
    text = {
        "name": "tool",
        "description": "a small and fast parser for all sorts of files",
    }
    rows = [
        repo(n, **text, language=f"l{n % 49}", topics=[f"t{n % 49}"])
        for n in range(size)
    ]
    return make_df(session, REPOS, rows)


def test_language_votes_are_not_shuffled(cluster):
    assert (
        count_shuffled_rows(
            text_votes.predict_language(make_similar_repos(cluster, 500))
        )
        < 10 * 500
    )


def test_topic_votes_are_not_shuffled(cluster):
    assert (
        count_shuffled_rows(text_votes.suggest_topics(make_similar_repos(cluster, 500)))
        <= 500
    )


@pytest.mark.parametrize(
    "predict", [text_votes.predict_language, text_votes.suggest_topics]
)
def test_votes_from_non_broadcast_tokens_are_not_shuffled(
    cluster, monkeypatch, predict
):
    repos = make_similar_repos(cluster, 2000)
    expected = predict(repos).collect()
    monkeypatch.setattr(text_votes, "BROADCAST_ROWS", 0)
    predicted = predict(repos)
    assert count_shuffled_rows(predicted) < 10 * 2000
    assert_same_rows(predicted.collect(), expected)


def test_suggestions_are_independent_of_block_and_step_size(spark, repos, monkeypatch):
    expected = text_votes.suggest_topics(repos).collect()
    monkeypatch.setattr(text_votes, "BROADCAST_ROWS", 5000)
    monkeypatch.setattr(text_votes, "_BLOCK_MODEL_ROWS", 4000)
    monkeypatch.setattr(text_votes, "_VOTES_PER_STEP", 900)
    assert_same_rows(text_votes.suggest_topics(repos).collect(), expected)


def test_rows_with_duplicate_or_null_ids_are_ranked_together(spark, monkeypatch):
    monkeypatch.setattr(text_votes, "_VOTES_PER_STEP", 1)
    model = [("a", "x", 0.5), ("b", "y", 0.5), ("c", "z", 0.25), ("faint", "z", 1e-4)]
    input_rows = [(1, "test", ["a", "b"]), (1, "test", ["b"]), (1, "unlabeled", ["c"])]
    input_rows += [(None, "test", ["c"]), (None, "test", ["a"])]
    input_rows += [(2, "test", ["faint"]), (3, "test", ["unknown"]), (4, "test", None)]
    ranked = text_votes.rank_labels(
        make_df_from_tuples(
            spark, "repo_id bigint, role string, tokens array<string>", input_rows
        ),
        make_df_from_tuples(spark, "token string, label string, share double", model),
        2,
        "role",
    )
    expected = [(1, 1, "y"), (1, 2, "x"), (None, 1, "x"), (None, 2, "z"), (2, 1, "z")]
    assert_same_rows(ranked.select("repo_id", "rank", "label").collect(), expected)


def test_models_handle_empty_or_single_class_training_data(spark):
    no_training_data = make_df(
        spark, REPOS, [repo(5, archived=True, language="a"), repo(6)]
    )
    assert values(activity.predict_archived(no_training_data, AS_OF), "risk") == [
        None,
        None,
    ]
    assert values(text_votes.predict_language(no_training_data), "predicted") == [
        None,
        None,
    ]
    single_class = make_df(spark, REPOS, [repo(1, archived=False), repo(6)])
    assert values(activity.predict_archived(single_class, AS_OF), "risk") == [0, 0]


def test_profile_clusters_are_compact_and_ordered_by_committers(repos):
    profiles_df = profiles.health_profiles(repos).join(repos, "repo_id")
    matrix = np.array(
        profiles_df.select("cluster", "distance", *profiles.FEATURES).collect()
    )
    labels = matrix[:, 0].astype(int)
    points = np.column_stack([np.log1p(matrix[:, 2:7]), matrix[:, 7]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert matrix[:, 1] == pytest.approx(distances[np.arange(len(points)), labels])
    assert (distances.argmin(axis=1) == labels).mean() > 0.95
    assert (matrix[:, 1] ** 2).sum() < 0.45 * (points**2).sum()
    assert (
        np.diff(centroids[:, profiles.FEATURES.index("eco_total_committers")]) > 0
    ).all()


@pytest.mark.parametrize(("different", "groups"), [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_rare_points_form_clusters_in_skewed_data(spark, different, groups):
    committers = [0] * 3000 + list(range(different))
    rows = [
        repo(
            repo_id,
            **dict.fromkeys(profiles.FEATURES, 1) | {"eco_total_committers": count},
        )
        for repo_id, count in enumerate(committers)
    ]
    profiles_df = profiles.health_profiles(make_df(spark, REPOS, rows))
    assert values(profiles_df.select("cluster").distinct(), "cluster") == list(
        range(groups)
    )


def test_detects_injected_star_inflation_with_few_false_positives(spark, repos):
    anomaly_ids = [
        row.repo_id
        for row in repos.where("eco_subscribers > 0 AND stars >= 10").take(40)
    ]
    is_inflated = F.col("repo_id").isin(anomaly_ids[:20])
    inflated = repos.withColumns(
        {
            "stars": F.when(is_inflated, F.col("stars") * 50).otherwise(F.col("stars")),
            "owner": F.when(is_inflated, "star-farm").otherwise(F.col("owner")),
        }
    )
    burst_hits = [
        make_search_hit(
            i, row.repo_id, stargazers_count=row.stars * 8, forks_count=row.forks
        )
        for i, row in enumerate(
            repos.where(F.col("repo_id").isin(anomaly_ids[20:])).collect()
        )
    ]
    flagged = inflation.inflated_stars(
        inflated, make_df(spark, SEARCH_HITS, burst_hits)
    ).collect()
    reasons = {row.repo_id: row.reasons for row in flagged if row.kind == "repo"}
    assert (
        sum("unbacked_stars" in reasons.get(key, ()) for key in anomaly_ids[:20]) >= 19
    )
    assert sum("star_burst" in reasons.get(key, ()) for key in anomaly_ids[20:]) >= 17
    assert len(set(reasons) - set(anomaly_ids)) <= 0.005 * repos.count()
    flagged_owners = {row.subject for row in flagged if "repeatedly" in row.reasons}
    assert "star-farm" in flagged_owners
    assert flagged_owners <= set(
        values(inflated.where(F.col("repo_id").isin(anomaly_ids)), "owner")
    )


def test_forecast_interval_contains_simulated_completion_time(spark):
    rng, log, now = random.Random(6), [], NOON
    for i in range(1200):
        now += timedelta(days=rng.expovariate(40))
        for status in [500] * (i % 4 == 0) + [200]:
            log.append(
                make_enrichment_attempt(len(log), f"o/r{i}", status, fetched_at=now)
            )
    partial_log = [row for row in log if row["fetched_at"] < NOON + timedelta(days=12)]
    partial_log += [
        make_enrichment_attempt(-run, "o/r1200", 500, run_id=f"run-{run}")
        for run in (1, 2, 3)
    ]
    partial_log += [
        make_enrichment_attempt(-9 - n, f"not/queued{n}", fetched_at=NOON)
        for n in range(400)
    ]
    partial_log += [
        make_enrichment_attempt(-999 - n, f"not/queued{n}", 500, fetched_at=NOON)
        for n in range(100)
    ]

    enrichment, listing = (
        forecast.forecast_completion(
            make_df(spark, REPOS, map(repo, range(1201))),
            CRAWL_WINDOWS.empty(spark),
            decode(make_df(spark, FETCH_LOG, partial_log)),
            CRAWL_RUNS.empty(spark),
            Scope(last_day=AS_OF),
        )
        .orderBy("phase")
        .collect()
    )
    assert enrichment.earliest_end < now < enrichment.latest_end
    assert abs(enrichment.expected_end - now) < timedelta(days=3)
    assert enrichment.stuck == 1 and enrichment.error_rate == pytest.approx(
        0.2, abs=0.01
    )
    assert listing.remaining > 0 and listing.expected_end is None


def test_enrichment_forecast_includes_repos_not_yet_listed(spark):
    log = [
        make_search_page(0, [make_search_item(1), make_search_item(2)]),
        make_enrichment_attempt(1, "o/r1"),
        make_enrichment_attempt(2, "o/r2"),
    ]
    log += [make_search_page(86_400 * 10, [], status=500)]
    enrichment, listing = (
        forecast.forecast_completion(
            REPOS.empty(spark),
            CRAWL_WINDOWS.empty(spark),
            decode(make_df(spark, FETCH_LOG, log)),
            CRAWL_RUNS.empty(spark),
            Scope(last_day=AS_OF),
        )
        .orderBy("phase")
        .collect()
    )
    assert (listing.remaining, enrichment.remaining) == (8, 16)
    assert enrichment.expected_end == listing.expected_end == NOON + timedelta(days=90)


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("data", ["odd", "empty"])
def test_edge_case_data_gives_finite_results(
    request, cases_together, spark, odd_dir, empty_dir, name, data
):
    def check(name: str, data: str) -> None:
        data_dir = odd_dir if data == "odd" else empty_dir
        for row in getattr(predictions, name)(spark, str(data_dir)).collect():
            assert all(
                math.isfinite(value) for value in row if isinstance(value, float)
            )

    cases_together(request, check)
