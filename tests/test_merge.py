from __future__ import annotations

import random

import pytest

from starcensus.operators import merge, responses
from starcensus.operators.checkpoints import merge_marks
from starcensus.schemas import CRAWL_WINDOWS, FETCH_LOG, REPOS, WINDOW_MARKS
from starcensus.sources.scratch import materialize
from tests.rows import (
    NOON,
    make_enrichment_attempt,
    make_df,
    make_search_item,
    make_leaf_window,
    make_search_page,
    repo,
    values,
)


def decode_log(spark, log):
    return materialize(responses.decode(make_df(spark, FETCH_LOG, log)))


def test_upsert_applies_last_arrival_including_nulls_and_preserves_enrichment(spark):
    repos = make_df(
        spark, REPOS, [repo(1, language="Pyrel", eco_subscribers=4), repo(2)]
    )
    log = [
        make_search_page(
            1,
            [make_search_item(1, stargazers_count=99), make_search_item(3)],
            fetched_at=NOON.replace(year=2030),
        ),
        make_search_page(
            2,
            [
                make_search_item(1, stargazers_count=5),
                make_search_item(1, stargazers_count=6),
            ],
        ),
    ]
    merged = merge.upsert_repos(repos, responses.sightings(decode_log(spark, log)))
    assert values(
        merged, "repo_id", "stars", "language", "eco_subscribers", "action"
    ) == [
        (1, 6, None, 4, "updated"),
        (2, 10, None, None, "kept"),
        (3, 0, None, None, "inserted"),
    ]


def test_responses_join_on_name_and_not_found_clears_enrichment(spark):
    repos = [repo(1), repo(2, full_name="o/r1"), repo(3, eco_subscribers=9), repo(4)]
    log = [
        make_enrichment_attempt(1, "o/r1", body={"subscribers_count": 7}),
        make_enrichment_attempt(2, "o/r1", 500),
        make_enrichment_attempt(3, "o/r3", 404),
        make_enrichment_attempt(4, "O/R4"),
    ]
    latest_responses = responses.get_latest_responses(decode_log(spark, log))
    result = merge.apply_answers(make_df(spark, REPOS, repos), latest_responses)
    assert values(result, "repo_id", "eco_subscribers") == [
        (1, 7),
        (2, 7),
        (3, None),
        (4, None),
    ]
    assert values(result.where("eco_synced_at IS NULL"), "repo_id") == [4]


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_sequential_processing(cluster, seed):
    rng = random.Random(seed)
    name_pool = [f"o/n{i}" for i in range(30)]
    names = {repo_id: rng.choice(name_pool) for repo_id in range(40)}
    repos = make_df(
        cluster, REPOS, [repo(key, full_name=name) for key, name in names.items()]
    )

    log, expected_subscribers = [], {}
    for step in range(120):
        seq, name = step * 1_000_000, rng.choice(name_pool)
        if rng.random() < 0.5:
            hits = [(rng.randrange(60), rng.choice(name_pool)) for _ in range(3)]
            log.append(
                make_search_page(
                    seq,
                    [
                        make_search_item(key, full_name=new_name)
                        for key, new_name in hits
                    ],
                )
            )
            names.update(hits)
        else:
            log.append(
                make_enrichment_attempt(seq, name, body={"subscribers_count": step})
            )
            expected_subscribers.update(
                {key: step for key in names if names[key] == name}
            )

    decoded_df = decode_log(cluster, log + log[::7])
    result = merge.replay(
        repos, responses.sightings(decoded_df), responses.answers(decoded_df)
    )
    expected = [
        (key, names[key], expected_subscribers.get(key)) for key in sorted(names)
    ]
    assert values(result, "repo_id", "full_name", "eco_subscribers") == expected


def test_interior_checkpoint_write_preserves_fetched_count(spark):
    windows = make_df(
        spark,
        CRAWL_WINDOWS,
        [make_leaf_window(10, 19, fetched=5), make_leaf_window(20, 49, fetched=6)],
    )
    checkpoint_writes = make_df(
        spark,
        WINDOW_MARKS,
        [
            make_leaf_window(10, 19, mark_id=1, interior=True, fetched=1),
            make_leaf_window(20, 49, mark_id=2, fetched=None),
            make_leaf_window(50, 99, mark_id=3, interior=True, fetched=1),
        ],
    )
    merged = merge_marks(windows, checkpoint_writes)
    expected = [(10, 5, True), (20, None, False), (50, None, True)]
    assert values(merged, "star_min", "fetched", "interior") == expected
    assert (
        values(
            merge_marks(merged, checkpoint_writes), "star_min", "fetched", "interior"
        )
        == expected
    )
