"""Tests that a sealed crawl keeps state only for unsealed rows and matches a full log replay."""

from __future__ import annotations

import json
import random

import pytest

from starcensus.cli import main
from starcensus.jobs import crawl, replaying, sealing
from starcensus.operators import serials
from starcensus.schemas import REPOS
from starcensus.sources.catalog import Catalog
from starcensus.streaming import ingest, work_queue
from starcensus.streaming.runner import StreamOptions
from tests.rows import (
    make_enrichment_attempt,
    make_search_item,
    write_landing_file,
    make_search_page,
    repo,
    make_df_from_tuples,
    write_parquet,
    values,
)

pytestmark = pytest.mark.usefixtures("small_partitions")

COMPARED_COLUMNS = ("repo_id", "full_name", "eco_subscribers")
REPLAY_STATE_TABLES = [
    replaying.BASELINES,
    replaying.NAME_HISTORY,
    replaying.RESPONSE_HISTORY,
    replaying.FORMER_NAMES,
    replaying.APPLIED,
]


def answer(seq: int, name: str) -> dict:
    return make_enrichment_attempt(seq, name, body={"subscribers_count": seq})


def a_retracted_answer_gives_way_to_a_sealed_one(spark, home) -> None:
    folder = write_parquet(
        home / "catalog", REPOS, [repo(1, full_name="a"), repo(2, full_name="z")]
    )
    sealed_events = [
        answer(1, "a"),
        make_search_page(3, [make_search_item(1, full_name="b")]),
        answer(5, "z"),
    ]
    landing = write_landing_file(
        home / "landing", [*sealed_events, answer(20, "b"), answer(22, "y")]
    )
    catalog = crawl.crawl_catalog(spark, landing, folder, max_lateness=11)
    assert values(catalog.read(replaying.BASELINES), *COMPARED_COLUMNS) == [(1, "b", 1)]
    assert values(catalog.read(replaying.APPLIED), "starts") == [[20, 22]]

    # Repo 1 is renamed before the response for "b"; repo 2 becomes "y", whose response was unmatched.
    late_page = make_search_page(
        11, [make_search_item(1, full_name="c"), make_search_item(2, full_name="y")]
    )
    landing = write_landing_file(
        home / "landing",
        [late_page, make_search_page(10, [make_search_item(9)]), sealed_events[0]],
    )
    catalog = crawl.crawl_catalog(spark, landing, folder, max_lateness=11)
    assert values(catalog.repos(), *COMPARED_COLUMNS) == [(1, "c", 1), (2, "y", 22)]
    assert values(catalog.read(sealing.SKIPPED_LATE_ROWS), "seq") == [1, 10]


def late_rows_give_the_feed_of_applying_all_one_by_one(spark, home) -> None:
    rng = random.Random(3)
    names = [f"o/n{i}" for i in range(15)]
    state = {key: (rng.choice(names), -key) for key in range(25)}
    initial_repos = [
        repo(key, full_name=name, eco_subscribers=n) for key, (name, n) in state.items()
    ]
    batches, expected_changes = [[], [], []], []
    for seq in range(90):
        if rng.random() < 0.5:
            names_by_id = {rng.randrange(35): rng.choice(names) for _ in range(3)}
            event = make_search_page(
                seq,
                [
                    make_search_item(key, full_name=name)
                    for key, name in names_by_id.items()
                ],
            )
            for key, name in names_by_id.items():
                change = "updated" if key in state else "inserted"
                previous_name, subscribers = state.get(key, (None, None))
                state[key] = name, subscribers
                expected_changes.append(
                    (seq, key, change, *state[key], previous_name != name)
                )
        else:
            event = answer(seq, name := rng.choice(names))
            for key in [key for key in state if state[key][0] == name]:
                state[key] = name, seq
                expected_changes.append((seq, key, "enriched", *state[key], False))
        batches[min((seq + rng.choice([0, 18])) // 30, 2)].append(event)

    folder = write_parquet(home / "catalog", REPOS, initial_repos)
    for batch in batches:
        landing = write_landing_file(home / "landing", batch)
    options = StreamOptions(files_per_batch=1, max_lateness=18, retain_s=0)
    feed = ingest.stream_catalog_changes(spark, landing, folder, options)
    feed = feed.selectExpr(
        "*", "array_contains(changed_columns, 'full_name') AS renamed"
    )
    assert values(
        feed, "seq", "repo_id", "change", *COMPARED_COLUMNS[1:], "renamed"
    ) == sorted(expected_changes)

    catalog = Catalog(spark, folder)
    assert values(catalog.repos(), *COMPARED_COLUMNS) == [
        (key, *state[key]) for key in sorted(state)
    ]
    assert (
        catalog.progress["late_rows"] > 10
        and catalog.progress[replaying.SEALED_SEQ_KEY] == 70
    )
    assert not catalog.is_current(sealing.SKIPPED_LATE_ROWS)
    for baseline_table in (replaying.BASELINES, replaying.FEED_BASELINES):
        changed_ids = {key for seq, key, *_ in expected_changes if seq > 70}
        assert values(catalog.read(baseline_table), "repo_id") == sorted(changed_ids)
    for history_table in (replaying.NAME_HISTORY, replaying.RESPONSE_HISTORY):
        assert values(catalog.read(history_table), "seq")[0] > 70


def the_queue_forgets_sealed_answers_but_not_failures(spark, home) -> None:
    folder = write_parquet(home / "catalog", REPOS, [repo(key) for key in range(1, 5)])
    failure = make_enrichment_attempt(1, "o/r9", 500)
    options = StreamOptions(max_lateness=5)
    first_batch = [
        failure,
        make_enrichment_attempt(2, "o/r9"),
        make_enrichment_attempt(3, "o/r2", 500),
        make_enrichment_attempt(20, "o/r3"),
    ]
    for batch in (first_batch, [failure, make_search_page(21, [make_search_item(9)])]):
        catalog = ingest.stream_crawl(
            spark, write_landing_file(home / "landing", batch), folder, options
        )
    assert values(catalog.read(work_queue.LAST_ATTEMPTS), "seq") == [3, 20]
    assert values(catalog.read(work_queue.WORK_QUEUE), "repo_id") == [1, 4, 9]
    assert catalog.progress["server_errors"] == 2


@pytest.mark.parametrize(
    "case",
    [
        a_retracted_answer_gives_way_to_a_sealed_one,
        late_rows_give_the_feed_of_applying_all_one_by_one,
        the_queue_forgets_sealed_answers_but_not_failures,
    ],
)
def test_crawl_with_max_lateness(request, cases_together, spark, tmp_path, case):
    cases_together(request, lambda case: case(spark, tmp_path / case.__name__))


def test_sealing_entire_log_clears_replay_state(spark, tmp_path, capsys):
    log = [
        make_search_page(1, [make_search_item(1)]),
        answer(3, "o/r1"),
        make_search_page(5, [make_search_item(1, full_name="b")]),
    ]
    folder = str(tmp_path / "catalog")
    crawl.crawl_catalog(spark, write_landing_file(tmp_path / "landing", log), folder)
    with pytest.raises(ValueError, match="only been applied up to seq 5"):
        sealing.seal_crawl(spark, folder, 6)
    main(["seal", "--catalog", folder], spark)
    assert json.loads(capsys.readouterr().out) == {"sealed_seq": 5}

    catalog = Catalog(spark, folder)
    assert all(catalog.read(table).isEmpty() for table in REPLAY_STATE_TABLES)
    assert values(catalog.repos(), *COMPARED_COLUMNS) == [(1, "b", 3)]
    assert sealing.seal_crawl(spark, folder, 2).version == catalog.version


def test_intervals_below_lower_bound_are_dropped(spark):
    df = make_df_from_tuples(
        spark, "seq bigint", [(seq,) for seq in (-(2**21), -9, -5, -4, -3, -1, 0, 7)]
    )
    intervals = serials.merge_into_intervals(df, "seq", replaying.APPLIED.empty(spark))
    assert values(
        serials.find_unseen_serials(df, "seq", serials.above(intervals, -4)), "seq"
    ) == [-(2**21), -9]
