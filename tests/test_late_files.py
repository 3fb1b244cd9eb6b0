"""Tests that crawl output is independent of file arrival order and batching."""

from __future__ import annotations

import random
from datetime import date
from itertools import permutations

import pytest

from starcensus.jobs import crawl, enrichment, listing
from starcensus.operators import checkpoints, serials
from starcensus.schemas import BOUND_COLUMNS, CRAWL_WINDOWS, REPOS
from starcensus.sources.catalog import NAME_INDEX, Catalog
from starcensus.sources.scratch import materialize
from starcensus.streaming import ingest
from tests.rows import (
    NOON,
    make_enrichment_attempt,
    corrupt_file,
    make_search_item,
    write_landing_file,
    make_leaf_window,
    make_search_page,
    repo,
    make_df_from_tuples,
    write_parquet,
    values,
    make_window_key,
)

pytestmark = pytest.mark.usefixtures("small_partitions")


def answer(seq: int, name: str) -> dict:
    return make_enrichment_attempt(seq, name, body={"subscribers_count": seq})


def make_window_page(
    seq: int, low: int, high: int, total: int | None = None, items=()
) -> dict:
    return make_search_page(
        seq, list(items), total, request_key=make_window_key(low, high)
    )


STORED_REPOS = [
    repo(1, full_name="a", eco_synced_at=NOON, eco_subscribers=-1),
    repo(2, full_name="b"),
    repo(3, full_name="c"),
]
LOG_FILES = [
    [
        make_window_page(1, 10, 19, 1500),
        # Repo 1 is renamed before the response for "a"; repo 4 is inserted before the one for "d".
        make_window_page(
            2,
            10,
            14,
            items=[
                make_search_item(1, full_name="x"),
                make_search_item(4, full_name="d"),
            ],
        ),
        answer(3, "b"),
        make_enrichment_attempt(4, "c", 500),
    ],
    [
        answer(5, "a"),
        answer(6, "d"),
        make_window_page(
            7,
            15,
            19,
            items=[
                make_search_item(2, full_name="y"),
                make_search_item(3, full_name="z"),
            ],
        ),
        make_enrichment_attempt(8, "c", 500, attempt=2),
    ],
    [
        make_window_page(
            9, 20, 49, items=[make_search_item(1, full_name="x", stargazers_count=500)]
        ),
        answer(10, "c"),
        answer(11, "z"),
        answer(3, "b"),
    ],
]


@pytest.mark.parametrize("order", [*permutations(range(3)), "at once"], ids=str)
def test_catalog_is_independent_of_file_arrival_order(
    request, cases_together, spark, tmp_path, order
):
    def check(order) -> None:
        case_dir = tmp_path / "".join(map(str, order))
        folder = write_parquet(case_dir / "catalog", REPOS, STORED_REPOS)
        batches = (
            [sum(LOG_FILES, [])]
            if order == "at once"
            else [LOG_FILES[i] for i in order]
        )
        for rows in batches:
            # Mix the batch and streaming jobs so each processes every file both early and late.
            job = (
                ingest.stream_crawl
                if rows is LOG_FILES[order[0] == 0]
                else crawl.crawl_catalog
            )
            catalog = job(spark, write_landing_file(case_dir / "landing", rows), folder)

        assert values(
            catalog.repos(), "repo_id", "full_name", "stars", "eco_subscribers"
        ) == [
            (1, "x", 500, -1),
            (2, "y", 0, 3),
            (3, "z", 0, 11),
            (4, "d", 0, 6),
        ]
        assert values(catalog.read(NAME_INDEX), "full_name") == ["d", "x", "y", "z"]
        assert values(
            catalog.windows(), "star_min", "star_max", "fetched", "interior"
        ) == [
            (10, 14, 2, False),
            (10, 19, None, True),
            (15, 19, 2, False),
            (20, 49, 1, False),
        ]
        report = crawl.crawl_report(catalog).first()
        assert (report.server_errors, report.retries, report.retry_wait_s) == (2, 2, 3)
        assert values(catalog.read(crawl.APPLIED), "starts", "ends") == [([1], [11])]

    cases_together(request, check)


@pytest.mark.parametrize("seed", [1, 2])
def test_change_feed_from_random_batches_matches_sequential_processing(
    request, cases_together, spark, cluster, tmp_path, seed
):
    def check(seed) -> None:
        rng = random.Random(seed)
        case_dir = tmp_path / str(seed)
        session = (spark, cluster)[seed % 2]
        name_pool = [f"o/n{i}" for i in range(12)]
        expected_repos = {key: (rng.choice(name_pool), -key) for key in range(20)}
        initial_repos = [
            repo(key, full_name=name, eco_subscribers=n)
            for key, (name, n) in expected_repos.items()
        ]
        replica, batches, expected_changes = dict(expected_repos), [[], [], []], []
        for seq in range(-40 * 10**5, 40 * 10**5, 10**5):
            if rng.random() < 0.5:
                hits = [(rng.randrange(30), rng.choice(name_pool)) for _ in range(3)]
                log_row = make_search_page(
                    seq, [make_search_item(key, full_name=name) for key, name in hits]
                )
                for key, name in dict(hits).items():
                    change_type = "updated" if key in expected_repos else "inserted"
                    expected_repos[key] = name, expected_repos.get(key, (None, None))[1]
                    expected_changes.append(
                        (seq, key, change_type, *expected_repos[key])
                    )
            else:
                log_row = answer(seq, name := rng.choice(name_pool))
                for key in [
                    key for key in expected_repos if expected_repos[key][0] == name
                ]:
                    expected_repos[key] = name, seq
                    expected_changes.append(
                        (seq, key, "enriched", *expected_repos[key])
                    )
            for batch in rng.choices(batches, k=rng.choice([1, 1, 2])):
                batch.append(log_row)

        folder = write_parquet(case_dir / "catalog", REPOS, initial_repos)
        version = 0
        columns = "repo_id", "full_name", "eco_subscribers"
        for batch in batches:
            feed = ingest.stream_catalog_changes(
                session, write_landing_file(case_dir / "landing", batch), folder
            )
            catalog = Catalog(session, folder)
            changes = values(crawl.read_changes_since(catalog, version), *columns)
            replica |= {row[0]: row[1:] for row in changes}
            version = catalog.version
            assert values(catalog.repos(), *columns) == [
                (key, *replica[key]) for key in sorted(replica)
            ]
        assert replica == expected_repos
        assert values(feed, "seq", "repo_id", "change", *columns[1:]) == sorted(
            expected_changes
        )

    cases_together(request, check)


def test_replay_preserves_intervening_writes_from_another_job(spark, tmp_path):
    folder = write_parquet(tmp_path / "catalog", REPOS, [repo(1)])
    crawl.crawl_catalog(
        spark,
        write_landing_file(
            tmp_path / "landing", [make_search_page(5, [make_search_item(1)])]
        ),
        folder,
    )
    enrichment.enrich_catalog(
        spark, write_landing_file(tmp_path / "other", [answer(1, "o/r1")]), folder
    )
    catalog = crawl.crawl_catalog(
        spark,
        write_landing_file(
            tmp_path / "landing", [make_search_page(3, [make_search_item(1)])]
        ),
        folder,
    )
    assert values(catalog.repos(), "eco_subscribers") == [1]
    with pytest.raises(ValueError, match="without a change feed"):
        ingest.stream_catalog_changes(spark, tmp_path / "landing", folder)


def test_last_leaf_completes_ancestors_and_late_page_reopens_them(
    spark, tmp_path, monkeypatch
):
    folder = write_parquet(
        tmp_path / "catalog",
        CRAWL_WINDOWS,
        [make_leaf_window(12, 13), make_leaf_window(50, 99)],
    )
    evaluated_seqs = []
    original_window_states = checkpoints.window_states

    def window_states_spy(page_summaries):
        evaluated_seqs[:] = values(page_summaries, "seq")
        return original_window_states(page_summaries)

    def run_batch(*rows: dict) -> tuple[dict, list]:
        frontier = ingest.stream_crawl_frontier(
            spark, write_landing_file(tmp_path / "landing", rows), folder
        )
        queue_df = Catalog(spark, folder).read(ingest.WINDOW_QUEUE)
        queued = values(queue_df, "rank", "star_min", "state")
        full_range_windows = frontier.where(
            "date_min = '2007-01-01' AND date_max = '2026-06-30'"
        ).collect()
        return {row[:2]: row.state for row in full_range_windows}, [
            row[1:] for row in queued
        ]

    monkeypatch.setattr(checkpoints, "window_states", window_states_spy)
    first_half = (date(2007, 1, 1), date(2016, 9, 30))
    second_half = (date(2016, 10, 1), date(2026, 6, 30))
    probed = [(10, 13), (10, 11), (10, 10), (50, 99), (50, 74), (200, 201)]
    states, queued = run_batch(
        *(make_window_page(seq, *stars, 5000) for seq, stars in enumerate(probed)),
        make_window_page(10, 11, 11),
        make_window_page(11, 200, 200),
        make_search_page(12, [], request_key=make_window_key(10, 10, first_half)),
    )
    ancestors = probed[:3]
    assert [states[stars] for stars in ancestors] == ["waiting"] * 3
    assert [states[stars] for stars in [(50, 99), (50, 74), (50, 62)]] == [
        "leaf",
        *["skipped"] * 2,
    ]
    assert queued == [(201, "unvisited"), (10, "unvisited")]

    states, queued = run_batch(
        make_search_page(20, [], request_key=make_window_key(10, 10, second_half))
    )
    assert [states[stars] for stars in ancestors] == ["interior"] * 3
    assert queued == [(201, "unvisited")] and evaluated_seqs == [20]

    # The same run repeats the request, and the window now has a second page.
    states, queued = run_batch(
        make_search_page(
            21,
            [make_search_item(1)],
            101,
            request_key=make_window_key(10, 10, second_half),
        )
    )
    assert [states[stars] for stars in ancestors] == ["waiting"] * 3
    assert queued == [(201, "unvisited"), (10, "open")] and evaluated_seqs == [20, 21]


def test_finished_splits_match_recursive_traversal(spark):
    rng = random.Random(0)
    probed = set()
    completed = set()

    def split_window(low: int, high: int, first: int, last: int) -> list[tuple]:
        mid_star = (low + high) // 2
        mid_day = (first + last) // 2
        if low < high:
            return [(low, mid_star, first, last), (mid_star + 1, high, first, last)]
        return (
            [(low, high, first, mid_day), (low, high, mid_day + 1, last)]
            if first < last
            else []
        )

    def build_tree(node: tuple, depth: int) -> None:
        if split_window(*node) and rng.random() < 0.95 - depth / 20:
            probed.add(node)
            for child in split_window(*node):
                build_tree(child, depth + 1)
        if rng.random() < (0.15 if node in probed else 0.93):
            completed.add(node)

    def is_finished(node: tuple) -> bool:
        return node in probed and all(
            child in completed or is_finished(child) for child in split_window(*node)
        )

    def to_window_rows(nodes) -> list[tuple]:
        return sorted((*node[:2], *map(date.fromordinal, node[2:])) for node in nodes)

    for width in range(40):
        build_tree((10, 10 + width, 737_000, 737_000 + rng.choice([2, 8, 16, 4096])), 0)
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in BOUND_COLUMNS.items())
    result = checkpoints.finished_splits(
        *(
            make_df_from_tuples(spark, ddl, to_window_rows(nodes))
            for nodes in (probed, completed)
        )
    )
    assert values(result, *BOUND_COLUMNS) == to_window_rows(filter(is_finished, probed))


@pytest.mark.parametrize("job", [listing.enumerate_catalog, crawl.crawl_catalog])
def test_rerun_reads_only_new_files(spark, tmp_path, job):
    folders = (
        write_landing_file(
            tmp_path / "landing", [make_search_page(5, [make_search_item(1, size=5)])]
        ),
        tmp_path / "catalog",
    )
    version = job(spark, *folders).version
    corrupt_file(tmp_path / "landing" / "0000.parquet")
    assert job(spark, *folders).version == version
    write_landing_file(
        tmp_path / "landing",
        [
            make_search_page(
                3, [make_search_item(1, size=3), make_search_item(2, size=3)]
            )
        ],
    )
    assert values(job(spark, *folders).repos(), "repo_id", "size_kb") == [
        (1, 5),
        (2, 3),
    ]


def test_interval_set_matches_python_set_and_grows_only_with_gaps(spark):
    table = serials.define_interval_table("seen")
    rng = random.Random(0)
    seen = set()
    intervals_df = table.empty(spark)
    all_seqs = [
        *range(-300, 300),
        *range(2**20 - 5, 2**20 + 5),
        -(2**63),
        2**63 - 1,
        777,
    ]
    for batch in (rng.choices(all_seqs, k=300), rng.choices(all_seqs, k=300), all_seqs):
        batch_df = make_df_from_tuples(spark, "seq bigint", [(seq,) for seq in batch])
        assert values(
            serials.find_unseen_serials(batch_df, "seq", intervals_df), "seq"
        ) == sorted(set(batch) - seen)
        intervals_df = materialize(
            serials.merge_into_intervals(batch_df, "seq", intervals_df)
        )
        seen.update(batch)
    assert sum(len(row.starts) for row in intervals_df.collect()) == 7
