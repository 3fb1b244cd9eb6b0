"""Tests for crawl checkpoints, run reports, coverage gaps and missing repository detection."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest

from starcensus.jobs import crawl, follow_up, listing
from starcensus.operators import gaps, scans
from starcensus.schemas import BOUNDS, CRAWL_WINDOWS, REPOS, SEARCH_HITS
from starcensus.scope import Scope
from starcensus.sources.versions import current_release
from tests.rows import (
    NOON,
    make_enrichment_attempt,
    make_df,
    make_search_hit,
    make_search_item,
    write_landing_file,
    make_leaf_window,
    make_search_page,
    repo,
    write_parquet,
    values,
    make_window_key,
)


@pytest.fixture
def small_blocks(monkeypatch):
    """Force scans to split even small tables into many blocks."""
    monkeypatch.setattr(scans, "is_tiny", lambda df: False)
    monkeypatch.setattr(scans, "_ROW_BITS", 1)


def day(number: int) -> date:
    return date(2020, 1, 1) + timedelta(number)


def find_consecutive_ranges(numbers: list[int]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for _, run in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0])
    ]
    return [(run[0][1], run[-1][1]) for run in runs]


def test_coverage_gaps_match_brute_force(cluster):
    rng = random.Random(1)
    scope = Scope(first_day=day(0), last_day=day(119), max_stars=120)
    lower_bounds = [(rng.randrange(90), rng.randrange(-20, 125)) for _ in range(60)]
    bounds = {
        (s, s + rng.randrange(-1, 14), d, d + rng.randrange(-1, 60))
        for s, d in lower_bounds
    }
    bounds |= {(10, 12, 0, 29), (10, 11, 30, 119), (13, 13, 60, 89)}
    covered = {
        (s, d)
        for lo, hi, start, end in bounds
        for s in range(lo, hi + 1)
        for d in range(start, end + 1)
    }
    expected = []
    for band_min, band_max in scope.bands:
        stars_by_gap = {}
        for stars in range(band_min, band_max + 1):
            for gap in find_consecutive_ranges(
                [d for d in range(scope.days) if (stars, d) not in covered]
            ):
                stars_by_gap.setdefault(gap, []).append(stars)
        expected += [
            (*star_range, *map(day, days))
            for days in stars_by_gap
            for star_range in find_consecutive_ranges(stars_by_gap[days])
        ]

    def collect_gaps(windows: list[dict]) -> list:
        return values(
            gaps.find_coverage_gaps(make_df(cluster, CRAWL_WINDOWS, windows), scope),
            *BOUNDS,
        )

    leaf_windows = [
        make_leaf_window(lo, hi, (day(start), day(end)))
        for lo, hi, start, end in bounds
    ]
    ignored_windows = [
        make_leaf_window(10, 200, interior=True),
        make_leaf_window(10, 300, done_at=None),
    ]
    assert collect_gaps(leaf_windows + ignored_windows) == sorted(expected)
    assert (
        collect_gaps(
            leaf_windows
            + [make_leaf_window(lo, hi, date_range) for lo, hi, *date_range in expected]
        )
        == []
    )


def test_run_report_matches_sequential_replay(spark, tmp_path, small_blocks):
    rng = random.Random(2)
    names_by_id = {1: "a", 2: "a", 3: "b"}
    enriched_ids = {3}
    stored_repos = [
        repo(
            repo_id,
            full_name=names_by_id[repo_id],
            eco_synced_at=NOON if repo_id == 3 else None,
        )
        for repo_id in names_by_id
    ]
    fetch_log, stats_by_run = [], {}
    for seq in range(60):
        run_id, name = f"run-{(seq + rng.randrange(15)) // 15}", rng.choice("abcdefg")
        stats = stats_by_run.setdefault(
            run_id, Counter(pending_before=len(names_by_id) - len(enriched_ids))
        )
        if rng.random() < 0.4:
            search_results = [
                (rng.randrange(16), rng.choice("abcdef")) for _ in range(3)
            ]
            fetch_log.append(
                make_search_page(
                    seq,
                    [
                        make_search_item(repo_id, full_name=full_name)
                        for repo_id, full_name in search_results
                    ],
                    run_id=run_id,
                )
            )
            stats["inserted"] += len(dict(search_results).keys() - names_by_id.keys())
            names_by_id.update(search_results)
        else:
            fetch_log.append(
                make_enrichment_attempt(
                    seq, name, rng.choice([200, 404]), run_id=run_id
                )
            )
            matched_ids = {
                repo_id for repo_id in names_by_id if names_by_id[repo_id] == name
            }
            stats.update(
                newly_stamped=len(matched_ids - enriched_ids),
                lost_answers=int(not matched_ids),
            )
            enriched_ids |= matched_ids
        stats["total_repos"], stats["enriched"] = len(names_by_id), len(enriched_ids)

    landing_dir = write_landing_file(
        tmp_path / "landing", fetch_log[::-1] + fetch_log[:9]
    )
    report_df = crawl.report_runs(
        spark, landing_dir, write_parquet(tmp_path / "catalog", REPOS, stored_repos)
    )
    columns = "pending_before total_repos enriched inserted newly_stamped lost_answers".split()
    expected = sorted(
        (run_id, *(stats[column] for column in columns))
        for run_id, stats in stats_by_run.items()
    )
    assert values(report_df, "run_id", *columns) == expected


def test_repo_is_marked_missing_only_by_later_complete_relisting(
    spark, tmp_path, small_blocks
):
    stored_repos = [
        repo(1),
        repo(2),
        repo(3, source_synced_at=NOON + timedelta(seconds=1)),
        repo(4, is_fork=True),
        repo(5, stars=20),
        repo(6, stars=50),
        repo(7),
    ]
    incomplete_body = {"total_count": 0, "incomplete_results": True}
    fetch_log = [
        make_search_page(1, [make_search_item(1)]),
        make_search_page(2, [make_search_item(1)], run_id="run-2"),
        make_search_page(
            3,
            [make_search_item(9), make_search_item(9)],
            request_key=make_window_key(20, 49),
        ),
        make_search_page(
            4, [], body=incomplete_body, request_key=make_window_key(50, 99)
        ),
    ]
    landing_dirs = write_landing_file(
        tmp_path / "landing", fetch_log
    ), write_landing_file(tmp_path / "hits", [make_search_hit(1, 7)], SEARCH_HITS)
    catalog_dir = write_parquet(tmp_path / "catalog", REPOS, stored_repos)
    statuses_df = follow_up.check_presence(
        spark, *landing_dirs, [catalog_dir], tmp_path / "out"
    )
    assert values(statuses_df.where("status = 'seen'"), "repo_id") == [1, 7]
    assert values(statuses_df.where("status = 'unchecked'"), "repo_id") == [4, 5, 6]
    release = current_release(spark, tmp_path / "out")
    missing_df = release.read_table(follow_up.MISSING, "missing.parquet")
    assert values(missing_df, "repo_id", "relistings") == [(2, 2), (3, 1)]


@pytest.mark.parametrize("job", [listing.checkpoint_listing, crawl.crawl_catalog])
def test_window_checkpoint_uses_latest_completed_visit(spark, tmp_path, job):
    stored_windows = [
        make_leaf_window(10, 19, fetched=7),
        make_leaf_window(15, 19),
        make_leaf_window(20, 49, fetched=3),
    ]
    visits = [(10, 19, 1500), (10, 14, 0), (20, 49, 1600), (20, 34, 0)]
    visits += [(50, 51, 1700), (50, 50, 0), (51, 51, 0), (50, 51, 0)]
    fetch_log = [
        make_search_page(
            seq,
            [],
            total,
            request_key=make_window_key(star_min, star_max),
            run_id=f"run-{seq}",
        )
        for seq, (star_min, star_max, total) in enumerate(visits)
    ]
    input_dirs = write_landing_file(tmp_path / "landing", fetch_log), write_parquet(
        tmp_path / "catalog", CRAWL_WINDOWS, stored_windows
    )
    first_result, second_result = (
        sorted(job(spark, *input_dirs).windows().collect()) for _ in range(2)
    )
    checkpoints = {
        row[:2]: (row.total_count, row.fetched, row.interior) for row in first_result
    }
    assert checkpoints[10, 19] == (1500, 7, True)
    assert checkpoints[20, 49] == (0, 3, False)
    assert checkpoints[50, 51] == (0, 0, False)
    assert second_result == first_result
