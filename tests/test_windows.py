"""Tests for the crawl window tree, row-to-window assignment and the coverage grid."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from starcensus.operators import (
    checkpoints,
    coverage,
    joins,
    window_checks,
    window_tree,
)
from starcensus.plans import windows as named
from starcensus.plans.registry import load_expected_sql
from starcensus.schemas import BOUNDS, CRAWL_WINDOWS, REPOS
from starcensus.scope import Scope
from starcensus.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.rows import NOON, make_df, make_leaf_window, repo, values

SCOPE = Scope(
    min_stars=15, first_day=date(2020, 1, 1), last_day=date(2020, 3, 31), cap=4
)
JUNE = date(2020, 6, 1)


def make_june_range(first_day: int, last_day: int) -> tuple[date, date]:
    return JUNE.replace(day=first_day), JUNE.replace(day=last_day)


@pytest.fixture(scope="module")
def points() -> list[tuple[int, date]]:
    rng = random.Random(5)
    random_points = [
        (
            int(10 / rng.random() ** 1.5),
            date(2019, 12, 25) + timedelta(rng.randrange(100)),
        )
        for _ in range(500)
    ]
    return (
        random_points
        + [(15, date(2020, 2, 2))] * 200
        + [(9_999_999, date(2020, 3, 31))] * 5
    )


@pytest.fixture(scope="module")
def plan(spark, points):
    rows = [
        repo(
            repo_id, stars=stars, created_at=datetime.combine(day, datetime.max.time())
        )
        for repo_id, (stars, day) in enumerate(points)
    ]
    return materialize(window_tree.plan_windows(make_df(spark, REPOS, rows), SCOPE))


def test_plan_matches_sequential_bisection(plan, points):
    expected = []
    queue = [(lo, hi, SCOPE.first_day, SCOPE.last_day, 0) for lo, hi in SCOPE.bands]
    for low, high, first_day, last_day, depth in queue:
        count = sum(
            low <= stars <= high and first_day <= day <= last_day
            for stars, day in points
        )
        exceeds_cap = count > SCOPE.cap
        is_single_point = (low, first_day) == (high, last_day)
        expected.append(
            (
                low,
                high,
                first_day,
                last_day,
                depth,
                count,
                exceeds_cap and is_single_point,
            )
        )
        mid_stars = (low + high) // 2
        mid_day = date.fromordinal((first_day.toordinal() + last_day.toordinal()) // 2)
        if exceeds_cap and low < high:
            next_stars = mid_stars + 1
            queue += [
                (low, mid_stars, first_day, last_day, depth + 1),
                (next_stars, high, first_day, last_day, depth + 1),
            ]
        elif exceeds_cap and not is_single_point:
            next_day = mid_day + timedelta(1)
            queue += [
                (low, high, first_day, mid_day, depth + 1),
                (low, high, next_day, last_day, depth + 1),
            ]
    assert values(plan, *BOUNDS, "depth", "total_count", "truncated") == sorted(
        expected
    )


def test_plan_leaves_cover_scope_without_overlap(spark, plan):
    completed_windows = checkpoints.build_checkpoints(plan, NOON)
    assert window_checks.overlapping_leaves(completed_windows).isEmpty()
    cells = coverage.true_coverage(completed_windows, SCOPE.last_day).where(
        "lo >= 20 AND month >= '2020-01'"
    )
    assert [row.area == row.covered == row.summed for row in cells.collect()] == [
        True
    ] * 21


def test_completing_all_leaves_completes_all_interior_windows(plan):
    leaves = checkpoints.build_checkpoints(plan.where("NOT interior"), NOON)
    subtrees = window_tree.completed_subtrees(leaves, SCOPE)
    columns = (*BOUNDS, "total_count")
    assert values(subtrees, *columns) == values(plan.where("interior"), *columns)
    assert window_tree.completed_subtrees(plan, SCOPE).isEmpty()


def test_checkpoint_skips_subtree_only_when_bounds_match_exactly(spark, plan):
    exact_range = (SCOPE.first_day, SCOPE.last_day)
    extended_range = (SCOPE.first_day, date(2020, 4, 1))
    checkpoint_rows = [
        make_leaf_window(15, 19, exact_range),
        make_leaf_window(20, 49, extended_range),
        make_leaf_window(50, 99, exact_range, done_at=None),
    ]
    pending = window_tree.pending_windows(
        plan, make_df(spark, CRAWL_WINDOWS, checkpoint_rows), SCOPE
    )
    assert values(pending, *BOUNDS) == values(plan.where("band_lo > 15"), *BOUNDS)


def test_pagination_truncates_only_above_result_cap(spark):
    repos = [repo(repo_id, stars=10 + repo_id % 2) for repo_id in range(2001)]
    windows = make_df(
        spark, CRAWL_WINDOWS, [make_leaf_window(10, 10), make_leaf_window(11, 11)]
    )
    paginated_df = window_checks.drain_windows(make_df(spark, REPOS, repos), windows)
    last_rows = values(
        paginated_df.where("position >= 1000"),
        "star_min",
        "page",
        "total_count",
        "fetched",
    )
    assert last_rows == [(10, 10, 1001, 1000), (11, 10, 1000, 1000)]


def test_window_with_many_end_dates_avoids_pairwise_join(spark):
    first_day, num_windows = date(2007, 1, 1), 20_000
    leaves = [
        make_leaf_window(10, 10, (first_day, first_day + timedelta(days)))
        for days in range(num_windows)
    ]
    overlaps = window_checks.overlapping_leaves(make_df(spark, CRAWL_WINDOWS, leaves))
    overlap_counts = overlaps.groupBy("overlaps", "redundant").count()
    num_others = num_windows - 1
    assert values(overlap_counts, *overlap_counts.columns) == [
        (num_others, False, 1),
        (num_others, True, num_others),
    ]


@pytest.mark.parametrize(
    "name", ["drain_windows", "uncovered_repos", "overlapping_leaves"]
)
def test_window_queries_match_sql_above_broadcast_threshold(
    cluster, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 500)
    assert_matches_sql(
        getattr(named, name)(cluster, str(odd_dir)), load_expected_sql()[name], odd_dir
    )


@pytest.mark.parametrize(
    ("second", "share"),
    [
        (make_leaf_window(10, 19, make_june_range(1, 30), interior=True), 0.5),
        (make_leaf_window(10, 19, make_june_range(10, 15), interior=None), 0.7),
        (make_leaf_window(5, 25, make_june_range(1, 30)), 1),
    ],
)
def test_coverage_sums_completed_leaves(spark, second, share):
    windows = make_df(
        spark, CRAWL_WINDOWS, [make_leaf_window(10, 19, make_june_range(1, 15)), second]
    )
    grid = coverage.coverage_grid(
        make_df(spark, REPOS, [repo(1, stars=15)]), windows, JUNE
    )
    cell = grid.where("lo = 10 AND month = '2020-06'")
    assert values(cell, "label", "repos", "cov") == [("10–19", 1, share)]
