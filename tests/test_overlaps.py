"""Tests for leaf overlaps and coverage, using brute-force point sets and staggered windows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

from starcensus.operators import overlaps
from starcensus.operators.coverage import true_coverage
from starcensus.operators.window_checks import overlapping_leaves
from starcensus.schemas import CRAWL_WINDOWS
from tests.compare import assert_same_rows
from tests.rows import FULL_DATE_RANGE, make_df, make_leaf_window, values

FIRST_DAY = date(2007, 1, 1)


def test_overlaps_and_coverage_match_brute_force_on_random_leaves(cluster, monkeypatch):
    monkeypatch.setattr(overlaps, "FAN_OUT", 6)
    rng, points_by_leaf = random.Random(0), {}
    for _ in range(150):
        star, day = rng.randrange(10, 40), rng.randrange(200)
        stars, days = range(star, star + rng.randint(1, 8)), range(
            day, day + rng.choice([1, 45])
        )
        bounds = (
            stars[0],
            stars[-1],
            FIRST_DAY + timedelta(days[0]),
            FIRST_DAY + timedelta(days[-1]),
        )
        points_by_leaf[bounds] = {
            (star, FIRST_DAY + timedelta(day)) for star in stars for day in days
        }
    windows = make_df(
        cluster,
        CRAWL_WINDOWS,
        [make_leaf_window(*bounds[:2], bounds[2:]) for bounds in points_by_leaf],
    )

    expected = []
    for bounds, points in points_by_leaf.items():
        overlap_sizes = [
            len(points & other)
            for other in points_by_leaf.values()
            if other != points and points & other
        ]
        if overlap_sizes:
            expected.append(
                (
                    *bounds,
                    len(overlap_sizes),
                    max(overlap_sizes),
                    max(overlap_sizes) == len(points),
                )
            )
    assert_same_rows(overlapping_leaves(windows).collect(), expected)

    point_counts = Counter(
        point for points in points_by_leaf.values() for point in points
    )
    covered, summed = (
        Counter((10 if star < 20 else 20, f"{day:%Y-%m}") for star, day in points)
        for points in (point_counts, point_counts.elements())
    )
    cells = (
        true_coverage(windows, date(2008, 1, 1))
        .where("summed + covered > 0")
        .drop("area")
    )
    assert_same_rows(
        cells.collect(), [(*cell, covered[cell], summed[cell]) for cell in summed]
    )


def test_staggered_leaves_avoid_pairwise_comparison(spark, monkeypatch):
    num_leaves = 4000
    row_counts = []
    descend = overlaps._descend

    def spy_descend(df, level):
        row_counts.append(df.count())
        return descend(df, level)

    monkeypatch.setattr(overlaps, "_descend", spy_descend)
    windows = make_df(
        spark,
        CRAWL_WINDOWS,
        [make_leaf_window(5000 + n, 7000 + n) for n in range(num_leaves)],
    )
    days = (FULL_DATE_RANGE[1] - FULL_DATE_RANGE[0]).days + 1
    assert values(
        overlapping_leaves(windows), "star_min", "overlaps", "largest_shared"
    ) == [
        (5000 + n, min(n, 2000) + min(num_leaves - 1 - n, 2000), 2000 * days)
        for n in range(num_leaves)
    ]
    assert max(row_counts) < 5 * num_leaves
    covered = (
        true_coverage(windows, FULL_DATE_RANGE[1]).selectExpr("sum(covered)").first()[0]
    )
    assert covered == (2000 + num_leaves) * days
