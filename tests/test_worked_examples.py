"""Test registered queries on small datasets against manually computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from starcensus import schemas
from starcensus.plans.registry import discover_queries
from tests.compare import assert_same_rows
from tests.odd_data import write_empty_tables
from tests.rows import (
    NOON,
    LEGACY_REPOS,
    TEXT_REPOS,
    make_enrichment_attempt,
    make_search_hit,
    make_leaf_window,
    make_search_page,
    repo,
    write_parquet,
)

TABLES = {
    "repos": TEXT_REPOS,
    "legacy": LEGACY_REPOS,
    "log": schemas.FETCH_LOG,
    "hits": schemas.SEARCH_HITS,
    "windows": schemas.CRAWL_WINDOWS,
    "marks": schemas.WINDOW_MARKS,
    "runs": schemas.CRAWL_RUNS,
    "searches": schemas.SAVED_SEARCHES,
}


class Example(NamedTuple):
    given: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_repos(**columns: list) -> list[dict]:
    """Build repository rows from per-column value lists, with sequential IDs starting at 1."""
    rows = zip(*columns.values(), strict=True)
    return [
        repo(repo_id, **dict(zip(columns, row))) for repo_id, row in enumerate(rows, 1)
    ]


def make_topics_json(letters: str) -> str:
    return "[" + ",".join(f'"{letter.strip()}"' for letter in letters) + "]"


def run(run_id: str, command: str = "crawl", **options) -> dict:
    return {"run_id": run_id, "command": command, "started_at": NOON, **options}


FACETED_REPOS = make_repos(
    stars=[5, None, 7, 7],
    language=["Go", "Go", "go", ""],
    topics=[
        make_topics_json("aab"),
        make_topics_json("b "),
        '["a"',
        make_topics_json("b"),
    ],
    description=["100% Pure", None, "100 pure", ""],
)
SEARCHES = [
    {"search_id": 1},
    {"search_id": 2, "q": "  0% PURE\t"},
    {"search_id": 3, "lang": "Go", "topics": ["b", None, "b"]},
    {"search_id": 4, "topics": ["A"]},
]
DUPLICATE_NAME_REPOS = make_repos(
    full_name=["o/a", "o/a", "o/a", "o/A"],
    source_synced_at=[NOON, NOON, None, NOON],
    eco_synced_at=[NOON, None, None, None],
    stars=[3, 50, None, 9],
)
TOPIC_LISTS = ["bc", "cd", "dz", "pqr"] * 2 + ["ab"] + ["z"] * 17
YEARS = [datetime(year, 1, 1) for year in (1970, 2023, 2023, 2025, 2025, 2025)]

# The malformed response bodies and JSON arrays below are synthetic test data.
EXAMPLES = {
    "classify_fetches": Example(
        {
            "log": [
                *(
                    make_enrichment_attempt(n, "o/a", s)
                    for n, s in enumerate([200, 404, 403, 429, 500, None, 301])
                ),
                make_enrichment_attempt(4, "o/a", 500),
                make_enrichment_attempt(7, "o/a", body=""),
                make_enrichment_attempt(8, "o/a", source="other"),
                make_search_page(9, [], status=404),
                make_enrichment_attempt(10, "o/a", body={"__seal": "x"}),
                make_search_page(11, [], body={"__seal": [{}]}),
            ]
        },
        "seq outcome retryable",
        [
            *((n, "ok", False) for n in (0, 10, 11)),
            (1, "not_found", False),
            *((n, "rate_limited", True) for n in (2, 3)),
            (4, "server_error", True),
            (5, "network_error", True),
            *((n, "fatal", False) for n in (6, 7, 8, 9)),
        ],
    ),
    "rejection_reasons": Example(
        {
            "log": [
                make_enrichment_attempt(n, "o/a", body=body)
                for n, body in enumerate(
                    [None, " ", "<p>", "[]", '{"a":"}', '{"topics":1}', "{}"]
                )
            ]
        },
        "reason responses last_seq",
        [("empty", 2, 1), ("markup", 1, 2), ("not_an_object", 1, 3)]
        + [("cut_off", 1, 4), ("wrong_shape", 1, 5)],
    ),
    "enrich_run_summary": Example(
        {
            "log": [
                *[
                    make_enrichment_attempt(1, "a", 500),
                    make_enrichment_attempt(2, "a"),
                    make_enrichment_attempt(3, "A", 404),
                ]
                * 2,
                *(
                    make_enrichment_attempt(4, "b"),
                    make_enrichment_attempt(5, "b", 429),
                    make_enrichment_attempt(6, "c", body="<p>"),
                ),
                *(
                    make_enrichment_attempt(7, "a", run_id="run-2"),
                    make_search_page(8, [], run_id="run-3"),
                ),
            ]
        },
        "run_id attempts stamped not_found failed",
        [("run-1", 6, 2, 1, 2), ("run-2", 1, 1, 0, 0)],
    ),
    "enrichment_backlog": Example(
        {
            "repos": make_repos(
                full_name=list("aabcde"),
                stars=[10, 19, 19, 19, 19, None],
                eco_synced_at=[None, None, None, None, NOON, None],
            ),
            "log": [
                make_enrichment_attempt(1, "a", 404),
                make_enrichment_attempt(2, "a", 500),
                make_enrichment_attempt(3, "b", 500),
            ]
            + [make_enrichment_attempt(4, "C"), make_enrichment_attempt(5, "d")],
        },
        "band_lo repos pending answered failing untried",
        [(10, 5, 4, 2, 1, 1), (0, 1, 1, 0, 0, 1)],
    ),
    "stale_enrichment": Example(
        {
            "repos": make_repos(
                eco_synced_at=[NOON, NOON, NOON, None],
                eco_subscribers=[1, 1, None, None],
                pushed_at=[NOON, None, seconds_after_noon(1), seconds_after_noon(1)],
            ),
            "hits": [
                make_search_hit(1, 1, full_name="o/new"),
                make_search_hit(2, 1),
                make_search_hit(3, 2, full_name="o/new"),
            ],
        },
        "repo_id full_name reasons",
        [(2, "o/new", ["renamed"]), (3, "o/r3", ["pushed_since", "no_values"])],
    ),
    "quota_usage": Example(
        {
            "log": [
                make_search_page(n, [], fetched_at=seconds_after_noon(s))
                for n, s in enumerate([0, 30, 60, 60, 90])
            ]
            + [
                make_enrichment_attempt(10, "a"),
                make_enrichment_attempt(10, "a"),
                make_enrichment_attempt(11, "a", run_id="unknown"),
            ],
            "runs": [run("run-1", polite=True)],
        },
        "run_id source attempts peak peak_at quota usage",
        [
            ("run-1", "search", 5, 3, seconds_after_noon(60), 30, 0.1),
            ("run-1", "enrich", 1, 1, seconds_after_noon(10), 15000, 1 / 15000),
            ("unknown", "enrich", 1, 1, seconds_after_noon(11), 5000, 1 / 5000),
        ],
    ),
    "outage_episodes": Example(
        {
            "log": [
                make_enrichment_attempt(0, "a", 500),
                make_enrichment_attempt(299, "b"),
                make_enrichment_attempt(300, "a", None),
            ]
            + [
                make_enrichment_attempt(900, "c", 503),
                make_enrichment_attempt(1200, "d", 429),
            ]
        },
        "started_at ended_at attempts errors keys_hit",
        [
            (seconds_after_noon(0), seconds_after_noon(600), 3, 2, 1),
            (seconds_after_noon(900), seconds_after_noon(1200), 1, 1, 1),
        ],
    ),
    "merge_catalogs": Example(
        {
            "repos": make_repos(
                source_synced_at=[NOON, NOON, None],
                eco_synced_at=[NOON, NOON, None],
                license=["new"] * 3,
                eco_subscribers=[4] * 3,
            ),
            "legacy": make_repos(
                source_synced_at=[seconds_after_noon(1), NOON, None, None],
                eco_synced_at=[None, seconds_after_noon(1), None, None],
            ),
        },
        "repo_id license eco_subscribers core_from eco_from",
        [
            (1, None, 4, "repos_legacy", "repos"),
            (2, "new", None, "repos", "repos_legacy"),
            (3, "new", 4, "repos", "repos"),
            (4, None, None, "repos_legacy", "repos_legacy"),
        ],
    ),
    "select_population": Example(
        {
            "repos": make_repos(
                stars=[10, 4999, 10**7, 9, 10**7 + 1, 50, 50],
                is_fork=[None, False, False, False, False, True, False],
                created_at=[datetime(2007, 1, 1), datetime(2026, 6, 30, 23, 59)] * 3
                + [NOON],
            )
        },
        "repo_id band_lo band_hi priority",
        [(1, 10, 19, 8), (2, 1000, 4999, 2), (3, 5000, 10**7, 1)],
    ),
    "run_band_plan": Example(
        {
            "repos": make_repos(
                stars=[14, 15, 50, 50], is_fork=[None, None, None, True]
            ),
            "runs": [run("cut", min_stars=15, max_stars=50), run("other", "enrich")]
            + [
                run("low", min_stars=1, max_stars=9),
                run("top", min_stars=6000, max_stars=0),
            ],
        },
        "run_id priority star_min star_max repos",
        [("cut", 1, 50, 50, 1), ("cut", 2, 20, 49, 0), ("cut", 3, 15, 19, 1)]
        + [("top", 1, 6000, 10**7, 0)],
        where="date_min = '2007-01-01' AND date_max = '2026-07-11'",
    ),
    "coverage_levels": Example(
        {
            "repos": make_repos(stars=[10] * 20 + [20] * 4 + [50]),
            "windows": [
                make_leaf_window(100, 199, (date(2020, 4, 1), date(2020, 4, 15))),
                make_leaf_window(200, 499, (date(2020, 4, 1), date(2020, 4, 14))),
                make_leaf_window(500, 500, (date(2020, 4, 1), date(2020, 4, 30))),
            ],
        },
        "lo month repos level state",
        [
            (lo, "2020-06", n, level, "populated")
            for lo, n, level in [(10, 20, 4), (20, 4, 3)]
        ]
        + [(50, "2020-06", 1, 1, "populated")]
        + [(100, "2020-04", 0, 0, "scanned"), (200, "2020-04", 0, 0, "partial")],
        where="state != 'uncrawled' OR level > 0",
    ),
    "language_stars": Example(
        {
            "repos": make_repos(
                language=[None, "", "a", "b", "b"], stars=[5, 5, None, 6, None]
            )
        },
        "rank language repos stars",
        [(1, "b", 2, 6), (2, "", 1, 5), (3, None, 1, 5), (4, "a", 1, None)],
    ),
    "language_distribution": Example(
        {"repos": FACETED_REPOS},
        "rank language repos stars share",
        [(1, "Go", 2, 5, 1.0), (2, "go", 1, 7, 0.5)],
    ),
    "yearly_trends": Example(
        {"repos": make_repos(created_at=YEARS, stars=[99, 4, 4, 2, 0, None])},
        "year repos stars repos_share stars_share",
        [(1970, 1, 99, None, None), (2023, 2, 8, 2 / 3, 1.0), (2025, 3, 2, 1.0, 0.25)],
    ),
    "language_share_by_year": Example(
        {"repos": make_repos(created_at=YEARS, language=["b", "a", "", "a", "b", "b"])},
        "language year repos running_repos share share_change",
        [("a", 2023, 1, 1, 1.0, None), ("a", 2024, 0, 1, 0.0, -1.0)]
        + [("a", 2025, 1, 2, 1 / 3, 1 / 3), ("a", 2026, 0, 2, 0.0, -1 / 3)]
        + [("b", 2025, 2, 2, 2 / 3, None), ("b", 2026, 0, 2, 0.0, -2 / 3)],
    ),
    "health_cube": Example(
        {
            "repos": make_repos(
                stars=[10, 10, 10, None],
                eco_subscribers=[1, 1, 1, None],
                eco_dds=[0.1, 0.4, float("nan"), 0.9],
                eco_files=['["security"]', '["Security"]', None, '["security"]'],
                eco_scorecard_score=[2.0, None, float("inf"), 6.0],
            )
        },
        "language band_lo repos usable with_security dds_median score_avg",
        [
            (language, *metrics)
            for language in ("", None)
            for metrics in [(10, 3, 3, 1, 0.25, 2.0), (0, 1, 0, 0, None, 6.0)]
            + [(None, 4, 3, 1, 0.25, 4.0)]
        ],
    ),
    "bus_factor_risk": Example(
        {
            "repos": make_repos(
                eco_dds=[0.0, 0.19, 0.2, 0.1],
                archived=[None, False, False, True],
                eco_subscribers=[1] * 4,
                stars=[None, 3, 9, 9],
                owner=["", "x", "x", "x"],
                pushed_at=[None, NOON, NOON, NOON],
                eco_files=[None, '["readme", "contributing", "License"]', None, None],
            )
        },
        "rank repo_id stars idle_days missing_files owner_at_risk",
        [
            (1, 2, 3, 21, ["license", "security"], 1),
            (2, 1, 0, None, ["contributing", "license", "readme", "security"], None),
        ],
    ),
    "saved_search_totals": Example(
        {"repos": FACETED_REPOS, "searches": SEARCHES},
        "search_id total stars",
        [(1, 4, 19), (2, 1, 5), (3, 2, 5), (4, 0, 0)],
    ),
    "search_facets": Example(
        {"repos": FACETED_REPOS, "searches": SEARCHES[2:]},
        "search_id facet rank value repos",
        [(3, "language", 1, "Go", 2), (3, "topic", 1, "b", 2), (3, "topic", 2, "a", 1)],
    ),
    "top_facets": Example(
        {
            "repos": FACETED_REPOS
            + [repo(n, stars=1, language=f"L{n % 12:02d}") for n in range(12, 1009)]
        },
        "facet value repos rank shown",
        [("language", "L00", 84, 1, True), ("language", "L11", 83, 12, True)]
        + [("language", "Go", 1, 13, False), ("language", "go", 1, 14, False)]
        + [("topic", "a", 2, 1, True), ("topic", "b", 2, 2, True)],
        where="facet = 'topic' OR rank NOT BETWEEN 2 AND 11",
    ),
    "facet_rankings": Example(
        {"repos": FACETED_REPOS},
        "value rank repo_id stars total",
        [("Go", 1, 1, 5, 2), ("Go", 2, 2, 0, 2), ("go", 1, 3, 7, 1), ("a", 1, 1, 5, 1)]
        + [("b", 1, 4, 7, 3), ("b", 2, 1, 5, 3), ("b", 3, 2, 0, 3)],
    ),
    "global_star_rank": Example(
        {"repos": FACETED_REPOS},
        "repo_id stars rank language_rank share_below",
        [
            (3, 7, 1, 1, 0.5),
            (4, 7, 2, None, 0.5),
            (1, 5, 3, 1, 0.25),
            (2, 0, 4, 2, 0.0),
        ],
    ),
    "owner_leaderboard": Example(
        {
            "repos": make_repos(
                owner=["x", "x", "x", "x", "X", ""],
                stars=[9, 9, 2, None, 0, 99],
                language=["b", "a", "", "", None, "a"],
            )
        },
        "owner rank repos stars top_repo main_language h_index",
        [("x", 1, 4, 20, "o/r1", "a", 2), ("X", 2, 1, 0, "o/r5", None, 0)],
    ),
    "star_concentration": Example(
        {
            "repos": make_repos(
                language=["a", "a", "a", "a", None, ""], stars=[1, 2, 3, 0, 4, 4]
            )
        },
        "language repos stars gini top_percent_share half_repos",
        [("a", 3, 6, 8 / 36, 0.5, 1), ("", 2, 8, 0.0, 0.5, 1)],
    ),
    "rising_topics": Example(
        {
            "repos": make_repos(
                created_at=[datetime(2025, 7, 1), datetime(2026, 6, 30, 23)]
                + [datetime(2025, 6, 30, 23), datetime(2010, 1, 1), None],
                topics=[
                    make_topics_json("abcc"),
                    make_topics_json("ab"),
                    make_topics_json("a"),
                    make_topics_json("b"),
                    make_topics_json("c"),
                ],
            )
        },
        "rank topic earlier recent growth first_created",
        [(1, "b", 0, 2, 3.0, date(2010, 1, 1)), (2, "a", 1, 2, 1.5, date(2025, 6, 30))],
    ),
    "topic_clusters": Example(
        {
            "repos": make_repos(
                topics=[make_topics_json(letters) for letters in TOPIC_LISTS]
            )
        },
        "topic cluster cluster_size links",
        [
            ("b", "b", 3, 1),
            ("c", "b", 3, 2),
            ("d", "b", 3, 1),
            *((t, "p", 3, 2) for t in "pqr"),
        ],
    ),
    "repo_history": Example(
        {
            "hits": [
                make_search_hit(1, 1),
                make_search_hit(2, 1, language="", archived=False),
                make_search_hit(4, 1),
                make_search_hit(4, 1),
            ]
            + [make_search_hit(9, 1, archived=True, fetched_at=seconds_after_noon(180))]
        },
        "version archived valid_from valid_to hits",
        [
            (1, False, seconds_after_noon(60), seconds_after_noon(180), 2),
            (2, True, seconds_after_noon(180), seconds_after_noon(240), 1),
        ]
        + [(3, False, seconds_after_noon(240), None, 1)],
    ),
    "star_movers": Example(
        {
            "repos": [repo(1)],
            "hits": [
                *(
                    make_search_hit(1, 1, stargazers_count=99),
                    make_search_hit(2, 1, stargazers_count=12),
                    make_search_hit(3, 1),
                ),
                make_search_hit(4, 2, stargazers_count=5),
                make_search_hit(
                    5, 2, stargazers_count=8, fetched_at=datetime(2026, 7, 27)
                ),
                make_search_hit(
                    6, 1, stargazers_count=12, fetched_at=datetime(2026, 7, 27)
                ),
            ],
        },
        "week rank repo_id previous_stars stars gain",
        [(date(2026, 7, 6), 1, 1, 10, 12, 2), (date(2026, 7, 27), 1, 2, 5, 8, 3)],
    ),
    "name_lineage": Example(
        {
            "repos": make_repos(full_name=["a", "b", "c", "A", "", ""]),
            "legacy": [repo(2, full_name="a")],
            "hits": [
                make_search_hit(1, 3, full_name="b"),
                make_search_hit(2, 7, full_name="x"),
                make_search_hit(3, 7, full_name="y"),
            ],
        },
        "repo_id lineage_id lineage_repos lineage_names own_names",
        [(1, 1, 3, 3, 1), (2, 1, 3, 3, 2), (3, 1, 3, 3, 2), (7, 7, 1, 2, 2)],
    ),
    "name_collisions": Example(
        {"repos": DUPLICATE_NAME_REPOS},
        "full_name repos pending current_id stale_ids stale_stars",
        [("o/a", 3, 2, 2, [1, 3], 3)],
    ),
    "namesakes": Example(
        {"repos": DUPLICATE_NAME_REPOS},
        "repo_id bearers current_id pending stale",
        [(1, 3, 2, False, True), (2, 3, 2, True, False), (3, 3, 2, True, True)],
    ),
    "source_disagreement": Example(
        {
            "repos": make_repos(
                eco_synced_at=[NOON, NOON, NOON, None],
                language=["Go", "", "a", "a"],
                eco_language=["go", "Go", "a", "b"],
                license=["MIT", "MIT", "MIT", None],
                eco_license=["mit", "isc", "", None],
                topics=[
                    make_topics_json("cab "),
                    make_topics_json("a"),
                    make_topics_json("aab"),
                    None,
                ],
                eco_topics=[
                    make_topics_json("bd"),
                    '["b"',
                    make_topics_json("ba"),
                    None,
                ],
            )
        },
        "repo_id language_differs license_differs only_search only_eco",
        [(1, True, False, ["a", "c"], ["d"]), (2, False, True, [], [])],
    ),
    "catalog_diff": Example(
        {
            "repos": [
                repo(1, topics="[]"),
                repo(2, stars=7, language="", topics=make_topics_json("ab")),
            ]
            + [repo(3)],
            "legacy": [
                repo(1, topics='["a"'),
                repo(2, topics=make_topics_json("bba")),
                repo(4),
            ],
        },
        "repo_id change changed_columns old_name star_change",
        [(2, "changed", ["stars", "language"], "o/r2", -3)]
        + [(3, "added", [], None, None), (4, "removed", [], "o/r4", None)],
    ),
    "window_reconciliation": Example(
        {
            "repos": make_repos(stars=[10, 12, None], is_fork=[True, False, False]),
            "windows": [
                make_leaf_window(10, 12, total_count=1001, fetched=1000),
                make_leaf_window(12, 13, total_count=None, fetched=None, interior=None),
                make_leaf_window(14, 14, total_count=1, fetched=2),
                make_leaf_window(10, 19, interior=True),
            ],
        },
        "star_min stored lost drift truncated",
        [(10, 2, 1, -998, True), (12, 1, None, None, False), (14, 0, 0, -2, False)],
    ),
    "uncovered_repos": Example(
        {
            "repos": make_repos(stars=[12, 13, 20, 5, 4, None]),
            "windows": [
                make_leaf_window(5, 12),
                make_leaf_window(10, 19, interior=True),
                make_leaf_window(20, 49, done_at=None),
            ],
        },
        "repo_id reason",
        [
            (2, "not_crawled"),
            (3, "not_crawled"),
            (5, "out_of_scope"),
            (6, "no_position"),
        ],
    ),
    "stream_enrich": Example(
        {
            "repos": make_repos(
                full_name=list("aabc"),
                eco_synced_at=[seconds_after_noon(99)] * 4,
                eco_subscribers=[9] * 4,
            ),
            "log": [
                make_enrichment_attempt(2, "a", body={"subscribers_count": 2}),
                make_enrichment_attempt(1, "a"),
            ]
            + [
                make_enrichment_attempt(3, "a", 500),
                make_enrichment_attempt(4, "b", 404),
                make_enrichment_attempt(5, "C"),
            ],
        },
        "repo_id eco_synced_at eco_subscribers",
        [
            (1, seconds_after_noon(2), 2),
            (2, seconds_after_noon(2), 2),
            (3, seconds_after_noon(4), None),
            (4, seconds_after_noon(99), 9),
        ],
    ),
    "stream_failing_names": Example(
        {
            "log": [
                make_enrichment_attempt(n, "a", s)
                for n, s in enumerate([500, 404, 500, 429, 500])
            ]
            * 2
            + [
                make_enrichment_attempt(
                    5, "a", None, run_id="run-2", fetched_at=seconds_after_noon(-9)
                )
            ]
            + [
                make_enrichment_attempt(n, "b", s)
                for n, s in enumerate([500] * 4 + [200] + [500] * 3, 10)
            ]
        },
        "full_name attempts runs first_failed_at last_failed_at last_status",
        [("a", 4, 2, seconds_after_noon(-9), seconds_after_noon(4), None)],
    ),
    "stream_fetch_rates": Example(
        {
            "log": [
                make_enrichment_attempt(0, "a", body="<p>"),
                make_enrichment_attempt(1, "a", 403),
                make_enrichment_attempt(899, "a", 502),
            ]
            + [make_enrichment_attempt(900, "a", None)] * 2
        },
        "period_start attempts responses_200 rate_limited server_errors network_errors",
        [
            (seconds_after_noon(-2700), 3, 1, 1, 1, 0),
            (seconds_after_noon(900), 1, 0, 0, 0, 1),
        ]
        + [(seconds_after_noon(start), 4, 1, 1, 1, 1) for start in (-1800, -900, 0)],
    ),
    "stream_enrichment_lag": Example(
        {
            "hits": [make_search_hit(n, n, fetched_at=NOON) for n in (1, 1, 2, 3)],
            "log": [
                make_enrichment_attempt(86_400, "o/r2"),
                make_enrichment_attempt(86_401, "o/r3"),
                make_enrichment_attempt(-1, "o/r3"),
            ]
            + [
                make_enrichment_attempt(
                    n, "o/r1", s, fetched_at=seconds_after_noon(1.9)
                )
                for n, s in enumerate([500, 404, 200])
            ],
        },
        "hit_id seq status lag_s",
        [(1, 1, 404, 1), (2, 86_400, 200, 86_400), (3, None, None, None)],
    ),
    "stream_crawl_progress": Example(
        {
            "windows": [
                make_leaf_window(10, 14, done_at=seconds_after_noon(9)),
                make_leaf_window(5, 9, total_count=3, fetched=None),
            ],
            "marks": [
                make_leaf_window(10, 14, mark_id=1, interior=True),
                make_leaf_window(15, 19, mark_id=3, total_count=7, fetched=5),
                make_leaf_window(
                    15, 19, mark_id=2, total_count=1, done_at=seconds_after_noon(5)
                ),
            ],
        },
        "band_lo windows_done reported fetched lost last_done_at",
        [(10, 1, 7, 5, 2, NOON), (0, 1, 3, 0, 0, NOON)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(request, cases_together, spark, tmp_path, name):
    def check_query(query_name: str) -> None:
        example = EXAMPLES[query_name]
        data_dir = write_empty_tables(tmp_path / query_name)
        for table, rows in example.given.items():
            write_parquet(data_dir, TABLES[table], rows)
        result_df = discover_queries()[query_name](spark, str(data_dir)).where(
            example.where
        )
        assert_same_rows(
            result_df.select(*example.columns.split()).collect(), example.expected
        )

    cases_together(request, check_query)
