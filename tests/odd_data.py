"""Generate a dataset of edge cases that still conform to the table schemas.

All data is synthetic, including the deliberately malformed lists and response bodies.
Values are drawn from small pools, so ties, duplicate names and hot keys are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from starcensus import schemas
from tests.rows import (
    LEGACY_REPOS,
    TEXT_REPOS,
    FULL_DATE_RANGE,
    write_parquet,
    make_window_key,
)

MAX_INT, MIN_INT = 2**31 - 1, -(2**31)
NAN, INF = float("nan"), float("inf")

STARS = [
    None,
    MIN_INT,
    -3,
    0,
    9,
    11,
    19,
    20,
    49,
    50,
    999,
    4999,
    5000,
    10**7,
    10**7 + 1,
    MAX_INT,
]
COUNTS = [None, -1, 0, 1, 7, 300, MAX_INT]
DDS_VALUES = [None, NAN, INF, -INF, -0.1, 0, 0.2, 0.6, 1]
LANGUAGES = [
    None,
    "",
    "Pyrel",
    "Pyrel",
    "pyrel",
    "Pyrel ",
    "Élan",
    "数据",
    "\uff5e",
    "🚀",
]
TOPICS = [
    None,
    "",
    "web",
    "web",
    "Web",
    "ml",
    "ML",
    "cli",
    " cli",
    "a,b",
    'q"',
    "数据",
    "🚀",
    "null",
]
TEXTS = [
    None,
    "",
    "A Frontend",
    "100% a_b",
    "axb",
    "ÉDITEUR\nweb",
    "c:\\tools",
    "x" * 3000 + "ml",
]
MALFORMED_LISTS = [
    "null",
    "",
    "[]",
    "[ ]",
    '["web"',
    "web,cli",
    "[1]",
    '["a",]',
    '["a"] x',
    "['a']",
]
MALFORMED_LISTS += [
    '[["a"]]',
    '{"a":"b"}',
    '"web"',
    '["a", true]',
    " null",
    '["a\tb"]',
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "{} {}",
    "{},{}",
    "{}]}",
    "<html>",
    "{'a':1}",
]
MALFORMED_BODIES += ['{"a":1,}', '{"a":NaN}', '{"a":01}', " {}\n", '{"topics":["a"']
INVALID_VALUES = [
    5,
    1.5,
    2.0,
    "7",
    "",
    True,
    [],
    {},
    [1],
    {"a": 1},
    2**31,
    2**63,
    "today",
]
TIMESTAMP_STRINGS = [
    None,
    "0001-01-01T00:00:00Z",
    "2020-02-29T23:30:00-05:30",
    "2026-03-08T02:30:00.25Z",
]
TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(2006, 12, 31, 23, 59, 59),
    datetime(2007, 1, 1),
    datetime(2024, 7, 1),
    datetime(2025, 6, 30, 23, 59),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 6, 30, 23, 59, 59, 999999),
    datetime(2026, 7, 1),
    datetime(2101, 2, 3),
]

# The log spans a daylight saving time gap in the test time zone, as well as a week boundary.
LOG_START = datetime(2026, 3, 8, 1)

TABLES = (
    TEXT_REPOS,
    LEGACY_REPOS,
    schemas.FETCH_LOG,
    schemas.SEARCH_HITS,
    schemas.CRAWL_WINDOWS,
    schemas.WINDOW_MARKS,
    schemas.CRAWL_RUNS,
    schemas.SAVED_SEARCHES,
)


def write_empty_tables(folder: Path) -> Path:
    for table in TABLES:
        write_parquet(folder, table, [])
    return folder


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    generator = EdgeCaseRowGenerator(seed)
    for table in TABLES:
        write_parquet(folder, table, getattr(generator, table.name)())
    return folder


class EdgeCaseRowGenerator:
    """Generate edge-case rows, with one public method named after each table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def repos(self, num_rows: int = 4500) -> list[dict]:
        return [self._repo(repo_id) for repo_id in range(-3, num_rows - 3)]

    def repos_legacy(self) -> list[dict]:
        return [self._repo(repo_id) for repo_id in range(-20, 400, 2)]

    def fetch_log(self, num_rows: int = 900) -> list[dict]:
        return self._redelivered(
            [self._attempt(i * 30_000 - 90) for i in range(num_rows)]
        )

    def search_hits(self, num_rows: int = 700) -> list[dict]:
        return self._redelivered(
            [
                self._item()
                | {"hit_id": i * 7 - 20, "fetched_at": self._fetch_time()}
                | {
                    name: self.pick(TIMESTAMPS)
                    for name in ("created_at", "pushed_at", "updated_at")
                }
                for i in range(num_rows)
            ]
        )

    def crawl_windows(self) -> list[dict]:
        unique_bounds = {self._bounds() for _ in range(150)}
        return [
            self._window(bounds, complete=False) for bounds in sorted(unique_bounds)
        ]

    def window_marks(self) -> list[dict]:
        marks = [self._window(self._bounds(), complete=True) for _ in range(200)]
        return self._redelivered(
            [mark | {"mark_id": i - 5} for i, mark in enumerate(marks)]
        )

    def crawl_runs(self) -> list[dict]:
        dates = [None, date(1990, 1, 1), date(2020, 6, 15), date(2200, 1, 1)]
        return [
            {
                "run_id": f"run-{i}",
                "command": self.pick(["enumerate", "crawl", "enrich", "other"]),
                "min_stars": self.pick([None, *STARS]),
                "max_stars": self.pick([None, 0, *STARS]),
                "date_from": self.pick(dates),
                "date_to": self.pick(dates),
                "polite": self.pick([None, True, False]),
                "started_at": self._fetch_time(),
            }
            for i in range(1, 40)
        ]

    def saved_searches(self) -> list[dict]:
        queries = [None, "", " ", "\u00a0ML\u3000", "%", "a_b", "\\", "éditeur"]
        queries += ["webweb", "r\nw", "a"]
        return [
            {
                "search_id": search_id,
                "q": self.pick(queries),
                "lang": self.pick([None] * 10 + LANGUAGES),
                "topics": self.pick(
                    [None, [], self.random.choices(TOPICS, k=self.pick([1, 2]))]
                ),
            }
            for search_id in range(60)
        ]

    def _name(self) -> str:
        suffix = self.random.randrange(self.pick([12, 4000]))
        edge_case_name = self.pick(["", "O/R1", "é/🚀"])
        return self.pick(["hot/name", f"o/r{suffix}", f"o/r{suffix}", edge_case_name])

    def _topics(self) -> list:
        rare_topics = [
            f"t{self.random.randrange(150)}" for _ in range(self.pick([0, 1, 2]))
        ]
        return self.random.choices(TOPICS, k=self.random.randrange(4)) + rare_topics

    def _list_text(self, entries: list) -> str | None:
        compact_json = json.dumps(entries, separators=(",", ":"), ensure_ascii=False)
        indented_json = json.dumps(entries, indent=1)
        return self.pick(
            [compact_json, compact_json, indented_json, self.pick(MALFORMED_LISTS)]
        )

    def _repo(self, repo_id: int) -> dict:
        random_date = datetime(2007, 1, 1) + timedelta(days=self.random.randrange(7100))
        stars, created_at = self.pick(
            [
                (10, datetime(2020, 6, 15, self.random.randrange(24))),
                (self.random.randrange(10, 30), random_date),
                (self.pick(STARS), self.pick(TIMESTAMPS)),
            ]
        )
        files = self.random.choices(
            ["readme", "security", "Security", "license", "", None], k=3
        )
        row = {
            name: self.pick(
                {"int": COUNTS, "timestamp_ntz": TIMESTAMPS}.get(dtype, TEXTS[:4])
            )
            for name, dtype in TEXT_REPOS.columns.items()
        }
        return row | {
            "repo_id": repo_id,
            "full_name": self._name(),
            "owner": self.pick(
                [None, "", "hot", "hot", "Hot", f"o{self.random.randrange(300)}"]
            ),
            "name": self.pick([None, "name", "r1"]),
            "description": self.pick(TEXTS),
            "stars": stars,
            "created_at": created_at,
            "language": self.pick(LANGUAGES),
            "eco_language": self.pick(LANGUAGES),
            "license": self.pick([None, "", "MIT", "Open"]),
            "eco_license": self.pick([None, "", "mit", "other"]),
            "topics": self._list_text(self._topics()),
            "eco_topics": self._list_text(self._topics()),
            "eco_files": self._list_text(files[: self.random.randrange(4)]),
            "archived": self.pick([None, True, False]),
            "is_fork": self.pick([None, True] + [False] * 8),
            "eco_synced_at": self.pick([None, self.pick(TIMESTAMPS)]),
            "eco_dds": self.pick([*DDS_VALUES, self.random.random()]),
            "eco_scorecard_score": self.pick([None, NAN, INF, -1, 0, 4.5, 10, 11]),
        }

    def _item(self) -> dict:
        repo_id = self.pick(
            [7, self.random.randrange(-8, 40), self.random.randrange(4480, 4520)]
        )
        return {
            "id": repo_id,
            "full_name": self.pick([f"o/r{repo_id}", f"o/r{repo_id}", self._name()]),
            "description": self.pick(TEXTS[:7]),
            "owner": self.pick([None, {"login": None}, {"login": "o"}]),
            "stargazers_count": self.pick(STARS),
            "forks_count": self.pick(COUNTS),
            "language": self.pick([None, "", self.pick(LANGUAGES)]),
            "topics": self.pick([None, self._topics(), self._topics()]),
            "license": self.pick(
                [None, {"spdx_id": None}, {"spdx_id": self.pick(["", "MIT"])}]
            ),
            "archived": self.pick([None, False, False, True]),
            "fork": self.pick([None, False, True]),
            "created_at": self.pick(TIMESTAMP_STRINGS),
        }

    def _page(self) -> dict:
        return {
            "total_count": self.pick([None, -4, 0, 3, 100, 101, 250, 1000, 1001]),
            "incomplete_results": self.pick([None, True, False]),
            "items": [self._item() for _ in range(self.random.randrange(4))],
        }

    def _document(self) -> dict:
        file_types = ("z", "é", "A", "")
        dds = self.pick([None, 0, 0.25, "0.5", "", "-1e-2", 1e-7])
        return {
            "language": self.pick(LANGUAGES),
            "license": self.pick([None, "", "mit"]),
            "topics": self._topics(),
            "subscribers_count": self.pick(COUNTS),
            "tags_count": self.pick(COUNTS),
            "commit_stats": {
                "total_commits": self.pick(COUNTS),
                "total_committers": 2,
                "dds": dds,
            },
            "metadata": {
                "files": {key: self.pick([None, "", "f"]) for key in file_types}
            },
            "scorecard": {"data": {"score": self.pick([None, 0, 6.5, -1])}},
            "Language": [1, {"unknown": None}],
        }

    def _mutated(self, value: object) -> object:
        """Recursively corrupt a value with random missing fields, nulls and type mismatches."""
        if self.random.random() < 0.05:
            return self.pick([None] * 5 + [self.pick(INVALID_VALUES)])
        if isinstance(value, list):
            return [self._mutated(element) for element in value]
        if isinstance(value, dict):
            retained_keys = [key for key in value if self.random.random() > 0.05]
            shuffled_keys = self.random.sample(retained_keys, len(retained_keys))
            return {key: self._mutated(value[key]) for key in shuffled_keys}
        return value

    def _fetch_time(self) -> datetime:
        return LOG_START + timedelta(
            days=self.pick([0, 0, 1, 9]),
            seconds=30 * self.random.randrange(self.pick([4, 300])),
            microseconds=self.pick([0, 0, 0, 500_000]),
        )

    def _attempt(self, seq: int) -> dict:
        source = self.pick(["search"] * 6 + ["enrich"] * 13 + ["other"])
        single_day = (date(2020, 6, 15),) * 2
        window_keys = [
            make_window_key(),
            make_window_key(10, 10, single_day),
            make_window_key(20, 2**40),
            "stars:>9",
        ]
        window_keys += [
            make_window_key(50, 50, ("2020-02-30", "2021-01-01")),
            make_window_key(-5, 10, single_day),
        ]
        payload = self._mutated(
            self._page() if source == "search" else self._document()
        )
        indent = self.pick([None, 2])
        ensure_ascii = self.pick([True, False])
        body = json.dumps(payload, indent=indent, ensure_ascii=ensure_ascii)
        fetched_at = self._fetch_time()
        epoch = int((fetched_at - datetime(1970, 1, 1)).total_seconds())
        name = self.pick([self._name(), self._name(), self._name(), "always/fails"])
        error_statuses = [None, 301, 403, 429, 500, 520, 999]
        return {
            "seq": seq,
            "run_id": f"run-{self.random.randrange(4)}",
            "source": source,
            "request_key": self.pick(window_keys) if source == "search" else name,
            "page": self.pick([None, 0, 1, 1, 1, 2, 2, 3, 11]),
            "attempt": self.pick([0, 1, 1, 2, 2, 3, 3, 4, 5]),
            "status": self.pick(
                error_statuses + ([200] * 14 + [404]) * (name != "always/fails")
            ),
            "retry_after_s": self.pick(COUNTS),
            "reset_epoch": self.pick([None, 0, epoch, epoch + 9]),
            "fetched_at": fetched_at,
            "body": self.pick([body] * 9 + [self.pick(MALFORMED_BODIES)]),
        }

    def _bounds(self) -> tuple:
        """Return a bisection tree node's bounds, or sometimes random, possibly inverted, bounds."""
        if self.random.random() < 0.2:
            dates = [timestamp.date() for timestamp in TIMESTAMPS if timestamp]
            return (
                self.pick(STARS[1:]),
                self.pick(STARS[1:]),
                self.pick(dates),
                self.pick(dates),
            )
        (low, high), (start, end) = (
            self.pick([(10, 19), (20, 49), (5000, 10**7)]),
            FULL_DATE_RANGE,
        )
        for _ in range(self.pick([4, 5, 5, 6]) + (low == 10)):
            if low < high:
                mid = (low + high) // 2
                low, high = self.pick([(low, mid), (mid + 1, high)])
            else:
                mid_date = start + timedelta(days=(end - start).days // 2)
                start, end = self.pick(
                    [(start, mid_date), (mid_date + timedelta(days=1), end)]
                )
        return low, high, start, end

    def _window(self, bounds: tuple, complete: bool) -> dict:
        null_choices = [] if complete else [None]
        return dict(zip(schemas.BOUNDS, bounds)) | {
            "total_count": self.pick([0, 5, 1000, 1001, MAX_INT] + null_choices),
            "fetched": self.pick([None, -5, 0, 7, 1000]),
            "done_at": self.pick([self._fetch_time()] * 3 + null_choices),
            "interior": self.pick([False, False, True] + null_choices),
        }

    def _redelivered(self, rows: list[dict]) -> list[dict]:
        """Simulate redelivery by interleaving duplicates of earlier rows, preserving row order."""
        delivered = []
        for row in rows:
            delivered.append(row)
            if self.random.random() < 0.1:
                delivered.append(self.pick(delivered))
        return delivered
