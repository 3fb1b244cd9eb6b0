"""Tests that streaming results are unaffected by batch boundaries, batch order, restarts and crashes."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcensus.plans.registry import load_expected_sql
from starcensus.schemas import FETCH_LOG, REPOS, SEARCH_HITS, WINDOW_MARKS
from starcensus.sources.tables import TableFolder
from starcensus.streaming import ingest, monitors, sightings
from starcensus.streaming.runner import StreamOptions
from starcensus.streaming.work_queue import WORK_QUEUE
from tests.compare import connect
from tests.rows import (
    make_enrichment_attempt,
    make_search_hit,
    make_search_item,
    write_landing_file,
    make_search_page,
    repo,
    write_parquet,
    values,
)

pytestmark = pytest.mark.usefixtures("small_partitions")

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

# Arguments for each stream: tables are landing inputs, and "base" is a read-only catalog.
STREAMS = {
    ingest.stream_crawl: [FETCH_LOG, "catalog"],
    ingest.stream_catalog_changes: [FETCH_LOG, "catalog"],
    ingest.stream_crawl_frontier: [FETCH_LOG, "catalog"],
    ingest.stream_enumerate: [FETCH_LOG, "state"],
    ingest.stream_enrich: [FETCH_LOG, "catalog"],
    sightings.stream_facet_totals: [SEARCH_HITS, "base", "state"],
    sightings.stream_top_repos: [SEARCH_HITS, "base", "state"],
    sightings.stream_band_crossings: [SEARCH_HITS, "state"],
    monitors.stream_fetch_rates: [FETCH_LOG, "state"],
    monitors.stream_failing_names: [FETCH_LOG, "state"],
    monitors.stream_enrichment_lag: [SEARCH_HITS, FETCH_LOG, "state"],
    monitors.stream_crawl_progress: [WINDOW_MARKS, "base", "state"],
}


def split_into_thirds(path: Path) -> list[list[dict]]:
    rows = pq.read_table(path).to_pylist()
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in (0, size, 2 * size)]


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_despite_crash_at_commit(
    spark, tmp_path, monkeypatch, committed
):
    original_commit = TableFolder.commit

    def crash_on_commit(folder, *args, **kwargs):
        if committed:
            original_commit(folder, *args, **kwargs)
        raise InterruptedError

    base = write_parquet(
        tmp_path / "base", REPOS, [repo(1, language="old"), repo(2, language="new")]
    )
    hits = [
        make_search_hit(1, 1, stargazers_count=10),
        make_search_hit(2, 1, stargazers_count=25, language="new"),
    ]
    hits_dir = write_landing_file(tmp_path / "hits", hits, SEARCH_HITS)
    runners = (
        lambda: sightings.stream_facet_totals(
            spark, hits_dir, base, tmp_path / "totals"
        ),
        lambda: sightings.stream_band_crossings(
            spark, hits_dir, tmp_path / "crossings"
        ),
    )
    for run in runners:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableFolder, "commit", crash_on_commit)
            run()
    totals, crossings = (run() for run in runners)
    assert values(totals, "value", "repos", "stars") == [("new", 2, 35)]
    assert values(crossings, "hit_id", "from_band", "to_band") == [(2, 10, 20)]


def test_ranking_promotes_next_repos_when_top_repos_lose_stars(spark, tmp_path):
    base = write_parquet(
        tmp_path / "base", REPOS, [repo(key, stars=100 - key) for key in range(1, 9)]
    )
    low_star_hits = [
        make_search_hit(key, key, stargazers_count=1) for key in (1, 3, 4, 5)
    ]
    hits_dir = write_landing_file(tmp_path / "hits", low_star_hits, SEARCH_HITS)
    ranking = sightings.stream_top_repos(spark, hits_dir, base, tmp_path / "state", n=2)
    assert values(ranking, "rank", "repo_id", "previous_rank") == [
        (1, 2, 2),
        (2, 6, None),
    ]


def test_crawl_publishes_work_queue_after_each_batch(spark, tmp_path):
    def ingest_and_read_queue(rows: list[dict]) -> list[int]:
        catalog = ingest.stream_crawl(
            spark, write_landing_file(tmp_path / "landing", rows), tmp_path / "catalog"
        )
        return [
            repo_id
            for _, repo_id in values(catalog.read(WORK_QUEUE), "position", "repo_id")
        ]

    search_page = make_search_page(
        1, [make_search_item(key, stargazers_count=10 * key) for key in (1, 2, 3, 4)]
    )
    assert ingest_and_read_queue(
        [search_page, make_enrichment_attempt(2, "o/r4", 500)]
    ) == [3, 2, 1]
    assert ingest_and_read_queue([make_enrichment_attempt(3, "o/r3")]) == [2, 1]
    assert ingest_and_read_queue(
        [make_enrichment_attempt(4, "o/r1", 500, run_id="run-2")]
    ) == [4, 2]


def test_max_runtime_interrupts_backlog_and_next_run_resumes(spark, tmp_path):
    for key in range(4):
        landing = write_landing_file(
            tmp_path / "landing", [make_search_page(key, [make_search_item(key)])]
        )
    time_limited_options = StreamOptions(files_per_batch=1, max_runtime_s=0.5)
    assert (
        ingest.stream_enumerate(
            spark, landing, tmp_path / "catalog", time_limited_options
        ).version
        < 4
    )
    catalog = ingest.stream_enumerate(spark, landing, tmp_path / "catalog")
    assert values(catalog.repos(), "repo_id") == [0, 1, 2, 3]


def test_follow_mode_stops_at_max_runtime_and_saves_progress(spark, tmp_path):
    landing = write_landing_file(
        tmp_path / "landing", [make_search_page(1, [make_search_item(1)])]
    )
    catalog_dir = tmp_path / "catalog"
    start_time = time.monotonic()
    options = StreamOptions(follow=True, poll_s=0.2, max_runtime_s=5)
    catalog = ingest.stream_enumerate(spark, landing, catalog_dir, options)
    assert time.monotonic() - start_time >= 5 and not spark.streams.active
    assert values(catalog.repos(), "repo_id") == [1]

    latest_version = ingest.stream_enumerate(spark, landing, catalog_dir).version
    assert (
        ingest.stream_enumerate(spark, landing, catalog_dir).version == latest_version
    )
