"""Tests for incremental jobs and streams: late files, old checkpoints and small-batch cost."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from starcensus.jobs import crawl, enrichment, listing, maintenance, refresh
from starcensus.operators import joins, merge
from starcensus.operators.ranking import get_newer_records
from starcensus.operators.responses import normalize_hits
from starcensus.schemas import REPOS, SEARCH_HITS, WINDOW_MARKS, Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.tables import TableFolder
from starcensus.streaming import ingest, monitors, sightings
from starcensus.streaming.runner import StreamOptions
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    TEXT_REPOS,
    make_enrichment_attempt,
    corrupt_file,
    make_df,
    make_search_hit,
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

CRAWL_JOBS = [crawl.crawl_catalog, ingest.stream_crawl]


def count_shuffled_rows(df) -> int:
    """Execute a query and count its shuffled rows. It must be planned with AQE disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records = metric.get().value() if metric.isDefined() else 0
        return records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


@pytest.fixture
def fixed_plans(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    return session


@pytest.mark.parametrize("key", [("key",), ("key", "part")])
def test_small_batch_does_not_shuffle_large_state(fixed_plans, tmp_path, key):
    table = Table("state", {"key": "bigint", "part": "int", "seq": "bigint"}, key)
    state = TableFolder(fixed_plans, tmp_path)
    for row_count in (200_000, 3, 2):
        df = fixed_plans.range(row_count).selectExpr(
            "id AS key", "0 AS part", "5L AS seq"
        )
        state.commit(upsert={table: df})
    batch_df = make_df_from_tuples(
        fixed_plans, table.ddl, [(1, 0, 4), (2, 0, 6), (2, 0, 7), (-1, 0, 0)]
    )
    newer_df = get_newer_records(batch_df, state.read(table), key, ["seq"])
    assert count_shuffled_rows(newer_df) < 20
    assert values(newer_df, "key", "seq") == [(-1, 0), (2, 7)]


def test_merge_shuffles_only_affected_rows(spark, fixed_plans, sample_dir):
    def upsert_hits(session):
        repos = Catalog(session, sample_dir).repos()
        hits = make_df(
            session,
            SEARCH_HITS,
            [make_search_hit(1, values(repos, "repo_id")[0]), make_search_hit(2, -1)],
        )
        return merge.upsert_repos(repos, normalize_hits(hits), ["hit_id"])

    result = upsert_hits(fixed_plans)
    assert count_shuffled_rows(result) < 20
    assert_same_rows(result.collect(), upsert_hits(spark).collect())


@pytest.mark.parametrize("job", CRAWL_JOBS)
def test_late_file_is_applied_and_reported(spark, tmp_path, job):
    pages = [
        make_search_page(3, [make_search_item(3)]),
        make_search_page(4, [], body="made-up damage"),
        make_search_page(5, [make_search_item(5)]),
    ]
    for rows in (pages[2:], pages):
        catalog = job(
            spark, write_landing_file(tmp_path / "landing", rows), tmp_path / "catalog"
        )
    assert values(catalog.repos(), "repo_id") == [3, 5]
    assert values(catalog.quarantine(), "seq") == [4]
    assert crawl.crawl_report(catalog).first().late_rows == 2


@pytest.mark.parametrize("job", CRAWL_JOBS)
def test_new_probe_does_not_restore_stale_leaf_checkpoint(spark, tmp_path, job):
    folder = tmp_path / "catalog"
    job(
        spark,
        write_landing_file(
            tmp_path / "landing", [make_search_page(1, [make_search_item(1)])]
        ),
        folder,
    )
    split_window = make_leaf_window(10, 19, mark_id=1, total_count=1500, interior=True)
    maintenance.merge_checkpoint_writes(
        spark,
        write_landing_file(tmp_path / "marks", [split_window], WINDOW_MARKS),
        folder,
    )
    new_pages = [
        make_search_page(2, [], total=1500, run_id="run-2"),
        make_search_page(3, [], page=2),
    ]
    catalog = job(spark, write_landing_file(tmp_path / "landing", new_pages), folder)
    assert values(catalog.windows(), "total_count", "interior") == [(1500, True)]


@pytest.mark.parametrize("job", [listing.enumerate_catalog, crawl.crawl_catalog])
def test_split_window_is_checkpointed_after_both_children(spark, tmp_path, job):
    def run_batch(*windows: tuple[int, int, int]) -> list:
        rows = [
            make_search_page(
                100 * low + high, [], total, request_key=make_window_key(low, high)
            )
            for low, high, total in windows
        ]
        catalog = job(
            spark, write_landing_file(tmp_path / "landing", rows), tmp_path / "catalog"
        )
        return values(
            catalog.windows().where("interior"), "star_min", "star_max", "total_count"
        )

    assert run_batch((10, 19, 3000), (10, 14, 2000), (15, 19, 0), (10, 12, 0)) == []
    assert run_batch((13, 14, 0)) == [(10, 14, 2000), (10, 19, 3000)]


def test_late_readings_correct_band_crossings(spark, tmp_path):
    def run_batch(*readings: tuple[int, int]) -> list:
        hits = [
            make_search_hit(hit_id, 1, stargazers_count=stars)
            for hit_id, stars in readings
        ]
        landing = write_landing_file(tmp_path / "hits", hits, SEARCH_HITS)
        crossings = sightings.stream_band_crossings(spark, landing, tmp_path / "state")
        return values(crossings, "hit_id", "from_band", "to_band")

    assert run_batch((1, 10), (4, 60)) == [(4, 10, 50)]
    assert run_batch((1, 10), (2, 25), (3, 55)) == [(2, 10, 20), (3, 20, 50)]


def test_failures_accumulate_and_resolved_failures_are_evicted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitors, "FORGET_EVERY", 2)

    def run_batch(*rows: dict) -> list:
        landing = write_landing_file(tmp_path / "log", rows)
        failing_names = monitors.stream_failing_names(
            spark, landing, tmp_path / "state"
        )
        return values(failing_names, "full_name", "attempts")

    failures = [
        make_enrichment_attempt(seq, "ab"[seq // 10], 500)
        for seq in (1, 2, 4, 5, 6, 7, 11, 12, 13)
    ]
    assert run_batch(*failures) == [("a", 6)]
    assert run_batch(
        make_enrichment_attempt(3, "a"),
        failures[-1],
        make_enrichment_attempt(14, "b", 500),
    ) == [("a", 4), ("b", 4)]
    assert (
        values(TableFolder(spark, tmp_path / "state").read(monitors.FAILURES), "seq")[0]
        == 4
    )


def test_max_runtime_alone_splits_backlog_into_batches(spark, tmp_path):
    for repo_id in range(40):
        landing = write_landing_file(
            tmp_path / "landing",
            [make_search_page(repo_id, [make_search_item(repo_id)])],
        )
    options = StreamOptions(max_runtime_s=16 / spark.sparkContext.defaultParallelism)
    assert (
        ingest.stream_crawl(spark, landing, tmp_path / "catalog", options)
        .repos()
        .count()
        < 40
    )
    catalog = ingest.stream_crawl(spark, landing, tmp_path / "catalog")
    assert values(catalog.repos(), "repo_id") == list(range(40))


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_limited_run_accounts_for_entire_log_and_queue(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    folder = write_parquet(tmp_path / "catalog", REPOS, [repo(1), repo(2, stars=20)])
    log = [
        make_enrichment_attempt(1, "o/r1", body=""),
        make_enrichment_attempt(2, "o/r2", body=""),
        make_enrichment_attempt(3, "o/r2"),
    ]
    run = enrichment.enrich_catalog(
        spark, write_landing_file(tmp_path / "landing", log), folder, limit=1
    )
    assert run.report().first().asDict() == {
        "stamped": 1,
        "not_found": 0,
        "still_pending": 1,
    }
    assert values(Catalog(spark, folder).quarantine(), "seq") == [1, 2]


def test_second_refresh_parses_only_new_files(spark, tmp_path, monkeypatch):
    parsed_seqs = []
    original_decode = refresh.responses.decode
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    def decode_spy(log):
        parsed_seqs.extend(values(log, "seq"))
        return original_decode(log)

    monkeypatch.setattr(refresh.responses, "decode", decode_spy)
    first_batch = [
        make_search_page(5, [make_search_item(1, stargazers_count=50)], total=101),
        make_enrichment_attempt(6, "o/r2"),
    ]
    second_batch = [
        make_search_page(
            4, [make_search_item(1, stargazers_count=40), make_search_item(2)], page=2
        )
    ]
    for rows in (first_batch, second_batch):
        folders = (
            write_landing_file(tmp_path / "landed files", rows),
            tmp_path / "catalog",
            tmp_path / "site",
        )
        refresh.scheduled_refresh(spark, *folders, NOON)
    assert parsed_seqs == [5, 6, 4] and set(checkpoint_dir.iterdir()) == paths_before

    catalog = Catalog(spark, tmp_path / "catalog")
    stored = values(catalog.repos(), "repo_id", "stars", "eco_subscribers")
    assert stored == [(1, 50, None), (2, 0, 0)] and values(
        catalog.windows(), "fetched"
    ) == [3]
    release = json.loads((tmp_path / "site" / "current.json").read_text())["release"]
    assert (
        json.loads((tmp_path / "site" / release / "meta.json").read_text())[
            "total_repos"
        ]
        == 2
    )


def test_audit_is_preserved_by_migration_and_reflects_later_writes(spark, tmp_path):
    # The malformed JSON arrays are synthetic test data.
    enriched = {"eco_synced_at": NOON, "eco_subscribers": 1}
    rows = [
        repo(1, topics='["a"'),
        repo(2, eco_files="{", **enriched),
        repo(3, **enriched),
    ]
    folder = write_parquet(
        tmp_path / "catalog", TEXT_REPOS, [*rows, repo(4, eco_files="null", **enriched)]
    )

    def get_violations() -> list:
        violations = Catalog(spark, folder).audit().where("rule != 'name_mismatch'")
        return values(violations, "repo_id", "rule")

    assert get_violations() == [
        (1, "bad_topics"),
        (2, "bad_files"),
        (3, "health_missing"),
    ]
    maintenance.migrate_catalog(spark, folder)
    assert get_violations() == [
        (1, "bad_topics"),
        (2, "bad_files"),
        (3, "health_missing"),
    ]
    maintenance.merge_hits(
        spark,
        write_landing_file(tmp_path / "hits", [make_search_hit(1, 1)], SEARCH_HITS),
        folder,
    )
    assert (1, "bad_topics") not in get_violations()


def test_limited_enrichment_runs_parse_each_file_once(spark, tmp_path):
    def write_responses(*attempts: tuple[int, int]) -> str:
        rows = [
            make_enrichment_attempt(
                seq, f"o/r{repo_id}", body={"subscribers_count": seq}
            )
            for seq, repo_id in attempts
        ]
        return write_landing_file(tmp_path / "landing", rows)

    folder = write_parquet(
        tmp_path / "catalog",
        REPOS,
        [repo(repo_id, stars=99 - repo_id) for repo_id in range(1, 5)],
    )
    enrichment.enrich_catalog(
        spark, write_responses((5, 1), (6, 2), (7, 3)), folder, limit=1
    )
    corrupt_file(tmp_path / "landing" / "0000.parquet")
    run = enrichment.enrich_catalog(
        spark, write_responses((8, 1), (4, 2), (9, 3)), folder
    )
    assert values(run.repos, "repo_id", "eco_subscribers") == [
        (1, 5),
        (2, 6),
        (3, 9),
        (4, None),
    ]


def test_refresh_retains_only_initial_and_final_versions(spark, tmp_path):
    folder = write_parquet(tmp_path / "catalog", REPOS, [repo(1)])
    initial_catalog = maintenance.migrate_catalog(spark, folder)
    landing = write_landing_file(
        tmp_path / "landing",
        [
            make_search_page(1, [make_search_item(2)]),
            make_enrichment_attempt(2, "o/r2"),
        ],
    )
    refresh.scheduled_refresh(spark, landing, folder, tmp_path / "site", NOON)

    catalog = Catalog(spark, folder)
    assert values(initial_catalog.repos(), "repo_id") == [1]
    assert values(catalog.repos(), "repo_id", "eco_subscribers") == [(1, None), (2, 0)]
    assert values(catalog.read_all_versions(REPOS), "repo_id") == [1, 1, 2]
    assert len(list(Path(folder).glob("versions/*/*.json"))) == 2


def test_failed_commit_cleans_up_only_its_own_files(spark, tmp_path):
    def failing_step() -> dict:
        raise OSError("made-up failure")

    table = Table("state", {"id": "bigint"}, ("id",))
    state = TableFolder(spark, tmp_path)
    state.commit({table: spark.range(3)})
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(OSError, match="made-up"):
        state.commit(upsert={table: spark.range(5)}, steps=[failing_step])
    assert set(tmp_path.rglob("*")) == paths_before
    state.commit(upsert={table: spark.range(4)})
    assert values(TableFolder(spark, tmp_path).read(table), "id") == [0, 1, 2, 3]
