"""Tests for batch jobs: outputs, reruns and recovery after an interruption."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starcensus.jobs import (
    crawl,
    decoding,
    enrichment,
    listing,
    maintenance,
    publish,
    refresh,
    search_index,
    shards,
)
from starcensus.operators.population import filter_in_scope
from starcensus.schemas import CRAWL_WINDOWS, QUARANTINE, REPOS, SEARCH_HITS
from starcensus.scope import Scope
from starcensus.sources import partitions
from starcensus.sources.catalog import Catalog
from starcensus.sources.tables import TableFolder
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    LEGACY_REPOS,
    make_enrichment_attempt,
    make_search_hit,
    make_search_item,
    write_landing_file,
    make_leaf_window,
    make_search_page,
    repo,
    write_parquet,
    values,
)

# The truncated and HTML response bodies are synthetic test data.
LOG = [
    make_enrichment_attempt(1, "o/r3", body={"subscribers_count": 3}),
    make_search_page(
        2,
        [
            make_search_item(1, stargazers_count=50),
            make_search_item(3, stargazers_count=30),
        ],
        total=101,
    ),
    make_search_page(3, [], body='{"items": ['),
    make_enrichment_attempt(4, "o/r1", body={"subscribers_count": 7}),
    make_enrichment_attempt(5, "o/r2", 503),
    make_enrichment_attempt(6, "o/r2", 429),
    make_enrichment_attempt(7, "o/r2", body="<html>"),
    make_search_page(8, [make_search_item(4)], page=2),
    make_enrichment_attempt(9, "o/r4", 404),
]


@pytest.fixture
def landing(tmp_path) -> str:
    return write_landing_file(tmp_path / "landing", LOG + LOG[1:5])


@pytest.fixture
def folder(tmp_path) -> str:
    """Create a legacy-schema catalog with two repositories pending enrichment."""
    return write_parquet(
        tmp_path / "catalog", LEGACY_REPOS, [repo(1), repo(2, stars=20)], "repos"
    )


def get_local_path(release, name: str = ".") -> Path:
    return Path(urlparse(release.path(name)).path)


def read_catalog_rows(spark, folder: str) -> list:
    catalog = Catalog(spark, folder)
    return [
        values(catalog.read(t), *t.columns) for t in (REPOS, CRAWL_WINDOWS, QUARANTINE)
    ]


def test_migration_writes_both_tables_once(spark, folder):
    catalog = maintenance.migrate_catalog(spark, folder)
    for table, row_count in ((REPOS, 2), (CRAWL_WINDOWS, 0)):
        written_df = spark.read.parquet(*catalog.read(table).inputFiles())
        assert (written_df.dtypes, written_df.count()) == (
            list(table.columns.items()),
            row_count,
        )
    assert maintenance.migrate_catalog(spark, folder).version == catalog.version


def test_listing_upserts_checkpoints_and_quarantines(spark, landing, folder):
    catalog = listing.enumerate_catalog(spark, landing, folder)
    assert values(catalog.repos(), "repo_id", "stars") == [
        (1, 50),
        (2, 20),
        (3, 30),
        (4, 0),
    ]
    assert values(catalog.windows(), "total_count", "fetched", "interior") == [
        (101, 3, False)
    ]
    assert values(catalog.quarantine(), "seq", "body") == [(3, '{"items": [')]
    rows_before = read_catalog_rows(spark, folder)
    listing.enumerate_catalog(spark, landing, folder)
    assert read_catalog_rows(spark, folder) == rows_before


def test_enrichment_leaves_failures_pending_until_resolved(
    spark, tmp_path, landing, folder
):
    assert tuple(
        enrichment.enrich_catalog(spark, landing, folder).report().first()
    ) == (1, 0, 1)
    assert values(Catalog(spark, folder).quarantine(), "seq") == [7]
    write_landing_file(
        tmp_path / "landing",
        [
            make_enrichment_attempt(10, "o/r2", 404),
            make_enrichment_attempt(11, "o/r1", 404),
        ],
    )
    assert tuple(
        enrichment.enrich_catalog(spark, landing, folder).report().first()
    ) == (1, 1, 0)
    repos = Catalog(spark, folder).repos()
    assert values(repos, "repo_id", "eco_subscribers") == [(1, 7), (2, None)]


def test_failed_enrichment_counts_toward_limit(spark, landing, folder):
    run = enrichment.enrich_catalog(spark, landing, folder, limit=1)
    assert values(run.outcomes(), "repo_id", "outcome") == [(2, "failed")]
    assert Catalog(spark, folder).repos().where("eco_synced_at IS NULL").count() == 2


def test_crawl_resumes_from_saved_progress(spark, landing, folder):
    partial_catalog = crawl.crawl_catalog(spark, landing, folder, until_seq=5)
    assert (
        partial_catalog.progress["last_seq"] == 5
        and partial_catalog.windows().isEmpty()
    )

    catalog = crawl.crawl_catalog(spark, landing, folder)
    # The enrichment response for o/r3 is dropped because it precedes the repository's insert.
    assert values(catalog.repos().where("eco_synced_at IS NOT NULL"), "repo_id") == [
        1,
        4,
    ]
    assert values(catalog.windows(), "fetched") == [3]
    assert values(catalog.quarantine(), "seq") == [3, 7]
    assert crawl.crawl_report(catalog).first().asDict() == {
        "total_repos": 4,
        "enriched": 2,
        "windows_done": 1,
        "server_errors": 1,
        "rate_limit_hits": 1,
        "retries": 2,
        "retry_wait_s": 31,
        "late_rows": 0,
    }
    assert crawl.crawl_catalog(spark, landing, folder).version == catalog.version


@pytest.mark.parametrize(
    "job", [listing.enumerate_catalog, enrichment.enrich_catalog, crawl.crawl_catalog]
)
def test_partitioning_does_not_affect_results(
    spark, tmp_path, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(partitions, "UNIT_BYTES", 512)
    for name in ("imported", "partitioned"):
        Catalog(spark, odd_dir).branch(tmp_path / name)
    partitioned = maintenance.migrate_catalog(spark, tmp_path / "partitioned")
    assert len(partitioned.repos().inputFiles()) > 1
    results = []
    for name in ("imported", "partitioned"):
        job(spark, odd_dir / "fetch_log.parquet", tmp_path / name)
        results.append(Catalog(spark, tmp_path / name).repos().collect())
    assert_same_rows(*results)


def test_decoding_quarantines_by_source(spark, tmp_path, landing):
    expected_quarantine = {
        decoding.decode_search_pages: [3],
        decoding.decode_documents: [3, 7],
    }
    for decode, expected in expected_quarantine.items():
        decode(spark, landing, tmp_path / "rejects")
        assert (
            values(TableFolder(spark, tmp_path / "rejects").read(QUARANTINE), "seq")
            == expected
        )


@pytest.mark.parametrize("unit_bytes", [128, partitions.UNIT_BYTES])
def test_hits_are_merged_incrementally(
    spark, tmp_path, folder, monkeypatch, unit_bytes
):
    monkeypatch.setattr(partitions, "UNIT_BYTES", unit_bytes)
    maintenance.merge_hits(
        spark,
        write_landing_file(
            tmp_path / "a", [make_search_hit(1, 1), make_search_hit(2, 9)], SEARCH_HITS
        ),
        folder,
    )
    second_batch = write_landing_file(
        tmp_path / "b", [make_search_hit(3, 9, stargazers_count=4)], SEARCH_HITS
    )
    assert values(
        maintenance.merge_hits(spark, second_batch, folder),
        "repo_id",
        "stars",
        "action",
    ) == [
        (1, 0, "kept"),
        (2, 20, "kept"),
        (9, 4, "updated"),
    ]
    assert Catalog(spark, folder).repos().columns == list(REPOS.columns)


def test_resume_processes_each_leaf_window_once(spark, tmp_path):
    day = date(2020, 6, 15)
    scope = Scope(max_stars=13, first_day=day, last_day=day)
    write_parquet(
        tmp_path,
        REPOS,
        [repo(repo_id, stars=10 + repo_id % 4) for repo_id in range(2400)],
    )
    folder = write_parquet(
        tmp_path, CRAWL_WINDOWS, [make_leaf_window(13, 13, (day, day))]
    )

    catalog = listing.resume_enumeration(spark, folder, scope, NOON)
    assert values(catalog.windows(), "interior", "fetched") == (
        [(False, 0)] + [(False, 600)] * 3 + [(True, None)] * 3
    )
    fetched_counts = catalog.read(listing.DRAINED).groupBy("star_min").count()
    assert values(fetched_counts, "star_min", "count") == [
        (10, 600),
        (11, 600),
        (12, 600),
    ]
    assert (
        listing.resume_enumeration(spark, folder, scope, NOON).version
        == catalog.version
    )


def test_completed_subtrees_are_stored_as_interior(spark, tmp_path):
    children = [
        make_leaf_window(10, 14, total_count=2),
        make_leaf_window(15, 19, total_count=3),
    ]
    folder = write_parquet(tmp_path, CRAWL_WINDOWS, children)
    scope = Scope(last_day=date(2026, 6, 30))
    maintenance.record_completed_subtrees(spark, folder, scope, NOON)
    interior_df = Catalog(spark, folder).windows().where("interior")
    assert values(interior_df, "star_min", "star_max", "total_count", "fetched") == [
        (10, 19, 5, None)
    ]
    assert maintenance.record_completed_subtrees(spark, folder, scope, NOON).isEmpty()


def test_published_documents(spark, tmp_path):
    enriched = dict(
        eco_synced_at=NOON, eco_subscribers=1, eco_dds=0.9, eco_files=["readme"]
    )
    rows = [
        repo(1, language="É", topics=["a"], **enriched),
        repo(2, stars=60, topics=["b", "a"]),
    ]
    as_of = datetime(2020, 7, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    release = publish.publish_site(
        spark, write_parquet(tmp_path, REPOS, rows), tmp_path / "site", as_of
    )
    site = {
        name[:-5]: json.loads(release.read_text(name)) for name in publish.DOCUMENTS
    }

    counts = {"total_repos": 2, "enriched": 1, "min_stars": 10, "max_stars": 60}
    assert site["meta"] == {"generated_at": "2020-06-30T23:00:00Z", **counts}
    defaults = {"forks": 0, "language": "", "description": "", "html_url": ""}
    assert site["top_repos"][0] == dict(
        defaults, full_name="o/r2", stars=60, topics=["b", "a"]
    )
    assert site["trends"] == [{"year": 2020, "repos": 2, "stars": 70}]
    assert [tuple(topic.values()) for topic in site["topics"]] == [
        ("a", 2, 70),
        ("b", 1, 60),
    ]
    assert site["languages"] == [{"language": "É", "repos": 1, "stars": 10}]
    coverage = site["coverage"]
    health = site["health"]
    assert coverage["bands"][-1] == {"lo": 5000, "hi": 10_000_000, "label": "5k+"}
    assert (coverage["months"][0], coverage["months"][-1]) == ("2007-01", "2020-06")
    assert [len(band) for band in coverage["cells"]] == [len(coverage["months"])] * 8
    assert coverage["cells"][2][-1] == {"repos": 1, "cov": 0}
    assert health.pop("dds_buckets")[4] == {"lo": 0.8, "hi": 1, "repos": 1}
    assert health.pop("files") == [{"kind": "readme", "present": 1, "rate": 1}]
    assert health == {"enriched_stats": 1, "scorecard_count": 0, "scorecard_avg": 0}


def test_long_lists_are_published_complete_and_ordered(cluster, tmp_path):
    kinds = [f"kind-{i:05d}" for i in range(9000)]
    rows = [
        repo(
            1, created_at=datetime(2500, 1, 1), eco_subscribers=1, eco_files=kinds[::-1]
        )
    ]
    release = publish.publish_site(
        cluster, write_parquet(tmp_path, REPOS, rows), tmp_path / "site", NOON
    )
    coverage, health = (
        json.loads(release.read_text(f"{n}.json")) for n in ("coverage", "health")
    )
    assert [entry["kind"] for entry in health["files"]] == kinds
    assert coverage["months"] == sorted(set(coverage["months"]))
    assert (
        list(map(len, [coverage["months"], *coverage["cells"]])) == [493 * 12 + 1] * 9
    )
    assert coverage["cells"][0][-1] == {"repos": 1, "cov": 0}


def test_republish_replaces_all_outputs_and_serializes_empty_lists(
    spark, tmp_path, folder
):
    publish.publish_site(spark, folder, tmp_path / "site", NOON)
    assert search_index.search_index(spark, tmp_path / "site").count() == 2
    empty_catalog_dir = write_parquet(tmp_path / "new", REPOS, [])
    release = publish.publish_site(spark, empty_catalog_dir, tmp_path / "site", NOON)
    assert search_index.search_index(spark, tmp_path / "site").isEmpty()
    for name in ("top_repos", "trends", "topics", "languages"):
        assert release.read_text(f"{name}.json") == "[]"


def test_index_is_compressed_sorted_and_evenly_partitioned(cluster, odd_dir, tmp_path):
    release = search_index.export_index(cluster, odd_dir, tmp_path)
    files = sorted(get_local_path(release, search_index.INDEX_NAME).glob("*.parquet"))
    stars_per_file = [pq.read_table(file)["stars"].to_pylist() for file in files]
    all_stars = sum(stars_per_file, [])
    assert all_stars == sorted(all_stars, reverse=True)
    assert max(map(len, stars_per_file)) < len(all_stars) / 4 < all_stars.count(10)
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_shards_can_be_read_independently(spark, odd_dir, tmp_path):
    scope = Scope(last_day=date(2026, 6, 30))
    release = shards.export_shards(spark, odd_dir, tmp_path, scope, parts=8)
    (oversized,) = shards.read_manifest(release).where("oversize").collect()
    files = list(
        get_local_path(release, f"shards/shard={oversized.shard}").glob("*.parquet")
    )
    assert len(files) > 1 and pq.read_schema(files[0]).names == list(REPOS.columns)
    assert (
        sum(pq.read_metadata(file).num_rows for file in files) == oversized.shard_rows
    )

    first_day = date(2015, 1, 1)
    last_day = date(2020, 1, 1)
    query_scope = Scope(
        min_stars=12, max_stars=25, first_day=first_day, last_day=last_day
    )
    expected = filter_in_scope(Catalog(spark, odd_dir).repos(), query_scope).select(
        *REPOS.columns
    )
    assert_same_rows(
        shards.read_range(release, query_scope).collect(), expected.collect()
    )


def test_resumed_refresh_skips_completed_stages(
    spark, tmp_path, landing, folder, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    def run_refresh(**options) -> tuple:
        folders = (landing, tmp_path / "saved", tmp_path / "site")
        restore_path = f"{folder}/repos.parquet"
        release = refresh.scheduled_refresh(
            spark, *folders, NOON, restore_repos=restore_path, **options
        )
        return tuple(publish.read_summary_metrics(release).first())

    assert run_refresh(skip_listing=True, skip_enrichment=True) == (
        2,
        0,
        10,
        20,
        0,
        0,
        30,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "store_answers", interrupt)
        run_refresh()
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "store_pages", interrupt)
        assert run_refresh() == (4, 3, 0, 50, 2, 0, 100)

    write_landing_file(
        tmp_path / "landing",
        [make_search_page(20, [make_search_item(5, stargazers_count=1)])],
    )
    assert run_refresh() == (5, 3, 0, 50, 2, 0, 101)
