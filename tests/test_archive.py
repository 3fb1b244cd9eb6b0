"""Tests that catalog and fetch log compaction retain all required data and drop the rest."""

from __future__ import annotations

import shutil

import pytest

from starcensus.jobs import archive, crawl
from starcensus.plans import catalog as catalog_queries
from starcensus.plans.registry import load_expected_sql, load_partial_sql
from starcensus.schemas import REPOS
from starcensus.sources.catalog import Catalog
from starcensus.streaming import ingest
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_enrichment_attempt,
    make_search_item,
    write_landing_file,
    make_search_page,
    repo,
    write_parquet,
    values,
)


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_chained_runs_store_only_live_rows(request, spark, data):
    data_dir = request.getfixturevalue(data)
    report_df = catalog_queries.compact_catalog(spark, str(data_dir))
    assert_matches_sql(
        report_df.drop("stored_bytes"), load_partial_sql("compact_catalog"), data_dir
    )
    assert report_df.where("stored_bytes <= 0").isEmpty()


def test_ingestion_resumes_from_copy_of_compacted_catalog(spark, tmp_path):
    catalog_dir = write_parquet(tmp_path / "catalog", REPOS, [repo(1), repo(2)])
    landing_dir = write_landing_file(
        tmp_path / "landing",
        [make_enrichment_attempt(5, "o/r1"), make_enrichment_attempt(6, "o/r2", 500)],
    )
    ingest.stream_crawl(spark, landing_dir, catalog_dir)
    paths_before = set((tmp_path / "catalog").rglob("*"))
    assert not archive.compact_catalog(
        spark, catalog_dir, tmp_path / "compact"
    ).superseded()
    assert set((tmp_path / "catalog").rglob("*")) == paths_before
    with pytest.raises(FileExistsError):
        archive.compact_catalog(spark, catalog_dir, tmp_path / "compact")

    copy_dir = shutil.copytree(tmp_path / "compact", tmp_path / "copy")
    write_landing_file(
        tmp_path / "landing",
        [
            make_search_page(3, [make_search_item(1, full_name="renamed")]),
            make_enrichment_attempt(6, "o/r2", 500),
        ],
    )
    catalog = ingest.stream_crawl(spark, landing_dir, copy_dir)
    stored_repos = values(catalog.repos(), "full_name", "eco_synced_at")
    assert stored_repos == [("o/r2", None), ("renamed", None)]
    assert crawl.crawl_report(catalog).first().server_errors == 1
    input_files = [
        file for table in catalog.tables() for file in catalog.read(table).inputFiles()
    ]
    assert all(str(copy_dir) in file for file in input_files)


def test_log_compaction_is_idempotent_and_archive_rebuilds_catalog(
    spark, odd_dir, tmp_path
):
    log_path = odd_dir / "fetch_log.parquet"
    compacted_df = archive.compact_fetch_log(
        spark, log_path, odd_dir, tmp_path / "archive"
    )
    assert 0 < compacted_df.count() < spark.read.parquet(str(log_path)).count() / 2
    recompacted_df = archive.compact_fetch_log(
        spark, tmp_path / "archive", odd_dir, tmp_path / "again"
    )
    assert_same_rows(recompacted_df.collect(), compacted_df.collect())
    assert sorted(path.name for path in tmp_path.iterdir()) == ["again", "archive"]

    Catalog(spark, odd_dir).branch(tmp_path / "catalog")
    rebuilt_df = crawl.crawl_catalog(
        spark, tmp_path / "archive", tmp_path / "catalog"
    ).repos()
    assert_matches_sql(rebuilt_df, load_expected_sql()["crawl_catalog"], odd_dir)
    with pytest.raises(FileExistsError):
        archive.compact_fetch_log(spark, log_path, odd_dir, tmp_path / "archive")
