"""Tests for versioned folders, catalogs and scratch storage."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starcensus.schemas import CRAWL_WINDOWS, REPOS, Table
from starcensus.sources.catalog import Catalog
from starcensus.sources.landing import read_landed
from starcensus.sources.scratch import materialize, scratch_path, temporary_scratch
from starcensus.sources.tables import TableFolder
from starcensus.sources.versions import VersionedFolder, current_release, new_release
from tests.rows import (
    LEGACY_REPOS,
    make_leaf_window,
    repo,
    make_df_from_tuples,
    write_parquet,
    values,
)

PAIRS = Table("pairs", {"key": "bigint", "value": "bigint"}, key=("key",))
OTHER_TABLE = Table("other", PAIRS.columns, PAIRS.key)


def make_pairs_df(spark, *rows):
    return make_df_from_tuples(spark, PAIRS.ddl, rows)


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.commit({PAIRS: make_pairs_df(spark, (1, 1))}, progress={"step": 1})
    failing_df = spark.range(1).selectExpr(
        "id AS key", "bigint(raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        folder.commit(
            {PAIRS: make_pairs_df(spark, (1, 2)), OTHER_TABLE: failing_df},
            progress={"step": 2},
        )
    reopened = TableFolder(spark, tmp_path)
    assert (
        values(reopened.read(PAIRS), "value") == [1]
        and reopened.read(OTHER_TABLE).isEmpty()
    )
    assert reopened.progress == {"step": 1}


def test_conflicting_commit_is_rejected_and_reader_keeps_snapshot(spark, tmp_path):
    TableFolder(spark, tmp_path).commit({PAIRS: make_pairs_df(spark, (1, 1))})
    first = TableFolder(spark, tmp_path)
    second = TableFolder(spark, tmp_path)
    first.commit({PAIRS: make_pairs_df(spark, (1, 2))})
    assert values(second.read(PAIRS), "value") == [1]
    with pytest.raises(FileExistsError):
        second.commit({PAIRS: make_pairs_df(spark, (1, 3))})
    assert values(TableFolder(spark, tmp_path).read(PAIRS), "value") == [2]


def test_upsert_on_branch_does_not_modify_origin(spark, tmp_path):
    origin = TableFolder(spark, tmp_path / "origin")
    origin.commit({PAIRS: make_pairs_df(spark, (1, 1), (2, 2))})
    origin.branch(tmp_path / "branch")
    branch = TableFolder(spark, tmp_path / "branch")
    branch.commit(upsert={PAIRS: make_pairs_df(spark, (1, 5))})
    assert values(branch.read(PAIRS), "value") == [2, 5]
    assert values(TableFolder(spark, tmp_path / "origin").read(PAIRS), "value") == [
        1,
        2,
    ]


@pytest.mark.parametrize("table", [PAIRS, replace(PAIRS, bucketed=True)])
def test_folder_name_is_not_treated_as_glob(spark, tmp_path, table):
    folder = TableFolder(spark, tmp_path / "Jo's 100% tables [1]*")
    folder.commit({table: make_pairs_df(spark, (1, 1))})
    folder.commit(upsert={table: make_pairs_df(spark, (2, 2))})
    assert values(folder.read(table), "value") == [1, 2]


def test_versioned_folder_opens_latest_version(spark, tmp_path):
    versions = VersionedFolder(spark, tmp_path)
    versions.number = 998
    for note in ("999th", "1000th"):
        versions.commit({"note": note})
    (
        tmp_path / "versions" / "0000002"
    ).mkdir()  # Simulate a directory left by an interrupted commit
    reopened = VersionedFolder(spark, tmp_path)
    assert (reopened.number, reopened.manifest) == (1000, {"note": "1000th"})


def test_release_is_visible_only_when_complete(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current_release(spark, tmp_path)
    with new_release(spark, tmp_path) as release:
        release.write_text("note", "first – complete")
    with pytest.raises(KeyboardInterrupt), new_release(spark, tmp_path) as release:
        release.write_text("note", "second")
        raise KeyboardInterrupt
    assert current_release(spark, tmp_path).read_text("note") == "first – complete"


def test_legacy_catalog_is_read_with_current_schema(spark, tmp_path):
    legacy_windows = Table(
        "crawl_windows", dict(list(CRAWL_WINDOWS.columns.items())[:-1])
    )
    write_parquet(
        tmp_path, LEGACY_REPOS, [repo(1, topics='["a",null]', description="")], "repos"
    )
    catalog = Catalog(
        spark, write_parquet(tmp_path, legacy_windows, [make_leaf_window(10, 19)])
    )
    assert catalog.repos().dtypes == list(REPOS.columns.items())
    assert values(catalog.repos(), "topics", "description", "eco_dds") == [
        (["a", ""], "", None)
    ]
    assert values(catalog.windows(), "interior") == [False]
    assert catalog.sql("SELECT count(*) FROM repos, crawl_windows").first()[0] == 1


def test_catalog_rejects_incompatible_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="repo_id"):
        Catalog(spark, write_parquet(tmp_path, PAIRS, [], "repos")).repos()


def test_read_landed_supports_json_lines(spark, tmp_path):
    record = {
        "seq": 1,
        "fetched_at": "2026-03-08T02:30:00",
        "body": '{"language": "Pyrel"}',
    }
    (tmp_path / "log.json").write_text(json.dumps(record))
    row = read_landed(spark, tmp_path, file_format="json").first()
    assert (row.seq, row.fetched_at.isoformat(), row.body) == tuple(record.values())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_scratch_removes_its_own_tables_only(spark):
    retained_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        temp_files = materialize(spark.range(1)).inputFiles()
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert retained_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
