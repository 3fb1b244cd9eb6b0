"""Tests for deploying a release under stable file names."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcensus.jobs import deploy, publish, refresh
from starcensus.plans import site
from starcensus.schemas import CRAWL_WINDOWS, REPOS
from starcensus.sources.files import Folder
from tests.rows import (
    NOON,
    LEGACY_REPOS,
    make_search_item,
    write_landing_file,
    make_search_page,
    repo,
    write_parquet,
)


def iter_leaves(value: object, path: str = "") -> Iterator[tuple]:
    if isinstance(value, (dict, list)):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves(child, f"{path}/{key}")
    elif value is not None:
        yield (
            (path, value, None)
            if isinstance(value, str)
            else (path, None, float(value))
        )


def read_served_files(data_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in data_dir.glob("[!.]*")
        if file.is_file()
    }


def test_deploy_replaces_only_managed_files_and_none_on_failure(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "my site" / "data"
    data_dir.mkdir(parents=True)
    (data_dir / "logo.svg").write_text("<svg/>")
    (data_dir / "meta.json").write_text("{}")
    catalog_dir = write_parquet(
        tmp_path / "catalog", REPOS, [repo(1, description='"é"\n', topics=["", "a"])]
    )
    landing_dir = write_landing_file(
        tmp_path / "landing",
        [make_search_page(1, [make_search_item(2, stargazers_count=30)])],
    )
    refresh.scheduled_refresh(
        spark, landing_dir, catalog_dir, data_dir.parent, NOON, deploy=True
    )

    files = read_served_files(data_dir)
    assert set(files) == {*publish.DOCUMENTS, "repos.parquet", "logo.svg"}
    assert pq.read_table(data_dir / "repos.parquet")["full_name"].to_pylist() == [
        "o/r2",
        "o/r1",
    ]
    expected = {
        (name, *leaf)
        for name in publish.DOCUMENTS
        for leaf in iter_leaves(json.loads(files[name]))
    }
    actual = deploy.read_served_values(
        deploy.get_served_folder(spark, data_dir.parent)
    ).collect()
    assert set(map(tuple, actual)) == expected | {("repos.parquet", "/rows", None, 2.0)}

    def fail_write(*_) -> None:
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(publish, "write_index", fail_write)
    with pytest.raises(OSError):
        deploy.deploy_site(spark, catalog_dir, data_dir.parent, NOON.replace(year=2027))
    assert read_served_files(data_dir) == files


def test_deploy_to_unmounted_site_writes_part_files_and_manifest(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "mounted_path", lambda *_: None)
    catalog_dir = write_parquet(
        tmp_path / "catalog", REPOS, [repo(1), repo(2, stars=30)]
    )
    data_dir = tmp_path / "site" / "data"
    deploy.deploy_site(spark, catalog_dir, data_dir.parent, NOON)
    part_paths = pq.read_table(data_dir / "repos.parquet")["path"].to_pylist()
    indexed_names = [
        row["full_name"]
        for path in part_paths
        for row in pq.read_table(data_dir / path).to_pylist()
    ]
    assert indexed_names == ["o/r2", "o/r1"]
    assert (
        deploy.read_served_index(
            deploy.get_served_folder(spark, data_dir.parent)
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="mount it"):
        deploy.serve_index(spark, catalog_dir, data_dir.parent)


def test_deploy_reports_old_and_new_values(spark, tmp_path):
    write_parquet(tmp_path, LEGACY_REPOS, [repo(1, stars=70)])
    write_parquet(tmp_path, CRAWL_WINDOWS, [])
    rows = site.deploy_site(spark, write_parquet(tmp_path, REPOS, [])).collect()
    values_by_key = {row[:2]: row[2:] for row in rows}
    assert len(values_by_key) == len(rows)
    assert values_by_key["repos.parquet", "/rows"] == (None, None, 1, 0)
    assert values_by_key["meta.json", "/max_stars"] == (None, None, 70, 0)
    assert values_by_key["top_repos.json", "/0/language"] == ("", None, None, None)
    assert values_by_key["coverage.json", "/months/0"] == (
        "2007-01",
        "2007-01",
        None,
        None,
    )
