"""Tests for the single-file search index: Parquet reader compatibility and search scan depth."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from starcensus.jobs import deploy, search_index
from starcensus.operators.search import compute_scan_depths
from starcensus.schemas import REPOS, SAVED_SEARCHES, SEARCH_INDEX
from starcensus.sources import single_file
from tests.rows import make_df, repo, write_parquet

ROWS = [
    repo(
        key,
        full_name=f"o/r{key:04d}",
        stars=max(2000 - key, 10),
        language=("Pyrel", "Gol")[key % 2],
        topics=[f"t{key % 100}"] if key % 7 else None,
        description=str(key**20),
    )
    for key in range(6000)
]
NAMES = [row["full_name"] for row in ROWS]


@pytest.fixture(scope="module")
def served_file(cluster, tmp_path_factory) -> Path:
    """Build an index from eight parts of several row groups each. Two thirds of the rows tie on stars."""
    base_dir = tmp_path_factory.mktemp("served")
    site_dir = base_dir / "my [site] 100%"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search_index, "ROW_GROUP_BYTES", 2**14)
        deploy.serve_index(
            cluster,
            write_parquet(base_dir / "catalog", REPOS, reversed(ROWS)),
            site_dir,
        )
    return site_dir / "data" / "repos.parquet"


def test_pyarrow_and_duckdb_read_all_rows_from_single_file(served_file):
    assert [file.name for file in served_file.parent.iterdir()] == ["repos.parquet"]
    table = pq.ParquetFile(served_file).read()
    assert table.column_names == list(SEARCH_INDEX.columns)
    assert table["full_name"].to_pylist() == NAMES
    assert table["topics"].to_pylist() == [row["topics"] or [] for row in ROWS]
    duckdb_rows = duckdb.read_parquet(
        str(served_file.parents[2] / "*/data/repos.parquet")
    ).fetchall()
    assert duckdb_rows == [tuple(row.values()) for row in table.to_pylist()]


def test_row_groups_are_compressed_and_have_star_statistics(served_file):
    parquet_file = pq.ParquetFile(served_file)
    stars_index = list(SEARCH_INDEX.columns).index("stars")
    assert parquet_file.num_row_groups > 8 and parquet_file.metadata.num_rows == len(
        ROWS
    )
    for group_index in range(parquet_file.num_row_groups):
        chunk = parquet_file.metadata.row_group(group_index).column(stars_index)
        stars = parquet_file.read_row_group(group_index)["stars"].to_pylist()
        assert (chunk.statistics.max, chunk.statistics.min) == (stars[0], stars[-1])
        assert chunk.compression == "ZSTD"


def test_row_positions_are_consistent_across_partitions(spark, served_file):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", served_file.stat().st_size // 5
    )
    index = deploy.read_index_in_file_order(
        deploy.get_served_folder(session, served_file.parents[1])
    )
    rows = index.selectExpr(
        "position", "full_name", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in rows}) >= 4
    assert sorted(row[:2] for row in rows) == list(enumerate(NAMES, start=1))
    assert [row.position for row in index.where("stars = 500").collect()] == [1501]


def test_scan_depth_includes_last_result_and_trailing_ties(spark, served_file):
    filters = [
        {},
        {"lang": "Gol"},
        {"q": "o/r30"},
        {"q": "o/r0042"},
        {"q": "nowhere"},
        {},
    ]
    searches = [
        {"search_id": search_id, **criteria}
        for search_id, criteria in enumerate(filters)
    ]
    index = deploy.read_index_in_file_order(
        deploy.get_served_folder(spark, served_file.parents[1])
    )
    depths = compute_scan_depths(index, make_df(spark, SAVED_SEARCHES, searches), n=2)
    assert sorted(map(tuple, depths.collect())) == [
        (0, 6000, [2000, 1999], 2, 2),
        (1, 6000, [1999, 1997], 4, 4),
        (2, 6000, [10, 10], 3002, 6000),
        (3, 6000, [1958], 6000, 6000),
        (4, 6000, [], 6000, 6000),
        (5, 6000, [2000, 1999], 2, 2),
    ]


def test_served_file_is_replaced_atomically(spark, tmp_path, monkeypatch):
    served_path = tmp_path / "site" / "data" / "repos.parquet"
    deploy.serve_index(
        spark, write_parquet(tmp_path / "empty", REPOS, []), tmp_path / "site"
    )
    original_bytes = served_path.read_bytes()
    catalog = write_parquet(tmp_path / "catalog", REPOS, ROWS[:50])
    assert pq.read_table(served_path).shape == (0, 7)
    original_place_parts = single_file._place_parts

    def place_parts_then_fail(*args) -> None:
        original_place_parts(*args)
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(single_file, "_place_parts", place_parts_then_fail)
    with pytest.raises(OSError):
        deploy.serve_index(spark, catalog, tmp_path / "site")
    assert served_path.read_bytes() == original_bytes and list(
        served_path.parent.iterdir()
    ) == [served_path]

    def place_parts_twice(session, placements, target) -> None:
        original_place_parts(session, placements * 2, target)

    monkeypatch.setattr(single_file, "_place_parts", place_parts_twice)
    deploy.serve_index(spark, catalog, tmp_path / "site")
    assert pq.read_table(served_path)["full_name"].to_pylist() == NAMES[:50]
