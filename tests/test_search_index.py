"""Tests for index search: a single scan for a page with a total, early termination without one."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from starcensus.jobs import search_index
from starcensus.schemas import REPOS
from starcensus.sources.files import Folder
from starcensus.sources.versions import current_release
from tests.compare import physical_plan
from tests.rows import repo, write_parquet


@pytest.fixture(scope="module")
def index_dir(cluster, tmp_path_factory) -> str:
    """Export an index with eight part files.

    Half of the rows tie on stars and name, and the highest-ranked of those are stored last.
    """
    base_dir = tmp_path_factory.mktemp("index")
    rows = [
        repo(
            key,
            stars=1000 - key,
            language=("Pyrel", "Gol")[key % 2],
            topics=[f"t{key % 100}"],
        )
        for key in range(800)
    ]
    rows += [
        repo(-key, stars=5, full_name="o/same", forks=key) for key in range(1, 801)
    ]
    rows.append(repo(900, stars=None, description='A "rare" Phrase\n\\ 😀'))
    search_index.export_index(
        cluster, write_parquet(base_dir / "catalog", REPOS, rows), base_dir / "index"
    )
    return str(base_dir / "index")


def test_page_and_total_use_single_scan(spark, index_dir, monkeypatch):
    plans, collect = [], DataFrame.collect

    def spy_collect(df) -> list:
        plans.append(physical_plan(df))
        return collect(df)

    monkeypatch.setattr(DataFrame, "collect", spy_collect)
    page = search_index.search_index(
        spark, index_dir, language="Pyrel", limit=3
    ).collect()
    assert [(row.rank, row.stars, row.total) for row in page] == [
        (1, 1000, 400),
        (2, 998, 400),
        (3, 996, 400),
    ]
    assert "".join(plans).count("FileScan") == 1
    assert "EqualTo(language,Pyrel)" in plans[0] and "Exchange" not in plans[0]


@pytest.mark.parametrize(
    ("asked", "most_parts"),
    [
        ({"language": "Pyrel"}, 2),
        ({"topics": ["t7"], "limit": 5}, 6),
        ({"text": "same", "limit": 3}, 8),
        ({"text": "RARE"}, 8),
        ({"text": "nowhere"}, 8),
        ({"limit": 0}, 0),
    ],
    ids=str,
)
def test_first_page_matches_full_search_and_reads_only_leading_parts(
    spark, index_dir, monkeypatch, asked, most_parts
):
    parts = search_index.index_parts(current_release(spark, index_dir))
    expected = (
        search_index.search_index(spark, index_dir, **asked).drop("total").collect()
    )
    scanned_parts = set()
    read_table = Folder.read_table

    def spy_read_table(folder, table, *names):
        scanned_parts.update(names)
        return read_table(folder, table, *names)

    monkeypatch.setattr(Folder, "read_table", spy_read_table)
    assert search_index.first_page(spark, index_dir, **asked).collect() == expected
    assert len(parts) == 8 and scanned_parts <= set(parts[:most_parts])
