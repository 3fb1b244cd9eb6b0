"""Tests for keyed writes: partition pruning for small batches and join plans for large ones."""

from __future__ import annotations

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from starcensus.jobs import maintenance
from starcensus.operators import joins, queue
from starcensus.schemas import REPOS, SEARCH_HITS, Table, partition_by_serial
from starcensus.sources import partitions
from starcensus.sources.catalog import NAME_INDEX, Catalog
from starcensus.sources.tables import TableFolder, with_tombstones
from starcensus.streaming import ingest, work_queue
from starcensus.streaming.runner import StreamOptions
from tests.compare import physical_plan
from tests.rows import (
    make_enrichment_attempt,
    make_df,
    make_search_hit,
    make_search_item,
    write_landing_file,
    make_search_page,
    repo,
    make_df_from_tuples,
    write_parquet,
    values,
)

pytestmark = pytest.mark.usefixtures("small_partitions")

PAIRS = Table("pairs", {"key": "bigint", "value": "bigint"}, key=("key",))
LAYOUTS = {
    "hashed": PAIRS,
    "bucketed": replace(PAIRS, bucketed=True),
    "grouped": replace(PAIRS, partition_by=("key div 100",)),
}


def make_range_df(spark, size: int, step: int = 1):
    return spark.range(size).selectExpr(f"id * {step} AS key", "xxhash64(id) AS value")


def get_input_files(folder: TableFolder, table: Table) -> set[Path]:
    return {
        Path(unquote(urlparse(file).path)) for file in folder.read(table).inputFiles()
    }


def find_files_containing(
    files: set[Path], column: str, target_values: set
) -> set[Path]:
    return {
        file
        for file in files
        if target_values & set(pq.read_table(file)[column].to_pylist())
    }


@contextmanager
def unreadable(files: set[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that any job reading them fails."""
    backups = {file: file.read_bytes() for file in files}
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    rows = [repo(key, stars=10 + key, description=str(key**20)) for key in range(3000)]
    return maintenance.migrate_catalog(
        spark, write_parquet(tmp_path / "catalog", REPOS, rows)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_small_batch_reads_and_writes_only_matching_partitions(spark, tmp_path, layout):
    table = LAYOUTS[layout]
    folder = TableFolder(spark, tmp_path)
    keys = {3, 500, 900, 1200, 9000}
    folder.commit({table: make_range_df(spark, 20_000)})
    before = get_input_files(folder, table)
    unaffected_files = before - find_files_containing(before, "key", keys)
    assert len(before) >= 16 and len(unaffected_files) >= len(before) - 5

    batch = make_df_from_tuples(spark, table.ddl, [(key, 0) for key in keys])
    with unreadable(unaffected_files):
        folder.commit(upsert={table: batch})
        assert values(folder.lookup(table, batch.select("key")), "value") == [0] * 5
        assert values(folder.fetch(table, batch), "key") == sorted(keys)
    after = get_input_files(TableFolder(spark, tmp_path), table)
    assert unaffected_files <= after and len(after) == len(before)
    assert folder.read(table).count() == 20_000
    assert {urlparse(path).path for path in folder.superseded()} == {
        str(file.parent) for file in before - unaffected_files
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_upserts_and_deletes_match_reference_dict_as_table_grows(
    spark, tmp_path, layout
):
    table, rng, expected, file_counts = LAYOUTS[layout], random.Random(0), {}, []
    for step, size in enumerate((3, 0, 40, 3000, 5)):
        upserts = {rng.randrange(4000): rng.getrandbits(62) for _ in range(size)}
        upserts |= {None: step} if size else {}
        deletes = rng.sample(sorted(expected, key=str), len(expected) // 3) + [-1, -1]
        rows = upserts.items()
        keys = [(key,) for key in deletes]
        changes = with_tombstones(
            make_df_from_tuples(spark, table.ddl, rows),
            make_df_from_tuples(spark, "key bigint", keys),
        )
        folder = TableFolder(spark, tmp_path)
        folder.commit(upsert={table: changes})
        expected = {key: expected[key] for key in expected.keys() - deletes} | upserts
        assert sorted(
            folder.read(table).collect(), key=lambda row: row.value
        ) == sorted(expected.items(), key=lambda pair: pair[1])
        file_counts.append(len(get_input_files(folder, table)))
    assert file_counts[0] == 1 and file_counts[-1] >= 4


def test_input_of_unknown_size_is_measured_before_partitioning(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.commit(
        {PAIRS: spark.createDataFrame([(key, 0) for key in range(99)], PAIRS.ddl)}
    )
    assert len(get_input_files(folder, PAIRS)) <= 4


def test_sequential_keys_are_written_to_one_partition(spark, tmp_path):
    table = replace(PAIRS, partition_by=partition_by_serial("key"))
    folder = TableFolder(spark, tmp_path)
    folder.commit({table: make_range_df(spark, 20_000, step=10_000)})
    before = get_input_files(folder, table)
    folder.commit(
        upsert={
            table: make_range_df(spark, 500).selectExpr(
                "key + 200000000 AS key", "value"
            )
        }
    )
    assert len(before) > 8 and len(get_input_files(folder, table) - before) == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    table = replace(PAIRS, partition_by=("key < 0",))
    folder = TableFolder(session, tmp_path)
    folder.commit({table: make_range_df(session, 100_000).repartition(8)})
    files = get_input_files(folder, table)
    assert len({file.parent for file in files}) == 1 and len(files) > 3


def test_large_upsert_does_not_shuffle_catalog(cluster, catalog, monkeypatch):
    plans, write = {}, partitions.write_partitions

    def spy_write(table, num_partitions, df, path) -> None:
        plans[table.name] = physical_plan(df)
        write(table, num_partitions, df, path)

    monkeypatch.setattr(partitions, "write_partitions", spy_write)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    catalog = Catalog(cluster, catalog.folder.path())
    hits = [make_search_hit(key, key, stargazers_count=1) for key in range(2000, 3500)]
    maintenance.upsert_hits(catalog, make_df(cluster, SEARCH_HITS, hits))

    above_scan, below_scan = plans["repos"].split("Bucketed: true")
    assert "Exchange" not in above_scan and below_scan.count("Exchange") == 1
    assert values(catalog.repos(), "stars") == [1] * 1500 + list(range(10, 2010))
    files = get_input_files(catalog, REPOS)
    assert len({file.parent for file in files}) == len(files) > 4
    for file in files:
        ids = pq.read_table(file)["repo_id"].to_pylist()
        assert ids == sorted(ids)
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert not [
        table for table in cluster.catalog.listTables() if not table.isTemporary
    ]


def test_crawl_merges_into_large_import_with_bucketed_join(
    cluster, tmp_path, monkeypatch
):
    plans, write = {}, partitions.write_partitions

    def spy_write(table, num_partitions, df, path) -> None:
        plans[table.name] = physical_plan(df)
        write(table, num_partitions, df, path)

    monkeypatch.setattr(partitions, "write_partitions", spy_write)
    folder = write_parquet(
        tmp_path / "catalog", REPOS, [repo(key) for key in range(300)]
    )
    landing = write_landing_file(
        tmp_path / "landing",
        [make_search_page(1, [make_search_item(299), make_search_item(300)])],
    )
    feed = ingest.stream_catalog_changes(cluster, landing, folder)
    assert values(feed, "repo_id", "change") == [(299, "updated"), (300, "inserted")]
    assert values(Catalog(cluster, folder).repos(), "repo_id") == list(range(301))
    assert "Exchange" not in plans["repos"].split("Bucketed: true")[0]


def test_name_index_reflects_renames_and_inserts(spark, catalog):
    hits = [
        make_search_hit(1, 5, full_name="o/r6"),
        make_search_hit(2, 7),
        make_search_hit(3, -1, full_name="o/r5"),
    ]
    maintenance.upsert_hits(catalog, make_df(spark, SEARCH_HITS, hits))
    indexed = values(catalog.read(NAME_INDEX), *NAME_INDEX.key)
    assert indexed == values(catalog.repos(), *NAME_INDEX.key)
    names = make_df_from_tuples(
        spark, "full_name string", [("o/r5",), ("o/r6",), ("o/r6",), ("O/R7",)]
    )
    assert values(catalog.bearers(names), "repo_id") == [-1, 5, 6]


def test_enrichment_reads_only_matching_index_and_repo_partitions(
    spark, tmp_path, catalog
):
    all_files = get_input_files(catalog, REPOS) | get_input_files(catalog, NAME_INDEX)
    unaffected_files = all_files - find_files_containing(all_files, "repo_id", {1, 2})
    assert len(unaffected_files) >= len(all_files) - 4 > 8
    landing = write_landing_file(
        tmp_path / "landing",
        [make_enrichment_attempt(1, "o/r1"), make_enrichment_attempt(2, "o/r2", 404)],
    )
    with unreadable(unaffected_files):
        catalog = ingest.stream_enrich(spark, landing, catalog.folder.path())
    assert values(catalog.repos().where("eco_synced_at IS NOT NULL"), "repo_id") == [
        1,
        2,
    ]


def test_late_batch_and_queue_update_skip_unaffected_partitions(
    spark, tmp_path, catalog
):
    def ingest_batch(*rows: dict) -> Catalog:
        return ingest.stream_crawl(
            spark, write_landing_file(tmp_path / "landing", rows), catalog.folder.path()
        )

    all_files = get_input_files(
        ingest_batch(make_enrichment_attempt(9, "o/r2999")), REPOS
    )
    with unreadable(all_files - find_files_containing(all_files, "repo_id", {1, 2998})):
        updated_catalog = ingest_batch(
            make_search_page(1, [make_search_item(1, stargazers_count=9000)]),
            make_enrichment_attempt(2, "o/r2998"),
        )
    queued = values(updated_catalog.read(work_queue.WORK_QUEUE), "position", "repo_id")
    assert queued == values(
        queue.get_next_batch(updated_catalog.repos()), "position", "repo_id"
    )
    assert queued[:2] == [(1, 1), (2, 2997)]


def test_queue_is_refilled_when_head_is_short_or_stale(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queue, "BATCH_SIZE", 2)
    monkeypatch.setattr(work_queue, "HEAD_SIZE", 4)
    folder = write_parquet(
        tmp_path / "catalog", REPOS, [repo(key, stars=100 - key) for key in range(9)]
    )

    def ingest_and_read_queue(*rows: dict) -> list[int]:
        catalog = ingest.stream_crawl(
            spark, write_landing_file(tmp_path / "landing", rows), folder
        )
        return [
            row.repo_id for row in sorted(catalog.read(work_queue.WORK_QUEUE).collect())
        ]

    assert ingest_and_read_queue(make_enrichment_attempt(1, "o/r0")) == [1, 2]
    assert ingest_and_read_queue(
        make_search_page(2, [make_search_item(1), make_search_item(2)]),
        make_enrichment_attempt(3, "o/r3", 500),
    ) == [4, 5]
    hits_dir = write_landing_file(
        tmp_path / "hits", [make_search_hit(1, 8, stargazers_count=500)], SEARCH_HITS
    )
    maintenance.merge_hits(spark, hits_dir, folder)
    assert ingest_and_read_queue(make_enrichment_attempt(4, "unknown")) == [8, 4]


def test_stream_vacuums_only_its_own_versions(spark, tmp_path, catalog):
    root = tmp_path / "catalog"
    (root / "data" / "notes.txt").write_text("not the library's")
    existing_files = {path for path in root.rglob("*") if path.is_file()}
    for seq in range(3):
        landing = write_landing_file(
            tmp_path / "landing",
            [make_search_page(seq, [make_search_item(1, stargazers_count=seq)])],
        )
    options = StreamOptions(files_per_batch=1, retain_s=0)
    updated_catalog = ingest.stream_enumerate(spark, landing, root, options)

    assert all(path.exists() for path in existing_files)
    (original_file,) = find_files_containing(
        get_input_files(catalog, REPOS), "repo_id", {1}
    )
    assert [urlparse(path).path for path in updated_catalog.superseded()] == [
        str(original_file.parent)
    ]
    assert len(list(root.glob("versions/*/*.json"))) == 2
    reloaded_df = Catalog(spark, root).repos()
    assert reloaded_df.count() == 3000 and values(
        reloaded_df.where("repo_id = 1"), "stars"
    ) == [2]
    with pytest.raises(FileExistsError):
        catalog.commit(progress={"stale": True})
    with pytest.raises(PermissionError):
        updated_catalog.folder.remove_own("data/notes.txt")
