"""Tests for append-only history: a late row reads only its key's pages, avoiding a full scan."""

from __future__ import annotations

from starcensus.schemas import SEARCH_HITS
from starcensus.sources import ledger
from starcensus.sources.files import Folder
from starcensus.sources.tables import TableFolder
from starcensus.streaming import sightings
from starcensus.streaming.sightings import CROSSINGS, READINGS
from tests.rows import make_search_hit, write_landing_file, make_df_from_tuples, values


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_pushdown_prunes_pages_without_changing_results(
    spark, tmp_path, monkeypatch
):
    history = ledger.Ledger(Folder(spark, tmp_path), READINGS, sorted_by="repo_id")
    keys = make_df_from_tuples(spark, "repo_id bigint", [(7,), (7,), (90_001,), (-1,)])
    assert history.lookup(keys).isEmpty()
    history.append(
        spark.range(10**6).selectExpr(
            "id AS hit_id",
            "id % 100000 AS repo_id",
            "10 AS stars",
            "date_add(DATE '2026-07-11', int(id div 500000)) AS fetched_at",
        )
    )
    expected = sorted(
        key + offset for key in (7, 90_001) for offset in range(0, 10**6, 10**5)
    )
    assert values(history.lookup(keys), "hit_id") == expected
    assert count_scanned_rows(history.lookup(keys)) < 10**5
    monkeypatch.setattr(ledger, "MAX_PUSHED_KEYS", 2)
    assert values(history.lookup(keys), "hit_id") == expected


def test_crossings_are_rewritten_only_from_late_reading_onward(
    spark, tmp_path, monkeypatch
):
    def run_batch(*readings: tuple[int, int]):
        hits = [
            make_search_hit(hit_id, 1, stargazers_count=stars)
            for hit_id, stars in readings
        ]
        landing = write_landing_file(tmp_path / "hits", hits, SEARCH_HITS)
        return sightings.stream_band_crossings(spark, landing, tmp_path / "state")

    run_batch((1, 10), (2, 20), (4, 50), (5, 100))
    upserted_rows = []
    original_commit = TableFolder.commit

    def commit_spy(folder, upsert) -> None:
        upserted_rows.extend(values(upsert[CROSSINGS], "hit_id", "withdrawn"))
        original_commit(folder, upsert=upsert)

    monkeypatch.setattr(TableFolder, "commit", commit_spy)
    crossings = values(run_batch((3, 55)), "hit_id", "from_band", "to_band")
    assert crossings == [(2, 10, 20), (3, 20, 50), (5, 50, 100)]
    assert upserted_rows == [(3, False), (4, True), (5, False)]
