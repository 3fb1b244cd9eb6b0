"""Compare ranked search with brute-force scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starcensus.llm import lexical_search, queries
from starcensus.llm.range_maximum import DOC_BITS, TopKHits, PostingLists, search_shard
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    make_documents,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)

    def score(query_terms: list[str], counts: Counter) -> int:
        length_norm = 75 + 25 * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in query_terms
        )

    expected = []
    for item_id, text in set(items):
        scored = [
            (doc_id, score(terms(text), counts)) for doc_id, counts in doc_term_counts
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        expected += [
            (item_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1) if hit[1]
        ]
    return expected


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_rankings_match_brute_force(cluster, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 9000)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(lexical_search, "_POSTINGS_AT_ONCE", 200)
    duplicate = generate_text(5, 30)
    docs = [(n * 37 % 301 - 9, generate_text(n, 1 + n % 60)) for n in range(300)]
    docs += [(1000 - n, duplicate) for n in range(40)] + [
        (None, duplicate),
        (2**63 - 1, duplicate),
        (961, duplicate),
    ]
    docs += [(2000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (3000, "Lo,MI_" * 70_000)
    ]
    items = [(n, generate_text(n, 1 + n)) for n in range(25)] + [
        (None, duplicate),
        (3, generate_text(3, 4)),
        (3, "lo"),
    ]
    items += [
        (100 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "é ONE-one", "unheard"])
    ]
    result = lexical_search.search(
        make_documents(cluster, docs), table(cluster, items, ITEMS_SCHEMA), k
    )
    assert_same_rows(result.collect(), brute_force_search(docs, items, k))


def test_search_waves_prune_hits_without_changing_results(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.files.openCostInBytes", "128m"
    )  # Force one task per file
    duplicate = generate_text(5, 30)
    k = 3
    n_files = 96
    docs = [(n, generate_text(n, 30) if n % 3 else duplicate) for n in range(1500)] + [
        (None, duplicate),
        (0, duplicate),
    ]
    docs += [(None, "seldom")] * 9 + [(7, "once")]
    items = [(n, generate_text(n, 12)) for n in range(9)] + [
        (10, duplicate),
        (11, "seldom"),
        (12, "once"),
    ]
    index = lexical_search.build_index(
        make_documents(session, docs).repartition(n_files)
    )
    observations = []
    top_per_group = lexical_search.top_per_group

    def spy_top_per_group(hits, *args):
        observations.append(Observation())
        return top_per_group(
            hits.observe(observations[-1], F.count("*").alias("n")), *args
        )

    monkeypatch.setattr(lexical_search, "scan_tasks", lambda _: 256)
    monkeypatch.setattr(lexical_search, "top_per_group", spy_top_per_group)
    result = lexical_search.search_index(index, table(session, items, ITEMS_SCHEMA), k)
    assert_same_rows(result.collect(), brute_force_search(docs, items, k))
    assert (
        len(observations) == 3
        and observations[-1].get["n"] < n_files * k * len(items) / 2
    )
    assert (
        sum(
            wave.rdd.getNumPartitions()
            for wave in lexical_search._split_index_into_waves(index)
        )
        == n_files
    )


def test_external_threshold_prunes_shard_without_scoring():
    docs = np.arange(100)
    query_terms = (np.array([0]), np.array([0]), np.array([3]))
    postings = PostingLists(np.array([len(docs)]), docs, np.full(len(docs), 5))
    for last_id, expected_ids in ((-1, []), (1, [0, 1])):
        top_k = TopKHits(1, 10)
        top_k.set_bars(np.array([0]), np.array([15]), np.array([last_id]))
        n_scored = search_shard(
            postings, docs, np.zeros(len(docs), bool), query_terms, top_k
        )
        assert top_k.hits.doc_id.tolist() == expected_ids and bool(n_scored) == bool(
            expected_ids
        )


def test_persisted_index_can_be_reloaded_and_searched(spark, tmp_path):
    docs = [(n, generate_text(n, 20)) for n in range(5000)]
    items = [(1, generate_text(77, 9))]
    lexical_search.build_index(
        make_documents(spark, docs).coalesce(1), str(tmp_path / "index")
    )
    index = lexical_search.read_index(spark, str(tmp_path / "index"))
    result = lexical_search.search_index(index, table(spark, items, ITEMS_SCHEMA), 5)
    assert_same_rows(result.collect(), brute_force_search(docs, items, 5))


def test_incremental_indexes_rank_like_single_combined_index(spark, tmp_path):
    old_docs = [(n, generate_text(n, 20)) for n in range(200)]
    new_docs = (
        [(-n, generate_text(n, 20 + n, vocabulary=50)) for n in range(1, 90)]
        + old_docs[:9]
        + [(None, None)]
    )
    paths = [str(tmp_path / "old"), str(tmp_path / "new")]
    items = [(1, generate_text(3, 9)), (2, "lo mi")]
    for docs, path in zip((old_docs, new_docs), paths):
        lexical_search.build_index(make_documents(spark, docs), path)
    index = lexical_search.read_index(spark, *paths)
    result = lexical_search.search_index(index, table(spark, items, ITEMS_SCHEMA), 30)
    assert_same_rows(
        result.collect(), brute_force_search(old_docs + new_docs, items, 30)
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?!")], [(1, "a")])],
)
def test_no_matches_returns_empty_result(spark, docs, items):
    result = lexical_search.search(
        make_documents(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert result.columns == ["item_id", "rank", "doc_id", "score"] and result.isEmpty()


def test_sparse_table_range_maximum_matches_brute_force():
    sizes = np.array([1, 37, 2, 64])
    impacts = np.random.default_rng(0).integers(0, 10**6, sizes.sum())
    postings = PostingLists(
        sizes, np.concatenate([np.arange(size) for size in sizes]), impacts
    )
    for start, stop in zip(postings.offsets, postings.offsets[1:]):
        spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
        maxima = postings.maximum(*np.array(spans).T) >> DOC_BITS
        assert maxima.tolist() == [impacts[a:b].max() for a, b in spans]


@pytest.mark.parametrize("spread", [1, 10**6])
def test_score_bounds_prune_most_documents_even_with_ties(spread):
    docs = np.arange(4000)
    impacts = np.random.default_rng(1).integers(1, spread + 1, len(docs))
    postings = PostingLists(np.array([len(docs)]), docs, impacts)
    top_k = TopKHits(1, 10)
    query_terms = np.array([0]), np.array([0]), np.array([3])
    assert (
        search_shard(postings, docs, np.zeros(len(docs), bool), query_terms, top_k)
        < 100
    )
    assert (
        top_k.hits.doc_id.tolist() == np.argsort(-impacts, kind="stable")[:10].tolist()
    )


def test_report_matches_sql(spark, sample_dir):
    report = queries.benchmark_neighbours(spark, str(sample_dir))
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_equals_sql(report, "benchmark_neighbours", sample_dir)
