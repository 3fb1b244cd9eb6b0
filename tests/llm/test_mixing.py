from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starcensus.llm import queries
from starcensus.llm.mixing import mix_sources
from starcensus.llm.pfair import schedule
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_native_plan, table


def make_corpus(spark, source_sizes: dict):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(spark, enumerate(sources), "doc_id long, source string")


def collect_ordered_rows(mixed_df) -> list:
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def max_deviation(order: list, weights: dict) -> Fraction:
    counts, deviation = Counter(), Fraction(0)
    for slots, source in enumerate(order, 1):
        counts[source] += 1
        for name, weight in weights.items():
            deviation = max(
                deviation,
                abs(counts[name] - Fraction(slots * weight, sum(weights.values()))),
            )
    return deviation


def test_schedule_deviates_from_weights_by_less_than_one_block(spark):
    # With deadlines but no release times, the first case's highest-weight source would far exceed its share.
    cases = [[30] + [1] * 30, [1], [7, 5, 3, 2], [97, 1, 1, 1], [13, 13, 13]]
    for weights in cases:
        order = [
            row.lane for row in sorted(schedule(spark, weights, sum(weights)).collect())
        ]
        assert len(order) == sum(weights)
        assert max_deviation(order, dict(enumerate(weights))) < 1


@pytest.mark.parametrize(
    ("tickets", "span"),
    [
        ([9001, 4999, 1013, 997, 101, 53], 17),
        ([300, *range(7, 30)], 17),
        ([6_000_000, 3_999_000, 999, 1], 100),
        ([10_000, *range(1, 400)], 300),
    ],
)
def test_partitioned_schedule_matches_sequential_schedule(spark, tickets, span):
    total_weight = sum(tickets)
    counts = [0] * len(tickets)
    expected = []
    for slot in range(1700):
        released = [
            n
            for n, weight in enumerate(tickets)
            if counts[n] * total_weight // weight <= slot
        ]
        lane = min(
            released, key=lambda n: -(-(counts[n] + 1) * total_weight // tickets[n])
        )
        expected.append((slot, lane, counts[lane]))
        counts[lane] += 1
    assert sorted(schedule(spark, tickets, 1700, span).collect()) == expected


def test_long_stream_does_not_drift_from_weights(spark):
    weights = {"web": 13_331, "books": 6_668, "rare": 1}
    docs = make_corpus(spark, {"web": 50, "books": 20, "rare": 3})
    rows = collect_ordered_rows(mix_sources(docs, weights, slots=50_000))
    assert len(rows) == 50_000
    assert max_deviation([row.source for row in rows], weights) < 1
    target_weights = {row.source: row.target_weight for row in rows}
    assert target_weights == {name: weight / 20_000 for name, weight in weights.items()}


def test_includes_all_documents_and_keeps_every_prefix_proportional(cluster):
    weights = {"web": 5, "books": 3, "code": 2}
    docs = make_corpus(cluster, {"web": 400, "books": 31, "code": 7, "unwanted": 5})
    mixed_df = mix_sources(docs, weights | {"absent": 4}, block_docs=3)
    assert_native_plan(mixed_df)
    rows = collect_ordered_rows(mixed_df)
    assert {row.doc_id for row in rows} == set(range(438))
    assert all(row.source == rows[3 * row.slot].source for row in rows)
    assert max_deviation([row.source for row in rows[::3]], weights) < 1
    assert rows[-1].source == "web" and rows[-3].epoch == 0
    code_rows = [row for row in rows if row.source == "code"]
    assert [(row.doc_id, row.epoch) for row in code_rows] == [
        (code_rows[n % 7].doc_id, n // 7) for n in range(len(code_rows))
    ]
    repartitioned_result = mix_sources(
        docs.repartition(5), weights, block_docs=3, slots=20
    )
    assert collect_ordered_rows(repartitioned_result) == rows[:60]


def test_weights_many_sources_individually(cluster):
    weights = {"large": 12, "": 3, None: 2} | {
        f"site{n}": 1 + (n < 200) for n in range(383)
    }
    rows = collect_ordered_rows(
        mix_sources(
            make_corpus(cluster, {name: weight**2 for name, weight in weights.items()})
        )
    )
    assert {row.doc_id for row in rows} == set(
        range(sum(weight**2 for weight in weights.values()))
    )
    target_weights = {row.source: row.target_weight for row in rows}
    assert target_weights == pytest.approx(
        {name: weight / 600 for name, weight in weights.items()}
    )
    assert max_deviation([row.source for row in rows[:700]], weights) < 1


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "a", None),
        (2, None, "long " * 50_000),
    ]
    docs = table(spark, rows, "doc_id long, source string, text string")
    docs = docs.select(
        "*", *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "slot"])
    )
    mixed_rows = collect_ordered_rows(mix_sources(docs, {"a": 3, None: 1}))
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows)
    assert {row[name] for row in mixed_rows for name in CONFLICTING_COLUMNS} == {"mine"}
    assert [row.slot for row in mixed_rows] == [0, 1, 2, 3]


def test_handles_empty_input(spark):
    assert mix_sources(make_corpus(spark, {})).isEmpty()


def test_report_includes_all_documents_weighted_by_sqrt_of_source_size(
    spark, sample_dir
):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "source")
        .collect()
    )
    rows = collect_ordered_rows(queries.mixed_stream(spark, sample_dir))
    weights = {
        name: Fraction(n**0.5)
        for name, n in Counter(doc.source for doc in docs).items()
    }
    assert {(row.doc_id, row.source) for row in rows} == set(map(tuple, docs))
    assert max_deviation([row.source for row in rows], weights) < 1
