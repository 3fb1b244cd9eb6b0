"""Test the factorization machine against its definition and the classifier on held-out labels."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcensus.llm import quality_classifier, queries
from starcensus.llm.factorization import FactorizationMachine, SparseRows
from starcensus.llm.quality_classifier import (
    load_model,
    save_model,
    score_quality,
    evaluate_thresholds,
    train_classifier,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def example() -> tuple[FactorizationMachine, SparseRows]:
    rng = np.random.default_rng(0)
    rows = SparseRows(
        np.array([0, 1, 5, 12]), rng.integers(0, 9, 12), rng.normal(size=12)
    )
    return FactorizationMachine(0.3, rng.normal(size=(4, 9))), rows


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_text(n, 60)
            if n % 3
            else generate_text(n, 60).upper().replace(" ", "!! ")
        )
        for n in range(90)
    ]
    labels = table(spark, [(n, int(n % 3 > 0)) for n in range(90)], LABELS_SCHEMA)
    return train_classifier(make_documents(spark, enumerate(texts)), labels)


def test_logits_match_explicit_pairwise_interactions(example):
    fm, rows = example
    for row_index, logit in enumerate(fm.logits(rows)[0]):
        _, indices, values = rows.take(np.array([row_index]))
        vectors = fm.table[1:, indices].T * values[:, None]
        interactions = sum(left @ right for left, right in combinations(vectors, 2))
        assert logit == pytest.approx(
            fm.bias + fm.table[0, indices] @ values + interactions
        )


def test_gradient_matches_finite_differences(example):
    (fm, rows), labels = example, np.array([1.0, 0.0, 1.0])
    for index, gradient in np.ndenumerate(fm.gradient(rows, labels)):
        perturbed = fm.table.copy()
        perturbed[index] += 1e-6
        loss_delta = FactorizationMachine(fm.bias, perturbed).loss(
            rows, labels
        ) - fm.loss(rows, labels)
        assert gradient == pytest.approx(loss_delta / 1e-6, abs=1e-4)


def test_feature_interactions_outperform_linear_model(spark):
    # Each word has a positive label in one section and a negative label in the other.
    rows = [
        (n, ("brace", "verse")[n % 2], ("code", "poems")[n // 2 % 2])
        for n in range(400)
    ]
    docs = table(spark, rows, "doc_id long, text string, section string")
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(400)}
    labels = table(spark, list(true_labels.items())[:300], LABELS_SCHEMA)

    def compute_accuracy(rank: int) -> float:
        model = train_classifier(docs, labels, ["section"], rank=rank)
        scores = score_quality(docs.where("doc_id >= 300"), model).collect()
        return np.mean(
            [(score > 0.5) == true_labels[doc_id] for doc_id, score in scores]
        )

    assert compute_accuracy(rank=4) == 1 and compute_accuracy(rank=0) <= 0.75


def test_duplicate_doc_id_produces_one_training_example(cluster, monkeypatch):
    training_labels = []
    monkeypatch.setattr(
        quality_classifier,
        "fit",
        lambda _, labels, *args: training_labels.extend(labels),
    )
    docs = make_documents(
        cluster, [(n if n < 20 else 0, generate_text(n, 10)) for n in range(600)]
    )
    train_classifier(
        docs, table(cluster, [(n, int(n == 0)) for n in range(20)], LABELS_SCHEMA)
    )
    assert sorted(training_labels) == [0] * 19 + [1]


def test_threshold_metrics_match_brute_force(spark):
    score_rows = [(n % 70, n / 100) for n in range(101)] + [
        (1, 0.289),
        (None, 0.5),
        (2, 0.02),
    ]
    true_labels = {n: int(n % 3 > 0) for n in range(25)}
    labels = table(
        spark,
        [*true_labels.items(), (1, 1), (30, 0), (30, 1), (None, 1), (31, 7)],
        LABELS_SCHEMA,
    )
    scores = table(spark, [*score_rows, (3, None)], "doc_id long, score double")
    expected = []
    for threshold in (step / 100 for step in range(101)):
        selected_ids = [doc_id for doc_id, score in score_rows if score >= threshold]
        selected_labels = [
            true_labels[doc_id] for doc_id in selected_ids if doc_id in true_labels
        ]
        precision = (
            sum(selected_labels) / len(selected_labels) if selected_labels else None
        )
        recall = sum(selected_labels) / sum(
            true_labels.get(doc_id, 0) for doc_id, _ in score_rows
        )
        expected.append(
            (
                threshold,
                len(selected_ids),
                len(selected_ids) / len(score_rows),
                precision,
                recall,
            )
        )
    conflicting_columns_df = scores.withColumns(
        {"step": F.lit("mine"), "label": F.lit("mine")}
    )
    assert (
        sorted(evaluate_thresholds(conflicting_columns_df, labels).collect())
        == expected
    )
    empty_input_metrics = evaluate_thresholds(
        scores.limit(0), labels, steps=1
    ).collect()
    assert sorted(empty_input_metrics) == [
        (0, 0, None, None, None),
        (1, 0, None, None, None),
    ]


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    long_text = generate_text(1, 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " LOUD!!" * 300_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    coalesced = score_quality(make_documents(spark, rows).coalesce(1), model).collect()
    repartitioned = dict(
        score_quality(make_documents(spark, rows).repartition(16), model).collect()
    )
    assert len(coalesced) == len(rows)
    assert all(
        0 <= score <= 1 and score == repartitioned[doc_id]
        for doc_id, score in coalesced
    )
    assert (
        repartitioned[0] == repartitioned[1]
        and repartitioned[None] == repartitioned[3]
        and repartitioned[7] > repartitioned[8]
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("metadata", [(), ("lane", "size")])
def test_save_load_round_trip_preserves_scores(
    spark, model, tmp_path, monkeypatch, metadata
):
    model, path = model._replace(metadata=metadata), str(tmp_path / "model")
    docs = make_documents(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 80), generate_text(2, 80).upper()]
        ),
    )
    save_model(spark, model, path)
    before, after = (
        score_quality(docs, m).collect() for m in (model, load_model(spark, path))
    )
    assert sorted(before) == sorted(after)
    monkeypatch.setattr(quality_classifier, "_LAYOUT", "other features")
    with pytest.raises(ValueError, match="train it again"):
        load_model(spark, path)


def test_training_ignores_invalid_labels(spark):
    docs = make_documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    labels = table(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (9, 1)], LABELS_SCHEMA
    )
    scored_df = score_quality(docs, train_classifier(docs, labels))
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_training_sample_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        quality_classifier, "fit", lambda rows, *_: samples.append(rows)
    )
    docs = make_documents(
        spark, [(n % 50, generate_text(n % 50, 30)) for n in range(100)]
    )
    labels = table(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    train_classifier(docs, labels, max_labelled=20)
    train_classifier(docs.repartition(5), labels.repartition(3), max_labelled=20)
    train_classifier(docs, labels, max_entries=500)
    assert len(samples[0].offsets) == 21 and all(
        map(np.array_equal, samples[0], samples[1])
    )
    assert 400 < len(samples[2].index) <= 500


def test_held_out_accuracy(spark, samples):
    data_dir = str(samples / "sf0.1")
    report = queries.quality_scores(spark, data_dir)
    held_out_df = report.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).where("held_out")
    is_correct = F.expr("int(predicted = quality)")
    accuracy, positive_rate = held_out_df.agg(
        F.avg(is_correct), F.avg("quality")
    ).first()
    assert accuracy > 0.93 and accuracy > positive_rate + 0.06


def test_held_out_labels_language_and_source_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.drop("lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    baseline, modified = (
        queries.quality_scores(spark, path).collect() for path in (sample_dir, tmp_path)
    )
    assert sorted(baseline) == sorted(modified) and len(baseline) == docs.count()
