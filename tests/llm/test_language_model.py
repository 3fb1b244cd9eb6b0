from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from starcensus.llm import bloom, language_model
from starcensus.llm.language_model import score_documents, train_model
from starcensus.llm.queries import language_model_scores
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    make_documents,
    generate_text,
    tokenize,
)


def tokens_of(text: str | None) -> list[str]:
    return [*tokenize(text, lower=True), ""]


def build_reference_scorer(texts: list, order: int):
    """Build a scorer that applies the model's smoothing to quantized counts from exact dictionaries."""
    ngram_counts = Counter(
        tuple(tokens[stop - n : stop])
        for tokens in (["", *tokens_of(text)] for text in texts)
        for stop in range(2, len(tokens) + 1)
        for n in range(1, min(order, stop) + 1)
    )
    successor_counts = Counter(ngram[:-1] for ngram in ngram_counts)
    total = sum(count for ngram, count in ngram_counts.items() if len(ngram) == 1)

    def quantize(count: int) -> float:
        return float(bloom.estimate_counts(np.array(max(count, 0).bit_length())))

    def estimate_count(ngram: tuple) -> float:
        if len(ngram) == 1:
            return quantize(ngram_counts[ngram])
        return min(
            quantize(ngram_counts[ngram] - 1) + 1,
            max(min(estimate_count(ngram[1:]), estimate_count(ngram[:-1])), 1),
        )

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (estimate_count(ngram) + 0.5) / (
                total + 0.5 * (successor_counts[()] + 1)
            )
        context_count = max(estimate_count(ngram[:-1]), 1)
        discounted_count = estimate_count(ngram) - 1
        backoff_mass = min(
            quantize(successor_counts[ngram[:-1]] - 1) + 1,
            context_count - discounted_count,
        )
        return (
            discounted_count + backoff_mass * probability(ngram[1:])
        ) / context_count

    def score(text: str | None) -> float:
        tokens = ("", *tokens_of(text))
        stops = range(2, len(tokens) + 1)
        return sum(
            math.log10(probability(tokens[max(n - order, 0) : n])) for n in stops
        )

    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.append(rng.zipf(1.7, 49_999), 2**40)
    levels = bloom.probe(bloom.build_filter_bits(keys[:50_000], counts), keys)
    exact_levels = np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    assert (levels >= exact_levels).all()
    assert (levels > exact_levels).mean() < 0.01


def test_scores_match_reference_with_and_without_broadcast(cluster, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_TOKENS", 20)
    monkeypatch.setattr(language_model, "_BUCKET_GRAMS", 3000)
    monkeypatch.setattr(language_model, "_SLAB_BYTES", 5000)
    monkeypatch.setattr(bloom, "SHARD_KEYS", 500)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 40, 200, 300) for seed in range(50)),
    ]
    rows = [
        *enumerate([*train_texts, generate_text(99, 30_000), "NEVER seen"]),
        (None, "ka"),
        (3, "one"),
    ]
    model = train_model(make_documents(cluster, enumerate(train_texts)), order=3)
    docs = make_documents(cluster, rows)
    scored = score_documents(docs, model).collect()
    assert_same_rows(
        score_documents(docs, model, max_broadcast_bytes=0).collect(), scored
    )

    counts = Counter(token for text in train_texts for token in tokens_of(text))
    assert model.totals == (3, counts.total(), len(counts))
    assert len(scored) == len(rows)
    reference_scorer = build_reference_scorer(train_texts, 3)
    errors = []
    for row in scored:
        text = dict(rows)[row.doc_id]
        token_counts = [counts[token] for token in tokens_of(text)]
        base_score = sum(
            math.log10((count + 0.5) / model.totals.smoothed) for count in token_counts
        )
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score),
        )
        errors.append(abs(row.score - reference_scorer(text)))
    assert sum(errors) < 0.003 * -sum(row.score for row in scored)


def test_sharded_scores_are_independent_of_batch_boundaries(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_STRETCH_BITS", 3)
    monkeypatch.setattr(language_model, "useful_tasks", lambda rows: 100)
    monkeypatch.setattr(bloom, "SHARD_KEYS", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    docs = make_documents(
        session,
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n % 90, 20) for n in range(200))]),
    )
    model = train_model(docs)
    sharded = score_documents(docs, model, max_broadcast_bytes=0)
    assert_same_rows(sharded.collect(), score_documents(docs, model).collect())


def test_empty_tables(spark):
    model = train_model(make_documents(spark, []))
    for broadcast_limit in (2**20, -1):
        assert score_documents(
            make_documents(spark, []), model, broadcast_limit
        ).isEmpty()
        [row] = score_documents(
            make_documents(spark, [(1, "a b")]), model, broadcast_limit
        ).collect()
        assert row == (1, 3, 0, pytest.approx(0), pytest.approx(0), pytest.approx(1))


def test_report_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    report = language_model_scores(spark, sample_dir)
    assert_equals_sql(report, "unigram_scores", sample_dir)
    assert (
        report.where("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
