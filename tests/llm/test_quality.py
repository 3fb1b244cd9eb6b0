from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from starcensus.llm import cuts, decision_list, queries
from starcensus.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from starcensus.llm.quality import assess_quality, filter_by_quality, learn_rules
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    assert_native_plan,
    make_documents,
    generate_text,
    table,
    tokenize,
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é \n\t", k=rng.randrange(400))) for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 60_000),
        *random_texts,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    result = assess_quality(make_documents(spark, rows), DecisionList())
    assert_native_plan(result)
    assert "Exchange" not in physical_plan(result)
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    assert_same_rows(result.select(*columns).collect(), expected)


def test_sequential_covering_finds_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.9) | (features["b"] > 0.6) & (features["c"] <= 0.3)
    model = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.05))
    predicted = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert (predicted == true_labels).mean() > 0.99
    assert len(model.rules) <= 4


def test_learns_twenty_rules_with_five_conditions_each():
    rng, n_rows = np.random.default_rng(0), 30_000
    true_rules = [rng.choice(40, 5, replace=False) for _ in range(20)]
    values = (rng.random((n_rows, 40)) < 0.4).astype(float)
    is_bad = np.any([values[:, rule].all(axis=1) for rule in true_rules], axis=0)
    model = learn_decision_list({str(n): values[:, n] for n in range(40)}, is_bad)
    expected = {
        frozenset(Condition(str(n), True, 0.5) for n in rule) for rule in true_rules
    }
    assert {frozenset(rule.conditions) for rule in model.rules} == expected


def test_best_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    for _ in range(50):
        values, is_bad = rng.integers(0, 12, 60).astype(float), rng.random(60) < 0.4

        def compute_gain(condition: Condition) -> float:
            covered = is_bad[condition.holds({"a": values})]
            return (
                covered.sum() * np.log2(covered.mean() / is_bad.mean())
                if covered.any()
                else 0
            )

        for gain, split in decision_list._find_best_splits("a", values, is_bad):
            candidates = (
                Condition("a", split.above, threshold)
                for threshold in np.unique(values)[:-1]
            )
            assert [gain, compute_gain(split)] == pytest.approx(
                [max(map(compute_gain, candidates))] * 2
            )


def test_distributed_best_split_matches_in_memory_search(spark, monkeypatch):
    monkeypatch.setattr(cuts, "_PARTS", 8)
    rng = np.random.default_rng(0)
    features = {
        "narrow": 1000 + rng.random(2000),
        "signed": rng.normal(size=2000),
        "tied": rng.integers(0, 5, 2000).astype(float),
    }
    narrow, signed, tied = features.values()
    schema = "narrow double, signed double, tied double, bad boolean"
    for true_labels in narrow > 1000.8, signed < -0.5, tied > 3, False:
        is_bad = true_labels ^ (rng.random(2000) < 0.2)
        df = table(spark, zip(narrow, signed, tied, is_bad), schema)
        gain, split = cuts.find_best_split(
            df.selectExpr("struct(*) AS features", "bad"), list(features)
        )
        candidates = (
            x
            for feature in features.items()
            for x in decision_list._find_best_splits(*feature, is_bad)
        )
        expected_gain, expected_split = max(candidates, key=lambda x: x[0])
        assert (
            gain == pytest.approx(expected_gain) and Condition(*split) == expected_split
        )


def test_learns_from_all_labels_with_bounded_driver_collect(spark, monkeypatch):
    collected_counts = []
    original_collect = DataFrame.collect

    def spy_collect(df):
        collected_counts.append(len(result := original_collect(df)))
        return result

    # The only low-quality documents have the highest ID hashes, so a hash-ordered sample would miss them.
    ids = spark.range(12_000).toDF("doc_id")
    bad_ids = {row.doc_id for row in ids.orderBy(F.xxhash64("doc_id").desc()).take(30)}
    is_bad = F.col("doc_id").isin(bad_ids)
    clean_text = generate_text(1, 60)
    docs = ids.withColumn(
        "text", F.when(is_bad, clean_text.upper()).otherwise(clean_text)
    )
    monkeypatch.setattr(DataFrame, "collect", spy_collect)
    monkeypatch.setattr(decision_list, "FETCHED_ROWS", 100, raising=False)
    rules = learn_rules(docs, ids.withColumn("quality", (~is_bad).cast("int")))
    assert {
        row.doc_id for row in assess_quality(docs, rules).where("NOT kept").collect()
    } == bad_ids
    assert max(collected_counts) <= 100


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(0)
    assert not learn_decision_list(
        {"a": rng.random(3000)}, rng.random(3000) < 0.2
    ).rules


def test_reports_first_matching_rule_and_preserves_input_columns(spark):
    high_caps = Condition("capital_share", True, 0.5)
    high_symbols = Condition("symbols_per_word", True, 0.5)
    rules = DecisionList((Rule((high_caps,)), Rule((high_symbols,))))
    clean_text = generate_text(1, 80)
    symbol_text = clean_text.replace(" ", "| ")
    docs = make_documents(
        spark, enumerate([clean_text, symbol_text.upper(), symbol_text, "SHORT", None])
    )
    actual = [
        (row.kept, row.rule) for row in sorted(assess_quality(docs, rules).collect())
    ]
    assert actual == [
        (True, None),
        (False, "capital_share > 0.5"),
        (False, "symbols_per_word > 0.5"),
        (False, None),
        (False, None),
    ]
    assert (
        filter_by_quality(docs, rules).collect() == docs.where("doc_id = 0").collect()
    )


def test_invalid_labels_and_empty_input_produce_empty_results(spark):
    labels = table(
        spark, [(0, 0), (0, 1), (1, None), (None, 0)], "doc_id long, quality int"
    )
    assert not learn_rules(
        make_documents(spark, [(0, generate_text(0, 60)), (1, generate_text(1, 60))]),
        labels,
    ).rules
    empty_df = make_documents(spark, [])
    assert assess_quality(empty_df, learn_rules(empty_df, labels.limit(0))).isEmpty()


def test_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs, labels.where("doc_id % 3 != 0"))
    held_out_df = assess_quality(docs, rules).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    is_correct = [
        row.kept == row.quality
        for row in held_out_df.where("NOT base_failed").collect()
    ]
    assert np.mean(is_correct) > 0.95


def test_report_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        queries.quality_verdicts(spark, sample_dir), "quality_statistics", sample_dir
    )
