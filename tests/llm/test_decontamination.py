from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcensus.llm import decontamination, queries
from starcensus.llm.decontamination import (
    ContaminationConfig,
    lcs_length,
    drop_contaminated,
    find_contamination,
)
from starcensus.llm.latent import ROWS_SCHEMA, randomized_svd
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (rng.choices(range(4), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(text) + 1)
        for pattern_token in pattern:
            prev_row, row = row, [0]
            for j, text_token in enumerate(text):
                row.append(
                    prev_row[j] + 1
                    if pattern_token == text_token
                    else max(prev_row[j + 1], row[j])
                )
        assert lcs_length(pattern, text) == row[-1]


def test_randomized_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 6)) * [9, 7, 5, 4, 3, 2] @ rng.normal(size=(6, 60))
    matrix += rng.normal(size=matrix.shape) / 10
    terms = np.arange(10, 130, 2)
    rows = table(
        spark, [([*terms, 11], [*row, 99]) for row in matrix], ROWS_SCHEMA
    ).repartition(3)
    values, vectors = randomized_svd(rows, terms, 6)
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_values[:6], rel=1e-3)
    assert np.abs(exact_vectors[:6] @ vectors).diagonal() == pytest.approx(1, abs=1e-3)


def test_recall_against_brute_force_alignment(cluster, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60_000)
    rng = random.Random(0)
    items = [
        generate_text(-n, rng.randint(12, 64), 10**6).split() for n in range(1, 301)
    ]
    texts = []
    for n in range(600):
        mutation_rate = rng.choice([0, 0.1, 0.25])
        leaked_words = [
            f"new{n}" if rng.random() < mutation_rate else word
            for word in items[n // 2]
        ]
        filler = generate_text(n + 1000, rng.randrange(200), 10**6).split()
        offset = rng.randint(0, len(filler))
        texts.append(filler[:offset] + leaked_words * (n % 2) + filler[offset:])
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if lcs_length(item, words) >= 0.7 * len(item)
    }
    docs = make_documents(cluster, enumerate(map(" ".join, texts)))
    benchmark = table(cluster, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark, ContaminationConfig(rank=64)).collect()
    actual = {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    assert len(actual & expected) >= 0.97 * len(expected) > 250
    assert all(doc_id == 2 * item_id + 1 for doc_id, item_id in actual)


def test_paraphrased_question_is_flagged_only_with_its_answer(spark):
    # The question and its answer are synthetic.
    question = "Which river flows through the old harbour town of Velmora before it meets the sea?"
    paraphrase = "Name the river that runs through Velmora, an old harbour town, before it meets salt"
    long_item = generate_text(7, 300, 10**6)
    benchmark = table(
        spark,
        [
            (1, question, "The Ösk"),
            (2, long_item, None),
            (3, None, "x"),
            (4, "the sea", None),
        ]
        * 2,
        f"{ITEMS_SCHEMA}, answer string",
    )
    texts = [
        f"{paraphrase} «THE ÖSK»",
        f"{paraphrase} Nobody knows.",
        f"{generate_text(1, 100_000)} {question.upper()}",
        " ".join(long_item.split()[100:220]),
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, question), (0, texts[0])]
    docs = make_documents(spark, rows)
    result = find_contamination(docs, benchmark)
    assert result.count() == len(rows)
    assert_same_rows(
        result.where("contaminated")
        .select("doc_id", "item_ids", "answer_found")
        .collect(),
        [
            (0, [1], True),
            (0, [1], True),
            (2, [1], False),
            (3, [2], True),
            (None, [1], False),
        ],
    )


@pytest.mark.parametrize(
    "search", [ContaminationConfig(), ContaminationConfig(min_cosine=100)]
)
def test_ngram_match_is_flagged_regardless_of_cosine_similarity(spark, search):
    item = generate_text(1, 59, 10**6).split()
    long_item = generate_text(2, 300, 10**6).split()
    excerpts = [item[:35], item[20:28], item[-8:], long_item[60:68], item[20:27]]
    texts = [
        f"{generate_text(n, 45)} {' '.join(excerpt)} {generate_text(-n, 45)}"
        for n, excerpt in enumerate(excerpts)
    ]
    ngram_halves = [" ".join(item[:4]), " ".join(item[4:8])]
    docs = make_documents(spark, enumerate([*texts, *ngram_halves])).coalesce(1)
    benchmark = table(spark, enumerate(map(" ".join, [item, long_item])), ITEMS_SCHEMA)
    flagged = sorted(
        find_contamination(docs, benchmark, search).where("contaminated").collect()
    )
    assert [(row.doc_id, row.item_ids) for row in flagged] == [
        (0, [0]),
        (1, [0]),
        (2, [0]),
        (3, [1]),
    ]
    assert [row.answer_found for row in flagged[:3]] == [False, False, True]
    assert 35 / 59 <= flagged[0].overlap < search.min_overlap


def test_short_items_require_exact_match_and_phrase_tolerance_is_configurable(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    # The questions and their answers are synthetic.
    cjk_question = "哪一条河流在入海之前穿过维尔莫拉的老港口"
    items = [
        (1, "Who founded Velmora's harbour?", "Ada Ösk"),
        (2, cjk_question, "奥斯克河"),
        (3, "Name Velmora's tallest tower", None),
        (4, "the sea", None),
        (5, "Velmora?", "a port"),
    ]
    texts = [
        f"{generate_text(0, 50)} WHO founded Velmora's harbour? It was Ada Ösk.",
        "Who founded Velmora's harbour? Nobody by the sea knows.",
        "Who really founded Velmora's harbour? Ada Ösk.",
        f"老师问{cjk_question}呢",
        f"老师问{cjk_question[:-1]}呢",
        "name velmora s tallest tower",
        "Velmora is a port.",
    ]
    benchmark = table(spark, items, f"{ITEMS_SCHEMA}, answer string")
    docs = make_documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    result = find_contamination(docs, benchmark)
    assert_same_rows(
        result.where("contaminated")
        .select("doc_id", "item_ids", "answer_found")
        .collect(),
        [(0, [1], True), (3, [2], False), (5, [3], False), (6, [5], True)],
    )
    assert result.where("doc_id = 1").first().matches == [
        (n, "phrase") for n in (1, 4, 5)
    ]
    strict_result = drop_contaminated(
        docs, benchmark.where("item_id = 4"), ContaminationConfig(tolerated=())
    )
    assert (
        docs.exceptAll(strict_result).first().doc_id == 1
        and strict_result.count() == docs.count() - 1
    )


def test_paraphrase_recall_with_default_config(spark):
    rng = random.Random(1)
    config = ContaminationConfig()
    texts = []
    items = [
        generate_text(-n, rng.randint(20, 60), 10**6).split() for n in range(1, 201)
    ]
    for n, item in enumerate(items):
        mutated_indices = rng.sample(
            range(len(item) - 4), round(len(item) * rng.uniform(0.35, 0.5))
        )
        paraphrase = [
            f"new{n}x{i}" if i in mutated_indices else word
            for i, word in enumerate(item)
        ]
        overlap = lcs_length(item, paraphrase) / len(item)
        assert config.paraphrase_overlap <= overlap < config.min_overlap
        texts.append(
            " ".join(
                [
                    generate_text(n + 1000, n, 10**6),
                    *paraphrase,
                    generate_text(n + 2000, 90, 10**6),
                ]
            )
        )
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    result = find_contamination(
        make_documents(spark, enumerate(texts)), benchmark
    ).collect()
    assert np.mean([row.item_ids == [row.doc_id] for row in result]) >= 0.9
    assert sum((row.doc_id, "paraphrase") in row.matches for row in result) > 150


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "some words"), (None, None)])
    assert_same_rows(
        drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).collect(),
        docs.collect(),
    )
    assert find_contamination(
        docs.limit(0), table(spark, [(None, generate_text(0, 20))], ITEMS_SCHEMA)
    ).isEmpty()


def test_report_finds_all_verbatim_items_with_few_extra_matches(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    items = queries.read_table(spark, sample_dir, "benchmark")
    verbatim_matches = docs.join(items, F.contains(docs.text, items.text)).select(
        "doc_id", "item_id"
    )
    expected = set(verbatim_matches.collect())
    report = queries.benchmark_contamination(spark, sample_dir)
    actual = set(report.select("doc_id", F.explode("item_ids")).collect())
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)
