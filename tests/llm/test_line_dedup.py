from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcensus.llm import line_dedup, queries
from starcensus.llm.edit_distance import bigram_parity, within_edit_distance
from starcensus.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_native_plan,
    make_documents,
    generate_text,
    table,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, edits: int, alphabet: str) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_banded_edit_distance_matches_full_matrix(spark):
    rng = random.Random(0)
    alphabet = "ab😀"
    limits = (0, 1, 2, 3, 7)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(24))) for _ in range(1500)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(10), alphabet))
        for text in texts
    ]
    a, b = F.col("a"), F.col("b")
    parity_distance = F.bit_count(bigram_parity(a).bitwiseXOR(bigram_parity(b)))
    within_limits = F.array(*(within_edit_distance(a, b, limit) for limit in limits))
    for left, right, differing_bits, actual in (
        table(spark, pairs, "a string, b string")
        .select(a, b, parity_distance, within_limits)
        .collect()
    ):
        distance = edit_distance(left, right)
        assert actual == [distance <= limit for limit in limits], (left, right)
        assert differing_bits <= 4 * distance


@pytest.mark.parametrize(("max_edits", "block_lines"), [(2, 3), (3, 1024)])
def test_similarity_join_matches_brute_force(
    cluster, monkeypatch, max_edits, block_lines
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    rng = random.Random(max_edits)
    alphabet = "abcé"
    min_chars = 4 * max_edits + 1
    base_lines = [
        "".join(rng.choices(alphabet, k=n))
        for n in (3, 8, 12, 16, 24, 25, 32, 36, 48, 49)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5), alphabet)
        for _ in range(480)
    ]
    texts = [lines[start : start + 8] for start in range(0, len(lines), 8)]

    def is_near_duplicate(left: str, right: str) -> bool:
        missing_chars = max(min_chars - max(len(left), len(right)), 0)
        allowed_edits = max(max_edits - math.ceil(missing_chars / (max_edits + 1)), 0)
        return (
            abs(len(left) - len(right)) <= allowed_edits
            and edit_distance(left, right) <= allowed_edits
        )

    keep_mask = [
        not line or not any(is_near_duplicate(line, earlier) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    expected = [
        (n, "\n".join(line for i, line in enumerate(text) if keep_mask[8 * n + i]))
        for n, text in enumerate(texts)
    ]
    docs = make_documents(cluster, enumerate(map("\n".join, texts)))
    result = dedup_lines(docs, max_edits, min_chars)
    assert_native_plan(result)
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


@pytest.fixture
def largest(monkeypatch) -> list[int]:
    """Set the block size to 50 and record the largest bucket size in each comparison pass."""
    max_bucket_sizes = []
    original_near_repeats = line_dedup._near_repeats

    def spy_near_repeats(entries, *limits):
        max_bucket_sizes.append(entries.agg(F.max("size")).first()[0])
        return original_near_repeats(entries, *limits)

    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 50)
    monkeypatch.setattr(line_dedup, "_near_repeats", spy_near_repeats)
    return max_bucket_sizes


def test_bucket_size_is_bounded_for_variants_of_one_line(spark, largest):
    rng, base_line, lines = random.Random(0), generate_text(1, 40)[:90], []
    for n in range(2000):
        substitutions = {
            pos: chr(0x4E00 + 3 * n + k)
            for k, pos in enumerate(rng.sample(range(90), 3))
        }
        lines.append(
            "".join(substitutions.get(pos, char) for pos, char in enumerate(base_line))
        )
    lines += [apply_random_edits(rng, line, 2, "xyz") for line in lines[:100]]
    deduped_df = drop_repeated_lines(make_documents(spark, enumerate(lines)))
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(2000))
    assert largest[0] <= 50


def test_bucket_size_is_bounded_for_templated_lines(spark, largest):
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    names = ["".join(rng.choices(alphabet, k=18)) for _ in range(1000)]
    names += [apply_random_edits(rng, name, 2, alphabet) for name in names[:300]]
    lines = [
        f"This made-up page was last changed by {name}, who thanks you."
        for name in names
    ]
    deduped_df = drop_repeated_lines(make_documents(spark, enumerate(lines)))
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(1000))
    assert largest[0] <= 50


def test_removes_short_near_duplicates_but_keeps_coincidental_matches(spark):
    # The lines and their misspellings are synthetic test data.
    near_duplicates = {
        "The ferry leaves at seven.": "Tho ferry leaves at sevem.",
        "Mind the wet paint on the stairs": "Mind the wet paint on the stair",
        "Closed on Monday": "Clozed on Mondey",
        "Open on Sundays": "Opan on Sundays!",
        "Keep to left": "Keep to left.",
    }
    expected = [
        *near_duplicates,
        "He is in.",
        "It is in.",
        "Come in, Anna",
        "Come on, Anne",
    ]
    deduped_df = drop_repeated_lines(
        make_documents(spark, enumerate([*expected, *near_duplicates.values()]))
    )
    assert [row.text for row in sorted(deduped_df.collect())] == expected


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 30_000)
    first_text = f"shared\n\n \nshared\n{long_line}\n"
    rows = [(1, first_text)] * 2 + [
        (None, "shared\nown"),
        (2, None),
        (3, ""),
        (4, f"x{long_line}y"),
    ]
    docs = make_documents(spark, rows).withColumn("n_lines", F.lit("replaced"))
    result = dedup_lines(docs)
    deduped_text = f"shared\n\n \n{long_line}\n"
    expected = [(1, deduped_text, 6, 1)] * 2 + [
        (None, "own", 2, 1),
        (2, None, 0, 0),
        (3, "", 0, 0),
    ]
    columns = "doc_id", "text", "n_lines", "n_removed_lines"
    assert_same_rows(result.select(*columns).collect(), [*expected, (4, "", 1, 1)])
    assert {row[name] for row in result.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }

    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(), [row[:2] for row in expected]
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()


def test_report_has_unique_lines_and_removes_only_near_duplicates(spark, sample_dir):
    def collect_lines(df) -> list[str]:
        return [
            line
            for row in df.collect()
            for line in row.text.split("\n")
            if line.strip()
        ]

    input_lines = collect_lines(queries.read_table(spark, sample_dir, "documents"))
    output_lines = collect_lines(queries.deduplicated_lines(spark, sample_dir))
    assert len(output_lines) == len(set(output_lines)) < len(input_lines)
    for line in sorted(set(input_lines) - set(output_lines), key=len):
        length_matches = (
            other
            for other in set(input_lines) - {line}
            if abs(len(other) - len(line)) <= 2
        )
        candidates = (
            other
            for other in length_matches
            if (Counter(other) - Counter(line)).total() <= 2
        )
        assert any(edit_distance(line, other) <= 2 for other in candidates)
