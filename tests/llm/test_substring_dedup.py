from __future__ import annotations

import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest

from starcensus.llm import queries, substring_dedup
from starcensus.llm.substring_dedup import remove_repeats
from starcensus.llm.suffix_array import permuted_lcp, suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def brute_force_dedup(rows, width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", removal_mask)],
                deduped_bytes,
            )
        )
    return results


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = random.Random(0)
    fibonacci_words = [[1], [1, 2]]
    while len(fibonacci_words[-1]) < 300:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    random_sequences = [
        rng.choices(range(1, 2 + n % 5), k=rng.randrange(120)) for n in range(300)
    ]
    for symbols in [[], [3, 2, 1], [1, 2] * 90, *fibonacci_words, *random_sequences]:
        text = [*symbols, 0]
        expected = sorted(range(len(text)), key=lambda start: text[start:])
        suffix_order = suffix_array(np.array(text, np.int16))
        assert suffix_order.tolist() == expected
        expected_lcp = [
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(expected, expected[1:])
        ]
        assert permuted_lcp(np.array(text, np.int16), suffix_order)[
            suffix_order
        ].tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(("width", "crowded_runs"), [(9, 6), (40, 3), (1, 4096)])
def test_substring_dedup_matches_brute_force(cluster, monkeypatch, width, crowded_runs):
    monkeypatch.setattr(substring_dedup, "RARE_RUNS", 2)
    monkeypatch.setattr(substring_dedup, "CROWDED_RUNS", crowded_runs)
    rng = random.Random(width)
    base_text = "".join(rng.choices("abé ", k=1500))
    texts = [*EDGE_CASE_TEXTS, "ab" * 400, "xyz" * 15, "q" * (width + 1)]
    for _ in range(80):
        starts = [rng.choice([0, rng.randrange(1500)]) for _ in range(rng.randrange(5))]
        texts.append(
            "".join(
                base_text[start : start + rng.randrange(3 * width + 9)]
                for start in starts
            )
        )
    result = (
        remove_repeats(make_documents(cluster, enumerate(texts)), width)
        .drop("text")
        .collect()
    )
    assert sorted(result) == brute_force_dedup(enumerate(texts), width)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    rows = [
        (None, long_text[:99]),
        (None, long_text[7:107]),
        (-2, long_text),
        (-2, long_text),
    ]
    result = (
        remove_repeats(make_documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert_same_rows(result, [rows[0], (None, ""), *rows[2:]])


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, samples):
    data_dir = samples / "sf0.001"
    rows = sorted(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in brute_force_dedup(rows, 100)
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir).collect(), expected)
