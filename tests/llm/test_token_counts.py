from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starcensus.llm import queries, token_counts
from starcensus.llm.token_counts import TokenCounter, count_tokens, read_tokenizer
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


def length(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_edge_case_token_counts_match_reference_tokenizer(
    tokenizer_file, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_STATES", 5000)
    rng = random.Random(0)
    fragments = [
        *"''''stmdrvellS  \n\t\x1c\x85 　.1²é日😀́",
        "<|endoftext|>",
        "<|endof",
    ]
    tokens = [
        library.decode([token_id]) for token_id in range(library.get_vocab_size())
    ]
    alpha_tokens = [token for token in tokens if token.isalpha()]
    unicode_chars = [chr(n) for n in range(0, 0x33000, 7) if not 0xD800 <= n < 0xE000]
    counter = TokenCounter(*read_tokenizer(tokenizer_file))
    for texts in (
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(8000)],
        ["".join(rng.choices(tokens, k=30)) for _ in range(500)],
        ["".join(rng.choices(alpha_tokens, k=40)) for _ in range(300)],
        ["a".join(rng.choices(unicode_chars, k=10)) for _ in range(500)],
        [pattern * n for pattern in (*"a=- \n0", "ab", "ÃÂ") for n in range(0, 300, 7)],
        ["a" * 100_001, "-" * 20_003, "", "<|endoftext|>"],
        [""],
    ):
        assert counter.count(pa.array(texts)).tolist() == [
            length(library, text) for text in texts
        ]


def test_handles_edge_case_rows(spark, tokenizer_file, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    counts_df = count_tokens(make_documents(spark, rows), tokenizer_file)
    expected = [
        (doc_id, len((text or "").encode()), length(library, text))
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.collect(), expected)

    empty_df = count_tokens(make_documents(spark, []), tokenizer_file)
    assert "Exchange" not in physical_plan(empty_df)
    assert empty_df.isEmpty()


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(tokenizer_file.with_name("word_bpe_49k.json"))


def test_report_matches_reference_tokenizer(spark, samples, library):
    data_dir = samples / "sf0.001"
    expected = [
        (row.doc_id, len(row.text.encode()), n_tokens, n_tokens > 512)
        for row in queries.read_table(spark, data_dir, "documents").collect()
        for n_tokens in [length(library, row.text)]
    ]
    assert_same_rows(queries.token_counts(spark, data_dir).collect(), expected)
