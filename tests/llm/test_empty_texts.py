"""A task may receive a batch containing only empty texts, which every kernel must handle."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starcensus.llm import queries
from starcensus.llm.decontamination import find_contamination
from starcensus.llm.language_model import score_documents, train_model
from starcensus.llm.licenses import scan_licenses
from starcensus.llm.simhash import near_duplicates
from starcensus.llm.substring_dedup import remove_repeats
from starcensus.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents, generate_text, table


def make_benchmark(docs):
    return table(
        docs.sparkSession, [(1, generate_text(0, 20))], "item_id long, text string"
    )


def get_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


CASES = {
    "n_known = 1 AND score <= 0": lambda docs: score_documents(
        docs, train_model(docs, order=3)
    ),
    "NOT contaminated": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "fingerprint = 0 AND component_id = 1": near_duplicates,
    "n_bytes = 0 AND text = ''": remove_repeats,
    "n_tokens = 0": lambda docs: count_tokens(docs, get_tokenizer_path()),
    "size(licenses) = 0": scan_licenses,
}


@pytest.mark.parametrize("expected", CASES)
def test_only_empty_texts(spark, expected):
    docs = make_documents(spark, [(1, None), (2, "")])
    assert CASES[expected](docs).where(expected).count() == 2
