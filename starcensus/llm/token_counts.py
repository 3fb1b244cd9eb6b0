"""Count the tokens in a corpus using a tokenizer compiled to finite-state transducers."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.llm.batches import (
    unflatten_strings,
    flatten_strings,
    slice_batches,
    segment_sums,
)
from starcensus.llm.documents import select_texts
from starcensus.llm.transducers import MAX_TOKEN_BYTES, MergeCounter, Splitter

# A task clears its state cache once it exceeds this many states. Each takes about 1.5 KB.
MAX_STATES = 100_000

_SLAB_BYTES = 2**21


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one scan with no shuffle.

    ``tokenizer_file`` is a driver-local path to a byte-level BPE tokenizer in the ``tokenizers``
    JSON format. Counts match that library: a special token counts as one token, no tokens are
    added, and texts are never truncated. Null text is treated as empty and has no tokens. Rows are
    counted independently, regardless of id. Other columns are ignored, and empty input produces
    empty output.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    texts = select_texts(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.make_valid_utf8("text").alias("text"),
    )
    schema = "doc_id long, n_bytes long, n_tokens long"
    return texts.mapInArrow(partial(_count_batch_tokens, tokenizer=tokenizer), schema)


def read_tokenizer(path: str | Path) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Return the ranked merges and special tokens. Reject anything but plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file encodes printable bytes as themselves and the rest as code points starting at 256.
    unprintable = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    byte_decoder = dict(enumerate(unprintable, 256))
    vocab = {bytes([byte]) for byte in range(256)}
    merges = []
    for merge in model["merges"]:
        pair = merge.split(" ") if isinstance(merge, str) else merge
        left, right = (part.translate(byte_decoder).encode("latin-1") for part in pair)
        if (
            {left, right} - vocab
            or left + right in vocab
            or len(left + right) > MAX_TOKEN_BYTES
        ):
            raise ValueError(
                f"{path}: merge {merge} does not make a new token of earlier ones"
            )
        vocab.add(left + right)
        merges.append((left, right))
    return merges, sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )


class TokenCounter:
    """Splits on special tokens, pre-tokenizes the rest, and counts tokens per distinct piece."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]
    ) -> None:
        self._splitter = Splitter()
        self._merges = MergeCounter(merges)
        self._specials = "|".join(map(re.escape, special_tokens)) or r"[^\s\S]"

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._merges.n_states > MAX_STATES:
            self._merges.forget_states()
        segments = pc.split_pattern_regex(texts, self._specials)
        data, offsets = flatten_strings(segments.flatten())
        piece_offsets = self._splitter.piece_offsets(data, offsets)
        pieces = unflatten_strings(data, piece_offsets).dictionary_encode()
        counts = self._merges.count(*flatten_strings(pieces.dictionary))[
            pieces.indices.to_numpy()
        ]
        row_offsets = segments.offsets.to_numpy()
        return (
            segment_sums(counts, np.searchsorted(piece_offsets, offsets[row_offsets]))
            + np.diff(row_offsets)
            - 1
        )


def _count_batch_tokens(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(*tokenizer.value)
    for batch in slice_batches(batches, _SLAB_BYTES):
        counts = pa.array(counter.count(batch["text"]))
        yield batch.drop_columns("text").append_column("n_tokens", counts)
