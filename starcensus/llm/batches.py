"""Helpers for processing Arrow record batches with NumPy in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches the seed of Spark's xxhash64, so Python and Spark produce the same string hashes.
HASH_SEED = 42

_ROW_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` to bound memory. Texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        start = 0
        while start < len(batch):
            byte_offset = cumulative_bytes[start - 1] if start else 0
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        cumulative_bytes, byte_offset + target_bytes, "right"
                    )
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_header(
    batches: Iterable[pa.RecordBatch], header: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, starting a new batch at each row whose ``header`` column is not null."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        is_header = batch[header].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(np.cumsum(is_header))), len(batch)]
        ):
            if is_header[start] and pending:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
    if pending:
        yield pa.concat_batches(pending)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, and return the flattened words and each text's word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(pa.array(is_nonempty)),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh64_intdigest
    return np.fromiter(
        (digest(string, HASH_SEED) for string in strings), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])
