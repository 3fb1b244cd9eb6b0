"""Build TF-IDF passage vectors and a latent space for them using a distributed randomised SVD.

See Halko, Martinsson and Tropp, "Finding structure with randomness", SIAM Review 53(2), 2011.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.llm.batches import (
    unflatten_strings,
    flatten_strings,
    hash_strings,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
    split_words,
)

# Words are hashed to term ids 1 .. NUM_TERMS - 1 to bound the vector size. Term 0 is padding.
NUM_TERMS = 2**18

# A passage spans two consecutive strides of words, so adjacent passages overlap by half.
STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS

SLICE_BYTES = 2**21
ROWS_SCHEMA = "terms array<int>, weights array<float>"

_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_ROWS_PER_BATCH = 1024

# Sparse rows per block. A block this small has few distinct terms, so it is multiplied densely.
_DENSE_ROWS = 48

_ASCII_FOLDING = np.array(
    [ord(chr(n).lower()) if chr(n).isalnum() else 32 for n in range(128)]
    + list(range(128, 256)),
    np.uint8,
)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased alphanumeric word, and the per-text offsets.

    Binary input is treated as the output of ``encode_word_hashes``.
    """
    if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type):
        data, offsets = flatten_strings(texts)
        return data.view(np.uint64), offsets // 8
    data, offsets = flatten_strings(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    words, word_offsets = split_words(
        unflatten_strings(_ASCII_FOLDING[data], offsets).view(pa.large_string())
    )
    encoded = words.dictionary_encode()
    return (
        hash_strings(pc.utf8_lower(encoded.dictionary))[encoded.indices.to_numpy()],
        word_offsets,
    )


def encode_word_hashes(texts: pa.Array) -> pa.Array:
    """Encode each text's ``word_hashes`` as bytes, to avoid tokenizing a corpus on every read."""
    hashes, word_offsets = word_hashes(texts)
    return unflatten_strings(hashes.view(np.uint8), 8 * word_offsets).cast(pa.binary())


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (1 + hashes % np.uint64(NUM_TERMS - 1)).astype(np.int32)


class Passages:
    """Overlapping passages for a batch of texts. Every word belongs to at least one passage."""

    def __init__(self, texts: pa.Array) -> None:
        self.hashes, self.bounds = word_hashes(texts)
        lengths = np.diff(self.bounds)
        n_strides = np.maximum(2, -(-lengths // STRIDE_WORDS))
        stride_offsets = lengths_to_offsets(n_strides)
        padded = np.zeros(stride_offsets[-1] * STRIDE_WORDS, np.int32)
        padded[concat_ranges(stride_offsets[:-1] * STRIDE_WORDS, lengths)] = (
            hashes_to_term_ids(self.hashes)
        )
        self._steps = padded.reshape(-1, STRIDE_WORDS)
        self._first = concat_ranges(stride_offsets[:-1], n_strides - 1)
        self.text = parent_indices(stride_offsets)[self._first]
        self.start = (self._first - stride_offsets[self.text]) * STRIDE_WORDS
        self.terms = np.sort(
            np.hstack([self._steps[self._first], self._steps[self._first + 1]])
        )

    def occurrences_before(self) -> np.ndarray:
        """For each entry of ``terms``, count earlier occurrences of that term in the passage."""
        positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
        is_first = np.diff(self.terms, prepend=np.int32(-1)) != 0
        return positions - np.maximum.accumulate(positions * is_first, axis=1)

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Compute the TF-IDF L2 norms, using that the first n odd numbers sum to n squared."""
        squares = np.square(idf[self.terms]) * (2 * self.occurrences_before() + 1)
        return np.maximum(np.sqrt(squares.sum(axis=1)), np.float32(1e-9))

    def projected(self, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Project each passage by summing ``vectors[rows[term]]`` over its words."""
        stride_sums = np.empty((len(self._steps), vectors.shape[1]), np.float32)
        for start in range(0, len(stride_sums), _ROWS_PER_BATCH):
            span = slice(start, start + _ROWS_PER_BATCH)
            stride_sums[span] = 0
            for vector_indices in rows[self._steps[span]].T:
                stride_sums[span] += vectors.take(vector_indices, axis=0)
        return stride_sums[self._first] + stride_sums[self._first + 1]


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages in the corpus, and the total passage count."""
    term_counts = (
        texts.mapInArrow(_count_terms, "term int, passages long")
        .groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    frequency = np.zeros(NUM_TERMS)
    frequency[term_counts["term"].to_numpy()] = term_counts["passages"].to_numpy()
    n_passages = int(frequency[0])
    idf = np.log1p((n_passages + 1) / (frequency + 1)).astype(np.float32)
    idf[0] = 0
    return idf, n_passages


def vectorize_passages(texts: DataFrame, idf: np.ndarray, scale: float) -> DataFrame:
    """Convert passages to sparse TF-IDF rows with L2 norm ``scale``. Repeated terms are additive."""

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, SLICE_BYTES):
            passages = Passages(chunk["text"])
            weights = idf[passages.terms] * (scale / passages.norms(idf))[:, None]
            offsets = np.arange(len(weights) + 1, dtype=np.int32) * PASSAGE_WORDS
            columns = passages.terms.ravel(), weights.astype(np.float32).ravel()
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in columns
            ]
            yield pa.record_batch(list_arrays, ["terms", "weights"])

    return texts.mapInArrow(vectorize_batches, ROWS_SCHEMA)


def randomized_svd(
    rows: DataFrame, terms: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right vectors of sparse rows over the sorted ``terms``.

    The matrix stays on the executors. Each pass multiplies a thin basis by its Gram matrix. Only
    that product, which has a row per term, is collected and orthonormalised.
    """
    n_vectors = min(rank + _OVERSAMPLING, len(terms))
    basis = np.random.default_rng(0).standard_normal(
        (len(terms), n_vectors), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(_multiply_gram_matrix(rows, terms, basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _multiply_gram_matrix(rows, terms, basis)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _multiply_gram_matrix(
    rows: DataFrame, terms: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    shared = rows.sparkSession.sparkContext.broadcast((terms, basis))
    cells = (
        rows.mapInArrow(
            partial(_partial_product, shared=shared), "cell int, value float"
        )
        .groupBy("cell")
        .agg(F.sum("value").cast("float").alias("value"))
        .toArrow()
    )
    shared.unpersist()
    product = np.zeros(basis.size, np.float32)
    product[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return product.reshape(basis.shape)


def _partial_product(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    terms, basis = shared.value
    product = np.zeros(basis.shape, np.float32)
    term_to_col = np.full(NUM_TERMS, -1, np.int32)
    term_to_col[terms] = np.arange(len(terms))
    for batch in batches:
        col_indices = term_to_col[batch["terms"].flatten().to_numpy()]
        is_selected = col_indices >= 0
        col_indices = col_indices[is_selected]
        row_indices = pc.list_parent_indices(batch["terms"]).to_numpy()[is_selected]
        weights = batch["weights"].flatten().to_numpy()[is_selected]
        offsets = np.searchsorted(
            row_indices, np.arange(0, len(batch) + _DENSE_ROWS, _DENSE_ROWS)
        )
        for span in map(slice, offsets, offsets[1:]):
            unique_cols, inverse = np.unique(col_indices[span], return_inverse=True)
            block = np.zeros((len(unique_cols), _DENSE_ROWS), np.float32)
            np.add.at(
                block.ravel(),
                inverse * _DENSE_ROWS + row_indices[span] % _DENSE_ROWS,
                weights[span],
            )
            product[unique_cols] += block @ (block.T @ basis[unique_cols])
    values = product.ravel()
    cells = np.flatnonzero(values)
    yield pa.record_batch({"cell": cells.astype(np.int32), "value": values[cells]})


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the passages containing each term. Term 0 (padding) holds the total passage count."""
    counts = np.zeros(NUM_TERMS, np.int64)
    for chunk in slice_batches(batches, SLICE_BYTES):
        passages = Passages(chunk["text"])
        chunk_counts = np.bincount(
            passages.terms[passages.occurrences_before() == 0], minlength=NUM_TERMS
        )
        chunk_counts[0] = len(passages.terms)
        counts += chunk_counts
    terms = np.flatnonzero(counts)
    yield pa.record_batch({"term": terms.astype(np.int32), "passages": counts[terms]})
