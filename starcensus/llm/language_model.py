"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by one end token. A null text is treated as
empty, so it has only the end token. Every row is counted and scored independently, including
duplicates and rows without an id. Texts are never truncated.

Orders are interpolated with an absolute discount of one:

    P(w | h) = (c(h w) - 1 + followers(h) * P(w | shorter h)) / c(h)

Every n-gram of the corpus is counted. Singletons contribute to ``followers`` but are discounted to
zero and not stored, which also keeps the model from memorising its training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.llm.batches import (
    hash_strings,
    rebatch_by_header,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    slice_batches,
    split_words,
    segment_sums,
)
from starcensus.llm.bloom import (
    REQUEST_SCHEMA,
    CountFilter,
    build_filter,
    estimate_counts,
    probe_shards,
    build_shard_requests,
    split_by_range,
)
from starcensus.llm.documents import run_stages, select_texts
from starcensus.operators.joins import BROADCAST_BYTES, join_lookup
from starcensus.sizing import useful_tasks
from starcensus.sources.scratch import materialize

# Maximum number of short, frequent tokens whose exact counts are broadcast. The rest are joined.
HEAD_TOKENS = 2**18
_HEAD_TOKEN_BYTES = 64

_END_TOKEN = ""
_FOLLOWER_KEY_SALT = 0x5851F42D4C957F2D
_SLAB_BYTES = 3 * 2**20
_STRETCH_BITS = 12
_BUCKET_GRAMS = 2**19
_PACKED_DTYPES = {"contexts": np.uint64, "words": np.uint32, "counts": np.uint32}
_SCORED_SCHEMA = "doc_id long, n_tokens long, score double, n_head long, head_logs double, tail array<string>"


class ModelStats(NamedTuple):
    """The model's order and the total and distinct token counts of its training data."""

    order: int
    tokens: int
    distinct: int

    @property
    def smoothed(self) -> float:
        """The total unigram count after add-half smoothing, including the unknown token."""
        return self.tokens + 0.5 * (self.distinct + 1)


@dataclass(frozen=True)
class LanguageModel:
    totals: ModelStats
    vocabulary: DataFrame
    counts: CountFilter


def train_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train a model by counting n-grams up to ``order`` words. Empty input gives an empty model."""
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    token_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    vocabulary = run_stages(
        spark, lambda: token_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size = vocabulary.agg(F.sum("count"), F.count("*")).first()
    stats = ModelStats(order, n_tokens or 0, vocab_size)
    higher_order = run_stages(spark, lambda: _count_higher_order_ngrams(texts, stats))
    unigrams = vocabulary.select(F.xxhash64("token").alias("key"), "count")
    count_filter = build_filter(
        unigrams.union(higher_order), vocab_size + higher_order.count()
    )
    return LanguageModel(stats, vocabulary, count_filter)


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Score each document with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the text's log10 probability under the model, and ``base_score`` is its log10
    probability under exact unigram counts with add-half smoothing. ``n_known`` counts the tokens
    seen in training.

    A filter of up to ``max_broadcast_bytes`` is broadcast. A larger one stays sharded and the
    lookup keys are shuffled to it instead. Both strategies give identical results.

    Columns other than ``doc_id`` and ``text`` are ignored. Empty input gives an empty result.
    """

    def compute_scores() -> DataFrame:
        head = _broadcast_head(model.vocabulary)
        texts = select_texts(docs)
        can_broadcast = model.counts.n_bytes <= max_broadcast_bytes
        scored = (
            _score_with_broadcast_filter
            if can_broadcast
            else _score_with_sharded_filter
        )(texts, model, head)
        with_row_ids = materialize(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        return _add_tail_unigram_scores(with_row_ids, model)

    return run_stages(docs.sparkSession, compute_scores)


def _count_higher_order_ngrams(texts: DataFrame, stats: ModelStats) -> DataFrame:
    """Return ``(key, count)`` rows of n-gram counts and context follower counts, each minus one.

    There are nearly as many distinct n-grams as tokens, so they are pre-aggregated per chunk of
    text and shuffled as packed arrays, at 12 bytes each rather than one row each.
    """
    buckets = max(1, math.ceil(stats.tokens * (stats.order - 1) / _BUCKET_GRAMS))
    pack = partial(_pack_ngrams, order=stats.order, buckets=buckets)
    return (
        texts.mapInArrow(
            pack, "bucket int, contexts binary, words binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(_sum_bucket, "key long, count long")
        .groupBy("key")
        .agg((F.sum("count") - 1).alias("count"))
        .where("count > 0")
    )


def _broadcast_head(vocabulary: DataFrame) -> Broadcast:
    short_tokens = vocabulary.where(F.octet_length("token") <= _HEAD_TOKEN_BYTES)
    level = F.floor(4 * F.log2("count"))
    n_tokens, cutoff_level = 0, -1
    for row in (
        short_tokens.groupBy(level.alias("level"))
        .count()
        .orderBy(F.desc("level"))
        .collect()
    ):
        n_tokens += row["count"]
        if n_tokens > HEAD_TOKENS:
            cutoff_level = row.level
            break
    head = short_tokens.where(level > cutoff_level).toArrow().combine_chunks()
    return vocabulary.sparkSession.sparkContext.broadcast(head)


def _score_with_broadcast_filter(
    texts: DataFrame, model: LanguageModel, head: Broadcast
) -> DataFrame:
    shards = model.counts.broadcast()
    n_shards = model.counts.n_shards
    stats = model.totals

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, _SLAB_BYTES):
            block = _ScoringBlock(chunk, stats)
            yield block.scored(
                probe_shards(shards.value, n_shards, block.keys), head.value
            )

    return texts.mapInArrow(score_batches, _SCORED_SCHEMA)


def _score_with_sharded_filter(
    texts: DataFrame, model: LanguageModel, head: Broadcast
) -> DataFrame:
    """Score texts by sending each chunk's distinct keys to the shards, which return a byte per key.

    A chunk is a range of consecutive rows, identified by its first row id. Requests therefore carry
    no text, and a single sort places each chunk's responses directly before its documents.
    """
    n_shards = model.counts.n_shards
    stats = model.totals

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(_split_consecutive_rows(batches), _SLAB_BYTES):
            yield build_shard_requests(
                chunk["row"][0], _ScoringBlock(chunk, stats).keys, n_shards
            )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_header(batches, "levels"):
            levels = np.frombuffer(b"".join(chunk["levels"][0].as_py()), np.uint8)
            yield _ScoringBlock(chunk.slice(1), stats).scored(levels, head.value)

    with_row_ids = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
    requests = with_row_ids.mapInArrow(build_requests, REQUEST_SCHEMA)
    responses = materialize(model.counts.answer(requests, useful_tasks(with_row_ids)))
    sorted_levels = F.sort_array(F.collect_list(F.struct("shard", "levels")))["levels"]
    levels = responses.groupBy(F.col("block").alias("row")).agg(
        sorted_levels.alias("levels")
    )
    return (
        with_row_ids.unionByName(levels, allowMissingColumns=True)
        .repartition(F.shiftright("row", _STRETCH_BITS))
        .sortWithinPartitions("row", F.isnull("levels"))
        .mapInArrow(score_batches, _SCORED_SCHEMA)
    )


def _split_consecutive_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at gaps in the ``row`` ids and wherever the shuffle partition key changes."""
    for batch in batches:
        row_ids = batch["row"].to_numpy()
        is_start = run_start_mask(row_ids - np.arange(len(row_ids))) | run_start_mask(
            row_ids >> _STRETCH_BITS
        )
        for start, stop in pairwise([*np.flatnonzero(is_start), len(row_ids)]):
            yield batch.slice(start, stop - start)


def _add_tail_unigram_scores(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Complete the unigram scores by joining the tokens missing from the broadcast head."""
    tail_tokens = scored.select("row", F.explode("tail").alias("token"))
    tail_scores = (
        join_lookup(
            tail_tokens,
            model.vocabulary.hint("shuffle_hash"),
            ["token"],
            spread_by="row",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_tail"),
            F.expr("sum(log10(2 * count + 1)) AS tail_logs"),
        )
    )
    # Numerator and denominator are doubled, so an unknown token adds log10(1) = 0 to the numerator.
    log_denominator = F.col("n_tokens") * math.log10(2 * model.totals.smoothed)
    return scored.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_head + coalesce(n_tail, 0) AS n_known"),
        (F.expr("head_logs + coalesce(tail_logs, 0)") - log_denominator).alias(
            "base_score"
        ),
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, the dictionary-encoded tokens, and the per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    dictionary = pa.concat_arrays(
        [encoded.dictionary, pa.array([_END_TOKEN], words.type)]
    )
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(dictionary) - 1)
    return dictionary, codes, offsets + np.arange(len(offsets))


def _hash_ngram(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts) + words)


def _iter_contexts(
    hashes: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple]:
    """For n >= 2, yield a mask of tokens ending an n-gram, their context keys and 32-bit hashes.

    The end token also serves as the context of a text's first word.
    """
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    words = (hashes >> 32).astype(np.uint32)
    ngram_hashes = hashes
    for n in range(2, order + 1):
        contexts = np.roll(ngram_hashes, 1)
        has_context = positions >= n - 2
        yield has_context, contexts[has_context], words[has_context]
        if n < order:
            ngram_hashes = _hash_ngram(contexts, words)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches, 2 * _SLAB_BYTES):
        dictionary, codes, _ = _tokenize(chunk["text"])
        yield pa.record_batch({"token": dictionary, "count": np.bincount(codes)})


def _merge_ngram_counts(
    parts: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Sum ``(contexts, words, counts)`` by n-gram. Return the sorted keys and the merged arrays."""
    contexts, words, counts = map(np.concatenate, zip(*parts))
    keys = _hash_ngram(contexts, words)
    sort_order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    first_indices = sort_order[starts]
    totals = segment_sums(counts[sort_order], np.append(starts, len(keys)))
    return keys[first_indices], (contexts[first_indices], words[first_indices], totals)


def _pack_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches, _SLAB_BYTES):
        dictionary, codes, offsets = _tokenize(chunk["text"])
        ngrams = [
            (contexts, words, np.ones(len(words), np.uint32))
            for _, contexts, words in _iter_contexts(
                hash_strings(dictionary)[codes], offsets, order
            )
        ]
        if ngrams:
            keys, columns = _merge_ngram_counts(ngrams)
            bucket_ids, spans = zip(*split_by_range(keys, buckets))
            packed = {
                name: [values[span].astype(dtype).tobytes() for span in spans]
                for (name, dtype), values in zip(_PACKED_DTYPES.items(), columns)
            }
            yield pa.record_batch(
                {"bucket": pa.array(bucket_ids, pa.int32()), **packed}
            )


def _sum_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a bucket's counts incrementally, so memory scales with its distinct n-grams."""
    parts, n_buffered = [], 0
    for batch in batches:
        buffers = (b"".join(batch[name].to_pylist()) for name in _PACKED_DTYPES)
        parts.append(tuple(map(np.frombuffer, buffers, _PACKED_DTYPES.values())))
        n_buffered += len(parts[-1][0])
        if n_buffered > 2 * _BUCKET_GRAMS:
            parts = [_merge_ngram_counts(parts)[1]]
            n_buffered = 0
    keys, (contexts, _, counts) = _merge_ngram_counts(parts)
    contexts, followers = np.unique(contexts, return_counts=True)
    yield pa.record_batch(
        {"key": keys[counts > 1].view(np.int64), "count": counts[counts > 1]}
    )
    yield pa.record_batch(
        {"key": (contexts ^ _FOLLOWER_KEY_SALT).view(np.int64), "count": followers}
    )


class _ScoringBlock:
    """A batch of documents and the sorted, distinct lookup ``keys`` needed to score them."""

    def __init__(self, docs: pa.RecordBatch, stats: ModelStats) -> None:
        self._ids, self._totals = docs["doc_id"], stats
        self._tokens, self._codes, self._bounds = _tokenize(docs["text"])
        hashes = hash_strings(self._tokens)
        lookup_keys, self._deep = [hashes], []
        for has_context, contexts, words in _iter_contexts(
            hashes[self._codes], self._bounds, stats.order
        ):
            lookup_keys += [_hash_ngram(contexts, words), contexts ^ _FOLLOWER_KEY_SALT]
            self._deep.append(has_context)
        self.keys, inverse = np.unique(np.concatenate(lookup_keys), return_inverse=True)
        self._places = np.split(
            inverse.astype(np.int32), np.cumsum(list(map(len, lookup_keys)))[:-1]
        )

    def scored(self, levels: np.ndarray, head: pa.Table) -> pa.RecordBatch:
        codes, offsets = self._codes, self._bounds
        head_counts = (
            head["count"]
            .take(pc.index_in(self._tokens, head["token"]))
            .fill_null(0)
            .to_numpy()
        )
        in_tail = (head_counts == 0)[codes]
        tail = pa.ListArray.from_arrays(
            lengths_to_offsets(in_tail)[offsets].astype(np.int32),
            self._tokens.take(codes[in_tail]),
        )
        log_counts = np.log10(2 * head_counts + 1)
        return pa.record_batch(
            {
                "doc_id": self._ids,
                "n_tokens": np.diff(offsets),
                "score": np.add.reduceat(
                    np.log10(self._probabilities(levels)), offsets[:-1]
                ),
                "n_head": segment_sums(~in_tail, offsets),
                "head_logs": np.add.reduceat(log_counts[codes], offsets[:-1]),
                "tail": tail,
            }
        )

    def _probabilities(self, levels: np.ndarray) -> np.ndarray:
        """Compute the interpolated probability of each token.

        Each n-gram count is capped by its sub-n-gram counts, which removes most false positives.
        """
        estimates = (estimate_counts(levels[indices]) for indices in self._places)
        counts = np.minimum(next(estimates), self._totals.tokens)[self._codes]
        probability = (counts + 0.5) / self._totals.smoothed
        for has_context in self._deep:
            context_counts = np.maximum(np.roll(counts, 1)[has_context], 1)
            discounted = np.minimum(
                next(estimates), np.clip(counts[has_context], 1, context_counts) - 1
            )
            followers = np.minimum(next(estimates) + 1, context_counts - discounted)
            probability[has_context] = (
                discounted + followers * probability[has_context]
            ) / context_counts
            counts[has_context] = discounted + 1
        return probability
