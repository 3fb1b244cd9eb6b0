"""Ranked lexical search: a sharded inverted index with exact top-k retrieval.

Terms are the runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The
score is BM25 with k1 = 1.2 and b = 0.25, computed in integer arithmetic so that rankings do not
depend on summation order::

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    m      = 75 + (25 * n * N) div L
    score  = sum of weight * ((10**9 * tf) div (1000 * tf + 12 * m)) over the query's terms

``N`` is the number of documents with at least one term, ``L`` is their total term count and ``n``
is the term count of the document being scored.

The index is partitioned by document, not by term. A term that occurs in every document is therefore
spread over all shards, and neither texts nor postings are ever shuffled. Only document frequencies,
pre-aggregated in each task, and each task's top ``k`` hits per query are shuffled.

A large index is searched in waves that grow eightfold. Each wave uses every query's k-th best hit
so far as a threshold, which prunes most intervals without scoring them. A wave therefore emits
about ``7 k`` hits per query, rather than ``k`` from each of its tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcensus.llm.batches import (
    unflatten_strings,
    flatten_strings,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_batches,
    split_words,
)
from starcensus.llm.documents import run_stages, text_or_empty, select_texts
from starcensus.llm.range_maximum import (
    DOC_BITS,
    SHARD_DOCS,
    TopKHits,
    PostingLists,
    search_shard,
)
from starcensus.operators.joins import fits_broadcast, join_lookup
from starcensus.operators.ranking import top_per_group
from starcensus.schemas import Table
from starcensus.sizing import scan_tasks
from starcensus.sources.scratch import materialize, scratch_path

SHARD_BYTES = 8 * 2**20

# Queries are broadcast in blocks of about this size. Each block takes one pass over the index.
BLOCK_BYTES = 16 * 2**20

# To bound memory, queries run against a shard in batches of about this many postings.
_POSTINGS_AT_ONCE = 2**21

# Minimum number of tasks in the first wave. Files are assigned to waves by a hash of their name.
INITIAL_TASKS = 4
_SCALE_UP_FACTOR = 8
_WAVE_HASH_BUCKETS = 2**30

_TERM_OVERHEAD = 32
_NULL_DOC_ID = np.iinfo(np.int64).max

_RANKED = Table(
    "ranked", {"key": "long", "doc_id": "long", "score": "long", "rank": "int"}
)

# One row per shard. Posting lists are concatenated in ``terms`` order: ``docs`` uses two bytes per
# posting, and ``counts`` uses as many as the shard's maximum term frequency needs.
_INDEX_SCHEMA = """doc_ids array<long>, lengths array<long>, terms array<binary>, sizes array<int>,
    docs binary, counts binary"""

_TERM_BYTES = np.array(
    [
        ord(bytes([b]).lower()) if b > 0x7F or bytes([b]).isalnum() else 0x20
        for b in range(256)
    ],
    np.uint8,
)


class _QueryBlock(NamedTuple):
    """A block of queries: their keys, plus a ``query`` index, ``term`` and ``weight`` per term."""

    keys: np.ndarray
    query: np.ndarray
    term: pa.Array
    weight: np.ndarray


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Build the inverted index, write it to a new directory or scratch space, and return it.

    A null text has no terms. Texts are never split, so a very long one gets its own shard. Every
    row is a document, including duplicates. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    path = path or scratch_path(docs.sparkSession, "index")
    # Rows are megabytes in size, so the writer must check the row group size after every row.
    write_options = {
        "parquet.block.size": SHARD_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    select_texts(docs).mapInArrow(_build_shards, _INDEX_SCHEMA).write.options(
        **write_options
    ).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more stored indexes as a single index, which allows incremental indexing.

    Shards store counts, not scores, so rankings match those from indexing all documents together.
    """
    hash_bucket = F.expr(f"pmod(xxhash64(_metadata.file_name), {_WAVE_HASH_BUCKETS})")
    return (
        spark.read.schema(_INDEX_SCHEMA).parquet(*paths).withColumn("lot", hash_bucket)
    )


def search_index(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` needs ``item_id`` and ``text``; other columns are ignored. A term counts once per
    occurrence in the query. Only positive scores are returned, so a null or empty text, an empty
    index or an empty table yields no rows. Ties are broken by ascending ``doc_id``, nulls last.
    Query rows are deduplicated, and different texts with the same id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    return run_stages(index.sparkSession, lambda: _rank_documents(index, queries, k))


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Build a temporary index and search it, combining ``build_index`` and ``search_index``."""
    if k < 1:
        raise ValueError("k must be positive")
    return run_stages(
        docs.sparkSession, lambda: _rank_documents(build_index(docs), queries, k)
    )


def _rank_documents(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    doc_lengths = index.selectExpr("explode(lengths) AS n")
    n_docs, n_terms = doc_lengths.selectExpr(
        "count_if(n > 0)", "coalesce(sum(n), 0)"
    ).first()
    distinct_queries = queries.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    items = materialize(
        distinct_queries.withColumn("key", F.monotonically_increasing_id())
    )

    block_results = [_RANKED.empty(index.sparkSession)]
    for block in _blocks(_weight_query_terms(index, items, n_docs)):
        block_results.append(_rank_query_block(index, block, k, n_docs, n_terms))
    top_hits = reduce(DataFrame.union, block_results)
    return top_hits.join(items.drop("text"), "key").select(
        "item_id", "rank", "doc_id", "score"
    )


def _rank_query_block(
    index: DataFrame, block: _QueryBlock, k: int, n_docs: int, n_terms: int
) -> DataFrame:
    """Search the index in waves, using each query's k-th best hit so far as a pruning threshold."""
    sc = index.sparkSession.sparkContext
    top_hits = _RANKED.empty(index.sparkSession)
    # Broadcasts do not ship code, so the value must not contain a class from this package.
    block_broadcast = sc.broadcast(tuple(block))
    for wave in _split_index_into_waves(index):
        thresholds_broadcast = sc.broadcast(
            _get_score_thresholds(top_hits.where(f"rank = {k}"), block)
        )

        def search_partition(
            shards: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = _QueryBlock(*block_broadcast.value)
            top_k = TopKHits(len(queries.keys), k)
            top_k.set_bars(*thresholds_broadcast.value)
            yield _search_shards(shards, queries, top_k, n_docs, n_terms)

        hits = wave.mapInArrow(search_partition, "key long, doc_id long, score long")
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        top_hits = materialize(
            top_per_group(hits.union(top_hits.drop("rank")), ["key"], order, k)
        )
        thresholds_broadcast.destroy()
    block_broadcast.destroy()
    return top_hits


def _split_index_into_waves(index: DataFrame) -> list[DataFrame]:
    """Split the index into waves of increasing size. Each file is read by exactly one wave."""
    upper_bounds = [_WAVE_HASH_BUCKETS]
    n_tasks = scan_tasks(index)
    while (
        n_tasks * upper_bounds[0]
        >= INITIAL_TASKS * _SCALE_UP_FACTOR * _WAVE_HASH_BUCKETS
    ):
        upper_bounds.insert(0, upper_bounds[0] // _SCALE_UP_FACTOR)
    return [
        index.where(f"lot >= {start} AND lot < {end}")
        for start, end in pairwise([0, *upper_bounds])
    ]


def _get_score_thresholds(
    kth_hits: DataFrame, block: _QueryBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index within the block, score and document id of each k-th hit."""
    key, score, doc_id = kth_hits.select("key", "score", "doc_id").toArrow().columns
    query_indices = pc.index_in(key, pa.array(block.keys))
    return (
        query_indices.to_numpy(),
        score.to_numpy(),
        doc_id.fill_null(_NULL_DOC_ID).to_numpy(),
    )


def _weight_query_terms(index: DataFrame, items: DataFrame, n_docs: int) -> DataFrame:
    """Return the terms with positive weight (IDF times query term frequency) per query ``key``."""
    query_terms = materialize(
        items.select("key", "text").mapInArrow(
            _extract_query_terms, "key long, term binary, repeats long"
        )
    )
    index_terms = index.selectExpr("inline(arrays_zip(terms, sizes))").toDF(
        "term", "size"
    )
    distinct_terms = query_terms.select("term").distinct()
    if fits_broadcast(distinct_terms.selectExpr("string(term) AS term")):
        index_terms = index_terms.join(F.broadcast(distinct_terms), "term", "left_semi")
    doc_frequencies = materialize(
        index_terms.groupBy("term").agg(F.sum("size").alias("df"))
    )
    weight_expr = f"repeats * floor(1000 * ln({2 * n_docs + 2}D / (2 * df + 1)))"
    return (
        join_lookup(query_terms, doc_frequencies, ["term"], spread_by="key")
        .withColumn("weight", F.expr(weight_expr))
        .where("weight > 0")
        .groupBy("key")
        .agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
        .select("key", "terms.term", "terms.weight")
    )


def _blocks(weighted_queries: DataFrame) -> Iterator[_QueryBlock]:
    def build_block(rows: list[Row]) -> _QueryBlock:
        return _QueryBlock(
            keys=np.array([row.key for row in rows]),
            query=np.repeat(np.arange(len(rows)), [len(row.term) for row in rows]),
            term=pa.array(
                [bytes(term) for row in rows for term in row.term], pa.large_binary()
            ),
            weight=np.concatenate([row.weight for row in rows]),
        )

    buffer, buffer_bytes = [], 0
    for row in weighted_queries.toLocalIterator():
        buffer.append(row)
        buffer_bytes += sum(len(term) + _TERM_OVERHEAD for term in row.term)
        if buffer_bytes >= BLOCK_BYTES:
            yield build_block(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_block(buffer)


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, text lengths, and each posting's term id, text index and count."""
    data, offsets = flatten_strings(texts)
    words, offsets = split_words(
        unflatten_strings(_TERM_BYTES[data], offsets).view(pa.large_string())
    )
    encoded = pc.dictionary_encode(words.cast(pa.binary()))
    keys = encoded.indices.to_numpy().astype(np.int64) << DOC_BITS | parent_indices(
        offsets
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        encoded.dictionary,
        np.diff(offsets),
        keys >> DOC_BITS,
        keys % SHARD_DOCS,
        counts,
    )


def _split_into_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SHARD_BYTES):
        for start in range(0, len(batch), SHARD_DOCS):
            yield batch.slice(start, SHARD_DOCS)


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def wrap_in_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in _split_into_shards(batches):
        batch = batch.sort_by("doc_id")
        vocabulary, lengths, term_ids, doc_indices, counts = _build_postings(
            batch["text"]
        )
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        yield pa.record_batch(
            {
                "doc_ids": wrap_in_list(batch["doc_id"]),
                "lengths": wrap_in_list(pa.array(lengths)),
                "terms": wrap_in_list(vocabulary),
                "sizes": wrap_in_list(pa.array(np.bincount(term_ids), pa.int32())),
                "docs": [doc_indices.astype(np.uint16).tobytes()],
                "counts": [downcast_counts.tobytes()],
            }
        )


def _extract_query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_into_shards(batches):
        vocabulary, _, term_ids, row_indices, counts = _build_postings(batch["text"])
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "term": vocabulary.take(term_ids),
                "repeats": counts,
            }
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    block: _QueryBlock,
    top_k: TopKHits,
    n_docs: int,
    n_terms: int,
) -> pa.RecordBatch:
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        vocabulary = shard["terms"].values.cast(pa.large_binary())
        term_ids = pc.index_in(block.term, vocabulary).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(term_ids >= 0)
        if not len(matched_indices):
            continue
        unique_term_ids, list_indices = np.unique(
            term_ids[matched_indices], return_inverse=True
        )
        postings = _build_posting_lists(shard, unique_term_ids, n_docs, n_terms)
        nullable_ids = shard["doc_ids"].values
        doc_ids = nullable_ids.fill_null(_NULL_DOC_ID).to_numpy()
        null_id_mask = nullable_ids.is_null().to_numpy(zero_copy_only=False)

        query_indices, weights = (
            block.query[matched_indices],
            block.weight[matched_indices],
        )
        cumulative_postings = np.cumsum(
            np.bincount(query_indices, np.diff(postings.offsets)[list_indices])
        )
        split_points = np.flatnonzero(
            run_start_mask(cumulative_postings[query_indices] // _POSTINGS_AT_ONCE)
        )[1:]
        for terms in zip(
            *(
                np.split(column, split_points)
                for column in (query_indices, list_indices, weights)
            )
        ):
            search_shard(postings, doc_ids, null_id_mask, terms, top_k)
    hits = top_k.hits
    doc_id = pa.array(hits.doc_id, mask=hits.unnamed)
    return pa.record_batch(
        {"key": block.keys[hits.query], "doc_id": doc_id, "score": hits.score}
    )


def _build_posting_lists(
    shard: pa.StructScalar, terms: np.ndarray, n_docs: int, n_terms: int
) -> PostingLists:
    """Decode a shard's posting lists for ``terms`` and compute impacts from corpus-wide totals."""
    sizes = shard["sizes"].values.to_numpy()
    docs = np.frombuffer(shard["docs"].as_buffer(), np.uint16)
    counts = shard["counts"].as_buffer()
    posting_indices = concat_ranges(lengths_to_offsets(sizes)[terms], sizes[terms])
    tf = np.frombuffer(counts, f"u{len(counts) // len(docs)}")[posting_indices].astype(
        np.int64
    )
    norms = np.array(
        [75 + 25 * n * n_docs // n_terms for n in shard["lengths"].as_py()]
    )
    impacts = 10**9 * tf // (1000 * tf + 12 * norms[docs[posting_indices]])
    return PostingLists(sizes[terms], docs[posting_indices], impacts)
