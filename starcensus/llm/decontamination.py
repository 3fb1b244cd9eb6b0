"""Detect verbatim or paraphrased benchmark items in a corpus.

Every passage of every document is compared with the items in a latent space, which detects shared
vocabulary regardless of word order. Only the resulting candidates are aligned word by word. Item
n-grams are also matched exactly, since a short quote may not make its passage similar to the item.

The benchmark is processed in blocks of bounded size. Each block is broadcast with its own latent
space, so the corpus is scanned but never shuffled. When there are multiple blocks, the corpus is
tokenized once and materialized.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import chain, filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starcensus.llm.batches import slice_batches
from starcensus.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_documents,
    doc_key_exprs,
    join_by_document,
    run_stages,
    text_or_empty,
    select_texts,
)
from starcensus.llm.latent import (
    PASSAGE_WORDS,
    ROWS_SCHEMA,
    SLICE_BYTES,
    STRIDE_WORDS,
    NUM_TERMS,
    Passages,
    compute_idf,
    vectorize_passages,
    randomized_svd,
    encode_word_hashes,
    hashes_to_term_ids,
    word_hashes,
)
from starcensus.sizing import useful_tasks
from starcensus.sources.scratch import materialize

# Approximate bytes of benchmark text collected and broadcast per block.
BLOCK_BYTES = 2**20

_PROBE_WORDS = 2 * PASSAGE_WORDS
_MAX_SCORES_PER_BATCH = 2**20

# N-gram lookups are prefiltered by a hash-indexed bitmap with 2 ** _NGRAM_HASH_BITS slots.
_NGRAM_HASH_BITS = 23
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Matches one character of a script written without spaces. U+30FC is the kana prolonged sound mark.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Each SVD task sends a full basis matrix, so tasks with fewer rows are not worth the overhead.
_ROWS_PER_TASK = 4096

# Weight of the corpus rows in the SVD matrix. They capture common wording; the items determine the rest.
_BACKGROUND_WEIGHT = 0.25

_LEAKS_ARROW_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "variant": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "kind": pa.string(),
    }
)
_LEAKS_SCHEMA = from_arrow_schema(_LEAKS_ARROW_SCHEMA)


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak thresholds and candidate retrieval settings.

    Every item with at least one word is searched for; items over 64 words are split into chunks.
    A match is assigned the first *kind* that applies:

    * ``aligned``: at least ``min_overlap`` of the item's words appear in order in one context window.
    * ``run``: ``run_words`` consecutive words match, regardless of cosine similarity. This search
      is exact.
    * ``paraphrase``: at least ``paraphrase_overlap`` of the words appear in order, with the answer
      nearby. If the item has no answer, its last ``answer_words`` words are used instead.

    Items with fewer than ``min_words`` words must match verbatim and in full. For these matches,
    each character of a script written without spaces counts as a word.

    * ``exact``: the answer is nearby, or the item has no answer and at least ``min_exact_words``
      words, or it has at least twice ``run_words`` words.
    * ``phrase``: any other match. These may be coincidental, as with "the sea".

    Every match is reported, and counts as a leak unless its kind is in ``tolerated``.

    A passage is a candidate if its cosine similarity is at least ``min_cosine`` times that of a
    perfect match, given the passage and item lengths. The latent space has ``rank`` dimensions and
    is fitted on the items and about ``fit_passages`` corpus passages. ``None`` fits on all passages,
    which takes three extra corpus passes per block. Term weights and the search itself always use
    the full corpus.
    """

    min_overlap: float = 0.7
    paraphrase_overlap: float = 0.45
    answer_words: int = 4
    min_words: int = 6
    min_cosine: float = 0.3
    rank: int = 192
    fit_passages: int | None = 10_000
    run_words: int = 8
    min_exact_words: int = 3
    tolerated: tuple[str, ...] = ("phrase",)

    def __post_init__(self) -> None:
        # A longer n-gram might not fit within any single chunk of a long item.
        if not 1 <= self.run_words <= PASSAGE_WORDS:
            raise ValueError(f"run_words must be from 1 to {PASSAGE_WORDS}")


class _Probe(NamedTuple):
    """A benchmark item, or a chunk of one, represented as word hashes."""

    item_id: int | None
    words: list[int]
    answer: list[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Check documents against a ``benchmark`` with ``item_id``, ``text`` and an optional ``answer``.

    Each output row has ``doc_id`` and ``contaminated``; the sorted ``item_ids``, maximum ``overlap``
    and ``answer_found`` aggregated over its leaks; and all ``matches`` as structs of ``item_id`` and
    ``kind``. Matching ignores case and punctuation. Null or empty texts on either side never match.
    An empty benchmark marks every document clean, and empty ``docs`` returns an empty DataFrame.
    Duplicate rows each get a result. Items with a null ID appear in ``matches`` but not in
    ``item_ids``. Texts are searched in full regardless of length.
    """

    def when_leak(col_name: str) -> Column:
        return F.when(_is_leak(search), F.col(col_name))

    matches_by_doc = (
        _find_matches(docs, benchmark, search)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(when_leak("item_id"))).alias("item_ids"),
            F.max(when_leak("overlap")).alias("overlap"),
            F.bool_or(when_leak("answer_found")).alias("answer_found"),
            F.sort_array(F.collect_set(F.struct("item_id", "kind"))).alias("matches"),
        )
    )
    doc_keys = docs.select(F.col("doc_id").cast("long"), *doc_key_exprs())
    return join_by_document(doc_keys, matches_by_doc, "left").selectExpr(
        "doc_id",
        "overlap IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(overlap, 0) AS overlap",
        "coalesce(answer_found, false) AS answer_found",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving all columns unchanged."""
    contaminated_keys = (
        _find_matches(docs, benchmark, search)
        .where(_is_leak(search))
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return join_by_document(
        pack_documents(docs), contaminated_keys, "left_anti"
    ).select("row.*")


def lcs_length(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Compute the longest common subsequence length, bit-parallel with a DP column in one integer."""
    position_masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << i
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(pattern) - unmatched.bit_count()


def _is_leak(search: ContaminationConfig) -> Column:
    return ~F.col("kind").isin(*search.tolerated)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    spark = docs.sparkSession
    items, n_blocks = _prepare_benchmark_items(benchmark)

    @cache
    def get_corpus(spaced: bool) -> DataFrame:
        texts = select_texts(docs).select(
            *doc_key_exprs(), F.make_valid_utf8("text").alias("text")
        )
        if n_blocks < 2:
            return texts
        tokenize = partial(_tokenize, spaced=spaced)
        return materialize(
            texts.mapInArrow(tokenize, "doc long, variant long, text binary")
        )

    def scan_corpus(texts: DataFrame, scan_fn: Callable, index: dict) -> DataFrame:
        broadcast_index = spark.sparkContext.broadcast(index)
        scan_fn = partial(scan_fn, index=broadcast_index, search=search)
        matches = materialize(texts.mapInArrow(scan_fn, _LEAKS_SCHEMA))
        broadcast_index.unpersist()
        return matches

    def search_blocks() -> DataFrame:
        texts = get_corpus(spaced=False)
        idf, n_passages = compute_idf(texts.select("text"))
        background, n_tasks = _build_background_rows(texts, idf, n_passages, search)
        match_dfs = [
            spark.createDataFrame(_LEAKS_ARROW_SCHEMA.empty_table(), _LEAKS_SCHEMA)
        ]
        for probes, short_probes in _iter_probe_blocks(items, n_blocks, search):
            if probes:
                match_dfs.append(
                    scan_corpus(
                        texts,
                        _scan_passages,
                        _build_latent_index(probes, background, n_tasks, idf, search),
                    )
                )
            if short_probes:
                match_dfs.append(
                    scan_corpus(
                        get_corpus(spaced=True),
                        _scan_short_probes,
                        _build_short_probe_index(short_probes, search),
                    )
                )
        return reduce(DataFrame.union, match_dfs)

    return run_stages(spark, search_blocks)


def _build_background_rows(
    texts: DataFrame, idf: np.ndarray, n_passages: int, search: ContaminationConfig
) -> tuple[DataFrame, int]:
    """Return the corpus rows of the SVD matrix and the number of tasks to use for them."""
    if search.fit_passages is None:
        # These rows are several times larger than their texts, so recompute them on each pass.
        scale = math.sqrt(_BACKGROUND_WEIGHT / max(n_passages, 1))
        n_tasks = min(useful_tasks(texts), n_passages // _ROWS_PER_TASK + 1)
        return vectorize_passages(texts.select("text"), idf, scale), n_tasks
    fraction = min(1.0, search.fit_passages / max(n_passages, 1))
    is_sampled = (
        F.shiftrightunsigned(F.xxhash64(*DOC_KEY_COLUMNS), 11) < fraction * 2**53
    )
    sample = texts.where(is_sampled).select("text").distinct()
    scale = math.sqrt(_BACKGROUND_WEIGHT / max(fraction * n_passages, 1))
    return (
        materialize(vectorize_passages(sample, idf, scale)),
        search.fit_passages // _ROWS_PER_TASK + 1,
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], spaced: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        words = encode_word_hashes(
            _segment_unspaced_scripts(batch["text"]) if spaced else batch["text"]
        )
        yield batch.select(DOC_KEY_COLUMNS).append_column("text", words)


def _prepare_benchmark_items(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated items and the number of blocks to split them into."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.make_valid_utf8(F.coalesce(answer, F.lit(""))).alias("answer"),
    ).distinct()
    total_bytes = items.agg(
        F.expr("sum(64L + octet_length(text) + octet_length(answer))")
    ).first()[0]
    return items, math.ceil((total_bytes or 0) / BLOCK_BYTES)


def _iter_probe_blocks(
    items: DataFrame, n_blocks: int, search: ContaminationConfig
) -> Iterator[tuple[list[_Probe], list[_Probe]]]:
    """Yield each block's probes for alignment and its short probes for exact matching."""
    for block in range(n_blocks):
        table = items.where(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block).toArrow()
        columns = [table[name].combine_chunks() for name in ("text", "answer")]
        word_lists = map(
            _to_word_hash_lists, [*columns, *map(_segment_unspaced_scripts, columns)]
        )
        probes, short_probes = [], []
        for item_id, words, answer, *segmented in zip(
            table["item_id"].to_pylist(), *word_lists
        ):
            full_probe = _Probe(item_id, *segmented)
            if len(words) >= max(search.min_words, 1):
                probes += [
                    _Probe(item_id, chunk, answer or chunk[-search.answer_words :])
                    for chunk in _chunk_words(words)
                ]
            elif full_probe.words:
                short_probes.append(full_probe)
        yield probes, short_probes


def _to_word_hash_lists(texts: pa.Array) -> list[list[int]]:
    hashes, offsets = word_hashes(texts)
    return [hashes[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def _segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Add spaces around each character of an unspaced script. Tokenized input is already segmented."""
    is_text = pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)
    return (
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        if is_text
        else texts
    )


def _chunk_words(words: list[int]) -> list[list[int]]:
    last_start = max(len(words) - _PROBE_WORDS, 0)
    return [
        words[start : start + _PROBE_WORDS]
        for start in [*range(0, last_start, PASSAGE_WORDS), last_start]
    ]


def _build_latent_index(
    probes: list[_Probe],
    background: DataFrame,
    n_tasks: int,
    idf: np.ndarray,
    search: ContaminationConfig,
) -> dict:
    """Build term and query vectors, scaled so a unit-norm passage scores 1 at the threshold."""
    term_counts = [
        Counter(hashes_to_term_ids(np.array(probe.words, np.uint64)).tolist())
        for probe in probes
    ]
    terms = [np.array(list(counts), np.int32) for counts in term_counts]
    weights = [
        idf[term_ids] * np.float32(list(counts.values()))
        for term_ids, counts in zip(terms, term_counts)
    ]
    weights = [vector / np.linalg.norm(vector) for vector in weights]
    rows = pa.table(
        {"terms": terms, "weights": [w / len(probes) ** 0.5 for w in weights]}
    )
    matrix = background.union(
        background.sparkSession.createDataFrame(rows, ROWS_SCHEMA)
    )

    vocabulary = np.unique(np.concatenate(terms))
    n_tasks += len(probes) // _ROWS_PER_TASK
    _, basis = randomized_svd(matrix.coalesce(n_tasks), vocabulary, search.rank)
    latent = np.stack(
        [w @ basis[np.searchsorted(vocabulary, t)] for t, w in zip(terms, weights)]
    )

    # Divide by each probe's squared norm in the latent space to compensate for projection loss.
    lengths = np.array([len(probe.words) for probe in probes])
    perfect_cosine = np.sqrt(
        np.minimum(lengths, PASSAGE_WORDS) / np.maximum(lengths, PASSAGE_WORDS)
    )
    thresholds = search.min_cosine * perfect_cosine * np.square(latent).sum(axis=1)
    vector_rows = np.zeros(NUM_TERMS, np.int32)
    vector_rows[vocabulary] = np.arange(1, len(vocabulary) + 1)
    return {
        "idf": idf,
        "vector_rows": vector_rows,
        "vectors": np.pad(basis * idf[vocabulary, None], ((1, 0), (0, 0))),
        "queries": (latent.T / np.maximum(thresholds, 1e-9)).astype(np.float32),
        "probes": list(map(tuple, probes)),
        "runs": _build_ngram_index([probe.words for probe in probes], search.run_words),
    }


def _build_short_probe_index(probes: list[_Probe], search: ContaminationConfig) -> dict:
    """Index the probes by prefix, with one n-gram index per prefix length."""
    prefixes = [probe.words[: search.run_words] for probe in probes]
    ngram_indexes = [
        _build_ngram_index(
            [prefix if len(prefix) == length else [] for prefix in prefixes], length
        )
        for length in set(map(len, prefixes))
    ]
    return {"probes": list(map(tuple, probes)), "runs": ngram_indexes}


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for shift in range(length):
        hashes += words[shift : shift + len(hashes)]
        hashes *= _NGRAM_HASH_MULTIPLIER
    return hashes


def _build_ngram_index(word_lists: list[list[int]], length: int) -> dict:
    """Build an inverted index from each n-gram hash to the indexes of the lists that contain it."""
    postings: dict[int, list[int]] = {}
    for list_idx, words in enumerate(word_lists):
        for ngram_hash in set(
            _hash_ngrams(np.array(words, np.uint64), length).tolist()
        ):
            postings.setdefault(ngram_hash, []).append(list_idx)
    bitmap = np.zeros(2**_NGRAM_HASH_BITS, bool)
    bitmap[[ngram_hash >> 64 - _NGRAM_HASH_BITS for ngram_hash in postings]] = True
    return {"length": length, "marked": bitmap, "holders": postings}


def _find_ngram_matches(
    words: np.ndarray, offsets: np.ndarray, index: dict
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, word offset, probe index) for each indexed n-gram found in the texts."""
    hashes = _hash_ngrams(words, index["length"])
    starts = np.flatnonzero(index["marked"][hashes >> np.uint64(64 - _NGRAM_HASH_BITS)])
    text_indexes = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + index["length"] <= offsets[text_indexes + 1]
    columns = text_indexes, starts - offsets[text_indexes], hashes[starts]
    for text_idx, start, ngram_hash in zip(
        *(column[in_bounds].tolist() for column in columns)
    ):
        for probe_idx in index["holders"].get(ngram_hash, ()):
            yield text_idx, start, probe_idx


def _scan_passages(
    batches: Iterable[pa.RecordBatch], index: Broadcast, search: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        passages = Passages(batch["text"])
        doc_keys = batch.select(DOC_KEY_COLUMNS).to_pylist()
        ngram_matches = {
            (text_idx, start - start % STRIDE_WORDS, probe_idx)
            for text_idx, start, probe_idx in _find_ngram_matches(
                passages.hashes, passages.bounds, index.value["runs"]
            )
        }
        latent_candidates = (
            (
                int(passages.text[passage_idx]),
                int(passages.start[passage_idx]),
                probe_idx,
            )
            for passage_idx, probe_idx in _find_candidates(passages, index.value)
        )
        matches = set()
        for text_idx, start, probe_idx in chain(
            ngram_matches, filterfalse(ngram_matches.__contains__, latent_candidates)
        ):
            probe = _Probe(*index.value["probes"][probe_idx])
            words = passages.hashes[
                passages.bounds[text_idx] : passages.bounds[text_idx + 1]
            ]
            overlap = _compute_overlap(probe, words, start)
            is_ngram_match = (text_idx, start, probe_idx) in ngram_matches
            kind = (
                "aligned"
                if overlap >= search.min_overlap
                else "run" if is_ngram_match else None
            )
            if kind or overlap >= search.paraphrase_overlap:
                answer_found = _contains_answer(probe, words, start)
                if kind or answer_found:
                    match = probe.item_id, overlap, answer_found, kind or "paraphrase"
                    matches.add((*doc_keys[text_idx].values(), *match))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_LEAKS_ARROW_SCHEMA.names, row)) for row in matches],
            _LEAKS_ARROW_SCHEMA,
        )


def _scan_short_probes(
    batches: Iterable[pa.RecordBatch], index: Broadcast, search: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        hashes, offsets = word_hashes(_segment_unspaced_scripts(batch["text"]))
        doc_keys = batch.select(DOC_KEY_COLUMNS).to_pylist()
        prefix_matches = chain.from_iterable(
            _find_ngram_matches(hashes, offsets, ngram_index)
            for ngram_index in index.value["runs"]
        )
        matches = set()
        for text_idx, start, probe_idx in prefix_matches:
            probe = _Probe(*index.value["probes"][probe_idx])
            words = hashes[offsets[text_idx] : offsets[text_idx + 1]]
            stop = start + len(probe.words)
            if words[start:stop].tolist() != probe.words:
                continue
            margin = len(probe.answer) + PASSAGE_WORDS
            contexts = (
                words[max(start - margin, 0) : start],
                words[stop : stop + margin],
            )
            answer_found = any(
                probe.answer and _contains_ngram(context.tolist(), probe.answer)
                for context in contexts
            )
            min_exact_length = (
                2 * search.run_words if probe.answer else search.min_exact_words
            )
            kind = (
                "exact"
                if answer_found or len(probe.words) >= min_exact_length
                else "phrase"
            )
            matches.add(
                (*doc_keys[text_idx].values(), probe.item_id, 1.0, answer_found, kind)
            )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_LEAKS_ARROW_SCHEMA.names, row)) for row in matches],
            _LEAKS_ARROW_SCHEMA,
        )


def _find_candidates(passages: Passages, index: dict) -> Iterator[tuple[int, int]]:
    """Yield the (passage index, probe index) pairs that meet the latent similarity threshold."""
    latent = passages.projected(index["vector_rows"], index["vectors"])
    latent /= passages.norms(index["idf"])[:, None]
    n_probes = len(index["probes"])
    batch_size = max(1, _MAX_SCORES_PER_BATCH // n_probes)
    for start in range(0, len(latent), batch_size):
        for flat_idx in np.flatnonzero(
            latent[start : start + batch_size] @ index["queries"] >= 1
        ).tolist():
            yield start + flat_idx // n_probes, flat_idx % n_probes


def _get_context_window(words: np.ndarray, start: int, margin: int) -> list[int]:
    return words[max(start - margin, 0) : start + PASSAGE_WORDS + margin].tolist()


def _compute_overlap(probe: _Probe, words: np.ndarray, start: int) -> float:
    """Return the fraction of the probe's words that appear in order in a passage's context window."""
    length = len(probe.words)
    return lcs_length(probe.words, _get_context_window(words, start, length)) / length


def _contains_answer(probe: _Probe, words: np.ndarray, start: int) -> bool:
    margin = len(probe.words) + len(probe.answer) + PASSAGE_WORDS
    return _contains_ngram(_get_context_window(words, start, margin), probe.answer)


def _contains_ngram(words: list[int], run: list[int]) -> bool:
    return any(words[i : i + len(run)] == run for i in range(len(words)))
