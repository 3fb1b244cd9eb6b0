"""Top-k search over one shard's posting lists, using range-maximum queries for pruning.

An *interval* is a range of the shard's documents not yet scored for a query. It has one *span* per
query term: the postings that fall within the range. A sparse table returns a span's maximum impact
in two lookups, and the weighted sum of these maxima is an upper bound on every score in the
interval. The intervals with the highest bounds are split at their maximum-impact document, which is
scored during the split. Intervals whose bound cannot reach the top k are pruned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starcensus.llm.batches import lengths_to_offsets, run_start_mask

# A table entry packs an impact (under 20 bits) in the high bits and a document code in the low bits.
DOC_BITS = 12
SHARD_DOCS = 1 << DOC_BITS

# Bit reversal maps a document index to its code and back. When impacts tie, the largest code lies
# well inside the range, so a run of duplicates is bisected instead of shrinking one at a time.
_REVERSED = np.array(
    [int(f"{n:0{DOC_BITS}b}"[::-1], 2) for n in range(SHARD_DOCS)], np.uint32
)

_MAX_GAIN = 1 << (62 - DOC_BITS)


class PostingLists:
    """Concatenated posting lists, each sorted by document and indexed by a sparse table.

    ``table[level, i]`` is the maximum of the ``2 ** level`` entries starting at ``i``. The lists
    share one array; cells whose range crosses a list boundary are never read.
    """

    def __init__(
        self, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        self.offsets = lengths_to_offsets(sizes)
        self._keys = np.repeat(np.arange(len(sizes)) << DOC_BITS, sizes) | docs
        self._table = np.zeros(
            (int(sizes.max(initial=1)).bit_length(), len(docs)), np.uint32
        )
        self._table[0] = impacts.astype(np.uint32) << DOC_BITS | _REVERSED[docs]
        for level in range(1, len(self._table)):
            prev_row = self._table[level - 1]
            half = 1 << (level - 1)
            np.maximum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def maximum(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the maximum entry of each span. Spans must be non-empty."""
        level = np.frexp((stop - start).astype(np.float32))[1] - 1
        row_offset = level.astype(np.int64) * self._table.shape[1]
        cells = self._table.ravel()
        return np.maximum(
            cells[row_offset + start], cells[row_offset + stop - (1 << level)]
        )

    def seek(self, start: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the offset range and impact (0 if absent) of ``doc`` in each ``start``'s list."""
        search_key = self._keys[start] & -SHARD_DOCS | doc
        position = np.searchsorted(self._keys, search_key)
        found = self._keys.take(position, mode="clip") == search_key
        impact = self._table[0].take(position, mode="clip") >> DOC_BITS
        return position, position + found, impact * found


class Hits(NamedTuple):
    """Scored documents. A null id is flagged in ``unnamed`` and stored as the maximum id value."""

    query: np.ndarray
    score: np.ndarray
    doc_id: np.ndarray
    unnamed: np.ndarray


class TopKHits:
    """Running top ``k`` hits per query. Shards that share an instance share pruning thresholds."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.hits = Hits(*np.zeros((3, 0), np.int64), np.zeros(0, bool))
        self._k = k
        self._last_score = np.ones(n_queries, np.int64)
        self._last_id = np.full(n_queries, np.iinfo(np.int64).max)

    def admit(
        self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray
    ) -> np.ndarray:
        """Check that each score is positive and no worse than its query's k-th, with ties by id."""
        threshold = self._last_score[query]
        return (score > threshold) | (score == threshold) & (
            doc_id <= self._last_id[query]
        )

    def offer(self, hits: Hits) -> None:
        admitted = self.admit(hits.query, hits.score, hits.doc_id)
        if not admitted.any():
            return
        merged = Hits(
            *(np.concatenate([old, new[admitted]]) for old, new in zip(self.hits, hits))
        )
        order = np.lexsort((merged.unnamed, merged.doc_id, -merged.score, merged.query))
        rank = _places(merged.query[order])
        self.hits = Hits(*(column[order[rank < self._k]] for column in merged))
        kth_idx = order[rank == self._k - 1]
        self.set_bars(
            merged.query[kth_idx], merged.score[kth_idx], merged.doc_id[kth_idx]
        )

    def set_bars(
        self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray
    ) -> None:
        """Set the given queries' pruning thresholds to their k-th best hits, from any shard."""
        self._last_score[query], self._last_id[query] = score, doc_id


class _Spans(NamedTuple):
    weight: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class _Heads(NamedTuple):
    query: np.ndarray
    first_doc: np.ndarray
    peak_doc: np.ndarray
    bound: np.ndarray
    n_spans: np.ndarray


class _Intervals(NamedTuple):
    """Interval headers and their spans, concatenated in interval order."""

    heads: _Heads
    spans: _Spans

    def where(self, mask: np.ndarray) -> _Intervals:
        span_idx = np.flatnonzero(np.repeat(mask, self.heads.n_spans))
        return _Intervals(
            _Heads(*(column[mask] for column in self.heads)),
            _Spans(*(column[span_idx] for column in self.spans)),
        )


def search_shard(
    postings: PostingLists,
    doc_ids: np.ndarray,
    null_id_mask: np.ndarray,
    terms: tuple[np.ndarray, np.ndarray, np.ndarray],
    top_hits: TopKHits,
) -> int:
    """Update ``top_hits`` with this shard's qualifying documents and return the number scored.

    ``terms`` holds the query, posting list and weight of each query term, sorted by query.
    Documents are indexed by ascending id. The search is vectorised: each iteration splits the top
    half of every query's pending intervals in a few array operations, regardless of their number.
    """
    query, list_idx, weight = terms
    full_spans = _Spans(
        weight, postings.offsets[list_idx], postings.offsets[list_idx + 1]
    )
    queries = np.arange(query.max(initial=0) + 1)
    pending = _build_bounded_intervals(
        postings, query, queries, np.zeros_like(queries), full_spans
    )
    n_scored = 0
    while len(pending.heads.query):
        heads = pending.heads
        is_candidate = top_hits.admit(
            heads.query, heads.bound, doc_ids[heads.first_doc]
        )
        is_selected = _select_top_half(heads, is_candidate)
        heads, (weight, start, stop) = pending.where(is_selected)

        interval_idx = np.repeat(np.arange(len(heads.query)), heads.n_spans)
        left_stop, right_start, impact = postings.seek(
            start, heads.peak_doc[interval_idx]
        )
        score = np.add.reduceat(weight * impact, lengths_to_offsets(heads.n_spans)[:-1])
        top_hits.offer(
            Hits(
                heads.query,
                score,
                doc_ids[heads.peak_doc],
                null_id_mask[heads.peak_doc],
            )
        )
        n_scored += len(score)

        pending = _concat_intervals(
            pending.where(is_candidate & ~is_selected),
            _build_bounded_intervals(
                postings,
                interval_idx,
                heads.query,
                heads.first_doc,
                _Spans(weight, start, left_stop),
            ),
            _build_bounded_intervals(
                postings,
                interval_idx,
                heads.query,
                heads.peak_doc + 1,
                _Spans(weight, right_start, stop),
            ),
        )
    return n_scored


def _build_bounded_intervals(
    postings: PostingLists,
    interval_idx: np.ndarray,
    query: np.ndarray,
    first_doc: np.ndarray,
    spans: _Spans,
) -> _Intervals:
    """Group spans by ``interval_idx`` and compute score bounds, dropping empty intervals."""
    non_empty = np.flatnonzero(spans.start < spans.stop)
    interval_idx, spans = interval_idx[non_empty], _Spans(
        *(column[non_empty] for column in spans)
    )
    group_starts = np.flatnonzero(run_start_mask(interval_idx))
    max_entry = postings.maximum(spans.start, spans.stop)
    gain = spans.weight * (max_entry >> DOC_BITS)
    packed = np.minimum(gain, _MAX_GAIN) << DOC_BITS | max_entry & (SHARD_DOCS - 1)
    heads = _Heads(
        query=query[interval_idx[group_starts]],
        first_doc=first_doc[interval_idx[group_starts]],
        peak_doc=_REVERSED[
            np.maximum.reduceat(packed, group_starts) & (SHARD_DOCS - 1)
        ],
        bound=np.add.reduceat(gain, group_starts),
        n_spans=np.diff(group_starts, append=len(interval_idx)),
    )
    return _Intervals(heads, spans)


def _select_top_half(heads: _Heads, is_candidate: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(is_candidate)
    order = candidates[np.lexsort((-heads.bound[candidates], heads.query[candidates]))]
    query = heads.query[order]
    is_selected = np.zeros(len(is_candidate), bool)
    is_selected[order[2 * _places(query) < np.bincount(query)[query]]] = True
    return is_selected


def _concat_intervals(*parts: _Intervals) -> _Intervals:
    heads, spans = zip(*parts)
    return _Intervals(
        _Heads(*map(np.concatenate, zip(*heads))),
        _Spans(*map(np.concatenate, zip(*spans))),
    )


def _places(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    index = np.arange(len(groups))
    return index - np.maximum.accumulate(np.where(run_start_mask(groups), index, 0))
