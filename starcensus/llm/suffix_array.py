"""Suffix arrays by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", DCC
2009, and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", CPM 2009.

Input text must be an array of small integers terminated by a unique sentinel value of 0.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcensus.llm.batches import lengths_to_offsets, concat_ranges, segment_sums

_PENDING = np.int32(-1)
_MIN_LOOKAHEAD = 1024
_SYMBOLS_PER_BATCH = 2**22


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the unsorted leftmost S-type (LMS) suffixes sorts the LMS substrings.
    initial_order = _induced_sort(text, is_s_type, lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[initial_order[is_lms[initial_order]]]
    ranks = _rank_substrings(text, lms_positions, lms_order)
    all_unique = ranks.max() + 1 == len(ranks)
    return _induced_sort(
        text, is_s_type, lms_positions[lms_order if all_unique else suffix_array(ranks)]
    )


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, indexed by text position.

    If both suffixes follow the same symbol, the value is the previous value minus one. Only the
    remaining (irreducible) values, whose sum is O(n log n), are computed by direct comparison.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    irreducible = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    ends = np.zeros(len(text), np.int64)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    ends[-1] = len(text) - 1
    return np.maximum.accumulate(ends) - np.arange(len(text))


def _classify(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of one symbol takes its last type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    return np.append(is_s_type, True)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at bucket ends, then induce L-type forwards and S-type backwards."""
    sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
    bucket_offsets = lengths_to_offsets(sizes)[::2]
    is_l_slot = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    lms = lms[np.argsort(text[lms], kind="stable")]
    cumulative_counts = np.cumsum(
        np.bincount(text[lms], minlength=len(bucket_offsets) - 1)
    )

    # Unused slots hold suffix 0, which induces nothing.
    order = np.where(is_l_slot, _PENDING, 0)
    order[(bucket_offsets[1:] - cumulative_counts)[text[lms]] + np.arange(len(lms))] = (
        lms
    )
    _sweep(order, np.roll(text * ~is_s_type, 1), bucket_offsets[:-1].copy())
    reversed_order = np.where(is_l_slot, order, _PENDING)[::-1].copy()
    reversed_order[-1] = order[0]
    _sweep(reversed_order, np.roll(text * is_s_type, 1), len(text) - bucket_offsets[1:])
    return reversed_order[::-1].copy()


def _sweep(
    order: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``order`` and append each suffix's predecessor to its symbol's bucket, in place.

    All suffixes before the next pending slot are final, so they are processed as one batch. A 0 in
    ``prev_symbols`` means that the predecessor is not of the type induced by this pass.
    """
    position, lookahead = 0, _MIN_LOOKAHEAD
    while position < len(order):
        window = order[position : position + lookahead]
        ready = window[: (window == _PENDING).argmax() or None]
        position = position + len(ready)
        lookahead = _MIN_LOOKAHEAD + 4 * len(ready)
        ready = ready[prev_symbols.take(ready).nonzero()]
        symbols = prev_symbols.take(ready)
        bucket_order = symbols.argsort(kind="stable")
        symbols = symbols.take(bucket_order)
        slots = (
            bucket_heads.take(symbols)
            + np.arange(len(symbols))
            - symbols.searchsorted(symbols)
        )
        order[slots] = ready.take(bucket_order) - 1
        bucket_heads.put(symbols, slots + 1)


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive ``starts``."""
    lengths = (np.diff(starts, append=starts[-1]) + 1)[order]
    starts = starts[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    spans = lengths[same_length]
    mismatches = (
        text[concat_ranges(starts[same_length], spans)]
        != text[concat_ranges(starts[same_length + 1], spans)]
    )
    is_distinct = np.ones(len(order) - 1, bool)
    is_distinct[same_length] = segment_sums(mismatches, lengths_to_offsets(spans)) > 0
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(is_distinct)
    return ranks


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return LCP lengths for pairs of distinct suffixes, growing the stride as pairs finish."""
    padded = np.pad(text, (0, len(text) + 8))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    stride = 8
    while len(active_pairs):
        windows = sliding_window_view(padded, stride)
        matched = lengths[active_pairs]
        mismatches = (
            windows[left[active_pairs] + matched]
            != windows[right[active_pairs] + matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active_pairs] = matched + np.where(all_equal, stride, first_mismatch)
        active_pairs = active_pairs[all_equal]
        stride = max(
            8,
            min(4 * stride, len(text), _SYMBOLS_PER_BATCH // max(len(active_pairs), 1)),
        )
    return lengths
