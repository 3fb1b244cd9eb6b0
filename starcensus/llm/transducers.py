"""Byte-level BPE token counting with two deterministic finite-state transducers.

The first marks where the pre-tokenizer pattern splits a text into pieces. The second reads each
piece's bytes and emits the change in token count on every transition. Neither requires sequential
processing: each input chunk defines a map from entry states to exit states, and a prefix scan
composes these maps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import product

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starcensus.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

# Character classes. Letters in the contractions 's 't 'm 'd, 're 've and 'll get separate classes.
_LETTER, _STMD, _RV, _E, _L, _NUMBER, _OTHER, _APOSTROPHE, _BLANK, _SPACING, _END = (
    range(11)
)
_CONTRACTION_CLASSES = {
    **dict.fromkeys("stmd", _STMD),
    "r": _RV,
    "v": _RV,
    "e": _E,
    "l": _L,
}
_CONTRACTION_CLASSES |= {"'": _APOSTROPHE, " ": _BLANK}
_UNCLASSIFIED = 255

# Splitter states, and output flags marking a piece start at the current or previous character.
(
    _FRESH,
    _IN_WORD,
    _IN_NUMBER,
    _IN_OTHER,
    _ON_BLANK,
    _ON_SPACING,
    _QUOTE,
    _NEED_E,
    _NEED_L,
) = range(9)
_HERE, _BEFORE = 1, 2

CHUNK_BYTES = 32

_COUNT_BITS = 10
_COUNT_BIAS = 2 ** (_COUNT_BITS - 1)
MAX_TOKEN_BYTES = _COUNT_BIAS // 2


def _split_step(state: int, char_class: int) -> tuple[int, int]:
    """Return the splitter's next state and boundary flags, which lag by at most one character."""
    run_states = {_NUMBER: _IN_NUMBER, _OTHER: _IN_OTHER, _APOSTROPHE: _IN_OTHER}
    run_state = (
        run_states | {_BLANK: _ON_BLANK, _SPACING: _ON_SPACING, _END: _FRESH}
    ).get(char_class, _IN_WORD)
    new_piece_state = _QUOTE if char_class == _APOSTROPHE else run_state
    if state in (_ON_BLANK, _ON_SPACING) and char_class != _END:
        if char_class in (_BLANK, _SPACING):
            return run_state, 0
        return (
            (run_state, _BEFORE)
            if state == _ON_BLANK
            else (new_piece_state, _BEFORE | _HERE)
        )
    if state == _QUOTE:
        contractions = {_STMD: _FRESH, _RV: _NEED_E, _L: _NEED_L}
        return (
            (contractions[char_class], 0)
            if char_class in contractions
            else _split_step(_IN_OTHER, char_class)
        )
    if state in (_NEED_E, _NEED_L):
        if char_class == (_E if state == _NEED_E else _L):
            return _FRESH, 0
        next_state, flags = _split_step(_IN_WORD, char_class)
        return next_state, flags | _BEFORE
    return (run_state, 0) if state == run_state != _FRESH else (new_piece_state, _HERE)


class Splitter:
    """The byte-level pre-tokenizer pattern, implemented as a transducer over character classes.

    Its state maps form a small monoid, so each map gets an id and composition is a table lookup.
    """

    def __init__(self) -> None:
        char_classes = range(_END + 1)
        states = range(_NEED_L + 1)
        transitions = np.array(
            [
                [_split_step(state, char_class) for state in states]
                for char_class in char_classes
            ]
        )
        maps = [*map(tuple, transitions[..., 0].tolist())]
        for first in maps:
            extended = (
                tuple(second[state] for state in first)
                for second in maps[: len(char_classes)]
            )
            maps.extend(
                dict.fromkeys(composed for composed in extended if composed not in maps)
            )
        composed = [
            maps.index(tuple(outer[s] for s in inner))
            for inner, outer in product(maps, maps)
        ]
        self._marks = _build_pair_lookup(transitions[..., 1])
        self._apply = _build_pair_lookup(np.array(maps))
        self._compose = _build_pair_lookup(np.reshape(composed, (len(maps), len(maps))))
        self._kinds = np.full(0x110000, _UNCLASSIFIED, np.uint8)

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each piece's start offset in the UTF-8 buffer, followed by the buffer length."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_classes = np.insert(
            self._classify(code_points), np.searchsorted(starts, offsets[1:]), _END
        )
        flags = self._marks.take(
            _pack_byte_pairs(char_classes, self._entry_states(char_classes))
        )
        is_piece_start = (flags & _HERE | np.roll(flags, -1) & _BEFORE) > 0
        return np.append(starts[is_piece_start[char_classes != _END]], len(data))

    def _entry_states(self, maps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with a recursive pairwise prefix scan."""
        states = np.full(len(maps), _FRESH, np.uint8)
        if len(maps) > 1:
            pairs = np.pad(maps, (0, len(maps) % 2)).view("<u2")
            states[::2] = self._entry_states(self._compose.take(pairs))
            states[1::2] = self._apply.take(
                _pack_byte_pairs(maps[:-1:2], states[:-1:2])
            )
        return states

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        unclassified = np.unique(code_points[char_classes == _UNCLASSIFIED])
        self._kinds[unclassified] = [
            _classify_character(chr(code_point)) for code_point in unclassified
        ]
        return self._kinds.take(code_points) if len(unclassified) else char_classes


def _classify_character(character: str) -> int:
    """Classify with the tokenizer's own pattern, as the set of letters varies by Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"a": _LETTER, "0": _NUMBER, "!": _OTHER}
    matches = (
        char_class
        for sample, char_class in samples.items()
        if len(split(sample + character)) == 1
    )
    return (
        _CONTRACTION_CLASSES[character]
        if character in _CONTRACTION_CLASSES
        else next(matches, _SPACING)
    )


def _build_pair_lookup(table: np.ndarray) -> np.ndarray:
    return np.pad(table.T, ((0, 0), (0, 256 - len(table)))).astype(np.uint8).ravel()


def _pack_byte_pairs(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return high.astype(np.uint16) << 8 | low


class MergeCounter:
    """BPE merges, implemented as a transducer from bytes to token count deltas.

    A state is the set of candidate merges that later bytes could still complete: their left token
    was the trailing token at the merge's rank, and the bytes read since are a prefix of their right
    token. Each candidate carries the number of tokens it would replace. Subset construction is
    lazy, as in regex engines, because real text reaches only a small fraction of all states.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._merges = merges
        self._by_left: dict[bytes, list[int]] = defaultdict(list)
        for rank, (left, _) in enumerate(merges):
            self._by_left[left].append(rank)

        # ``_hopes`` assigns ids to candidates: (merge ranks, number of right-token bytes matched).
        self._hopes = _IdRegistry()
        self._moves = {}
        self._fresh_hopes = {}
        self.forget_states()

    @property
    def n_states(self) -> int:
        return len(self._states.values)

    def forget_states(self) -> None:
        self._states = _IdRegistry(())
        self._table = np.zeros(256, np.int32)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each piece. Pieces must be non-empty.

        All chunks run in lockstep, first from the initial state and then from every exit state
        found for the preceding chunk. This covers the reachable part of each chunk's state map.
        Pointer doubling then composes the maps of each piece in a logarithmic number of steps.
        """
        n_chunks = -(-np.diff(offsets) // CHUNK_BYTES)
        chunk_offsets = lengths_to_offsets(n_chunks)
        piece_idx = parent_indices(chunk_offsets)
        starts = offsets[piece_idx] + CHUNK_BYTES * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining = offsets[piece_idx + 1] - starts

        # Each entry packs a chunk index and entry state into one integer; successor -1 ends a piece.
        pending = np.arange(len(piece_idx))
        entries, successors, counts = (np.zeros(0, np.int64) for _ in range(3))
        while len(pending):
            states, chunks = np.divmod(pending, len(piece_idx))
            exit_states, deltas = self._run(
                data, starts[chunks], remaining[chunks], states
            )
            next_entries = np.where(
                remaining[chunks] > CHUNK_BYTES,
                exit_states * len(piece_idx) + chunks + 1,
                -1,
            )
            entries = np.append(entries, pending)
            successors = np.append(successors, next_entries)
            counts = np.append(counts, deltas)
            pending = np.setdiff1d(next_entries[next_entries >= 0], entries)

        order = np.argsort(entries)
        links = np.where(
            successors < 0, -1, order[np.searchsorted(entries[order], successors)]
        )
        while len(active := np.flatnonzero(links >= 0)):
            counts[active] += counts[links[active]]
            links[active] = links[links[active]]
        return counts[chunk_offsets[:-1]]

    def _run(self, data, starts, lengths, states) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state and return the exit states and token count deltas."""
        states, deltas = states.copy(), np.zeros(len(states), np.int64)
        active = np.arange(len(states))
        for step in range(min(CHUNK_BYTES, lengths.max())):
            active = active[lengths[active] > step]
            table_idx = states[active] << 8 | data[starts[active] + step]
            missing = np.unique(table_idx[self._table[table_idx] == 0])
            if len(missing):
                self._table[missing] = [
                    self._transition(*divmod(idx, 256)) for idx in missing.tolist()
                ]
                self._table.resize(256 * self.n_states, refcheck=False)
            transitions = self._table[table_idx]
            states[active] = transitions >> _COUNT_BITS
            deltas[active] += (transitions & 2**_COUNT_BITS - 1) - _COUNT_BIAS
        return states, deltas

    def _transition(self, state: int, byte: int) -> int:
        """Return the next state and the token count delta, packed into one integer."""
        completed, candidates = [], []
        for candidate, n_replaced in self._states.values[state]:
            if transition := (
                self._moves.get(candidate) or self._expand(candidate)
            ).get(byte):
                rank, next_candidate = transition
                if rank is not None:
                    completed.append((rank, n_replaced))
                if next_candidate is not None:
                    candidates.append((next_candidate, n_replaced))

        # Extend the new byte leftwards by repeatedly applying the lowest-ranked matching merge. Each
        # intermediate token could instead merge with later bytes, if that merge has a lower rank.
        token, n_replaced = bytes([byte]), 0
        for rank, n_replaced_by_merge in sorted(completed):
            left, right = self._merges[rank]
            if right == token:
                candidates.append((self._hope_of(token, rank), n_replaced))
                token = left + right
                n_replaced = n_replaced_by_merge
        candidates.append((self._hope_of(token, len(self._merges)), n_replaced))

        delta = 1 - n_replaced
        next_state = sorted(
            (candidate, n + delta)
            for candidate, n in candidates
            if candidate is not None
        )
        return (
            self._states.number(tuple(next_state)) << _COUNT_BITS | delta + _COUNT_BIAS
        )

    def _hope_of(self, left: bytes, before_rank: int) -> int | None:
        if (left, before_rank) not in self._fresh_hopes:
            ranks = self._by_left.get(left, [])
            eligible_ranks = tuple(ranks[: bisect_left(ranks, before_rank)])
            candidate = (
                self._hopes.number((eligible_ranks, 0)) if eligible_ranks else None
            )
            self._fresh_hopes[left, before_rank] = candidate
        return self._fresh_hopes[left, before_rank]

    def _expand(self, candidate: int) -> dict[int, tuple[int | None, int | None]]:
        """Map each byte that advances a candidate to (completed merge rank, next candidate)."""
        ranks, n_matched = self._hopes.values[candidate]
        completed, pending = {}, defaultdict(list)
        for rank in ranks:
            right = self._merges[rank][1]
            if len(right) == n_matched + 1:
                completed[right[n_matched]] = rank
            else:
                pending[right[n_matched]].append(rank)
        successors = {
            b: self._hopes.number((tuple(rest), n_matched + 1))
            for b, rest in pending.items()
        }
        self._moves[candidate] = {
            b: (completed.get(b), successors.get(b)) for b in {*completed, *successors}
        }
        return self._moves[candidate]


class _IdRegistry:
    """Assigns sequential ids to distinct values in insertion order."""

    def __init__(self, *values) -> None:
        self.values = list(values)
        self._numbers = {value: value_id for value_id, value in enumerate(values)}

    def number(self, value) -> int:
        value_id = self._numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id
