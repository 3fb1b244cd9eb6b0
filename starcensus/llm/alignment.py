"""Find the minimum edit distance matches of a word sequence in a text, with their edit operations.

See Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
programming", Journal of the ACM 46(3), 1999. Each matrix column is encoded as two bit vectors, so
long patterns add little cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class AlignedSpan(NamedTuple):
    """A matched word span. ``steps`` lists its ``=matched``, ``-deleted`` and ``+inserted`` words."""

    start: int
    stop: int
    edits: int
    steps: list[str]


class FuzzyPattern:
    def __init__(self, words: Sequence[str]) -> None:
        self.words = words
        self._places: dict[str, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def quotes(
        self, text: Sequence[str], span: range, max_edits: int
    ) -> Iterator[AlignedSpan]:
        """Yield the best match in ``span`` within ``max_edits``, then repeat on either side of it."""
        spans = [span]
        while spans:
            span = spans.pop()
            if len(span) >= max(len(self.words) - max_edits, 1):
                match = self.best(text, span)
                if match.edits <= max_edits and match.start < match.stop:
                    yield match
                    spans += [
                        range(span.start, match.start),
                        range(match.stop, span.stop),
                    ]

    def best(self, text: Sequence[str], span: range) -> AlignedSpan:
        """Return the match with the lowest edit distance, breaking ties by earliest end position."""
        n_words = len(self.words)
        full_mask = (1 << len(self.words)) - 1
        columns = [(full_mask, 0)]
        for word in text[span.start : span.stop]:
            (v_pos, v_neg), eq_mask = columns[-1], self._places.get(word, 0)
            diag_zero = (eq_mask & v_pos) + v_pos ^ v_pos | eq_mask | v_neg
            h_pos = (v_neg | ~(diag_zero | v_pos)) << 1
            h_neg = (diag_zero & v_pos) << 1
            columns.append(
                (
                    (h_neg | ~(diag_zero | h_pos)) & full_mask,
                    diag_zero & h_pos & full_mask,
                )
            )

        def get_distance(row: int, column: int) -> int:
            (v_pos, v_neg), prefix_mask = columns[column], (1 << row) - 1
            return (v_pos & prefix_mask).bit_count() - (v_neg & prefix_mask).bit_count()

        distances = [v_pos.bit_count() - v_neg.bit_count() for v_pos, v_neg in columns]
        row, steps = n_words, []
        column = end_column = distances.index(min(distances))
        while row:
            pattern_word = self.words[row - 1]
            distance = get_distance(row, column)
            text_word = text[span.start + column - 1] if column else None
            if text_word == pattern_word:
                steps.append(f"={text_word}")
                row, column = row - 1, column - 1
            elif get_distance(row - 1, column) < distance:
                steps.append(f"-{pattern_word}")
                row -= 1
            elif get_distance(row, column - 1) < distance:
                steps.append(f"+{text_word}")
                column -= 1
            else:
                steps += [f"+{text_word}", f"-{pattern_word}"]
                row, column = row - 1, column - 1
        return AlignedSpan(
            span.start + column,
            span.start + end_column,
            distances[end_column],
            steps[::-1],
        )
