"""A banded bit-parallel edit distance, as a Spark expression.

See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", Nordic
Journal of Computing 10(1), 2003.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcensus.llm.documents import bind_once, index_range

# The band of 2 * edits + 1 diagonals, plus a carry bit, must fit into a long.
MAX_EDITS = 30


def within_edit_distance(
    left: Column, right: Column, max_edits: int, row_limit: Column | None = None
) -> Column:
    """Check whether the Levenshtein distance of two texts, in code points, is within ``max_edits``.

    The common prefix and suffix do not affect the distance, so they are stripped first.
    ``row_limit`` optionally sets a stricter limit per row.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    limit = max_edits if row_limit is None else row_limit

    def is_within_limit(pair: Column) -> Column:
        char_arrays = F.transform(
            pair, lambda text: F.regexp_extract_all(text, F.lit("(?s)."), 0)
        )
        return (
            bind_once(
                char_arrays,
                lambda chars: _banded_edit_distance(chars[0], chars[1], max_edits),
            )
            <= limit
        )

    stripped_pair = bind_once(
        _strip_prefix_and_reverse(F.array(left, right)), _strip_prefix_and_reverse
    )
    return (F.abs(F.length(left) - F.length(right)) <= max_edits) & bind_once(
        stripped_pair, is_within_limit
    )


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit parity signature of the text's bigrams.

    One edit flips at most four bits, since it removes up to two bigrams and adds up to two.
    """

    def compute_signature(chars: Column) -> Column:
        def flip_bit(signature: Column, index: Column) -> Column:
            bigram_hash = F.hash(chars[index], chars[index + 1])
            return signature.bitwiseXOR(
                F.call_function("shiftleft", _long_literal(1), bigram_hash)
            )

        return F.aggregate(index_range(F.size(chars) - 1), _long_literal(0), flip_bit)

    return bind_once(F.split(text, ""), compute_signature)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix in code points, using binary search."""
    min_length = F.least(F.length(left), F.length(right))

    def bisect_step(bounds: Column, _: Column) -> Column:
        low, high = bounds[0], bounds[1]
        middle = F.shiftright(low + high + 1, 1)
        prefixes_match = F.left(left, middle) == F.left(right, middle)
        return F.when(prefixes_match, F.array(middle, high)).otherwise(
            F.array(low, middle - 1)
        )

    return F.aggregate(
        index_range(F.length(F.bin(min_length))),
        F.array(F.lit(0), min_length),
        bisect_step,
    )[0]


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two texts and reverse each remainder."""

    def reverse_suffixes(prefix_length: Column) -> Column:
        return F.transform(
            pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
        )

    return bind_once(common_prefix_length(pair[0], pair[1]), reverse_suffixes)


def _banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute the edit distance of two arrays whose lengths differ by at most ``limit``.

    A result above ``limit`` is not exact and only indicates that the limit was exceeded.

    Bit k represents row j - limit + k of matrix column j. ``up`` and ``down`` hold the positive and
    negative vertical deltas, and ``cost`` tracks the diagonal that ends in the last cell.
    """
    width = 2 * limit + 1
    band_mask = 2**width - 1
    length_diff = F.size(left) - F.size(right)

    def make_state(up: Column, down: Column, cost: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), cost.alias("cost"))

    def process_column(state: Column, j: Column) -> Column:
        up, down = state["up"], state["down"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(up) + up)
                .bitwiseXOR(up)
                .bitwiseOR(match_mask)
                .bitwiseOR(down)
            )

        def advance_state(diagonal_zero: Column) -> Column:
            horizontal_pos = down.bitwiseOR(F.bitwise_not(diagonal_zero.bitwiseOR(up)))
            horizontal_neg = diagonal_zero.bitwiseAND(up)
            shifted = F.shiftright(diagonal_zero.bitwiseAND(band_mask), 1)
            return make_state(
                horizontal_neg.bitwiseOR(
                    F.bitwise_not(shifted.bitwiseOR(horizontal_pos))
                ).bitwiseAND(band_mask),
                shifted.bitwiseAND(horizontal_pos),
                state["cost"] + 1 - F.getbit(diagonal_zero, length_diff + limit),
            )

        match_bits = (
            F.when(
                F.get(left, j + (k - limit)) == right[j], _long_literal(2**k)
            ).otherwise(0)
            for k in range(width)
        )
        next_state = bind_once(
            bind_once(reduce(add, match_bits), compute_diagonal_zero), advance_state
        )
        return F.when(state["cost"] > limit, state).otherwise(next_state)

    above_first_row = 2**limit - 1
    initial = make_state(
        _long_literal(band_mask - above_first_row),
        _long_literal(above_first_row),
        F.abs(length_diff),
    )
    return F.aggregate(index_range(F.size(right)), initial, process_column)["cost"]


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
