"""Column expressions for bucketing star counts into bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcensus.scope import BAND_EDGES


def band_floor(stars_col: str) -> Column:
    """Return the lower bound of a star count's band, or 0 if it is null or below every band."""
    cases = " ".join(
        f"WHEN {stars_col} >= {edge} THEN {edge}" for edge in reversed(BAND_EDGES)
    )
    return F.expr(f"CASE {cases} ELSE 0 END")


def band_array(bands: Sequence[tuple[int, int]]) -> Column:
    """Return the bands as a literal array of ``(lo, hi)`` structs."""
    structs = ", ".join(f"named_struct('lo', {lo}, 'hi', {hi})" for lo, hi in bands)
    return F.expr(f"array({structs})")


def find_band(stars_col: str, bands: Sequence[tuple[int, int]]) -> Column:
    """Return ``(lo, hi, priority)`` for the band containing a star count, or null if none does.

    High bands contain few repositories and complete quickly, so the highest has priority 1.
    """
    cases = " ".join(
        f"WHEN {stars_col} BETWEEN {lo} AND {hi} "
        f"THEN named_struct('lo', {lo}, 'hi', {hi}, 'priority', {len(bands) - index})"
        for index, (lo, hi) in enumerate(bands)
    )
    return F.expr(f"CASE {cases} END")
