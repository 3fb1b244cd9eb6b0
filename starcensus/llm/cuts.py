"""Exact histogram-based search for the feature threshold with the highest information gain.

Spark counts the rows in each bin. At best, a split inside a bin covers all of its bad rows and none
of its good ones, so only bins where that upper bound exceeds the best gain so far are refined and
counted again. Only bin statistics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The number of initial log-scale bins per power of two, and of sub-bins per refined bin.
_BINS_PER_DOUBLING = 16
_PARTS = 256
_REFINE_BATCH_SIZE = 32


def information_gain(
    covered: np.ndarray, covered_bad: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the information gain of conditions from the total and bad row counts they cover."""
    return covered_bad * np.log2(
        np.maximum(covered_bad, 1) / np.maximum(covered, 1) / base_rate
    )


def find_best_split(
    rows: DataFrame, names: Sequence[str]
) -> tuple[float, tuple[str, bool, float] | None]:
    """Return the highest information gain and its split as (feature, side, threshold).

    ``rows`` has ``features`` and ``bad`` columns. Values must be finite, and at least one row must
    be bad. The split is ``None`` if no threshold has a positive gain.
    """
    feature_array = F.array(*(F.col("features")[name].cast("double") for name in names))
    values = rows.select(F.posexplode(feature_array).alias("feature", "value"), "bad")
    value = F.col("value")
    bins = _compute_bin_stats(
        values, F.signum(value), F.floor(_BINS_PER_DOUBLING * F.log2(F.abs(value)))
    )
    while True:
        bins = bins[np.lexsort([bins[:, 1], bins[:, 0]])]
        feature, low, high = bins[:, :3].T
        by_feature = np.split(bins[:, 3:], np.flatnonzero(np.diff(feature)) + 1)
        gain_below, gain_above, upper_bound = np.hstack(
            [_compute_gain_bounds(*counts.T) for counts in by_feature]
        )
        best_gain = max(gain_below.max(), gain_above.max(), 0)
        candidates = np.flatnonzero((upper_bound > best_gain) & (low < high))
        if not len(candidates):
            break
        candidates = candidates[
            np.argsort(-upper_bound[candidates], kind="stable")[:_REFINE_BATCH_SIZE]
        ]
        bins = np.vstack(
            [np.delete(bins, candidates, 0), _refine_bins(values, bins[candidates])]
        )
    if best_gain <= 0:
        return 0, None
    best_splits = np.argwhere(np.stack([gain_below, gain_above]) == best_gain)
    side, bin_idx = min(best_splits, key=lambda split: feature[split[1]])
    midpoint = (high[bin_idx] + low[bin_idx + 1]) / 2
    # The midpoint of two adjacent doubles may round up to the larger one.
    threshold = midpoint if midpoint < low[bin_idx + 1] else high[bin_idx]
    return best_gain, (names[int(feature[bin_idx])], bool(side), float(threshold))


def _compute_gain_bounds(rows: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Return the gains below and above each bin's upper edge, and an upper bound for splits within it."""
    base_rate = bad.sum() / rows.sum()
    rows_below = rows.cumsum()
    bad_below = bad.cumsum()
    rows_above = rows.sum() - rows_below
    bad_above = bad.sum() - bad_below
    bounds = information_gain(
        rows_below - rows + bad, bad_below, base_rate
    ), information_gain(rows_above + bad, bad_above + bad, base_rate)
    return np.stack(
        [
            information_gain(rows_below, bad_below, base_rate),
            information_gain(rows_above, bad_above, base_rate),
            np.maximum(*bounds),
        ]
    )


def _refine_bins(values: DataFrame, bins: np.ndarray) -> np.ndarray:
    cases = " ".join(
        f"WHEN feature = {feature:.0f} AND value BETWEEN {low!r}D AND {high!r}D "
        f"THEN {2 * _PARTS * i} + floor((value - {low!r}D) / {high - low!r}D * {_PARTS})"
        for i, (feature, low, high) in enumerate(bins[:, :3].tolist())
    )
    binned = values.withColumn("part", F.expr(f"CASE {cases} END")).where(
        "part IS NOT NULL"
    )
    return _compute_bin_stats(binned, F.col("part"))


def _compute_bin_stats(values: DataFrame, *part: Column) -> np.ndarray:
    """Collect each bin's feature index, min and max value, row count and bad row count."""
    agg_exprs = F.min("value"), F.max("value"), F.count("*"), F.count_if("bad")
    stats = values.groupBy("feature", *part).agg(
        F.array("feature", *agg_exprs).alias("range")
    )
    return np.array([row.range for row in stats.select("range").collect()], float)
