"""Numeric helpers shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to inclusive bounds. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_scaled(value: Column, places: int) -> Column:
    """Scale, round and scale back in double precision to match the site's rounding.

    This differs from ``round(value, places)``, which uses the decimal representation. For example,
    0.285 is stored as a slightly smaller double, so it rounds to 0.28 here.
    """
    scale = float(10**places)
    return F.round(value * scale) / scale


def fraction_of_max(value: Column) -> Column:
    """Normalize a value for a bar chart, dividing by the greater of the column maximum and 1.

    The window moves all rows to a single partition, so use this only on summaries of bounded size.
    """
    return value / F.greatest(F.max(value).over(Window.partitionBy()), F.lit(1))
