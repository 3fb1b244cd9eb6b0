"""Geometry of crawl windows: rectangles of star counts and creation dates, with inclusive bounds.

These functions take and return SQL strings so that they can be nested inside SQL lambdas. A
``node`` is a struct of the four bounds.
"""

from __future__ import annotations

from collections.abc import Callable

from starcensus.schemas import BOUNDS
from starcensus.scope import PAGE_SIZE, RESULT_CAP


def window_struct(*bounds: str | int) -> str:
    fields = ", ".join(
        f"'{name}', {value}" for name, value in zip(BOUNDS, bounds, strict=True)
    )
    return f"named_struct({fields})"


def spans_stars(node: str) -> str:
    return f"{node}.star_min < {node}.star_max"


def can_split(node: str) -> str:
    return f"({spans_stars(node)} OR {node}.date_min < {node}.date_max)"


def area(node: str) -> str:
    """Return the number of (star count, day) points in the window."""
    star_span = f"bigint({node}.star_max) - {node}.star_min + 1"
    return f"({star_span}) * (datediff({node}.date_max, {node}.date_min) + 1)"


def bisect_window(node: str) -> tuple[str, str]:
    """Split a window into lower and upper halves by stars, or by date if it spans one star value."""
    star_min, star_max, date_min, date_max = (f"{node}.{name}" for name in BOUNDS)
    by_stars = spans_stars(node)
    star_mid = _star_midpoint(node)
    date_mid = _date_midpoint(node)
    return (
        window_struct(
            star_min, star_mid, date_min, f"IF({by_stars}, {date_max}, {date_mid})"
        ),
        window_struct(
            f"{star_mid} + int({by_stars})",
            star_max,
            f"IF({by_stars}, {date_min}, {date_mid} + 1)",
            date_max,
        ),
    )


def in_lower_half(node: str, stars: str, day: str) -> str:
    """Check whether a point in the window lies in its lower half."""
    return f"IF({spans_stars(node)}, {stars} <= {_star_midpoint(node)}, {day} <= {_date_midpoint(node)})"


def bisection_path(
    root: str,
    stars: str,
    day: str,
    max_depth: str | int,
    should_split: Callable[[str], str] = can_split,
) -> str:
    """Return the array of windows containing a point: ``root``, then up to ``max_depth`` nested halves.

    Split points depend only on a window's bounds; the data only determines where splitting stops.
    The whole tree can therefore be counted in one pass rather than level by level.
    """
    lower, upper = bisect_window("parent")
    child = f"""transform(
        filter(slice(path, -1, 1), parent -> {should_split("parent")}),
        parent -> IF({in_lower_half("parent", stars, day)}, {lower}, {upper})
    )"""
    steps = f"array_repeat(0, {max_depth})"
    return f"aggregate({steps}, array({root}), (path, step) -> concat(path, {child}))"


def page_count(total_count: str, cap: int = RESULT_CAP) -> str:
    """Return the number of pages needed to fetch a window. An empty one still takes one request."""
    return f"int(greatest(1, ceil(least({total_count}, {cap}) / {PAGE_SIZE})))"


def _star_midpoint(node: str) -> str:
    return f"int(shiftright(bigint({node}.star_min) + {node}.star_max, 1))"


def _date_midpoint(node: str) -> str:
    return f"date_add({node}.date_min, shiftright(datediff({node}.date_max, {node}.date_min), 1))"
