"""Crawl scope and upstream API limits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Lower bounds of the star bands, their labels, and the upper bound of the top band.
BAND_EDGES = (10, 20, 50, 100, 200, 500, 1000, 5000)
BAND_LABELS = (
    "10–19",
    "20–49",
    "50–99",
    "100–199",
    "200–499",
    "500–999",
    "1k–5k",
    "5k+",
)
STAR_CEILING = 10_000_000

# No repository was created before this date.
FIRST_DAY = date(2007, 1, 1)

# Search returns at most RESULT_CAP rows for a window, in pages of PAGE_SIZE.
RESULT_CAP = 1000
PAGE_SIZE = 100

# The fetcher gives up on a request after this many attempts.
MAX_ATTEMPTS = 4


def star_bands(
    min_stars: int = BAND_EDGES[0], max_stars: int = STAR_CEILING
) -> list[tuple[int, int]]:
    """Return the star bands clipped to a star range, as ascending pairs of inclusive bounds."""
    lower_bound = max(min_stars, BAND_EDGES[0])
    if lower_bound > max_stars:
        return []
    edges = [edge for edge in BAND_EDGES if lower_bound < edge <= max_stars]
    return list(zip([lower_bound, *edges], [*(edge - 1 for edge in edges), max_stars]))


@dataclass(frozen=True, kw_only=True)
class Scope:
    """The star range and creation date range to crawl, and the maximum rows per window.

    ``last_day`` has no default on purpose. Checkpoints match on exact bounds, so defaulting to
    the current date would make the crawl start over every day.
    """

    last_day: date
    first_day: date = FIRST_DAY
    min_stars: int = BAND_EDGES[0]
    max_stars: int = STAR_CEILING
    cap: int = RESULT_CAP

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"first day {self.first_day} is after last day {self.last_day}"
            )
        if not self.bands:
            raise ValueError(
                f"stars {self.min_stars}..{self.max_stars} touch no star band"
            )
        if self.cap < 1:
            raise ValueError("a window must be allowed to hold at least one row")

    @property
    def bands(self) -> list[tuple[int, int]]:
        return star_bands(self.min_stars, self.max_stars)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1
