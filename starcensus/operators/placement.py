"""Range joins between repositories and windows, as equi-joins on a grid.

A condition of four inequalities would be planned as a nested loop. So the plane is cut into
tiles: a repository lies in one, a window is repeated for each that it touches, and only those
that share a tile are compared. Star tiles widen logarithmically, as repositories thin out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.functions.numbers import or_zero
from starcensus.operators.joins import HotKeys, fits_broadcast
from starcensus.operators.ranking import star_order, top_per_group
from starcensus.schemas import BOUNDS
from starcensus.scope import FIRST_DAY, PAGE_SIZE, RESULT_CAP

HAS_VALID_BOUNDS = "star_min <= star_max AND date_min <= date_max"

_TILE_KEYS = ("star_tile", "day_tile")
_STAR_TILE_SCALE = 16
_DAYS_PER_TILE = 256
_LAST_DAY_TILE = 63


def star_tile(stars: str) -> Column:
    return F.expr(f"int({_STAR_TILE_SCALE} * log1p(greatest({stars}, 0)))")


def day_tile(day: str) -> Column:
    """The first and the last tile are open-ended, which bounds the tiles of any window."""
    tile = f"datediff({day}, DATE '{FIRST_DAY}') div {_DAYS_PER_TILE}"
    return F.expr(f"int(least(greatest({tile}, 0), {_LAST_DAY_TILE}))")


def with_star_tiles(windows: DataFrame) -> DataFrame:
    tiles = F.sequence(star_tile("star_min"), star_tile("star_max"))
    return windows.withColumn("star_tile", F.explode(tiles))


def with_tiles(windows: DataFrame) -> DataFrame:
    """One row per window and tile that it touches."""
    tiles = F.sequence(day_tile("date_min"), day_tile("date_max"))
    return with_star_tiles(windows.where(HAS_VALID_BOUNDS)).withColumn(
        "day_tile", F.explode(tiles)
    )


def with_created_on(repos: DataFrame) -> DataFrame:
    """Add ``created_on``, which with ``stars`` is a repository's position in the plane."""
    return repos.withColumn("created_on", F.expr("CAST(created_at AS date)"))


class WindowGrid:
    """Distinct windows, which may overlap, ready to be joined to ``stars`` and ``created_on``.

    Few windows are broadcast, and the rows stay where they are. With many, both sides are
    shuffled by tile, and the crowded tiles are salted.
    """

    def __init__(self, windows: DataFrame) -> None:
        self._windows = windows
        self._tiles = with_tiles(windows)
        self._few = fits_broadcast(self._tiles)

    def inside(self, rows: DataFrame, spread_by: str = "repo_id") -> DataFrame:
        """Each row with each window that holds it."""
        return self._join(rows, "inner", spread_by)

    def outside(self, rows: DataFrame) -> DataFrame:
        """The repositories that no window holds."""
        return self._join(rows, "left_anti", spread_by="repo_id")

    def count(self, rows: DataFrame, name: str) -> DataFrame:
        """Every window with its number of rows. The rows of one point are joined only once."""
        points = rows.groupBy("stars", "created_on").agg(F.count("*").alias(name))
        placed = self._join(points, "inner", spread_by="stars, created_on")
        counts = placed.groupBy(*BOUNDS).agg(F.sum(name).alias(name))
        return self._windows.join(counts, list(BOUNDS), "left").withColumn(
            name, or_zero(name)
        )

    def drain(self, rows: DataFrame, cap: int = RESULT_CAP) -> DataFrame:
        """What search returns for each window: its ``cap`` most-starred rows, in pages."""
        members = top_per_group(
            self.inside(rows), BOUNDS, star_order(), cap, "position"
        )
        return members.withColumn(
            "page", F.expr(f"int((position - 1) div {PAGE_SIZE} + 1)")
        )

    def _join(self, rows: DataFrame, how: str, spread_by: str) -> DataFrame:
        own_tile = {"star_tile": star_tile("stars"), "day_tile": day_tile("created_on")}
        lies_in = "stars BETWEEN star_min AND star_max AND created_on BETWEEN date_min AND date_max"
        rows = rows.withColumns(own_tile)
        if self._few:
            tiles, keys = F.broadcast(self._tiles), _TILE_KEYS
        else:
            shuffled = self._tiles.hint("merge")
            rows, tiles, keys = HotKeys(rows, _TILE_KEYS).salt(
                rows, shuffled, spread_by
            )
        renamed = {key: f"window_{key}" for key in keys}
        same_tile = F.expr(
            " AND ".join(f"{ours} = {theirs}" for ours, theirs in renamed.items())
        )
        joined = rows.join(
            tiles.withColumnsRenamed(renamed), same_tile & F.expr(lies_in), how
        )
        return joined.drop(*renamed, *renamed.values())
