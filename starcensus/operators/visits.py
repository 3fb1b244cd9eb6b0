"""Incremental visit state from the fetch log. New pages affect only their window and its ancestors.

A window's checkpoint is derived from its latest fully paginated visit, its latest split if both
children are complete, and the checkpoint it had before either. All three are stored, so a
checkpoint can be recomputed, or rolled back when a late-arriving page shows that a visit was
incomplete. The result is therefore independent of page arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.bands import band_floor
from starcensus.functions.windows import bisect_window, window_struct
from starcensus.operators.checkpoints import finished_splits
from starcensus.operators.placement import HAS_VALID_BOUNDS, WindowGrid
from starcensus.operators.scans import with_global_rank
from starcensus.schemas import BOUND_COLUMNS, BOUNDS, Table
from starcensus.sources.scratch import materialize

_VISIT_TYPE = (
    "struct<seq: bigint, total_count: int, fetched: int, done_at: timestamp_ntz>"
)
_CHECKPOINT_TYPE = (
    "struct<total_count: int, fetched: int, done_at: timestamp_ntz, interior: boolean>"
)

# Windows are bisected by stars until one value is left, then by days. Every ancestor either has
# the window's single star value or spans several, so all ancestors fall in two partitions.
VISITED = Table(
    "visited_windows",
    BOUND_COLUMNS
    | {"leaf": _VISIT_TYPE, "split": _VISIT_TYPE, "is_open": "boolean"}
    | {"halves_done": "boolean", "before": _CHECKPOINT_TYPE},
    key=BOUNDS,
    partition_by=("IF(star_min = star_max, star_min, NULL)",),
)

_SUMMARY_COLUMNS = (*BOUNDS, "leaf", "split", "is_open")


def summarize_visits(states: DataFrame) -> DataFrame:
    """Aggregate ``window_states`` into the latest ``leaf`` and ``split`` visits per window.

    ``is_open`` is true if any of the window's visits is open.
    """
    visit_expr = (
        "struct(last_seq AS seq, total_count, fetched, last_fetched_at AS done_at)"
    )
    return states.groupBy(*BOUNDS).agg(
        F.expr(f"max(IF(state = 'done', {visit_expr}, NULL)) AS leaf"),
        F.expr(f"max(IF(state = 'split', {visit_expr}, NULL)) AS split"),
        F.expr("bool_or(state = 'open') AS is_open"),
    )


def get_ancestor_partition_keys(windows: DataFrame) -> DataFrame:
    """Return keys for all ``VISITED`` partitions that may hold the windows or their ancestors."""
    return windows.selectExpr("star_min", "explode(array(star_max, NULL)) AS star_max")


def with_ancestors(changed: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the changed summaries plus those of the stored split windows that contain them."""
    splits = visited.where("split IS NOT NULL").select(*_SUMMARY_COLUMNS)
    corners = changed.selectExpr(
        "star_min AS stars",
        "date_min AS created_on",
        "star_max AS top",
        "date_max AS last_day",
    )
    candidates = WindowGrid(splits.select(*BOUNDS)).inside(corners, "stars, created_on")
    ancestors = candidates.where("top <= star_max AND last_day <= date_max").select(
        *BOUNDS
    )
    # A request can specify a zero-area window, which contains nothing but still has children.
    ancestors = ancestors.union(
        splits.where(f"NOT ({HAS_VALID_BOUNDS})").select(*BOUNDS)
    )
    unchanged_ancestors = ancestors.distinct().join(changed, list(BOUNDS), "left_anti")
    return changed.unionByName(
        splits.join(unchanged_ancestors, list(BOUNDS), "left_semi")
    )


def get_child_windows(summaries: DataFrame) -> DataFrame:
    """Return the bounds of both children of each split window."""
    children_expr = f"inline(array({', '.join(bisect_window(window_struct(*BOUNDS)))}))"
    return summaries.where("split IS NOT NULL").selectExpr(children_expr)


def resolve_checkpoints(
    summaries: DataFrame, visited: DataFrame, windows: DataFrame
) -> DataFrame:
    """Compute new ``VISITED`` rows, each with its ``checkpoint`` and an ``is_changed`` flag.

    ``summaries`` must include their ancestors. ``windows`` must include the stored checkpoints of
    those windows and their children. A checkpoint written by another job is preserved until the
    checkpoint derived from the log changes.
    """
    previous = visited.selectExpr(
        *BOUNDS, "struct(leaf, split, halves_done, before) AS former"
    )
    stored = windows.selectExpr(
        *BOUNDS, f"struct(* EXCEPT ({', '.join(BOUNDS)})) AS stored"
    )
    had_log_checkpoint = "former.leaf IS NOT NULL OR former.halves_done"
    nodes = materialize(
        summaries.join(previous, list(BOUNDS), "left")
        .join(stored, list(BOUNDS), "full")
        .withColumn(
            "before", F.expr(f"IF({had_log_checkpoint}, former.before, stored)")
        )
    )
    done = nodes.where("leaf IS NOT NULL OR before.done_at IS NOT NULL").select(*BOUNDS)
    done_splits = finished_splits(
        nodes.where("split IS NOT NULL").select(*BOUNDS), done
    )
    return (
        nodes.where("is_open IS NOT NULL")
        .join(done_splits.withColumn("halves_done", F.lit(True)), list(BOUNDS), "left")
        .fillna({"halves_done": False})
        .selectExpr(
            *VISITED.columns,
            f"{_checkpoint_expr('')} AS checkpoint",
            f"{_checkpoint_expr('')} IS DISTINCT FROM {_checkpoint_expr('former.')} AS is_changed",
        )
    )


def build_frontier(windows: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the ``state`` of every window that is checkpointed, visited or a child of a split.

    The state is ``interior`` or ``leaf`` if complete, ``skipped`` if it descends from a completed
    window, ``waiting`` if its children are pending, ``open`` if some of its pages are missing, and
    ``unvisited`` otherwise.
    """
    all_windows = materialize(
        windows.join(visited.select(*_SUMMARY_COLUMNS), list(BOUNDS), "full").join(
            get_child_windows(visited).distinct(), list(BOUNDS), "full"
        )
    )
    unfinished = all_windows.where("done_at IS NULL")
    skipped = unfinished.limit(0)
    level = all_windows.where("done_at IS NOT NULL")
    while (
        True
    ):  # At most 54 bisection levels; the first usually has no unfinished windows.
        level = materialize(
            unfinished.join(get_child_windows(level), list(BOUNDS), "left_semi")
        )
        if level.isEmpty():
            break
        skipped = skipped.unionByName(level)
    state_expr = """CASE
        WHEN done_at IS NOT NULL THEN IF(interior, 'interior', 'leaf')
        WHEN is_skipped THEN 'skipped'
        WHEN split IS NOT NULL THEN 'waiting'
        ELSE IF(is_open, 'open', 'unvisited')
    END AS state"""
    skip_flags = skipped.selectExpr(*BOUNDS, "true AS is_skipped").distinct()
    return all_windows.join(skip_flags, list(BOUNDS), "left").selectExpr(
        *BOUNDS, state_expr, "total_count", "fetched"
    )


def rank_pending_windows(frontier: DataFrame) -> DataFrame:
    """Rank the open and unvisited windows from ``build_frontier``, highest star band first."""
    pending = frontier.where("state IN ('open', 'unvisited')").select(*BOUNDS, "state")
    with_band = pending.withColumn(
        "band_lo", F.coalesce(band_floor("star_min"), F.lit(0))
    )
    return with_global_rank(with_band, "band_lo", BOUNDS)


def _checkpoint_expr(prefix: str) -> str:
    """Build the SQL expression for a window's checkpoint.

    A split fetches no rows, so it inherits ``fetched`` from the earlier leaf visit or checkpoint.
    """
    leaf, split = f"{prefix}leaf", f"{prefix}split"
    fetched = f"IF({leaf} IS NULL, before.fetched, {leaf}.fetched)"

    def build_checkpoint(visit: str, interior: bool) -> str:
        return f"""CAST(
            struct({visit}.total_count, {fetched}, {visit}.done_at, {interior}) AS {_CHECKPOINT_TYPE}
        )"""

    return f"""CASE
        WHEN {prefix}halves_done AND ({leaf} IS NULL OR {split}.seq > {leaf}.seq)
            THEN {build_checkpoint(split, interior=True)}
        WHEN {leaf} IS NOT NULL THEN {build_checkpoint(leaf, interior=False)}
        ELSE before
    END"""
