"""Upsert writes into the checkpoint table, and derive those writes from landed pages."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.bands import band_floor
from starcensus.functions.numbers import total
from starcensus.functions.times import time_literal
from starcensus.functions.windows import (
    area,
    bisection_path,
    bisect_window,
    page_count,
    window_struct,
)
from starcensus.operators.placement import HAS_VALID_BOUNDS, WindowGrid
from starcensus.operators.ranking import get_latest_records
from starcensus.schemas import BOUND_COLUMNS, BOUNDS, CRAWL_WINDOWS, Table
from starcensus.scope import PAGE_SIZE, RESULT_CAP
from starcensus.sources.scratch import materialize

PAGE_OUTLINES = Table(
    "page_outlines",
    {
        "seq": "bigint",
        "run_id": "string",
        "request_key": "string",
        "page": "int",
        "fetched_at": "timestamp_ntz",
        **BOUND_COLUMNS,
        "total_count": "int",
        "probe": "boolean",
        "incomplete_results": "boolean",
        "ids": "array<bigint>",
    },
    key=(*BOUNDS, "seq"),
    partition_by=BOUNDS,
)

_MAX_INT = 2**31 - 1

# Odd-sized windows split unevenly, so a bisection path can be deeper than the area ratio suggests.
_SPARE_LEVELS = 3


def done_leaves(windows: DataFrame) -> DataFrame:
    """Return completed windows that were fetched rather than split.

    Legacy rows have a null ``interior`` flag and count as leaves.
    """
    return windows.where("done_at IS NOT NULL AND interior IS NOT TRUE")


def merge_marks(windows: DataFrame, marks: DataFrame) -> DataFrame:
    """Upsert the checkpoint writes in ``marks`` into ``windows``, in ``mark_id`` order.

    Rows are matched on exact bounds. A write for an interior window has no results of its own, so
    it leaves ``fetched`` unchanged. The merge is idempotent.
    """
    writes = windows.unionByName(marks, allowMissingColumns=True).selectExpr(
        "*", "struct(mark_id IS NOT NULL, mark_id) AS arrival"
    )
    sets_fetched = F.expr("mark_id IS NULL OR NOT interior")
    return (
        writes.groupBy(*BOUNDS)
        .agg(
            F.expr("max_by(struct(total_count, done_at, interior), arrival) AS last"),
            F.max_by("fetched", F.when(sets_fetched, F.col("arrival"))).alias(
                "fetched"
            ),
        )
        .select("*", "last.*")
        .select(*CRAWL_WINDOWS.columns)
    )


def build_checkpoints(
    nodes: DataFrame, done_at: datetime, cap: int = RESULT_CAP
) -> DataFrame:
    """Build the checkpoint writes that record tree nodes as completed."""
    return nodes.withColumn("done_at", time_literal(done_at)).selectExpr(
        "0L AS mark_id",
        *BOUNDS,
        f"int(least(total_count, {_MAX_INT})) AS total_count",
        f"IF(interior, NULL, int(least(total_count, {cap}))) AS fetched",
        "done_at",
        "interior",
    )


def page_outlines(search_pages: DataFrame) -> DataFrame:
    """Select the page fields needed for checkpointing: window, result count and item ids."""
    within_cap = f"page BETWEEN 1 AND {RESULT_CAP // PAGE_SIZE}"
    ids = F.expr("coalesce(transform(items.id, id -> coalesce(id, 0)), array())")
    valid_pages = search_pages.where(f"names_window AND {within_cap}").withColumn(
        "ids", ids
    )
    return valid_pages.select(*PAGE_OUTLINES.columns)


def window_states(outlines: DataFrame) -> DataFrame:
    """Classify each window in each run as ``split``, ``done`` or ``open``.

    A window is done once all pages implied by its result count have landed, or all pages up to an
    empty one. The result cap limits a window to ten pages, so they can be collected into one row.
    """
    group_keys = ["run_id", "request_key"]
    pages_by_window = (
        get_latest_records(outlines, [*group_keys, "page"], ["seq"])
        .groupBy(*group_keys, *BOUNDS)
        .agg(
            F.expr("max(IF(page = 1, total_count, NULL)) AS total_count"),
            F.expr("max(IF(page = 1, fetched_at, NULL)) AS first_fetched_at"),
            F.expr("bool_or(probe) AS split"),
            F.expr("min(IF(page > 1 AND size(ids) = 0, page, NULL)) AS first_empty"),
            F.expr(
                "collect_list(struct(page, seq, fetched_at, incomplete_results, ids)) AS pages"
            ),
        )
        .where("total_count IS NOT NULL")
    )
    pages_needed = F.expr(
        f"IF(split, NULL, least({page_count('total_count')}, first_empty))"
    )
    return (
        pages_by_window.withColumn("pages_needed", pages_needed)
        .withColumn(
            "used", F.expr("filter(pages, p -> p.page <= coalesce(pages_needed, 1))")
        )
        .withColumn("ids", F.expr("IF(split, NULL, flatten(used.ids))"))
        .selectExpr(
            *group_keys,
            *BOUNDS,
            "total_count",
            "IF(split, 'split', IF(size(used) = pages_needed, 'done', 'open')) AS state",
            "pages_needed",
            "array_size(ids) AS fetched",
            "array_size(array_distinct(ids)) AS distinct_ids",
            "array_max(used.seq) AS last_seq",
            "first_fetched_at",
            "array_max(used.fetched_at) AS last_fetched_at",
            "array_max(used.incomplete_results) AS incomplete",
        )
    )


def finished_splits(probed: DataFrame, completed: DataFrame) -> DataFrame:
    """Return the probed windows whose two children are both completed, directly or recursively.

    Every branch of the split tree ends in a completed or missing window. A window is unfinished if
    it has a missing descendant with no completed window in between, so all levels can be resolved
    in one pass.
    """
    parent = window_struct(*BOUNDS)
    completed = completed.selectExpr(f"{parent} AS half", "true AS is_done")
    children = probed.selectExpr(
        "*", f"explode(array({', '.join(bisect_window(parent))})) AS half"
    )
    pending_children = materialize(
        children.join(completed, "half", "left_anti").join(
            probed.selectExpr(f"{parent} AS half", "true AS is_probed"), "half", "left"
        )
    )
    unfinished = pending_children.where(
        f"is_probed IS NULL OR NOT ({HAS_VALID_BOUNDS})"
    ).select(*BOUNDS)
    unresolved = pending_children.where("is_probed").select(*BOUNDS)
    if not unresolved.isEmpty():
        missing = pending_children.where("is_probed IS NULL").selectExpr(
            "half AS missing", "half.star_min AS stars", "half.date_min AS created_on"
        )
        max_depth = f"int(log2({area(parent)} / greatest({area('missing')}, 1))) + {_SPARE_LEVELS}"
        path_length = F.expr("int(greatest(array_position(path, missing) - 1, 0))")
        blocked = (
            WindowGrid(unresolved)
            .inside(missing, "missing")
            .withColumn(
                "path", F.expr(bisection_path(parent, "stars", "created_on", max_depth))
            )
            .withColumn("half", F.explode(F.slice("path", 2, path_length)))
            .join(completed, "half", "left")
            .groupBy(*BOUNDS, "missing")
            .agg(F.count("is_done").alias("done_between"))
            .where("done_between = 0")
        )
        unfinished = unfinished.union(blocked.select(*BOUNDS))
    return probed.join(unfinished, list(BOUNDS), "left_anti")


def band_progress(windows: DataFrame) -> DataFrame:
    """Count completed leaves and reported, fetched and lost repositories per star band."""
    return (
        done_leaves(windows)
        .groupBy(band_floor("star_min").alias("band_lo"))
        .agg(
            F.count("*").alias("windows_done"),
            total("total_count").alias("reported"),
            total("fetched").alias("fetched"),
            F.expr("sum(greatest(bigint(total_count) - fetched, 0)) AS lost"),
            F.max("done_at").alias("last_done_at"),
        )
    )


def adjust_progress(
    progress: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update a ``band_progress`` result for removed and added windows.

    ``last_done_at`` is null if the latest leaf may have been removed; recovering it requires a
    full recomputation.
    """
    parts = {
        "before": progress,
        "removed": band_progress(removed),
        "added": band_progress(added),
    }
    tagged = (df.withColumn("part", F.lit(part)) for part, df in parts.items())
    sum_columns = ("windows_done", "reported", "fetched", "lost")
    is_known = "(removed < before OR removed IS NULL OR added >= before)"
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("band_lo")
        .agg(
            *(
                F.expr(f"sum(IF(part = 'removed', -{name}, {name})) AS {name}")
                for name in sum_columns
            ),
            *(
                F.expr(f"max(IF(part = '{part}', last_done_at, NULL)) AS {part}")
                for part in parts
            ),
        )
        .where("windows_done > 0")
        .withColumn(
            "last_done_at", F.expr(f"IF({is_known}, greatest(before, added), NULL)")
        )
        .drop(*parts)
    )
