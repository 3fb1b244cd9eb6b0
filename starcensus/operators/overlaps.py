"""Compute window overlaps without a pairwise self-join.

Windows are sorted and packed into a tree similar to an R-tree. Each node stores its bounding box
(``hull``), the tightest bounds across its windows (``core``) and its largest window. A query window
that intersects every window in a node counts them in one step, and descends only if that could
improve its largest overlap so far. All windows traverse the tree together, with one join per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.functions.windows import area, window_struct
from starcensus.operators.joins import join_lookup
from starcensus.operators.scans import range_blocks, prefix_scan, sum_before
from starcensus.schemas import BOUNDS
from starcensus.sources.scratch import materialize

FAN_OUT = 24


def count_overlaps(windows: DataFrame) -> DataFrame:
    """Return the windows that intersect others, with ``overlaps`` and ``largest_shared``.

    The input windows must be distinct and non-empty.
    """
    ranked = prefix_scan(
        range_blocks(windows, BOUNDS), [], BOUNDS, node=sum_before(F.lit(1))
    )
    leaves = materialize(
        ranked.selectExpr("node", "0L AS root", f"{window_struct(*BOUNDS)} AS own")
    )
    visits = leaves.selectExpr("own", "root AS node", "false AS counted", "0L AS best")
    level_results = []
    for level in reversed(_build_tree_levels(leaves)):
        level_results.append(materialize(_descend(visits, level)))
        visits = level_results[-1].selectExpr("own", "inline(onward)", "best")
    return (
        reduce(DataFrame.union, level_results)
        .groupBy("own")
        .agg(
            (F.sum("met") - 1).alias("overlaps"), F.max("best").alias("largest_shared")
        )
        .where("`overlaps` > 0")
        .select("own.*", "overlaps", "largest_shared")
    )


def _build_tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """Build the tree levels bottom-up. Each ``node`` holds the summaries of its ``children``."""
    nodes = leaves.selectExpr(
        "node", "1L AS size", "own AS hull", "own AS core", "own AS largest"
    )
    hull = window_struct(*(f"{name[-3:]}(hull.{name})" for name in BOUNDS))
    core = window_struct(
        *(f"{'max' if 'min' in name else 'min'}(core.{name})" for name in BOUNDS)
    )
    levels, leaf_count = [], leaves.count()
    while not levels or FAN_OUT ** len(levels) < leaf_count:
        parents = nodes.groupBy(F.expr(f"node div {FAN_OUT} AS parent")).agg(
            F.collect_list(F.struct(*nodes.columns)).alias("children"),
            F.expr(f"""named_struct('size', sum(size), 'hull', {hull}, 'core', {core},
                    'largest', max_by(largest, {area("largest")})) AS summary"""),
        )
        level = materialize(parents.withColumnRenamed("parent", "node"))
        levels.append(level.select("node", "children"))
        nodes = level.select("node", "summary.*")
    return levels


def _descend(visits: DataFrame, level: DataFrame) -> DataFrame:
    """Traverse one tree level.

    Returns, per window, the number of new intersections (``met``), the largest overlap so far
    (``best``) and the nodes to visit next (``onward``).
    """
    overlap_area = f"IF(largest != own AND {_intersects_sql('largest')}, {_intersection_area('largest')}, 0)"
    upper_bound = f"least({_intersection_area('hull')}, {area('largest')})"
    return (
        join_lookup(visits, level, ["node"], spread_by="own")
        .selectExpr("own", "counted", "best", "inline(children)")
        .where(_intersects_sql("hull"))
        .selectExpr(
            "*", f"{_intersects_sql('core')} AS all_met", f"{upper_bound} AS promise"
        )
        .groupBy("own")
        .agg(
            F.expr("sum(IF(all_met AND NOT counted, size, 0)) AS met"),
            F.expr(f"max(greatest(best, {overlap_area})) AS best"),
            F.expr("collect_list(struct(node, all_met AS counted, promise)) AS nodes"),
        )
        .selectExpr(
            "own",
            "met",
            "best",
            "filter(nodes, n -> NOT n.counted OR n.promise > best) AS onward",
        )
    )


def _intersects_sql(box: str) -> str:
    return " AND ".join(
        f"own.{axis}_min <= {box}.{axis}_max AND {box}.{axis}_min <= own.{axis}_max"
        for axis in ("star", "date")
    )


def _intersection_area(box: str) -> str:
    bound_funcs = {"min": "greatest", "max": "least"}
    return area(
        window_struct(
            *(f"{bound_funcs[name[-3:]]}(own.{name}, {box}.{name})" for name in BOUNDS)
        )
    )
