"""Skew-tolerant running aggregates, ranks and as-of joins.

A window partitioned by a key sorts all rows of that key in one task. This module instead splits
a key's rows into *blocks* of consecutive rows. Each block is scanned independently, and only one
partial aggregate per block is shuffled to compute the carry-over from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcensus.functions.numbers import or_zero
from starcensus.sizing import is_plain_scan, is_tiny
from starcensus.sources.scratch import materialize

BLOCK_COLUMN = "_block"

_ROW_BITS = 16
_SERIAL_BITS = 22

# To detect skew, rows are counted per key hash bucket. Buckets above CROWDED_ROWS use blocks.
_KEY_BUCKETS = 2**14
CROWDED_ROWS = 2**17


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` over the rows preceding the current row.

    ``merge`` combines the result within the row's block with that of the preceding blocks.
    ``ordered`` marks an order-sensitive aggregate, and ``whole`` one that covers all rows of
    the key rather than only the preceding ones.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ordered: bool = False
    whole: bool = False


def sum_before(value: Column) -> Measure:
    """Build a measure for the sum over the preceding rows, defaulting to 0."""
    return Measure(value, F.sum, lambda local, carry: or_zero(local) + or_zero(carry))


def sum_over_key(value: Column) -> Measure:
    """Build a measure for the sum over all rows of the key."""
    return Measure(value, F.sum, lambda _, key_total: key_total, whole=True)


def max_before(value: Column) -> Measure:
    """Build a measure for the maximum over the preceding rows, or null if there is none."""
    return Measure(value, F.max, F.greatest)


def last_before(value: Column) -> Measure:
    """Build a measure for the last preceding non-null value, or null if there is none."""
    return Measure(
        value, lambda col: F.last(col, ignorenulls=True), F.coalesce, ordered=True
    )


def range_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and split them into blocks of bounded size, regardless of skew.

    A sort samples its partition bounds, so the result is materialized to ensure that every later
    pass sees the same blocks. Inputs of only a few megabytes are returned unchanged.
    """
    if is_tiny(rows):
        return rows
    block_id = F.shiftright(F.monotonically_increasing_id(), _ROW_BITS)
    return materialize(rows.orderBy(*order).withColumn(BLOCK_COLUMN, block_id))


def assign_serial_blocks(rows: DataFrame, serial_col: str) -> DataFrame:
    """Assign blocks from a unique ``int`` column, without a pass over the data.

    There are 1,024 blocks of about four million values. For a ``bigint``, use ``range_blocks``.
    """
    return rows.withColumn(BLOCK_COLUMN, F.shiftright(serial_col, _SERIAL_BITS))


def prefix_scan(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reverse: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows with the same key.

    ``blocks`` comes from ``range_blocks`` or ``assign_serial_blocks``, split along ``order``. The
    keys must not be null. With ``reverse``, the scan aggregates the following rows instead.
    """
    direction, last_by = (F.desc, F.min_by) if reverse else (F.asc, F.max_by)
    block_keys = [*keys, BLOCK_COLUMN]

    def preceding_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def summarize_block(measure: Measure) -> Column:
        if measure.ordered:
            return last_by(
                measure.value, F.when(F.isnotnull(measure.value), F.struct(*order))
            )
        return measure.aggregate(measure.value)

    def aggregate_over_blocks(measure: Measure, summary_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            if measure.whole
            else preceding_window(keys, [BLOCK_COLUMN])
        )
        return measure.aggregate(F.col(summary_col)).over(window)

    def aggregate_over_rows(measure: Measure) -> Column:
        if measure.whole:
            return measure.aggregate(measure.value).over(Window.partitionBy(*keys))
        local_agg = measure.aggregate(measure.value).over(preceding_window(keys, order))
        return measure.merge(local_agg, F.lit(None))

    if BLOCK_COLUMN not in blocks.columns:
        return blocks.withColumns(
            {name: aggregate_over_rows(measure) for name, measure in measures.items()}
        )

    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    carry_over = (
        blocks.groupBy(*block_keys)
        .agg(
            *[
                summarize_block(measure).alias(name)
                for name, measure in carry_measures.items()
            ]
        )
        .withColumns(
            {
                name: aggregate_over_blocks(measure, name)
                for name, measure in carry_measures.items()
            }
        )
        .where(" OR ".join(f"{name} IS NOT NULL" for name in carry_measures))
    )
    block_window = preceding_window(block_keys, order)
    local_aggs = {
        name: measure.aggregate(measure.value).over(block_window)
        for name, measure in measures.items()
    }
    merged_aggs = {
        name: measure.merge(F.col(name), F.col(f"_carried_{name}"))
        for name, measure in measures.items()
    }
    return (
        blocks.withColumns(local_aggs)
        .join(carry_over, block_keys, "left")
        .withColumns(merged_aggs)
        .drop(*carry_measures)
    )


def prefix_scan_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reverse: bool = False,
    key_rows: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Run a ``prefix_scan`` optimized for mostly small groups, which are shuffled only once.

    A small group's block summary is as large as its rows, so only hot keys are split into blocks.
    The rows are materialized to detect hot keys, unless ``key_rows`` supplies the keys more cheaply.
    """

    def run_scan(df: DataFrame) -> DataFrame:
        return prefix_scan(df, keys, order, reverse, **measures).drop(BLOCK_COLUMN)

    if is_tiny(rows):
        return run_scan(rows)
    if key_rows is None:
        key_rows = rows = rows if is_plain_scan(rows) else materialize(rows)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    hot_buckets = (
        key_rows.groupBy(bucket).count().where(F.col("count") > CROWDED_ROWS).collect()
    )
    if not hot_buckets:
        return run_scan(rows)
    is_hot = bucket.isin([bucket_id for bucket_id, _ in hot_buckets])
    blocks = range_blocks(rows.where(is_hot), [*keys, *order])
    return run_scan(rows.where(~is_hot)).unionByName(run_scan(blocks))


def with_global_rank(
    rows: DataFrame, score: str, tie_breakers: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add a global 1-based ``rank`` by an integer ``score`` descending, then ``tie_breakers``."""
    order = ["_negated", *tie_breakers]
    blocks = range_blocks(
        rows.withColumn("_negated", F.expr(f"-bigint({score})")), order
    )
    return (
        prefix_scan(blocks, [], order, _ahead=sum_before(F.lit(1)), **measures)
        .withColumn("rank", F.expr("_ahead + 1"))
        .drop("_negated", "_ahead", BLOCK_COLUMN)
    )


def assign_ntiles(
    rows: DataFrame, serial_col: str, num_tiles: int, name: str
) -> DataFrame:
    """Add a 1-based ntile column, computed over the sorted distinct values of ``serial_col``."""
    blocks = range_blocks(rows.select(serial_col).distinct(), [serial_col])
    one = F.lit(1)
    running_counts = prefix_scan(
        blocks, [], [serial_col], ahead=sum_before(one), size=sum_over_key(one)
    )
    ntile_expr = f"int(({num_tiles} * (ahead + 1) - 1) div size + 1) AS {name}"
    return rows.join(
        materialize(running_counts.selectExpr(serial_col, ntile_expr)), serial_col
    )


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    event_id: str,
    forward: bool = False,
) -> DataFrame:
    """Add an ``event`` struct to each row: the latest event for its key at or before its time.

    With ``forward``, use the first event at or after that time. Simultaneous events are ordered
    by ``event_id``. Both sides are unioned and sorted, whereas a range join would produce the
    cross product of a hot key's rows and events. Duplicates share a sort key and cannot be split
    across tasks, so deduplicate the inputs first.
    """
    row_side, event_side = (0, 1) if forward else (1, 0)
    merged = rows.selectExpr(
        "*", f"{row_side} AS _side", f"{row_id} AS _id"
    ).unionByName(
        events.selectExpr(
            key,
            time_col,
            f"{event_side} AS _side",
            f"{event_id} AS _id",
            "struct(*) AS _event",
        ),
        allowMissingColumns=True,
    )
    order = [time_col, "_side", "_id"]
    return (
        prefix_scan_by_key(
            merged, [key], order, reverse=forward, event=last_before(F.col("_event"))
        )
        .where(f"_side = {row_side}")
        .select(*rows.columns, "event")
    )
