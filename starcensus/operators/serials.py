"""Interval sets of serial numbers, used to detect redelivered rows without storing the rows.

A set's size depends on the number of gaps, not the number of values. It is stored in blocks of
about a million values, so a batch touches only the blocks it overlaps, and every block fits in one
task. Within a block, values are stored as offsets, and ``starts`` and ``ends`` are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcensus.schemas import SERIAL_BITS, Table

_OFFSET_MASK = 2**SERIAL_BITS - 1


def define_interval_table(name: str) -> Table:
    columns = {"block": "bigint", "starts": "array<int>", "ends": "array<int>"}
    return Table(name, columns, key=("block",))


def get_block_keys(rows: DataFrame, serial_col: str) -> DataFrame:
    return rows.select(F.shiftright(serial_col, SERIAL_BITS).alias("block"))


def find_unseen_serials(
    rows: DataFrame, serial_col: str, blocks: DataFrame
) -> DataFrame:
    """Return the distinct serial numbers in ``rows`` that no stored interval covers."""
    unseen = _sweep_intervals(rows, serial_col, blocks).where(
        "is_new AND start > reach"
    )
    return unseen.selectExpr(f"shiftleft(block, {SERIAL_BITS}) + start AS {serial_col}")


def merge_into_intervals(
    rows: DataFrame, serial_col: str, blocks: DataFrame
) -> DataFrame:
    """Add the rows' serial numbers to the blocks, merging adjacent and overlapping intervals."""
    running_window = Window.partitionBy("block").orderBy("start", "is_new")
    return (
        _sweep_intervals(rows, serial_col, blocks)
        .withColumn(
            "interval", F.count_if(F.expr("start > reach + 1")).over(running_window)
        )
        .groupBy("block", "interval")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("block")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) AS intervals"))
        .selectExpr("block", "intervals.start AS starts", "intervals.end AS ends")
    )


def above(blocks: DataFrame, lower_bound: int) -> DataFrame:
    """Drop the intervals that end at or below ``lower_bound``, and any blocks left empty."""
    ends_above = f"one -> shiftleft(block, {SERIAL_BITS}) + one.ends > {lower_bound}L"
    return (
        blocks.withColumn(
            "kept", F.expr(f"filter(arrays_zip(starts, ends), {ends_above})")
        )
        .where("size(kept) > 0")
        .select("block", "kept.starts", "kept.ends")
    )


def _sweep_intervals(rows: DataFrame, serial_col: str, blocks: DataFrame) -> DataFrame:
    """Union stored intervals with new serials, adding the maximum preceding end as ``reach``."""
    offset = f"int({serial_col} & {_OFFSET_MASK})"
    incoming = (
        rows.select(serial_col)
        .distinct()
        .selectExpr(
            f"shiftright({serial_col}, {SERIAL_BITS}) AS block",
            "true AS is_new",
            f"{offset} AS start",
            f"{offset} AS end",
        )
    )
    stored = blocks.selectExpr("block", "false", "inline(arrays_zip(starts, ends))")
    window = Window.partitionBy("block").orderBy("start", "is_new")
    max_preceding_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return incoming.union(stored).withColumn(
        "reach", F.coalesce(max_preceding_end, F.lit(-1))
    )
