"""Proportionate-fair scheduling of weighted lanes, in DataFrame operations only.

Block j (zero-based) of a lane with weight w is released at slot floor(j / w) and is due by slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline, with ties
going to the lowest lane index. After any number of slots, each lane is less than one block away
from its share. See Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", Algorithmica 15,
1996.

The scheduler's only state at a slot is its *backlog*: the lanes whose last released block is still
pending. Given the backlog, spans of slots can be scheduled in parallel with an exact result.

Computing a backlog does not require the full history. Schedule only the blocks released in an
interval before the slot. The unserved ones are its *overflow* and are pending regardless of earlier
state. Older blocks first fill the interval's idle slots, and each additional one displaces the
served block with the latest deadline. The overflows of adjacent intervals can therefore be merged,
and intervals are doubled until they cover the maximum wait. A low-weight lane thus costs a few
small joins instead of a long-running task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcensus.llm.documents import bind_once
from starcensus.sources.scratch import materialize

# Lower bound on the default span size, the number of slots scheduled as one unit of work.
SPAN_SLOTS = 8192

# A span is recursively split into chunks of these sizes. Each chunk considers only the lanes that
# could be assigned one of its slots, so the cost per slot is roughly independent of the lane count.
_PART_SLOTS = (2048, 512, 128, 32, 8)

_ASSIGNMENTS_SCHEMA = "array<struct<slot: long, lane: int, block: long>>"


def schedule(
    spark: SparkSession, weights: Sequence[int], num_slots: int, span: int | None = None
) -> DataFrame:
    """Return the first ``num_slots`` slots, each with its assigned ``lane`` and ``block``.

    Lane i has weight ``weights[i]``. The ``span`` size does not affect the result.
    """
    span = span or max(SPAN_SLOTS, 2 * len(weights))
    lanes, start = _LaneQueue(weights), F.col("id")
    num_partitions = min(
        math.ceil(num_slots / span), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    spans = spark.range(0, num_slots, span, max(num_partitions, 1))

    max_wait = sum(weights) // min(weights) + 1
    lookback = min(max_wait, span)
    intervals = spans.withColumn(
        "overflow", lanes.overflow(_rewind_slot(start, lookback), start)
    )
    while lookback < min(max_wait, num_slots - span):
        intervals = materialize(intervals)
        previous = intervals.select(
            (start + lookback).alias("id"), F.col("overflow").alias("older")
        )
        prior_pending = F.coalesce("older", F.array().cast("array<int>"))
        merged = lanes.waiting(
            _rewind_slot(start, lookback), start, F.col("overflow"), prior_pending
        )
        intervals = intervals.join(previous, "id", "left").select(
            "id", merged.alias("overflow")
        )
        lookback *= 2
    backlog = lanes.waiting(_rewind_slot(start, lookback), start, F.col("overflow"))
    backlogs = materialize(intervals.select("id", backlog.alias("backlog")))
    queue = lanes.queue(start, F.col("backlog"))
    stop = F.least(start + span, F.lit(num_slots))
    assignments = lanes.served(queue, start, stop)["turns"]
    return backlogs.repartition(max(num_partitions, 1), "id").select(
        F.inline(assignments)
    )


class _LaneQueue:
    """Expression builder for a priority queue of each lane's next block, keyed by deadline."""

    def __init__(self, weights: Sequence[int]) -> None:
        self._tickets = F.split(F.lit(",".join(map(str, weights))), ",").cast(
            "array<long>"
        )
        self._total = F.lit(sum(weights))

    def queue(self, slot: Column, backlog: Column | None = None) -> Column:
        """Build the queue at ``slot``, treating earlier releases outside the backlog as served."""
        next_blocks = F.transform(self._tickets, lambda _, lane: self._next(slot, lane))
        if backlog is None:
            return next_blocks
        other_lanes = F.array_except(
            F.transform(self._tickets, lambda _, lane: lane), backlog
        )
        return F.concat(
            F.transform(backlog, lambda lane: self._next(slot, lane, -1)),
            F.transform(other_lanes, lambda lane: self._next(slot, lane)),
        )

    def overflow(self, start: Column, stop: Column) -> Column:
        remaining = self.served(self.queue(start), start, stop)["queue"]
        lanes = F.filter(remaining, lambda block: block["release"] < stop)["lane"]
        return F.when(start < stop, lanes).otherwise(F.array())

    def waiting(
        self,
        start: Column,
        stop: Column,
        overflow: Column,
        prior_pending: Column | None = None,
    ) -> Column:
        """Return the lanes still pending after an interval with the given ``overflow``.

        ``prior_pending`` lists the lanes pending before the interval. It defaults to the entire
        backlog, in which case the interval must be long enough for all of them to be due.
        """
        extra_count = self._backlog_size(stop) - F.size(overflow)
        last_blocks = F.transform(
            self._tickets, lambda _, lane: self._next(stop, lane, -1)
        )
        not_due = F.sort_array(
            F.filter(last_blocks, lambda block: block["deadline"] > stop), asc=False
        )

        def find_displaced_lanes(blocks: Column) -> Column:
            excluded = F.filter(blocks, lambda block: block["release"] < start)["lane"]
            count = extra_count
            if prior_pending is not None:
                excluded = F.array_except(excluded, prior_pending)
                count = F.greatest(
                    extra_count + F.size(prior_pending) - self._backlog_size(start),
                    F.lit(0),
                )
            served = F.array_except(blocks["lane"], F.concat(overflow, excluded))
            return F.slice(served, 1, count.cast("int"))

        return F.concat(overflow, bind_once(not_due, find_displaced_lanes))

    def served(
        self,
        queue: Column,
        start: Column,
        stop: Column,
        chunk_sizes: Sequence[int] = _PART_SLOTS,
    ) -> Column:
        """Schedule slots [start, stop) and return the new ``queue`` and assignments (``turns``)."""
        initial_state = _build_state(queue, F.array().cast(_ASSIGNMENTS_SCHEMA))
        if not chunk_sizes:
            return F.aggregate(F.sequence(start, stop - 1), initial_state, self._grant)

        def schedule_chunk(state: Column, chunk_start: Column) -> Column:
            size, blocks = chunk_sizes[0], state["queue"]
            chunk_end = F.least(chunk_start + size, stop)
            ready = F.sort_array(
                F.filter(blocks, lambda block: block["release"] <= chunk_start)
            )
            upcoming = F.filter(
                blocks,
                lambda block: block["release"].between(chunk_start + 1, chunk_end - 1),
            )
            unreleased = F.filter(blocks, lambda block: block["release"] >= chunk_end)

            def schedule_candidates(ready: Column) -> Column:
                candidates = F.slice(ready, 1, size)
                deferred = F.slice(ready, size + 1, F.size(ready))
                return bind_once(
                    self.served(
                        F.concat(candidates, upcoming),
                        chunk_start,
                        chunk_end,
                        chunk_sizes[1:],
                    ),
                    lambda chunk_state: _build_state(
                        F.concat(deferred, unreleased, chunk_state["queue"]),
                        F.concat(state["turns"], chunk_state["turns"]),
                    ),
                )

            return bind_once(ready, schedule_candidates)

        chunk_starts = F.sequence(start, stop - 1, F.lit(chunk_sizes[0]).cast("long"))
        return F.aggregate(chunk_starts, initial_state, schedule_chunk)

    def _grant(self, state: Column, slot: Column) -> Column:
        def assign_slot(next_block: Column) -> Column:
            lane = next_block["lane"]
            block = next_block["block"]
            other_blocks = F.filter(state["queue"], lambda other: other["lane"] != lane)
            assignment = F.struct(
                slot.alias("slot"), lane.alias("lane"), block.alias("block")
            )
            queue = F.concat(other_blocks, F.array(self._block(block + 1, lane)))
            next_state = _build_state(
                queue, F.concat(state["turns"], F.array(assignment))
            )
            return F.when(F.isnull(next_block), state).otherwise(next_state)

        released = F.filter(state["queue"], lambda block: block["release"] <= slot)
        return bind_once(F.array_min(released), assign_slot)

    def _next(self, slot: Column, lane: Column, offset: int = 0) -> Column:
        return self._block(
            _multiply_divide(slot, self._tickets[lane], self._total, up=True) + offset,
            lane,
        )

    def _block(self, index: Column, lane: Column) -> Column:
        return F.struct(
            _multiply_divide(
                index + 1, self._total, self._tickets[lane], up=True
            ).alias("deadline"),
            lane.alias("lane"),
            index.alias("block"),
            _multiply_divide(index, self._total, self._tickets[lane], up=False).alias(
                "release"
            ),
        )

    def _backlog_size(self, slot: Column) -> Column:
        return F.aggregate(
            self._tickets,
            -slot,
            lambda acc, weight: acc
            + _multiply_divide(slot, weight, self._total, up=True),
        )


def _build_state(queue: Column, assignments: Column) -> Column:
    return F.struct(queue.alias("queue"), assignments.alias("turns"))


def _rewind_slot(slot: Column, num_slots: int) -> Column:
    return F.greatest(slot - num_slots, F.lit(0))


def _multiply_divide(
    value: Column, multiplier: Column, divisor: Column, up: bool
) -> Column:
    product = value.cast("decimal(19, 0)") * multiplier
    return F.call_function("div", product + (divisor - 1) if up else product, divisor)
