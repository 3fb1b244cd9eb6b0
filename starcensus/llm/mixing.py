"""Weighted source mixing using proportionate-fair scheduling, in DataFrame operations only.

Slots are assigned to sources by release time and earliest deadline, as described in ``pfair``.
After any number of slots, each source is less than one block away from its target share.

Sources of equal weight have the same release times and deadlines, so they are served round-robin
in one lane with their combined weight. The bound still holds for each source, and n documents have
fewer than sqrt(2 n) distinct source sizes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcensus.llm.documents import content_hash, index_range, unpack_struct
from starcensus.llm.pfair import schedule
from starcensus.operators.joins import join_lookup
from starcensus.sources.scratch import materialize

# Weights are scaled to integers whose sum has this many digits, which exceeds double precision.
_DIGITS = 18

# Source names are prefixed in the join key, which reserves the empty key for unnamed sources.
_NAMED_SOURCE_PREFIX = "+"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    block_docs: int = 1,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents into one stream that keeps every ``source`` at its target share.

    ``weights`` sets the shares. The ``None`` key covers all unlisted sources as one group,
    including the null source. Sources with no weight are excluded, and the share of a source with
    no documents is redistributed. By default each source, including the null source, is weighted by
    its size to the power ``1 / temperature``, regardless of the number of sources.

    Each slot holds ``block_docs`` documents from one source, in an order shuffled by ``seed``. An
    exhausted source starts a new epoch. The stream ends when every document has appeared, or after
    ``slots`` slots if specified.

    Returns one row per occurrence with all the document's columns, its ``position`` in the stream
    (0, 1, 2, ...), ``slot``, ``epoch`` and ``target_weight``; these four overwrite columns of the
    same names. Every input row counts as a document, including duplicates and rows with a null id
    or text. Text of any length is passed through unchanged. Deadline ties go to the source with the
    higher weight. Empty input produces an empty stream.
    """
    if (
        block_docs < 1
        or temperature <= 0
        or any(w < 0 for w in (weights or {}).values())
    ):
        raise ValueError(
            "block_docs and temperature must be positive, and no weight negative"
        )
    sort_key = F.xxhash64(F.lit(seed), "doc_id").alias("lot")
    source = F.coalesce(
        F.concat(F.lit(_NAMED_SOURCE_PREFIX), F.col("source").cast("string")), F.lit("")
    )
    rows = docs.select(source.alias("source"), sort_key, F.struct("*").alias("row"))
    weight_table = (
        None
        if weights is None
        else F.broadcast(_build_weight_table(docs.sparkSession, weights))
    )
    if weight_table is not None:
        pooled_source = F.expr("IF(weight IS NULL, '', source) AS source")
        rows = rows.join(weight_table, "source", "left").select(
            pooled_source, "lot", "row"
        )

    sources, lanes = _assign_lanes(rows, weight_table, temperature)
    assignments = _assign_slots(sources, lanes, block_docs, slots)
    sizes = sources.select("source", "lane", "member", "size")
    rows = join_lookup(rows, sizes, ["source"], spread_by="lot")
    ranked = _rank_within_groups(rows, ["lane", "member"], "size").drop("size")

    offset_sql = f"(block * {block_docs} + within)"
    occurrences = (
        join_lookup(
            assignments, sizes.drop("source"), ["lane", "member"], spread_by="slot"
        )
        .withColumn("within", F.explode(index_range(F.lit(block_docs))))
        .selectExpr(
            "*", f"{offset_sql} % size AS rank", f"{offset_sql} div size AS epoch"
        )
    )
    row = (
        F.col("row")
        .withField("position", F.col("slot") * block_docs + F.col("within"))
        .withField("slot", F.col("slot"))
        .withField("epoch", F.col("epoch"))
        .withField("target_weight", F.col("share"))
    )
    return unpack_struct(
        ranked.join(occurrences.hint("shuffle_hash"), ["lane", "member", "rank"]), row
    )


def _build_weight_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Build the weight table from one literal, so thousands of weights do not slow planning."""
    weights_by_key = {
        "" if name is None else _NAMED_SOURCE_PREFIX + name: float(w)
        for name, w in weights.items()
    }
    entries = F.explode(
        F.from_json(F.lit(json.dumps(weights_by_key)), "map<string, double>")
    )
    return spark.range(1, numPartitions=1).select(entries.alias("source", "weight"))


def _assign_lanes(
    rows: DataFrame, weight_table: DataFrame | None, temperature: float
) -> tuple[DataFrame, DataFrame]:
    """Return the sources, with their ``size``, ``lane`` and ``member`` index, and the lanes.

    Each lane has one row with its number of ``members`` and the ``weight`` of a single member.
    """
    sizes = rows.groupBy("source").agg(F.count("*").alias("size"))
    if weight_table is None:
        sizes = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        sizes = sizes.join(weight_table, "source")
    sizes = materialize(sizes.where("weight > 0"))
    weight_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("weight"))
    lanes = materialize(
        sizes.groupBy("weight")
        .agg(F.count("*").alias("members"))
        .withColumn("lane", F.row_number().over(weight_window) - 1)
    )
    sources = join_lookup(sizes, lanes, ["weight"], spread_by="source").selectExpr(
        "lane", "members", "xxhash64(source) AS lot", "struct(source, size) AS row"
    )
    ranked = _rank_within_groups(sources, ["lane"], "members")
    return (
        materialize(ranked.selectExpr("row.*", "lane", "members", "rank AS member")),
        lanes,
    )


def _find_last_blocks(sources: DataFrame, block_docs: int) -> DataFrame:
    """Find each lane's ``last`` block that contains the first occurrence of a document."""
    last_block = F.expr(f"(size - 1) div {block_docs} * members + member")
    return sources.groupBy("lane").agg(F.max(last_block).alias("last"))


def _assign_slots(
    sources: DataFrame, lanes: DataFrame, block_docs: int, slots: int | None
) -> DataFrame:
    """Return each ``slot`` with its source's ``lane``, ``member``, ``block`` and target ``share``."""
    spark = sources.sparkSession
    lanes = materialize(lanes.join(_find_last_blocks(sources, block_docs), "lane"))
    lane_rows = sorted(lanes.collect(), key=lambda lane: lane.lane)
    total_weight = math.fsum(lane.weight * lane.members for lane in lane_rows) or 1.0
    unit = Fraction(10) ** (math.ceil(math.log10(total_weight)) - _DIGITS)
    int_weights = [
        math.ceil(Fraction(str(lane.weight)) / unit) * lane.members
        for lane in lane_rows
    ]
    int_weights = int_weights or [1]
    period = sum(int_weights)
    deadlines = [
        -(-(lane.last + 1) * period // w) for lane, w in zip(lane_rows, int_weights)
    ]
    num_slots = max(deadlines, default=0) if slots is None else slots

    assignments = materialize(schedule(spark, int_weights, num_slots))
    assignments = join_lookup(assignments, lanes, ["lane"], spread_by="slot")
    if slots is None:
        num_slots = (
            assignments.where("block = last").agg(F.max("slot") + 1).first()[0] or 0
        )
    return assignments.where(F.col("slot") < num_slots).select(
        "slot",
        "lane",
        F.expr("block % members AS member"),
        F.expr("block div members AS block"),
        (F.col("weight") / total_weight).alias("share"),
    )


def _rank_within_groups(
    rows: DataFrame, group_cols: list[str], size_col: str
) -> DataFrame:
    """Assign a zero-based rank within each group without shuffling a whole group to one task.

    A group of n rows (given by ``size_col``) is hashed into about sqrt(n) buckets. Rows are
    numbered within their bucket, and the group-wide running total covers only the bucket sizes.
    """
    bucketed = rows.withColumn("pile", F.pmod("lot", F.ceil(F.sqrt(size_col))))
    running_total = F.sum("count").over(Window.partitionBy(*group_cols).orderBy("pile"))
    offsets = (
        bucketed.groupBy(*group_cols, "pile")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    bucket_window = Window.partitionBy(*group_cols, "pile").orderBy(
        "lot", content_hash("row")
    )
    return (
        bucketed.withColumn("nth", F.row_number().over(bucket_window))
        .join(offsets.hint("shuffle_hash"), [*group_cols, "pile"])
        .selectExpr(*group_cols, size_col, "before + nth - 1 AS rank", "row")
    )
