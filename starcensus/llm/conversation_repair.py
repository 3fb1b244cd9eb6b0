"""Detect faults in conversations and repair their turn order with minimum-cost edits.

A row's *fault* is the first that applies: ``blank`` (whitespace only), ``duplicate`` (its role and
text appear earlier in the conversation) or ``truncated`` (it does not end in ``.``, ``!`` or ``?``).
Roles are compared by their first character. A repaired conversation is either empty or an optional
system turn followed by user/assistant pairs. Keeping a row is free, changing its role or inserting
an empty turn costs 2, and deleting costs 3. Blank and duplicate rows must be deleted; retaining a
truncated row adds 1.

The data may be skewed, with one conversation making up much of the table. Rows are therefore sorted
once and split into parts of bounded size, which are searched in parallel with each row encoded as
one character. Only the costs of each part's few candidate repairs are shuffled to a single task per
conversation, which selects among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcensus.llm.documents import run_stages, text_or_empty
from starcensus.llm.edit_search import (
    EDIT_COSTS,
    TRUNCATION_COST,
    select_repair_chain,
    repairs,
)
from starcensus.operators.scans import range_blocks, prefix_scan, sum_before
from starcensus.sources.scratch import materialize

PART_ROWS = 512

FAULTS = ("blank", "duplicate", "truncated")

_ROWS_PER_BATCH = 4096
_PART_CACHE_SIZE = 4096
_VALID_ROLE_PAIRS = "('su', 'ua', 'au')"

_SYMBOL_EXPR = """CASE
    WHEN fault IN ('blank', 'duplicate') THEN '-'
    WHEN initial IN ('s', 'u', 'a') THEN IF(fault IS NULL, initial, upper(initial))
    ELSE IF(fault IS NULL, '?', '!')
END"""


def repair_conversations(turns: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Return one row per edit of the minimum-cost repair, breaking ties by ASCII order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, an increasing but non-consecutive ``step``, the ``edit`` (D, I, K or R),
    its ``cost`` and the resulting ``role`` and ``text``. Edits other than inserts also have the
    source row's ``turn``, ``given_role`` and ``fault``, and whether the role transition from the
    previous row was ``illegal``. Use ``get_repaired_turns`` to rebuild conversations from the edits.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. A repeated row is a duplicate.
    Texts are compared in full regardless of length. Empty input returns an empty DataFrame.
    ``part_rows`` sets the maximum rows per part and does not affect the edits.
    """

    def build_edits() -> DataFrame:
        rows = _add_row_numbers(turns)
        parts = materialize(_split_into_parts(rows, part_rows))
        selected_repairs = _select_repairs(parts)
        return _expand_edit_scripts(parts.join(selected_repairs, "part"), rows)

    return run_stages(turns.sparkSession, build_edits)


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return repaired turns as ``conv_id``, ``turn``, ``role`` and ``text``, ready for formatting.

    Turns are numbered consecutively from 0, and ``inserted`` flags the empty turns added by a
    repair. Conversations whose rows were all deleted are omitted. Rows with a null ``conv_id`` form
    one conversation. Numbering is computed in blocks, so conversations can be any length.
    """
    retained = edits.where("edit != 'D'").selectExpr(
        "struct(conv_id) AS chat", "step", "role", "text", "edit = 'I' AS inserted"
    )
    numbered = prefix_scan(
        range_blocks(retained, ["step"]), ["chat"], ["step"], turn=sum_before(F.lit(1))
    )
    return numbered.select("chat.conv_id", "turn", "role", "text", "inserted")


def repair_report(
    edits: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarize each conversation's turn gaps, faults, repair cost, ``audit`` script and digest.

    ``repaired_sha256`` is the hash of the repaired turns as ``role:text`` lines. A digest cannot be
    computed in parallel, so each conversation's texts are streamed through a single task. IDs in
    ``conversations`` that have no rows are reported as empty conversations.
    """
    metric_exprs = {
        "gaps": "try_add(try_subtract(max(turn), min(turn)), 1 - count(DISTINCT turn))",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULTS},
        "illegal": "count_if(illegal)",
        "cost": "sum(cost)",
    }
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).distinct()
        edits = edits.unionByName(ids, allowMissingColumns=True)
    metrics = edits.groupBy("conv_id").agg(
        *(
            F.expr(f"coalesce({expr}, 0L)").alias(name)
            for name, expr in metric_exprs.items()
        )
    )
    digests = (
        edits.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .selectExpr(
            "conv_id",
            "edit",
            "IF(edit = 'D', NULL, binary(role || ':' || text)) AS line",
        )
        .mapInArrow(
            _compute_digests, "digested long, audit string, repaired_sha256 string"
        )
    )
    return metrics.join(digests, F.expr("conv_id <=> digested")).drop("digested")


def _add_row_numbers(turns: DataFrame) -> DataFrame:
    """Sort the turns and add an increasing ``row`` ID. Duplicates can span range partitions."""
    sort_cols = ["conv_id", "turn", "role", "text"]
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_turns = normalized.orderBy(*sort_cols, "origin")
    return materialize(
        sorted_turns.select(*sort_cols, F.monotonically_increasing_id().alias("row"))
    )


def _split_into_parts(rows: DataFrame, part_rows: int) -> DataFrame:
    """Group consecutive rows into parts keyed by first row ID, with their role initials and faults."""
    first_occurrences = (
        rows.groupBy("conv_id", "role", F.unhex(F.sha2("text", 256)))
        .agg(F.min("row").alias("row"))
        .select("row", F.lit(True).alias("is_first"))
    )
    last_char = F.right(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault_expr = """CASE
        WHEN ending = '' THEN 'blank'
        WHEN is_first IS NULL THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated'
    END"""
    return (
        rows.select(
            "conv_id",
            "row",
            F.expr("left(role, 1) AS initial"),
            last_char.alias("ending"),
        )
        .join(first_occurrences, "row", "left")
        .withColumn("fault", F.expr(fault_expr))
        .withColumn("symbol", F.expr(_SYMBOL_EXPR))
        .groupBy("conv_id", F.expr(f"row div {part_rows}"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(row, initial, fault, symbol))) AS rows"
            )
        )
        .selectExpr(
            "conv_id",
            "rows[0].row AS part",
            "rows.initial AS initials",
            "rows.fault AS faults",
            "array_join(rows.symbol, '') AS symbols",
        )
    )


def _select_repairs(parts: DataFrame) -> DataFrame:
    """Select each part's ``script``, with its post-edit ``states`` and the role initial ``before`` it."""
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    boundaries = parts.select(
        "part",
        F.lag(F.element_at("initials", -1)).over(conversation_window).alias("before"),
        F.isnull(F.lead("part").over(conversation_window)).alias("closes"),
    )
    candidates = materialize(
        parts.select("conv_id", "part", "symbols")
        .join(boundaries, "part")
        .mapInArrow(
            _search_parts,
            """conv_id long, part long, before string, closes boolean,
            script string, states string, entry string, cost long""",
        )
    )
    is_single_part = F.expr("before IS NULL AND closes")
    choices = (
        candidates.where(~is_single_part)
        .withColumn(
            "choice", F.row_number().over(Window.partitionBy("part").orderBy("script"))
        )
        .selectExpr(
            "conv_id", "part", "choice", "entry", "right(states, 1) AS exit", "cost"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "choice")
        .mapInArrow(_chain_parts, "part long, entry string, exit string")
    )
    chained = candidates.withColumn("exit", F.expr("right(states, 1)")).join(
        choices, choices.columns
    )
    output_cols = ["part", "before", "script", "states"]
    return (
        candidates.where(is_single_part)
        .select(output_cols)
        .union(chained.select(output_cols))
    )


def _expand_edit_scripts(part_scripts: DataFrame, rows: DataFrame) -> DataFrame:
    """Explode the scripts into one row per edit and join each edit to its source row."""
    edits = (
        part_scripts.selectExpr(
            "*", "posexplode(regexp_extract_all(script, '.', 0)) AS (place, edit)"
        )
        .withColumn("done", F.expr("length(replace(left(script, place), 'I'))"))
        .withColumn(
            "pair",
            F.expr("nvl(get(initials, done - 1), before) || get(initials, done)"),
        )
        .selectExpr(
            "conv_id",
            "part + done AS row",
            # A script has at most two inserts per source row.
            "3 * part + place AS step",
            "edit",
            "IF(substring(states, place + 1, 1) = 'u', 'user', 'assistant') AS new_role",
            "IF(edit = 'I', NULL, get(faults, done)) AS fault",
            f"IF(edit = 'I', NULL, (pair NOT IN {_VALID_ROLE_PAIRS}) IS TRUE) AS illegal",
        )
    )
    source_rows = rows.selectExpr(
        "row AS given_row", "turn", "role AS given_role", "text"
    )
    edit_cost = F.create_map(
        *(F.lit(value) for pair in EDIT_COSTS.items() for value in pair)
    )[F.col("edit")]
    truncation_penalty = F.expr(
        f"IF(fault = 'truncated' AND edit != 'D', {TRUNCATION_COST}L, 0L)"
    )
    return edits.join(
        source_rows, F.expr("row = given_row AND edit != 'I'"), "left"
    ).select(
        "conv_id",
        "step",
        "edit",
        (edit_cost + truncation_penalty).alias("cost"),
        F.expr("IF(edit IN ('I', 'R'), new_role, given_role) AS role"),
        text_or_empty().alias("text"),
        "turn",
        "given_role",
        "fault",
        "illegal",
    )


def _search_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cached_repairs = lru_cache(_PART_CACHE_SIZE)(repairs)
    for batch in filter(len, batches):
        candidates = [
            (index, *repair)
            for index, (symbols, prev_initial, is_last_part) in enumerate(
                _iter_tuples([batch], "symbols", "before", "closes")
            )
            for repair in cached_repairs(symbols, prev_initial is None, is_last_part)
        ]
        indexes, *values = map(list, zip(*candidates))
        parts = batch.select(["conv_id", "part", "before", "closes"]).take(indexes)
        for name, column in zip(("script", "states", "entry", "cost"), values):
            parts = parts.append_column(name, pa.array(column))
        yield parts


def _chain_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_choices() -> Iterator[tuple]:
        rows = _iter_tuples(batches, "conv_id", "part", "entry", "exit", "cost")
        for _, conversation in groupby(rows, itemgetter(0)):
            parts = {
                part: [candidate[2:] for candidate in candidates]
                for part, candidates in groupby(conversation, itemgetter(1))
            }
            for (part, candidates), choice in zip(
                parts.items(), select_repair_chain(list(parts.values()))
            ):
                yield part, *candidates[choice][:2]

    return _to_record_batches(
        iter_choices(), part=pa.int64(), entry=pa.string(), exit=pa.string()
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        for conv_id, edits in groupby(
            _iter_tuples(batches, "conv_id", "edit", "line"), itemgetter(0)
        ):
            audit = bytearray()
            digest = hashlib.sha256()
            separator = b""
            for _, edit, line in edits:
                audit += (edit or "").encode()
                if line is not None:
                    digest.update(separator + line)
                    separator = b"\n"
            yield conv_id, audit.decode(), digest.hexdigest()

    return _to_record_batches(
        iter_digests(),
        digested=pa.int64(),
        audit=pa.string(),
        repaired_sha256=pa.string(),
    )


def _iter_tuples(
    batches: Iterable[pa.RecordBatch], *column_names: str
) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in column_names))


def _to_record_batches(
    rows: Iterable[tuple], **column_types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), schema=pa.schema(column_types)
        )
