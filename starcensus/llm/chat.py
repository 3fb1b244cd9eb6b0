"""Apply chat templates and validate role order with a state machine, using Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.llm.documents import bind_once, text_or_empty
from starcensus.operators.joins import HotKeys
from starcensus.sources.scratch import materialize

START_STATE = "start"
REJECTED_STATE = "rejected"

# Maximum turns per part. Long conversations are split so that no task has to hold one in full.
PART_TURNS = 1024


@dataclass(frozen=True)
class Role:
    """A role's markers, and whether its text and closing marker contribute to the training loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The format of each turn and the allowed order of roles.

    ``transitions`` maps a state and a role to the next state, starting from ``START_STATE``. Any
    unlisted transition leads to the terminal ``REJECTED_STATE``. A role missing from ``roles`` is
    rendered with the markers of ``other``, with its name and ``name_end`` before its text.
    """

    begin: str
    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    other: Role = Role("[ROLE]", "[END]")
    name_end: str = "[/ROLE]"

    def __post_init__(self) -> None:
        reserved_markers = {
            self.begin,
            self.name_end,
            *(role.closing for role in self._all_roles),
        }
        if len(set(self.openings) - reserved_markers) < len(self.openings):
            raise ValueError("every role needs an opening marker of its own")
        for marker in self.markers:
            if not re.fullmatch(r"[^\w&#;][^&;]*", marker):
                raise ValueError(f"{marker!r} could be mistaken for an escape")
            for start in range(len(marker)):
                suffix = marker[start:]
                candidates = (
                    other for other in self.markers if start or other != marker
                )
                if any(
                    suffix.startswith(other) or other.startswith(suffix)
                    for other in candidates
                ):
                    raise ValueError(f"{marker!r} overlaps a marker")

    @property
    def _all_roles(self) -> list[Role]:
        return [*self.roles.values(), self.other]

    @property
    def openings(self) -> list[str]:
        return [role.opening for role in self._all_roles]

    @property
    def markers(self) -> list[str]:
        closings = (role.closing for role in self._all_roles)
        return sorted(
            {*filter(None, [self.begin]), self.name_end, *self.openings, *closings}
        )

    @property
    def states(self) -> list[str]:
        target_states = (
            state for edges in self.transitions.values() for state in edges.values()
        )
        return sorted({START_STATE, REJECTED_STATE, *self.transitions, *target_states})

    def escape(self, text: Column) -> Column:
        """Escape ``&`` and the first character of every marker as HTML-style entities."""
        for plain, escaped in self._escapes:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for plain, escaped in reversed(self._escapes):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((marker, f"&#{ord(marker[0])};{marker[1:]}") for marker in self.markers),
        ]

    def step(self, state: Column, role: Column) -> Column:
        next_state = F.when(state == REJECTED_STATE, REJECTED_STATE)
        for source, edges in self.transitions.items():
            for name, target in edges.items():
                next_state = next_state.when((state == source) & (role == name), target)
        return next_state.otherwise(REJECTED_STATE)


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", loss=True),
    },
    transitions={
        START_STATE: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``segments`` of ``(text, loss)``.

    Returns one row per conversation and ``part``, numbered from 0 to ``n_parts - 1``; nearly all
    conversations have a single part. ``final_state`` is the state after the whole conversation, and
    ``valid`` indicates whether it is an accepting state. Invalid conversations are still formatted.

    A null text or role is treated as empty. Null turn numbers sort last. Rows with duplicate turn
    numbers are all kept and ordered by role and text, which usually makes the conversation invalid;
    they can span several parts. Rows with a null ``conv_id`` form one conversation. Texts are never
    split, and other columns are ignored. Empty input produces empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    # Wrapping the ID in a struct makes the join null-safe while reusing the groupBy's partitioning.
    rows = turns.select(
        F.struct("conv_id").alias("chat"),
        F.floor(turn_number / PART_TURNS).alias("span"),
        turn_number.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    rows = _split_oversized_spans(rows)
    parts = _collect_sorted_turns(rows, "role", "text")
    final_states = _run_state_machine(_collect_sorted_turns(rows, "role"), template)
    prefix = F.when(
        F.col("part") == 0, F.array(_make_segment(template.begin))
    ).otherwise(F.array())
    turn_segments = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    return parts.join(final_states.hint("shuffle_hash"), ["chat", "span"]).select(
        "chat.conv_id",
        "part",
        "n_parts",
        F.concat(prefix, turn_segments).alias("segments"),
        "final_state",
        F.col("final_state").isin(*template.accepting).alias("valid"),
    )


def merge_chat_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation, with its ``segments`` and concatenated ``text``.

    Use this when a consumer needs a conversation as one value; unmerged parts scale to any length.
    """
    columns = ["conv_id", "final_state", "valid"]
    sorted_segments = F.sort_array(F.collect_list(F.struct("part", "segments")))[
        "segments"
    ]
    merged = (
        parts.where("n_parts > 1")
        .groupBy(*columns)
        .agg(F.flatten(sorted_segments).alias("segments"))
    )
    chats = parts.where("n_parts = 1").select(*columns, "segments").union(merged)
    return chats.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse formatted text back into an array of ``(role, text)``."""

    def strip_markers(turn_text: Column, role: Role) -> Column:
        marker_length = len(role.opening) + len(role.closing)
        return F.substring(
            turn_text, F.lit(len(role.opening) + 1), F.length(turn_text) - marker_length
        )

    def build_turn(role: Column, content: Column) -> Column:
        role = template.unescape(role)
        content = template.unescape(content)
        return F.struct(role.alias("role"), content.alias("text"))

    def parse_turn(turn_text: Column) -> Column:
        fallback = F.split(
            strip_markers(turn_text, template.other), _escape_regex(template.name_end)
        )
        role_cases = (
            F.when(
                turn_text.startswith(role.opening),
                F.array(F.lit(name), strip_markers(turn_text, role)),
            )
            for name, role in template.roles.items()
        )
        return bind_once(
            F.coalesce(*role_cases, fallback), lambda pair: build_turn(pair[0], pair[1])
        )

    body = F.substr(text, F.lit(len(template.begin) + 1))
    return F.transform(
        F.split(body, f"(?={'|'.join(map(_escape_regex, template.openings))})"),
        parse_turn,
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Concatenate and unescape the text of the segments that contribute to the loss."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescape(F.array_join(loss_segments["text"], ""))


def _split_oversized_spans(rows: DataFrame) -> DataFrame:
    """Split spans that exceed ``PART_TURNS`` due to duplicate turn numbers, sorting only their rows."""
    key = ["chat", "span"]
    oversized_spans = materialize(
        rows.groupBy(*key).count().where(f"count > {PART_TURNS}").select(*key)
    )
    if oversized_spans.isEmpty():
        return rows
    # Salt with the source partition ID so that exact duplicates can go to different tasks.
    salted = rows.withColumn("origin", F.spark_partition_id())
    hot_keys = HotKeys(rows, key)
    oversized_rows, other_rows = (
        hot_keys.join(salted, oversized_spans, how, "text, origin")
        for how in ("semi", "anti")
    )
    chunk_id = F.expr(f"monotonically_increasing_id() div {PART_TURNS}")
    return (
        materialize(
            oversized_rows.orderBy(*salted.columns).withColumn("piece", chunk_id)
        )
        .unionByName(other_rows.withColumn("piece", F.lit(0)))
        .withColumn("span", F.struct("span", "piece"))
        .select(*rows.columns)
    )


def _collect_sorted_turns(rows: DataFrame, *fields: str) -> DataFrame:
    turns = F.sort_array(F.collect_list(F.struct("turn", *fields)))
    return rows.groupBy("chat", "span").agg(turns.alias("turns"))


def _run_state_machine(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Evaluate each part from every state, then compose the resulting state maps. Uses only roles."""
    states = F.lit(template.states)
    exit_states = F.transform(
        states, lambda state: F.aggregate("turns.role", state, template.step)
    )
    summary = F.struct("span", exit_states.alias("exits"))

    def advance_state(state: Column, part: Column) -> Column:
        return F.map_from_arrays(states, part["exits"])[state]

    return (
        parts.groupBy("chat")
        .agg(F.sort_array(F.collect_list(summary)).alias("parts"))
        .withColumn(
            "final_state", F.aggregate("parts", F.lit(START_STATE), advance_state)
        )
        .withColumn("n_parts", F.size("parts"))
        .select("*", F.posexplode("parts.span").alias("part", "span"))
        .drop("parts")
    )


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def render_turn(role: Role, opening: Column | str) -> Column:
        content = _make_segment(template.escape(turn["text"]), role.loss)
        return F.array(
            _make_segment(opening),
            content,
            _make_segment(role.closing, role.closing_loss),
        )

    role_cases = (
        F.when(turn["role"] == name, render_turn(role, role.opening))
        for name, role in template.roles.items()
    )
    name = template.escape(turn["role"])
    fallback_opening = F.concat(
        F.lit(template.other.opening), name, F.lit(template.name_end)
    )
    return F.coalesce(*role_cases, render_turn(template.other, fallback_opening))


def _make_segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _escape_regex(literal: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in literal)
