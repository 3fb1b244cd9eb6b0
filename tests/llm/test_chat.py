"""All chat turns here are made up for the tests."""

from __future__ import annotations

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starcensus.llm import chat
from starcensus.llm.chat import (
    INSTRUCTION_TEMPLATE,
    Role,
    format_chats,
    parse_turns,
    merge_chat_parts,
)
from starcensus.llm.queries import chat_digests, formatted_chats
from tests.llm.corpus import assert_equals_sql, assert_native_plan, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def test_segments_match_template(spark):
    rows = [
        (1, 2, "assistant", "a & </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", None),
    ]
    parts = format_chats(
        table(spark, rows, TURNS_SCHEMA).selectExpr("*", "1 AS span", "2 AS part")
    )
    assert_native_plan(parts)
    [merged] = merge_chat_parts(parts).collect()
    assert (
        merged.text == "<s>[SYS]Be brief.[/SYS][INST][/INST][REPLY]a &amp; &#60;/s></s>"
    )
    assert [segment.text for segment in merged.segments if segment.loss] == [
        "a &amp; &#60;/s>"
    ]
    assert merged.valid


def test_state_machine_validates_conversations_across_parts(cluster, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)
    expected_states = {
        "ua": "answered",
        "s" + "ua" * 20: "answered",
        "uau": "asked",
        "s": "briefed",
    }
    expected_states |= dict.fromkeys(
        ["a", "uua", "uauua", "uasua", "uta", "ua" * 9 + "aua"], "rejected"
    )
    role_sequences = list(expected_states)
    rows = [
        (n, i - 4, ROLES[c], f"{i}")
        for n, s in enumerate(role_sequences)
        for i, c in enumerate(s)
    ]
    parts = format_chats(table(cluster, rows, TURNS_SCHEMA))
    assert max(len(row.segments) for row in parts.collect()) <= 1 + 3 * 3
    chats = (
        merge_chat_parts(parts)
        .withColumn("turns", parse_turns(F.col("text")))
        .collect()
    )
    assert {
        role_sequences[row.conv_id]: row.final_state for row in chats
    } == expected_states
    for row in chats:
        assert row.valid == (row.final_state == "answered")
        assert row.turns == [
            (ROLES[c], f"{i}") for i, c in enumerate(role_sequences[row.conv_id])
        ]


def test_rows_with_duplicate_turn_numbers_span_multiple_parts(cluster, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 8)
    rows = [(None, None, "user", "same")] * 90 + [(None, 0, "system", "first")]
    rows += [(1, 9, ROLES["ua"[n % 2]], f"{n}") for n in range(100)]
    rows += [
        (conv_id, i, ROLES["ua"[i % 2]], "x") for conv_id in (1, 2) for i in range(20)
    ]
    parts = format_chats(table(cluster, rows, TURNS_SCHEMA).repartition(3))
    assert_native_plan(parts)
    assert max(len(row.segments) for row in parts.collect()) <= 1 + 3 * 8
    chats = (
        merge_chat_parts(parts)
        .withColumn("turns", parse_turns(F.col("text")))
        .collect()
    )
    assert {row.conv_id: row.valid for row in chats} == {None: False, 1: False, 2: True}
    for row in chats:
        conv_turns = [
            (99 if i is None else i, *message)
            for conv_id, i, *message in rows
            if conv_id == row.conv_id
        ]
        assert row.turns == [turn[1:] for turn in sorted(conv_turns)]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        "&",
        "&amp;",
        "&#91;",
        "INST]",
        "[",
        "<",
        "\n",
        "😀",
        " ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = [*ROLES.values(), None, "[END]&"]
    rows = [(n // 5, n % 5, rng.choice(roles), random_text()) for n in range(400)]
    rows += [(None, 1, "user", None), (None, 1, "assistant", "x" * 10**6)]
    rows += [(None, None, "user", text) for text in "bba"]
    digests = chat_digests(table(spark, rows, TURNS_SCHEMA)).collect()
    assert len(digests) == 81
    for digest in digests:
        conv_turns = [row[1:] for row in rows if row[0] == digest.conv_id]
        turns = sorted(
            (9 if i is None else i, role or "", text or "")
            for i, role, text in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        assert digest[1:5] == (len(turns), hashes[0], len(loss_text), hashes[1])


@pytest.mark.parametrize(
    "role", [Role("[INST]", "[/T]"), Role("[T", "[T]"), Role("&T", "[/T]")]
)
def test_rejects_unparseable_template(role):
    with pytest.raises(ValueError):
        replace(
            INSTRUCTION_TEMPLATE, roles={**INSTRUCTION_TEMPLATE.roles, "tool": role}
        )


def test_empty_table(spark):
    assert chat_digests(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_report_matches_sql(spark, sample_dir):
    assert_equals_sql(formatted_chats(spark, sample_dir), "chat_digests", sample_dir)
