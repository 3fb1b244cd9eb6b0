"""Conversation repair against exhaustive search. All turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcensus.llm import queries
from starcensus.llm.chat import format_chats
from starcensus.llm.conversation_repair import (
    get_repaired_turns,
    repair_conversations,
    repair_report,
)
from starcensus.llm.edit_search import select_repair_chain, repairs
from starcensus.operators import scans
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.llm.plain_repair import build_reference_report

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def enumerate_edit_scripts(rows: str, max_inserts: int):
    """Yield the cost, edit script and resulting role initials for every way to edit the rows."""
    if not rows:
        yield 0, "", ""
    transitions = [
        (2, "I", role, rows, max_inserts - 1) for role in "ua" if max_inserts
    ]
    if rows:
        transitions.append((3, "D", "", rows[1:], max_inserts))
    if rows and rows[0] != "-":
        penalty = rows[0] in "SUA!"
        transitions.append((penalty, "K", rows[0].lower(), rows[1:], max_inserts))
        transitions += [
            (2 + penalty, "R", role, rows[1:], max_inserts) for role in "ua"
        ]
    for cost, edit, role, *rest in transitions:
        for remaining_cost, script, roles in enumerate_edit_scripts(*rest):
            yield cost + remaining_cost, edit + script, role + roles


def generate_random_turns(seed: int, sizes: dict[int | None, int]) -> list[tuple]:
    rng = random.Random(seed)
    turns = []
    for conv_id, size in sizes.items():
        for turn in range(size):
            role = ("user", "assistant")[turn % 2]
            text = f"Line {turn}{rng.choice('.!?')} \n"
            if rng.random() < 0.2:
                role = rng.choice(
                    ["user", "assistant", "system", "tool", "agent", "", None]
                )
            if rng.random() < 0.2:
                text = rng.choice([*EDGE_CASE_TEXTS, "Again.", f"Cut {turn}"])
            turn_number = rng.choice([turn] * 12 + [turn - 1, None])
            turns += [(conv_id, turn_number, role, text)] * rng.choice([1] * 8 + [0, 2])
    return turns


def test_search_finds_min_cost_script_with_lexicographic_tiebreak():
    valid_roles = re.compile("(s?(ua)+)?")
    for size in range(4):
        for rows in map(
            "".join, product("suaSUA?-" if size < 3 else "suAU-", repeat=size)
        ):
            expected = min(
                candidate[:2]
                for candidate in enumerate_edit_scripts(rows, 3)
                if valid_roles.fullmatch(candidate[2])
            )
            (actual,) = repairs(rows)
            assert (actual.cost, actual.script) == expected, rows


def test_chained_part_repairs_match_full_repair():
    rng = random.Random(0)
    for _ in range(400):
        rows = "".join(rng.choices("uuaasUAS?!-", k=rng.randint(2, 14)))
        size = rng.randint(1, 4)
        starts = range(0, len(rows), size)
        parts = [
            repairs(rows[start : start + size], start == 0, start == starts[-1])
            for start in starts
        ]
        choices = select_repair_chain(
            [[(r.entry, r.states[-1], r.cost) for r in part] for part in parts]
        )
        assert (
            "".join(part[n].script for part, n in zip(parts, choices))
            == repairs(rows)[0].script
        )


def test_edits_reconstruct_repaired_conversation(spark):
    turns = [
        (1, 0, "assistant", "Hello."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Because"),
    ]
    edits = repair_conversations(table(spark, turns, TURNS_SCHEMA))
    assert [row[2:] for row in edits.orderBy("step").collect()] == [
        ("I", 2, "user", "", None, None, None, None),
        ("K", 0, "assistant", "Hello.", 0, "assistant", None, False),
        ("K", 0, "user", "Why?", 1, "user", None, False),
        ("D", 3, "user", "Why?", 1, "user", "duplicate", True),
        ("R", 3, "assistant", "Because", 4, "user", "truncated", True),
    ]
    assert repair_report(edits).first()[:-1] == (1, 2, 0, 1, 1, 2, 8, "IKKDR")
    assert sorted(get_repaired_turns(edits).collect()) == [
        (1, 0, "user", "", True),
        (1, 1, "assistant", "Hello.", False),
        (1, 2, "user", "Why?", False),
        (1, 3, "assistant", "Because", False),
    ]
    assert format_chats(get_repaired_turns(edits)).first().valid


def test_repaired_turns_are_numbered_across_blocks_and_match_reference(
    cluster, monkeypatch
):
    monkeypatch.setattr(scans, "_ROW_BITS", 4)
    turns = generate_random_turns(0, {1: 5, None: 70, 2: 400, 3: 8}) + [
        (4, 0, "user", " ")
    ]
    repaired = get_repaired_turns(
        repair_conversations(table(cluster, turns, TURNS_SCHEMA))
    ).collect()
    for conv_id, *_, digest in build_reference_report(turns):
        conv_turns = sorted(
            (row for row in repaired if row.conv_id == conv_id),
            key=lambda row: row.turn,
        )
        assert [row.turn for row in conv_turns] == list(range(len(conv_turns)))
        transcript = "\n".join(f"{row.role}:{row.text}" for row in conv_turns)
        assert sha256(transcript.encode()).hexdigest() == digest


@pytest.mark.parametrize("part_rows", [3, 512])
def test_report_matches_reference_on_edge_cases_and_long_conversations(
    cluster, part_rows
):
    sizes = {n: n % 9 for n in range(150)} | {None: 6, -1: 1500}
    turns = generate_random_turns(part_rows, sizes) + [(7, None, "user", "Same.")] * 700
    turns.append((8, 2**62, "user", "y" * 200_000))
    conflicting_cols = {
        name: F.lit("mine") for name in ("row", "part", "edit", "cost", "fault", "a.b")
    }
    input_df = (
        table(cluster, turns, TURNS_SCHEMA).repartition(3).withColumns(conflicting_cols)
    )
    ids = table(cluster, [(n,) for n in sizes], "conv_id long")
    report = repair_report(repair_conversations(input_df, part_rows), ids)
    assert_same_rows(report.collect(), build_reference_report(turns, tuple(sizes)))


def test_empty_table_has_no_edits(spark):
    edits = repair_conversations(table(spark, [], TURNS_SCHEMA))
    assert (
        edits.isEmpty()
        and repair_report(edits).isEmpty()
        and get_repaired_turns(edits).isEmpty()
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    sample_rows = pq.read_table(sample_dir / "conversations.parquet").to_pylist()
    expected = build_reference_report([tuple(row.values()) for row in sample_rows])
    assert_same_rows(
        queries.conversation_repairs(spark, str(sample_dir)).collect(), expected
    )
