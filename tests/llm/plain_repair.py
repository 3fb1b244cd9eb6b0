"""Pure-Python reference for conversation repair, using dynamic programming over whole conversations."""

from __future__ import annotations

import hashlib
from itertools import pairwise

ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_violations(messages: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in messages:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_optimal_repair(messages: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Return the minimum repair cost, the edit script and the repaired lines."""

    def prepend_edit(cost: int, edit: str, line: list[str], suffix: tuple) -> tuple:
        return cost + suffix[0], edit + suffix[1], line + suffix[2]

    def relax_insertions(best: dict) -> dict:
        for state in [*ROLE_TRANSITIONS] * 2:
            next_role = ROLE_TRANSITIONS[state][-1]
            best[state] = min(
                best[state],
                prepend_edit(2, "I", [f"{ROLE_NAMES[next_role]}:"], best[next_role]),
            )
        return best

    best = relax_insertions(
        {
            state: (0 if state in ("", "a") else 10**9, "", [])
            for state in ROLE_TRANSITIONS
        }
    )
    for (role, text), violation in reversed(
        list(zip(messages, find_violations(messages)))
    ):
        suffix_best, best = best, {}
        for state, allowed_roles in ROLE_TRANSITIONS.items():
            candidates, next_role = [
                prepend_edit(3, "D", [], suffix_best[state])
            ], allowed_roles[-1]
            if violation in (None, "truncated"):
                penalty = violation is not None
                candidates.append(
                    prepend_edit(
                        2 + penalty,
                        "R",
                        [f"{ROLE_NAMES[next_role]}:{text}"],
                        suffix_best[next_role],
                    )
                )
                if role and role[0] in allowed_roles:
                    candidates.append(
                        prepend_edit(
                            penalty, "K", [f"{role}:{text}"], suffix_best[role[0]]
                        )
                    )
            best[state] = min(candidates)
        best = relax_insertions(best)
    return best[""]


def build_reference_report(
    turns: list[tuple], extra_conv_ids: tuple = ()
) -> list[tuple]:
    conversations = {conv_id: [] for conv_id in extra_conv_ids}
    for conv_id, turn, role, text in turns:
        row = turn is not None, turn, role or "", text or ""
        conversations.setdefault(conv_id, []).append(row)
    report = []
    for conv_id, turn_rows in conversations.items():
        messages = [
            row[2:]
            for row in sorted(
                turn_rows, key=lambda row: (row[0], row[1] or 0, *row[2:])
            )
        ]
        turn_numbers = {turn for _, turn, *_ in turn_rows if turn is not None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = [
            find_violations(messages).count(name)
            for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, edit_script, lines = find_optimal_repair(messages)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *violation_counts,
                invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return report
