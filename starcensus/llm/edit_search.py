"""Find the minimum-cost edits that make a role sequence valid, using iterative-deepening A*.

Each row is encoded as one character: its role's initial, or ``?`` for any other role. Upper case or
``!`` marks a truncated text, and ``-`` marks a row that must be deleted. A *script* is a string of
edit initials: Delete, Insert, Keep and Rerole. Valid role sequences match ``(s?(ua)+)?``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

# The automaton's state is the last turn's role initial, or START_STATE before the first turn.
START_STATE = "^"
STATES = START_STATE + "sua"
_TRANSITIONS = {START_STATE: "us", "s": "u", "u": "a", "a": "u"}
_REACHABLE_STATES = {START_STATE: STATES, "s": "sua", "u": "ua", "a": "ua"}
_ACCEPTING_STATES = START_STATE + "a"

_FORCED_DELETE_SYMBOL = "-"
_TRUNCATED_SYMBOLS = "SUA!"

Node = tuple[int, str]


class Repair(NamedTuple):
    """An edit script that starts in state ``entry``, with the state after each edit."""

    script: str
    states: str
    entry: str
    cost: int


def repairs(rows: str, opens: bool = True, closes: bool = True) -> tuple[Repair, ...]:
    """Return a conversation segment's best repair for each feasible pair of entry and exit states.

    Results are in ASCII order. A segment that opens and closes its conversation has exactly one.
    """
    entry_states = START_STATE if opens else STATES
    goals = [_ACCEPTING_STATES] if closes else STATES
    results = (
        _RepairSearch(rows, goal, closes).run(entry_state)
        for entry_state in entry_states
        for goal in goals
    )
    return tuple(sorted(filter(None, results)))


def select_repair_chain(
    segments: Sequence[Sequence[tuple[str, str, int]]],
) -> Iterator[int]:
    """Yield the index of the repair to use for each segment, minimising the total cost.

    Each segment lists its ``repairs`` as (entry state, exit state, cost). Within a segment no
    script is a prefix of another, so taking the first candidate that can still be completed at
    minimum cost gives the lexicographically smallest overall script.
    """
    suffix_costs = [dict.fromkeys(STATES, 0)]
    for candidates in reversed(segments):
        min_costs = dict.fromkeys(STATES, inf)
        for entry_state, exit_state, cost in candidates:
            min_costs[entry_state] = min(
                min_costs[entry_state], cost + suffix_costs[-1][exit_state]
            )
        suffix_costs.append(min_costs)
    state = START_STATE
    for candidates in segments:
        target_cost = suffix_costs.pop()[state]
        index, state = next(
            (index, exit_state)
            for index, (entry_state, exit_state, cost) in enumerate(candidates)
            if entry_state == state
            and cost + suffix_costs[-1][exit_state] == target_cost
        )
        yield index


class _RepairSearch:
    """IDA* search over (rows consumed, state) nodes. Only a closing segment can end in inserts."""

    def __init__(self, rows: str, goals: str, closes: bool) -> None:
        self._rows = rows
        self._goals = goals
        self._closes = closes
        self._hopeful = {
            state for state in STATES if set(goals) & set(_REACHABLE_STATES[state])
        }
        self._floors = _floors(rows)
        self._failed: dict[Node, float] = {}

    def run(self, entry_state: str) -> Repair | None:
        """Search with increasing bounds for the cheapest repair, breaking ties in ASCII order."""
        root = (0, entry_state)
        while (bound := self._least(root)) < inf:
            if repair := self._descend(root, bound):
                return repair
        return None

    def _descend(self, root: Node, bound: int) -> Repair | None:
        """Search depth first within ``bound``, caching a new lower bound for each failed node."""
        path = [("", root, bound, iter(self._moves(root)))]
        while path:
            _, node, budget, remaining_moves = path[-1]
            if node[0] == len(self._rows) and node[1] in self._goals:
                script = "".join(edit for edit, *_ in path)
                states = "".join(state for _, (_, state), *_ in path[1:])
                return Repair(script, states, root[1], bound - budget)
            for edit, cost, child in remaining_moves:
                if cost + self._least(child) <= budget:
                    path.append((edit, child, budget - cost, iter(self._moves(child))))
                    break
            else:
                estimated_costs = (
                    cost + self._least(child) for _, cost, child in self._moves(node)
                )
                self._failed[node] = min(estimated_costs, default=inf)
                path.pop()
        return None

    def _moves(self, node: Node) -> list[tuple[str, int, Node]]:
        """Return the applicable edits as (edit, cost, successor node), in ASCII order."""
        position, state = node
        expected_role = _TRANSITIONS[state][0]
        insert = ("I", EDIT_COSTS["I"], (position, expected_role))
        if position == len(self._rows):
            return [insert] if self._closes else []
        row = self._rows[position]
        moves = [("D", EDIT_COSTS["D"], (position + 1, state)), insert]
        if row != _FORCED_DELETE_SYMBOL:
            role = row.lower()
            penalty = TRUNCATION_COST * (row in _TRUNCATED_SYMBOLS)
            if role in _TRANSITIONS[state]:
                moves.append(("K", EDIT_COSTS["K"] + penalty, (position + 1, role)))
            if role != expected_role:
                moves.append(
                    ("R", EDIT_COSTS["R"] + penalty, (position + 1, expected_role))
                )
        return moves

    def _least(self, node: Node) -> float:
        """Return a lower bound on the cost from the node to a goal (an admissible heuristic)."""
        position, state = node
        if node in self._failed:
            return self._failed[node]
        if state not in self._hopeful:
            return inf
        if self._goals in (START_STATE, "s"):  # At most one system row can be kept
            return EDIT_COSTS["D"] * max(
                len(self._rows) - position - (state != self._goals), 0
            )
        return self._floors[position]


def _floors(rows: str) -> list[int]:
    """Compute a lower bound on the repair cost of each suffix.

    The bound is the rows' unavoidable costs plus one edit for each disjoint invalid pair.
    """
    min_edit_cost = min(
        EDIT_COSTS["I"], EDIT_COSTS["R"], EDIT_COSTS["D"] - TRUNCATION_COST
    )
    bounds, unpaired_role = [0], None
    for row in reversed(rows):
        if row == _FORCED_DELETE_SYMBOL:
            bounds.append(bounds[-1] + EDIT_COSTS["D"])
            continue
        is_invalid = (
            unpaired_role is not None
            and unpaired_role not in _TRANSITIONS.get(row.lower(), "")
        )
        bounds.append(
            bounds[-1]
            + TRUNCATION_COST * (row in _TRUNCATED_SYMBOLS)
            + min_edit_cost * is_invalid
        )
        unpaired_role = None if is_invalid else row.lower()
    return bounds[::-1]
