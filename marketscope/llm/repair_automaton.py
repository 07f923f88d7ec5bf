"""Compute minimum-cost repairs for many conversations, using a word graph that shares their common suffixes.

A conversation's *signature* has one letter per turn and encodes everything a repair depends on: ``s``, ``u``, ``a``
or ``o`` for a system, user, assistant or other role, in upper case if the turn is truncated, and ``x`` for a turn
that must be deleted. Each graph node represents a signature suffix. Nodes are keyed by their first letter and the
node for the remaining suffix, so building from right to left keeps the graph minimal. The cost and edits needed to
finish from a node are computed for every grammar state when the node is created, and then cached.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

# States of the grammar (s?(ua)+)?, plus a terminal state for a conversation that has ended validly.
START, PROMPTED, ASKED, ANSWERED, ENDED = range(5)
STATES = (START, PROMPTED, ASKED, ANSWERED)
OTHER, UNUSABLE = "o", "x"

# Maps each state to the role assigned to an inserted or relabelled turn, and the resulting state.
_EXPECTED_TURNS = {
    state: ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)
    for state in STATES
}
_TRANSITIONS = {
    (state, role[0]): next_state
    for state, (role, next_state) in _EXPECTED_TURNS.items()
} | {(START, "s"): PROMPTED}


class RepairCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Repair(NamedTuple):
    """The result of a repair.

    ``audit`` has a one-letter code per edit. ``steps`` has each output turn's original row index (None if inserted)
    and new role (None if unchanged).
    """

    cost: int
    audit: str
    steps: list[tuple[int | None, str | None]]


class _Way(NamedTuple):
    """An edit path as a linked list: the total cost, the first edit, the role it assigns, and the rest of the path.

    Edit codes are unique within a state, so breaking cost ties by the first code gives the lexicographically
    smallest audit string.
    """

    cost: float
    edit: str = ""
    role: str | None = None
    rest: "_Way | None" = None

    def after(self, edit: str, edit_cost: int, role: str | None = None) -> "_Way":
        return _Way(self.cost + edit_cost, edit, role, self)


def _select_cheapest_path(ways: Iterable[_Way]) -> _Way:
    return min(ways, key=lambda path: (path.cost, path.edit))


class RepairAutomaton:
    """Suffix graph that memoizes the repairs of all signatures seen so far."""

    def __init__(self, costs: RepairCosts = RepairCosts()) -> None:
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )
        self._costs, self._register = costs, {}
        # The first nodes are terminal: one per exit state, and one for the end of the conversation.
        accept_sets = [*([state] for state in STATES), [START, ANSWERED]]
        self._ways = [
            [_Way(0 if state in accept_set else math.inf) for state in STATES]
            for accept_set in accept_sets
        ]
        self._ways[ENDED] = self._with_insertions(self._ways[ENDED])

    def __len__(self) -> int:
        return len(self._register)

    def repair(
        self, signature: str, enter: int = START, leave: int = ENDED
    ) -> Repair | None:
        """Return the minimum-cost repair from state ``enter`` to state ``leave``, or None if there is none.

        Ties are broken by the lexicographically smallest audit string.
        """
        node = leave
        for letter in reversed(signature):
            if (letter, node) not in self._register:
                self._register[letter, node] = len(self._ways)
                self._ways.append(self._solve(letter, self._ways[node]))
            node = self._register[letter, node]
        path = full_path = self._ways[node][enter]
        if math.isinf(full_path.cost):
            return None
        audit, steps, row = [], [], 0
        while path.edit:
            audit.append(path.edit)
            if path.edit != "D":
                steps.append((None if path.edit == "I" else row, path.role))
            row, path = row + (path.edit != "I"), path.rest
        return Repair(full_path.cost, "".join(audit), steps)

    def _solve(self, letter: str, suffix_paths: list[_Way]) -> list[_Way]:
        def iter_candidates(state: int) -> Iterable[_Way]:
            yield suffix_paths[state].after("D", self._costs.delete)
            if letter != UNUSABLE:
                (role, next_state), penalty = (
                    _EXPECTED_TURNS[state],
                    self._costs.truncated * letter.isupper(),
                )
                yield suffix_paths[next_state].after(
                    "R", self._costs.rerole + penalty, role
                )
                if (state, letter.lower()) in _TRANSITIONS:
                    yield suffix_paths[_TRANSITIONS[state, letter.lower()]].after(
                        "K", penalty
                    )

        return self._with_insertions(
            [_select_cheapest_path(iter_candidates(state)) for state in STATES]
        )

    def _with_insertions(self, base_paths: list[_Way]) -> list[_Way]:
        """Allow up to two leading insertions on each path. A third would only revisit an earlier state."""
        ways = base_paths
        for _ in range(2):
            insert_paths = [
                ways[next_state].after("I", self._costs.insert, role)
                for role, next_state in _EXPECTED_TURNS.values()
            ]
            ways = list(map(_select_cheapest_path, zip(base_paths, insert_paths)))
        return ways


def select_best_transitions(
    transitions: Iterable[tuple[int, int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return ``(part, enter, leave)`` for each part along the minimum-cost repair of a multi-part conversation.

    Expects ``(part, enter, leave, cost)`` for every feasible transition, sorted by part descending and then by audit.
    """
    best = {}
    for part, enter, leave, cost in transitions:
        cost += 0 if leave == ENDED else best.get((part + 1, leave), (math.inf,))[0]
        if cost < best.get((part, enter), (math.inf,))[0]:
            best[part, enter] = cost, leave
    path, state = [], START
    while state != ENDED:
        path.append((len(path), state, best[len(path), state][1]))
        state = path[-1][2]
    return path
