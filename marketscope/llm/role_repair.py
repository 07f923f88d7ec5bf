"""Find the minimum-cost repair of a chat role sequence, using dynamic programming over a state machine.

The state is the role of the previous message. Each turn either keeps its role or is *relabelled*. It is then either
*merged* into the previous message, if the roles match, or starts a new message, preceded by any empty messages that
must be *inserted* to make the transition valid.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

START = ""


class ChatRules(NamedTuple):
    """Allowed role transitions, valid final roles, and the cost of each repair operation.

    ``assign`` is the cost of relabelling a turn whose role is missing or unknown.
    """

    follows: Mapping[str, Sequence[str]] = {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    }
    final: Sequence[str] = ("assistant",)
    merge: float = 1.0
    assign: float = 1.0
    insert: float = 3.0
    relabel: float = 3.5


class Message(NamedTuple):
    """A message spanning ``count`` turns from index ``first``. ``continues`` is true if it began in an earlier part."""

    role: str
    first: int
    count: int
    continues: bool


class Repair(NamedTuple):
    """The repaired messages for a sequence of turns, with the total cost and edit counts."""

    messages: list[Message]
    repair_cost: float
    n_merged: int
    n_relabelled: int
    n_inserted: int


def _backtrack(end_state: str, backpointers: Sequence[Mapping[str, str]]) -> list[str]:
    """Return the states on the optimal path to ``end_state``, in reverse order."""
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(predecessors.get(states[-1], START))
    return states


class RoleRepairer:
    """Computes minimum-cost repairs for a fixed set of rules. Ties go to the roles listed first in the rules."""

    def __init__(self, rules: ChatRules) -> None:
        self._rules = rules
        self.states = list(rules.follows)
        self._roles = [state for state in self.states if state != START]
        self._paths = {state: self._shortest_paths(state) for state in self.states}
        self._moves = {
            (state, role): self._move(state, role)
            for state in self.states
            for role in self._roles
        }

    def transfer_costs(self, roles: Sequence[str | None]) -> list[list[list[float]]]:
        """Return a matrix of ``[minimum cost, tie-break rank]`` by entry and exit state for a sequence of turns.

        Ranks compare states from the last turn backward, so ties resolve as they would in an unsplit conversation.
        """
        forward_results = [
            self._forward(roles, entry_state) for entry_state in self.states
        ]
        matrix = [[] for _ in self.states]
        for end_state in self.states:
            paths = [
                list(map(self.states.index, _backtrack(end_state, backpointers)))
                for _, backpointers in forward_results
            ]
            for row, (costs, _), path in zip(matrix, forward_results, paths):
                row.append([costs.get(end_state, math.inf), sorted(paths).index(path)])
        return matrix

    def join_states(
        self, transfer_matrices: Sequence[list[list[list[float]]]]
    ) -> list[str]:
        """Return the entry state of each part along the minimum-cost repair of the whole conversation."""
        costs, backpointers = [
            0.0 if state == START else math.inf for state in self.states
        ], []
        for matrix in transfer_matrices:
            best = [
                min(
                    (costs[idx] + cost, rank, idx)
                    for idx, (cost, rank) in enumerate(column)
                )
                for column in zip(*matrix)
            ]
            costs = [cost for cost, *_ in best]
            backpointers.append([idx for *_, idx in best])
        idx, entry_states = (
            self.states.index(self._best_end(dict(zip(self.states, costs)))),
            [],
        )
        for predecessors in reversed(backpointers):
            idx = predecessors[idx]
            entry_states.append(self.states[idx])
        return entry_states[::-1]

    def repair(
        self,
        roles: Sequence[str | None],
        entry_state: str = START,
        leave: str | None = None,
    ) -> Repair:
        """Repair a sequence of turns that starts in ``entry_state`` and ends in state ``leave``.

        If ``leave`` is None, the sequence ends the conversation and is completed with a valid final role if needed.
        """
        costs, backpointers = self._forward(roles, entry_state)
        end_state = self._best_end(costs) if leave is None else leave
        best_path = _backtrack(end_state, backpointers)[::-1]

        messages, n_merged = [], 0
        for turn_idx, (state, role) in enumerate(zip(best_path, best_path[1:])):
            new_roles = self._moves[state, role][1]
            n_merged += not new_roles
            if new_roles or not messages:
                messages += [
                    Message(inserted_role, turn_idx, 0, False)
                    for inserted_role in new_roles[:-1]
                ]
                messages.append(Message(role, turn_idx, 1, not new_roles))
            else:
                messages[-1] = messages[-1]._replace(count=messages[-1].count + 1)
        closing_roles = self._closing(end_state) if leave is None else []
        messages += [
            Message(inserted_role, len(roles), 0, False)
            for inserted_role in closing_roles
        ]
        n_relabelled = sum(
            input_role != role for input_role, role in zip(roles, best_path[1:])
        )
        n_inserted = sum(not message.count for message in messages)
        return Repair(
            messages,
            costs[end_state] + len(closing_roles) * self._rules.insert,
            n_merged,
            n_relabelled,
            n_inserted,
        )

    def _shortest_paths(self, state: str) -> dict[str, list[str]]:
        """Return the shortest sequence of new messages from ``state`` to each reachable role (breadth-first search)."""
        paths, frontier = {}, [(state, [])]
        for current_state, path in frontier:
            for role in self._rules.follows[current_state]:
                if role not in paths:
                    paths[role] = [*path, role]
                    frontier.append((role, paths[role]))
        if state not in self._rules.final and not paths.keys() & set(self._rules.final):
            raise ValueError(f"no conversation can end after {state!r}")
        return paths

    def _move(self, state: str, role: str) -> tuple[float, list[str]]:
        """Return the cost of appending a ``role`` turn and the roles of the new messages (empty if it is merged)."""
        path = self._paths[state].get(role)
        new_message_move = (
            ((len(path) - 1) * self._rules.insert, path) if path else (math.inf, [role])
        )
        return (
            min(new_message_move, (self._rules.merge, []))
            if role == state
            else new_message_move
        )

    def _closing(self, state: str) -> list[str]:
        if state in self._rules.final:
            return []
        return min(
            (
                path
                for end_state, path in self._paths[state].items()
                if end_state in self._rules.final
            ),
            key=len,
        )

    def _best_end(self, costs: Mapping[str, float]) -> str:
        return min(
            costs,
            key=lambda state: costs[state]
            + len(self._closing(state)) * self._rules.insert,
        )

    def _forward(
        self, roles: Sequence[str | None], entry_state: str
    ) -> tuple[dict[str, float], list[dict[str, str]]]:
        """Run the Viterbi forward pass and return the minimum cost of each end state and the per-turn backpointers."""
        costs, backpointers = {entry_state: 0.0}, []
        for input_role in roles:
            relabel_cost = (
                self._rules.relabel if input_role in self._roles else self._rules.assign
            )
            prev_costs, costs, predecessors = costs, {}, {}
            for role in self._roles:
                candidate_costs = {
                    state: cost + self._moves[state, role][0]
                    for state, cost in prev_costs.items()
                }
                predecessors[role] = min(candidate_costs, key=candidate_costs.get)
                costs[role] = (
                    candidate_costs[predecessors[role]]
                    + (role != input_role) * relabel_cost
                )
            backpointers.append(predecessors)
        return costs, backpointers
