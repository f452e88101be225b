"""Find the minimum-cost edits that turn a role sequence into a valid conversation.

The state machine tracks the role of the current message. A valid conversation has an optional
leading system message, alternates from user to assistant, and ends with the assistant. A turn can
be kept, relabelled or merged into the current message, and empty messages can be inserted before it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = (None, "system", "user", "assistant")
UNKNOWN = START

_ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit type. Merging into a message of another role also counts as relabelling.

    Assigning a role to a turn with an unknown role costs ``assign`` instead of ``relabel``.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    assign: int = 1


class TurnEdit(NamedTuple):
    """One turn's edit: its cost, the empty messages inserted before it, its role and merge flag."""

    cost: int
    inserted: tuple[int, ...]
    role: int
    merged: bool


def _iter_valid_paths(state: int, max_length: int = 3) -> Iterator[tuple[int, ...]]:
    """Yield every valid sequence of one to ``max_length`` roles following ``state``."""
    for next_state in _ALLOWED_TRANSITIONS[state] if max_length else ():
        yield (next_state,)
        yield from (
            (next_state, *rest)
            for rest in _iter_valid_paths(next_state, max_length - 1)
        )


def closing_messages(state: int) -> tuple[int, ...]:
    """Return the roles of the fewest empty messages needed to end a conversation from ``state``."""
    paths = (path for path in _iter_valid_paths(state) if path[-1] == ASSISTANT)
    return () if state == ASSISTANT else min(paths, key=len)


class RoleRepair:
    """Repair role sequences with the Viterbi algorithm, breaking ties deterministically."""

    def __init__(self, costs: RepairCosts):
        self.closing_costs = [
            costs.insert * len(closing_messages(state)) for state in STATES
        ]
        self._moves = [
            [self._cheapest_moves(costs, input_role, state) for state in STATES]
            for input_role in STATES
        ]
        self._matrices = [
            [
                [edits[dst].cost if dst in edits else math.inf for dst in STATES]
                for edits in by_state
            ]
            for by_state in self._moves
        ]

    @staticmethod
    def _cheapest_moves(
        costs: RepairCosts, input_role: int, state: int
    ) -> dict[int, TurnEdit]:
        def get_label_cost(role: int) -> int:
            return (
                0
                if role == input_role
                else costs.assign if input_role == UNKNOWN else costs.relabel
            )

        edits = [
            TurnEdit(
                costs.insert * len(inserted) + get_label_cost(role),
                tuple(inserted),
                role,
                False,
            )
            for *inserted, role in _iter_valid_paths(state)
        ]
        if state != START:
            edits.append(TurnEdit(costs.merge + get_label_cost(state), (), state, True))
        return {edit.role: edit for edit in sorted(edits, reverse=True)}

    def transfer(self, roles: Sequence[int]) -> list[list[float]]:
        """Return the minimum cost of repairing ``roles`` for each start and end state."""
        return [
            _viterbi_forward([self._matrices[role] for role in roles], state)[0]
            for state in STATES
        ]

    def states_between(
        self, transfer_matrices: Sequence[Sequence[Sequence[float]]]
    ) -> list[int]:
        """Return the states at a conversation's chunk boundaries on the minimum-cost path."""
        return _viterbi_path(transfer_matrices, START, self.closing_costs)

    def moves(
        self,
        roles: Sequence[int],
        start_state: int = START,
        end_state: int | None = None,
    ) -> list[TurnEdit]:
        """Return the minimum-cost edits from ``start_state`` to ``end_state``.

        If ``end_state`` is None, the edits account for the cost of ending the conversation.
        """
        forced_end_costs = [0 if state == end_state else math.inf for state in STATES]
        matrices = [self._matrices[role] for role in roles]
        path = _viterbi_path(
            matrices,
            start_state,
            self.closing_costs if end_state is None else forced_end_costs,
        )
        return [
            self._moves[role][src][dst] for role, src, dst in zip(roles, path, path[1:])
        ]


def _viterbi_forward(
    matrices: Sequence, start_state: int
) -> tuple[list[float], list[list[int]]]:
    costs, backpointers = [
        0.0 if state == start_state else math.inf for state in STATES
    ], []
    for matrix in matrices:
        best = [
            min((costs[src] + matrix[src][dst], src) for src in STATES)
            for dst in STATES
        ]
        costs = [cost for cost, _ in best]
        backpointers.append([state for _, state in best])
    return costs, backpointers


def _viterbi_path(
    matrices: Sequence, start_state: int, final_costs: Sequence[float]
) -> list[int]:
    costs, backpointers = _viterbi_forward(matrices, start_state)
    path = [min(STATES, key=lambda state: costs[state] + final_costs[state])]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1]])
    return path[::-1]
