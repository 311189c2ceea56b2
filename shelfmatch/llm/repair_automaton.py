"""Find the minimum-cost edits that make a sequence of turns match ``(system? (user assistant)+)?``.

A *signature* has one symbol per turn: the role's initial (``o`` for any other role), uppercased if the turn is
truncated, or ``x`` if it must be deleted. The remaining cost depends only on the signature's suffix and the
automaton state. Signatures are therefore merged by common suffix into a directed acyclic word graph, and each
node is solved once for all signatures that share it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfmatch.llm.memo import remembered

SYMBOLS = "suaoSUAOx"
# Cost per edit operation: Keep a turn, Relabel its role, Delete it, or Insert an empty turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# For each state, a mapping from allowed next role to next state.
STATE_TRANSITIONS = (
    {"u": AFTER_USER, "s": AFTER_SYSTEM},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
# For each state, the insertions needed to complete a conversation that ends in that state.
CLOSING_EDITS = ("", "II", "I", "")

# Remaining cost from each state, minus the minimum across states. Optimal edits depend only on these relative costs.
CostProfile = tuple[int, ...]


class Transition(NamedTuple):
    """The edits for one turn, with their cost and next state. Ordered by ``cost``, with ties broken by ``edits``."""

    cost: int
    edits: str
    state: int


class _Node(NamedTuple):
    moves: tuple[Transition, ...]
    profile: CostProfile
    least_cost: int
    following: int


@remembered
def _compute_transitions(
    symbol: str, after: CostProfile
) -> tuple[tuple[Transition, ...], CostProfile, int]:
    """Return each state's best transition on ``symbol``, the preceding cost profile, and the minimum cost increase."""

    def find_best_transition(state: int) -> Transition:
        candidates = []
        for insertions in ("", "I", "II"):
            expected_state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
            state_by_edit = (
                {"D": state}
                if symbol == "x"
                else {
                    "D": state,
                    "R": expected_state,
                    "K": STATE_TRANSITIONS[state].get(symbol.lower()),
                }
            )
            for edit, next_state in state_by_edit.items():
                if next_state is not None:
                    penalty = TRUNCATION_COST * (symbol.isupper() and edit != "D")
                    cost = (
                        sum(EDIT_COSTS[op] for op in insertions + edit)
                        + penalty
                        + after[next_state]
                    )
                    candidates.append(Transition(cost, insertions + edit, next_state))
            state = expected_state
        return min(candidates)

    transitions = tuple(map(find_best_transition, STATES))
    min_cost = min(transition.cost for transition in transitions)
    return (
        transitions,
        tuple(transition.cost - min_cost for transition in transitions),
        min_cost,
    )


@remembered
def profiles() -> tuple[CostProfile, ...]:
    """Enumerate the small set of reachable cost profiles, starting with the end-of-conversation profile."""
    reachable = [
        tuple(EDIT_COSTS["I"] * len(closing_edits) for closing_edits in CLOSING_EDITS)
    ]
    for profile in reachable:
        reachable += sorted(
            {_compute_transitions(symbol, profile)[1] for symbol in SYMBOLS}.difference(
                reachable
            )
        )
    return tuple(reachable)


class SuffixGraph:
    """A graph of signatures merged by common suffix. The first nodes are terminals, one per trailing cost profile."""

    def __init__(self):
        self._nodes = [_Node((), profile, 0, -1) for profile in profiles()]
        self._register: dict[tuple[str, int], int] = {}

    def __len__(self) -> int:
        return len(self._register)

    def add(self, signature: str, tail_profile_id: int = 0) -> int:
        """Insert a signature followed by the profile at index ``tail_profile_id`` and return its start node id."""
        node_id = tail_profile_id
        for symbol in reversed(signature):
            next_id = node_id
            node_id = self._register.setdefault((symbol, node_id), len(self._nodes))
            if node_id == len(self._nodes):
                transitions, profile, cost_delta = _compute_transitions(
                    symbol, self._nodes[next_id].profile
                )
                self._nodes.append(
                    _Node(
                        transitions,
                        profile,
                        self._nodes[next_id].least_cost + cost_delta,
                        next_id,
                    )
                )
        return node_id

    def plan(
        self, start_node_id: int, state: int = START
    ) -> tuple[int, list[str], list[int]]:
        """Return the minimum cost from a node, the edits per turn, and all states visited from initial to final."""
        node = self._nodes[start_node_id]
        edits = []
        states = [state]
        remaining_cost = node.least_cost + node.profile[state]
        while node.moves:
            transition = node.moves[states[-1]]
            edits.append(transition.edits)
            states.append(transition.state)
            node = self._nodes[node.following]
        return remaining_cost - node.profile[states[-1]], edits, states


def transfer(signature: str) -> tuple[np.ndarray, np.ndarray]:
    """For each profile that can follow a signature, return the preceding profile id and exit state per entry state."""
    prev_profiles, next_states = _tables()
    profile_ids = np.arange(len(profiles()))
    exit_states = np.tile(STATES, (len(profiles()), 1))
    row_indices = profile_ids[:, None]
    for symbol in reversed(signature):
        profile_ids, exit_states = (
            prev_profiles[symbol][profile_ids],
            exit_states[row_indices, next_states[symbol][profile_ids]],
        )
    return profile_ids, exit_states


@remembered
def _tables() -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Build lookup tables of preceding profile ids and best next states, indexed by symbol and following profile."""
    steps_by_symbol = {
        symbol: [_compute_transitions(symbol, profile) for profile in profiles()]
        for symbol in SYMBOLS
    }
    return (
        {
            symbol: np.array([profiles().index(profile) for _, profile, _ in steps])
            for symbol, steps in steps_by_symbol.items()
        },
        {
            symbol: np.array(
                [[t.state for t in transitions] for transitions, _, _ in steps]
            )
            for symbol, steps in steps_by_symbol.items()
        },
    )
