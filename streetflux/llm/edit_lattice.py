"""Find the minimum-cost edits that make turn sequences match a role grammar, vectorized over many sequences."""

from typing import NamedTuple

import numpy as np

from streetflux.llm.arrays import lengths_to_offsets
from streetflux.llm.path_ranking import Level, build_doubling_levels, find_minimal_paths

INFINITE_COST = 2**40
# Sentinel exit state for a conversation's last sequence: any accepting state, reached by insertions if necessary.
ACCEPTING = -1
DELETE, INSERT, KEEP, REROLE = b"DIKR"


class Grammar(NamedTuple):
    """A finite automaton with start state 0 and ``(state, role, next state)`` transitions in ``moves``.

    Roles are matched by their first character. Only ``assignable`` roles may be inserted or assigned to a turn.
    """

    moves: tuple[tuple[int, str, int], ...]
    accepting: tuple[int, ...]
    assignable: tuple[str, ...]

    @property
    def states(self) -> int:
        """The number of states."""
        return 1 + max(max(state, next_state) for state, _, next_state in self.moves)


class EditCosts(NamedTuple):
    """The cost of each edit, which must be positive, and the penalty for retaining a ``truncated`` turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Turns(NamedTuple):
    """Flattened per-turn arrays: the role's first code point, and whether the turn must be deleted or is truncated."""

    initial: np.ndarray
    must_go: np.ndarray
    truncated: np.ndarray


class Lattice:
    """An edit graph with a position before each turn and after each sequence, and one node per position and state.

    Each arc is an edit. Sequence ``i`` covers the next ``lengths[i]`` turns and must end in ``exit_states[i]``.
    ``cost`` is the minimum cost of reaching that state from each node, and ``rank`` orders the nodes by their
    lexicographically smallest minimum-cost audit string (the concatenated edit codes).
    """

    def __init__(
        self,
        turns: Turns,
        lengths: np.ndarray,
        exit_states: np.ndarray,
        grammar: Grammar,
        costs: EditCosts,
    ):
        self._grammar = grammar
        offsets = lengths_to_offsets(lengths + 1)
        self.starts = offsets[:-1]
        ends = offsets[1:] - 1
        positions = np.arange(offsets[-1])
        turns_left = np.repeat(ends, lengths + 1) - positions
        self._arcs = self._arc_costs(
            turns, turns_left > 0, ends[exit_states != ACCEPTING], costs
        )

        is_goal = np.zeros((len(positions), grammar.states), bool)
        is_goal[ends] = exit_states[:, None] == np.arange(grammar.states)
        is_goal[ends[exit_states == ACCEPTING, None], grammar.accepting] = True
        self.cost = self._costs_to_go(is_goal, turns_left)
        self._levels = build_doubling_levels(self._optimal_arcs())
        self.rank = self._levels[-1].rank

    def _arc_costs(
        self,
        turns: Turns,
        has_turn: np.ndarray,
        non_final_ends: np.ndarray,
        costs: EditCosts,
    ) -> dict[int, np.ndarray]:
        """Return each edit's cost, indexed by position, state and next state.

        Insertions at ``non_final_ends`` are disallowed because they belong to the next sequence.
        """
        num_states = self._grammar.states
        positions = np.flatnonzero(has_turn)
        arcs = {
            edit: np.full((len(has_turn), num_states, num_states), INFINITE_COST)
            for edit in (DELETE, INSERT, KEEP, REROLE)
        }
        keep_cost = np.where(
            turns.must_go, INFINITE_COST, turns.truncated * costs.truncated
        )
        arcs[DELETE][positions] = np.where(
            np.eye(num_states), costs.delete, INFINITE_COST
        )
        for src, role, dst in self._grammar.moves:
            matches_role = turns.initial == ord(role[0])
            arcs[KEEP][positions[matches_role], src, dst] = keep_cost[matches_role]
            if role in self._grammar.assignable:
                arcs[REROLE][positions, src, dst], arcs[INSERT][:, src, dst] = (
                    keep_cost + costs.rerole,
                    costs.insert,
                )
        arcs[INSERT][non_final_ends] = INFINITE_COST
        return arcs

    def _costs_to_go(self, is_goal: np.ndarray, turns_left: np.ndarray) -> np.ndarray:
        """Compute each node's cost-to-go by backward dynamic programming, one turn of every sequence at a time."""
        advance_cost = np.minimum.reduce(
            [self._arcs[edit] for edit in (DELETE, KEEP, REROLE)]
        )
        cost = np.where(is_goal, 0, INFINITE_COST)
        order = np.argsort(turns_left)
        for remaining, positions in enumerate(
            np.split(order, np.cumsum(np.bincount(turns_left))[:-1])
        ):
            best = (
                (advance_cost[positions] + cost[positions + 1, None]).min(axis=-1)
                if remaining
                else cost[positions]
            )
            for _ in range(self._grammar.states - 1):
                best = np.minimum(
                    best, (self._arcs[INSERT][positions] + best[:, None]).min(axis=-1)
                )
            cost[positions] = np.minimum(best, INFINITE_COST)
        return cost

    def _optimal_arcs(self) -> Level:
        """Select each node's arcs with the smallest edit code among those on a minimum-cost path."""
        codes = np.zeros_like(self.cost)
        next_cost = np.roll(self.cost, -1, axis=0)
        next_states = np.tile(
            np.eye(self._grammar.states, dtype=bool), (len(codes), 1, 1)
        )
        for edit in sorted(self._arcs, reverse=True):
            is_optimal = (
                self._arcs[edit] + (self.cost if edit == INSERT else next_cost)[:, None]
                == self.cost[..., None]
            )
            has_optimal_arc = is_optimal.any(axis=-1) & (self.cost < INFINITE_COST)
            codes[has_optimal_arc], next_states[has_optimal_arc] = (
                edit,
                is_optimal[has_optimal_arc],
            )
        return Level(
            codes,
            np.arange(len(codes))[:, None] + ((codes != 0) & (codes != INSERT)),
            next_states,
        )

    def edits(self, entry_states: np.ndarray) -> dict[str, np.ndarray]:
        """Return each sequence's minimum-cost edits from its entry state, breaking ties by audit string.

        Each edit has a sequence index (``run``), an edit code (``edit``), the index within the sequence of the turn it
        applies to or precedes (``row``), the index of the assigned role or -1 (``role``), and a ``cost``.
        """
        sequence, position, state, next_state = find_minimal_paths(
            self._levels, self.starts, entry_states
        )
        codes = self._levels[0].rank[position, state]
        role_indices = np.full((self._grammar.states,) * 2, -1)
        for src, role, dst in reversed(self._grammar.moves):
            if role in self._grammar.assignable:
                role_indices[src, dst] = self._grammar.assignable.index(role)
        return {
            "run": sequence,
            "edit": codes,
            "row": position - self.starts[sequence],
            "role": np.where(
                (codes == INSERT) | (codes == REROLE),
                role_indices[state, next_state],
                -1,
            ),
            "cost": self.cost[position, state]
            - self.cost[self._levels[0].place[position, state], next_state],
        }
