"""Find the lexicographically smallest path from any node of a lattice using prefix doubling.

A node is a (position, state) pair. A ``Level`` ranks nodes by the smallest string of ``2**k`` symbols on any path from
them, and points to where that string ends: a single position, with every state reached by a path with that string.
Combining a node's rank with the minimum rank of its successors gives its rank for twice the length.
"""

from typing import NamedTuple

import numpy as np

_UNREACHED = 2**31


class Level(NamedTuple):
    """One prefix-doubling level, indexed by position and state.

    Stores each node's ``rank``, its successor position (``place``) and, along a third axis, a mask of its successor
    ``states``. Rank 0 is the empty string; nodes with that rank are terminal and point to themselves.
    """

    rank: np.ndarray
    place: np.ndarray
    states: np.ndarray

    def onward(self, node: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum successor rank of the given nodes (default: all) and a mask of states with that rank."""
        ranks = np.where(self.states[node], self.rank[self.place[node]], _UNREACHED)
        min_rank = ranks.min(axis=-1)
        return min_rank, ranks == min_rank[..., None]


class Arcs(NamedTuple):
    """Arcs of concatenated paths, each with its ``path``, source ``place`` and ``state``, and target state ``to``."""

    path: np.ndarray
    place: np.ndarray
    state: np.ndarray
    to: np.ndarray


def build_doubling_levels(base_level: Level) -> list[Level]:
    """Double the prefix length until whole paths are ranked. ``base_level`` uses single symbols as its ranks."""
    levels = [base_level]
    while True:
        rank, next_position, states = level = levels[-1]
        min_rank, best_states = level.onward()
        if not min_rank.any():
            return levels
        doubled_rank = np.unique(rank * _UNREACHED + min_rank, return_inverse=True)[
            1
        ].reshape(rank.shape)
        levels.append(
            Level(
                doubled_rank,
                next_position[next_position, best_states.argmax(axis=-1)],
                (best_states[..., None] & states[next_position]).any(axis=-2),
            )
        )


def find_minimal_paths(
    levels: list[Level], position: np.ndarray, state: np.ndarray
) -> Arcs:
    """Return the lexicographically smallest path from each given node.

    Each level splits every segment at its best-ranked midpoint. Ties go to the path through lower states.
    """
    path = np.arange(len(position))
    end_state = levels[-1].onward((position, state))[1].argmax(axis=-1)
    for level in reversed(levels[:-1]):
        mid_position = level.place[position, state]
        mid_state = (
            level.onward((position, state))[1]
            & level.states[mid_position, :, end_state]
        ).argmax(axis=-1)
        halves = np.stack(
            [
                [path, position, state, mid_state],
                [path, mid_position, mid_state, end_state],
            ],
            axis=-1,
        ).reshape(4, -1)
        path, position, state, end_state = halves[
            :, level.rank[halves[1], halves[2]] > 0
        ]
    return Arcs(
        *np.stack([path, position, state, end_state])[
            :, levels[0].rank[position, state] > 0
        ]
    )
