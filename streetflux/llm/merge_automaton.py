"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state with a self-loop for
every byte, then applies two steps for each merge ``(left, right)``, in merge order:

1. Alongside every ``left`` arc, add an arc for the merged token that points to the target state of ``right``.
2. Redirect the ``left`` arcs to a new copy of their target state that has no ``right`` arc.

As a result, all arcs for a token share one target state, and a new token is initially disallowed wherever its left part
is. Columns are ordered so that each token comes directly after its descendants (the tokens that extend it), which lets
a state's row of the transition table be stored as the sorted bounds of its excluded column ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

_NONE = -1


class Automaton(NamedTuple):
    """Transition tables indexed by token, plus a trie for finding the arcs whose labels match the input."""

    labels: list[bytes]
    columns: list[int]
    target_rows: list[array]
    next_shorter: list[int]
    trie_edges: dict[int, int]
    trie_tokens: list[int]

    def has_arc(self, prev_token: int, token: int) -> bool:
        """Return whether the target state of ``prev_token`` has an outgoing arc for ``token``."""
        return not bisect_right(self.target_rows[prev_token], self.columns[token]) & 1

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique path whose labels concatenate to ``word``.

        Uses greedy longest-match search with backtracking. Every prefix of the word also has a unique path, so no
        position is reached twice and the running time is linear.
        """
        labels, columns, target_rows, next_shorter, trie_edges, trie_tokens = self
        path, pos, end = [], 0, len(word)
        while pos < end:
            node, lookahead = 0, pos
            while lookahead < end and (
                child := trie_edges.get(node << 8 | word[lookahead])
            ):
                node, lookahead = child, lookahead + 1
            token = trie_tokens[node]
            while token == _NONE or (
                path and bisect_right(target_rows[path[-1]], columns[token]) & 1
            ):
                if token == _NONE:
                    token = path.pop()
                    pos -= len(labels[token])
                token = next_shorter[token]
            path.append(token)
            pos += len(labels[token])
        return path


def _exclude_range(row: array, start: int, end: int) -> array:
    """Return a copy of ``row`` that also excludes the columns in ``[start, end)``."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    bounds = [
        bound
        for bound, is_excluded in ((start, lo & 1), (end, hi & 1))
        if not is_excluded
    ]
    return row[:lo] + array(row.typecode, bounds) + row[hi:]


def _build_label_trie(
    labels: Sequence[bytes], tokens: Sequence[int]
) -> tuple[list[int], dict[int, int], list[int]]:
    """Return each token's longest proper-prefix token, the trie edges, and the longest matching token at each node."""
    next_shorter = [_NONE] * len(labels)
    edges = {}
    longest_match = [_NONE]
    for token in sorted(tokens, key=lambda token: len(labels[token])):
        node = 0
        for byte in labels[token]:
            parent = node
            node = edges.setdefault(node << 8 | byte, len(longest_match))
            if node == len(longest_match):
                longest_match.append(longest_match[parent])
        next_shorter[token], longest_match[node] = longest_match[node], token
    return next_shorter, edges, longest_match


def compile_merges(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> Automaton:
    """Compile ``(left, right, merged)`` merge rules into an automaton, where ``labels`` holds each token's bytes.

    As in a trained vocabulary, each merged token must come from exactly one merge, after both its parts are defined.
    """
    byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
    subtree_sizes = [1] * len(labels)
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]

    # Columns in [next_free[token], columns[token]) are reserved for the token's descendants from later merges.
    columns = [_NONE] * len(labels)
    next_free = [0] * len(labels)
    n_allocated = 0
    for token in byte_tokens:
        next_free[token], n_allocated = n_allocated, n_allocated + subtree_sizes[token]
        columns[token] = n_allocated - 1
    target_rows = [array("H" if len(labels) < 2**16 else "I")] * len(labels)

    for left, right, merged in merges:
        if _NONE in (columns[left], columns[right]) or columns[merged] != _NONE:
            raise ValueError(f"token {merged} is made twice or before its parts")
        if bisect_right(target_rows[left], columns[right]) & 1:
            raise ValueError(f"earlier merges keep token {merged} from ever being made")
        target_rows[merged] = target_rows[right]
        target_rows[left] = _exclude_range(
            target_rows[left], next_free[right], columns[right] + 1
        )
        next_free[merged], next_free[left] = (
            next_free[left],
            next_free[left] + subtree_sizes[merged],
        )
        columns[merged] = next_free[left] - 1

    tokens = byte_tokens + [merged for _, _, merged in merges]
    return Automaton(
        list(labels), columns, target_rows, *_build_label_trie(labels, tokens)
    )
