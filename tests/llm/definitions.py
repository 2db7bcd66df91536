"""Pure-Python reference implementations of spelling variant detection and conversation repair."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix


def is_one_edit(left: str, right: str) -> bool:
    """Return whether two words differ by exactly one character insertion, deletion or substitution."""
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def variants(
    words: Iterable[str], min_length: int = 7, min_count: int = 2, dominance: float = 10
) -> list[tuple]:
    """Return ``(word, form, root, n, n_near, form_n)`` tuples by comparing all words of similar length."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    by_length = defaultdict(list)
    for word in counts:
        by_length[len(word)].append(word)
    neighbours = {
        word: [
            other
            for delta in (-1, 0, 1)
            for other in by_length[len(word) + delta]
            if is_one_edit(word, other)
        ]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def find_turn_violations(turns: list[tuple[str, str]]) -> Iterator[str | None]:
    """Yield the first violation for each ``(role, text)`` turn, or None if the turn is valid."""
    for index, (role, text) in enumerate(turns):
        if not (non_space_chars := re.findall(r"[^\x20\x09-\x0D]", text)):
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if non_space_chars[-1] in ".!?" else "truncated"


def find_min_cost_repair(
    turns: list[tuple[str, str]],
    pattern: str = "(s?(ua)+)?",
    assignable_roles: tuple[str, ...] = ("user", "assistant"),
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, edit script and repaired turns, tracking the cheapest path to each viable role prefix.

    Past the start state, any state can reach any other within four insertions, so a path that costs more than that
    above the cheapest cannot be optimal and is pruned.
    """

    def prune(paths: Iterable[tuple]) -> list[tuple]:
        best = {
            "".join(role[:1] or " " for role, _ in path[2]): path
            for path in sorted(paths, reverse=True)
        }
        viable = [
            path
            for roles, path in best.items()
            if any(re.fullmatch(pattern, roles + suffix) for suffix in ("", "a", "ua"))
        ]
        max_cost = min(viable)[0] + 12
        return [path for path in viable if path[0] <= max_cost or not path[2]]

    def with_insertions(paths: list[tuple]) -> list[tuple]:
        for _ in range(3):
            extended = [
                (cost + 3, ops + "I", [*repaired, (role, "")])
                for cost, ops, repaired in paths
                for role in assignable_roles
            ]
            paths = prune(paths + extended)
        return paths

    paths = with_insertions([(0, "", [])])
    for (role, text), violation in zip(turns, find_turn_violations(turns)):
        edits = [(4, "D", [])]
        if violation not in ("blank", "duplicate"):
            penalty = 3 if violation else 0
            edits += [
                (penalty, "K", [(role, text)]),
                *(
                    (penalty + 3, "R", [(new_role, text)])
                    for new_role in assignable_roles
                ),
            ]
        paths = with_insertions(
            [
                (cost + op_cost, ops + op, repaired + added)
                for cost, ops, repaired in paths
                for op_cost, op, added in edits
            ]
        )
    return min(
        path
        for path in paths
        if re.fullmatch(pattern, "".join(role[:1] for role, _ in path[2]))
    )


def build_repair_reports(rows: Iterable[tuple]) -> dict[int | None, tuple]:
    """Return the report columns and repaired turns per ``conv_id``, given ``(conv_id, turn, role, text)`` rows."""
    conversations, reports = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            row[1] for row in conv_rows if row[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violations = Counter(find_turn_violations(turns))
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in zip(turns, turns[1:])
        )
        counts = (
            gaps,
            violations["blank"],
            violations["duplicate"],
            violations["truncated"],
            invalid_transitions,
        )
        reports[conv_id] = *counts, *find_min_cost_repair(turns)
    return reports
