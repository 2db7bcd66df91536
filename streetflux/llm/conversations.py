"""Repair conversation structure with minimum-cost edits, breaking ties by the lexicographically smallest audit string.

Each conversation is stored as one *piece*, or split into several if it is too large for a single row. For a split
conversation, each piece first computes the cost and audit rank of its best repair between every pair of states. These
small matrices determine each piece's entry and exit state, after which all pieces are repaired independently.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.llm.arrays import lengths_to_offsets, to_list_array
from streetflux.llm.corpus import (
    TEXT,
    IdSet,
    map_large_rows,
    split_batches,
    materialize,
)
from streetflux.llm.edit_lattice import (
    ACCEPTING,
    INFINITE_COST,
    EditCosts,
    Grammar,
    Lattice,
    Turns,
)
from streetflux.operators.frames import aggregate, lookup_join, with_running_total

# Accepts an empty conversation, or an optional system turn followed by user/assistant pairs.
CHAT_GRAMMAR = Grammar(
    moves=(
        (0, "system", 1),
        (0, "user", 2),
        (1, "user", 2),
        (2, "assistant", 3),
        (3, "user", 2),
    ),
    accepting=(0, 3),
    assignable=("user", "assistant"),
)
FAULTS = ("blank", "duplicate", "truncated")
# Maximum size of a piece, excluding its first turn. A turn's size is its text plus the memory overhead of the search.
PIECE_BYTES = 4 * 2**20
_TURN_SIZE_EXPR = "octet_length(text) + 1024L"

_SORT_COLUMNS = ["turn", "role", "text"]
_TURNS_PER_SEARCH = 8_192
_LAST_CHAR_EXPR = r"right(btrim(text, ' \t\n\u000B\u000C\r'), 1)"
_FAULT_EXPR = f"""CASE WHEN {_LAST_CHAR_EXPR} = '' THEN 'blank' WHEN seen THEN 'duplicate'
                  WHEN {_LAST_CHAR_EXPR} NOT IN ('.', '!', '?') THEN 'truncated' END"""


def _group_turns_by_piece(turns: DataFrame) -> DataFrame:
    """Return one row per piece, with its sorted ``turns`` and the per-turn features (``traits``) used by the search."""
    turns_expr = f"sort_array(collect_list(struct({', '.join(_SORT_COLUMNS)}, seen, {_FAULT_EXPR} AS fault)))"
    traits_expr = "struct(ascii(t.role), t.fault <=> 'blank' OR t.fault <=> 'duplicate', t.fault <=> 'truncated')"
    pieces = aggregate(turns, ["conv_id", "piece"], turns=turns_expr)
    return pieces.selectExpr("*", f"transform(turns, t -> {traits_expr}) AS traits")


def _unpack_turns(
    batch: pa.RecordBatch, num_copies: int = 1
) -> tuple[Turns, np.ndarray]:
    *traits, lengths = (
        np.tile(column.to_numpy(zero_copy_only=False), num_copies)
        for column in (
            *batch["traits"].flatten().flatten(),
            batch["traits"].value_lengths(),
        )
    )
    return Turns(*traits), lengths


def _build_unsplit_pieces(turns: DataFrame) -> DataFrame:
    seen_expr = (
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS seen"
    )
    pieces = _group_turns_by_piece(
        turns.repartition("conv_id").selectExpr("*", "0L AS piece", seen_expr)
    )
    return pieces.selectExpr(
        "*", "0L AS entry", f"{ACCEPTING}L AS exit", "true AS is_whole"
    )


def _compute_transition_costs(
    grammar: Grammar, costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's optimal ``costs`` and ``ranks`` by exit and entry state. The last exit is ``ACCEPTING``."""
    exit_states = np.r_[: grammar.states, ACCEPTING]
    for batch in split_batches(batches, "traits", _TURNS_PER_SEARCH):
        lattice = Lattice(
            *_unpack_turns(batch, len(exit_states)),
            np.repeat(exit_states, len(batch)),
            grammar,
            costs,
        )
        starts = lattice.starts.reshape(len(exit_states), -1).T
        offsets = np.arange(len(batch) + 1) * len(exit_states) * grammar.states
        matrices = [
            to_list_array(matrix[starts].ravel(), offsets)
            for matrix in (lattice.cost, lattice.rank)
        ]
        yield pa.record_batch(
            [batch["conv_id"], batch["piece"], *matrices],
            ["conv_id", "piece", "costs", "ranks"],
        )


def _resolve_boundary_states(num_states: int, transitions: pa.Table) -> pa.Table:
    """Return each piece's ``entry`` and ``exit`` state on one conversation's best path, by cost and then audit rank."""
    transitions = transitions.sort_by("piece")
    costs, ranks = (
        transitions[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_states + 1, num_states)
        .swapaxes(1, 2)
        for name in ("costs", "ranks")
    )
    cost = costs[-1, :, -1]
    rank = ranks[-1, :, -1]
    best_exits = []
    entry = np.arange(num_states)
    for piece_cost, piece_rank in zip(costs[-2::-1, :, :-1], ranks[-2::-1, :, :-1]):
        # No audit string of a piece is a prefix of another, so later pieces only break ties.
        total_cost = np.minimum(piece_cost + cost, INFINITE_COST)
        audit_key = piece_rank * (rank.max() + 1) + rank
        best_exits.append(best_exit := np.lexsort([audit_key, total_cost])[:, 0])
        cost = total_cost[entry, best_exit]
        rank = np.unique(audit_key[entry, best_exit], return_inverse=True)[1]
    entries = [0]
    for best_exit in reversed(best_exits):
        entries.append(int(best_exit[entries[-1]]))
    return pa.table(
        [*transitions.columns[:2], entries, [*entries[1:], ACCEPTING]],
        ["conv_id", "piece", "entry", "exit"],
    )


def _build_split_pieces(
    turns: DataFrame, grammar: Grammar, costs: EditCosts, piece_bytes: int
) -> DataFrame:
    positioned = with_running_total(
        turns, ["conv_id", *_SORT_COLUMNS], _TURN_SIZE_EXPR, "position"
    )
    positioned = materialize(
        positioned.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    )
    first_occurrences = aggregate(
        positioned, ["conv_id", "role", "digest"], first="min(position)"
    )
    flagged = lookup_join(positioned, first_occurrences, ["conv_id", "role", "digest"])
    flagged = flagged.selectExpr(
        "*", f"position DIV {piece_bytes} AS piece", "position > first AS seen"
    )
    pieces = materialize(_group_turns_by_piece(flagged))
    schema = "conv_id BIGINT, piece BIGINT, costs ARRAY<BIGINT>, ranks ARRAY<BIGINT>"
    transitions = map_large_rows(
        pieces.drop("turns"), partial(_compute_transition_costs, grammar, costs), schema
    )
    boundary_states = transitions.groupBy("conv_id").applyInArrow(
        lambda table: _resolve_boundary_states(grammar.states, table),
        "conv_id BIGINT, piece BIGINT, entry BIGINT, exit BIGINT",
    )
    return lookup_join(pieces, boundary_states, ["conv_id", "piece"]).selectExpr(
        "*", "false AS is_whole"
    )


def _add_edit_steps(
    grammar: Grammar, costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "traits", _TURNS_PER_SEARCH):
        lattice = Lattice(
            *_unpack_turns(batch), batch["exit"].to_numpy(), grammar, costs
        )
        steps = lattice.edits(batch["entry"].to_numpy())
        offsets = lengths_to_offsets(
            np.bincount(steps.pop("run"), minlength=len(batch))
        )
        yield batch.append_column(
            "steps", to_list_array(pa.record_batch(steps).to_struct_array(), offsets)
        )


def _is_illegal_transition(grammar: Grammar, role: str, next_role: str) -> str:
    """Build a SQL predicate: true if the grammar never allows ``next_role`` after ``role``, false for a NULL role."""
    moves = grammar.moves
    legal_pairs = sorted(
        {
            first[0] + second[0]
            for _, first, dst in moves
            for src, second, _ in moves
            if src == dst
        }
    )
    return f"array_contains({sql.literal(legal_pairs)}, concat(rpad({role}, 1), rpad({next_role}, 1))) IS FALSE"


def _compute_piece_stats(pieces: DataFrame, grammar: Grammar) -> DataFrame:
    """Compute each repaired piece's fault counts, cost, audit string, turn number stats, and first and last role."""
    stat_exprs = {
        **{
            fault: f"size(filter(faults, fault -> fault <=> '{fault}'))"
            for fault in FAULTS
        },
        "illegal": f"size(filter(roles, (role, at) -> {_is_illegal_transition(grammar, 'get(roles, at - 1)', 'role')}))",
        "cost": "aggregate(costs, 0L, (total, cost) -> total + cost)",
        "audit": "array_join(letters, '')",
        "numbers": "size(array_distinct(turns))",
        "lowest": "array_min(turns)",
        "highest": "array_max(turns)",
        "first_role": "roles[0]",
        "last_role": "element_at(roles, -1)",
    }
    # Nested column pruning only skips the text if the fields are selected directly above the scan.
    fields = {
        "faults": "fault",
        "roles": "old_role",
        "costs": "cost",
        "letters": "edit",
        "turns": "turn",
    }
    projected = pieces.selectExpr(
        "*",
        *(f"array_compact(edits.{field}) AS {name}" for name, field in fields.items()),
    )
    return projected.selectExpr(
        "conv_id", "piece", "is_whole", *sql.aliased(stat_exprs)
    )


def _merge_piece_stats(piece_stats: DataFrame, grammar: Grammar) -> DataFrame:
    """Aggregate piece stats per conversation. An illegal role pair or a turn number may span a piece boundary."""
    window = "OVER (PARTITION BY conv_id ORDER BY piece)"
    lag_exprs = {
        "role_before": f"lag(last_role) {window}",
        "turn_before": f"lag(highest) {window}",
    }
    return aggregate(
        piece_stats.selectExpr("*", *sql.aliased(lag_exprs)),
        ["conv_id"],
        **{metric: f"sum({metric})" for metric in (*FAULTS, "cost")},
        illegal=f"sum(illegal) + count_if({_is_illegal_transition(grammar, 'role_before', 'first_role')})",
        audit="array_join(sort_array(collect_list(struct(piece, audit))).audit, '')",
        numbers="sum(numbers) - count_if(lowest = turn_before)",
        lowest="min(lowest)",
        highest="max(highest)",
    )


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (
        row
        for batch in batches
        for row in zip(batch["conv_id"].to_pylist(), batch["lines"].to_pylist())
    )
    for conv_id, conv_pieces in groupby(pieces, itemgetter(0)):
        digest = hashlib.sha256()
        for index, lines in enumerate(lines for _, lines in conv_pieces if lines):
            digest.update(b"\n" * (index > 0) + lines.encode())
        yield pa.record_batch(
            {"conv_id": pa.array([conv_id], pa.int64()), "sha256": [digest.hexdigest()]}
        )


class ConversationRepair:
    """Find the minimum-cost edits that make each conversation in ``(conv_id, turn, role, text)`` match a role grammar.

    A turn's ``fault`` is the first that applies: *blank* if it has only ASCII whitespace, *duplicate* if its role and
    text appeared earlier in the conversation, *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and
    duplicate turns are always deleted. The edits are **K**eep, **R**erole, **D**elete and **I**nsert an empty turn;
    their initials form the audit string. Ties in cost are broken by the lexicographically smallest audit string.

    Turns are ordered by ``turn``, NULLs first, then by role and text; repeated rows are duplicates. A NULL role or text
    is treated as empty, and rows with a NULL ``conv_id`` form one conversation. Other columns are ignored, and empty
    input gives empty results. Texts are never split or truncated, so a task holds a few copies of the longest one.
    """

    def __init__(
        self,
        turns: DataFrame,
        grammar: Grammar = CHAT_GRAMMAR,
        costs: EditCosts = EditCosts(),
        piece_bytes: int = PIECE_BYTES,
    ):
        if min(costs.rerole, costs.delete, costs.insert) <= 0:
            raise ValueError("every edit must cost something")
        role_expr = "make_valid_utf8(coalesce(role, '')) AS role"
        turns = turns.selectExpr(
            "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", role_expr, TEXT
        )
        oversized = materialize(
            aggregate(turns, ["conv_id"], weight=f"sum({_TURN_SIZE_EXPR})").filter(
                f"weight > {piece_bytes}"
            )
        )
        if oversized.isEmpty():
            pieces = _build_unsplit_pieces(turns)
        else:
            oversized_ids = IdSet(oversized, key="conv_id")
            split_pieces = _build_split_pieces(
                oversized_ids.inside(turns), grammar, costs, piece_bytes
            )
            pieces = _build_unsplit_pieces(oversized_ids.outside(turns)).unionByName(
                split_pieces
            )

        steps_ddl = (
            "steps ARRAY<STRUCT<edit: BIGINT, row: BIGINT, role: BIGINT, cost: BIGINT>>"
        )
        schema = ", ".join([*map(" ".join, pieces.dtypes), steps_ddl])
        old_turn = "get(turns, if(chr(s.edit) = 'I', -1, int(s.row)))"
        assignable_roles = sql.literal(list(grammar.assignable))
        edit_fields = {
            "edit": "chr(s.edit)",
            "cost": "s.cost",
            "turn": f"{old_turn}.turn",
            "fault": f"{old_turn}.fault",
            "old_role": f"{old_turn}.role",
            "role": f"coalesce(get({assignable_roles}, int(s.role)), {old_turn}.role)",
            "text": f"coalesce({old_turn}.text, '')",
        }
        edits_expr = f"transform(steps, s -> {sql.struct(edit_fields)}) AS edits"
        repaired = map_large_rows(
            pieces, partial(_add_edit_steps, grammar, costs), schema
        )
        self._pieces = materialize(
            repaired.selectExpr("conv_id", "piece", "is_whole", edits_expr)
        )
        self._grammar = grammar

    def edits(self) -> DataFrame:
        """Return ``(conv_id, position, edit, cost, turn, fault, old_role, role, text)`` for each edit.

        ``position`` increases in edit order.
        """
        steps = self._pieces.selectExpr(
            "conv_id", "piece", "posexplode(edits) AS (step, made)"
        )
        return steps.selectExpr(
            "conv_id", "shiftleft(piece, 24) + step AS position", "made.*"
        )

    def repaired(self) -> DataFrame:
        """Return the turns of the repaired conversations as ``(conv_id, position, role, text)``."""
        return (
            self.edits()
            .filter("edit <> 'D'")
            .select("conv_id", "position", "role", "text")
        )

    def report(self) -> DataFrame:
        """Return ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for each conversation.

        ``gaps`` counts the turn numbers missing between the minimum and maximum, and ``illegal`` counts adjacent role
        pairs that the grammar never allows. Only the stats of split conversations are shuffled.
        """
        piece_stats = _compute_piece_stats(self._pieces, self._grammar)
        metric_columns = [*FAULTS, "illegal", "cost"]
        totals = piece_stats.filter("is_whole").unionByName(
            _merge_piece_stats(piece_stats.filter("NOT is_whole"), self._grammar),
            allowMissingColumns=True,
        )
        missing_count_expr = "cast(highest AS DECIMAL(20)) - lowest + 1 - numbers"
        gaps_expr = (
            f"bigint(least(coalesce({missing_count_expr}, 0), {2**63 - 1})) AS gaps"
        )
        return totals.selectExpr("conv_id", gaps_expr, *metric_columns, "audit")

    def transcript_digests(self) -> DataFrame:
        """Return ``(conv_id, sha256)`` for each repaired conversation, serialized as ``role:text`` lines.

        SHA-256 cannot be parallelized, so the pieces of a split conversation stream through one task, one at a time.
        """
        lines_expr = r"array_join(transform(filter(edits, e -> e.edit <> 'D'), e -> concat(e.role, ':', e.text)), '\n')"
        unsplit_digests = self._pieces.filter("is_whole").selectExpr(
            "conv_id", f"sha2({lines_expr}, 256) AS sha256"
        )
        split_pieces = self._pieces.filter("NOT is_whole").selectExpr(
            "conv_id", "piece", f"{lines_expr} AS lines"
        )
        sorted_pieces = split_pieces.repartition("conv_id").sortWithinPartitions(
            "conv_id", "piece"
        )
        return unsplit_digests.unionByName(
            map_large_rows(
                sorted_pieces, _hash_in_order, "conv_id BIGINT, sha256 STRING"
            )
        )
