"""Compute exact medians of many columns without collecting any column into a single task.

Spark's ``median`` gathers every distinct value in a single task. Here quantile sketches first narrow each
column to a bracket around its median. Clamping the values to that bracket preserves the median and leaves few
distinct values for the exact aggregate. Each narrowing scan shrinks a bracket by a factor of at least 60.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.operators.frames import aggregate, lookup_join, with_running_total

MAX_BRACKET_VALUES = 100_000
_STEPS = 500


@dataclass
class _Bracket:
    """Bounds on the two middle values of a column, and on the number of values strictly between those bounds."""

    count: int
    inside: int
    low: float = -math.inf
    high: float = math.inf

    def narrow(
        self, num_below: int, num_inside: int, quantiles: list[float] | None
    ) -> None:
        """Tighten the bounds, given the count at or below ``low`` and the count and quantiles inside the bracket."""
        if num_inside:
            # A margin of two quantile steps on each side exceeds the sketch's maximum error.
            low_idx = (
                math.floor(((self.count - 1) // 2 - num_below) / num_inside * _STEPS)
                - 2
            )
            high_idx = (
                math.ceil((self.count // 2 + 1 - num_below) / num_inside * _STEPS) + 2
            )
            if low_idx >= 0:
                self.low = quantiles[min(low_idx, _STEPS)]
            if high_idx <= _STEPS:
                self.high = quantiles[max(high_idx, 0)]
        self.inside = num_inside * 8 // _STEPS


def _with_bounds(cells: DataFrame, brackets: Mapping[int, _Bracket]) -> DataFrame:
    """Filter ``cells`` to the columns in ``brackets`` and add each column's ``low`` and ``high`` bounds."""
    ordered_brackets = [brackets.get(col_idx) for col_idx in range(max(brackets) + 1)]
    lows = sql.literal(
        [bracket.low if bracket else None for bracket in ordered_brackets]
    )
    highs = sql.literal(
        [bracket.high if bracket else None for bracket in ordered_brackets]
    )
    return cells.selectExpr(
        "*", f"get({lows}, place) AS low", f"get({highs}, place) AS high"
    ).filter("low IS NOT NULL")


def exact_medians(
    cells: DataFrame,
    counts: Mapping[int, int],
    max_bracket_values: int = MAX_BRACKET_VALUES,
) -> dict[int, float]:
    """Return the median ``value`` per column index (``place``) in ``cells``. ``counts`` gives each column's cell count.

    The values must be finite. For an even count, the median is the mean of the two middle values.
    """
    brackets = {
        col_idx: _Bracket(count, inside=count) for col_idx, count in counts.items()
    }
    if not brackets:
        return {}
    inside_expr = "if(value > low AND value < high, value, NULL)"
    probabilities = sql.literal([step / _STEPS for step in range(_STEPS + 1)])
    while wide_brackets := {
        col_idx: bracket
        for col_idx, bracket in brackets.items()
        if bracket.inside > max_bracket_values
    }:
        sketches = aggregate(
            _with_bounds(cells, wide_brackets),
            ["place"],
            below="count_if(value <= low)",
            inside=f"count({inside_expr})",
            steps=f"approx_percentile({inside_expr}, {probabilities}, {2 * _STEPS})",
        )
        for col_idx, *sketch in sketches.collect():
            wide_brackets[col_idx].narrow(*sketch)
    medians = aggregate(
        _with_bounds(cells, brackets),
        ["place"],
        median="median(least(greatest(value, low), high))",
    )
    return dict(medians.collect())


def group_medians(frame: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group. Handles any number of groups and heavy skew.

    Distinct values are ranked across all groups using range partitions, and each median comes from its middle ranks.
    """
    ranked = with_running_total(
        aggregate(frame, [*keys, value_col], _rows="count(*)"),
        [*keys, value_col],
        "_rows",
        "_end",
    )
    rank_ranges = aggregate(
        ranked, keys, _start="min(_end - _rows)", _size="sum(_rows)"
    )
    is_middle = (
        "_end - _rows <= _start + _size DIV 2 AND _end > _start + (_size - 1) DIV 2"
    )
    middle_values = lookup_join(ranked, rank_ranges, keys).filter(is_middle)
    return aggregate(
        middle_values,
        keys,
        median=f"if(count(*) = 1, min({value_col}), min({value_col}) / 2 + max({value_col}) / 2)",
    )
