"""Small helpers for composing SQL expressions."""

import math
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Build a DOUBLE literal that preserves the full precision of ``value``."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def literal(value: str | int | float | list | tuple | None) -> str:
    """Convert a Python value to a SQL literal. Lists become arrays and tuples become structs."""
    if value is None:
        return "NULL"
    if isinstance(value, list):
        return array(map(literal, value))
    if isinstance(value, tuple):
        return f"struct({', '.join(map(literal, value))})"
    if isinstance(value, str):
        return text(value)
    return str(value) if isinstance(value, int) else double(value)


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"


def aliased(columns: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of column names to expressions."""
    return [f"{value} AS {quoted(name)}" for name, value in columns.items()]


def finite_or_null(value: str) -> str:
    """Cast ``value`` to a double, returning NULL if it is NaN or infinite."""
    return f"CASE WHEN abs(double({value})) < double('inf') THEN double({value}) END"


def uniform(*keys: str, seed: int) -> str:
    """Hash the keys and seed to a pseudorandom number in (0, 1) that is deterministic across task retries."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}, {seed}L), 12) + 0.5D) / {double(2.0**52)})"


def let(bindings: Mapping[str, str], result: str) -> str:
    """Evaluate ``result`` with ``bindings`` in scope. Each binding is computed once, in order."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [column.split()[0] for column in schema.split(",")]


def aggregate_elementwise(function: str, column: str, length: int) -> str:
    """Apply an aggregate function element-wise to an array column of known ``length``."""
    return array(f"{function}({column}[{index}])" for index in range(length))
