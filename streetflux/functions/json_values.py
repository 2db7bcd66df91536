"""Strictly typed accessors for JSON stored as VARIANT. A type mismatch returns NULL instead of being coerced."""


def _sentinel(body: str) -> str:
    """Derive a sentinel from the body's hash, so the body cannot be crafted to contain it."""
    return f"string(xxhash64({body}))"


def parse_with_sentinel(body: str) -> str:
    """Parse a body as the JSON array ``[body, sentinel]``.

    Spark's parsers stop after the first value and ignore the rest. With a sentinel appended, trailing
    text either fails to parse or displaces the sentinel.
    """
    return f"""try_parse_json(concat('[', {body}, ',"', {_sentinel(body)}, '"]'))"""


def is_complete_object(body: str, parsed: str) -> str:
    """Check whether a body is exactly one JSON object, given its ``parse_with_sentinel`` result."""
    return rf"(try_variant_get({parsed}, '$[1]', 'string') <=> {_sentinel(body)} AND {body} RLIKE r'\A\s*\{{')"


def is_empty_object(body: str) -> str:
    """Check whether a serialized JSON object is empty."""
    return rf"({body} RLIKE r'\A\s*\{{\s*\}}')"


def number(value: str) -> str:
    """Extract a JSON number as a double. The cast yields NULL for any other serialized JSON type."""
    return f"if(is_variant_null({value}), NULL, try_cast(to_json({value}) AS DOUBLE))"


def as_integer(value: str, sql_type: str = "INT") -> str:
    """Extract a JSON integer that fits in ``sql_type``."""
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN try_cast({value} AS {sql_type}) END"


def truncated(value: str) -> str:
    """Truncate a JSON number toward zero, returning NULL on INT overflow."""
    return f"try_cast({number(value)} AS INT)"


def string(value: str) -> str:
    """Extract a JSON string, decoding its escape sequences."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN cast({value} AS STRING) END"


def as_non_empty_string(value: str) -> str:
    """Extract a JSON string, returning NULL if it is empty."""
    return f"nullif({string(value)}, '')"
