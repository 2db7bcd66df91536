"""Parsers for hand-edited text cells. Each returns NULL for a cell it cannot parse."""

from streetflux.functions.sql import finite_or_null

# Unicode whitespace plus the four ASCII separator control characters; ``trim`` does not strip tabs.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _extract_full_match(cell: str, pattern: str) -> str:
    """Extract the first capture group of ``pattern`` if it matches the whole cell."""
    return rf"get(regexp_extract_all({cell}, r'(?s)\A{pattern}\z', 1), 0)"


def null_if_missing(cell: str) -> str:
    """Replace the CSV missing-value markers (empty string and ``NA``) with NULL."""
    return f"CASE WHEN {cell} NOT IN ('', 'NA') THEN {cell} END"


def is_blank(cell: str) -> str:
    """Check whether a cell is empty or contains only whitespace."""
    return rf"({cell} RLIKE r'\A{_SPACE}\z')"


def is_bigint(cell: str) -> str:
    """Check whether a cell is an optionally signed integer of at most 18 digits, which always fits in 64 bits."""
    return rf"({cell} RLIKE r'\A{_SPACE}[+-]?\d{{1,18}}{_SPACE}\z')"


def parse_decimal(cell: str) -> str:
    """Parse a decimal number, overflowing to infinity. A plain cast would also accept ``1d``, ``0x1p3`` and ``nan``."""
    return f"double({_extract_full_match(cell, f'{_SPACE}({_DECIMAL}){_SPACE}')})"


def parse_finite_number(cell: str) -> str:
    """Parse a finite decimal number."""
    return finite_or_null(parse_decimal(cell))


def _extract_signed_digits(cell: str) -> str:
    return _extract_full_match(cell, rf"{_SPACE}([+-]?+\d++){_SPACE}")


def parse_integer_as_double(cell: str) -> str:
    """Parse an optionally signed integer of any length as a double."""
    return f"double({_extract_signed_digits(cell)})"


def parse_bigint(cell: str) -> str:
    """Parse an optionally signed integer that fits in 64 bits."""
    return f"try_cast({_extract_signed_digits(cell)} AS BIGINT)"


def parse_timestamp_digits(cell: str) -> str:
    """Parse a compact timestamp of up to ten digits as a BIGINT, dropping the ``.0`` that spreadsheets append."""
    digits = _extract_full_match(cell, rf"{_SPACE}(\d{{1,10}})(?:\..*|{_SPACE})")
    return f"bigint({digits})"


def parse_iso_date(cell: str) -> str:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return f"try_cast({_extract_full_match(cell, f'({_ISO_DATE})')} AS DATE)"


def parse_iso_local_time(cell: str) -> str:
    """Parse a valid local timestamp in strict ``yyyy-MM-ddTHH:mm:ss`` format."""
    return f"try_cast({_extract_full_match(cell, f'({_ISO_DATE}T{_ISO_TIME})')} AS TIMESTAMP_NTZ)"
