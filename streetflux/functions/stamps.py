"""Formatting and parsing of compact ``yyMMddHHmm`` timestamps.

Both use arithmetic, because ``date_format`` would convert a local time through the session time
zone and shift times that fall in a daylight saving gap.
"""

# Two-digit years at or above this value are interpreted as 19xx.
TWO_DIGIT_YEAR_PIVOT = 69


def to_date_key(timestamp: str) -> str:
    """Return the date of a timestamp as a ``yyMMdd`` integer."""
    return f"(pmod(year({timestamp}), 100) * 10000 + month({timestamp}) * 100 + day({timestamp}))"


def format_timestamp(timestamp: str) -> str:
    """Format a local timestamp as a ``yyMMddHHmm`` string."""
    return f"lpad(string({to_date_key(timestamp)} * 10000L + hour({timestamp}) * 100 + minute({timestamp})), 10, '0')"


def _read(digits: str, year_at: int, day_at: int) -> str:
    pairs = [f"int({digits} DIV {100 ** (4 - index)} % 100)" for index in range(5)]
    year = f"1900 + {TWO_DIGIT_YEAR_PIVOT} + pmod({pairs[year_at]} - {TWO_DIGIT_YEAR_PIVOT}, 100)"
    return f"try_make_timestamp_ntz({year}, {pairs[1]}, {pairs[day_at]}, {pairs[3]}, {pairs[4]}, 0)"


def parse_year_first(digits: str) -> str:
    """Parse digits as ``yyMMddHHmm``, returning NULL for an invalid timestamp."""
    return _read(digits, year_at=0, day_at=2)


def parse_day_first(digits: str) -> str:
    """Parse digits as ``ddMMyyHHmm``, returning NULL for an invalid timestamp."""
    return _read(digits, year_at=2, day_at=0)


def parse_local_time(digits: str) -> str:
    """Parse digits as a year-first timestamp, falling back to day-first."""
    return f"coalesce({parse_year_first(digits)}, {parse_day_first(digits)})"
