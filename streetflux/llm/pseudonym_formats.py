"""Supported PII types, with regexes to detect them and SQL builders to validate and pseudonymise them."""

from collections.abc import Callable
from typing import NamedTuple

from streetflux.functions import sql

# Takes SQL expressions for an array of symbols and their radices, and returns SQL for the permuted symbols.
Cipher = Callable[[str, str], str]

# Inclusive character ranges within which email local parts and secrets are permuted: digits, Latin, Greek, Cyrillic,
# Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Han and Hangul. Other characters are left unchanged.
_ALPHABETS = (
    "09",
    "az",
    "àö",
    "øþ",
    "αρ",
    "σω",
    "ая",
    "\u05d0\u05ea",
    "\u0621\u063a",
    "\u0641\u064a",
    "कह",
    "กฮ",
)
_ALPHABETS += ("ぁゖ", "ァヺ", "一龥", "가힣")
# Country code and IBAN length for each issuing country.
_IBAN_LENGTHS = """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28
    EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30
    KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29
    PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
    YE30""".split()
# Date formats, in the order they are tried.
_DATE_FORMATS = "yyyy-MM-dd yyyy/MM/dd dd.MM.yyyy d.M.yyyy MM/dd/yyyy dd/MM/yyyy M/d/yyyy d/M/yyyy".split()
_DATE_FORMATS += (
    fmt
    for day in ("d", "dd")
    for month in ("MMMM", "MMM")
    for fmt in (f"{month} {day}, yyyy", f"{day} {month} yyyy")
)
# Dates are permuted within eras of up to 200 years. Maps each possible era length in days to one of its divisors.
_ERA_DIVISORS = "map(73049, 17, 73048, 184, 36525, 25, 36524, 92)"
_SECRET_CHUNK_SIZE = 64

_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CARD_GROUPS = r"(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
# A number must not start or end inside an ASCII alphanumeric token or a longer dotted number.
_OPENS = r"(?<![A-Za-z\d])(?<!\d\.)"
_CLOSES = r"(?![A-SU-Za-z\d]|T(?!\d)|\.\d)"
# A card digit group must not be the year of a likely date. Any other suffix is allowed, such as a slash and expiry.
_GROUP_END_BOUNDARY = (
    rf"{_CLOSES}(?!(?<=[ -](?:19|20)\d\d)(?:-\d\d-|/\d\d/)\d\d(?![\d/]))"
)
# Scripts written without spaces can be adjacent to an email local part in another script without belonging to it.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}"
_SPACED_SCRIPT_CHAR = rf"[\p{{L}}\p{{M}}\d&&[^{_UNSPACED_SCRIPTS}]]"
# A domain ends at a script boundary and must not run into the next address's local part. A domain with no such
# boundary is matched by lookahead only, so its text remains available to the next match.
_DOMAIN = (
    rf"(?:(?:[{_SPACED_SCRIPT_CHAR}-]{{1,63}}+\.){{1,8}}[{_SPACED_SCRIPT_CHAR}&&\D]{{2,24}}+(?![{_SPACED_SCRIPT_CHAR}.]{{0,64}}+@)"
    r"|(?=(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2}))"
)
# Secrets are detected by an assignment to a credential-like name, or by a well-known key prefix.
_SECRET_ASSIGNMENT = r"""(?i:(?:api|access|private|secret)[_-]?key|secret|token|passw(?:or)?d)["']? {0,3}[:=] {0,3}["']?"""
_KEY_PREFIX = r"(?:AKIA|gh[opsur]_|sk[-_]|xox[abp]-|Bearer )"
_SECRET_CHAR = r"[\w+/=.~@!#$%^&*-]"


def _extract_digits(value: str) -> str:
    return f"cast(regexp_extract_all({value}, '[0-9]', 0) AS ARRAY<BIGINT>)"


def _replace_digits(value: str, new_digits: str) -> str:
    """Return SQL that replaces the digits in ``value`` with ``new_digits``, preserving all other characters."""
    return f"array_join(zip_with(split({value}, '[0-9]'), {new_digits}, (_gap, _new) -> concat_ws('', _gap, _new)), '')"


def _permute_digits(cipher: Cipher, digits: str) -> str:
    return sql.let(
        {"_decimals": digits}, cipher("_decimals", "array_repeat(10, size(_decimals))")
    )


def _luhn_digit(payload: str) -> str:
    doubled = f"transform(reverse({payload}), (_d, _i) -> if(_i % 2 = 1, _d, 2 * _d - if(_d > 4, 9, 0)))"
    return f"pmod(-aggregate({doubled}, 0L, (_sum, _d) -> _sum + _d), 10)"


def _pseudonymise_card(value: str, cipher: Cipher) -> str:
    """Pseudonymise a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    payload = f"concat(slice(_old, 1, 1), {_permute_digits(cipher, 'slice(_old, 2, size(_old) - 2)')})"
    pseudonym = sql.let(
        {"_body": payload},
        _replace_digits(value, f"array_append(_body, {_luhn_digit('_body')})"),
    )
    is_valid = f"{_luhn_digit('slice(_old, 1, size(_old) - 1)')} = element_at(_old, -1)"
    return sql.let(
        {"_old": _extract_digits(value)}, f"if({is_valid}, {pseudonym}, NULL)"
    )


def _iban_check_digits(country: str, account: str) -> str:
    characters = (
        f"regexp_extract_all(concat({account}, {country}, '00'), '[A-Z0-9]', 0)"
    )
    remainder = f"aggregate({characters}, 0, (_r, _c) -> (_r * if(_c > '9', 100, 10) + int(conv(_c, 36, 10))) % 97)"
    return f"lpad(string(98 - {remainder}), 2, '0')"


def _pseudonymise_iban(value: str, cipher: Cipher) -> str:
    """Pseudonymise an IBAN, preserving the country code and any letters and recomputing the check digits."""
    country = f"left({value}, 2)"
    account = f"substr({value}, 5)"
    bindings = {
        "_account": _replace_digits(
            account, _permute_digits(cipher, _extract_digits(account))
        )
    }
    pseudonym = sql.let(
        bindings,
        f"concat({country}, {_iban_check_digits(country, '_account')}, _account)",
    )
    is_known_format = f"array_contains({sql.literal(_IBAN_LENGTHS)}, concat({country}, length(replace({value}, ' '))))"
    return f"if({is_known_format} AND substr({value}, 3, 2) = {_iban_check_digits(country, account)}, {pseudonym}, NULL)"


def _pseudonymise_ssn(value: str, cipher: Cipher) -> str:
    """Pseudonymise an SSN, preserving validity: no part is zero, and the area number is below 900 and not 666."""
    symbols = "array(_old[0] - if(_old[0] > 666, 2, 1), _old[1] - 1, _old[2] - 1)"
    formatted = "format_string('%03d-%02d-%04d', _new[0] + if(_new[0] > 664, 2, 1), _new[1] + 1, _new[2] + 1)"
    pseudonym = sql.let({"_new": cipher(symbols, "array(898, 99, 9999)")}, formatted)
    is_valid = "array_min(_old) > 0 AND _old[0] < 900 AND _old[0] <> 666"
    return sql.let(
        {"_old": f"cast(split({value}, '-') AS ARRAY<BIGINT>)"},
        f"if({is_valid}, {pseudonym}, NULL)",
    )


def _pseudonymise_phone(value: str, cipher: Cipher) -> str:
    """Permute at most the last nine digits, so a number's pseudonyms match with or without its country code."""
    bindings = {"_old": _extract_digits(value), "_kept": "greatest(size(_old) - 9, 1)"}
    new_digits = f"concat(slice(_old, 1, _kept), {_permute_digits(cipher, 'slice(_old, _kept + 1, 9)')})"
    return sql.let(bindings, _replace_digits(value, new_digits))


def _pseudonymise_ip_address(value: str, cipher: Cipher) -> str:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    bindings = {
        "_octets": f"split({value}, '[.]')",
        "_lowest": "transform(_octets, _octet -> array(0, 10, 100)[length(_octet) - 1])",
        "_radices": "transform(_octets, _octet -> array(10, 90, 156)[length(_octet) - 1])",
    }
    symbols = cipher(
        "zip_with(_octets, _lowest, (_octet, _low) -> bigint(_octet) - _low)",
        "_radices",
    )
    return sql.let(
        bindings,
        f"array_join(zip_with({symbols}, _lowest, (_new, _low) -> _new + _low), '.')",
    )


def _pseudonymise_date(value: str, cipher: Cipher) -> str:
    """Pseudonymise a date, using the first format in which the value parses as a valid date and round-trips."""
    parse_exprs = {fmt: f"try_to_date({value}, '{fmt}')" for fmt in _DATE_FORMATS}
    format_cases = (
        f"WHEN date_format({parsed}, '{fmt}') = {value} THEN '{fmt}'"
        for fmt, parsed in parse_exprs.items()
    )
    date_cases = (f"WHEN '{fmt}' THEN {parsed}" for fmt, parsed in parse_exprs.items())
    bindings = {
        "_date": f"CASE _layout {' '.join(date_cases)} END",
        "_middle": "int((year(_date) + 100) DIV 200 * 200)",
        "_first": "make_date(greatest(_middle - 100, 0), 1, 1)",
        "_days": "datediff(make_date(least(_middle + 100, 10000), 1, 1), _first)",
        "_width": f"_days DIV {_ERA_DIVISORS}[_days]",
        "_day": "datediff(_date, _first)",
        "_new": cipher(
            "array(_day DIV _width, _day % _width)", "array(_days DIV _width, _width)"
        ),
    }
    pseudonym = sql.let(
        bindings,
        "date_format(date_add(_first, int(_new[0] * _width + _new[1])), _layout)",
    )
    return sql.let(
        {"_layout": f"CASE {' '.join(format_cases)} END"},
        f"if(_layout IS NULL, NULL, {pseudonym})",
    )


def _permute_characters(value: str, cipher: Cipher) -> str:
    """Permute each character within its alphabet. The permutation is case-insensitive but preserves case."""
    alphabets = sql.literal(
        [[ord(first), ord(last) - ord(first) + 1] for first, last in _ALPHABETS]
    )
    alphabet = f"get(filter({alphabets}, _a -> _p >= _a[0] AND _p < _a[0] + _a[1]), 0)"
    bindings = {
        "_name": f"regexp_extract_all({value}, '.', 0)",
        "_points": "transform(_name, _c -> ascii(lower(_c)))",
        "_alphabets": f"transform(_points, _p -> coalesce({alphabet}, array(_p, 1)))",
        "_radices": "transform(_alphabets, _a -> _a[1])",
        "_new": cipher(
            "zip_with(_points, _alphabets, (_p, _a) -> _p - _a[0])", "_radices"
        ),
    }
    lowercase_char = (
        "decode(unhex(lpad(hex(_alphabets[_at][0] + _new[_at]), 4, '0')), 'UTF-16BE')"
    )
    cased_char = f"CASE WHEN _radices[_at] = 1 THEN _c WHEN _c = lower(_c) THEN {lowercase_char} ELSE upper({lowercase_char}) END"
    return sql.let(
        bindings, f"array_join(transform(_name, (_c, _at) -> {cased_char}), '')"
    )


def _pseudonymise_email(value: str, cipher: Cipher) -> str:
    """Pseudonymise the local part of an email address, preserving the domain."""
    local_part, domain = (f"substring_index({value}, '@', {side})" for side in (1, -1))
    return f"concat({_permute_characters(local_part, cipher)}, '@', {domain})"


def _pseudonymise_secret(value: str, cipher: Cipher) -> str:
    """Pseudonymise a secret, preserving its assignment or key prefix. Chunking keeps the cost linear in its length."""
    prefix = f"regexp_extract({value}, {sql.text(f'^(?:{_SECRET_ASSIGNMENT})?{_KEY_PREFIX}?')}, 0)"
    chunks = f"regexp_extract_all(substr({value}, length(_kept) + 1), '.{{1,{_SECRET_CHUNK_SIZE}}}', 0)"
    permuted = f"array_join(transform({chunks}, _piece -> {_permute_characters('_piece', cipher)}), '')"
    return sql.let({"_kept": prefix}, f"concat(_kept, {permuted})")


class PiiKind(NamedTuple):
    """A PII type, with its Java regex and a builder for its pseudonym SQL, which yields NULL for invalid values.

    A value written as up to ``groups`` character groups may appear within a longer run of similar groups. In that case
    ``more`` matches one additional group, and every contiguous span of the run is tried. ``sign`` is a character class
    used as a prefilter: only texts containing one of its characters are searched.
    """

    name: str
    pattern: str
    pseudonym: Callable[[str, Cipher], str]
    more: str = ""
    groups: int = 1
    sign: str = "0-9"


def _with_boundaries(pattern: str) -> str:
    return f"{_OPENS}(?:{pattern}){_CLOSES}"


# In priority order: when matches overlap, the earlier type takes precedence.
PII_KINDS = (
    PiiKind(
        "secret",
        rf"""{_SECRET_ASSIGNMENT}(?:(?<=["'])|(?={_SECRET_CHAR}{{0,63}}\d)){_SECRET_CHAR}{{8,}}+"""
        rf"|{_OPENS}{_KEY_PREFIX}(?=[\w.-]{{0,63}}\d)[\w.-]{{16,}}+",
        _pseudonymise_secret,
        sign="0-9:=",
    ),
    PiiKind(
        "email",
        rf"(?:(?<!{_SPACED_SCRIPT_CHAR}){_SPACED_SCRIPT_CHAR}[{_SPACED_SCRIPT_CHAR}._%+-]{{0,63}}+|[{_UNSPACED_SCRIPTS}]{{1,64}}+)@{_DOMAIN}",
        _pseudonymise_email,
        sign="@",
    ),
    PiiKind(
        "iban",
        _with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,4})"
        ),
        _pseudonymise_iban,
        rf" [A-Z\d]{{1,34}}{_CLOSES}",
        groups=9,
    ),
    PiiKind(
        "card",
        _with_boundaries(
            rf"[2-6]\d{{3}}(?:\d{{9,15}}|{_CARD_GROUPS}{_GROUP_END_BOUNDARY})"
        ),
        _pseudonymise_card,
        rf"[ -]\d{{4,19}}{_GROUP_END_BOUNDARY}",
        groups=4,
    ),
    PiiKind("ssn", _with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiKind(
        "ip",
        _with_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _pseudonymise_ip_address,
    ),
    PiiKind("date", _with_boundaries(r"\d{4}[-/]\d\d[-/]\d\d"), _pseudonymise_date),
    PiiKind(
        "date",
        _with_boundaries(
            rf"(?:\d\d?[./]\d\d?[./]|{_MONTH} \d\d?, |\d\d? {_MONTH} )\d{{4}}"
        ),
        _pseudonymise_date,
    ),
    PiiKind(
        "phone",
        _with_boundaries(r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
        _pseudonymise_phone,
    ),
    PiiKind(
        "phone",
        _with_boundaries(
            r"\+[1-9](?:\d{0,2}[ .-]?\(\d{1,4}\)(?:[ .-]?\d){5,11}|(?:[ .-]?\d){7,14})"
        ),
        _pseudonymise_phone,
    ),
)
