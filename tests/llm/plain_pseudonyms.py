"""Pure-Python reference that pseudonymises numbers, dates and ASCII email local parts by checking every text span."""

import calendar
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from string import ascii_letters, ascii_lowercase, digits

import numpy as np

from streetflux.llm.feistel import STEPS

Cipher = Callable[[list[int], list[int]], list[int]]

# IBAN lengths for a subset of countries.
IBAN_LENGTHS = {"BE": 16, "DE": 22, "FR": 27, "NO": 15, "PL": 28}
# Date formats, in the order they are tried.
YEAR_FIRST_FORMATS = ["{y:04}-{m:02}-{d:02}", "{y:04}/{m:02}/{d:02}"]
YEAR_LAST_FORMATS = [
    day_and_month + "{y:04}"
    for day_and_month in (
        *(
            "{d:02}.{m:02}.",
            "{d}.{m}.",
            "{m:02}/{d:02}/",
            "{d:02}/{m:02}/",
            "{m}/{d}/",
            "{d}/{m}/",
        ),
        *("{month} {d}, ", "{d} {month} ", "{month:.3} {d}, ", "{d} {month:.3} "),
        *(
            "{month} {d:02}, ",
            "{d:02} {month} ",
            "{month:.3} {d:02}, ",
            "{d:02} {month:.3} ",
        ),
    )
]


def _feistel(key: str, symbols: list[int], radices: list[int]) -> list[int]:
    for round_index in range(STEPS):
        other_half = ",".join(map(str, symbols[1 - round_index % 2 :: 2]))
        for index in range(round_index % 2, len(symbols), 2):
            digest = hashlib.sha256(
                f"{key}|{round_index}|{index}|{len(symbols)}|{other_half}".encode()
            ).hexdigest()
            symbols[index] = (symbols[index] + int(digest[:15], 16)) % radices[index]
    return symbols


def _permute_digits(value: str, digit_slice: slice, cipher: Cipher) -> str:
    indices = [index for index, char in enumerate(value) if char in digits][digit_slice]
    encrypted = dict(
        zip(
            indices,
            cipher([int(value[index]) for index in indices], [10] * len(indices)),
        )
    )
    return "".join(str(encrypted.get(index, char)) for index, char in enumerate(value))


def with_luhn_digit(payload: str) -> str:
    """Append the Luhn check digit to ``payload``."""
    reversed_digits = [int(char) for char in reversed(payload) if char in digits]
    return payload + str(
        -sum(
            sum(divmod(digit * (2 - index % 2), 10))
            for index, digit in enumerate(reversed_digits)
        )
        % 10
    )


def with_iban_check(country: str, account: str) -> str:
    """Build the IBAN for an account, with valid mod-97 check digits."""
    number = int(
        "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    )
    return next(
        f"{country}{check:02}{account}"
        for check in range(2, 99)
        if (100 * number + check) % 97 == 1
    )


def format_date(layout: str, day: np.datetime64) -> str:
    """Format ``day`` using the format string ``layout``."""
    y, m, d = map(int, str(day).split("-"))
    return layout.format(y=y, m=m, d=d, month=calendar.month_name[m])


def _pseudonymise_email(value: str, cipher: Cipher) -> str | None:
    if match := re.fullmatch(
        r"([^\W_][\w.%+-]{0,63})(@(?:[A-Za-z\d-]+\.)+[A-Za-z]{2,24})", value, re.ASCII
    ):
        local_part, domain = match.groups()
        alphabets = [
            next(
                (
                    alphabet
                    for alphabet in (digits, ascii_lowercase)
                    if char in alphabet
                ),
                char,
            )
            for char in local_part.lower()
        ]
        encrypted = cipher(
            list(map(str.index, alphabets, local_part.lower())),
            list(map(len, alphabets)),
        )
        chars = (alphabet[index] for alphabet, index in zip(alphabets, encrypted))
        return (
            "".join(
                char.upper() if original.isupper() else char
                for original, char in zip(local_part, chars)
            )
            + domain
        )


def _pseudonymise_iban(value: str, cipher: Cipher) -> str | None:
    country = value[:2]
    compact = value.replace(" ", "")
    has_valid_format = re.fullmatch("[A-Z0-9]+", compact) and value in (
        compact,
        " ".join(re.findall(".{1,4}", compact)),
    )
    if (
        has_valid_format
        and IBAN_LENGTHS.get(country) == len(compact)
        and value == with_iban_check(country, value[4:])
    ):
        return with_iban_check(country, _permute_digits(value[4:], slice(None), cipher))


def _pseudonymise_card(value: str, cipher: Cipher) -> str | None:
    pattern = (
        "9{13,19}|9999 9999 9999 9999|9999-9999-9999-9999|9999[ -]999999[ -]99999?"
    )
    has_valid_format = re.fullmatch(pattern, re.sub(r"\d", "9", value))
    if (
        has_valid_format
        and value[0] in "23456"
        and value == with_luhn_digit(value[:-1])
    ):
        return with_luhn_digit(_permute_digits(value[:-1], slice(1, None), cipher))


def _pseudonymise_ssn(value: str, cipher: Cipher) -> str | None:
    if re.sub(r"\d", "9", value) == "999-99-9999":
        domains = (
            [area for area in range(1, 900) if area != 666],
            range(1, 100),
            range(1, 10_000),
        )
        indices = [
            domain.index(int(part)) for domain, part in zip(domains, value.split("-"))
        ]
        encrypted = cipher(indices, list(map(len, domains)))
        return "{:03}-{:02}-{:04}".format(
            *(domain[index] for domain, index in zip(domains, encrypted))
        )


def _pseudonymise_ip_address(value: str, cipher: Cipher) -> str:
    octets = ipaddress.IPv4Address(value).packed
    domains = [
        [
            candidate
            for candidate in range(256)
            if len(str(candidate)) == len(str(octet))
        ]
        for octet in octets
    ]
    encrypted = cipher(list(map(list.index, domains, octets)), list(map(len, domains)))
    return ".".join(str(domain[index]) for domain, index in zip(domains, encrypted))


def _pseudonymise_date(layouts: list[str], value: str, cipher: Cipher) -> str | None:
    if len(parts := re.findall(r"\d{1,4}|[A-Za-z]+", value)) == 3:
        numbers = [
            int(part) if part.isdigit() else list(calendar.month_abbr).index(part[:3])
            for part in parts
        ]
        for layout in layouts:
            fields = dict(zip(re.findall(r"{(.)", layout), numbers))
            with suppress(ValueError):
                if (
                    format_date(
                        layout,
                        day := np.datetime64(YEAR_FIRST_FORMATS[0].format(**fields)),
                    )
                    == value
                ):
                    bounds = np.array(
                        [
                            f"{year:04}-01-01"
                            for year in (0, *range(100, 10**4, 200), 10**4)
                        ],
                        day.dtype,
                    )
                    start, end = bounds[bounds <= day][-1], bounds[bounds > day][0]
                    n_days, offset = int((end - start).astype(int)), int(
                        (day - start).astype(int)
                    )
                    radix = next(
                        radix for radix in (4297, 1461, 397) if n_days % radix == 0
                    )
                    high, low = cipher(
                        list(divmod(offset, radix)), [n_days // radix, radix]
                    )
                    return format_date(layout, start + high * radix + low)


def _pseudonymise_phone(value: str, cipher: Cipher) -> str:
    return _permute_digits(
        value, slice(max(sum(map(str.isdigit, value)) - 9, 1), None), cipher
    )


def _pseudonymise_north_american_phone(value: str, cipher: Cipher) -> str | None:
    for national in (value, re.sub(r"^\+?1[ .-]?", "", value)):
        if re.sub("[ .]", "-", re.sub(r"\d", "9", national).replace(") ", ")", 1)) in (
            "(999)999-9999",
            "999-999-9999",
        ):
            return _pseudonymise_phone(value, cipher)


def _pseudonymise_international_phone(value: str, cipher: Cipher) -> str | None:
    if (
        re.fullmatch(r"\+[1-9]\d*([ .-]\d+)*", value)
        and 8 <= sum(map(str.isdigit, value)) <= 15
    ):
        return _pseudonymise_phone(value, cipher)


# Handlers return a pseudonym on a match, and otherwise return None or raise ValueError. Earlier ones win overlaps.
_PII_HANDLERS = [
    ("email", _pseudonymise_email),
    ("iban", _pseudonymise_iban),
    ("card", _pseudonymise_card),
    ("ssn", _pseudonymise_ssn),
    ("ip", _pseudonymise_ip_address),
    ("date", partial(_pseudonymise_date, YEAR_FIRST_FORMATS)),
    ("date", partial(_pseudonymise_date, YEAR_LAST_FORMATS)),
    ("phone", _pseudonymise_north_american_phone),
    ("phone", _pseudonymise_international_phone),
]


def _iter_candidate_spans(text: str) -> Iterable[tuple[int, int]]:
    """Yield all spans that do not split an ASCII word or a dotted number, in leftmost-longest order."""
    word_chars = set(ascii_letters + digits)
    positions = range(len(text) + 1)
    starts = [
        pos
        for pos in positions
        if text[:pos][-1:] not in word_chars
        and not re.fullmatch(r"\d\.", text[:pos][-2:])
    ]
    ends = [
        pos
        for pos in positions
        if text[pos : pos + 1] not in word_chars and not re.match(r"\.\d", text[pos:])
    ]
    return ((start, end) for start in starts for end in reversed(ends) if start < end)


def _ends_in_date_year(text: str, end: int) -> bool:
    return bool(
        re.match(
            r"[ -](19|20)\d\d(-\d\d-|/\d\d/)\d\d(?![\d/])", text[max(end - 5, 0) :]
        )
    )


def _pieces(text: str, key: str, handlers: list) -> Iterator[tuple[str, str | None]]:
    """Yield each segment of the pseudonymised text with its PII type, or with None if it is unchanged."""
    for rank, (pii_type, handler) in enumerate(handlers):
        cipher = partial(
            _feistel, hashlib.sha256(f"{pii_type}:{key}".encode()).hexdigest()
        )
        for start, end in _iter_candidate_spans(text):
            try:
                pseudonym = handler(text[start:end], cipher)
            except ValueError:
                continue
            if pseudonym and not (pii_type == "card" and _ends_in_date_year(text, end)):
                yield from _pieces(text[:start], key, handlers[rank + 1 :])
                yield pseudonym, pii_type if pseudonym != text[start:end] else None
                yield from _pieces(text[end:], key, handlers[rank:])
                return
    yield text, None


def pseudonymise_text(text: str, key: str) -> tuple[str, list[str]]:
    """Return the pseudonymised text and the PII type of each changed value."""
    segments, pii_types = zip(*_pieces(text, key, _PII_HANDLERS))
    return "".join(segments), list(filter(None, pii_types))
