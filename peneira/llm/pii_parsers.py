"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's ``start`` and ``end`` offsets, and ``floor``, the end of its previous match.
It must not scan before ``floor``. It returns a ``Match``, or None if the text does not have the expected format.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from peneira.llm.pii_keys import (
    KeyValueBoundary,
    is_word_boundary,
    parse_key_value_boundary,
)


class Match(NamedTuple):
    """A candidate PII span. A span that fails validation is still consumed, so no part of it is rescanned."""

    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], Match | None]

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_OBFUSCATED_DOT = r"(?:\.|[ ]?[\[({](?i:dot|ponto)[\])}][ ]?)"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_UNICODE_DOMAIN = re.compile(r"(?:[^\W_]|-)++(?:\.(?:[^\W_]|-)++)++")
_OBFUSCATED_DOMAIN = re.compile(rf"[ ]?[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++")
_LAST_THREE_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
_SPACED_DIGITS = re.compile(r"(?:[ -]?[0-9])++")
_PHONE_CHARS = re.compile(r"[ ().0-9-]*+")
_USER_AND_PASSWORD = re.compile(r"[^\s/@:]*+:[^\s/@]++(?=@)")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+(?:(?:\.[0-9]{1,3}){3})?")
_BARE_SECRET = re.compile(r"""(?:[^\s"'`,;<\\]|<(?!/)|\\(?!["']))*+""")
_QUOTED_SECRET = re.compile(r"""(?:[^\n"'`\\]|\\(?!["']))*+""")
_AUTH_SCHEMES = ("basic", "bearer", "token")
_CREDENTIAL = re.compile(
    rf"(?:(?i:{'|'.join(_AUTH_SCHEMES)})[ ]++)?([A-Za-z0-9_~+/=-]++(?:\.[A-Za-z0-9_~+/=-]++)*+)"
)

# One word of a street name: capitalised, or an ordinal such as "5th".
_STREET_WORD = r"(?:[A-ZÀ-ÖØ-Þ][\w'-]{0,24}+\.?|[0-9]{1,3}(?:st|nd|rd|th))"
_NUMBER_THEN_NAME = re.compile(
    rf"(?<![\w.,-])[0-9]{{1,5}}[A-Za-z]?(?: {_STREET_WORD}){{1,4}} \Z"
)
_NAME_THEN_NUMBER = re.compile(
    rf"(?: [0-9]{{1,2}}(?= de ))?(?: (?:d[aeo]s? )?{_STREET_WORD}){{1,5}}(?:,? n[º°]\.? ?|, )[0-9]{{1,5}}[A-Z]?(?!\w)"
)

_MAX_STREET_LENGTH = 120

# IBAN country codes, grouped by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in _IBAN_COUNTRIES.items()
    for country in countries.split()
}


def _find_run_start(
    text: str, end: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while end > floor and predicate(text[end - 1]):
        end -= 1
    return end


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _is_alnum_at(text: str, pos: int) -> bool:
    return 0 <= pos < len(text) and text[pos].isalnum()


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_cpf(value: str) -> bool:
    digits = _extract_digits(value)
    check_digits = [
        10 * sum(digit * (n + 1 - i) for i, digit in enumerate(digits[:n])) % 11 % 10
        for n in (9, 10)
    ]
    return digits[9:] == check_digits and len(set(digits)) > 1


def _is_valid_cnpj(value: str) -> bool:
    digits = _extract_digits(value)
    weighted_sums = (
        sum(digit * (2 + i % 8) for i, digit in enumerate(reversed(digits[:n])))
        for n in (12, 13)
    )
    return digits[12:] == [10 * total % 11 % 10 for total in weighted_sums] and any(
        digits
    )


def _is_valid_ssn(value: str) -> bool:
    digits = re.sub("[ -]", "", value)
    return (
        digits[:3] not in ("000", "666")
        and digits[0] != "9"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


def _is_valid_iban(value: str) -> bool:
    compact = re.sub("[ -]", "", value)
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _looks_random(value: str) -> bool:
    """Return whether a value, unlike a plain word, mixes letters and digits or is long with frequent case changes."""
    is_mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return (
        len(value) >= 8
        and is_mixed
        or len(value) >= 16
        and 5 * len(re.findall("[a-z][A-Z]", value)) >= len(value)
    )


def _skip_key_without_value(
    keyword_end: int, boundary: KeyValueBoundary
) -> Match | None:
    """Consume the rest of a key that has no value, so later keywords in the same key do not rescan it."""
    return (
        Match(keyword_end, boundary.key_end, False)
        if boundary.key_end > keyword_end
        else None
    )


@cache
def _iban_pattern(length: int) -> re.Pattern:
    return re.compile(
        rf"[A-Za-z]{{2}}[0-9]{{2}}(?:[ -]?[A-Za-z0-9]){{{length - 4}}}(?!\w)"
    )


def email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an email address around an ``@``: an ASCII local part and a domain with two or more labels."""
    span_start = _find_run_start(text, start, floor, _LOCAL_PART.__contains__)
    domain = _DOMAIN.match(text, end)
    return Match(span_start, domain.end()) if domain and span_start < start else None


def _find_unicode_local_part_start(text: str, end: int, floor: int) -> int:
    return _find_run_start(
        text, end, floor, lambda char: char in _LOCAL_PART or char.isalnum()
    )


def international_email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an email address with non-ASCII letters, which ``email`` misses or only partially matches."""
    span_start = _find_unicode_local_part_start(text, start, floor)
    domain = _UNICODE_DOMAIN.match(text, end)
    return (
        Match(span_start, domain.end(), not text[span_start : domain.end()].isascii())
        if domain and span_start < start
        else None
    )


def masked_email(text: str, start: int, end: int, floor: int) -> Match | None:
    """An address written like ``name [at] example [dot] org``."""
    local_end = start - (text[start - 1 : start] == " ")
    span_start = _find_unicode_local_part_start(text, local_end, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        Match(span_start, domain.end()) if domain and span_start < local_end else None
    )


def ip(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv4 address around a dot between digits: four octets, each at most 255."""
    if not (tail := _LAST_THREE_OCTETS.match(text, start + 1)):
        return None
    span_start = _find_run_start(text, start, floor, string.digits.__contains__)
    octets = (octet.lstrip("0") for octet in text[span_start : tail.end()].split("."))
    return Match(
        span_start,
        tail.end(),
        all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv6 address around a colon, requiring at least three groups to exclude ``a::b`` in source code."""
    span_start = _find_run_start(text, start, floor, string.hexdigits.__contains__)
    if _is_alnum_at(text, span_start - 1):
        span_start = end
    candidate = text[span_start : _HEX_GROUPS.match(text, end).end()]
    address = candidate if candidate.endswith("::") else candidate.removesuffix(":")
    span_end = span_start + len(address)
    if (
        sum(map(bool, address.split(":"))) < 3
        or _is_alnum_at(text, span_end)
        or not _extract_digits(address)
    ):
        return Match(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return Match(span_start, span_end, False)
    return Match(span_start, span_end)


def card(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a card number from its first digit: 13 to 19 Luhn-valid digits, at most one space or hyphen apart."""
    if not (tail := _SPACED_DIGITS.match(text, end)):
        return None
    digits = _extract_digits(text[start : tail.end()])
    return Match(start, tail.end(), 13 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a phone number starting at ``+``: 9 to 15 digits with optional spaces, parentheses, dots and hyphens."""
    number = text[start : _PHONE_CHARS.match(text, end).end()].rstrip(" ().-")
    return Match(start, start + len(number), 9 <= len(_extract_digits(number)) <= 15)


def login(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the ``user:password`` between a URL's scheme and host."""
    match = _USER_AND_PASSWORD.match(text, end)
    return match and Match(*match.span())


def secret(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a random-looking value assigned to a key such as ``token``. Quoted values may contain spaces."""
    boundary = parse_key_value_boundary(text, end)
    if not boundary.is_assigned:
        return _skip_key_without_value(end, boundary)
    value = _QUOTED_SECRET.match(text, boundary.value_start) if boundary.quote else None
    if not value or not text.startswith(boundary.quote, value.end()):
        value = _BARE_SECRET.match(text, boundary.value_start)
    if value[0].lower() in _AUTH_SCHEMES:
        return credential(text, start, end, floor)
    return Match(*value.span(), _looks_random(value[0]))


def credential(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the token after ``Authorization`` or ``Bearer``, excluding the auth scheme name."""
    boundary = parse_key_value_boundary(text, end)
    if boundary.value_start == end or not (
        match := _CREDENTIAL.match(text, boundary.value_start)
    ):
        return _skip_key_without_value(end, boundary)
    return Match(
        *match.span(1),
        _looks_random(match[1])
        or boundary.is_assigned
        and match.start(1) > match.start(),
    )


def iban(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IBAN at a country code or after the IBAN keyword, validating its per-country length and checksum.

    After the keyword, an IBAN with an unlisted country code ends at the last boundary that gives a valid checksum.
    """
    if _is_alnum_at(text, start - 1) and not is_word_boundary(text, start):
        return None
    has_keyword = text[end - 1].isalpha()
    boundary = parse_key_value_boundary(text, end) if has_keyword else None
    span_start = boundary.value_start if has_keyword else start
    length = IBAN_LENGTHS.get(text[span_start : span_start + 2].upper())
    for pattern in map(_iban_pattern, [length] if length else range(34, 14, -1)):
        if (
            (match := pattern.match(text, span_start))
            and (has_keyword or match[0].isupper())
            and _is_valid_iban(match[0])
        ):
            return Match(*match.span())
    return boundary and _skip_key_without_value(end, boundary)


def street_address(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a street name and house number around a capitalised street type, e.g. "12 Elm Road" or "Rua do Sol, 12"."""
    if (
        text[start].islower()
        or _is_alnum_at(text, start - 1)
        or _is_alnum_at(text, end)
    ):
        return None
    if prefix_match := _NUMBER_THEN_NAME.search(
        text, max(floor, start - _MAX_STREET_LENGTH), start
    ):
        return Match(prefix_match.start(), end)
    suffix_match = _NAME_THEN_NUMBER.match(text, end)
    return suffix_match and Match(start, suffix_match.end())


def _make_keyword_parser(regex: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for a number that only matches as the value of a keyword, which must be a whole word."""
    pattern = re.compile(rf"{regex}(?!\w)")

    def parse(text: str, start: int, end: int, floor: int) -> Match | None:
        if not is_word_boundary(text, start):
            return None
        boundary = parse_key_value_boundary(text, end)
        match = pattern.match(text, boundary.value_start)
        return (
            Match(*match.span(), is_valid(match[0]))
            if match
            else _skip_key_without_value(end, boundary)
        )

    return parse


def _make_formatted_number_parser(
    regex: str, n_leading_digits: int, is_valid: Callable[[str], bool]
) -> Parser:
    """Build a parser for a number identified by its punctuation and checksum, anchored at its first dot."""
    pattern = re.compile(rf"(?<!\w)(?<![0-9]\.){regex}(?!\w)")

    def parse(text: str, start: int, end: int, floor: int) -> Match | None:
        span_start = start + 1 - n_leading_digits
        match = span_start >= floor and pattern.match(text, span_start)
        return Match(*match.span(), is_valid(match[0])) if match else None

    return parse


local_phone = _make_keyword_parser(
    r"\(?[0-9](?:[ ().-]{0,2}[0-9])++",
    lambda value: 7 <= len(_extract_digits(value)) <= 15,
)
postal_code = _make_keyword_parser(
    r"[0-9]{5}(?:-?[0-9]{3}|-[0-9]{4})?(?!-[0-9])",
    lambda value: any(_extract_digits(value)),
)
parse_account = _make_keyword_parser(
    r"[0-9](?:[ /-]?[0-9])++", lambda value: 6 <= len(_extract_digits(value)) <= 20
)
parse_cpf = _make_keyword_parser(r"[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}", _is_cpf)
parse_bare_cpf = _make_formatted_number_parser(
    r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}", 3, _is_cpf
)
parse_cnpj = _make_keyword_parser(
    r"[0-9]{2}\.?[0-9]{3}\.?[0-9]{3}/?[0-9]{4}-?[0-9]{2}", _is_valid_cnpj
)
parse_bare_cnpj = _make_formatted_number_parser(
    r"[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}", 2, _is_valid_cnpj
)
parse_ssn = _make_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_valid_ssn)
