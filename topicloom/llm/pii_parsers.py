"""Parsers that expand an anchor match into the surrounding PII span and validate it.

Each parser takes the folded text (one lowercase ASCII character per code point), the anchor's start and end, and
``floor``, the end offset of the previous candidate of the same kind. It returns a candidate, or None if the text
doesn't match the format. No match extends left of ``floor``, and an invalid candidate still consumes its characters.
"""

from __future__ import annotations

import ipaddress
import string
from typing import NamedTuple

DIGITS = frozenset(string.digits)
LETTERS = frozenset(string.ascii_lowercase)
ALPHANUMERIC = DIGITS | LETTERS
DOMAIN_LABEL_CHARS = ALPHANUMERIC | {"-"}
EMAIL_LOCAL_CHARS = ALPHANUMERIC | set("._%+-")
HANDLE_CHARS = ALPHANUMERIC | {"_"}
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = DIGITS | set("abcdef:")
URL_AUTHORITY_CHARS = ALPHANUMERIC | set("-._~%!$&*+;=:@")
URL_CHARS = URL_AUTHORITY_CHARS | set("/?#,")
FILLER = frozenset(" \t:=#.\"'")
FILLER_WORDS = ("number", "no", "nr", "id", "is")
IBAN_LENGTHS = range(15, 35)
MAX_STREET_WORDS = 3


class Candidate(NamedTuple):
    """A text span that matches a PII format."""

    start: int
    end: int
    valid: bool


def _skip(text: str, pos: int, chars: frozenset[str]) -> int:
    while text[pos : pos + 1] in chars:
        pos += 1
    return pos


def _skip_back(text: str, pos: int, chars: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in chars:
        pos -= 1
    return pos


def _skip_groups(
    text: str, pos: int, chars: frozenset[str], separators: str, most: int = -1
) -> tuple[int, int]:
    """Skip groups of ``chars`` joined by single separators from ``pos``; return the end offset and group count."""
    end = _skip(text, pos, chars)
    n_groups = int(end > pos)
    while (
        0 < n_groups != most
        and text[end + 1 : end + 2] in chars
        and text[end] in separators
    ):
        end = _skip(text, end + 1, chars)
        n_groups = n_groups + 1
    return end, n_groups


def _extract_digits(text: str) -> str:
    return "".join(filter(DIGITS.__contains__, text))


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << idx % 2, 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_value_start(text: str, start: int, end: int) -> int:
    """Return the value's offset after a keyword like ``Account no.:``, or ``len(text)`` for a partial-word match."""
    if text[start - 1 : start] in LETTERS or text[end : end + 1] in LETTERS:
        return len(text)
    pos = _skip(text, end, FILLER)
    while text[pos : (word_end := _skip(text, pos, ALPHANUMERIC))] in FILLER_WORDS:
        pos = _skip(text, word_end, FILLER)
    return pos


def email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an email address: a local part before the at-sign and two or more domain labels after it."""
    span_start = _skip_back(text, start, EMAIL_LOCAL_CHARS, floor)
    span_end, n_labels = _skip_groups(text, end, DOMAIN_LABEL_CHARS, ".")
    return (
        Candidate(span_start, span_end, True)
        if span_start < start and n_labels > 1
        else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse four octets around the anchor's dot; valid if none exceeds 255."""
    span_start = _skip_back(text, start, DIGITS, floor)
    span_end, n_octets = _skip_groups(text, span_start, DIGITS, ".", most=4)
    octets = (
        octet.lstrip("0").zfill(3) for octet in text[span_start:span_end].split(".")
    )
    return (
        Candidate(
            span_start,
            span_end,
            all(len(octet) == 3 and octet <= "255" for octet in octets),
        )
        if n_octets == 4
        else None
    )


def card(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a card number, allowing single spaces or hyphens; valid with 14 to 19 digits that pass the Luhn check."""
    span_end, _ = _skip_groups(text, start, DIGITS, " -")
    digits = _extract_digits(text[start:span_end])
    return Candidate(start, span_end, 14 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an international phone number up to its last digit; valid with 10 to 15 digits."""
    span_end = _skip_back(
        text, _skip(text, end, PHONE_CHARS), PHONE_CHARS - DIGITS, end
    )
    return (
        Candidate(
            start, span_end, 10 <= len(_extract_digits(text[start:span_end])) <= 15
        )
        if span_end > end + 1
        else None
    )


def national_phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a phone number without a country code after its keyword; valid with 7 to 15 digits."""
    span_start = _find_value_start(text, start, end)
    span_end = _skip_back(
        text, _skip(text, span_start, PHONE_CHARS), PHONE_CHARS - DIGITS, span_start
    )
    return (
        Candidate(
            span_start,
            span_end,
            7 <= len(_extract_digits(text[span_start:span_end])) <= 15,
        )
        if span_end > span_start
        else None
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse hex groups around a colon; valid if three or more form an IPv6 address that is not part of a word."""
    span_start = _skip_back(text, start, IPV6_CHARS, floor)
    span_end = _skip(text, end, IPV6_CHARS)
    in_word = (
        text[span_start - 1 : span_start] in LETTERS
        or text[span_end : span_end + 1] in LETTERS
    )
    if in_word or sum(map(bool, text[span_start:span_end].split(":"))) < 3:
        return Candidate(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return Candidate(span_start, span_end, False)
    return Candidate(span_start, span_end, True)


def url(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a URL from its scheme, excluding trailing punctuation; valid if the host has two or more labels."""
    host = text[end : _skip(text, end, URL_AUTHORITY_CHARS)].rpartition("@")[2]
    span_end = _skip_back(text, _skip(text, end, URL_CHARS), frozenset(".,;:!?"), end)
    return Candidate(
        start, span_end, _skip_groups(host, 0, DOMAIN_LABEL_CHARS, ".")[1] > 1
    )


def handle(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a standalone @username; valid with 3 to 30 characters unless it continues as a domain or function call."""
    if (
        text[start - 1 : start] in EMAIL_LOCAL_CHARS
        or text[end : end + 1] not in LETTERS
    ):
        return None
    span_end, n_parts = _skip_groups(text, end, HANDLE_CHARS, ".")
    return Candidate(
        start,
        span_end,
        n_parts == 1
        and 3 <= span_end - end <= 30
        and text[span_end : span_end + 1] != "(",
    )


def iban(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an IBAN after its keyword, consuming groups until the mod-97 checksum passes."""
    span_start = pos = _find_value_start(text, start, end)
    if not (
        text[span_start : span_start + 2].isalpha()
        and text[span_start + 2 : span_start + 4].isdigit()
    ):
        return None
    number = ""
    while (
        len(number) < IBAN_LENGTHS.stop
        and (group_end := _skip(text, pos, ALPHANUMERIC)) > pos
    ):
        number += text[pos:group_end]
        if (
            len(number) in IBAN_LENGTHS
            and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
        ):
            return Candidate(span_start, group_end, True)
        pos = group_end + text.startswith(" ", group_end)
    return None


def social_security(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a US Social Security number after its keyword; valid if its area, group and serial are issuable."""
    span_start = _find_value_start(text, start, end)
    span_end, _ = _skip_groups(text, span_start, DIGITS, " -", most=3)
    digits = _extract_digits(text[span_start:span_end])
    is_valid = (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return Candidate(span_start, span_end, is_valid) if len(digits) == 9 else None


def account(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse an account, customer or passport number after its keyword; valid with 6 to 20 digits."""
    span_start = _find_value_start(text, start, end)
    span_end, _ = _skip_groups(text, span_start, ALPHANUMERIC, "-/")
    return (
        Candidate(
            span_start,
            span_end,
            6 <= len(_extract_digits(text[span_start:span_end])) <= 20,
        )
        if span_end > span_start
        else None
    )


def street(text: str, start: int, end: int, floor: int) -> Candidate | None:
    """Parse a house number and a short street name before a suffix such as `` street``."""
    if text[end : end + 1] in LETTERS:
        return None
    for _ in range(MAX_STREET_WORDS):
        word_start = _skip_back(text, start, ALPHANUMERIC, floor)
        if word_start in (start, floor) or text[word_start - 1] != " ":
            return None
        start = word_start - 1
        if text[
            (number_start := _skip_back(text, start, ALPHANUMERIC, floor)) : start
        ].isdigit():
            return Candidate(number_start, end, start - number_start <= 5)
    return None
