"""Detect e-mail addresses, IP addresses, card numbers and phone numbers in a text, in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")

CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_DIGIT_OR_AT_SIGN = re.compile("[0-9@]")
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the start of a run of local-part characters fails at every later offset, so those are skipped.
_EMAIL_AT_BOUNDARY = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Mention(NamedTuple):
    """A span of code points ``[start, end)``. ``value`` is normalised, so all formats of an entity share it."""

    start: int
    end: int
    kind: str
    value: str


def find_identifiers(text: str) -> list[Mention]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation.

    Matches of different kinds may overlap. An invalid match is not searched for shorter matches.
    """
    return (
        [*_find_emails(text), *_find_ips(text), *_find_cards(text), *_find_phones(text)]
        if _DIGIT_OR_AT_SIGN.search(text)
        else []
    )


def _find_emails(text: str) -> Iterator[Mention]:
    match = "@" in text and _EMAIL_AT_BOUNDARY.search(text)
    while match:
        yield Mention(*match.span(), EMAIL, match[0].lower())
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_BOUNDARY.search(
            text, match.end()
        )


def _find_ips(text: str) -> Iterator[Mention]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Mention(*match.span(), IP, ".".join(octets))


def _find_cards(text: str) -> Iterator[Mention]:
    for match in _CARD.finditer(text):
        if len(digits := _extract_digits(match)) in CARD_DIGITS and passes_luhn(digits):
            yield Mention(*match.span(), CARD, digits)


def _find_phones(text: str) -> Iterator[Mention]:
    for match in _PHONE.finditer(text):
        if len(digits := _extract_digits(match)) in PHONE_DIGITS:
            yield Mention(*match.span(), PHONE, digits)


def _extract_digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0
