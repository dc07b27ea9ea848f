"""Regex detection and validation of email addresses, IP addresses, and card and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# The email and IP suffixes are optional so that candidates without one are skipped in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

PATTERN_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A labelled text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches that pass validation, one kind at a time."""
    if "@" in text:
        yield from (
            Span("email", *found.span()) for found in _EMAIL.finditer(text) if found[1]
        )
    if _DIGIT.search(text):
        rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, validator in rules:
            for found in filter(validator, pattern.finditer(text)):
                yield Span(kind, *found.span())


def _is_ip(found: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in found[0].split("."))
    return bool(found[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: re.Match) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(found[0]))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(found: re.Match) -> bool:
    return 8 <= len(_DIGIT.findall(found[0])) <= 15
