"""Detect personal identifiers (PII) in a text and extract their context patterns."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import regex

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchoring at the first digit of a number finds the same matches in linear time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]")
_NUMBER_GROUPS_OR_TOKEN = re.compile(
    r"\(?[0-9]++(?:[ ().-]{1,2}[0-9]++){1,7}(?![\w@])|\w++(?:[.@+/-]\w++)*+"
)
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 120


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for well-formed identifiers, leftmost and non-overlapping per kind.

    IP addresses have four octets of at most 255, cards 16 to 19 digits that pass the Luhn check,
    and phone numbers a plus sign and 8 to 15 digits. Matches that fail validation are not retried.
    """
    checks = [
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ]
    return [("email", *span) for span in _find_emails(text)] + [
        (kind, *match.span())
        for kind, pattern, is_valid in checks
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_mentions(text: str) -> list[tuple[str | None, int, int]]:
    """Return the base spans, plus other candidate identifiers with a kind of None.

    A candidate is a token or group of numbers with a digit or at sign and at least six characters.
    """
    if not _DIGIT_OR_AT_SIGN.search(text):
        return []
    spans = find_base_spans(text)
    span_mask = bytearray(len(text))
    for _, start, end in spans:
        span_mask[start:end] = b"\1" * (end - start)
    return spans + [
        (None, *match.span())
        for match in _NUMBER_GROUPS_OR_TOKEN.finditer(text)
        if len(match[0]) >= _MIN_IDENTIFIER_LENGTH
        and _DIGIT_OR_AT_SIGN.search(match[0])
        and span_mask.find(1, *match.span()) < 0
    ]


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the patterns of lowercased words around a span, such as "call me at _"."""
    before = _WORD.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARS].lower())
    patterns = (
        " ".join([*before[len(before) - left :], "_", *after[:right]])
        for left, right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    )
    return [pattern for pattern in patterns if any(map(str.isalpha, pattern))]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning outwards from each at sign so long words take linear time."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_digits(match)) <= 15
