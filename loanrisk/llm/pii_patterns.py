"""Regex and checksum-based PII detection, and format validation for tagger predictions."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matching only from a number's first digit finds the same addresses in linear time.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WORD_PART_PATTERN = re.compile(r"\w*")
_MAX_WORD_LENGTH = 64
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CANDIDATE_PATTERNS = {
    "email": rf"\w[\w.%+-]{{0,63}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}})+",
    "ip": rf"{_OCTET}(?:{_DOT}{_OCTET}){{3}}",
    "card": r"\d{12,19}|\d{4}(?:[ .-]\d{4}){3}",
    "phone": r"(?<!\d[ .-])[+(]?\d(?:[ ().-]{0,2}\d){8,14}(?![ .-]\d)",
}
_WHOLE_WORD_PATTERNS = {
    kind: re.compile(rf"(?<!\w)(?:{pattern})(?!\w)", re.IGNORECASE)
    for kind, pattern in _CANDIDATE_PATTERNS.items()
}


class Span(NamedTuple):
    """A PII span in code points, with ``end`` exclusive. ``learned`` marks tagger predictions."""

    kind: str
    start: int
    end: int
    learned: bool = False


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start, then by kind in ``PII_TYPES`` order."""
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each PII type and drop the invalid ones."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        checks = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sort_spans(spans)


def expand_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Expand a range to the boundaries of the words it overlaps or adjoins."""
    start -= _WORD_PART_PATTERN.match(
        text[max(start - _MAX_WORD_LENGTH, 0) : start][::-1]
    ).end()
    return start, _WORD_PART_PATTERN.match(text, end, end + _MAX_WORD_LENGTH).end()


def find_plausible_spans(
    text: str, start: int, end: int, predicted_kind: str
) -> list[Span]:
    """Expand a tagged range to word boundaries and return the spans that match a PII format.

    Numeric types are easily confused, so the others are tried if ``predicted_kind`` has no match.
    """
    start, end = expand_to_word_boundaries(text, start, end)
    for kind in sorted(PII_TYPES, key=lambda kind: kind != predicted_kind):
        matches = _WHOLE_WORD_PATTERNS[kind].finditer(text, start, end + 1)
        if spans := [
            Span(kind, *match.span(), learned=True)
            for match in matches
            if match.end() <= end
        ]:
            return spans
    return []


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each @, avoiding quadratic time on long words."""
    last_end = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain_match.start()
        while start > last_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARACTERS:
            start -= 1
        if start < domain_match.start():
            last_end = domain_match.end()
            yield Span("email", start, last_end)


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
