"""High-confidence PII detection with regex patterns and checksums."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Patterns for the four PII kinds. An email is any run of local-part characters before a domain.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_NUMBER_PATTERNS = {
    # The look-behind limits matching to one attempt per run of digits, rather than one per digit.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A text range in code points, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties in ``PII_KINDS`` order."""
    return sorted(
        spans, key=lambda span: (span.start, (*PII_KINDS, span.kind).index(span.kind))
    )


def find_pattern_spans(text: str, *, check_cards: bool = True) -> list[Span]:
    """Return the leftmost matches of each PII kind that pass validation, in linear time.

    IP address octets must be at most 255, and phone numbers must have 9 to 15 digits. Card numbers
    must have 12 to 19 digits and, with ``check_cards``, pass the Luhn check. A match that fails
    validation is not retried with a shorter substring.
    """
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        spans += [
            Span(kind, *match.span())
            for kind, pattern in _NUMBER_PATTERNS.items()
            for match in pattern.finditer(text)
            if _is_valid(kind, match[0], check_cards)
        ]
    return sort_spans(spans)


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = start


def _is_valid(kind: str, match: str, check_cards: bool) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))
    digits = _DIGIT.findall(match)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 12 <= len(digits) <= 19 and (not check_cards or _passes_luhn(digits))


def _passes_luhn(digits: list[str]) -> bool:
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
