"""Rule-based PII detection using regular expressions and checksums."""

from __future__ import annotations

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Where group 1 is optional, a non-matching run is consumed in one step rather than retried from
# each of its characters. This finds the same matches in linear time.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_REQUIRED_CHARACTER = {"email": "@", "ip": ".", "card": "", "phone": "+"}


class Span(NamedTuple):
    """A PII span of one kind, covering code point offsets ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int]:
        return self.start, KINDS.index(self.kind)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and kind.

    IP address octets must be at most 255. A card number must have 12 to 19 digits and pass the
    Luhn check. A phone number must start with a plus sign and have 9 to 15 digits.
    """
    spans = [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if _REQUIRED_CHARACTER[kind] in text
        for match in pattern.finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=Span.order)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is zero for a valid number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in match.split(".")]
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind == "email" or 9 <= len(digits) <= 15
