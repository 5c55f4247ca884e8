"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches. It avoids retrying at every digit of a long number.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` spans with code point offsets, ordered by kind, then start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped without rescanning its text. Matches of different kinds may overlap.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in zip(
            KINDS[1:], (_IP, _CARD, _PHONE), (_is_ip, _is_card, _is_phone)
        ):
            spans += [
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain, in linear time even for very long tokens."""
    scan_start = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_start + len(text[scan_start : domain.start()].rstrip(_LOCAL_PART))
        scan_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            scan_start = domain.end()


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
