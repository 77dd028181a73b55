"""Detect fixed-format PII: email addresses, IP addresses, card numbers and phone numbers.

For each kind, matches are leftmost and non-overlapping, and those that fail validation are dropped.
Every scan runs in linear time, even on very long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

from orbitgauge.llm.spans import Span

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Matches every text that contains an identifier, so other texts can be skipped.
IDENTIFIER_PREFILTER = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){12}"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")


def find_identifiers(text: str) -> list[Span]:
    """Return identifier spans sorted by kind, in ``IDENTIFIER_KINDS`` order, then by start offset."""
    detectors = (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain, then scanning backwards for the local part."""
    scan_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        scan_start = match.start()
        if start < match.start():
            scan_start = match.end()
            yield Span("email", start, match.end())


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check for at most 19 digits and a valid Luhn checksum. The pattern already requires at least 13 digits."""
    digits = [int(digit) for digit in _DIGIT_PATTERN.findall(match)]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(match)) <= 15
