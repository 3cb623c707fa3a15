"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
import string
from collections.abc import Iterator

# (kind, start, end), with code point offsets and an exclusive end.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Fast single-pass prefilter: the numeric patterns below only run within its matches.
NUMERIC_SEQUENCE = re.compile(r"[+0-9][ ().0-9+-]{6,}")
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_ip(number: str) -> bool:
    octets = [octet.lstrip("0") for octet in number.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(number)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15


NUMBER_RULES = (
    ("ip", IP_ADDRESS, _is_ip),
    ("card", CARD_NUMBER, _is_card),
    ("phone", PHONE_NUMBER, _is_phone),
)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by expanding from each @, since matching the local part first is quadratic on long words."""
    search_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        start = search_start + len(
            text[search_start:at_index].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < at_index:
            yield "email", start, domain.end()
        search_start = domain.end() if start < at_index else at_index + 1


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind, then start."""
    numeric_ranges = [match.span() for match in NUMERIC_SEQUENCE.finditer(text)]
    number_spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in NUMBER_RULES
        for numeric_range in numeric_ranges
        for match in pattern.finditer(text, *numeric_range)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *number_spans]
