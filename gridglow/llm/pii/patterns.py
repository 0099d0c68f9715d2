"""Supported kinds of PII, and the regex patterns that match their standard formats."""

from __future__ import annotations

import re

PII_KINDS = ("email", "ip", "card", "phone", "secret")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

# The second alternative consumes long runs that cannot match. Without it, the search would restart
# at each character of the run and take quadratic time.
EMAIL_PATTERN = re.compile(
    r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
IP_PATTERN = re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+")
CARD_PATTERN = re.compile(r"([0-9](?:[\x20-]?[0-9])+)")
PHONE_PATTERN = re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])")
DIGIT_PATTERN = re.compile("[0-9]")

# What a value of each kind must contain in any format. Used to validate the tagger's spans.
INDICATOR_PATTERNS = {
    "email": re.compile(r"\w(?:@|[\[(]at[\])])\w"),
    "ip": re.compile(r"[0-9](?:\.[0-9]{1,3}){3}|(?:[0-9a-f]{1,4}::?){3}"),
    "card": re.compile(r"\A\W?[0-9]{4}(?:[ -]?[0-9]){9,34}\W?\Z"),
    "phone": re.compile(r"(?:\+[0-9]|[0-9]{3})(?:[ ().-]{0,2}[0-9]){7}"),
    "secret": re.compile(r"\A(?=\S{12,}\Z)\S*(?:[0-9]|[a-z][A-Z]|[A-Z]{16})"),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start."""
    detectors = [("email", EMAIL_PATTERN, bool)] if "@" in text else []
    if DIGIT_PATTERN.search(text):
        detectors += [
            ("ip", IP_PATTERN, _is_ip),
            ("card", CARD_PATTERN, _is_card),
            ("phone", PHONE_PATTERN, _is_phone),
        ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]


def _luhn_sum(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = "".join(DIGIT_PATTERN.findall(match))
    return 16 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(DIGIT_PATTERN.findall(match)) <= 15
