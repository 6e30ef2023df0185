"""Rule-based detection of the PII kinds that a regex and a validator define exactly.

Each kind is matched independently, left to right and without overlaps, in linear time. A match
that fails validation is discarded, and its substrings are not retried.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each valid match, ordered by kind and then by start."""
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [("email", *span) for span in _find_emails(text)] + [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each email address.

    Scanning backwards from each domain avoids trying to match a local part at every character.
    """
    prev_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip(match: str) -> bool:
    return all(
        len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
        for part in match.split(".")
    )


def _is_card(match: str) -> bool:
    return (
        len(match) >= 13
        and 13 <= len(digits := _digits(match)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15
