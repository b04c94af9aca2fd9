"""Regex detectors for direct identifiers of a person or an account (PII and secrets)."""

from collections.abc import Callable
from typing import Any, NamedTuple

import regex


class Span(NamedTuple):
    """A text span and its replacement. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    replacement: str


class _Detector(NamedTuple):
    kind: str
    pattern: Any
    needs: str
    is_valid: Callable[[str], bool] = bool


def _digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_digits(found)) <= 15


def _is_not_card(found: str) -> bool:
    return not _is_card(found)


_DIGITS = "0123456789"
_ASSIGNED_SECRET = r"""[=:](?<=(?i:key|token|secret|password)["']? ?.) ?["']?\K(?=[\w+/-]*\d)[\w+/-]{16,}+"""

# The lookbehinds do not affect the matches. They avoid retrying at every position in a long alphanumeric run.
_DETECTORS = (
    _Detector(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        "@",
    ),
    _Detector(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _DIGITS,
        _is_ip_address,
    ),
    _Detector("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _DIGITS, _is_card),
    _Detector("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), "+", _is_phone),
    _Detector(
        "account",
        regex.compile(r"(?<![0-9A-Za-z]|[0-9][.,])[0-9]{15,19}\b"),
        _DIGITS,
        _is_not_card,
    ),
    _Detector("secret", regex.compile(_ASSIGNED_SECRET, regex.ASCII), "=:"),
)

KINDS = tuple(detector.kind for detector in _DETECTORS)

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches for each of ``KINDS``, ordered by kind, then start offset."""
    return [
        Span(kind, *match.span(), f"[{kind.upper()}]")
        for kind, pattern, trigger_chars, is_valid in _DETECTORS
        if any(character in text for character in trigger_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
