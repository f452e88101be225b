"""Rule-based PII detection using regular expressions and validators.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without retrying a shorter match.
"""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``, detected by a pattern or by the model."""

    kind: str
    start: int
    end: int
    origin: str


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[-1::-2]))) % 10 == 0


# Maps each PII kind to (required substring, regex, validator). A match only counts if its capture
# group matched. An optional group lets the regex consume a non-matching run once instead of
# retrying from each of its characters, which keeps the search linear.
_RULES = {
    "email": ("@", r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?", bool),
    "ip": (".", r"[0-9]++((?:\.[0-9]++){3})?", _is_ip_address),
    "card": ("", r"[0-9]((?:[ -]?[0-9])++)", _is_card_number),
    "phone": (
        "+",
        r"\+([0-9][ ().0-9-]+[0-9])",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, sorted by start offset and then in ``PATTERN_KINDS`` order."""
    spans = [
        Span(kind, *match.span(), "pattern")
        for kind, (required_substring, pattern, is_valid) in _RULES.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
