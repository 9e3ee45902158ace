"""Regex-based detection of PII in standard formats, in time linear in the text length."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cropweave.llm import texts
from cropweave.llm.tagger import Span


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


@dataclass(frozen=True)
class _Pattern:
    """A ``regex`` with a match validator and a prefilter: every match contains a byte in ``signs``.

    ``opens_with`` is the character class of the regex's leading run, if any. It prevents a failed
    match from being retried from the middle of that run.
    """

    regex: str
    signs: bytes
    is_valid: Callable[[str], bool]
    opens_with: str | None = None

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        match_re = re.compile(self.regex)
        search_re = (
            re.compile(f"(?<!{self.opens_with}){self.regex}")
            if self.opens_with
            else match_re
        )
        position = 0
        while match := match_re.match(text, position) or search_re.search(
            text, position
        ):
            position = match.end()
            if self.is_valid(match.group()):
                yield match.span()


_DIGITS = b"0123456789"
_MAILBOX = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": _Pattern(
        rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+", b"@", bool, _MAILBOX
    ),
    "ip": _Pattern(r"[0-9]++(?:\.[0-9]++){3}", _DIGITS, _is_ip_address, "[0-9]"),
    "card": _Pattern(r"[0-9](?:[ -]?[0-9])++", _DIGITS, _is_card),
    "phone": _Pattern(r"\+[0-9][ ().0-9-]+[0-9]", b"+", _is_phone),
}
KINDS = tuple(_PATTERNS)


def find_pattern_spans(column: pa.Array) -> list[list[Span]]:
    """Find each PII kind's leftmost non-overlapping matches and return the valid ones per text."""
    data, offsets = texts.to_utf8_buffer(column)
    # All prefilter bytes lie in this ASCII range, which leaves few bytes to check per pattern.
    candidates = np.flatnonzero((data >= ord("+")) & (data <= ord("@")))
    spans = [[] for _ in range(len(column))]
    for kind, pattern in _PATTERNS.items():
        hit_positions = candidates[np.isin(data[candidates], list(pattern.signs))]
        for row in np.unique(np.searchsorted(offsets, hit_positions, "right") - 1):
            spans[row] += [
                Span(kind, *span) for span in pattern.find(column[row].as_py())
            ]
    return spans
