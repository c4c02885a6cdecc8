"""Rules for detecting personal data in a text: trusted validated patterns, and heuristics for training the tagger.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

CHECKED_KINDS = ("email", "ip", "card", "phone")
# Prefilter: a text that does not match has no span of any kind in CHECKED_KINDS.
MAY_HAVE_CHECKED_SPAN = r"@|[0-9][\x20().-]*[0-9]"

_MAILBOX_CHARACTER = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX_CHARACTER}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_FROM_START_OF_RUN = re.compile(rf"(?<!{_MAILBOX_CHARACTER}){_EMAIL.pattern}")
_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(10, 16)}

# Context cues that precede a credential or a person's name.
_CUES = {
    "secret": r"\b(?i:api_key|password|secret|token) ?[=:] ?[\"']?",
    "name": r"\b(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.? ",
}
_CUED_PATTERNS = {
    "secret": re.compile(_CUES["secret"] + r"([A-Za-z0-9_-]{12,})"),
    "name": re.compile(_CUES["name"] + r"([A-Z][a-zß-ÿ]{2,}(?: [A-Z][a-zß-ÿ]{2,})?)"),
}
# Prefilter: a text that does not match has no heuristic span.
MAY_HAVE_HEURISTIC_SPAN = "|".join(
    [r"@|[0-9]{4}|[0-9]\.[0-9]+\.[0-9]|\+[0-9]", *_CUES.values()]
)


class Span(NamedTuple):
    """A span of personal data from ``start`` to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def checked_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind in ``CHECKED_KINDS``, dropping those that fail validation.

    IP address octets must be at most 255, a card must have 14 to 19 digits and pass the Luhn check, and a phone
    number must have 10 to 15 digits. A rejected match is not rescanned. Spans of different kinds may overlap.
    """
    spans = _iter_well_formed_spans(text)
    return sort_spans(
        span
        for span in spans
        if span.kind != "card" or _passes_luhn(text[span.start : span.end])
    )


def find_heuristic_spans(text: str) -> list[Span]:
    """Return weak labels for training when no better labels are available.

    These are the validated spans, card numbers with an invalid check digit, credentials and names that follow
    a context cue, and every other mention of their words in the same text.
    """
    spans = set(_iter_well_formed_spans(text))
    kind_by_word = {}
    for kind, pattern in _CUED_PATTERNS.items():
        for match in pattern.finditer(text):
            spans.add(Span(kind, *match.span(1)))
            kind_by_word.update(dict.fromkeys(match[1].split(), kind))
    if kind_by_word:
        words = re.finditer(r"[\w-]+", text)
        spans.update(
            Span(kind_by_word[word[0]], *word.span())
            for word in words
            if word[0] in kind_by_word
        )
    return sort_spans(spans)


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind, with ``CHECKED_KINDS`` first in their listed order."""
    ranks = {kind: rank for rank, kind in enumerate(CHECKED_KINDS)}
    return sorted(
        spans, key=lambda span: (span.start, ranks.get(span.kind, len(ranks)), span)
    )


def _iter_well_formed_spans(text: str) -> Iterator[Span]:
    # An email address starts at the end of the previous match or at the start of a run of mailbox characters.
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _EMAIL_FROM_START_OF_RUN.search(
        text, position
    ):
        yield Span("email", *match.span())
        position = match.end()
    for kind, pattern in _NUMBERS.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if _is_in_range(kind, match[0])
        )


def _is_in_range(kind: str, number: str) -> bool:
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in number.split(".")
        )
    return sum(map(str.isdigit, number)) in _DIGIT_COUNTS[kind]


def _passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
