"""Labelled stretches of a text, as the scanners for personal data and secrets report them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# (kind, start, end), with zero-based code point offsets and an exclusive end.
Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def replace_spans(text: str, replacements: Iterable[Span]) -> str:
    """Apply each (replacement, start, end). Overlapping spans merge and use the first replacement."""
    parts, cursor = [], 0
    for replacement, start, end in replacements:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with spaces, preserving all offsets. Spans must be sorted by start."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if end > cursor:
            parts += [text[cursor:start], " " * (end - max(start, cursor))]
            cursor = end
    return "".join([*parts, text[cursor:]])
