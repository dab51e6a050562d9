"""Utilities for half-open ``[start, end)`` spans within a text."""

from collections.abc import Iterable

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def replace_spans[Text: (str, bytes)](
    text: Text, spans: Iterable[Span], replacement: Text
) -> Text:
    """Merge the spans and replace each resulting range of ``text`` with ``replacement``."""
    bounds = [0, *(bound for span in merge_spans(spans) for bound in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
