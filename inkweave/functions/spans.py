"""Entity span extraction from BIO tags: `B` begins a span, `I` is inside one, `O` is outside."""

from __future__ import annotations


def to_bio_tags(chunk_tags: str) -> str:
    """Convert typed chunk tags such as `B-PERSON` to plain `B`, `I` and `O` tags."""
    return f"transform({chunk_tags}, tag -> if(left(tag, 2) IN ('B-', 'I-'), left(tag, 1), 'O'))"


def extract_spans(bio_tags: str) -> str:
    """Return an array of zero-based `(first, last)` token positions for the spans in `bio_tags`.

    A span starts at a `B`, or at an `I` that does not continue a span, and includes the
    consecutive `I` tags after it.
    """
    is_start = (
        f"mark = 'B' OR (mark = 'I' AND coalesce(get({bio_tags}, i - 1), 'O') = 'O')"
    )
    is_end = f"mark != 'O' AND coalesce(get({bio_tags}, i + 1), 'O') != 'I'"
    start_positions, end_positions = (
        f"array_compact(transform({bio_tags}, (mark, i) -> if({condition}, i, NULL)))"
        for condition in (is_start, is_end)
    )
    return f"zip_with({start_positions}, {end_positions}, (a, b) -> named_struct('first', a, 'last', b))"


def span_text(tokens: str, span: str) -> str:
    """Join the tokens in `span` with spaces."""
    return f"array_join(slice({tokens}, {span}.first + 1, {span}.last - {span}.first + 1), ' ')"
