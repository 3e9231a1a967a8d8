"""A built-in sentence model for `annotation.annotate`."""

from __future__ import annotations

import unicodedata

from inkweave.functions.text import StopWords
from inkweave.operators.books.annotation import SentenceModel


def capitalisation_model(stop_words: StopWords) -> SentenceModel:
    """Return a dependency-free baseline that tags capitalised words as names, except stop words."""

    def is_name(token: str | None) -> bool:
        return (
            token is not None
            and len(token) > 1
            and unicodedata.category(token[0]) == "Lu"
            and token.isalpha()
            and token.lower() not in stop_words
        )

    def tag_sentence(tokens: list[str | None]) -> list[tuple[str, str]]:
        name_flags = [is_name(token) for token in tokens]
        return [
            ("PROPN", "I" if prev_is_name else "B") if curr_is_name else ("WORD", "O")
            for curr_is_name, prev_is_name in zip(
                name_flags, [False, *name_flags], strict=False
            )
        ]

    return tag_sentence
