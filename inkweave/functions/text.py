"""Expressions for splitting text into sentences, tokens, words and terms.

Repeated regex groups use possessive quantifiers to avoid stack overflows on very long tokens.
"""

from __future__ import annotations

from collections.abc import Collection

from inkweave.functions.literals import is_in, text_literal

StopWords = Collection[str]

WORD_CHARACTER = r"[\p{L}\p{N}_]"
EXTRA_WHITESPACE_PATTERN = r"[ \t\r\n]{2,}|[\t\r\n]"
SENTENCE_BOUNDARY_PATTERN = r" (?<=[.!?] )"
TOKEN_PATTERN = rf"{WORD_CHARACTER}++(?:-{WORD_CHARACTER}++)*+|[^ ]"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{L}++"
CLITIC_PATTERN = r"(?:n't|'(?:s|re|ve|ll|d|m))(?:\P{L}|\z)"
# Matches a whole word, including compounds, but captures it only if it is purely alphabetic.
PLAIN_WORD_PATTERN = (
    rf"(\p{{L}}++)(?![\p{{N}}_]|[-./']{WORD_CHARACTER})"
    rf"|{WORD_CHARACTER}++(?:[-./']{WORD_CHARACTER}++)*+"
)
MESSAGE_TOKEN_PATTERN = r"[a-z_]+"
REPEATED_WORD_PATTERN = r"([^ ]++ )\1*+"


def extract_matches(text: str, pattern: str, group: int = 0) -> str:
    """Return an array of all matches of `pattern`, or of the given capture group."""
    return f"regexp_extract_all({text}, {text_literal(pattern)}, {group})"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether `pattern` matches the whole of `text`."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {text_literal(anchored_pattern)})"


def normalise_whitespace(text: str) -> str:
    """Collapse each run of spaces, tabs and line breaks into one space, and trim the result."""
    return (
        f"trim(regexp_replace({text}, {text_literal(EXTRA_WHITESPACE_PATTERN)}, ' '))"
    )


def sentences_of(text: str) -> str:
    """Split whitespace-normalised `text` into sentences at each space after `.`, `!` or `?`."""
    return f"split({text}, {text_literal(SENTENCE_BOUNDARY_PATTERN)})"


def tokenise_sentence(sentence: str, protected_tokens: str | None = None) -> str:
    """Split `sentence` into words, keeping internal hyphens, and single non-space characters.

    Tokens in the nullable SQL array `protected_tokens` are not split.
    """
    if protected_tokens is None:
        return extract_matches(sentence, TOKEN_PATTERN)
    escaped_token = r"regexp_replace(token, '\\p{Punct}', '\\\\$0')"
    alternative = f"concat({escaped_token}, {text_literal(f'(?!{WORD_CHARACTER})|')})"
    sorted_alternatives = (
        f"transform(sort_array({protected_tokens}, false), token -> {alternative})"
    )
    pattern = f"concat_ws('', {sorted_alternatives}, {text_literal(TOKEN_PATTERN)})"
    return f"regexp_extract_all({sentence}, {pattern}, 0)"


def extract_words(text: str) -> str:
    """Extract lower-cased sequences of letters, digits and underscores."""
    return extract_matches(f"lower({text})", f"{WORD_CHARACTER}+")


def is_name_candidate(token: str, stop_words: StopWords) -> str:
    """Check whether `token` is a capitalised word of two or more letters and not a stop word."""
    is_stop_word = is_in(f"lower({token})", stop_words)
    return f"({is_full_match(token, CAPITALISED_WORD_PATTERN)} AND NOT {is_stop_word})"


def extract_plain_words(text: str) -> str:
    """Extract lower-cased alphabetic words with clitics removed.

    Non-alphabetic words such as `sci-fi` or `r2d2` become empty strings.
    """
    without_clitics = (
        f"regexp_replace(lower({text}), {text_literal(CLITIC_PATTERN)}, ' ')"
    )
    # Checking for an apostrophe first is much cheaper than trying the regex at every position.
    return extract_matches(
        rf"if(contains({text}, '\''), {without_clitics}, lower({text}))",
        PLAIN_WORD_PATTERN,
        1,
    )


def group_repeated_words(words: str) -> str:
    """Return one string per distinct non-empty word in the array `words`.

    Each string concatenates all occurrences of the word, with a space after each one.
    """
    return extract_matches(
        f"concat(array_join(sort_array({words}), ' '), ' ')", REPEATED_WORD_PATTERN
    )


def is_term(word: str, stop_words: StopWords) -> str:
    """Check whether `word` is neither empty nor a stop word."""
    return f"NOT {is_in(word, {'', *stop_words})}"


def remove_stop_words(words: str, stop_words: StopWords) -> str:
    """Remove stop words and empty strings from the array `words`, keeping order and duplicates."""
    return f"filter({words}, word -> {is_term('word', stop_words)})"


def extract_search_terms(text: str, stop_words: StopWords) -> str:
    """Extract the terms of `text` for indexing or querying, in their original order."""
    return remove_stop_words(extract_plain_words(text), stop_words)


def tokenise_message(text: str) -> str:
    """Split `text` into lower-cased tokens on anything but ASCII letters and underscores."""
    return extract_matches(f"lower({text})", MESSAGE_TOKEN_PATTERN)
