"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def text_literal(value: str) -> str:
    """Format `value` as a quoted and escaped string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Format `value` as a full-precision double literal."""
    return "CAST(NULL AS double)" if value is None else f"{float(value)!r}D"


def string_array_literal(values: Iterable[str]) -> str:
    """Format `values`, which may be empty, as an `array<string>` literal."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether `text` is in `values`. Spark evaluates this as a single hash set lookup."""
    in_list = ", ".join(map(text_literal, sorted(values)))
    return f"({text} IN ({in_list}))" if in_list else "false"
