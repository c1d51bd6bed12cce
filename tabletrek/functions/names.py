"""Name predicates: LIKE patterns on table names and blank run-level names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_to_regex(pattern: str) -> str:
    """A LIKE pattern as an anchored Java regex.

    ``_`` matches one character, ``%`` any run (line breaks included),
    everything else matches itself, case-sensitively. There is no escape
    character, so a backslash in a pattern is an ordinary character.
    """
    parts = []
    for ch in pattern:
        if ch == "_":
            parts.append(".")
        elif ch == "%":
            parts.append(".*")
        else:
            parts.append(re.escape(ch) if ch.isascii() else ch)
    return "(?s)^" + "".join(parts) + r"\z"


def name_like(name, patterns: Iterable[str]) -> Column:
    """True when ``name`` matches at least one LIKE pattern (false for none)."""
    c = F.col(name) if isinstance(name, str) else name
    expr = F.lit(False)
    for p in patterns:
        expr = expr | c.rlike(like_to_regex(p))
    return expr


def is_blank(name) -> Column:
    """True when a name is empty after trimming spaces."""
    c = F.col(name) if isinstance(name, str) else name
    return F.trim(c) == F.lit("")
