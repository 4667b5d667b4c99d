"""String functions with C locale semantics (ASCII-only case folding), and SQL quoting helpers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lower, replace, translate


def fold_case(text: Column, ascii_only: bool = True) -> Column:
    """Lowercase a string column. By default É is unchanged; `ascii_only=False` also lowercases non-ASCII letters."""
    return (
        translate(text, ascii_uppercase, ascii_lowercase) if ascii_only else lower(text)
    )


def like(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Match the entire string against a SQL LIKE pattern: % matches any sequence and _ any single character."""
    if ignore_case:
        return F.like(fold_case(text), fold_case(lit(pattern)))
    return text.like(pattern)


def unquote(quoted: Column, quote: str) -> Column:
    """Strip the enclosing quotes and unescape doubled inner quotes."""
    return replace(
        quoted.substr(lit(2), length(quoted) - 2), lit(quote * 2), lit(quote)
    )


def quote_identifiers(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of backtick-quoted SQL identifiers."""
    return ", ".join(f"`{name}`" for name in columns)


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def short_hash(text: str) -> str:
    """Return a truncated SHA-256 hex digest of `text`, for use in generated names."""
    return hashlib.sha256(text.encode()).hexdigest()[:12]
