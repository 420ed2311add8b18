"""Column expressions for the line-based text formats: tokens, link lists, ranks and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktide.functions.numbers import is_finite

# In Java regexes, \s matches only ASCII whitespace, so ids may contain other Unicode whitespace.
_TOKEN_PATTERN = r"\S+"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def tokens(line: Column) -> Column:
    """Split a line on whitespace into non-empty tokens."""
    return F.regexp_extract_all(line, F.lit(_TOKEN_PATTERN), 0)


def token_at(line: Column, index: int) -> Column:
    """Extract the token at a zero-based index without splitting the line; empty string if out of range."""
    return F.regexp_extract(
        line, rf"\A\s*+(?:\S++\s++){{{index}}}({_TOKEN_PATTERN})", 1
    )


def has_min_tokens(line: Column, min_count: int = 1) -> Column:
    """Check whether a line has at least ``min_count`` tokens. Returns null for a null line."""
    return line.rlike(rf"\A\s*+(?:\S++\s++){{{min_count - 1}}}\S")


def tokens_from(token_array: Column, start_index: int) -> Column:
    """Slice a token array from the zero-based ``start_index`` to the end."""
    return F.slice(token_array, start_index + 1, F.size(token_array))


def join_links(links: Column | str) -> Column:
    """Serialize a link array as a space-separated string."""
    return F.array_join(links, " ")


def split_links(text: Column) -> Column:
    """Parse a space-separated string into a link array. Inverse of :func:`join_links`."""
    return F.when(text == "", empty_links()).otherwise(F.split(text, " "))


def empty_links() -> Column:
    return F.array().cast("array<string>")


def parse_rank(token: Column) -> Column:
    """Parse a decimal token as a finite double, returning null if it is invalid.

    A plain cast would accept ``NaN``, which compares as unchanged and would falsely signal convergence.
    """
    value = token.try_cast("double")
    return F.when(token.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def is_single_token(node_id: Column) -> Column:
    """Check whether an id round-trips through the text format as a single token. Never returns null."""
    return node_id.isNotNull() & node_id.rlike(rf"\A{_TOKEN_PATTERN}\z")
