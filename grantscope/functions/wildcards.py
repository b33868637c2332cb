"""Policy wildcard matching: ``*`` matches zero or more characters and ``?`` matches exactly one."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_wildcard(pattern: Column) -> Column:
    """Return whether the pattern contains a wildcard."""
    return pattern.contains("*") | pattern.contains("?")


def as_like_pattern(pattern: Column) -> Column:
    """Convert a wildcard pattern to the equivalent SQL ``LIKE`` pattern."""
    escaped = F.regexp_replace(pattern, r"([\\%_])", r"\\$1")
    return F.translate(F.regexp_replace(escaped, r"\*+", "%"), "?", "_")


def matches(pattern: Column, text: Column) -> Column:
    """Return whether the pattern matches the entire string. Common cases skip regex evaluation."""
    return (
        (pattern == "*")
        | (pattern == text)
        | (has_wildcard(pattern) & F.like(text, as_like_pattern(pattern)))
    )


def covers(pattern: Column, other: Column) -> Column:
    """Return whether ``pattern`` is guaranteed to match every string that the pattern ``other`` matches.

    False negatives are possible: a pattern containing ``?`` is never considered to cover one containing ``*``.
    """
    return F.like(other, as_like_pattern(pattern)) & ~(
        pattern.contains("?") & other.contains("*")
    )


def literal_prefix(pattern: Column) -> Column:
    """Return the literal prefix before the pattern's first wildcard."""
    return F.regexp_extract(pattern, r"^[^*?]*", 0)


def may_overlap(pattern: Column, other: Column) -> Column:
    """Return whether two patterns might match the same string; false only if their literal prefixes conflict."""
    prefix = literal_prefix(pattern)
    other_prefix = literal_prefix(other)
    return prefix.startswith(other_prefix) | other_prefix.startswith(prefix)
