"""Casting and normalization of raw strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits and an optional fraction, with surrounding whitespace allowed.
_INTEGER = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"

# Names in a utility list are delimited by one or two pipes.
_UTILITY_SEPARATOR = r"\|\|?"

# Any whitespace run other than a single space contains one of these.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def to_int(text: Column | str) -> Column:
    """Parse a string as a 32-bit integer, truncating any fraction. Return null for invalid input.

    A plain cast fails on malformed input in ANSI mode, and ``try_cast`` alone returns null for '12.5'. Most
    values contain only digits and skip the regex.
    """
    has_non_digits = F.ltrim(text, F.lit(string.digits)) != ""
    int_part = F.when(
        has_non_digits, empty_to_null(F.regexp_extract(text, _INTEGER, 1))
    ).otherwise(empty_to_null(text))
    return int_part.try_cast("int")


def to_positive_int(text: Column | str) -> Column:
    """Like ``to_int``, but return null for non-positive values: the source uses 0 for an unknown range or price."""
    return F.nullif(F.greatest(to_int(text), F.lit(0)), F.lit(0))


def has_fraction(text: Column | str) -> Column:
    """Check whether the value has a nonzero fractional part that ``to_int`` would truncate."""
    return F.rlike(text, F.lit(r"\.0*+[1-9]"))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean(text: Column | str) -> Column:
    """Collapse whitespace, trim and uppercase the text. Return null if the result is empty.

    Checking for irregular whitespace is much cheaper than the regex, which few values need.
    """
    needs_collapse = F.greatest(
        *[F.contains(text, F.lit(whitespace)) for whitespace in _IRREGULAR_WHITESPACE]
    )
    collapsed = F.coalesce(
        F.when(needs_collapse, F.regexp_replace(text, r"\s+", " ")), text
    )
    return empty_to_null(F.upper(F.trim(collapsed)))


def utility_at(utilities: Column | str, index: int) -> Column:
    """Return the untrimmed entry at a zero-based index in a utility list, or null if out of bounds."""
    return F.get(F.split(utilities, _UTILITY_SEPARATOR), index)


def utility_names(utilities: Column | str) -> Column:
    """Return the distinct trimmed names in a utility list, in order of first appearance."""
    names = F.transform(F.split(utilities, r"\|"), lambda name: F.trim(name))
    return F.array_distinct(F.array_remove(names, ""))
