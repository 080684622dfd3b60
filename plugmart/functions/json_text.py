"""Strict JSON parsing that preserves the source formatting of values.

``from_json`` alone is too permissive for a raw layer in two ways: it ignores trailing content after the first
value, and it normalizes numbers that are read as strings (12.50 to '12.5', 1e3 to '1000.0').
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A Unicode noncharacter plus a random suffix, so the sentinel cannot collide with document content.
_SENTINEL = "\ufdd0" + secrets.token_hex(8)

# Starting at the previous match, skip strings, punctuation and short integers, then capture the next number.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d{0,98}+)(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_PLAIN_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'
)

# Detects numbers the parser might normalize or reject as too long. Short integers and decimals such as 12.5 are safe.
_LOSSY_NUMBER = r"[\[,:]\s*+(?:-0|-?\d{100}|-?(?!\d{1,6}\.\d(?![\deE]))\d++[.eE])"


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse the declared fields into a struct, or return null unless the text is exactly one valid JSON object.

    Fields that do not match the schema are null. Pass each string value through ``as_written``.
    """
    escaped = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"')
    safe_json = F.coalesce(F.when(F.rlike(text, F.lit(_LOSSY_NUMBER)), escaped), text)
    # The sentinel object parses as the second element only if exactly one complete value precedes it.
    wrapped = F.concat(F.lit("["), safe_json, F.lit(f',{{"_end":"{_SENTINEL}"}}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _end string>>", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        F.array(parsed),
        lambda items: (F.size(items) == 2) & (F.get(items, 1)["_end"] == _SENTINEL),
    )
    return F.get(F.get(valid, 0), 0)


def as_written(value: Column) -> Column:
    """Restore the original number literals in a string value from ``parse_object``."""
    restored = F.regexp_replace(
        value, f'"?{_SENTINEL}([-+.0-9eE]++){_SENTINEL}"?', "$1"
    )
    return F.when(value.contains(_SENTINEL), restored).otherwise(value)


def restore_array_number_literals(values: Column) -> Column:
    """Apply ``as_written`` to each array element. Most arrays have no sentinel and skip the per-element transform."""
    return F.when(
        F.concat_ws("", values).contains(_SENTINEL), F.transform(values, as_written)
    ).otherwise(values)
