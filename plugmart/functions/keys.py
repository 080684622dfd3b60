"""Deterministic hash keys, derived only from row values so they are stable across runs and tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _serialize_columns(columns: tuple[str, ...]) -> Column:
    """Serialize columns to an unambiguous string: fields are length-prefixed, and null is distinct from empty."""
    fields = [
        f"coalesce(concat(octet_length(string(`{name}`)), ':', `{name}`), '-')"
        for name in columns
    ]
    return F.expr(f"concat({', '.join(fields)})")


def surrogate_key(*columns: str) -> Column:
    """Return a 128-bit MD5 key for the columns, as 32 hex digits. The key is never null."""
    return F.md5(_serialize_columns(columns))


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 digest to use in place of many wide columns in equality comparisons."""
    return F.unhex(F.sha2(_serialize_columns(columns), 256))


def checksum(*columns: str) -> Column:
    """Return a cheap 64-bit hash for row change detection. It is too collision-prone to use as a unique key."""
    fields = [f"`{name}`, isnull(`{name}`)" for name in columns]
    return F.expr(f"xxhash64({', '.join(fields)})")
