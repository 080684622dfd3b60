"""Detection of skewed keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAVY_ROWS = 20_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_SKEWED_KEYS = 1_000


def detect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], heavy_rows: int = HEAVY_ROWS
) -> Column | None:
    """Return a predicate matching keys with more than ``heavy_rows`` rows, or None if there are none.

    Requires one scan of the key columns. Callers use the predicate only for partitioning,
    so query results do not depend on which keys it matches.
    """
    key_hash = F.xxhash64(*keys)
    counts = (
        rows.groupBy(key_hash.alias("key")).count().filter(F.col("count") > heavy_rows)
    )
    skewed_hashes = [
        row["key"] for row in counts.orderBy(F.desc("count")).take(_MAX_SKEWED_KEYS)
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def light_keys(
    rows: DataFrame, keys: Sequence[str], heavy_rows: int = HEAVY_ROWS
) -> Column:
    """Return a predicate matching all keys not flagged by ``detect_skewed_keys``."""
    is_skewed = detect_skewed_keys(rows, keys, heavy_rows)
    return F.lit(True) if is_skewed is None else ~is_skewed


def heavy_values(
    rows: DataFrame, columns: Sequence[str], heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Find the most skewed values of several key columns in one scan: one row per value, other columns null."""
    counts = rows.groupingSets([[column] for column in columns], *columns).count()
    return (
        counts.filter(F.col("count") > heavy_rows)
        .orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
        .drop("count")
    )
