"""Deduplication by key, keeping either the latest row or an arbitrary duplicate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank"


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls ranked lowest. Tied rows must be exact duplicates.

    Spark also applies the rank limit before the shuffle (``WindowGroupLimit``), so each task shuffles only
    one row per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        rows.withColumn(_RANK, F.row_number().over(window))
        .filter(f"{_RANK} = 1")
        .drop(_RANK)
    )


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate, comparing and shuffling by key only. Matches ``distinct`` if rows sharing a key are identical."""
    return latest(rows, [key], [key])
