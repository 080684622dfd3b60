"""Dimensions and their surrogate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugmart.functions.keys import surrogate_key
from plugmart.parallel import get_shuffle_partitions

# With only one bucket per task, hash partitioning would give some tasks several buckets and leave others idle.
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Dimension:
    """A dimension of distinct attribute combinations, stored in ``table`` with the hash key ``key``.

    The key depends only on the attributes, so fact tables can compute it from their own columns without a join.
    """

    table: str
    key: str
    attributes: tuple[str, ...]

    def key_column(self) -> Column:
        """Return the surrogate key expression for any DataFrame that has the attribute columns."""
        return surrogate_key(*self.attributes).alias(self.key)

    def members(self, df: DataFrame) -> DataFrame:
        """Return the distinct attribute combinations in ``df`` with their surrogate keys."""
        return (
            df.select(*self.attributes)
            .distinct()
            .select(self.key_column(), *self.attributes)
        )


def with_surrogate_keys(
    members: DataFrame, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Assign distinct members positive integer keys, unique ``per`` group, without a single-partition sort.

    Members are hashed into n buckets, and bucket i (1-based) assigns the keys i, i + n, i + 2n and so on.
    Gaps occur only where bucket sizes differ, and keys are deterministic across task retries.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(members.sparkSession)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*per, "lane").orderBy(*members.columns))
        .cast("long")
    )
    return members.withColumn(
        "lane", F.pmod(F.xxhash64(*members.columns), F.lit(num_buckets))
    ).select(
        ((row_number - 1) * num_buckets + F.col("lane") + 1).alias(key),
        *members.columns
    )
