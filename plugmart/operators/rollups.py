"""Rollup level labels that distinguish subtotal nulls from nulls in the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOTAL = "total"


def rollup_level(*columns: str) -> Column:
    """Return the name of a rollup row's most granular grouping column, or 'total' for the grand total."""
    return F.get(
        F.lit([*reversed(columns), _TOTAL]), F.bit_count(F.grouping_id())
    ).alias("level")


def rollup_keys(row: Column, columns: Sequence[str]) -> Column:
    """Return an array with the ``level`` and grouping key of each rollup row that the struct contributes to."""

    def build_key(depth: int) -> Column:
        fields = [
            F.when(F.lit(index < depth), row[name]).alias(name)
            for index, name in enumerate(columns)
        ]
        return F.struct(F.lit([_TOTAL, *columns][depth]).alias("level"), *fields)

    return F.array(*map(build_key, range(len(columns) + 1)))


def with_grand_total(rollup: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum rollup counts per level and grouping key, returning a grand total of zeros if the input is empty."""
    total_row = rollup.sparkSession.range(1, numPartitions=1).select(
        F.lit(_TOTAL).alias("level")
    )
    counts = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in rollup.drop("level", *columns).columns
    ]
    return (
        rollup.unionByName(total_row, allowMissingColumns=True)
        .groupBy("level", *columns)
        .agg(*counts)
    )
