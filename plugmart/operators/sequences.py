"""Skew-tolerant window functions over each key's ordered rows.

A standard window shuffles all rows of a key to one task. Here, skewed keys are range partitioned into
contiguous slices, windows run within each slice, and one summary row per slice carries values across slice
boundaries. Without skewed keys the summaries are known to be empty, so the plan reduces to a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugmart.storage.scratch import materialize

SLICE_COLUMN = "_slice"

_UNSLICED = -1
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class Sequences:
    """Window operations partitioned by a non-null ``key`` and sorted by ``order``, which must be unique per key."""

    key: str
    order: Sequence[str]

    def sliced(self, df: DataFrame, is_skewed: Column | None) -> DataFrame:
        """Add the slice ID required by the other methods, range partitioning the keys that match ``is_skewed``."""
        if is_skewed is None:
            return df.withColumn(SLICE_COLUMN, F.lit(_UNSLICED))
        unsliced_df = df.filter(~is_skewed).withColumn(SLICE_COLUMN, F.lit(_UNSLICED))
        partitioned_df = df.filter(is_skewed).repartitionByRange(self.key, *self.order)
        # Range boundaries are sampled, so materialize the slices to keep them stable for downstream steps.
        sliced_df = materialize(
            partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
        )
        return unsliced_df.unionByName(sliced_df.filter(is_skewed))

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's value (lag), or null for a key's first row."""
        last_in_slice = F.max_by(value, F.struct(*self.order))
        return self._with_neighbour(
            df, output_col, value, last_in_slice, descending=False
        )

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's value (lead), or null for a key's last row."""
        first_in_slice = F.min_by(value, F.struct(*self.order))
        return self._with_neighbour(
            df, output_col, value, first_in_slice, descending=True
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of a non-null value per key, including the current row."""
        preceding_slices = (
            Window.partitionBy(self.key)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_carry = self._with_carried(
            df, F.sum(value), F.sum("summary").over(preceding_slices)
        )
        running_window = (
            Window.partitionBy(self.key, SLICE_COLUMN)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return with_carry.withColumn(
            output_col,
            F.sum(value).over(running_window) + F.coalesce(_CARRY_COLUMN, F.lit(0)),
        ).drop(_CARRY_COLUMN)

    def _with_neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        boundary_value: Column,
        descending: bool,
    ) -> DataFrame:
        offset = -1 if descending else 1
        summary_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        with_carry = self._with_carried(
            df, boundary_value, F.lag("summary", offset).over(summary_window)
        )
        slice_window = Window.partitionBy(self.key, SLICE_COLUMN).orderBy(*self.order)
        in_same_slice = F.lag(F.lit(True), offset, False).over(slice_window)
        neighbour = F.when(
            in_same_slice, F.lag(value, offset).over(slice_window)
        ).otherwise(F.col(_CARRY_COLUMN))
        return with_carry.withColumn(output_col, neighbour).drop(_CARRY_COLUMN)

    def _with_carried(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        summaries = (
            df.filter(F.col(SLICE_COLUMN) != _UNSLICED)
            .groupBy(self.key, SLICE_COLUMN)
            .agg(summary_expr.alias("summary"))
        )
        # Safe to broadcast: slices are contiguous, so there are fewer summaries than skewed keys plus partitions.
        carry_values = F.broadcast(
            summaries.select(self.key, SLICE_COLUMN, carry_expr.alias(_CARRY_COLUMN))
        )
        return df.join(carry_values, [self.key, SLICE_COLUMN], "left")
