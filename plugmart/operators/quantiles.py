"""Exact integer quantiles, without collecting a group's values into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugmart.operators.joins import null_safe_join

_BAND_BITS = 16


def describe_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``known`` (count), ``minimum``, ``maximum``, ``mean`` and quantiles of non-null 32-bit values per group.

    ``percentiles`` maps output column names to percentages. Each quantile is the smallest value whose cumulative
    share reaches that percentage. Rows are first counted by value, weighted by ``weight``. Cumulative counts are
    then computed within and across bands of 65,536 values, so no window partition ever exceeds 65,536 rows.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.sum(F.lit(weight)).alias("weight"))
        .dropna(subset=value_col)
        .withColumn("band", F.shiftright(value_col, _BAND_BITS))
    )
    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("weight").alias("size"))
        .select(
            *group_cols,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    band_running_sum = F.sum("weight").over(
        Window.partitionBy(*group_cols, "band").orderBy(value_col)
    )
    ranked = null_safe_join(
        value_counts.withColumn("in_band", band_running_sum),
        band_offsets,
        [*group_cols, "band"],
    )
    scaled_cumulative_weight = (F.col("below_band") + F.col("in_band")) * 100
    quantiles = [
        F.min(
            F.when(
                scaled_cumulative_weight >= F.col("total") * percentile,
                F.col(value_col),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*group_cols).agg(
        F.sum("weight").alias("known"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
        (
            F.sum(F.col(value_col).cast("double") * F.col("weight")) / F.sum("weight")
        ).alias("mean"),
        *quantiles,
    )
