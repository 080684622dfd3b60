"""Estimate distinct counts, quantiles and frequent items using sketches."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plugmart.functions.text import to_positive_int
from plugmart.operators.rollups import rollup_level, with_grand_total
from plugmart.parallel import get_shuffle_partitions
from plugmart.schemas import COUNTY, VEHICLE_ID, VEHICLE_TYPE

VEHICLE_SKETCHES = "gold.vehicle_sketches"

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Counters per top-k item. Keeps the count error below one sixth of the heavy-hitter threshold.
_TRACKED_PER_ITEM = 8


def sketch_vehicles(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build a HyperLogLog sketch of vehicle IDs per source and county, with its ``row_count``."""
    source_dfs = [
        df.select(F.lit(name).alias("source"), *COUNTY, VEHICLE_ID)
        for name, df in sources.items()
    ]
    # Hash the IDs first, because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(VEHICLE_ID), _SKETCH_BITS)
    return (
        reduce(DataFrame.union, source_dfs)
        .dropna(subset=VEHICLE_ID)
        .groupBy("source", *COUNTY)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per county, per state and in total, using only the sketches."""
    estimates = sketches.rollup(*COUNTY).agg(
        rollup_level(*COUNTY),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
    )
    return with_grand_total(estimates, COUNTY)


def estimate_range_quantiles(registrations: DataFrame) -> DataFrame:
    """Estimate quantiles of the known electric ranges per state and vehicle type, without interpolation."""
    quantiles = F.percentile_approx(
        "miles", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        registrations.withColumn("miles", to_positive_int("electric_range"))
        .groupBy("state", VEHICLE_TYPE)
        .agg(
            F.count("miles").alias("known"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
        .filter(F.col("known") > 0)
    )


def heavy_values(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return the heavy hitters in each string column: values found in at least ``min_share`` of the rows.

    A frequent-items sketch yields at most 2 / min_share candidates per column, with no false negatives. A second
    pass counts only those candidates, so the long tail of rare values is never shuffled.
    """
    total_rows, *frequent_items = _estimate_frequent_items(
        df, columns, most=math.ceil(2 / min_share)
    )
    min_count = max(math.ceil(Fraction(str(min_share)) * total_rows), 1)
    # The sketch never underestimates, so values below the threshold can safely be pruned.
    candidates = [
        [value for value, count in items if value is not None and count >= min_count]
        for items in frequent_items
    ]
    candidate_columns = [
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(*candidate_columns)
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("value").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= min_count)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def _estimate_frequent_items(df: DataFrame, columns: Sequence[str], most: int) -> Row:
    """Return the row count and each column's most frequent values with their estimated counts.

    Per-task sketches are merged in a three-level tree aggregation, so no task merges more than a few hundred.
    """
    max_items_tracked = most * _TRACKED_PER_ITEM
    combine_exprs = {
        name: f"approx_top_k_combine(`{name}`, {max_items_tracked})" for name in columns
    }
    estimate_exprs = [
        f"approx_top_k_estimate({sketch}, {most})" for sketch in combine_exprs.values()
    ]
    num_buckets = get_shuffle_partitions(df.sparkSession)
    sketches = df.groupBy((F.spark_partition_id() % num_buckets).alias("_lane")).agg(
        F.count("*").alias("_rows"),
        *[
            F.expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(
                name
            )
            for name in columns
        ],
    )
    sketches = sketches.groupBy(F.col("_lane") % math.isqrt(num_buckets)).agg(
        F.sum("_rows").alias("_rows"),
        *[F.expr(sketch).alias(name) for name, sketch in combine_exprs.items()],
    )
    result = (
        sketches.groupBy(F.lit(True))
        .agg(F.struct(F.sum("_rows"), *map(F.expr, estimate_exprs)).alias("all"))
        .first()
    )
    return result["all"] if result else Row(0, *[[] for _ in columns])
