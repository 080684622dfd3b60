"""Shared helpers for long-running jobs: materializing results to survive executor loss, and bounded collects."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Broadcast a join side whose measured size is within this limit, to avoid shuffling full texts.
BROADCAST_BYTES = 16 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files after the write."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def collect_most_common(df: DataFrame, count_col: str, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest positive counts.

    The cutoff comes from a log-scale histogram, so rows in the same bucket are all kept or all dropped.
    Sorting with a limit would instead send ``max_rows`` rows from every task to a single task.
    """
    bucket = F.floor(16 * F.log2(count_col))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > max_rows
        ),
        -1,
    )
    return df.filter(bucket > cutoff).toArrow()
