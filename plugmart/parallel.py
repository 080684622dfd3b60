"""Helpers for running independent steps concurrently and partitioning expensive work across all cores."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split is 4 MiB, but even 400 KiB of compressed input is slow to parse on one core.
_MIN_SPLIT_BYTES = 4 << 20
_PARSED_BYTES_PER_TASK = 400 << 10

_GROUPED_ROWS_PER_TASK = 1_000_000


@contextmanager
def started(
    spark: SparkSession, steps: Sequence[Callable], at_once: int
) -> Iterator[list[Future]]:
    """Submit the steps in order to a pool of ``at_once`` threads and yield their futures.

    On exit, even after an error, cancel pending steps and wait for running ones to finish.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in submission order."""
    with started(spark, steps, at_once=max(len(steps), 1)) as futures:
        return [future.result() for future in futures]


def cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(spark: SparkSession, rows: int) -> int:
    """Return the partition count needed to aggregate the given number of narrow rows in memory.

    Spark sizes partitions by compressed bytes, and a narrow row can compress to less than one byte.
    """
    return max(cores(spark), -(-rows // _GROUPED_ROWS_PER_TASK))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's estimate of the on-disk size, based on file sizes. This is not a bound on memory usage."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table for parallel parsing. Only tables too small for Spark to split are shuffled."""
    size_bytes = estimate_size_bytes(df)
    num_cores = cores(df.sparkSession)
    num_partitions = min(size_bytes // _PARSED_BYTES_PER_TASK, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and 2 * size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )
