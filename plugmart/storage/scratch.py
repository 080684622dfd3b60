"""Temporary storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from plugmart.storage import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Scratch paths allocated within the innermost ``tidied`` block.
_allocated_paths: ContextVar[list[str]] = ContextVar("scratch_paths")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the same disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plugmart-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/plugmart/{prefix}-{uuid.uuid4().hex}"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a ``new_checkpoint_path`` for temporary data, cleaned up by the enclosing ``tidied`` block, if any."""
    path = new_checkpoint_path(spark, prefix)
    _allocated_paths.get([]).append(path)
    return path


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories allocated within the block on exit. Consume a job's result before then."""
    paths = []
    token = _allocated_paths.set(paths)
    try:
        yield
    finally:
        _allocated_paths.reset(token)
        for path in paths:
            folders.remove(spark, path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and read it back.

    This truncates its lineage and freezes its contents, and lets downstream steps prune columns and choose
    join strategies from the actual size.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
