"""Run a loader on a Structured Streaming file source."""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plugmart.storage.scratch import cached
from plugmart.storage.warehouse import Warehouse

BATCH_BYTES = 64 << 30

# RocksDB keeps state on executor disks rather than the heap; changelog checkpointing saves only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Loader(ABC):
    """Writes a stream's micro-batches to a warehouse, which also holds the stream's checkpoint."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.progress = f"{warehouse.root}/progress/{self.name}"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Scan pruning and stateful operations only work here."""

    @abstractmethod
    def load(self, label: str, batch_df: DataFrame) -> None:
        """Write a micro-batch. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches loaded so far."""


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files at or under a path, with a soft limit of ``batch_bytes`` per micro-batch."""
    parent_dir, name = posixpath.split(input_path.rstrip("/"))
    # Spark treats a plain path as a directory. A glob that matches only that path also works for a single file.
    pattern = posixpath.join(parent_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def start(
    stream_df: DataFrame, loader: Loader, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes through the loader, resuming from its checkpoint.

    With a trigger interval such as '5 minutes' the query keeps running; without one, it stops once it has caught up.
    On restart Spark replays the uncommitted batch with the same batch ID, which makes the loader exactly-once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Computing a batch updates the state store, so it must happen only once, however often the loader reads it.
        with cached(batch_df):
            batch_df.write.format("noop").mode("overwrite").save()
            loader.load(f"batch-{batch_id}", batch_df)

    conf = stream_df.sparkSession.conf
    for name, value in _STATE_SETTINGS.items():
        conf.set(name, conf.get(name, value))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        loader.prepare(stream_df)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", loader.progress)
    )
    return writer.trigger(**trigger).start()


def process_available_batches(stream_df: DataFrame, loader: Loader) -> DataFrame:
    """Process all data that has arrived since the last run, and return the loader's result."""
    start(stream_df, loader).awaitTermination()
    return loader.result()
