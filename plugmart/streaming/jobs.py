"""Jobs that stream an input table in place. Each reads only the files not yet processed for its warehouse."""

from pyspark.sql import DataFrame, SparkSession

from plugmart import schemas
from plugmart.sources import tables
from plugmart.storage.warehouse import Warehouse
from plugmart.streaming import loaders
from plugmart.streaming.running import (
    BATCH_BYTES,
    read_parquet_stream,
    process_available_batches,
)


def _read_change_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int
) -> DataFrame:
    return read_parquet_stream(
        spark,
        tables.path(spark, data_dir, tables.CHANGES),
        schemas.CHANGES,
        batch_bytes,
    )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest export documents into bronze as they arrive, each record exactly once."""
    documents = read_parquet_stream(
        spark,
        tables.path(spark, data_dir, tables.EXPORTS),
        schemas.EXPORTS,
        batch_bytes,
    )
    return process_available_batches(
        documents, loaders.ExportIngest(Warehouse.of(spark))
    )


def stream_silver_changes(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Load the change feed into silver, casting column types and deduplicating redelivered changes."""
    return process_available_batches(
        _read_change_stream(spark, data_dir, batch_bytes),
        loaders.SilverChanges(Warehouse.of(spark)),
    )


def stream_registration_upsert(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Upsert the latest state of every changed vehicle."""
    return process_available_batches(
        _read_change_stream(spark, data_dir, batch_bytes),
        loaders.LatestVehicles(Warehouse.of(spark)),
    )


def stream_daily_changes(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Maintain daily counts of inserts, updates and deletes by event time."""
    return process_available_batches(
        _read_change_stream(spark, data_dir, batch_bytes),
        loaders.DailyChanges(Warehouse.of(spark)),
    )


def stream_fact_lookup(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Build facts by joining incoming changes to the stored vehicle, address and day dimensions."""
    loader = loaders.ChangeFacts(
        Warehouse.of(spark), tables.registrations(spark, data_dir)
    )
    return process_available_batches(
        _read_change_stream(spark, data_dir, batch_bytes), loader
    )


def stream_county_fleet(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Maintain a running vehicle count per county, applying both increments and decrements."""
    loader = loaders.CountyFleet(
        Warehouse.of(spark), tables.registrations(spark, data_dir)
    )
    return process_available_batches(
        _read_change_stream(spark, data_dir, batch_bytes), loader
    )
