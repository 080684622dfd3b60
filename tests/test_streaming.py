"""Test that streams produce the same tables regardless of input order, batching or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plugmart import schemas
from plugmart.sources import tables
from plugmart.streaming import loaders, running
from tests.support import (
    SimulatedCrash,
    assert_rows,
    make_change,
    changes,
    get_data_file_mtimes,
)

SQL_DIR = Path(loaders.__file__).parent

LOADERS = {
    "stream_export_ingest": lambda warehouse, _: loaders.ExportIngest(warehouse),
    "stream_silver_changes": lambda warehouse, _: loaders.SilverChanges(warehouse),
    "stream_registration_upsert": lambda warehouse, _: loaders.LatestVehicles(
        warehouse
    ),
    "stream_daily_changes": lambda warehouse, _: loaders.DailyChanges(warehouse),
    "stream_fact_lookup": loaders.ChangeFacts,
    "stream_county_fleet": loaders.CountyFleet,
}


class FailAfterSecondBatch:
    """Loader wrapper that writes the second micro-batch, then fails before Spark commits it, forcing a replay."""

    def __init__(self, loader):
        self.loader = loader
        self.prepare = loader.prepare
        self.progress = loader.progress

    def load(self, label, batch_df):
        self.loader.load(label, batch_df)
        if label == "batch-1":
            raise SimulatedCrash


def test_batch_deduplicates_without_reading_earlier_batches(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    loader = loaders.SilverChanges(warehouse)
    first, second = (
        make_change(change_id, "2024-08-01", "2024-07-20", "insert", "1")
        for change_id in (1, 2)
    )
    for batch in [first], [first, second]:
        for data_file in get_data_file_mtimes(warehouse.root):
            data_file.write_text("deliberately spoiled, so that opening it would fail")
        changes(spark, *batch).write.parquet(input_dir, mode="append")
        running.start(
            running.read_parquet_stream(spark, input_dir, schemas.CHANGES), loader
        ).awaitTermination()
    assert_rows(loader.changes.read_last().select("change_id"), [(2,)])
