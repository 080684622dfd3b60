"""Micro-batch loaders for the streaming jobs.

Changes are accepted however late they arrive, so no watermark bounds the streaming state. Processed change IDs
are kept in Spark's state store, and per-vehicle state in a table sorted by vehicle ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.operators import calendar
from plugmart.operators.joins import lookup_join
from plugmart.parallel import run_concurrently
from plugmart.plans.changes.counts import FleetCounts
from plugmart.plans.changes.feed import (
    CHANGE_ORDER,
    change_events,
    is_delete,
    initial_events,
)
from plugmart.plans.layers import bronze, gold, silver
from plugmart.schemas import ADDRESS, BUSINESS_FIELDS, COUNTY, MAKE_MODEL, VEHICLE_ID
from plugmart.sources import exports
from plugmart.storage.keyed import KeyedTable
from plugmart.storage.parts import PartitionedTable
from plugmart.storage.scratch import cached
from plugmart.storage.warehouse import Warehouse
from plugmart.streaming.running import Loader

_CHANGE_METADATA_COLUMNS = ("change_id", "load_date", "changed_at", "op")


def deduplicate_changes(changes_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Select the metadata columns and ``fields``, and deduplicate by change ID however late a duplicate arrives."""
    return changes_df.select(*_CHANGE_METADATA_COLUMNS, *fields).dropDuplicates(
        ["change_id"]
    )


class ExportIngest(Loader):
    """Appends valid export records to bronze, and rejected records to a quarantine table."""

    name = "exports"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.records = PartitionedTable(warehouse, "bronze.streamed_registration")
        self.quarantine = PartitionedTable(
            warehouse, "bronze.streamed_registration_quarantine"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return exports.records(stream_df.select("export_id", "body"))

    def load(self, label: str, batch_df: DataFrame) -> None:
        self.records.add(label, bronze.get_valid_records(batch_df))
        self.quarantine.add(label, bronze.get_rejected_records(batch_df))

    def result(self) -> DataFrame:
        return self.records.read().drop(self.records.column)


class SilverChanges(Loader):
    """Appends deduplicated changes to silver, cast to the same types as the registrations."""

    name = "silver-changes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.changes = PartitionedTable(warehouse, "silver.registration_changes")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return silver.typed(
            deduplicate_changes(stream_df, BUSINESS_FIELDS), *_CHANGE_METADATA_COLUMNS
        )

    def load(self, label: str, batch_df: DataFrame) -> None:
        self.changes.add(label, batch_df)

    def result(self) -> DataFrame:
        return self.changes.read().drop("load_date", self.changes.column)


class LatestVehicles(Loader):
    """Upserts the latest change for each vehicle, keeping deleted vehicles as tombstones."""

    name = "latest-vehicles"
    _FIELDS = ("vin", *MAKE_MODEL, *ADDRESS)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.vehicles = KeyedTable(
            warehouse, "silver.changed_vehicles", [VEHICLE_ID], CHANGE_ORDER
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return change_events(stream_df, self._FIELDS)

    def load(self, label: str, batch_df: DataFrame) -> None:
        self.vehicles.merge(label, batch_df)

    def result(self) -> DataFrame:
        return self.vehicles.read().select(
            VEHICLE_ID, "change_id", "changed_at", "deleted", *self._FIELDS
        )


class DailyChanges(Loader):
    """Counts changes by event date; late-arriving changes update the counts of past days."""

    name = "daily-changes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.versions = PartitionedTable(warehouse, "gold.daily_changes")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_date = F.to_date("changed_at")
        return deduplicate_changes(stream_df).select(
            event_date.alias("date"),
            "op",
            F.lit(1).alias("changes"),
            (F.col("load_date") > F.date_add(F.last_day(event_date), 1))
            .cast("int")
            .alias("late_changes"),
            F.col("load_date").alias("last_load"),
        )

    def load(self, label: str, batch_df: DataFrame) -> None:
        counts_df = (
            batch_df.unionByName(self.result())
            if self.versions.ledger.labels
            else batch_df
        )
        sums = [F.sum(name).alias(name) for name in ("changes", "late_changes")]
        self.versions.add(
            label,
            counts_df.groupBy("date", "op").agg(
                *sums, F.max("last_load").alias("last_load")
            ),
        )

    def result(self) -> DataFrame:
        return self.versions.read_last().drop(self.versions.column)


class ChangeFacts(Loader):
    """Builds facts by joining inserts and updates to dimensions that are initialized once from a full export."""

    name = "change-facts"

    def __init__(self, warehouse: Warehouse, export_df: DataFrame):
        super().__init__(warehouse)
        address_key = [gold.DIM_ADDRESS.key]
        self.facts = PartitionedTable(warehouse, "gold.fact_streamed_change")
        self.vehicles = KeyedTable(
            warehouse, "gold.dim_export_vehicle", [VEHICLE_ID], CHANGE_ORDER
        )
        self.addresses = KeyedTable(
            warehouse, "gold.dim_export_address", address_key, address_key
        )
        self.days, _, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.read_or_create(
                gold.DIM_DAY, calendar.days(warehouse.spark)
            ).select("date", "date_key"),
            lambda: self.addresses.start(gold.DIM_ADDRESS.members(export_df)),
            lambda: self.vehicles.start(initial_events(export_df, ["postal_code"])),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_df = deduplicate_changes(
            stream_df.filter(~is_delete()), [VEHICLE_ID, *ADDRESS]
        )
        join_keys = [
            gold.DIM_ADDRESS.key_column(),
            F.to_date("changed_at").alias("date"),
        ]
        return changes_df.select(
            "change_id", "load_date", VEHICLE_ID, "postal_code", *join_keys
        )

    def load(self, label: str, batch_df: DataFrame) -> None:
        address_key = gold.DIM_ADDRESS.key
        vehicles_df = self.vehicles.rows_for(batch_df).select(
            VEHICLE_ID,
            F.lit(True).alias("vehicle_known"),
            F.col("postal_code").alias("export_postal_code"),
        )
        addresses_df = self.addresses.rows_for(batch_df).select(
            address_key, F.lit(True).alias("address_known")
        )
        with cached(vehicles_df), cached(addresses_df):
            joined_df = lookup_join(
                lookup_join(batch_df, vehicles_df, [VEHICLE_ID]),
                addresses_df,
                [address_key],
                source=batch_df,
            )
            facts_df = joined_df.join(F.broadcast(self.days), "date", "left").select(
                "change_id",
                VEHICLE_ID,
                "postal_code",
                "date_key",
                *[
                    F.col(flag).isNotNull().alias(flag)
                    for flag in ("address_known", "vehicle_known")
                ],
                "export_postal_code",
                "load_date",
            )
            self.facts.add(label, facts_df)

    def result(self) -> DataFrame:
        return self.facts.read().drop("load_date", self.facts.column)


class CountyFleet(Loader):
    """Maintains vehicle counts per county, starting from a full export and applying inserts, updates and deletes."""

    name = "county-fleet"

    def __init__(self, warehouse: Warehouse, export_df: DataFrame):
        super().__init__(warehouse)
        self.counts = FleetCounts(warehouse, "fleet_by_county", COUNTY)
        self.counts.start(export_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_CHANGE_METADATA_COLUMNS, VEHICLE_ID, *COUNTY)

    def load(self, label: str, batch_df: DataFrame) -> None:
        self.counts.apply([label], batch_df, F.lit(label))

    def result(self) -> DataFrame:
        return self.counts.current()
