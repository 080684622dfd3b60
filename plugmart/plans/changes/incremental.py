"""Incremental pipeline that loads changes through bronze, silver and a star schema of the current fleet.

Each table applies a load exactly once, and each layer reads the persisted output of the previous one. The fact table
commits last, so a load committed there is complete everywhere; after an interruption, any other load is replayed.
Pending loads are batched to share scans of silver and the dimensions, but are applied one at a time, in order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.operators import calendar
from plugmart.operators.dimensions import Dimension
from plugmart.operators.joins import lookup_join
from plugmart.operators.quality import expect_one_member_each
from plugmart.operators.skew import heavy_values
from plugmart.parallel import run_concurrently
from plugmart.plans.changes.feed import (
    CHANGE_ORDER,
    START,
    change_events,
    load_label,
    initial_events,
)
from plugmart.plans.changes.staging import partitioned_by_load_date, stage_loads
from plugmart.plans.layers import gold, silver
from plugmart.schemas import BUSINESS_FIELDS, VEHICLE_ID
from plugmart.storage import folders
from plugmart.storage.keyed import PART, KeyedTable
from plugmart.storage.parts import PartitionedTable
from plugmart.storage.scratch import cached, materialize, scratch_path
from plugmart.storage.warehouse import Warehouse

EXPORT = "bronze.fleet_export"
CHANGES = "bronze.fleet_changes"
VEHICLES = "silver.current_vehicle"
FACT = "gold.fact_current_vehicle"
DIMENSIONS = (
    replace(gold.DIM_LOCATION, table="gold.dim_current_location"),
    replace(gold.DIM_CAR_SPEC, table="gold.dim_current_car"),
)

_FIELDS = ("created_at", *[name for name in BUSINESS_FIELDS if name != VEHICLE_ID])
_CHANGE_EVENT_COLUMNS = (*CHANGE_ORDER, "deleted")


def _distinct_values_by_group(
    vehicles: DataFrame, labels: list[str], groups: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return the distinct values of each named column group, computed in one pass over the vehicles.

    ``part`` is the first label in which an active vehicle has the value, or null if only deleted vehicles do.
    """
    columns = [column for group in groups.values() for column in group]
    group_name = F.coalesce(
        *[F.when(F.grouping(group[0]) == 0, name) for name, group in groups.items()]
    )
    # Use the label's position: Spark hash-aggregates min() on integers, but falls back to sorting for strings.
    first_position = F.min(
        F.when(
            ~F.col("deleted"), F.array_position(F.lit(labels), F.col(PART)).cast("int")
        )
    )
    values = vehicles.groupingSets(list(groups.values()), *columns).agg(
        F.get(F.lit(labels), first_position - 1).alias(PART), group_name.alias("group")
    )
    path = scratch_path(vehicles.sparkSession, "values")
    values.write.partitionBy("group").parquet(path)
    materialized = vehicles.sparkSession.read.schema(values.schema).parquet(path)
    return {
        name: materialized.filter(F.col("group") == name).select(*group, PART)
        for name, group in groups.items()
    }


class _IncrementalStarSchema:
    """A fact table with one row per vehicle, and its append-only dimensions."""

    def __init__(self, warehouse: Warehouse):
        self.facts = KeyedTable(
            warehouse, FACT, [VEHICLE_ID], CHANGE_ORDER, shown="NOT deleted"
        )
        self.members = {
            dimension: PartitionedTable(warehouse, dimension.table)
            for dimension in DIMENSIONS
        }
        self.days = warehouse.read_or_create(
            gold.DIM_DAY, calendar.days(warehouse.spark)
        )

    def admit(self, labels: list[str], vehicles: DataFrame) -> None:
        """Insert new dimension members from silver rows under their earliest ``part``, and validate foreign keys."""
        attributes = {dimension.key: dimension.attributes for dimension in DIMENSIONS}
        values_by_key = _distinct_values_by_group(
            vehicles, labels, {"date_key": [silver.CREATED_ON], **attributes}
        )

        def load_dimension(dimension: Dimension) -> None:
            table = self.members[dimension]
            values = values_by_key[dimension.key].dropna(subset=PART)
            incoming = values.select(dimension.key_column(), "*")
            if table.ledger.labels:
                new_members = incoming.join(table.read(), dimension.key, "left_anti")
                table.add_many(materialize(new_members.hint("rebalance"), "members"))
            else:
                table.add(START, dimension.members(values))
            expect_one_member_each(incoming, table.read(), dimension.key, FACT)

        date_keys = values_by_key["date_key"].select(gold.creation_date_key())
        check_date_keys = partial(
            expect_one_member_each, date_keys, self.days, "date_key", FACT
        )
        run_concurrently(
            vehicles.sparkSession,
            check_date_keys,
            *[partial(load_dimension, dimension) for dimension in DIMENSIONS]
        )

    def keyed(self, vehicles: DataFrame) -> DataFrame:
        """Build fact rows from silver rows whose dimension members have been loaded by ``admit``."""
        foreign_keys = [
            gold.creation_date_key(),
            *[dimension.key_column() for dimension in self.members],
        ]
        return vehicles.select("vin", VEHICLE_ID, *foreign_keys, *_CHANGE_EVENT_COLUMNS)

    def described(self) -> DataFrame:
        """Return the active vehicles joined to their dimension attributes."""
        is_active = ~F.col("deleted")
        enriched = self.facts.read().filter(is_active)
        # Including superseded rows still finds every skewed key and avoids deduplicating a second time.
        skewed_keys = heavy_values(
            self.facts.stored().filter(is_active),
            [dimension.key for dimension in self.members],
        )
        with cached(skewed_keys):
            for dimension, table in self.members.items():
                members, dim_skewed_keys = table.read().drop(
                    table.column
                ), skewed_keys.dropna(subset=dimension.key)
                enriched = lookup_join(
                    enriched,
                    members,
                    [dimension.key],
                    heavy_rows=0,
                    source=dim_skewed_keys,
                )
        return enriched.withColumn("last_change_id", F.col("change_id")).drop(
            *_CHANGE_EVENT_COLUMNS
        )


def _batch_labels_by_size(
    staged: PartitionedTable, labels: list[str], max_bytes: int
) -> list[list[str]]:
    """Split labels, in order, into batches of up to ``max_bytes`` on disk. An oversized load gets its own batch."""
    batches, remaining_bytes = [], 0
    for label in labels:
        size = folders.size(staged.spark, staged.folder(label))
        if not batches or size > remaining_bytes:
            batches.append([])
            remaining_bytes = max_bytes
        batches[-1].append(label)
        remaining_bytes -= size
    return batches


def load_incrementally(
    warehouse: Warehouse, export: DataFrame, changes: DataFrame
) -> DataFrame:
    """Initialize all layers from the export if needed, apply pending loads, and return the current fleet."""
    staged = partitioned_by_load_date(warehouse, CHANGES)
    vehicles = KeyedTable(
        warehouse, VEHICLES, [VEHICLE_ID], CHANGE_ORDER, shown="NOT deleted"
    )
    star = _IncrementalStarSchema(warehouse)

    def initialize() -> None:
        if not star.facts.ledger.labels:
            vehicles.start(
                silver.dated(
                    initial_events(warehouse.read_or_create(EXPORT, export), _FIELDS),
                    *_CHANGE_EVENT_COLUMNS
                )
            )
            fleet = vehicles.read()
            star.admit([START], fleet.withColumn(PART, F.lit(START)))
            star.facts.start(star.keyed(fleet))

    run_concurrently(warehouse.spark, initialize, partial(stage_loads, staged, changes))
    pending = sorted(set(staged.ledger.labels).difference(star.facts.merges))
    # Cap the batch size at about one bucket of data per task, regardless of the backlog.
    for labels in _batch_labels_by_size(
        staged, pending, vehicles.buckets * vehicles.bucket_bytes
    ):
        events = change_events(
            staged.read(labels).withColumn(PART, load_label()), [*_FIELDS, PART]
        )
        vehicles.merge_each(labels, silver.dated(events, *_CHANGE_EVENT_COLUMNS, PART))
        star.admit(labels, vehicles.stored(labels))
        for label in labels:
            star.facts.merge(label, star.keyed(vehicles.merged_in(label)))
    return star.described()
