"""Snapshot-based change data capture: diff two full exports to cover periods without a change feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugmart.operators.dimensions import with_surrogate_keys
from plugmart.plans.changes.feed import vehicles
from plugmart.plans.changes.staging import partitioned_by_load_date
from plugmart.schemas import (
    BUSINESS_FIELDS,
    CHANGES,
    RECORD_FIELDS,
    SYSTEM_FIELDS,
    VEHICLE_ID,
)
from plugmart.storage.warehouse import Warehouse

FIRST_EXPORT = "bronze.first_export"
DERIVED_CHANGES = "bronze.export_changes"

_COMPARED_FIELDS = [name for name in BUSINESS_FIELDS if name != VEHICLE_ID]

# A derived change ID holds the epoch day in its high bits and a sequence number in this many low bits.
_SERIAL_BITS = 40


def join_snapshots(
    prior: DataFrame, current: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Full outer join two exports on vehicle ID, nesting fields in ``prior`` and ``current`` (null if absent)."""
    prior_vehicles, current_vehicles = (
        vehicles(export, fields).select(VEHICLE_ID, F.struct(*fields).alias(side))
        for export, side in ((prior, "prior"), (current, "current"))
    )
    return prior_vehicles.join(current_vehicles, VEHICLE_ID, "full")


def diff_snapshots(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the added, removed and changed vehicles, listing the fields that differ for changed ones."""
    changed_fields = [
        F.when(~F.col(f"prior.{name}").eqNullSafe(F.col(f"current.{name}")), name)
        for name in _COMPARED_FIELDS
    ]
    status = (
        F.when(F.col("prior").isNull(), "added")
        .when(F.col("current").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_snapshots(prior, current, ["sid", *_COMPARED_FIELDS])
        .select(
            VEHICLE_ID,
            status.alias("status"),
            F.when(status == "changed", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            F.col("prior.sid").alias("prior_sid"),
            F.col("current.sid").alias("current_sid"),
        )
        .filter(~F.col("changed_fields").eqNullSafe(""))
    )


def derive_change_feed(
    prior: DataFrame, current: DataFrame, export_date: date
) -> DataFrame:
    """Return the inserts, updates and deletes between two exports as a single change feed load.

    All changes are timestamped at the start of ``export_date``. Change IDs encode that date, so loads from
    successive exports can share a feed. Deletes retain the system fields and the vehicle ID.
    """
    op = (
        F.when(F.col("prior").isNull(), "insert")
        .when(F.col("current").isNull(), "delete")
        .otherwise("update")
    )
    snapshots = [
        export.withColumn("business", F.struct(*_COMPARED_FIELDS))
        for export in (prior, current)
    ]
    changes = (
        join_snapshots(*snapshots, [*SYSTEM_FIELDS, "business"])
        .filter("not prior.business <=> current.business")
        .withColumn("last_seen", F.coalesce("current", "prior").dropFields("business"))
        .select(VEHICLE_ID, op.alias("op"), "last_seen.*", "current.business.*")
    )
    load_date = F.lit(export_date)
    return with_surrogate_keys(changes, "serial").select(
        (
            F.shiftleft(F.unix_date(load_date).cast("long"), _SERIAL_BITS)
            + F.col("serial")
        ).alias("change_id"),
        load_date.alias("load_date"),
        load_date.cast("timestamp_ntz").alias("changed_at"),
        "op",
        *RECORD_FIELDS,
    )


def extend_feed(
    warehouse: Warehouse, prior: DataFrame, current: DataFrame, export_date: date
) -> DataFrame:
    """Append the changes between two exports unless that date is already loaded, and return the full feed.

    Exports must be passed in date order, each with its predecessor. The first is stored as the initial snapshot.
    """
    feed = partitioned_by_load_date(warehouse, DERIVED_CHANGES)
    label = export_date.isoformat()
    if label not in feed.ledger and label < max(feed.ledger.labels, default=label):
        raise ValueError(
            f"The feed already goes up to {max(feed.ledger.labels)}, so it cannot take {label}."
        )
    warehouse.read_or_create(FIRST_EXPORT, prior)
    feed.add(label, derive_change_feed(prior, current, export_date))
    return feed.read_as(StructType.fromDDL(CHANGES))


def read_stored_feed(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the initial snapshot stored by ``extend_feed`` and all subsequent changes."""
    if not warehouse.finished_at(FIRST_EXPORT):
        raise LookupError(f"No feed has been derived from exports in {warehouse.root}.")
    return warehouse.read(FIRST_EXPORT), partitioned_by_load_date(
        warehouse, DERIVED_CHANGES
    ).read_as(StructType.fromDDL(CHANGES))


def compute_fleet_growth(
    prior: DataFrame, current: DataFrame, area: Sequence[str]
) -> DataFrame:
    """Count vehicles per area in both exports, breaking the difference down into additions, removals and moves."""
    stacked_df = join_snapshots(prior, current, area).selectExpr(
        "stack(2, false, prior, current, true, current, prior) as (is_current, here, other)"
    )
    is_current = F.col("is_current")
    is_unmatched = F.col("other").isNull()
    has_moved = F.col("other") != F.col("here")
    return (
        stacked_df.filter(F.col("here").isNotNull())
        .groupBy(*[F.col(f"here.{name}").alias(name) for name in area])
        .agg(
            F.count_if(~is_current).alias("prior_vehicles"),
            F.count_if(is_current).alias("current_vehicles"),
            F.count_if(is_current & is_unmatched).alias("added"),
            F.count_if(is_current & has_moved).alias("moved_in"),
            F.count_if(~is_current & is_unmatched).alias("removed"),
            F.count_if(~is_current & has_moved).alias("moved_out"),
        )
    )
