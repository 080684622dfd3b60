"""Change data capture (CDC) semantics shared by all change feed jobs.

A vehicle is identified by a non-null vehicle ID. Its initial state is its latest record in the full export.
Changes apply in event-time order, regardless of load date: a delete removes the vehicle, and any other change
upserts its whole row. Rows with the same ``change_id`` are exact duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.operators.latest import latest
from plugmart.operators.quality import QualityError
from plugmart.schemas import VEHICLE_ID
from plugmart.storage.parts import CommitLog
from plugmart.storage.scratch import scratch_path

RECORD_ORDER = ("updated_at", "sid")
CHANGE_ORDER = ("changed_at", "change_id")

# Label of the initial partition, loaded from the full export before any incremental loads.
START = "start"

# Rewriting the feed partitioned by load and reading it back costs about this many full scans.
_PASSES_PER_COPY = 4


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return F.col("op") == "delete"


def change_month() -> Column:
    """Truncate ``changed_at`` to the first day of its month."""
    return F.trunc(F.to_date("changed_at"), "month")


def vehicles(export: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each vehicle's ID and the given fields from its latest record in a full export."""
    required_cols = dict.fromkeys([VEHICLE_ID, *fields, *RECORD_ORDER])
    records = export.filter(F.col(VEHICLE_ID).isNotNull()).select(*required_cols)
    return latest(records, [VEHICLE_ID], RECORD_ORDER).select(VEHICLE_ID, *fields)


def initial_events(export: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the export's vehicles in the ``change_events`` schema. Their null timestamps sort before any change."""
    return vehicles(export, fields).selectExpr(
        "*",
        "cast(null as timestamp_ntz) as changed_at",
        "cast(null as bigint) as change_id",
        "false as deleted",
    )


def change_events(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the ID, fields, ordering columns and ``deleted`` flag of changes with a vehicle ID, keeping duplicates."""
    valid_changes = changes.filter(F.col(VEHICLE_ID).isNotNull())
    return valid_changes.select(
        VEHICLE_ID, *fields, *CHANGE_ORDER, is_delete().alias("deleted")
    )


@dataclass(frozen=True)
class Load:
    """The rows that arrived on one ``load_date``."""

    load_date: date
    row_count: int
    rows: DataFrame

    @property
    def label(self) -> str:
        return self.load_date.isoformat()


def load_label() -> Column:
    """Return a change's load label: its ``load_date`` as a string."""
    return F.col("load_date").cast("string")


def find_new_loads(changes: DataFrame, commit_log: CommitLog) -> list[Load]:
    """Return the loads of a stored feed that are not yet committed, in date order.

    Each load is processed in full, exactly once. Changes added to a committed load would be silently lost, so they
    raise ``QualityError``. Duplicates of existing changes do not.
    """
    counts = (
        changes.groupBy("load_date")
        .agg(F.count("*"), F.count_distinct("change_id"))
        .collect()
    )
    committed_counts, loads = commit_log.sizes(), []
    for load_date, row_count, distinct_count in sorted(counts):
        load = Load(
            load_date, row_count, changes.filter(F.col("load_date") == load_date)
        )
        if distinct_count > committed_counts.get(load.label, distinct_count):
            raise QualityError(
                f"The load of {load.label} was finished with {committed_counts[load.label]} changes and now has {distinct_count}."
                " Deliver the new ones under a later load_date."
            )
        if load.label not in commit_log:
            commit_log.note_size(load.label, distinct_count)
            loads.append(load)
    return loads


def prepare_pending_loads(changes: DataFrame, commit_log: CommitLog) -> list[Load]:
    """Return the loads from ``find_new_loads``, prepared for a job that reads each separately.

    A feed is usually stored in arrival order, so file statistics let each scan skip the other loads. If its files
    mix many loads, it is first rewritten partitioned by ``load_date`` to avoid a full scan per load.
    """
    spark = changes.sparkSession
    loads = find_new_loads(changes, commit_log)
    if len(loads) <= _PASSES_PER_COPY:
        return loads
    pending = changes.filter(
        F.col("load_date").isin([load.load_date for load in loads])
    )
    loads_per_split = (
        pending.select("load_date", F.spark_partition_id().alias("split"))
        .distinct()
        .groupBy("split")
        .count()
    )
    if loads_per_split.agg(F.avg("count")).first()[0] <= _PASSES_PER_COPY:
        return loads
    path = scratch_path(spark, "loads")
    pending.write.partitionBy("load_date").parquet(path)
    partitioned = (
        spark.read.schema(changes.schema).parquet(path).select(*changes.columns)
    )
    return [
        replace(load, rows=partitioned.filter(F.col("load_date") == load.load_date))
        for load in loads
    ]
