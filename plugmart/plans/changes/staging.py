"""Three kinds of staging area: transient (one load at a time), persistent (full history) and mixed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.operators.latest import latest, without_copies
from plugmart.operators.quality import expect_count
from plugmart.parallel import started
from plugmart.plans.changes.feed import (
    CHANGE_ORDER,
    Load,
    is_delete,
    find_new_loads,
    prepare_pending_loads,
)
from plugmart.schemas import VEHICLE_ID
from plugmart.sources.literals import create_small_dataframe
from plugmart.storage.parts import PartitionedTable
from plugmart.storage.warehouse import Warehouse

TRANSIENT = "bronze.changes_transient"
AUDIT = "bronze.changes_audit"
PERSISTENT = "bronze.changes_staged"
MIXED = "bronze.changes_mixed"


def partitioned_by_load_date(warehouse: Warehouse, table_name: str) -> PartitionedTable:
    """Return a table partitioned by ``load_date``."""
    return PartitionedTable(warehouse, table_name, "load_date", "date")


def _compute_audit_metrics(staged_df: DataFrame) -> DataFrame:
    return staged_df.groupBy("load_date").agg(
        F.count("*").alias("staged_rows"),
        F.count_distinct("change_id").alias("changes"),
        F.count_distinct(F.when(is_delete(), F.col("change_id"))).alias("deletes"),
        F.count_distinct(VEHICLE_ID).alias("vehicles"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )


def _stage_and_audit_load(warehouse: Warehouse, load: Load) -> DataFrame:
    """Overwrite the staging table with the load, validate the stored row count and return its audit row."""
    audit_df = _compute_audit_metrics(warehouse.overwrite(TRANSIENT, load.rows))
    audit_rows = audit_df.collect()
    expect_count(
        sum(row.staged_rows for row in audit_rows),
        load.row_count,
        f"{TRANSIENT} for {load.label}",
    )
    return create_small_dataframe(
        warehouse.spark, audit_rows, audit_df.schema.toNullable().toDDL()
    )


def stage_transient(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Overwrite the staging table with each new load in turn and return the audit rows for all loads so far.

    Each audit row is written while the next load is being staged.
    """
    audit_table = partitioned_by_load_date(warehouse, AUDIT)
    loads = prepare_pending_loads(changes, audit_table.ledger)
    with started(
        warehouse.spark,
        [partial(_stage_and_audit_load, warehouse, load) for load in loads],
        at_once=1,
    ) as futures:
        for load, future in zip(loads, futures):
            audit_table.add(load.label, future.result())
    return audit_table.read_as(_compute_audit_metrics(changes).schema)


def persistent_staging(warehouse: Warehouse) -> PartitionedTable:
    """Return the staging table that retains every load, partitioned by ``load_date``."""
    return partitioned_by_load_date(warehouse, PERSISTENT)


def stage_loads(staging: PartitionedTable, changes: DataFrame) -> None:
    """Deduplicate and append each new load. Committed loads are skipped, so rerun to resume after a failure."""
    loads = prepare_pending_loads(changes, staging.ledger)
    staging.add_each(
        {load.label: without_copies(load.rows, "change_id") for load in loads}
    )


def stage_persistent(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Append new loads to the persistent staging table and return all staged changes."""
    staging = persistent_staging(warehouse)
    stage_loads(staging, changes)
    return staging.read_as(changes.schema)


def stage_mixed(
    warehouse: Warehouse, changes: DataFrame, recent_loads: int = 3
) -> DataFrame:
    """Append new loads to the mixed staging table and return it with each row's ``tier``.

    All but the most recent loads are compacted to the latest change per vehicle. This discards history, so the
    table is separate from the persistent one. Compaction only runs when a load has left the retention window.
    """
    staging = partitioned_by_load_date(warehouse, MIXED)
    if find_new_loads(changes, staging.ledger):
        staging.add_many(changes, partial(without_copies, key="change_id"))
    labels = sorted(staging.ledger.labels)
    labels_to_compact = sorted(
        {*labels[: max(len(labels) - recent_loads, 0)], *staging.rewritten}
    )
    if labels_to_compact != staging.rewritten:
        staging.rewrite(
            labels_to_compact,
            lambda df: latest(df.dropna(subset=VEHICLE_ID), [VEHICLE_ID], CHANGE_ORDER),
        )
    tier = F.when(
        F.col("load_date").cast("string").isin(labels_to_compact), "compacted"
    ).otherwise("recent")
    return staging.read_as(changes.schema).withColumn("tier", tier)
