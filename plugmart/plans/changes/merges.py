"""Incrementally loaded tables. Loads are idempotent: replaying one never changes the table."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmart.operators.dimensions import with_surrogate_keys
from plugmart.operators.joins import null_safe_join
from plugmart.operators.latest import without_copies
from plugmart.operators.quality import expect_unique
from plugmart.operators.skew import light_keys
from plugmart.parallel import run_concurrently
from plugmart.plans.changes.feed import (
    CHANGE_ORDER,
    START,
    Load,
    change_events,
    change_month,
    is_delete,
    load_label,
    find_new_loads,
    prepare_pending_loads,
    initial_events,
)
from plugmart.schemas import ADDRESS, RECORD_FIELDS, VEHICLE_ID
from plugmart.storage.keyed import PART, KeyedTable
from plugmart.storage.parts import CommitLog, PartitionedTable
from plugmart.storage.scratch import materialize
from plugmart.storage.warehouse import Warehouse

CURRENT_REGISTRATIONS = "silver.current_registration"
SERIAL_ADDRESSES = "gold.dim_address_serial"
FACT_CHANGE = "gold.fact_change"


def upsert_registrations(
    warehouse: Warehouse, export: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert each new load into the current registrations and return the non-deleted vehicles.

    Deleted vehicles are kept as tombstones so that a late-arriving, older change cannot restore them.
    """
    value_columns = [name for name in RECORD_FIELDS if name != VEHICLE_ID]
    table = KeyedTable(warehouse, CURRENT_REGISTRATIONS, [VEHICLE_ID], CHANGE_ORDER)
    new_loads, _ = run_concurrently(
        warehouse.spark,
        lambda: find_new_loads(changes, table.ledger),
        lambda: table.start(initial_events(export, value_columns), grouped=True),
    )
    if labels := [load.label for load in new_loads]:
        events = change_events(
            changes.withColumn(PART, load_label()), [*value_columns, PART]
        )
        table.merge_each(
            labels,
            events,
            light_keys(events.filter(F.col(PART).isin(labels)), [VEHICLE_ID]),
        )
    return (
        table.read()
        .filter(~F.col("deleted"))
        .select(*RECORD_FIELDS, F.col("change_id").alias("last_change_id"))
    )


def grow_addresses(
    warehouse: Warehouse, export: DataFrame, changes: DataFrame
) -> DataFrame:
    """Append each new load's unseen addresses with increasing surrogate keys. Existing rows are never rewritten.

    Each address's first load date is computed across all pending loads, so the dimension is joined only once.
    """
    dimension = PartitionedTable(warehouse, SERIAL_ADDRESSES)
    dimension.add(
        START, with_surrogate_keys(export.select(*ADDRESS).distinct(), "address_key")
    )
    pending_dates = [
        load.load_date for load in find_new_loads(changes, dimension.ledger)
    ]
    upserts = changes.filter(~is_delete() & F.col("load_date").isin(pending_dates))
    incoming_addresses = upserts.groupBy(*ADDRESS).agg(
        F.min("load_date").alias("load_date")
    )
    new_addresses = null_safe_join(
        incoming_addresses, dimension.read(), ADDRESS, "left_anti"
    )
    numbered_addresses = materialize(
        with_surrogate_keys(new_addresses, "serial", per=["load_date"]), "addresses"
    )
    max_key = dimension.read().agg(F.max("address_key")).first()[0] or 0
    new_partitions = {}
    for load_date, max_serial in sorted(
        numbered_addresses.groupBy("load_date").max("serial").collect()
    ):
        load_df = numbered_addresses.filter(F.col("load_date") == load_date)
        new_partitions[load_date.isoformat()] = load_df.select(
            (F.col("serial") + max_key).alias("address_key"), *ADDRESS
        )
        max_key += max_serial
    dimension.add_each(new_partitions)
    stored_df = dimension.read()
    run_concurrently(
        warehouse.spark,
        lambda: expect_unique(stored_df, ADDRESS, SERIAL_ADDRESSES),
        lambda: expect_unique(stored_df, ["address_key"], SERIAL_ADDRESSES),
    )
    return stored_df.select(
        "address_key",
        *ADDRESS,
        F.nullif("part", F.lit(START)).cast("date").alias("first_load"),
    )


def backfill_change_fact(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Append each new load to the change fact table and return statistics per load and month.

    The table is partitioned by month, then by load date. Late-arriving rows therefore add a partition
    to an existing month without rewriting its older rows or any other month.
    """
    path = warehouse.path(FACT_CHANGE)

    def write_load(load: Load) -> None:
        writer = without_copies(load.rows, "change_id").write.partitionBy(
            "month", "load_date"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )

    commit_log = CommitLog(warehouse.spark, path)
    facts = changes.withColumn("month", change_month())
    commit_log.write_each(
        {
            load.label: partial(write_load, load)
            for load in prepare_pending_loads(facts, commit_log)
        }
    )
    stored_df = (
        warehouse.adopt(FACT_CHANGE, facts.schema, ["month", "load_date"])
        if commit_log.labels
        else facts
    )
    running_total = F.sum("added").over(
        Window.partitionBy("month").orderBy("load_date")
    )
    return (
        stored_df.groupBy("load_date", "month")
        .agg(F.count("*").alias("added"), F.min("changed_at").alias("oldest"))
        .select(
            "load_date",
            "month",
            "added",
            running_total.alias("stored_rows"),
            (running_total > F.col("added")).alias("reopened"),
            F.datediff("load_date", F.to_date("oldest")).alias("max_delay_days"),
        )
    )
