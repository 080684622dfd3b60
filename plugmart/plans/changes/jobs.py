"""Change feed jobs. Jobs that write tables resume from the state of the session's warehouse.

Where a job takes ``source``, ``feed`` applies the delivered feed on top of the latest export, and ``exports`` applies
the feed written to the warehouse by ``export_change_feed`` on top of the first export.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from plugmart.plans.changes import (
    counts,
    history,
    incremental,
    merges,
    restatements,
    snapshots,
    staging,
)
from plugmart.schemas import ADDRESS, MAKE_MODEL, VEHICLE_ID
from plugmart.sources import tables
from plugmart.storage.warehouse import Warehouse


def _read_export_and_changes(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> tuple[DataFrame, DataFrame]:
    if source == "exports":
        return snapshots.read_stored_feed(Warehouse.of(spark))
    if source != "feed":
        raise ValueError(
            f"The source of changes is 'feed' or 'exports', not {source!r}."
        )
    return tables.registrations(spark, data_dir), tables.changes(spark, data_dir)


def _read_prior_and_current_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.prior_registrations(spark, data_dir), tables.registrations(
        spark, data_dir
    )


def transient_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a transient staging table with each load, keeping one audit row per load."""
    return staging.stage_transient(Warehouse.of(spark), tables.changes(spark, data_dir))


def persistent_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new load exactly once to a staging table that keeps all history."""
    return staging.stage_persistent(
        Warehouse.of(spark), tables.changes(spark, data_dir)
    )


def staging_compaction(
    spark: SparkSession, data_dir: str, recent_loads: int = 3
) -> DataFrame:
    """Stage all loads in a dedicated table, then compact the older ones to each vehicle's latest change."""
    staged = staging.stage_mixed(
        Warehouse.of(spark), tables.changes(spark, data_dir), recent_loads
    )
    return staged.select(
        "change_id", "load_date", "changed_at", "op", VEHICLE_ID, "tier"
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> DataFrame:
    """Apply each new load to bronze, silver and the current fleet's star schema, without a full reload."""
    return incremental.load_incrementally(
        Warehouse.of(spark), *_read_export_and_changes(spark, data_dir, source)
    )


def registration_upsert(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> DataFrame:
    """Upsert the monthly loads into the current registrations, handling late-arriving and duplicate changes."""
    return merges.upsert_registrations(
        Warehouse.of(spark), *_read_export_and_changes(spark, data_dir, source)
    )


def fleet_summary_refresh(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> DataFrame:
    """Incrementally refresh the vehicle counts per make from each load's net changes."""
    return counts.refresh_make_summary(
        Warehouse.of(spark), *_read_export_and_changes(spark, data_dir, source)
    )


def dim_address_incremental(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> DataFrame:
    """Incrementally load the address dimension, keeping existing surrogate keys stable."""
    return merges.grow_addresses(
        Warehouse.of(spark), *_read_export_and_changes(spark, data_dir, source)
    )


def late_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write changes partitioned by event month, backfilling only months with late-arriving rows."""
    return merges.backfill_change_fact(
        Warehouse.of(spark), tables.changes(spark, data_dir)
    )


def sales_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge restated sales figures into the long-format sales table. The latest file takes precedence."""
    inputs = tables.sales(spark, data_dir), tables.sales_files(spark, data_dir)
    return restatements.restate_sales(Warehouse.of(spark), *inputs)


def fact_restated_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files into a gold fact at outlet, model and month grain, alongside the original figures."""
    inputs = tables.sales(spark, data_dir), tables.sales_files(spark, data_dir)
    return restatements.load_restated_star(Warehouse.of(spark), *inputs)


def registration_history(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> DataFrame:
    """Write each vehicle's address history with validity periods (SCD Type 2)."""
    versions = history.address_history(
        *_read_export_and_changes(spark, data_dir, source)
    )
    return Warehouse.of(spark).overwrite(history.ADDRESS_HISTORY, versions)


def vehicle_lifecycle_load(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> DataFrame:
    """Write one row per vehicle ever registered, with its lifecycle milestones: entry, moves and retirement."""
    lifecycles = history.build_lifecycles(
        *_read_export_and_changes(spark, data_dir, source)
    )
    return Warehouse.of(spark).overwrite(history.LIFECYCLES, lifecycles)


def registrations_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 1, 1),
    known_after: date = date(2025, 2, 1),
) -> DataFrame:
    """Reconstruct the registrations just before ``moment``, using only loads on or before ``known_after``."""
    fields = ["sid", "vin", *MAKE_MODEL, *ADDRESS, "electric_range"]
    return history.fleet_as_of(
        *_read_export_and_changes(spark, data_dir), moment, known_after, fields
    )


def month_end_fleet(
    spark: SparkSession, data_dir: str, source: str = "feed"
) -> DataFrame:
    """Write month-end counts of active vehicles per county, partitioned by month."""
    county_snapshots = history.build_county_snapshots(
        *_read_export_and_changes(spark, data_dir, source)
    ).hint("rebalance", "month_end")
    return Warehouse.of(spark).overwrite(
        history.FLEET_SNAPSHOTS, county_snapshots, partition_by=["month_end"]
    )


def county_moves(spark: SparkSession, data_dir: str, source: str = "feed") -> DataFrame:
    """Count the vehicles that moved from one county to another."""
    return history.moves_between_counties(
        *_read_export_and_changes(spark, data_dir, source)
    )


def export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the changes between two full exports."""
    return snapshots.diff_snapshots(*_read_prior_and_current_exports(spark, data_dir))


def export_change_feed(
    spark: SparkSession, data_dir: str, exported_on: date = date(2024, 7, 1)
) -> DataFrame:
    """Append the diff of two full exports to a stored change feed, for sources without native CDC."""
    return snapshots.extend_feed(
        Warehouse.of(spark),
        *_read_prior_and_current_exports(spark, data_dir),
        exported_on,
    )


def district_fleet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each legislative district's growth between two exports into new, retired and moved vehicles."""
    return snapshots.compute_fleet_growth(
        *_read_prior_and_current_exports(spark, data_dir),
        area=["state", "legislative_district"],
    )
