"""Approximate aggregation jobs."""

from pyspark.sql import DataFrame, SparkSession

from plugmart.plans.changes.feed import is_delete
from plugmart.plans.estimates import sketches
from plugmart.sources import tables
from plugmart.storage.warehouse import Warehouse


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-time distinct vehicle count per county and state from stored sketches."""
    sources = {
        "ev_registration_prior": tables.prior_registrations(spark, data_dir),
        "ev_registration": tables.registrations(spark, data_dir),
        "registration_changes": tables.changes(spark, data_dir).filter(~is_delete()),
    }
    stored_sketches = Warehouse.of(spark).overwrite(
        sketches.VEHICLE_SKETCHES, sketches.sketch_vehicles(sources)
    )
    return sketches.estimate_distinct_vehicles(stored_sketches)


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of electric range per state and vehicle type."""
    return sketches.estimate_range_quantiles(tables.registrations(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.004
) -> DataFrame:
    """Find the heavy hitters among the registrations' VIN prefixes, postal codes and census tracts."""
    columns = ["vin", "postal_code", "census_tract_2020"]
    return sketches.heavy_values(tables.registrations(spark, data_dir), columns, share)
