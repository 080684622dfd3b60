"""Fleet and sales reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from plugmart.functions.dates import epoch_date
from plugmart.operators.reshape import month_matrix
from plugmart.plans.reports import fleet, geography, sales, timeline
from plugmart.schemas import MAKE_MODEL
from plugmart.sources import tables
from plugmart.storage.csv_files import export_csv
from plugmart.storage.warehouse import Warehouse


def fleet_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations, vehicles and models per city, county and state, with a grand total."""
    return fleet.geography_rollup(tables.registrations(spark, data_dir))


def eligibility_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every combination of vehicle type, clean fuel eligibility and model year."""
    return fleet.eligibility_subtotals(tables.registrations(spark, data_dir))


def top_models_per_county(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """List the most registered models in each county."""
    return fleet.top_models(tables.registrations(spark, data_dir), places)


def make_share_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each make's share of the fleet across consecutive model years."""
    return fleet.make_shares(tables.registrations(spark, data_dir))


def range_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution statistics for electric range and list price per make and vehicle type."""
    return fleet.range_and_price(tables.registrations(spark, data_dir))


def utility_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registrations that each electric utility serves as first or second supplier."""
    return fleet.utility_totals(tables.registrations(spark, data_dir))


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series of new registrations per state."""
    return timeline.daily_series(tables.registrations(spark, data_dir))


def weekly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new registrations per week and vehicle type, using the warehouse's week dimension."""
    return timeline.weekly_series(tables.registrations(spark, data_dir))


def iso_weekly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new registrations by ISO year and week, so that no week mixes the start and end of the same year."""
    return timeline.iso_weekly_series(tables.registrations(spark, data_dir))


def registration_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new registrations as CSV, pivoted by month and partitioned by year."""
    matrix_df = month_matrix(
        tables.registrations(spark, data_dir), MAKE_MODEL, epoch_date("created_at")
    )
    return export_csv(
        Warehouse.of(spark), timeline.MONTH_SHEETS, matrix_df, partition_by=["year"]
    )


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly sales and year-over-year growth."""
    return sales.model_growth(tables.sales(spark, data_dir))


def quarterly_make_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank makes by units sold in each quarter."""
    return sales.rank_makes(tables.sales(spark, data_dir))


def sales_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months for which an outlet's sales data is missing while it was selling the model."""
    return sales.find_reporting_gaps(tables.sales(spark, data_dir))


def sales_versus_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the units sold in each year with the registrations for that model year."""
    return sales.compare_sales_to_registrations(
        tables.sales(spark, data_dir), tables.registrations(spark, data_dir)
    )


def location_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registrations on a quarter-degree grid."""
    return geography.grid_density(tables.registrations(spark, data_dir))


def vehicles_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Score each known location as a charging site by the number of registrations within ``radius_km``."""
    return geography.site_ratings(tables.registrations(spark, data_dir), radius_km)
