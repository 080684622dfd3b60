"""Layer load jobs. Each writes its tables to the session's warehouse and returns the stored data."""

from pyspark.sql import DataFrame, SparkSession

from plugmart.functions.dates import epoch_date
from plugmart.functions.months import ENGLISH_LABEL
from plugmart.operators import calendar
from plugmart.operators.dimensions import Dimension
from plugmart.operators.reshape import melt_months
from plugmart.plans.layers import bronze, calendars, gold, silver
from plugmart.plans.layers.loads import (
    LoadOptions,
    load_mart,
    load_warehouse,
    resume_registration_layers,
)
from plugmart.plans.layers.publish import publish
from plugmart.schemas import MAKE_MODEL, SALES_SERIES, VEHICLE_ID
from plugmart.sources import exports, tables
from plugmart.storage.database import Database
from plugmart.storage.warehouse import Warehouse


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold from the export documents and sales files in one run."""
    inputs = tables.exports(spark, data_dir), tables.sales_files(spark, data_dir)
    return load_warehouse(
        spark, LoadOptions(*inputs, warehouse_root=Warehouse.of(spark).root)
    )


def registration_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the export documents, then aggregate registrations by month, county and make."""
    return load_mart(Warehouse.of(spark), tables.exports(spark, data_dir))


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the registration load through all layers, reusing tables completed by an interrupted run."""
    return resume_registration_layers(
        spark, Warehouse.of(spark).root, tables.registrations(spark, data_dir)
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw, typed and dimensional registration tables to a relational database."""
    return publish(Database.of(spark), tables.registrations(spark, data_dir))


def bronze_registration_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export documents' records by position into 28 string columns."""
    return bronze.load_registrations(
        Warehouse.of(spark), tables.exports(spark, data_dir)
    )


def bronze_load_by_field_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records by field name, using each document's column list to tolerate schema drift."""
    return bronze.load_registrations(
        Warehouse.of(spark), tables.exports(spark, data_dir), by_name=True
    )


def column_metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents' nested column metadata and store it as a data dictionary."""
    return Warehouse.of(spark).overwrite(
        bronze.COLUMNS, exports.build_data_dictionary(tables.exports(spark, data_dir))
    )


def dataset_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the column metadata of the other registration datasets as a flat data dictionary."""
    dictionary_df = exports.flatten_descriptions(
        tables.dataset_columns(spark, data_dir), "dataset_id"
    )
    return Warehouse.of(spark).overwrite(bronze.DATASET_COLUMNS, dictionary_df)


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the wide sales files as strings in long format, parsing each file with its own header."""
    return bronze.load_sales(Warehouse.of(spark), tables.sales_files(spark, data_dir))


def sales_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sales sheets' month columns into rows with standardized English month labels."""
    unpivoted_df = melt_months(
        tables.sales(spark, data_dir), [*SALES_SERIES, "logo"], "sales", ENGLISH_LABEL
    )
    return unpivoted_df.withColumnRenamed("month", "date")


def silver_registration_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed registrations into silver, splitting the utility list and dropping system fields."""
    return silver.load_registrations(
        Warehouse.of(spark), tables.registrations(spark, data_dir)
    ).drop(silver.CREATED_ON)


def silver_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales files into bronze, then load typed rows into silver, ready to join to a month dimension."""
    warehouse = Warehouse.of(spark)
    return silver.load_sales(
        warehouse, bronze.load_sales(warehouse, tables.sales_files(spark, data_dir))
    )


def _read_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.registrations(spark, data_dir).select(
        epoch_date("created_at").alias("date")
    )


def calendar_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored day table to cover every registration date."""
    return calendars.extend_days(
        Warehouse.of(spark), _read_registration_dates(spark, data_dir)
    )


def dim_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the day dimension, extending the calendar to cover every registration date."""
    warehouse = Warehouse.of(spark)
    return gold.load_days(
        warehouse,
        calendars.ensure_calendar_coverage(
            warehouse, _read_registration_dates(spark, data_dir)
        ),
    )


def dim_week_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the week dimension, extending the calendar to cover every registration date."""
    warehouse = Warehouse.of(spark)
    return gold.load_weeks(
        warehouse,
        calendars.ensure_calendar_coverage(
            warehouse, _read_registration_dates(spark, data_dir)
        ),
    )


def dim_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the month dimension, extending the calendar to cover every registration date."""
    warehouse = Warehouse.of(spark)
    return gold.load_months(
        warehouse,
        calendars.ensure_calendar_coverage(
            warehouse, _read_registration_dates(spark, data_dir)
        ),
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return gold.load_dimension(
        Warehouse.of(spark),
        dimension,
        silver.typed(tables.registrations(spark, data_dir)),
    )


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension: distinct addresses with their districts and coordinates."""
    return _load_dimension(spark, data_dir, gold.DIM_LOCATION).drop(
        gold.DIM_LOCATION.key
    )


def dim_address_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the address dimension: distinct combinations of county, city, state and postal code."""
    return _load_dimension(spark, data_dir, gold.DIM_ADDRESS).drop(gold.DIM_ADDRESS.key)


def dim_car_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the car dimension: distinct combinations of individual vehicle and specification."""
    return _load_dimension(spark, data_dir, gold.DIM_CAR).drop(gold.DIM_CAR.key)


def dim_make_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension of distinct make and model pairs."""
    return _load_dimension(spark, data_dir, gold.DIM_MAKE_MODEL).drop(
        gold.DIM_MAKE_MODEL.key
    )


def dim_car_spec_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension of distinct car specifications with deterministic surrogate keys."""
    return _load_dimension(spark, data_dir, gold.DIM_CAR_SPEC)


def fact_registration_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registration star schema and return the facts enriched with dimension attributes."""
    warehouse = Warehouse.of(spark)
    # Reuse an existing day dimension, since it may have been extended beyond the default calendar range.
    days_df = warehouse.read_or_create(gold.DIM_DAY, calendar.days(spark))
    fact_df = gold.load_registration_star(
        warehouse, silver.dated(tables.registrations(spark, data_dir)), days_df
    )
    keys_df = fact_df.select(
        "vin", VEHICLE_ID, "date_key", gold.DIM_LOCATION.key, gold.DIM_CAR_SPEC.key
    )
    return gold.with_dimension_attributes(
        warehouse, keys_df, [gold.DIM_LOCATION, gold.DIM_CAR_SPEC]
    )


def fact_monthly_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales star schema: units sold per model and month."""
    star_df = gold.load_sales_star(Warehouse.of(spark), tables.sales(spark, data_dir))
    return star_df.select(
        "model_key",
        *MAKE_MODEL,
        "date_key",
        "year",
        "quarter",
        "month_name",
        "units",
        "cells"
    )


def utility_bridge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bridge table linking each record to all its utilities, including those silver has no column for."""
    bridge_df = gold.build_utility_bridge(tables.registrations(spark, data_dir))
    return Warehouse.of(spark).overwrite(gold.BRIDGE_UTILITY, bridge_df)
