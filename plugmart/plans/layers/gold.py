"""Gold layer star schema: dimensions, fact tables, the monthly mart, and the utility bridge table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.dates import date_key
from plugmart.functions.text import utility_names
from plugmart.operators import calendar
from plugmart.operators.dimensions import Dimension
from plugmart.operators.joins import lookup_join
from plugmart.operators.quality import expect_count, expect_members, expect_unique
from plugmart.operators.reshape import month_columns, monthly_totals
from plugmart.parallel import run_concurrently
from plugmart.plans.layers import silver
from plugmart.plans.layers.calendars import MONTH_COLUMNS, WEEK_COLUMNS
from plugmart.schemas import (
    ADDRESS,
    COUNTY,
    ELIGIBILITY,
    MAKE_MODEL,
    VEHICLE_ID,
    VEHICLE_TYPE,
)
from plugmart.storage.scratch import materialize
from plugmart.storage.warehouse import Warehouse

_CAR_SPEC_COLUMNS = (
    *MAKE_MODEL,
    "model_year",
    VEHICLE_TYPE,
    ELIGIBILITY,
    "electric_range",
    "base_msrp",
)
_LOCATION_COLUMNS = (
    *ADDRESS,
    "counties",
    "congressional_districts",
    "legislative_district",
    "vehicle_location",
)

DIM_ADDRESS = Dimension("gold.dim_address", "address_key", ADDRESS)
DIM_LOCATION = Dimension("gold.dim_location", "location_key", _LOCATION_COLUMNS)
DIM_MAKE_MODEL = Dimension("gold.dim_make_model", "model_key", MAKE_MODEL)
DIM_SALES_MODEL = Dimension("gold.dim_sales_model", "model_key", MAKE_MODEL)
DIM_CAR_SPEC = Dimension("gold.dim_car_spec", "car_key", _CAR_SPEC_COLUMNS)
DIM_CAR = Dimension(
    "gold.dim_car", "vehicle_key", (*_CAR_SPEC_COLUMNS, "vin", VEHICLE_ID)
)

DIM_DAY = "gold.dim_day"
DIM_WEEK = "gold.dim_week"
DIM_MONTH = "gold.dim_month"
DIM_SALES_MONTH = "gold.dim_sales_month"
FACT_REGISTRATION = "gold.fact_registration"
FACT_MONTHLY_SALES = "gold.fact_monthly_sales"
MART_REGISTRATIONS = "gold.mart_monthly_registrations"
BRIDGE_UTILITY = "gold.bridge_utility"


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, source_df: DataFrame
) -> DataFrame:
    """Overwrite the dimension with the distinct members in ``source_df`` and validate key uniqueness.

    Keys are derived deterministically from the attributes, so unique keys also imply unique attributes.
    """
    dim_df = warehouse.overwrite(dimension.table, dimension.members(source_df))
    expect_unique(dim_df, [dimension.key], dimension.table)
    return dim_df


def _load_dates(warehouse: Warehouse, table: str, dates_df: DataFrame) -> DataFrame:
    dim_df = warehouse.overwrite(table, dates_df)
    expect_unique(dim_df, ["date_key"], table)
    return dim_df


def load_days(warehouse: Warehouse, days_df: DataFrame) -> DataFrame:
    """Overwrite the day dimension and validate key uniqueness."""
    return _load_dates(warehouse, DIM_DAY, days_df)


def load_weeks(warehouse: Warehouse, days_df: DataFrame) -> DataFrame:
    """Overwrite the week dimension with the weeks in ``days_df`` and validate key uniqueness."""
    return _load_dates(
        warehouse,
        DIM_WEEK,
        calendar.build_week_dimension(days_df).select(*WEEK_COLUMNS),
    )


def _build_month_rows(month_starts_df: DataFrame) -> DataFrame:
    return calendar.with_date_attributes(
        month_starts_df.toDF("date").distinct()
    ).select(*MONTH_COLUMNS)


def load_months(warehouse: Warehouse, days_df: DataFrame) -> DataFrame:
    """Overwrite the month dimension with every month that overlaps ``days_df`` and validate key uniqueness."""
    return _load_dates(
        warehouse, DIM_MONTH, _build_month_rows(days_df.select("first_day_of_month"))
    )


def _extend_conformed_dimension(
    warehouse: Warehouse, table: str, key: str, members: DataFrame
) -> DataFrame:
    """Insert missing members into a conformed dimension and validate key uniqueness."""
    if warehouse.finished_at(table):
        new_df = materialize(
            members.join(warehouse.read(table), key, "left_anti").to(members.schema),
            "members",
        )
        dim_df = (
            warehouse.adopt(table, members.schema)
            if new_df.isEmpty()
            else warehouse.append(table, new_df)
        )
    else:
        dim_df = warehouse.overwrite(table, members)
    expect_unique(dim_df, [key], table)
    return dim_df


def load_star(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    dimensions: Sequence[Dimension],
    keep: Sequence[str],
) -> DataFrame:
    """Overwrite the dimensions and a fact table containing each row's ``keep`` columns and dimension keys.

    Fails on duplicate dimension keys, orphaned foreign keys, or a row count mismatch between source and facts.
    """
    keyed_df = source_df.select(
        *keep, *[dimension.key_column() for dimension in dimensions]
    )
    writes = [
        partial(warehouse.overwrite, dimension.table, dimension.members(source_df))
        for dimension in dimensions
    ]
    fact_df, *dim_dfs = run_concurrently(
        warehouse.spark, partial(warehouse.overwrite, table, keyed_df), *writes
    )
    checks = [lambda: expect_count(fact_df.count(), source_df.count(), table)]
    for dimension, dim_df in zip(dimensions, dim_dfs):
        checks.append(partial(expect_unique, dim_df, [dimension.key], dimension.table))
        checks.append(partial(expect_members, fact_df, dim_df, dimension.key, table))
    run_concurrently(warehouse.spark, *checks)
    return fact_df


def with_dimension_attributes(
    warehouse: Warehouse, fact_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Enrich the facts with attributes looked up by key in the stored dimensions."""
    enriched_df = fact_df
    for dimension in dimensions:
        enriched_df = lookup_join(
            enriched_df,
            warehouse.read(dimension.table),
            [dimension.key],
            source=fact_df,
        )
    return enriched_df


def creation_date_key(
    first_day: date = calendar.FIRST_DAY, last_day: date = calendar.LAST_DAY
) -> Column:
    """Return a silver registration's ``date_key``, or null if its date is missing or outside the calendar."""
    created_on = F.col(silver.CREATED_ON)
    return F.when(created_on.between(first_day, last_day), date_key(created_on)).alias(
        "date_key"
    )


def load_registration_star(
    warehouse: Warehouse,
    registrations_df: DataFrame,
    days_df: DataFrame,
    first_day: date = calendar.FIRST_DAY,
    last_day: date = calendar.LAST_DAY,
) -> DataFrame:
    """Load one fact per silver registration, keyed by creation date, location, car specification and vehicle.

    ``days_df`` is the stored day table and must cover ``first_day`` through ``last_day``.
    """
    dimension_columns = {
        *DIM_LOCATION.attributes,
        *DIM_CAR_SPEC.attributes,
        silver.CREATED_ON,
    }
    degenerate_columns = [
        name for name in registrations_df.columns if name not in dimension_columns
    ]
    source_df = registrations_df.select("*", creation_date_key(first_day, last_day))
    dimensions = [DIM_LOCATION, DIM_CAR_SPEC, DIM_CAR]
    fact_df = load_star(
        warehouse,
        FACT_REGISTRATION,
        source_df,
        dimensions,
        keep=[*degenerate_columns, "date_key"],
    )
    run_concurrently(
        warehouse.spark,
        lambda: expect_unique(days_df, ["date_key"], "The day table"),
        lambda: expect_members(fact_df, days_df, "date_key", FACT_REGISTRATION),
    )
    return fact_df


def load_registration_mart(warehouse: Warehouse, days_df: DataFrame) -> DataFrame:
    """Overwrite the mart with registration and vehicle counts per month, county and make.

    Reads only the stored star schema and ``days_df``. Facts without a date are grouped under a null month.
    """
    fact_df = warehouse.read(FACT_REGISTRATION).select(
        VEHICLE_ID, "date_key", DIM_LOCATION.key, DIM_CAR_SPEC.key
    )
    month_attrs = ["month_key", "year", "quarter", "month_name"]
    months_df = days_df.withColumn("month_key", date_key("first_day_of_month")).select(
        "date_key", *month_attrs
    )
    enriched_df = fact_df
    for dimension, attributes in (DIM_LOCATION, COUNTY), (DIM_CAR_SPEC, ["make"]):
        dim_df = warehouse.read(dimension.table).select(dimension.key, *attributes)
        enriched_df = lookup_join(enriched_df, dim_df, [dimension.key], source=fact_df)
    # Safe to broadcast: the calendar has only a few thousand rows per decade.
    by_month = enriched_df.join(F.broadcast(months_df), "date_key", "left").groupBy(
        *month_attrs, *COUNTY, "make"
    )
    mart_df = by_month.agg(
        F.count("*").alias("registrations"),
        F.count_distinct(VEHICLE_ID).alias("vehicles"),
    )
    return warehouse.overwrite(MART_REGISTRATIONS, mart_df)


def load_sales_fact(
    warehouse: Warehouse,
    table: str,
    measures_df: DataFrame,
    models_df: DataFrame,
    months_df: DataFrame,
) -> DataFrame:
    """Overwrite a fact table at make, model and ``month`` grain, and return it joined to its dimensions.

    New members from ``models_df`` and ``months_df`` are appended, preserving those used by other sales facts.
    """
    model_key = DIM_SALES_MODEL.key
    keyed_df = measures_df.select(
        DIM_SALES_MODEL.key_column(), date_key("month").alias("date_key"), "*"
    )
    fact_df, models_df, months_df = run_concurrently(
        warehouse.spark,
        partial(warehouse.overwrite, table, keyed_df.drop(*MAKE_MODEL, "month")),
        partial(
            _extend_conformed_dimension,
            warehouse,
            DIM_SALES_MODEL.table,
            model_key,
            DIM_SALES_MODEL.members(models_df),
        ),
        partial(
            _extend_conformed_dimension,
            warehouse,
            DIM_SALES_MONTH,
            "date_key",
            _build_month_rows(months_df.select("month")),
        ),
    )
    enriched_df, _, _ = run_concurrently(
        warehouse.spark,
        lambda: lookup_join(fact_df, models_df, [model_key]),
        lambda: expect_members(fact_df, models_df, model_key, table),
        lambda: expect_members(fact_df, months_df, "date_key", table),
    )
    # Safe to broadcast: month labels span one century, so this dimension has at most 1,200 rows.
    return enriched_df.join(F.broadcast(months_df), "date_key")


def load_sales_star(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Load one fact per model and month, summed across outlets, and return the facts joined to their dimensions."""
    month_starts = month_columns(sales_df).values()
    days_df = calendar.days(warehouse.spark, min(month_starts), max(month_starts))
    months_df = days_df.select(F.col("first_day_of_month").alias("month"))
    return load_sales_fact(
        warehouse,
        FACT_MONTHLY_SALES,
        monthly_totals(sales_df, MAKE_MODEL),
        sales_df,
        months_df,
    )


def build_utility_bridge(raw_df: DataFrame) -> DataFrame:
    """Return one row per record and utility. Each record's weights sum to 1 to prevent double counting."""
    return (
        raw_df.select("sid", "electric_utility")
        .distinct()
        .withColumn("names", utility_names("electric_utility"))
        .withColumn("weight", F.try_divide(F.lit(1.0), F.size("names")))
        .select("sid", "weight", F.posexplode_outer("names").alias("place", "utility"))
        .filter(F.col("utility").isNotNull())
        .select("sid", "utility", (F.col("place") + 1).alias("ordinal"), "weight")
    )
