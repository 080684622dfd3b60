"""Load the calendar tables and extend them to cover out-of-range dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.operators import calendar
from plugmart.operators.quality import expect_count, expect_unique
from plugmart.parallel import run_concurrently
from plugmart.storage.warehouse import Warehouse

DAYS = "bronze.day"
WEEKS = "bronze.week"
MONTHS = "bronze.month"
SILVER_DAYS = "silver.day"

# Columns retained in the silver week and month tables.
WEEK_COLUMNS = (
    "date",
    "date_key",
    "week_of_year",
    "month",
    "month_name",
    "quarter",
    "year",
    "week_of_month",
)
MONTH_COLUMNS = ("date", "date_key", "month", "month_name", "quarter", "year")


def load_bronze(
    warehouse: Warehouse, first: date, last: date, iso_year: bool = False
) -> None:
    """Overwrite the bronze day, week and month tables; fail on a day count mismatch or a duplicate week key."""
    days = warehouse.overwrite(DAYS, calendar.days(warehouse.spark, first, last))
    run_concurrently(
        warehouse.spark,
        lambda: expect_count(days.count(), calendar.day_count(first, last), DAYS),
        lambda: expect_unique(
            warehouse.overwrite(WEEKS, calendar.build_week_dimension(days, iso_year)),
            calendar.WEEK_KEY,
            WEEKS,
        ),
        lambda: warehouse.overwrite(MONTHS, calendar.months(days)),
    )


def load_silver(warehouse: Warehouse) -> DataFrame:
    """Overwrite the silver day, week and month tables from bronze and return the day table."""
    days, _, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(SILVER_DAYS, warehouse.read(DAYS)),
        lambda: warehouse.overwrite(
            "silver.week", warehouse.read(WEEKS).select(*WEEK_COLUMNS)
        ),
        lambda: warehouse.overwrite(
            "silver.month", warehouse.read(MONTHS).select(*MONTH_COLUMNS)
        ),
    )
    return days


def extend_days(warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Extend the day table to a contiguous range covering every ``date`` and return the appended rows."""
    spark = warehouse.spark
    existing_days = warehouse.read_or_create(DAYS, calendar.days(spark))
    min_date, max_date = (
        existing_days.select("date")
        .union(dates.select("date"))
        .agg(F.min("date"), F.max("date"))
        .first()
    )
    # The DataFrame's file listing is fixed at read time, so existing_days does not see the appended rows.
    missing_days = calendar.days(spark, min_date, max_date).join(
        existing_days, "date", "left_anti"
    )
    if not missing_days.isEmpty():
        warehouse.append(DAYS, missing_days)
    return missing_days


def ensure_calendar_coverage(warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Extend the day table to cover every ``date`` and return the full table."""
    extend_days(warehouse, dates)
    return warehouse.read(DAYS)
