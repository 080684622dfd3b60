"""Day, week and month dimension tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.functions.dates import date_attributes

# Inclusive date range of the warehouse calendar.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 1, 1)

WEEK_KEY = ("year", "week_of_year")

_WEEK_ATTRIBUTES = ("date_key", "month", "month_name", "quarter", "week_of_month")
_DAYS_PER_TASK = 100_000


def day_count(first: date, last: date) -> int:
    """Return the number of days from ``first`` to ``last``, inclusive."""
    return max((last - first).days + 1, 0)


def days(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build the day dimension: one row per day from ``first`` to ``last``, with all calendar attributes."""
    num_days = day_count(first, last)
    offsets = spark.range(num_days, numPartitions=num_days // _DAYS_PER_TASK + 1)
    return with_date_attributes(
        offsets.select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    )


def with_date_attributes(rows: DataFrame, date_col: str = "date") -> DataFrame:
    """Add calendar attributes derived from ``date_col``."""
    return rows.withColumns(date_attributes(date_col))


def week_year(day: Column | str, iso_year: bool) -> Column:
    """Return the day's year in the week dimension: the ISO week year if ``iso_year``, else the calendar year."""
    return F.extract(F.lit("yearofweek"), day) if iso_year else F.year(day)


def build_week_dimension(days_df: DataFrame, iso_year: bool = False) -> DataFrame:
    """Return one row per year and ISO week number, with the attributes of its earliest day.

    The calendar year is used by default, so late December can share a row with early January of the same
    year. With ``iso_year``, the ISO week year is used and every week is contiguous.
    """
    attributes = date_attributes("date")
    return (
        days_df.groupBy(
            week_year("date", iso_year).alias("year"),
            F.weekofyear("date").alias("week_of_year"),
        )
        .agg(F.min("date").alias("date"))
        .withColumns({name: attributes[name] for name in _WEEK_ATTRIBUTES})
    )


def months(days_df: DataFrame) -> DataFrame:
    """Filter the day dimension to the first day of each month."""
    return days_df.filter(F.col("day_of_month") == 1)


def in_calendar(day: Column) -> Column:
    """Return whether the day falls within the warehouse calendar's date range."""
    return day.between(FIRST_DAY, LAST_DAY)
