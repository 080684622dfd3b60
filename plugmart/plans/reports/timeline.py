"""Time series of new registrations. Windows run over daily counts, so their size is bounded by the number of days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmart.functions.dates import epoch_date, is_weekend
from plugmart.functions.evaluation import evaluate_once
from plugmart.operators import calendar
from plugmart.schemas import VEHICLE_TYPE

MONTH_SHEETS = "gold.registration_month_sheets"


def _aggregate_by_day(registrations_df: DataFrame, *group_cols: str) -> DataFrame:
    counts_df = registrations_df.groupBy(
        *group_cols, epoch_date("created_at").alias("date")
    ).agg(F.count("*").alias("registrations"))
    return counts_df.withColumn("date", evaluate_once(F.col("date")))


def daily_series(registrations_df: DataFrame) -> DataFrame:
    """Return gap-filled daily counts from each state's first registration to its last, with rolling and running totals."""
    state_window = Window.partitionBy("state").orderBy("date")
    fill_end_date = F.coalesce(F.date_sub(F.lead("date").over(state_window), 1), "date")
    return (
        _aggregate_by_day(registrations_df, "state")
        .filter(calendar.in_calendar(F.col("date")))
        .withColumn("last_covered", fill_end_date)
        .select(
            "state",
            "registrations",
            F.posexplode(F.sequence("date", "last_covered")).alias(
                "days_later", "date"
            ),
        )
        .withColumn(
            "registrations",
            F.when(F.col("days_later") == 0, F.col("registrations")).otherwise(0),
        )
        .join(F.broadcast(calendar.days(registrations_df.sparkSession)), "date")
        .select(
            "state",
            "date",
            "is_weekend",
            "registrations",
            F.sum("registrations")
            .over(state_window.rowsBetween(-6, 0))
            .alias("trailing_7"),
            F.sum("registrations").over(state_window).alias("running_total"),
        )
    )


def _aggregate_by_week(daily_counts_df: DataFrame) -> DataFrame:
    registrations = F.col("registrations")
    return (
        daily_counts_df.groupBy(*calendar.WEEK_KEY, VEHICLE_TYPE, "week_date")
        .agg(
            F.sum(registrations).alias("registrations"),
            F.sum(registrations * is_weekend("date")).alias("weekend_registrations"),
        )
        .withColumn(
            "share",
            registrations
            / F.sum(registrations).over(Window.partitionBy(*calendar.WEEK_KEY)),
        )
    )


def weekly_series(registrations_df: DataFrame) -> DataFrame:
    """Count registrations by week dimension key and vehicle type, with each type's share of the weekly total."""
    calendar_df = calendar.days(registrations_df.sparkSession)
    week_dates_df = calendar.build_week_dimension(calendar_df).select(
        *calendar.WEEK_KEY, F.col("date").alias("week_date")
    )
    daily_counts_df = _aggregate_by_day(registrations_df, VEHICLE_TYPE).join(
        F.broadcast(calendar_df), "date"
    )
    return _aggregate_by_week(
        daily_counts_df.join(F.broadcast(week_dates_df), list(calendar.WEEK_KEY))
    )


def iso_weekly_series(registrations_df: DataFrame) -> DataFrame:
    """Like ``weekly_series``, but for all dated registrations by ISO year and week. ``week_date`` is the week's Monday."""
    iso_week_cols = {
        "year": calendar.week_year("date", iso_year=True),
        "week_of_year": F.weekofyear("date"),
        "week_date": F.trunc("date", "week"),
    }
    return _aggregate_by_week(
        _aggregate_by_day(registrations_df, VEHICLE_TYPE)
        .dropna(subset="date")
        .withColumns(iso_week_cols)
    )
