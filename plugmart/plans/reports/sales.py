"""Reports on the wide-format sales sheets. All rows are counted, including duplicates and negative values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmart.functions.evaluation import evaluate_each_once
from plugmart.functions.text import clean, to_int
from plugmart.operators.reshape import (
    first_month,
    month_columns,
    monthly_series,
    period_totals,
    explode_series,
)
from plugmart.schemas import MAKE_MODEL, SALES_SERIES


def model_growth(sales_df: DataFrame) -> DataFrame:
    """Compute monthly units per model, with year-to-date and trailing 12-month totals and year-over-year growth."""
    units = F.col("units")
    prior_year_units = F.col("prior_year_units")
    model_window = Window.partitionBy(*MAKE_MODEL).orderBy("month")
    ytd_window = Window.partitionBy(*MAKE_MODEL, F.year("month")).orderBy("month")
    return (
        explode_series(monthly_series(sales_df, MAKE_MODEL), first_month(sales_df))
        .fillna({"units": 0})
        .withColumns(
            {
                "year_to_date": F.sum(units).over(ytd_window),
                "trailing_12": F.sum(units).over(model_window.rowsBetween(-11, 0)),
                "prior_year_units": F.lag(units, 12).over(model_window),
            }
        )
        .withColumn(
            "growth",
            F.when(prior_year_units > 0, (units - prior_year_units) / prior_year_units),
        )
    )


def rank_makes(sales_df: DataFrame) -> DataFrame:
    """Compute each make's units, market share, rank and number of selling outlets per quarter."""
    units = F.col("units")
    quarter_window = Window.partitionBy("period")
    quarter_total = F.sum(units).over(quarter_window)
    return (
        period_totals(sales_df, ["outlet_id", "make"], months=3)
        .groupBy("period", "make")
        .agg(F.sum(units).alias("units"), F.count_if(units > 0).alias("outlets"))
        .select(
            F.year("period").alias("year"),
            F.quarter("period").alias("quarter"),
            "make",
            units,
            F.when(quarter_total > 0, units / quarter_total).alias("share"),
            F.rank().over(quarter_window.orderBy(units.desc())).alias("place"),
            "outlets",
        )
    )


def find_reporting_gaps(sales_df: DataFrame) -> DataFrame:
    """Find runs of missing months between two reported months for each outlet and model."""
    start_month = F.lit(first_month(sales_df))
    month_offsets = F.sequence(F.lit(0), F.size("units") - 1)
    reported_offsets = F.filter(
        month_offsets, lambda offset: F.get("units", offset).isNotNull()
    )
    offsets_before_gaps = F.filter(
        "reported", lambda offset, index: F.get("reported", index + 1) > offset + 1
    )
    offset_before = F.col("before")
    offset_after = F.col("after")
    return (
        monthly_series(sales_df, SALES_SERIES)
        .withColumn("reported", reported_offsets)
        .withColumn("before", F.explode(offsets_before_gaps))
        # array_position is 1-based and get is 0-based, so this returns the next reported offset.
        .withColumn(
            "after",
            F.get("reported", F.array_position("reported", offset_before).cast("int")),
        )
        .select(
            *SALES_SERIES,
            F.add_months(start_month, offset_before + 1).alias("first_month"),
            F.add_months(start_month, offset_after - 1).alias("last_month"),
            (offset_after - offset_before - 1).alias("months"),
            F.get("units", offset_before).alias("units_before"),
            F.get("units", offset_after).alias("units_after"),
        )
    )


def compare_sales_to_registrations(
    sales_df: DataFrame, registrations_df: DataFrame
) -> DataFrame:
    """Compare units sold in each sales year with registrations for that model year, by cleaned make and model."""
    sales_years = sorted({month.year for month in month_columns(sales_df).values()})
    yearly_sales_df = period_totals(sales_df, MAKE_MODEL, months=12).withColumn(
        "year", F.year("period")
    )
    registration_counts_df = (
        registrations_df.groupBy(*MAKE_MODEL, "model_year")
        .count()
        .withColumn("year", to_int("model_year"))
    )
    units_sold = F.col("units_sold")
    return (
        yearly_sales_df.unionByName(registration_counts_df, allowMissingColumns=True)
        .select(
            "units",
            "count",
            evaluate_each_once(
                make=clean("make"), model=clean("model"), year=F.col("year")
            ),
        )
        .dropna(subset=list(MAKE_MODEL))
        .filter(F.col("year").isin(sales_years))
        .groupBy(*MAKE_MODEL, "year")
        .agg(
            F.sum("units").alias("units_sold"),
            F.zeroifnull(F.sum("count")).alias("registrations"),
        )
        .withColumn(
            "ratio", F.when(units_sold > 0, F.col("registrations") / units_sold)
        )
    )
