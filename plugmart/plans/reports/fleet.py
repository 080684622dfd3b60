"""Reports on the composition of the registered fleet. Each input row counts as one registration, including duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmart.functions.evaluation import evaluate_once
from plugmart.functions.text import to_int, to_positive_int, utility_at
from plugmart.operators.quantiles import describe_distribution
from plugmart.operators.rollups import rollup_keys, rollup_level, with_grand_total
from plugmart.schemas import COUNTY, ELIGIBILITY, MAKE_MODEL, VEHICLE_ID, VEHICLE_TYPE

_GEOGRAPHY_COLUMNS = (*COUNTY, "city")


def geography_rollup(registrations_df: DataFrame) -> DataFrame:
    """Count registrations, distinct vehicles and distinct models by city, county and state, with a grand total.

    The two distinct counts are computed separately because combining them would triple every row before the shuffle.
    Each vehicle's distinct locations are shuffled once, and only then expanded to the higher rollup levels.
    """
    level = rollup_level(*_GEOGRAPHY_COLUMNS)
    vehicle_counts_df = (
        registrations_df.dropna(subset=VEHICLE_ID)
        .groupBy(VEHICLE_ID)
        .agg(F.collect_set(F.struct(*_GEOGRAPHY_COLUMNS)).alias("places"))
        .select(
            F.inline(
                F.array_distinct(
                    F.flatten(
                        F.transform(
                            "places",
                            lambda location: rollup_keys(location, _GEOGRAPHY_COLUMNS),
                        )
                    )
                )
            )
        )
        .groupBy("level", *_GEOGRAPHY_COLUMNS)
        .agg(F.count("*").alias("vehicles"))
    )
    model_counts_df = (
        registrations_df.groupBy(*_GEOGRAPHY_COLUMNS, *MAKE_MODEL)
        .count()
        .rollup(*_GEOGRAPHY_COLUMNS)
        .agg(
            level,
            F.sum("count").alias("registrations"),
            F.count_distinct(*MAKE_MODEL).alias("models"),
        )
    )
    counts_df = with_grand_total(
        vehicle_counts_df.unionByName(model_counts_df, allowMissingColumns=True),
        _GEOGRAPHY_COLUMNS,
    )
    return counts_df.select(
        "level", *_GEOGRAPHY_COLUMNS, "registrations", "vehicles", "models"
    )


def eligibility_subtotals(registrations_df: DataFrame) -> DataFrame:
    """Compute counts and mean electric range over a cube of vehicle type, eligibility and model year."""
    known_range_count = F.sum("known")
    return (
        registrations_df.select(
            VEHICLE_TYPE,
            F.col(ELIGIBILITY).alias("eligibility"),
            "model_year",
            "electric_range",
        )
        .withColumn("miles", to_positive_int("electric_range"))
        .groupBy(VEHICLE_TYPE, "eligibility", "model_year")
        .agg(
            F.count("*").alias("rows"),
            F.count("miles").alias("known"),
            F.sum("miles").alias("miles"),
        )
        .cube(VEHICLE_TYPE, "eligibility", "model_year")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("registrations"),
            known_range_count.alias("known_ranges"),
            F.try_divide(F.sum("miles"), known_range_count).alias("mean_range"),
        )
        .select(
            "rolled_up",
            VEHICLE_TYPE,
            "eligibility",
            "model_year",
            "registrations",
            "known_ranges",
            "mean_range",
        )
    )


def top_models(registrations_df: DataFrame, top_n: int) -> DataFrame:
    """Return each county's ``top_n`` most registered models, with their share of its registrations.

    County totals come from a separate aggregation so that Spark can apply the rank limit before the window shuffle.
    """
    non_null_df = registrations_df.select(*COUNTY, *MAKE_MODEL).dropna()
    counts_df = non_null_df.groupBy(*non_null_df.columns).agg(
        F.count("*").alias("registrations")
    )
    county_totals_df = counts_df.groupBy(*COUNTY).agg(
        F.sum("registrations").alias("total")
    )
    rank_window = Window.partitionBy(*COUNTY).orderBy(
        F.desc("registrations"), *MAKE_MODEL
    )
    return (
        counts_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(county_totals_df, list(COUNTY))
        .withColumn("share", F.col("registrations") / F.col("total"))
        .select(*COUNTY, "place", *MAKE_MODEL, "registrations", "share")
    )


def make_shares(registrations_df: DataFrame) -> DataFrame:
    """Compute each make's share per model year and its prior-year share (null if that year has no registrations)."""
    counts_df = (
        registrations_df.groupBy("model_year", "make")
        .count()
        .withColumn("model_year", evaluate_once(to_int("model_year")))
        .dropna(subset="model_year")
        .groupBy("model_year", "make")
        .agg(F.sum("count").alias("registrations"))
    )
    year_totals_df = counts_df.groupBy("model_year").agg(
        F.sum("registrations").alias("total")
    )
    year = F.col("model_year").cast("long")
    prior_year_totals_df = year_totals_df.select(
        (year + 1).alias("model_year"), F.col("total").alias("before")
    )
    prior_year_window = Window.partitionBy("make").orderBy(year).rangeBetween(-1, -1)
    return (
        counts_df.withColumn(
            "previous", F.zeroifnull(F.sum("registrations").over(prior_year_window))
        )
        .join(year_totals_df, "model_year")
        .join(prior_year_totals_df, "model_year", "left")
        .select(
            *counts_df.columns,
            (F.col("registrations") / F.col("total")).alias("share"),
            (F.col("previous") / F.col("before")).alias("previous_share"),
        )
    )


def range_and_price(registrations_df: DataFrame) -> DataFrame:
    """Compute exact distribution statistics for known electric ranges and list prices per make and vehicle type."""
    group_cols = ["make", VEHICLE_TYPE, "measure"]
    measure_cols = ["electric_range", "base_msrp"]
    values_df = (
        registrations_df.groupBy("make", VEHICLE_TYPE, *measure_cols)
        .count()
        .unpivot(["make", VEHICLE_TYPE, "count"], measure_cols, "measure", "text")
        .withColumn("value", evaluate_once(to_positive_int("text")))
    )
    return describe_distribution(
        values_df, group_cols, "value", {"median": 50, "p90": 90}, weight=F.col("count")
    )


def utility_totals(registrations_df: DataFrame) -> DataFrame:
    """Count the registrations that each utility serves as first or second supplier, per vehicle type."""
    utility, count = F.col("utility"), F.col("count")
    return (
        registrations_df.groupBy("electric_utility", VEHICLE_TYPE, "postal_code")
        .count()
        .withColumns(
            {
                "first": utility_at("electric_utility", 0),
                "second": utility_at("electric_utility", 1),
            }
        )
        .withColumn("utility", F.explode(F.array_distinct(F.array("first", "second"))))
        .filter(utility != "")
        .groupBy(utility, VEHICLE_TYPE)
        .agg(
            F.sum(F.when(utility == F.col("first"), count).otherwise(0)).alias(
                "as_first"
            ),
            F.sum(F.when(utility == F.col("second"), count).otherwise(0)).alias(
                "as_second"
            ),
            F.sum(count).alias("registrations"),
            F.count_distinct("postal_code").alias("postal_codes"),
        )
    )
