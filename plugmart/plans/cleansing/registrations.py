"""Normalize registrations, decode VINs by majority vote and impute missing electric ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.functions.points import parse_coordinates
from plugmart.functions.text import clean, to_int, to_positive_int
from plugmart.operators.joins import lookup_join
from plugmart.operators.quantiles import describe_distribution
from plugmart.schemas import ADDRESS, MAKE_MODEL, VEHICLE_ID, VEHICLE_TYPE
from plugmart.storage.scratch import materialize

NORMALIZED = "silver.ev_registration_normalized"
VIN_DECODER = "silver.vin_decoder"

_CLEANED_COLUMNS = ("vin", *ADDRESS, *MAKE_MODEL)
_VIN_DECODED_COLUMNS = (*MAKE_MODEL, "model_year")

# Grouping columns used to impute a missing range, from most to least specific.
_IMPUTATION_GROUPS = {
    "model_year": _VIN_DECODED_COLUMNS,
    "model": MAKE_MODEL,
    "type": (VEHICLE_TYPE,),
}


def normalize(registrations: DataFrame) -> DataFrame:
    """Deduplicate records, normalize text columns and parse the model year and coordinates."""
    records = registrations.select(
        "sid", VEHICLE_ID, *_CLEANED_COLUMNS, "model_year", "vehicle_location"
    ).distinct()
    cleaned_columns = {name: clean(name) for name in _CLEANED_COLUMNS}
    typed_columns = {
        "model_year": to_int("model_year"),
        **parse_coordinates("vehicle_location"),
    }
    return records.withColumns(cleaned_columns | typed_columns).drop("vehicle_location")


def decode_vins(registrations: DataFrame) -> DataFrame:
    """Return the most frequent combination of make, model and model year for each VIN prefix."""
    is_complete = F.least(
        *[
            F.col(name).isNotNull() & (F.col(name) != "")
            for name in ("vin", *_VIN_DECODED_COLUMNS)
        ]
    )
    variant_counts = (
        registrations.filter(is_complete)
        .groupBy("vin", *_VIN_DECODED_COLUMNS)
        .agg(F.count_distinct("sid").alias("votes"))
    )
    return (
        variant_counts.groupBy("vin")
        .agg(
            F.min(F.struct(-F.col("votes"), *_VIN_DECODED_COLUMNS)).alias("winner"),
            F.sum("votes").alias("records"),
            F.max("votes").alias("agreeing"),
            F.count("*").alias("variants"),
        )
        .select(
            "vin",
            *[f"winner.{name}" for name in _VIN_DECODED_COLUMNS],
            "records",
            "agreeing",
            "variants",
        )
    )


def impute_ranges(registrations: DataFrame) -> DataFrame:
    """Return each record's range, imputing missing values with the median of the most specific group with data.

    Imputed values are computed once per combination of vehicle attributes, so records need only one lookup join.
    """
    vehicle_columns = [*_VIN_DECODED_COLUMNS, VEHICLE_TYPE]
    reported_range = F.col("own")
    ranges = registrations.select(
        "sid", *vehicle_columns, to_positive_int("electric_range").alias("own")
    )
    records = materialize(ranges.distinct(), "cars")
    group_keys = F.array(*[F.array(*names) for names in _IMPUTATION_GROUPS.values()])

    def explode_groups(df: DataFrame) -> DataFrame:
        exploded_df = df.select("*", F.posexplode(group_keys).alias("level", "group"))
        return exploded_df.filter(F.size(F.array_compact("group")) == F.size("group"))

    known_df = records.filter(reported_range.isNotNull())
    missing_df = records.filter(reported_range.isNull()).drop("own")
    range_counts = explode_groups(
        known_df.groupBy(*vehicle_columns, reported_range).count()
    )
    medians = describe_distribution(
        range_counts, ["level", "group"], "own", {"median": 50}, weight=F.col("count")
    )
    range_lookup = (
        explode_groups(missing_df.select(*vehicle_columns).distinct())
        .join(medians, ["level", "group"])
        .groupBy(*vehicle_columns)
        .agg(
            F.min_by("median", "level").alias("filled_range"),
            F.get(F.lit(list(_IMPUTATION_GROUPS)), F.min("level")).alias("source"),
        )
    )
    imputed_df = lookup_join(
        missing_df, materialize(range_lookup, "ranges"), vehicle_columns
    ).drop(*vehicle_columns)
    reported_df = known_df.select(
        "sid", reported_range.alias("filled_range"), F.lit("own").alias("source")
    )
    return reported_df.unionByName(imputed_df.fillna({"source": "none"}))
