"""Audits of the raw registrations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.functions.json_text import as_written, parse_object
from plugmart.functions.keys import fingerprint
from plugmart.functions.text import has_fraction, to_int
from plugmart.operators.joins import null_safe_join, lookup_join
from plugmart.operators.quality import find_duplicate_keys
from plugmart.schemas import (
    ADDRESS,
    BUSINESS_FIELDS,
    INTEGER_FIELDS,
    MAKE_MODEL,
    VEHICLE_ID,
)
from plugmart.storage.scratch import materialize

_LOCATION_COLUMNS = ("state", "county", "city")
_VEHICLE_COLUMNS = ("vin", *MAKE_MODEL, "model_year")
_CHECKED_DIMENSIONS = {
    "address": ADDRESS,
    "make_model": MAKE_MODEL,
    "vehicle": (VEHICLE_ID, "vin"),
}
_SHORTEST_REJECTION = '{"rejected":{"":0}}'


def find_duplicates(raw: DataFrame) -> DataFrame:
    """Find groups of rows with identical business fields, hashing the fields to reduce shuffle size."""
    return (
        raw.groupBy(fingerprint(*BUSINESS_FIELDS).alias("content"), VEHICLE_ID, "sid")
        .count()
        .groupBy("content", VEHICLE_ID)
        .agg(
            F.min("sid").alias("first_sid"),
            F.sum("count").alias("copies"),
            F.count("*").alias("records"),
        )
        .filter(F.col("copies") > 1)
        .select("first_sid", VEHICLE_ID, "copies", "records")
    )


def find_duplicate_vehicle_ids(raw: DataFrame) -> DataFrame:
    """Find vehicle IDs shared by multiple records and count their distinct addresses and cars.

    Duplicate IDs are first found by scanning only the ID column, so only matching rows are compared in full.
    """
    duplicate_ids = materialize(
        find_duplicate_keys(raw, [VEHICLE_ID]).select(VEHICLE_ID), "numbers"
    )
    records = raw.select(VEHICLE_ID, "sid", "updated_at", *ADDRESS, *_VEHICLE_COLUMNS)
    return (
        lookup_join(records, duplicate_ids, [VEHICLE_ID], "inner")
        .groupBy(VEHICLE_ID)
        .agg(
            F.count_distinct("sid").alias("records"),
            F.count_distinct(F.struct(*ADDRESS)).alias("addresses"),
            F.count_distinct(F.struct(*_VEHICLE_COLUMNS)).alias("cars"),
            F.max(F.struct("updated_at", "sid"))["sid"].alias("latest_sid"),
        )
        .filter(F.col("records") > 1)
    )


def find_lossy_integers(raw: DataFrame) -> DataFrame:
    """Find strings in integer fields that casting would nullify or truncate."""
    typed_value = F.col("typed_value")
    return (
        raw.unpivot("sid", list(INTEGER_FIELDS), "column_name", "raw_text")
        .filter(~F.col("raw_text").rlike(r"\A\d{1,9}\z"))
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("row_count"), F.min("sid").alias("first_sid"))
        .withColumn("typed_value", to_int("raw_text"))
        .filter(typed_value.isNull() | has_fraction("raw_text"))
        .withColumn(
            "outcome", F.when(typed_value.isNull(), "rejected").otherwise("truncated")
        )
        .select(
            "column_name", "raw_text", "outcome", typed_value, "row_count", "first_sid"
        )
    )


def find_rejected_cells(raw: DataFrame) -> DataFrame:
    """Extract cell values rejected by the source from the ``meta`` JSON, keeping the last value of duplicate keys."""
    rejected = parse_object("meta", "rejected map<string, string>")["rejected"]
    return (
        raw.filter(F.octet_length("meta") >= len(_SHORTEST_REJECTION))
        .select("sid", F.posexplode(rejected).alias("place", "field_name", "value"))
        .groupBy("sid", "field_name")
        .agg(F.max_by(as_written(F.col("value")), "place").alias("rejected_value"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, min and max length, and most frequent value."""
    value, count = F.col("value"), F.col("count")
    value_counts = (
        df.select(F.posexplode(F.array(*df.columns)).alias("place", "value"))
        .groupBy("place", value)
        .count()
    )
    placeholder_rows = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        value_counts.union(placeholder_rows)
        .groupBy("place")
        .agg(
            F.get(F.lit(df.columns), "place").alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("nulls"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empties"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
        .drop("place")
    )


def find_location_conflicts(raw: DataFrame) -> DataFrame:
    """Return locations that differ from their postal code's most frequent one, with their share of its rows."""
    with_postal_code = raw.filter(F.col("postal_code") != "")
    location_counts = with_postal_code.groupBy("postal_code", *_LOCATION_COLUMNS).agg(
        F.count("*").alias("registrations")
    )
    nulls_last = [
        sort_key
        for name in _LOCATION_COLUMNS
        for sort_key in (F.col(name).isNull(), F.col(name))
    ]
    top_locations = location_counts.groupBy("postal_code").agg(
        F.sum("registrations").alias("total"),
        F.min_by(
            F.struct(*_LOCATION_COLUMNS), F.struct(-F.col("registrations"), *nulls_last)
        ).alias("usual"),
    )
    return (
        location_counts.join(top_locations, "postal_code")
        .filter(F.struct(*_LOCATION_COLUMNS) != F.col("usual"))
        .select(
            *location_counts.columns,
            (F.col("registrations") / F.col("total")).alias("share"),
            *[
                F.col("usual")[name].alias(f"usual_{name}")
                for name in _LOCATION_COLUMNS
            ],
        )
    )


def count_orphans_by_load(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Count facts with no matching member in the full export's dimensions, per load and dimension.

    Facts are pre-aggregated by join key, so a skewed key contributes only one row per load to the join.
    """
    attributes = [name for columns in _CHECKED_DIMENSIONS.values() for name in columns]
    facts = (
        changes.filter(F.col("op") != "delete")
        .select("change_id", "load_date", *attributes)
        .distinct()
    )

    def count_orphans(dimension: str, join_keys: tuple[str, ...]) -> DataFrame:
        members = raw.select(*join_keys).distinct().withColumn("found", F.lit(True))
        is_orphan = F.col("found").isNull()
        return (
            null_safe_join(
                facts.groupBy("load_date", *join_keys).count(),
                members,
                join_keys,
                "left",
            )
            .groupBy("load_date")
            .agg(
                F.lit(dimension).alias("dimension"),
                F.sum("count").alias("facts"),
                F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphans"),
                F.count_if(is_orphan).alias("missing_members"),
            )
        )

    return reduce(
        DataFrame.union,
        [count_orphans(*dimension) for dimension in _CHECKED_DIMENSIONS.items()],
    )
