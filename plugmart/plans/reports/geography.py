"""Geospatial reports. Registrations are pre-aggregated by location so that each location string is parsed once."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.functions.points import parse_coordinates
from plugmart.operators.proximity import neighbours_within
from plugmart.storage.scratch import materialize


def count_registrations_by_location(registrations_df: DataFrame) -> DataFrame:
    """Return each valid ``vehicle_location`` with its ``registrations``, ``longitude`` and ``latitude``."""
    counts_df = registrations_df.groupBy("vehicle_location").agg(
        F.count("*").alias("registrations")
    )
    return materialize(
        counts_df.withColumns(parse_coordinates("vehicle_location")), "locations"
    ).dropna()


def grid_density(registrations_df: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Count registrations in each grid cell and in its 3x3 ``neighbourhood``.

    Each cell's count is exploded to its neighbouring cells and summed, which avoids a self-join.
    """
    cells_df = (
        count_registrations_by_location(registrations_df)
        .groupBy(
            F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("x"),
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("y"),
        )
        .agg(F.sum("registrations").alias("count"))
    )
    offsets = [
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
        for dx, dy in product((-1, 0, 1), repeat=2)
    ]
    centre_count = F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("count"))
    return (
        cells_df.select("*", F.inline(F.array(*offsets)))
        .groupBy(
            (F.col("x") + F.col("dx")).alias("cell_x"),
            (F.col("y") + F.col("dy")).alias("cell_y"),
        )
        .agg(
            F.sum(centre_count).alias("registrations"),
            F.sum("count").alias("neighbourhood"),
        )
        .dropna(subset="registrations")
        .withColumn(
            "share", F.col("registrations") / cells_df.agg(F.sum("count")).scalar()
        )
    )


def site_ratings(registrations_df: DataFrame, radius_km: float) -> DataFrame:
    """Count the locations and registrations within ``radius_km`` of each location, including the location itself."""
    return neighbours_within(
        count_registrations_by_location(registrations_df), "registrations", radius_km
    ).select(
        "vehicle_location",
        "registrations",
        F.col("nearby_points").alias("nearby_locations"),
        F.col("nearby_weight").alias("nearby_registrations"),
    )
