"""Cluster vehicle locations into charging service areas."""

from pyspark.sql import DataFrame

from plugmart.operators.clustering import weighted_clusters
from plugmart.plans.reports.geography import count_registrations_by_location

_CENTRE_TOLERANCE_DEGREES = 0.005


def cluster_service_areas(raw_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each location to its nearest registration-weighted centroid, treating longitude and latitude as planar."""
    points_df = count_registrations_by_location(raw_df).withColumnsRenamed(
        {"longitude": "x", "latitude": "y", "registrations": "weight"}
    )
    clustered_df = weighted_clusters(
        points_df, num_clusters, _CENTRE_TOLERANCE_DEGREES
    ).drop("x", "y")
    return clustered_df.withColumnsRenamed(
        {"weight": "registrations", "centre_x": "centre_lon", "centre_y": "centre_lat"}
    )
