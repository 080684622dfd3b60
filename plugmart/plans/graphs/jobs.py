"""Graph processing jobs."""

from pyspark.sql import DataFrame, SparkSession

from plugmart.plans.graphs import links
from plugmart.sources import tables


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each physical vehicle to a single identity across re-entered records and reissued IDs."""
    readers = (tables.prior_registrations, tables.registrations, tables.changes)
    return links.resolve_vehicle_identities(
        *[read(spark, data_dir) for read in readers]
    )


def postal_tract_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build regions in which metrics by postal code and by census tract are comparable."""
    return links.find_connected_regions(tables.registrations(spark, data_dir))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every computed column back to all of its upstream fields."""
    return links.trace_column_lineage(tables.dataset_columns(spark, data_dir))
