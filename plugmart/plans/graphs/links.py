"""Vehicle identity resolution, connected regions and column lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.operators.closure import shortest_paths
from plugmart.operators.components import group_linked_members
from plugmart.operators.joins import lookup_join
from plugmart.schemas import VEHICLE_ID
from plugmart.storage.scratch import materialize


def resolve_vehicle_identities(*sources: DataFrame) -> DataFrame:
    """Map each vehicle ID to the smallest ID in its connected component, linking IDs that share a record ID."""
    edges = reduce(
        DataFrame.union, [df.select(VEHICLE_ID, "sid") for df in sources]
    ).dropna()
    return group_linked_members(edges, member=VEHICLE_ID, link="sid").select(
        VEHICLE_ID,
        F.col("first_member").alias("identity_id"),
        F.col("members").alias("numbers"),
        F.col("links").alias("records"),
    )


def find_connected_regions(registrations: DataFrame) -> DataFrame:
    """Map each five-digit postal code to its connected component of overlapping postal codes and census tracts."""
    valid_df = registrations.filter(
        F.col("postal_code").rlike(r"\A\d{5}\z") & (F.col("census_tract_2020") != "")
    )
    overlaps = materialize(
        valid_df.groupBy("postal_code", "census_tract_2020").count(), "overlaps"
    )
    return group_linked_members(
        overlaps, member="postal_code", link="census_tract_2020", weight=F.col("count")
    ).select(
        "postal_code",
        F.col("first_member").alias("region"),
        F.col("members").alias("postal_codes"),
        F.col("links").alias("tracts"),
        F.col("weight").alias("registrations"),
    )


def trace_column_lineage(column_metadata: DataFrame) -> DataFrame:
    """Return each computed column's transitive dependencies, with their shortest path length and source kind."""
    direct_dependencies = column_metadata.dropna(subset="fieldName").select(
        "dataset_id",
        F.col("fieldName").alias("field_name"),
        F.explode_outer("computationStrategy.source_columns").alias("source_field"),
    )
    source_kinds = (
        direct_dependencies.groupBy("dataset_id", "field_name")
        .agg(F.when(F.count("source_field") > 0, "computed").otherwise("plain"))
        .toDF("dataset_id", "source_field", "source_kind")
    )
    paths = shortest_paths(
        direct_dependencies.dropna(), "dataset_id", "field_name", "source_field"
    )
    lineage = lookup_join(
        paths, materialize(source_kinds, "fields"), ["dataset_id", "source_field"]
    )
    return lineage.fillna({"source_kind": "unknown"})
