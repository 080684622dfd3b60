"""Audit of the column metadata published by datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_catalog(column_metadata: DataFrame) -> DataFrame:
    """Count columns by category, duplicate field names and unresolved source column references per dataset."""
    column_counts = column_metadata.groupBy("dataset_id").agg(
        F.count("*").alias("described"),
        F.count_if(F.array_contains("flags", "hidden")).alias("hidden"),
        F.count("computationStrategy.type").alias("computed"),
        F.count("format.align").alias("aligned"),
        F.count_distinct("computationStrategy.parameters.region").alias("regions"),
    )
    # Position 0 is the column's own field name; the remaining elements are its source columns.
    field_names = F.array_prepend(
        F.coalesce("computationStrategy.source_columns", F.array()), F.col("fieldName")
    )
    definitions = F.col("definitions")
    name_issues = (
        column_metadata.select(
            "dataset_id", F.posexplode(field_names).alias("place", "name")
        )
        .filter(F.col("name").isNotNull())
        .groupBy("dataset_id", "name")
        .agg(F.count_if(F.col("place") == 0).alias("definitions"))
        .groupBy("dataset_id")
        .agg(
            F.count_if(definitions > 1).alias("repeated_names"),
            F.count_if(definitions == 0).alias("unknown_sources"),
        )
    )
    return column_counts.join(name_issues, "dataset_id", "left").fillna(
        0, ["repeated_names", "unknown_sources"]
    )
