"""Audits of the export documents and sales files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.text import to_int
from plugmart.sources import exports, sheets
from plugmart.storage.scratch import materialize


def reconcile(documents: DataFrame) -> DataFrame:
    """Count each document's total, loaded and rejected records, and loaded records seen in an earlier document.

    To avoid a self-join on records, each ``sid`` is attributed to the first document that contains it.
    Its loaded records in any later document count as ``seen_before``.
    """
    is_valid = F.col("fits")
    counts_by_sid = materialize(
        exports.records(documents)
        .groupBy(
            "export_id",
            "fetched_at",
            "readable",
            F.when(is_valid, F.get("values", 0)).alias("sid"),
        )
        .agg(
            F.count("record_index").alias("records"),
            F.count_if(is_valid).alias("loaded"),
        ),
        "records",
    )
    first_seen_counts = (
        counts_by_sid.filter(F.col("sid").isNotNull())
        .groupBy("sid")
        .agg(F.min(F.struct("fetched_at", "export_id", "loaded")).alias("first"))
        .groupBy("first.export_id")
        .agg(F.sum("first.loaded").alias("credited"))
    )
    totals = counts_by_sid.groupBy("export_id", "readable").agg(
        F.sum("records").alias("records"),
        F.sum("loaded").alias("loaded"),
        F.sum(F.when(F.col("sid").isNotNull(), F.col("loaded")).otherwise(0)).alias(
            "identified"
        ),
    )
    return totals.join(first_seen_counts, "export_id", "left").select(
        "export_id",
        "readable",
        "records",
        "loaded",
        (F.col("records") - F.col("loaded")).alias("rejected"),
        (F.col("identified") - F.zeroifnull("credited")).alias("seen_before"),
    )


def detect_schema_drift(documents: DataFrame) -> DataFrame:
    """Return each document's missing, unexpected and moved fields relative to the declared schema."""
    expected_layout = exports.declared_layout()

    def field_index(layout: Column) -> Column:
        return F.nullif(
            F.array_position(layout, F.col("field_name")).cast("int") - 1, F.lit(-1)
        )

    expected = F.col("expected_index")
    actual = F.col("actual_index")
    drift_type = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("moved")
    )
    return (
        exports.extract_layouts(documents)
        .filter(F.col("layout") != expected_layout)
        .withColumn(
            "field_name",
            F.explode(F.array_union(expected_layout, F.array_compact("layout"))),
        )
        .withColumns(
            {
                "expected_index": field_index(expected_layout),
                "actual_index": field_index(F.col("layout")),
            }
        )
        .filter(~expected.eqNullSafe(actual))
        .select("export_id", "field_name", drift_type.alias("drift"), expected, actual)
    )


def audit_sales_files(files: DataFrame) -> DataFrame:
    """Report whether each file is usable, with counts of its invalid lines, month labels and cells."""
    is_valid = F.col("fits")
    month_cells = F.filter(
        sheets.line_cells(), lambda _, index: F.get("months", index).isNotNull()
    )
    empty_count = F.array_size("cells") - F.array_size("filled")
    invalid_count = F.array_size(F.filter("filled", lambda text: to_int(text).isNull()))
    unknown_label_count = F.array_size("months") - F.array_size(
        F.array_compact("months")
    )
    return (
        sheets.parse_lines(files.select("file_id", "body"))
        .withColumn("cells", F.when(is_valid, month_cells))
        .withColumn("filled", F.array_remove("cells", ""))
        .groupBy("file_id", "usable")
        .agg(
            F.count_if(is_valid).alias("good_lines"),
            F.count_if(F.col("fields").isNotNull() & ~is_valid).alias("bad_lines"),
            F.zeroifnull(F.max(unknown_label_count))
            .cast("long")
            .alias("unknown_labels"),
            F.zeroifnull(F.sum(empty_count)).alias("empty_cells"),
            F.zeroifnull(F.sum(invalid_count)).alias("bad_cells"),
        )
    )
