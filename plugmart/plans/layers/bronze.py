"""Ingest documents and files into bronze as raw text rows. Malformed input goes to a quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.schemas import RECORD_FIELDS
from plugmart.sources import exports, sheets
from plugmart.storage.scratch import cached
from plugmart.storage.warehouse import Warehouse

REGISTRATIONS = "bronze.ev_registration"
REGISTRATION_QUARANTINE = "bronze.ev_registration_quarantine"
COLUMNS = "bronze.export_columns"
DATASET_COLUMNS = "bronze.dataset_columns"
SALES = "bronze.ev_sales"
SALES_QUARANTINE = "bronze.ev_sales_quarantine"

RECORD_ORIGIN = ("export_id", "record_index")
UNREADABLE = "unreadable"
WRONG_WIDTH = "wrong_width"


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that match their schema, with their provenance columns and 28 fields."""
    return exports.extract_fields(records.filter("fits"), *RECORD_ORIGIN)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return unparseable documents (with raw text) and records with the wrong field count (with all values)."""
    has_wrong_width = F.col("values").isNotNull() & ~F.col("fits")
    return records.filter(has_wrong_width | ~F.col("readable")).select(
        *RECORD_ORIGIN,
        F.when(F.col("readable"), WRONG_WIDTH).otherwise(UNREADABLE).alias("reason"),
        F.array_size("values").alias("width"),
        "values",
        "body",
    )


def load_registrations(
    warehouse: Warehouse, documents: DataFrame, by_name: bool = False
) -> DataFrame:
    """Overwrite the bronze registrations and their quarantine table, parsing each document once.

    Values map to columns by position or, with ``by_name``, using each document's own column list. Rows mapped
    by name keep their provenance columns, since they cannot be interpreted without their source schema.
    """
    with cached(
        exports.records(documents.select("export_id", "body"), by_name)
    ) as records:
        valid_df = get_valid_records(records)
        stored_df = warehouse.overwrite(
            REGISTRATIONS, valid_df if by_name else valid_df.select(*RECORD_FIELDS)
        )
        warehouse.overwrite(REGISTRATION_QUARANTINE, get_rejected_records(records))
    return stored_df


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid sales files (with raw text) and lines with the wrong field count (with all fields)."""
    has_wrong_width = F.col("fields").isNotNull() & ~F.col("fits")
    return lines.filter(has_wrong_width | ~F.col("usable")).select(
        "file_id",
        "line_index",
        F.when(F.col("usable"), WRONG_WIDTH).otherwise(UNREADABLE).alias("reason"),
        "fields",
        "body",
    )


def load_sales(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the bronze sales (one row per line and month column) and their quarantine table."""
    with cached(
        sheets.parse_lines(files.select("file_id", "body")).drop("labels", "months")
    ) as lines:
        stored_df = warehouse.overwrite(
            SALES, sheets.unpivot_cells(lines, "file_id", date="dates")
        )
        warehouse.overwrite(SALES_QUARANTINE, get_rejected_lines(lines))
    return stored_df
