"""Schemas of the warehouse's inputs, and column groups shared across jobs."""

from collections.abc import Iterable

# Registration record fields, in export order.
SYSTEM_FIELDS = (
    "sid",
    "id",
    "position",
    "created_at",
    "created_meta",
    "updated_at",
    "updated_meta",
    "meta",
)
BUSINESS_FIELDS = (
    "vin",
    "county",
    "city",
    "state",
    "postal_code",
    "model_year",
    "make",
    "model",
    "electric_vehicle_type",
    "clean_alternative_fuel_vehicle_eligibility",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "dol_vehicle_id",
    "vehicle_location",
    "electric_utility",
    "census_tract_2020",
    "counties",
    "congressional_districts",
    "legislative_district_boundary",
)
RECORD_FIELDS = SYSTEM_FIELDS + BUSINESS_FIELDS

# Fields stored as integers in the silver layer.
INTEGER_FIELDS = (
    "electric_range",
    "base_msrp",
    "congressional_districts",
    "legislative_district_boundary",
)

VEHICLE_ID = "dol_vehicle_id"
VEHICLE_TYPE = "electric_vehicle_type"
ELIGIBILITY = "clean_alternative_fuel_vehicle_eligibility"
ADDRESS = ("county", "city", "state", "postal_code")
COUNTY = ("state", "county")
MAKE_MODEL = ("make", "model")

# Key columns that identify a monthly time series in the sales sheets.
SALES_SERIES = ("outlet_id", "make", "model")

# Leading header fields of every sales file; the month labels follow them.
SALES_HEADER = ("Make", "Model", "Logo")


def string_schema(column_names: Iterable[str]) -> str:
    """Build a DDL schema with a string column for each name."""
    return ", ".join(f"`{name}` string" for name in column_names)


# Schema of the metadata that describes one dataset column.
COLUMN_DESCRIPTION = """
    id string, name string, dataTypeName string, description string, fieldName string, position string,
    flags array<string>, renderTypeName string, tableColumnId string,
    computationStrategy struct<
        source_columns: array<string>, type: string, parameters: struct<region: string, primary_key: string>
    >,
    format struct<align: string>
"""

REGISTRATIONS = string_schema(RECORD_FIELDS)
CHANGES = f"change_id bigint, load_date date, changed_at timestamp_ntz, op string, {REGISTRATIONS}"
EXPORTS = "export_id bigint, fetched_at timestamp_ntz, body string"
SALES_FILES = "file_id bigint, outlet_id bigint, received_at timestamp_ntz, body string"
DATASET_COLUMNS = f"dataset_id bigint, {COLUMN_DESCRIPTION}"
