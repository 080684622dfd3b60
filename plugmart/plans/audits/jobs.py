"""Jobs that audit the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.plans.audits import catalog, documents, records
from plugmart.plans.audits.rules import QualityRules, run_quality_checks
from plugmart.plans.layers import bronze
from plugmart.sources import exports, tables
from plugmart.storage.warehouse import Warehouse


def input_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the constraints all other jobs rely on: non-null columns, unique keys and no conflicting duplicates."""
    record_cols = ("sid", "id", "position", "created_at", "updated_at")
    change_cols = ("change_id", "load_date", "changed_at", "op", *record_cols)
    export_cols = ("export_id", "fetched_at")
    sales_file_cols = ("file_id", "outlet_id", "received_at")
    return run_quality_checks(
        [
            QualityRules(
                "ev_registration",
                tables.registrations(spark, data_dir),
                record_cols,
                alike="sid",
            ),
            QualityRules(
                "ev_registration_prior",
                tables.prior_registrations(spark, data_dir),
                record_cols,
                alike="sid",
            ),
            QualityRules(
                "registration_changes",
                tables.changes(spark, data_dir),
                change_cols,
                alike="change_id",
            ),
            QualityRules(
                "registration_exports",
                tables.exports(spark, data_dir),
                export_cols,
                unique="export_id",
            ),
            QualityRules(
                "dataset_columns",
                tables.dataset_columns(spark, data_dir),
                ["dataset_id"],
            ),
            QualityRules("ev_sales", tables.sales(spark, data_dir), ["outlet_id"]),
            QualityRules(
                "sales_files",
                tables.sales_files(spark, data_dir),
                sales_file_cols,
                unique="file_id",
            ),
        ]
    )


def record_width_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return those that do not have exactly 28 values."""
    rejects = bronze.get_rejected_records(
        exports.records(tables.exports(spark, data_dir))
    )
    quarantined = Warehouse.of(spark).overwrite(bronze.REGISTRATION_QUARANTINE, rejects)
    width_rejects = quarantined.filter(F.col("reason") == bronze.WRONG_WIDTH)
    return width_rejects.select(
        *bronze.RECORD_ORIGIN, "width", F.get("values", 0).alias("sid")
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts for each export document."""
    return documents.reconcile(tables.exports(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift that would cause a positional load to misread a document."""
    return documents.detect_schema_drift(tables.exports(spark, data_dir))


def sales_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sales file's header, line widths, month labels and cells."""
    return documents.audit_sales_files(tables.sales_files(spark, data_dir))


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registrations, whether exact copies or under different record IDs."""
    return records.find_duplicates(tables.registrations(spark, data_dir))


def vehicle_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicle IDs shared by multiple records. An empty result means the key is unique."""
    return records.find_duplicate_vehicle_ids(tables.registrations(spark, data_dir))


def integer_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that the silver layer's integer casts would silently nullify or truncate."""
    return records.find_lossy_integers(tables.registrations(spark, data_dir))


def row_meta_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cell values rejected by the source system."""
    return records.find_rejected_cells(tables.registrations(spark, data_dir))


def registration_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all raw columns in one pass."""
    return records.profile_columns(tables.registrations(spark, data_dir))


def postal_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes that map to more than one state, county or city."""
    return records.find_location_conflicts(tables.registrations(spark, data_dir))


def fact_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each load of changes for orphan facts with no matching dimension member."""
    return records.count_orphans_by_load(
        tables.registrations(spark, data_dir), tables.changes(spark, data_dir)
    )


def column_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset's column metadata, including duplicate names and unknown sources."""
    return catalog.summarize_catalog(tables.dataset_columns(spark, data_dir))
