"""Raw input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet`` or ``<data_dir>/<name>``."""

from pyspark.sql import DataFrame, SparkSession

from plugmart import schemas
from plugmart.parallel import repartition_for_parsing
from plugmart.sources import files
from plugmart.storage import folders

CHANGES = "registration_changes"
EXPORTS = "registration_exports"


def path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve an input table's path. The ``.parquet`` suffix is optional, so ``data_dir`` can be a bronze layer."""
    base_path = f"{data_dir}/{table_name}"
    return base_path if folders.exists(spark, base_path) else f"{base_path}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str | None
) -> DataFrame:
    return spark.read.load(
        path(spark, data_dir, table_name), format="parquet", schema=schema
    )


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the latest full export, with all columns as strings."""
    return _read(spark, data_dir, "ev_registration", schemas.REGISTRATIONS)


def prior_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the previous full export."""
    return _read(spark, data_dir, "ev_registration_prior", schemas.REGISTRATIONS)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inserts, updates and deletes since the latest full export."""
    return _read(spark, data_dir, CHANGES, schemas.CHANGES)


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded JSON export documents, one per row."""
    return repartition_for_parsing(_read(spark, data_dir, EXPORTS, schemas.EXPORTS))


def dataset_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the column descriptions of other registration datasets."""
    return _read(spark, data_dir, "dataset_columns", schemas.DATASET_COLUMNS)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sales sheets, which may also be ``ev_sales.csv``. Their own columns say which months they cover."""
    csv_path = f"{data_dir}/ev_sales.csv"
    if folders.exists(spark, csv_path):
        return files.read_sales_sheets(spark, csv_path)
    return repartition_for_parsing(_read(spark, data_dir, "ev_sales", None))


def sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files sent by outlets, one per row."""
    return repartition_for_parsing(
        _read(spark, data_dir, "sales_files", schemas.SALES_FILES)
    )
