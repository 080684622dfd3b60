"""Read downloaded files on the executors, using the same schemas as the tables that store one file per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.operators.quality import expect_empty
from plugmart.schemas import SALES_HEADER

# A sales file's outlet ID comes from the partition directory in its path.
_OUTLET_FOLDER_PATTERN = r"/outlet_id=(\d+)/"

# In a downloaded export, the first record follows the "data" key, and each later record's line starts with a comma.
_DATA_START_PATTERN = r'\s*"data"\s*:\s*\['
_RECORD_LINE_PATTERN = rf"(?s)\A(?:{_DATA_START_PATTERN}|\s*,)\s*([\[\]].*)"


def _read_text_files(
    spark: SparkSession, path: str, glob_pattern: str, whole: bool
) -> DataFrame:
    text_df = spark.read.text(
        path, wholetext=whole, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
        # Strip the byte order mark (BOM) that spreadsheet programs prepend.
        F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("body"),
    )


def _as_exports(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.xxhash64("path").alias("export_id"),
        F.col("modified_at").alias("fetched_at"),
        "body",
    )


def export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``*.json`` file at or under ``path`` as one row. ``export_id`` is a hash of the file path."""
    return _as_exports(_read_text_files(spark, path, "*.json", whole=True))


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``export_files``, but for documents too large for one task. Requires one record per line.

    Spark splits the files across tasks, and each record becomes a single-record document, losing the
    column list and its position in the file. Fails if a file is formatted differently or is truncated.
    """
    record_text = F.col("rest")
    is_last_record = (
        record_text.rlike(r"(?:\A|\])\s*\]\s*\z")
        & F.json_array_length(F.concat(F.lit("["), record_text)).isNotNull()
    )
    lines_df = _read_text_files(spark, path, "*.json", whole=False).withColumn(
        "rest", F.regexp_extract("body", _RECORD_LINE_PATTERN, 1)
    )
    boundary_counts_df = lines_df.groupBy("path").agg(
        F.count_if(
            (record_text != "") & F.col("body").rlike(rf"\A{_DATA_START_PATTERN}")
        ).alias("first_records"),
        F.count_if(is_last_record).alias("last_records"),
    )
    expect_empty(
        boundary_counts_df.filter("first_records != 1 or last_records != 1"),
        "Some exports cannot be read line by line",
    )
    document = F.concat(
        F.lit('{"data":['), record_text, F.when(is_last_record, "}").otherwise("]}")
    )
    return _as_exports(lines_df.filter(record_text != "").withColumn("body", document))


def sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``*.csv`` file at or under ``path`` as one row. A directory such as ``outlet_id=7`` sets its outlet."""
    return _read_text_files(spark, path, "*.csv", whole=True).select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", _OUTLET_FOLDER_PATTERN, 1)
        .try_cast("long")
        .alias("outlet_id"),
        F.col("modified_at").alias("received_at"),
        "body",
    )


def read_sales_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read sales files with identical headers into one wide table. ``outlet_id`` is 0 without a partition directory.

    Uses Spark's built-in CSV reader and does not quarantine malformed rows, so only use it on files known to be valid.
    """
    sheets_df = spark.read.csv(
        path, header=True, enforceSchema=False, multiLine=True, escape='"'
    )
    outlet_id = F.col("outlet_id") if "outlet_id" in sheets_df.columns else F.lit(0)
    renamed_df = sheets_df.withColumnsRenamed(
        {name: name.lower() for name in SALES_HEADER}
    )
    return renamed_df.withColumn("outlet_id", outlet_id.cast("long"))
