"""Merge sales restatements from outlet files into the long-format sales table and the gold layer."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugmart.functions.months import format_sheet_label
from plugmart.functions.text import empty_to_null, to_int
from plugmart.operators.joins import lookup_join
from plugmart.operators.reshape import (
    first_month,
    month_columns,
    monthly_series,
    explode_series,
)
from plugmart.operators.skew import HEAVY_ROWS, light_keys
from plugmart.parallel import (
    get_shuffle_partitions,
    num_partitions_for,
    run_concurrently,
)
from plugmart.plans.layers import bronze, gold, silver
from plugmart.schemas import MAKE_MODEL, SALES_SERIES
from plugmart.sources import sheets
from plugmart.storage.keyed import KeyedTable
from plugmart.storage.parts import PartitionedTable
from plugmart.storage.warehouse import Warehouse

MONTHLY_SALES = "silver.monthly_sales"
MERGED_FILES = "silver.monthly_sales_files"
LANDED_FILES = "bronze.ev_sales_files"
RESTATED_SALES = "silver.restated_sales"
FACT_RESTATED_SALES = "gold.fact_restated_sales"

_FILE_ORDER = ("received_at", "file_id")


def _build_sheet_series(sales: DataFrame) -> DataFrame:
    return monthly_series(
        sales.withColumns({name: empty_to_null(name) for name in MAKE_MODEL}),
        SALES_SERIES,
    )


def _aggregate_sheet_sales(sales: DataFrame, num_partitions: int) -> DataFrame:
    """Return monthly totals from the sheets, repartitioning before the explode to avoid shuffling monthly rows."""
    null_file_columns = {
        "received_at": F.lit(None).cast("timestamp_ntz"),
        "file_id": F.lit(None).cast("long"),
    }
    series = _build_sheet_series(sales).repartition(num_partitions, *SALES_SERIES)
    return (
        explode_series(series, first_month(sales))
        .dropna(subset="units")
        .withColumns(null_file_columns)
    )


def _aggregate_file_sales(files: DataFrame, months: Iterable[date]) -> DataFrame:
    """Return monthly totals per file, repartitioning by file ID first to avoid a much larger shuffle of cells."""
    partitioned_files = files.repartition(
        get_shuffle_partitions(files.sparkSession), "file_id"
    )
    return (
        sheets.unpivot_cells(
            sheets.parse_lines(partitioned_files),
            "outlet_id",
            *_FILE_ORDER,
            label="labels",
            month="months"
        )
        .filter(
            F.col("sales").isNotNull()
            & F.col("label").isin([format_sheet_label(month) for month in months])
        )
        .groupBy(*SALES_SERIES, "month", *_FILE_ORDER)
        .agg(F.sum(to_int("sales")).alias("units"))
        .dropna(subset="units")
    )


def restate_sales(
    warehouse: Warehouse, sales: DataFrame, files: DataFrame
) -> DataFrame:
    """Initialize the long-format sales table from the sheets, upsert new files and return the table.

    Keeps the latest non-null value per outlet, model and month, regardless of merge order or replays.
    Empty cells never overwrite existing values, and months missing from the sheets are ignored.
    """
    spark = warehouse.spark
    months = month_columns(sales).values()
    table = KeyedTable(
        warehouse,
        MONTHLY_SALES,
        [*SALES_SERIES, "month"],
        _FILE_ORDER,
        bucket_keys=SALES_SERIES,
    )
    if not table.ledger.labels:
        num_buckets = num_partitions_for(spark, sales.count() * len(months))
        table.start(_aggregate_sheet_sales(sales, num_buckets), buckets=num_buckets)
    merged_files = PartitionedTable(warehouse, MERGED_FILES)
    new_files = (
        files.join(merged_files.read(), "file_id", "left_anti")
        if merged_files.ledger.labels
        else files
    )
    if not new_files.isEmpty():
        label = uuid.uuid4().hex
        # A file has at most one total per model and month, so only outlets with many files can cause skew.
        non_skewed_keys = light_keys(
            new_files, ["outlet_id"], HEAVY_ROWS // len(months)
        )
        table.merge(
            label,
            _aggregate_file_sales(new_files, months),
            non_skewed_keys,
            get_shuffle_partitions(spark),
        )
        merged_files.add(label, new_files.select("file_id"))
    return table.read().select(*SALES_SERIES, "month", "units", "file_id")


def _build_versioned_file_series(
    cells: DataFrame, landed_files: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each file's totals as single-month series, with a 1-based file ``version`` per outlet."""
    outlet_window = Window.partitionBy("outlet_id").orderBy(*_FILE_ORDER)
    versions = landed_files.select(
        "file_id", "outlet_id", F.row_number().over(outlet_window).alias("version")
    )
    file_totals = (
        cells.dropna(subset=["month", "units"])
        .repartition(num_partitions, "file_id", *MAKE_MODEL)
        .groupBy("file_id", *MAKE_MODEL, F.col("month").alias("first"))
        .agg(F.array(F.sum("units")).alias("units"))
    )
    return lookup_join(file_totals, versions, ["file_id"], "inner", source=cells)


def _get_latest_sales(
    sales: DataFrame, cells: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Return the latest units and file ID per outlet, model and month, with the sheets' ``original_units``.

    Series are repartitioned before the explode to avoid shuffling monthly rows. Partitions are sized by cell count.
    """
    spark = sales.sparkSession
    num_file_cells = cells.count()
    num_sheet_cells = sales.count() * len(month_columns(sales))
    series = (
        _build_sheet_series(sales)
        .withColumns(
            {
                "first": F.lit(first_month(sales)),
                "file_id": F.lit(None).cast("long"),
                "version": F.lit(0),
            }
        )
        .unionByName(
            _build_versioned_file_series(
                cells, landed_files, num_partitions_for(spark, num_file_cells)
            )
        )
        .repartition(
            num_partitions_for(spark, num_sheet_cells + num_file_cells), *SALES_SERIES
        )
    )
    latest_units, latest_file_id = (
        F.max_by(name, "version").alias(name) for name in ("units", "file_id")
    )
    original_units = F.max(F.when(F.col("file_id").isNull(), F.col("units"))).alias(
        "original_units"
    )
    monthly_sales = explode_series(series, F.col("first")).dropna(subset="units")
    return monthly_sales.groupBy(*SALES_SERIES, "month").agg(
        latest_units, original_units, latest_file_id
    )


def load_restated_star(
    warehouse: Warehouse, sales: DataFrame, files: DataFrame
) -> DataFrame:
    """Load the files through bronze and silver into the restated sales fact, and return it with its dimensions.

    Unlike ``restate_sales``, this includes months that appear only in the files.
    """
    cells, landed_files = run_concurrently(
        warehouse.spark,
        lambda: silver.load_sales(warehouse, bronze.load_sales(warehouse, files)),
        lambda: warehouse.overwrite(
            LANDED_FILES, files.select("file_id", "outlet_id", "received_at")
        ),
    )
    restated_sales = warehouse.overwrite(
        RESTATED_SALES, _get_latest_sales(sales, cells, landed_files)
    )
    star_df = gold.load_sales_fact(
        warehouse, FACT_RESTATED_SALES, restated_sales, restated_sales, restated_sales
    )
    measures = ("units", "original_units", "file_id")
    return star_df.select(
        "outlet_id", "model_key", *MAKE_MODEL, "date_key", "year", "quarter", *measures
    )
