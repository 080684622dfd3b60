"""End-to-end loads through bronze, silver and gold. Each layer is built from the previous layer's stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugmart.operators import calendar
from plugmart.parallel import run_concurrently
from plugmart.plans.layers import bronze, calendars, gold, silver
from plugmart.sources.literals import create_small_dataframe
from plugmart.storage.warehouse import (
    LAYERS,
    ResumedWarehouse,
    Warehouse,
    parse_table_name,
)

FULL_LOAD_TABLES = (
    *[
        f"{layer}.{name}"
        for layer in ("bronze", "silver")
        for name in ("day", "week", "month", "ev_registration")
    ],
    bronze.SALES,
    gold.DIM_LOCATION.table,
    gold.DIM_CAR.table,
    gold.FACT_REGISTRATION,
)


@dataclass(frozen=True)
class LoadOptions:
    """Inputs, output location and settings for a full load.

    ``exports`` and ``sales_files`` hold one file per row, as read from directories by ``plugmart.sources.files``.
    ``iso_year`` keys weeks by their ISO year, ``by_name`` maps values to columns using each document's own
    column list, and ``resume`` reuses tables completed by an interrupted run of the same load.
    """

    exports: DataFrame
    sales_files: DataFrame
    warehouse_root: str
    first_day: date = calendar.FIRST_DAY
    last_day: date = calendar.LAST_DAY
    iso_year: bool = False
    by_name: bool = False
    resume: bool = False


def load_warehouse(spark: SparkSession, options: LoadOptions) -> DataFrame:
    """Overwrite bronze, silver and gold, and return the ``row_count`` read back from each table."""
    warehouse = (ResumedWarehouse if options.resume else Warehouse)(
        spark, options.warehouse_root
    )
    warehouse.begin_load()
    raw_df, _, _ = run_concurrently(
        spark,
        lambda: bronze.load_registrations(warehouse, options.exports, options.by_name),
        lambda: bronze.load_sales(warehouse, options.sales_files),
        lambda: calendars.load_bronze(
            warehouse, options.first_day, options.last_day, options.iso_year
        ),
    )
    _load_star(warehouse, raw_df, options.first_day, options.last_day)
    return count_table_rows(warehouse, FULL_LOAD_TABLES)


def _load_star(
    warehouse: Warehouse, raw_df: DataFrame, first_day: date, last_day: date
) -> None:
    silver_df, days_df = run_concurrently(
        warehouse.spark,
        lambda: silver.load_registrations(warehouse, raw_df),
        lambda: calendars.load_silver(warehouse),
    )
    gold.load_registration_star(warehouse, silver_df, days_df, first_day, last_day)


def load_mart(warehouse: Warehouse, exports_df: DataFrame) -> DataFrame:
    """Load the calendar and registration star schema as in a full load, then build the monthly mart from them."""
    date_range = calendar.FIRST_DAY, calendar.LAST_DAY
    warehouse.begin_load()
    raw_df, _ = run_concurrently(
        warehouse.spark,
        lambda: bronze.load_registrations(warehouse, exports_df),
        lambda: calendars.load_bronze(warehouse, *date_range),
    )
    _load_star(warehouse, raw_df, *date_range)
    return gold.load_registration_mart(warehouse, warehouse.read(calendars.SILVER_DAYS))


def load_registration_layers(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Load already parsed registrations through bronze and silver into the address and model dimensions."""
    warehouse.begin_load()
    silver_df = silver.load_registrations(
        warehouse, warehouse.overwrite(bronze.REGISTRATIONS, raw_df)
    )
    run_concurrently(
        warehouse.spark,
        lambda: gold.load_dimension(warehouse, gold.DIM_ADDRESS, silver_df),
        lambda: gold.load_dimension(warehouse, gold.DIM_MAKE_MODEL, silver_df),
    )


def resume_registration_layers(
    spark: SparkSession, root: str, raw_df: DataFrame
) -> DataFrame:
    """Resume an interrupted ``load_registration_layers`` run and report each table as 'kept' or 'built'."""
    warehouse = ResumedWarehouse(spark, root)
    load_registration_layers(warehouse, raw_df)
    reused_tables = [
        table for table, action in warehouse.actions.items() if action == "kept"
    ]
    action = F.when(
        F.concat_ws(".", "layer", "table_name").isin(reused_tables), "kept"
    ).otherwise("built")
    return count_table_rows(warehouse, list(warehouse.actions)).withColumn(
        "action", action
    )


def count_table_rows(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for each table, ordered by layer and name.

    Counts are computed eagerly, so the report still reflects this load after a later one overwrites the tables.
    """
    sorted_tables = sorted(
        tables, key=lambda table: (LAYERS.index(parse_table_name(table)[0]), table)
    )
    counts = run_concurrently(
        warehouse.spark, *[warehouse.read(table).count for table in sorted_tables]
    )
    report_rows = [
        (*parse_table_name(table), count) for table, count in zip(sorted_tables, counts)
    ]
    return create_small_dataframe(
        warehouse.spark,
        report_rows,
        "layer string, table_name string, row_count bigint",
    )
