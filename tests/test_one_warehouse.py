"""Test that jobs sharing a warehouse do not corrupt each other's tables."""

from plugmart.cli import JOBS
from plugmart.operators.quality import find_orphan_keys
from plugmart.storage.warehouse import ROOT_SETTING
from tests.support import assert_rows, collect_rows, settings

INCREMENTAL_JOBS = """
    persistent_staging_load transient_staging_load staging_compaction registration_upsert fleet_summary_refresh
    dim_address_incremental late_change_backfill sales_restatement_merge export_change_feed warehouse_incremental_load
    stream_export_ingest stream_silver_changes stream_registration_upsert stream_daily_changes stream_fact_lookup
    stream_county_fleet
""".split()
FULL_REFRESH_JOBS = """
    dim_day_load registration_history vehicle_lifecycle_load month_end_fleet utility_bridge_load
    fact_restated_sales_load fact_monthly_sales_load registration_mart_load fact_registration_load
""".split()
SALES_FOREIGN_KEYS = {"model_key": "dim_sales_model", "date_key": "dim_sales_month"}
STAR_SCHEMAS = {
    "fact_registration": {
        "date_key": "dim_day",
        "location_key": "dim_location",
        "car_key": "dim_car_spec",
        "vehicle_key": "dim_car",
    },
    "fact_current_vehicle": {
        "date_key": "dim_day",
        "location_key": "dim_current_location",
        "car_key": "dim_current_car",
    },
    "fact_restated_sales": SALES_FOREIGN_KEYS,
    "fact_monthly_sales": SALES_FOREIGN_KEYS,
}


def test_jobs_do_not_interfere_in_shared_warehouse(spark, warehouse, awkward_dir):
    with settings(spark, {ROOT_SETTING: warehouse.root}):
        initial_results = {
            job: collect_rows(JOBS[job](spark, awkward_dir)) for job in INCREMENTAL_JOBS
        }
        for job in FULL_REFRESH_JOBS:
            JOBS[job](spark, awkward_dir)
        expected_dtypes = spark.table("gold.fact_registration").dtypes
        JOBS["warehouse_full_load"](spark, awkward_dir)
        assert spark.table("gold.fact_registration").dtypes == expected_dtypes
        for job, rows in initial_results.items():
            assert_rows(JOBS[job](spark, awkward_dir), rows)
    for fact, dimensions in STAR_SCHEMAS.items():
        for key, dimension in dimensions.items():
            assert find_orphan_keys(
                spark.table(f"gold.{fact}"), spark.table(f"gold.{dimension}"), key
            ).isEmpty()
