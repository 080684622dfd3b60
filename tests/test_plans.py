"""Test the physical plan properties that matter at scale: shuffle counts, scan pruning and operator placement."""

import re
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from plugmart import parallel, schemas
from plugmart.cli import JOBS
from plugmart.operators.latest import latest, without_copies
from plugmart.operators.skew import light_keys
from plugmart.plans.changes import history, merges, restatements
from plugmart.sources import exports, tables
from tests.support import (
    assert_rows,
    make_change,
    changes,
    get_data_file_mtimes,
    executed_plan,
    create_dataframe,
    recorded_plans,
    make_registrations,
    settings,
)

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, awkward_dir):
    changes_df = tables.changes(spark, awkward_dir)
    for df in latest(
        changes_df, ["dol_vehicle_id"], ["changed_at", "change_id"]
    ), without_copies(changes_df, "change_id"):
        _, before_shuffle = executed_plan(df).split("- Exchange ")
        assert re.search("WindowGroupLimit .* 1, Partial", before_shuffle)


def test_address_history_shuffles_each_input_once(spark, sample_dir):
    history_df = history.address_history(
        tables.registrations(spark, sample_dir), tables.changes(spark, sample_dir)
    )
    assert _count_shuffles(executed_plan(history_df)) == 2


@pytest.mark.parametrize("tasks_per_core", [1, 2, 6])
def test_upsert_shuffles_each_input_once(spark, warehouse, tasks_per_core):
    export_df = make_registrations(
        spark,
        *[
            {"dol_vehicle_id": str(i), "make": "old", "updated_at": "1"}
            for i in range(60)
        ],
        *[
            {"dol_vehicle_id": str(i), "make": "kept", "updated_at": "2"}
            for i in range(60)
        ],
        {"make": "nameless"},
    )
    changes_df = changes(
        spark,
        *[
            make_change(i, "2024-08-01", "2024-07-20", "update", str(i))
            for i in range(30)
        ],
        make_change(30, "2024-08-01", "2024-07-21", "delete", "0"),
        make_change(
            31, "2024-09-01", "2024-07-10", "update", "0", make="too late to revive"
        ),
        make_change(32, "2024-09-01", "2024-08-10", "update", None, make="nameless"),
    )
    num_partitions = str(tasks_per_core * parallel.cores(spark))
    with settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions},
    ):
        with recorded_plans(spark) as plans:
            current_df = merges.upsert_registrations(
                warehouse, export_df.union(export_df), changes_df.union(changes_df)
            )
    assert [_count_shuffles(plan) for plan in plans if "row_number" in plan] == [1, 1]
    expected = [(str(i), None, i) for i in range(1, 30)]
    expected += [(str(i), "kept", None) for i in range(30, 60)]
    assert_rows(current_df.select("dol_vehicle_id", "make", "last_change_id"), expected)


def test_upsert_deduplicates_skewed_key_before_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr(merges, "light_keys", partial(light_keys, heavy_rows=4))
    vehicle_ids = ["busy"] * 9 + ["quiet", "quiet", None]
    rows = [
        make_change(i, "2024-08-01", "2024-07-20", "update", vehicle_id)
        for i, vehicle_id in enumerate(vehicle_ids)
    ]
    with recorded_plans(spark) as plans:
        current_df = merges.upsert_registrations(
            warehouse, make_registrations(spark), changes(spark, *rows, *rows)
        )
    assert _count_shuffles(plans[-1]) == 2
    assert re.search(
        "WindowGroupLimit .* 1, Partial", plans[-1].rpartition("- Exchange ")[2]
    )
    assert_rows(
        current_df.select("dol_vehicle_id", "last_change_id"),
        [("busy", 8), ("quiet", 10)],
    )


@pytest.mark.parametrize(
    "heavy_rows, by_month", [(20_000, 0), (4, 1)], ids=["even", "busy outlet"]
)
def test_restatement_shuffles_by_month_only_for_skewed_outlets(
    spark, warehouse, monkeypatch, heavy_rows, by_month
):
    monkeypatch.setattr(restatements, "HEAVY_ROWS", heavy_rows, raising=False)
    rows = [
        (1, "Alba", None, "1", "2"),
        (1, "Alba", "", "1", "x"),
        (2, None, None, None, "3"),
        (3, "", "", "", None),
    ]
    sales_df = create_dataframe(
        spark,
        "outlet_id long, make string, model string, janv_12 string, feb_2012 string",
        rows,
    )
    header = "Make,Model,Logo,janv-12,Feb 2012\n"
    submissions = [
        (1, f"{header}Alba,,,,9"),
        (1, f"{header}Alba,,,,3\nAlba,,,,3"),
        (1, f"{header}Alba,,,,x"),
        (1, None),
    ]
    submissions += [(2, f"{header},,,7,"), (3, "")]
    files = [
        (file_id, outlet, datetime(2020, 1, 1), body)
        for file_id, (outlet, body) in enumerate(submissions)
    ]
    with recorded_plans(spark) as plans:
        restated_df = restatements.restate_sales(
            warehouse, sales_df, create_dataframe(spark, schemas.SALES_FILES, files)
        )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(.*month#.*\n(.*)", "\n".join(plans)
    )
    assert [
        bool(re.search("WindowGroupLimit .* 1, Partial", node))
        for node in shuffle_inputs
    ] == [True] * by_month
    assert _count_shuffles(executed_plan(restated_df)) == 0
    january = date(2012, 1, 1)
    february = date(2012, 2, 1)
    expected = [(1, "Alba", None, january, 2, None), (1, "Alba", None, february, 6, 1)]
    assert_rows(
        restated_df,
        expected + [(2, None, None, january, 7, 4), (2, None, None, february, 3, None)],
    )


@pytest.mark.parametrize("outlets", [300, 1200])
def test_restatement_rows_per_task_stay_bounded_as_outlet_count_grows(
    spark, warehouse, monkeypatch, outlets
):
    monkeypatch.setattr(parallel, "_GROUPED_ROWS_PER_TASK", 200, raising=False)
    schema = (
        "outlet_id long, make string, model string, janv_12 string, feb_2012 string"
    )
    sales_df = create_dataframe(
        spark, schema, [(outlet, "Alba", None, "1", "2") for outlet in range(outlets)]
    )
    body = "Make,Model,Logo,Feb 2012,mars-12\nAlba,,,3,4\nAlba,,,5,\n"
    received_at = datetime(2020, 1, 1)
    files = [
        {
            "file_id": outlet,
            "outlet_id": outlet,
            "received_at": received_at,
            "body": body,
        }
        for outlet in range(outlets)
    ]
    star_df = restatements.load_restated_star(
        warehouse, sales_df, create_dataframe(spark, schemas.SALES_FILES, files)
    )
    expected = [
        (20120101, 1, 1, outlets),
        (20120201, 8, 2, outlets),
        (20120301, 4, None, outlets),
    ]
    assert_rows(
        star_df.groupBy("date_key", "units", "original_units").count(), expected
    )
    output_files = get_data_file_mtimes(warehouse.path(restatements.RESTATED_SALES))
    assert max(pq.read_metadata(file).num_rows for file in output_files) <= 300


def test_as_of_query_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = executed_plan(JOBS["registrations_as_of"](spark, awkward_dir))
    assert (
        "LessThanOrEqual(load_date,2025-02-01)" in plan
        and "LessThan(changed_at,2025-01-01" in plan
    )
    assert "electric_utility" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "make_share_by_model_year",
        "range_price_statistics",
        "sales_versus_registrations",
    ],
)
def test_reports_scan_registrations_once_and_parse_after_aggregation(
    spark, sample_dir, job
):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan_lines = executed_plan(JOBS[job](spark, sample_dir)).splitlines()
    (scan_index,) = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "ev_registration" in line
    ]
    assert "regexp" not in "".join(plan_lines[:scan_index]).rpartition("- Exchange ")[2]
