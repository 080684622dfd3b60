"""Tests for crash recovery, idempotency and skew handling in incremental loads."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plugmart import QualityError
from plugmart.operators.skew import heavy_values
from plugmart.plans.changes import (
    history,
    incremental,
    jobs,
    merges,
    restatements,
    staging,
)
from plugmart.plans.changes.counts import FleetCounts, refresh_make_summary
from plugmart.plans.changes.feed import prepare_pending_loads
from plugmart.sources import tables
from plugmart.storage.keyed import KeyedTable
from plugmart.storage.parts import CommitLog, PartitionedTable
from plugmart.storage.warehouse import ROOT_SETTING, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_change,
    changes,
    get_data_file_mtimes,
    executed_plan,
    recorded_plans,
    make_registrations,
    collect_rows,
    settings,
    stopping_at,
)

SQL_DIR = Path(history.__file__).parent


@pytest.fixture
def export(spark):
    return make_registrations(
        spark,
        {"dol_vehicle_id": "1", "make": "A", "county": "stale", "updated_at": "1"},
        {"dol_vehicle_id": "1", "make": "A", "county": "North", "updated_at": "2"},
        {"dol_vehicle_id": "2", "make": "B", "county": "North"},
    )


@pytest.fixture
def feed(spark):
    county_update = make_change(
        1, "2024-08-01", "2024-07-20", "update", "1", make="A", county="South"
    )
    return changes(
        spark,
        county_update,
        county_update,
        make_change(2, "2024-08-01", "2024-07-21", "delete", "2"),
        make_change(
            3,
            "2024-09-01",
            "2024-07-10",
            "update",
            "2",
            make="B",
            county="too late to revive",
        ),
        make_change(4, "2024-09-01", "2024-08-10", "update", None, make="C"),
        make_change(5, "2024-10-01", "2024-09-05", "update", "3"),
    )


LOADS = {
    "transient": lambda warehouse, _, feed: staging.stage_transient(warehouse, feed),
    "persistent": lambda warehouse, _, feed: staging.stage_persistent(warehouse, feed),
    "change fact": lambda warehouse, _, feed: merges.backfill_change_fact(
        warehouse, feed
    ),
    "upsert": merges.upsert_registrations,
    "summary": refresh_make_summary,
    "addresses": merges.grow_addresses,
    "mixed": lambda warehouse, _, feed: staging.stage_mixed(
        warehouse, feed, recent_loads=1
    ),
}


@pytest.mark.parametrize("load", LOADS.values(), ids=LOADS)
def test_load_recovers_from_repeated_crashes_and_is_idempotent(
    spark, warehouse, export, feed, load
):
    expected = collect_rows(load(Warehouse.new(spark), export, feed))
    for _ in range(2):
        with stopping_at(CommitLog, "record", call=2):
            load(warehouse, export, feed)
    assert_rows(load(warehouse, export, feed), expected)
    mtimes = get_data_file_mtimes(warehouse.root)
    assert_rows(load(warehouse, export, feed), expected)
    assert get_data_file_mtimes(warehouse.root) == mtimes


def test_late_update_does_not_restore_deleted_row_after_compaction(
    warehouse, export, feed
):
    merges.upsert_registrations(
        warehouse, export, feed.filter("load_date = '2024-08-01'")
    )
    current = merges.upsert_registrations(warehouse, export, feed)
    assert_rows(
        current.select("dol_vehicle_id", "county", "last_change_id"),
        [("1", "South", 1), ("3", None, 5)],
    )


def test_crash_between_state_and_count_commits_loses_no_updates(
    warehouse, export, feed
):
    counts = FleetCounts(warehouse, "sample", ["county"])
    counts.start(export)
    with stopping_at(CommitLog, "record", call=2):
        counts.apply(["all"], feed, F.lit("all"))
    counts = FleetCounts(warehouse, "sample", ["county"])
    assert_rows(counts.current(), [("North", 2)])
    counts.apply(["all"], feed, F.lit("all"))
    assert_rows(counts.current(), [("South", 1), (None, 1)])


def test_transient_staging_keeps_only_latest_load(spark, warehouse, feed):
    staging.stage_transient(warehouse, feed)
    assert_rows(spark.table(staging.TRANSIENT).select("change_id"), [(5,)])


def test_transient_staging_fails_on_row_count_mismatch(warehouse, feed, monkeypatch):
    overwrite = Warehouse.overwrite
    monkeypatch.setattr(
        Warehouse,
        "overwrite",
        lambda self, table, df: overwrite(self, table, df.distinct()),
    )
    with pytest.raises(QualityError, match="2024-08-01 has 2 rows instead of 3"):
        staging.stage_transient(warehouse, feed)


def test_compaction_drops_superseded_changes_and_preserves_recent_partitions(
    spark, warehouse, feed
):
    staging.stage_mixed(warehouse, feed, recent_loads=2)
    recent_partition_dir = staging.partitioned_by_load_date(
        warehouse, staging.MIXED
    ).folder("2024-10-01")
    recent_mtimes = get_data_file_mtimes(recent_partition_dir)
    compacted = staging.stage_mixed(warehouse, feed, recent_loads=1)
    assert_rows(
        compacted.select("change_id", "tier"),
        [(1, "compacted"), (2, "compacted"), (5, "recent")],
    )
    assert get_data_file_mtimes(recent_partition_dir) == recent_mtimes
    expected_df = feed.filter("change_id in (1, 2, 5)").distinct()
    assert_rows(
        spark.table(staging.MIXED).select(*feed.columns), collect_rows(expected_df)
    )


def test_compaction_preserves_persistent_staging_and_is_idempotent(warehouse, feed):
    staging.stage_persistent(warehouse, feed)
    staging.stage_mixed(warehouse, feed, recent_loads=1)
    mtimes = get_data_file_mtimes(warehouse.root)
    assert staging.stage_mixed(warehouse, feed, recent_loads=1).count() == 3
    assert_rows(
        staging.stage_persistent(warehouse, feed), collect_rows(feed.distinct())
    )
    assert get_data_file_mtimes(warehouse.root) == mtimes


def test_committed_load_allows_replay_but_rejects_new_changes(spark, warehouse, feed):
    staging.stage_persistent(warehouse, feed)
    assert staging.stage_persistent(warehouse, feed.union(feed)).count() == 5
    late_change = changes(
        spark, make_change(6, "2024-09-01", "2024-08-30", "insert", "9")
    )
    with pytest.raises(
        QualityError, match="2024-09-01 was finished with 2 changes and now has 3"
    ):
        staging.stage_persistent(warehouse, feed.union(late_change))


def test_incremental_load_resumes_between_layers_and_dimensions_are_append_only(
    spark, warehouse, export, feed
):
    with stopping_at(incremental._IncrementalStarSchema, "keyed", call=3):
        incremental.load_incrementally(warehouse, export, feed)
    assert_rows(
        spark.table(incremental.FACT).select("dol_vehicle_id", "change_id"), [("1", 1)]
    )
    mtimes_after_crash = get_data_file_mtimes(warehouse.root)
    fleet = incremental.load_incrementally(warehouse, export, feed)
    assert_rows(
        fleet.select("dol_vehicle_id", "county", "last_change_id"),
        [("1", "South", 1), ("3", None, 5)],
    )
    mtimes_after_resume = get_data_file_mtimes(warehouse.root)
    assert mtimes_after_crash.items() < mtimes_after_resume.items()
    cars = spark.table("gold.dim_current_car").select("make", "part")
    assert_rows(cars, [("A", "start"), ("B", "start"), (None, "2024-10-01")])
    incremental.load_incrementally(warehouse, export, feed)
    assert get_data_file_mtimes(warehouse.root) == mtimes_after_resume


def test_incremental_load_avoids_redundant_table_scans(spark, warehouse, export, feed):
    with recorded_plans(spark) as plans:
        incremental.load_incrementally(warehouse, export, feed)
    scans = re.findall(r"FileScan .*", "\n".join(plans))
    # Two scans for dimension members (initial load, then all loads together), plus one per fact partition.
    assert sum(incremental.VEHICLES in scan for scan in scans) == 2 + 4
    # One scan each to validate the initial load, find the members of all loads, validate them, and size the lookup.
    assert sum("dim_current_car" in scan for scan in scans) == 4


@pytest.mark.parametrize(
    "options", [{}, {"bucket_bytes": 2_000}], ids=["one batch", "small batches"]
)
def test_dimension_member_is_stored_with_first_load_that_references_it(
    spark, warehouse, monkeypatch, options
):
    monkeypatch.setattr(incremental, "KeyedTable", partial(KeyedTable, **options))
    export = make_registrations(spark, {"make": "nameless"})
    feed = changes(
        spark,
        make_change(1, "2024-08-01", "2024-07-01", "delete", "1", make="B"),
        make_change(2, "2024-09-01", "2024-08-01", "insert", "2", make="overwritten"),
        make_change(3, "2024-09-01", "2024-08-02", "update", "2"),
        make_change(4, "2024-09-01", "2024-08-03", "insert", None, make="nameless"),
        make_change(5, "2024-10-01", "2024-09-01", "insert", "3"),
        make_change(6, "2024-10-01", "2024-09-02", "insert", "4", make="B"),
        make_change(7, "2024-10-01", "2024-07-02", "update", "2", make=""),
        make_change(
            8,
            "2024-10-01",
            "2024-09-03",
            "delete",
            "5",
            make="only deleted",
            county="only deleted",
        ),
    )
    fleet = incremental.load_incrementally(warehouse, export, feed.union(feed))
    expected = [("2", None, 3), ("3", None, 5), ("4", "B", 6)]
    assert_rows(fleet.select("dol_vehicle_id", "make", "last_change_id"), expected)
    cars = spark.table("gold.dim_current_car").select("make", "part")
    assert_rows(cars, [(None, "2024-09-01"), ("B", "2024-10-01"), ("", "2024-10-01")])
    assert_rows(
        spark.table("gold.dim_current_location").select("county", "part"),
        [(None, "2024-09-01")],
    )


def test_duplicate_dimension_member_fails_load_before_writing_facts(
    spark, warehouse, export, feed
):
    incremental.load_incrementally(warehouse, export, changes(spark))
    cars = PartitionedTable(warehouse, "gold.dim_current_car")
    cars.add("copy", cars.read())
    with pytest.raises(QualityError, match="lacks or repeats"):
        incremental.load_incrementally(warehouse, export, feed)
    assert_rows(
        spark.table(incremental.FACT).select("dol_vehicle_id", "change_id"),
        [("1", None), ("2", None)],
    )


def test_only_skewed_dimension_join_is_salted(spark, warehouse, export, monkeypatch):
    monkeypatch.setattr(
        incremental, "heavy_values", partial(heavy_values, heavy_rows=1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fleet = incremental.load_incrementally(warehouse, export, changes(spark))
        (salted_join,) = re.findall(r"SortMergeJoin .*_salt.*", executed_plan(fleet))
    assert "location_key" in salted_join
    assert_rows(
        fleet.select("dol_vehicle_id", "county", "make"),
        [("1", "North", "A"), ("2", "North", "B")],
    )


def test_late_arriving_rows_do_not_rewrite_change_fact_files(spark, warehouse, feed):
    merges.backfill_change_fact(warehouse, feed.filter("load_date = '2024-08-01'"))
    mtimes = get_data_file_mtimes(warehouse.root)
    merges.backfill_change_fact(warehouse, feed)
    assert mtimes.items() < get_data_file_mtimes(warehouse.root).items()
    assert_rows(
        spark.table(merges.FACT_CHANGE)
        .filter("month = '2024-07-01'")
        .select("change_id"),
        [(1,), (2,), (3,)],
    )


def test_restatements_are_order_independent_and_idempotent(
    spark, warehouse, awkward_dir
):
    sales = tables.sales(spark, awkward_dir)
    files = tables.sales_files(spark, awkward_dir)
    expected = collect_rows(
        restatements.restate_sales(Warehouse.new(spark), sales, files)
    )
    is_older = F.dayofmonth("received_at") == 1
    for batch_filter in (~is_older, is_older, is_older):
        result = restatements.restate_sales(
            warehouse, sales, files.filter(batch_filter)
        )
    assert_rows(result, expected)
    mtimes = get_data_file_mtimes(warehouse.root)
    restatements.restate_sales(warehouse, sales, files)
    assert get_data_file_mtimes(warehouse.root) == mtimes


@pytest.mark.parametrize(
    "day, copied", [("id div 10", False), ("id % 8", True)], ids=["in order", "mixed"]
)
def test_feed_is_repartitioned_only_when_files_span_many_loads(
    spark, tmp_path, day, copied
):
    df = spark.range(80, numPartitions=8).selectExpr(
        f"date_add(date'2024-01-01', int({day})) as load_date", "id"
    )
    df = df.withColumnRenamed("id", "change_id")
    commit_log = CommitLog(spark, str(tmp_path / "table"))
    commit_log.record("2024-01-02")
    df.write.parquet(str(tmp_path / "feed"))
    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    loads = prepare_pending_loads(feed_df, commit_log)
    assert [(load.load_date.day, load.row_count) for load in loads] == [
        (day, 10) for day in (1, 3, 4, 5, 6, 7, 8)
    ]
    assert_rows(loads[1].rows, collect_rows(df.filter("load_date = '2024-01-03'")))
    assert set(loads[1].rows.inputFiles()).isdisjoint(feed_df.inputFiles()) == copied


def test_change_feed_derived_from_exports_reproduces_latest_export(
    spark, warehouse, export, tmp_path
):
    second_export = make_registrations(
        spark,
        {"dol_vehicle_id": "1", "make": "A", "county": "South"},
        {"dol_vehicle_id": "3"},
    )
    third_export = make_registrations(
        spark,
        {"dol_vehicle_id": "2", "make": "B"},
        {"dol_vehicle_id": "3"},
        {"make": "nameless"},
    )
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    with settings(spark, {ROOT_SETTING: warehouse.root}):
        for day, prior, current in (july, export, second_export), (
            august,
            second_export,
            third_export,
        ):
            prior.write.parquet(f"{tmp_path}/{day}/ev_registration_prior")
            current.write.parquet(f"{tmp_path}/{day}/ev_registration")
            jobs.export_change_feed(spark, f"{tmp_path}/{day}", day)
        mtimes = get_data_file_mtimes(warehouse.root)
        feed = jobs.export_change_feed(spark, f"{tmp_path}/{august}", august)
        assert (
            get_data_file_mtimes(warehouse.root) == mtimes
            and feed.select("change_id").distinct().count() == 5
        )
        expected_changes = [
            (july, "update", "1"),
            (july, "delete", "2"),
            (july, "insert", "3"),
        ]
        expected_changes += [(august, "delete", "1"), (august, "insert", "2")]
        assert_rows(feed.select("load_date", "op", "dol_vehicle_id"), expected_changes)
        with pytest.raises(ValueError, match="already goes up to 2024-08-01"):
            jobs.export_change_feed(spark, f"{tmp_path}/{july}", date(2024, 7, 15))
        current = jobs.registration_upsert(
            spark, f"{tmp_path}/{august}", source="exports"
        )
    assert_rows(
        current.select("dol_vehicle_id", "make", "county"),
        [("2", "B", None), ("3", None, None)],
    )


@pytest.mark.parametrize(
    "job, query",
    [
        ("registration_history", history.address_history),
        ("county_moves", history.moves_between_counties),
    ],
)
def test_splitting_skewed_vehicle_keys_preserves_results(
    spark, awkward_dir, job, query
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = query(
            tables.registrations(spark, awkward_dir),
            tables.changes(spark, awkward_dir),
            heavy_rows=4,
        )
        assert_matches_sql(result, (SQL_DIR / f"{job}.sql").read_text(), awkward_dir)
