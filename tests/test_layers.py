"""Test full loads from files, resuming interrupted loads, and publishing. The malformed files are synthetic."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plugmart import LoadOptions, QualityError, load_warehouse
from plugmart.cli import main
from plugmart.operators import calendar
from plugmart.operators.dimensions import Dimension
from plugmart.plans.layers import bronze, calendars, gold, jobs, loads
from plugmart.schemas import RECORD_FIELDS
from plugmart.sources import exports, files
from plugmart.storage.database import Database
from plugmart.storage.warehouse import ROOT_SETTING
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_registrations,
    collect_rows,
    settings,
    stopping_at,
)


@pytest.fixture
def downloads(tmp_path):
    folder = tmp_path / "downloads"
    (folder / "outlet_id=7").mkdir(parents=True)
    record = dict.fromkeys(RECORD_FIELDS) | {
        "sid": "s1",
        "created_at": "1600000000",
        "make": "Alba",
        "electric_range": 12.5,
        "electric_utility": "A||B",
    }
    data = [list(record.values()), list(record.values()), ["short", None]]
    (folder / "page-1.json").write_text(json.dumps({"data": data}, indent=2))
    (folder / "page-2.json").write_text('{"data": [["cut off')
    (folder / "outlet_id=7" / "sales.csv").write_text(
        "\ufeffMake,Model,Logo,janv-12,Q1\nAlba,One,,3,\ntoo,short\n"
    )
    (folder / "other.csv").write_text("Brand,Name\n")
    return str(folder)


def _make_load_options(spark, downloads, warehouse, **options):
    return LoadOptions(
        files.export_files(spark, downloads),
        files.sales_files(spark, downloads),
        warehouse.root,
        **options,
    )


def test_full_load_quarantines_bad_records_and_is_idempotent(
    spark, downloads, warehouse, capsys
):
    main(
        [
            "load",
            "--exports",
            downloads,
            "--sales",
            downloads,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert "fact_registration" in capsys.readouterr().out
    silver_df = spark.table("silver.ev_registration").select(
        "make", "electric_range", "electric_utility_1"
    )
    assert_rows(silver_df, [("Alba", 12, "B")] * 2)
    assert_rows(
        spark.table("bronze.ev_sales").select("model", "date", "sales"),
        [("One", "Jan 2012", "3"), ("One", None, None)],
    )
    assert_rows(
        spark.table("bronze.ev_registration_quarantine").select(
            "reason", "values", "body"
        ),
        [
            ("wrong_width", ["short", None], None),
            ("unreadable", None, '{"data": [["cut off'),
        ],
    )
    assert_rows(
        spark.table("bronze.ev_sales_quarantine").select("reason", "fields", "body"),
        [("wrong_width", ["too", "short"], None), ("unreadable", None, "Brand,Name\n")],
    )
    star_join = "gold.fact_registration JOIN gold.dim_car USING (vehicle_key) JOIN gold.dim_location USING (location_key)"
    assert_rows(
        spark.sql(f"SELECT make, county FROM {star_join}"), [("Alba", None)] * 2
    )
    date_join = "gold.fact_registration JOIN silver.day USING (date_key) JOIN gold.dim_car_spec USING (car_key)"
    assert_rows(
        spark.sql(f"SELECT make, date FROM {date_join}"),
        [("Alba", date(2020, 9, 13))] * 2,
    )

    first_load_rows = {
        table: collect_rows(spark.table(table)) for table in loads.FULL_LOAD_TABLES
    }
    load_warehouse(spark, _make_load_options(spark, downloads, warehouse))
    for table, rows in first_load_rows.items():
        assert_rows(spark.table(table), rows)


def _format_multiline_export(records: list) -> str:
    meta = json.dumps({"view": {"columns": [{"flags": ["hidden"]}]}}, indent=2)
    records_json = "\n, ".join(map(json.dumps, records))
    return f'{{\n  "meta" : {meta},\n  "data" : [ {records_json} ]\n}}\n'


def test_line_reader_partitions_large_export_and_matches_whole_file_reader(
    spark, tmp_path
):
    records = [[f"s{index}", "] ]", 12.5, [index]][: index % 5] for index in range(500)]
    for name, file_records in {
        "many": records,
        "one": [["a", ["b"]]],
        "none": [],
    }.items():
        (tmp_path / f"{name}.json").write_text(_format_multiline_export(file_records))
    whole_file_df = (
        exports.records(files.export_files(spark, str(tmp_path)))
        .select("values")
        .dropna()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        split_df = (
            exports.records(files.export_lines(spark, str(tmp_path)))
            .select("values")
            .dropna()
        )
        assert_rows(split_df, collect_rows(whole_file_df))
        rows_per_partition = Counter(
            collect_rows(split_df.select(F.spark_partition_id()))
        )
    assert rows_per_partition.total() == 501 and max(rows_per_partition.values()) < 200


@pytest.mark.parametrize(
    "text",
    [
        json.dumps({"data": [[1]]}),
        json.dumps({"data": [[1]]}, indent=2),
        _format_multiline_export([[1], [2], [3]])[:-9],
    ],
    ids=["one line", "one value per line", "cut off"],
)
def test_line_reader_rejects_unsupported_export_layout(spark, tmp_path, text):
    (tmp_path / "export.json").write_text(text)
    with pytest.raises(QualityError, match="export.json"):
        files.export_lines(spark, str(tmp_path))


def test_sales_files_derive_outlet_id_from_path(spark, downloads):
    assert_rows(
        files.sales_files(spark, downloads).select("outlet_id"), [(7,), (None,)]
    )


def test_sales_jobs_read_wide_csv_directly(spark, tmp_path):
    (tmp_path / "ev_sales.csv").write_text(
        'Make,Model,Logo,janv-12,Feb 2012\nAlba,"One,\n""S""",,3,\n'
    )
    expected = [
        (0, "Alba", 'One,\n"S"', None, *cell)
        for cell in [("Jan 2012", "3"), ("Feb 2012", None)]
    ]
    assert_rows(jobs.sales_unpivot(spark, str(tmp_path)), expected)
    assert_rows(
        jobs.fact_monthly_sales_load(spark, str(tmp_path)).select("units"),
        [(3,), (None,)],
    )


def test_full_load_resumes_without_rewriting_bronze(spark, downloads, warehouse):
    with stopping_at(calendars, "load_silver"):
        load_warehouse(spark, _make_load_options(spark, downloads, warehouse))
    bronze_mtimes = get_data_file_mtimes(f"{warehouse.root}/bronze")
    counts = load_warehouse(
        spark, _make_load_options(spark, downloads, warehouse, resume=True)
    )
    assert ("gold", "fact_registration", 2) in collect_rows(counts)
    assert get_data_file_mtimes(f"{warehouse.root}/bronze") == bronze_mtimes


def test_resume_does_not_reuse_tables_from_earlier_load(spark, downloads, warehouse):
    warehouse.begin_load()
    bronze.load_sales(warehouse, files.sales_files(spark, downloads))
    Path(downloads, "outlet_id=7", "sales.csv").write_text(
        "Make,Model,Logo,janv-12\nAlba,Two,,5\n"
    )
    with stopping_at(bronze, "load_sales"):
        load_warehouse(spark, _make_load_options(spark, downloads, warehouse))
    load_warehouse(spark, _make_load_options(spark, downloads, warehouse, resume=True))
    assert_rows(spark.table(bronze.SALES).select("model", "sales"), [("Two", "5")])


def test_resume_rebuilds_incomplete_or_stale_tables(spark, warehouse):
    def resume(raw_df):
        report = loads.resume_registration_layers(spark, warehouse.root, raw_df)
        return [(row.row_count, row.action) for row in report.collect()]

    old_df = make_registrations(spark, {"make": "Old"})
    new_df = make_registrations(spark, {"make": "A"}, {"make": "B"})
    loads.load_registration_layers(warehouse, old_df)
    assert resume(old_df) == [(1, "kept")] * 4

    # Simulate a load interrupted after bronze: downstream layers are still marked complete by the previous load.
    warehouse.overwrite("bronze.ev_registration", new_df)
    assert resume(new_df) == [(2, "kept"), (2, "built"), (1, "built"), (2, "built")]

    Path(warehouse.path("gold.dim_address"), "_SUCCESS").unlink()
    spark.sql("DROP TABLE silver.ev_registration")
    assert resume(new_df) == [(2, "kept"), (2, "kept"), (1, "built"), (2, "kept")]
    assert_rows(spark.table("silver.ev_registration").select("make"), [("A",), ("B",)])


def test_duplicate_dimension_key_fails_load(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        Dimension,
        "members",
        lambda self, df: df.select(self.key_column(), *self.attributes),
    )
    with pytest.raises(QualityError, match="gold.dim_address repeats keys.*Alba"):
        gold.load_dimension(
            warehouse,
            gold.DIM_ADDRESS,
            make_registrations(spark, {"city": "Alba"}, {"city": "Alba"}),
        )


def test_fact_load_preserves_extended_day_dimension(spark, warehouse, empty_dir):
    gold.load_days(warehouse, calendar.days(spark, first=date(2019, 12, 31)))
    with settings(spark, {ROOT_SETTING: warehouse.root}):
        jobs.fact_registration_load(spark, empty_dir)
    assert spark.table(gold.DIM_DAY).count() == 3655


def test_day_count_mismatch_fails_load(spark, warehouse, monkeypatch):
    days_df = calendar.days(spark)
    monkeypatch.setattr(
        calendar, "days", lambda *_: days_df.filter("date_key != 20200229")
    )
    with pytest.raises(QualityError, match="3653 rows instead of 3654"):
        calendars.load_bronze(warehouse, calendar.FIRST_DAY, calendar.LAST_DAY)


def test_cli_publishes_warehouse_and_runs_report(spark, downloads, warehouse, tmp_path):
    database = Database.embedded(spark, str(tmp_path / "database"))
    report_path = str(tmp_path / "report")
    bronze.load_registrations(warehouse, files.export_files(spark, downloads))
    with settings(spark, {"spark.plugmart.jdbc.url": database.url}):
        main(["publish", "--warehouse", warehouse.root])
    assert_rows(
        database.read(spark, "mrt", "dim_make_model").select("make", "model"),
        [("Alba", None)],
    )
    main(
        [
            "run",
            "duplicate_registrations",
            "--data",
            f"{warehouse.root}/bronze",
            "--output",
            report_path,
        ]
    )
    assert_rows(spark.read.parquet(report_path), [("s1", None, 2, 1)])


def test_jdbc_connection_uses_session_config(spark):
    # The URL and user are placeholders; no connection is opened.
    with settings(
        spark,
        {
            "spark.plugmart.jdbc.url": "jdbc:postgresql://db.example/cars",
            "spark.plugmart.jdbc.user": "loader",
        },
    ):
        assert Database.of(spark) == Database(
            "jdbc:postgresql://db.example/cars", {"user": "loader"}
        )
