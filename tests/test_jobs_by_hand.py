"""Test jobs on small synthetic inputs, with expected results calculated by hand from each job's rules."""

import json
from datetime import date, datetime, timezone

import pytest

from plugmart.cli import JOBS
from plugmart.schemas import RECORD_FIELDS
from tests.awkward_tables import write_tables
from tests.support import assert_rows, make_change

_COLUMN_ALIASES = {
    "number": "dol_vehicle_id",
    "kind": "electric_vehicle_type",
    "miles": "electric_range",
    "year": "model_year",
    "point": "vehicle_location",
    "tract": "census_tract_2020",
    "district": "legislative_district",
}

day = date.fromisoformat
moment = datetime.fromisoformat


def records(fields: str, *rows: tuple) -> list[dict]:
    """Build registration records from rows of the given fields, generating a unique ``sid`` unless one is provided."""
    columns = [_COLUMN_ALIASES.get(name, name) for name in fields.split()]
    defaults = {
        "id": "0",
        "position": "0",
        "created_at": "1600000000",
        "updated_at": "1",
    }
    return [
        {"sid": f"s{index}", **defaults, **dict(zip(columns, row, strict=True))}
        for index, row in enumerate(rows)
    ]


def noon_epoch_seconds(date_str: str) -> str:
    return str(
        int(moment(f"{date_str} 12:00").replace(tzinfo=timezone.utc).timestamp())
    )


def make_sales_row(
    outlet_id: int, make: str | None, model: str | None, **monthly_sales: str
) -> dict:
    return {"outlet_id": outlet_id, "make": make, "model": model, **monthly_sales}


def make_export_document(export_id: int, fetched_at: str, body) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"export_id": export_id, "fetched_at": moment(fetched_at), "body": text}


def described(
    dataset_id: int,
    name: str | None,
    source_columns: list | None = None,
    **extra_fields,
) -> dict:
    strategy = source_columns and {
        "source_columns": source_columns,
        "type": "derived",
        "parameters": {"region": name},
    }
    return {
        "dataset_id": dataset_id,
        "fieldName": name,
        "computationStrategy": strategy,
        **extra_fields,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def test_daily_registrations(run):
    days = [
        ("A", "2024-01-05"),
        ("A", "2024-01-05"),
        ("A", "2024-01-07"),
        ("A", "2024-01-12"),
        ("A", "2019-12-31"),
    ]
    rows = [
        (state, noon_epoch_seconds(date_str))
        for state, date_str in [*days, (None, "2020-01-01")]
    ]
    assert_rows(
        run(
            "daily_registrations",
            ev_registration=records("state created_at", *rows, ("A", "soon")),
        ),
        [
            ("A", day("2024-01-05"), 0, 2, 2, 2),
            ("A", day("2024-01-06"), 1, 0, 2, 2),
            ("A", day("2024-01-07"), 1, 1, 3, 3),
            *[("A", date(2024, 1, gap_day), 0, 0, 3, 3) for gap_day in (8, 9, 10, 11)],
            ("A", day("2024-01-12"), 0, 1, 2, 4),
            (None, day("2020-01-01"), 0, 1, 1, 1),
        ],
    )


def test_weekly_registrations_across_year_boundaries(run):
    days = "2019-12-29 2019-12-30 2020-01-01 2021-01-02 2024-01-01 2024-01-07 2024-12-30".split()
    rows = records(
        "kind created_at",
        *[("B", noon_epoch_seconds(date_str)) for date_str in days],
        (None, noon_epoch_seconds("2024-01-06")),
        ("B", ""),
    )
    assert_rows(
        run("weekly_registrations", ev_registration=rows),
        [
            (2020, 1, "B", day("2020-01-01"), 1, 0, 1.0),
            (2021, 53, "B", day("2021-01-01"), 1, 1, 1.0),
            (2024, 1, "B", day("2024-01-01"), 3, 1, 0.75),
            (2024, 1, None, day("2024-01-01"), 1, 1, 0.25),
        ],
    )
    assert_rows(
        run("iso_weekly_registrations", ev_registration=rows),
        [
            (2019, 52, "B", day("2019-12-23"), 1, 1, 1.0),
            (2020, 1, "B", day("2019-12-30"), 2, 0, 1.0),
            (2020, 53, "B", day("2020-12-28"), 1, 1, 1.0),
            (2024, 1, "B", day("2024-01-01"), 2, 1, 2 / 3),
            (2024, 1, None, day("2024-01-01"), 1, 1, 1 / 3),
            (2025, 1, "B", day("2024-12-30"), 1, 0, 1.0),
        ],
    )


def test_registration_month_matrix(run):
    days = [
        (" a,b", "2019-01-31"),
        (" a,b", "2019-12-01"),
        (" a,b", "2019-12-31"),
        ("", "2020-02-29"),
    ]
    rows = records(
        "make created_at",
        *[(make, noon_epoch_seconds(date_str)) for make, date_str in days],
        ("", "-1"),
    )
    expected = [
        (" a,b", None, 2019, 1, *[0] * 10, 2),
        ("", None, 2020, 0, 1, *[0] * 10),
    ]
    assert_rows(run("registration_month_matrix", ev_registration=rows), expected)


def test_eligibility_cube(run):
    rows = records(
        "kind year miles", ("B", "20", "10"), ("B", "20", "21.9"), ("P", "20", "0")
    )
    groupings = [(0, "20"), (1, None), (2, "20"), (3, None)]
    expected = [
        (grouping_id, "B", None, year, 2, 2, 15.5) for grouping_id, year in groupings
    ]
    expected += [
        (grouping_id, "P", None, year, 1, 0, None) for grouping_id, year in groupings
    ]
    expected += [
        (grouping_id + 4, None, None, year, 3, 2, 15.5)
        for grouping_id, year in groupings
    ]
    assert_rows(run("eligibility_cube", ev_registration=rows), expected)


def test_fleet_geography_rollup(run):
    rows = records(
        "state county city number make model",
        ("S", "C", "a", "1", "M", "x"),
        ("S", "C", "b", "1", "M", "x"),
        ("S", "C", "b", None, "M", "y"),
        ("S", None, None, "2", "M", None),
    )
    assert_rows(
        run("fleet_geography_rollup", ev_registration=rows),
        [
            ("city", "S", "C", "a", 1, 1, 1),
            ("city", "S", "C", "b", 2, 1, 2),
            ("city", "S", None, None, 1, 1, 0),
            ("county", "S", "C", None, 3, 1, 2),
            ("county", "S", None, None, 1, 1, 0),
            ("state", "S", None, None, 4, 2, 2),
            ("total", None, None, None, 4, 2, 2),
        ],
    )


def test_location_grid_density(run):
    points = [
        *["POINT (0.1 0.1)"] * 2,
        "POINT (-0.1 0.25)",
        "POINT (0.5 0)",
        "POINT (181 0)",
        "POINT EMPTY",
    ]
    result = run(
        "location_grid_density", ev_registration=records("point", *zip(points))
    )
    assert_rows(result, [(0, 0, 2, 3, 0.5), (-1, 1, 1, 3, 0.25), (2, 0, 1, 1, 0.25)])


def test_vehicles_within_radius(run):
    # At the equator, 0.04 degrees of longitude is about 4.4 km.
    west = "POINT (179.94 0)"
    middle = "POINT (179.98 0)"
    east = "POINT (-179.98 0)"
    result = run(
        "vehicles_within_radius",
        ev_registration=records("point", *zip([west, west, middle, east, None])),
    )
    assert_rows(result, [(west, 2, 2, 3), (middle, 1, 3, 4), (east, 1, 2, 2)])


def test_make_share_by_model_year(run):
    rows = records(
        "year make",
        ("2020", "A"),
        ("2021.0", "A"),
        (" 2021", None),
        ("2023", "A"),
        ("MY21", "A"),
    )
    expected = [
        (2020, "A", 1, 1.0, None),
        (2021, "A", 1, 0.5, 1.0),
        (2021, None, 1, 0.5, 0.0),
    ]
    expected += [(2023, "A", 1, 1.0, None)]
    assert_rows(run("make_share_by_model_year", ev_registration=rows), expected)


def test_range_price_statistics(run):
    rows = records(
        "miles base_msrp",
        ("10", "0"),
        ("20", "$5"),
        ("30", "7.9"),
        ("100", None),
        ("-1", ""),
    )
    expected = [(None, None, "electric_range", 4, 10, 100, 40.0, 20, 100)]
    expected += [(None, None, "base_msrp", 1, 7, 7, 7.0, 7, 7)]
    assert_rows(run("range_price_statistics", ev_registration=rows), expected)


def test_top_models_per_county(run):
    rows = records(
        "state county make model",
        *[("S", "C", "M", model) for model in [*"zzzaBcde", None]],
    )
    expected = [
        ("S", "C", rank, "M", model, 1, 0.125) for rank, model in enumerate("Bacd", 2)
    ]
    assert_rows(
        run("top_models_per_county", ev_registration=rows),
        [("S", "C", 1, "M", "z", 3, 0.375), *expected],
    )


def test_utility_fleet_totals(run):
    rows = records(
        "electric_utility postal_code",
        ("A||B|C", "1"),
        ("A|A", "2"),
        ("|B", None),
        ("A|||B", "1"),
    )
    assert_rows(
        run("utility_fleet_totals", ev_registration=rows),
        [("A", None, 3, 1, 3, 2), ("B", None, 0, 2, 2, 1)],
    )


def test_quarterly_make_share(run):
    sales_rows = [
        make_sales_row(1, "A", "x", janv_12="5", mars_12="1", apr_2012="0"),
        make_sales_row(2, "A", "x", feb_2012="-2"),
        make_sales_row(1, None, "x", janv_12="4", apr_2012="n/a"),
        make_sales_row(1, "B", "x", janv_12="2"),
    ]
    expected_q1 = [
        (2012, 1, "A", 4, 0.4, 1, 1),
        (2012, 1, None, 4, 0.4, 1, 1),
        (2012, 1, "B", 2, 0.2, 3, 1),
    ]
    assert_rows(
        run("quarterly_make_share", ev_sales=sales_rows),
        [*expected_q1, (2012, 2, "A", 0, None, 1, 0)],
    )


def test_sales_growth(run):
    sales_rows = [
        make_sales_row(1, "A", None, janv_12="4", dec_2012="1"),
        make_sales_row(2, "A", None, janv_13="6"),
    ]
    result = run("sales_growth", ev_sales=sales_rows)
    assert result.count() == 96
    assert_rows(
        result.filter("month between '2012-12-01' and '2013-02-01'"),
        [
            ("A", None, day("2012-12-01"), 1, 5, 5, None, None),
            ("A", None, day("2013-01-01"), 6, 6, 7, 4, 0.5),
            ("A", None, day("2013-02-01"), 0, 6, 7, 0, None),
        ],
    )


def test_sales_reporting_gaps(run):
    sales_rows = [
        make_sales_row(
            1, "A", None, nov_12="0", dec_2012="-", feb_2013="2", apr_2013="-1"
        )
    ]
    sales_rows += [make_sales_row(1, "A", None, feb_2013="3")]
    gaps = [
        (day("2012-12-01"), day("2013-01-01"), 2, 0, 5),
        (day("2013-03-01"), day("2013-03-01"), 1, 5, -1),
    ]
    assert_rows(
        run("sales_reporting_gaps", ev_sales=sales_rows),
        [(1, "A", None, *gap) for gap in gaps],
    )


def test_sales_versus_registrations(run):
    sales_rows = [
        make_sales_row(1, " é  v", "x", janv_12="3", juin_12="1", janv_13="0"),
        make_sales_row(1, " ", "x", janv_12="9"),
    ]
    rows = records(
        "make model year",
        ("É V", "X", "2012"),
        ("É V", "x ", "2014"),
        ("É V", "X", "2020"),
    )
    expected = [
        ("É V", "X", 2012, 4, 1, 0.25),
        ("É V", "X", 2013, 0, 0, None),
        ("É V", "X", 2014, None, 1, None),
    ]
    assert_rows(
        run("sales_versus_registrations", ev_sales=sales_rows, ev_registration=rows),
        expected,
    )


def test_range_backfill(run):
    cases = [
        ("a", "M", "x", "20", "B", "10", 10, "own"),
        ("b", "M", "x", "20", "B", "30", 30, "own"),
        ("c", "M", "x", "21", "B", "50", 50, "own"),
        ("d", None, "x", "20", "B", "70", 70, "own"),
        ("e", "N", "y", "20", "B", "90", 90, "own"),
        ("f", "M", "x", "20", "B", "0", 10, "model_year"),
        ("g", "M", "x", None, "B", "abc", 30, "model"),
        ("h", None, "x", "20", "B", None, 50, "type"),
        ("i", "N", "z", "20", None, "-1", None, "none"),
    ]
    rows = records(
        "sid make model year kind miles", *[case[:6] for case in [*cases, cases[1]]]
    )
    assert_rows(
        run("range_backfill", ev_registration=rows),
        [(case[0], *case[6:]) for case in cases],
    )


def test_registration_normalize(run):
    dirty = ("a", " 7", "ab1", " san \t josé ", "", "+2021.5", "POINT (-1.5 90)")
    rows = records(
        "sid number vin city make year point",
        dirty,
        dirty,
        ("b", *[None] * 4, "MY21", "POINT (0 91)"),
    )
    cleaned = (
        "a",
        " 7",
        "AB1",
        None,
        "SAN JOSÉ",
        None,
        None,
        None,
        None,
        2021,
        -1.5,
        90.0,
    )
    assert_rows(
        run("registration_normalize", ev_registration=rows),
        [cleaned, ("b", *[None] * 11)],
    )


def test_vin_decoder_load(run):
    vin_makes = [
        ("a", "V", "b"),
        ("a", "V", "b"),
        ("b", "V", "a"),
        ("c", "V", ""),
        ("d", "W", "a"),
        *zip("ef", "WW", "zz"),
    ]
    rows = records("sid vin make model year", *[(*row, "x", "20") for row in vin_makes])
    expected = [("V", "a", "x", "20", 2, 1, 2), ("W", "z", "x", "20", 3, 2, 2)]
    assert_rows(run("vin_decoder_load", ev_registration=rows), expected)


def test_column_lineage_and_catalog(run):
    columns = [
        described(1, "a", ["b", None], flags=["hidden"]),
        described(1, "b", ["a", "c"], format={"align": "left"}),
        described(1, "c", format={}),
        described(1, "c", flags=[]),
        described(2, "d", ["c", "c"]),
    ]
    paths = [("a", "b", 1), ("a", "a", 2), ("b", "a", 1), ("b", "b", 2)]
    non_computed = [
        (1, "a", "c", 2, "plain"),
        (1, "b", "c", 1, "plain"),
        (2, "d", "c", 1, "unknown"),
    ]
    assert_rows(
        run("column_lineage", dataset_columns=columns),
        [*[(1, *path, "computed") for path in paths], *non_computed],
    )
    expected = [(1, 4, 1, 2, 1, 2, 1, 0), (2, 1, 0, 1, 0, 1, 0, 1)]
    assert_rows(run("column_catalog_check", dataset_columns=columns), expected)


def test_postal_tract_regions(run):
    edges = [
        ("00003", "t"),
        ("00002", "t"),
        ("00002", "u"),
        ("00001", "u"),
        ("00001", "u"),
        ("00009", "v"),
    ]
    rows = records(
        "postal_code tract", *edges, ("00009", ""), ("00001", ""), ("9", "v")
    )
    expected = [(code, "00001", 3, 2, 5) for code in ("00001", "00002", "00003")]
    assert_rows(
        run("postal_tract_regions", ev_registration=rows),
        [*expected, ("00009", "00009", 1, 1, 1)],
    )


def test_vehicle_identity_clusters(run):
    result = run(
        "vehicle_identity_clusters",
        ev_registration_prior=records(
            "sid number", ("a", "9"), ("c", "5"), ("c", None)
        ),
        ev_registration=records("sid number", ("a", "8"), ("b", "8"), ("b", None)),
        registration_changes=[
            make_change(1, "2024-08-01", "2024-07-01", "delete", "10", sid="b")
        ],
    )
    assert_rows(
        result,
        [("8", "10", 3, 2), ("9", "10", 3, 2), ("10", "10", 3, 2), ("5", "5", 1, 1)],
    )


def test_duplicates_and_key_violations(run):
    rows = records(
        "sid updated_at number city make",
        ("b", "10", "1", None, "M"),
        ("b", "10", "1", None, "M"),
        ("a", "9", "1", None, "M"),
        ("c", "1", "1", "", "M"),
        ("d", "1", None, "x", "M"),
        ("e", "1", None, "x", "N"),
        ("f", "1", "2", "x", "M"),
        ("f", "1", "2", "x", "M"),
    )
    assert_rows(
        run("duplicate_registrations", ev_registration=rows),
        [("a", "1", 3, 2), ("f", "2", 2, 1)],
    )
    assert_rows(
        run("vehicle_key_violations", ev_registration=rows),
        [("1", 3, 2, 1, "a"), (None, 2, 1, 2, "e")],
    )


def test_reconciliation_and_record_widths(run):
    with_sid = ["k", *[None] * 27]
    without_sid = [None] * 28
    documents = [
        make_export_document(
            1,
            "2024-02-01",
            {"data": [with_sid, with_sid, without_sid, [], [1.5, [1, 2]]]},
        ),
        make_export_document(
            2, "2024-01-01", {"data": [with_sid, with_sid, without_sid]}
        ),
        make_export_document(3, "2024-01-01", {"data": []}),
        make_export_document(4, "2024-01-01", {"data": [["k"], 7]}),
        make_export_document(5, "2024-01-01", None),
    ]
    expected = [(1, True, 5, 3, 2, 2), (2, True, 3, 3, 0, 0), (3, True, 0, 0, 0, 0)]
    expected += [(4, False, 0, 0, 0, 0), (5, False, 0, 0, 0, 0)]
    assert_rows(run("export_reconciliation", registration_exports=documents), expected)
    assert_rows(
        run("record_width_rejects", registration_exports=documents),
        [(1, 3, 0, None), (1, 4, 2, "1.5")],
    )


def test_export_schema_drift(run):
    def make_schema_export(export_id: int, names: list) -> dict:
        return make_export_document(
            export_id,
            "2024-01-01",
            {"meta": {"view": {"columns": [{"fieldName": name} for name in names]}}},
        )

    documents = [
        make_schema_export(1, RECORD_FIELDS),
        make_schema_export(2, ["id", "sid", None, *RECORD_FIELDS[3:], "colour", "id"]),
    ]
    expected = [
        ("id", "moved", 1, 0),
        ("sid", "moved", 0, 1),
        ("position", "missing", 2, None),
    ]
    expected += [("colour", "unexpected", None, 28)]
    assert_rows(
        run("export_schema_drift", registration_exports=documents),
        [(2, *row) for row in expected],
    )


def test_fact_orphan_check(run):
    orphan = make_change(2, "2024-08-01", "2024-07-01", "insert", "2", make="N")
    feed = [
        make_change(1, "2024-08-01", "2024-07-01", "update", "1", make="N"),
        orphan,
        orphan,
    ]
    feed += [make_change(3, "2024-09-01", "2024-08-01", "delete", "3")]
    result = run(
        "fact_orphan_check",
        ev_registration=records("number make", ("1", "M")),
        registration_changes=feed,
    )
    expected = [("address", 2, 0, 0), ("make_model", 2, 2, 1), ("vehicle", 2, 1, 1)]
    assert_rows(result, [(day("2024-08-01"), *row) for row in expected])


def test_integer_cast_rejects(run):
    rows = records(
        "miles base_msrp",
        ("-12.50", ""),
        ("-12.50", "2147483648"),
        ("7.0", " 7 "),
        (None, "2147483647"),
    )
    assert_rows(
        run("integer_cast_rejects", ev_registration=rows),
        [
            ("electric_range", "-12.50", "truncated", -12, 2, "s0"),
            ("base_msrp", "", "rejected", None, 1, "s0"),
            ("base_msrp", "2147483648", "rejected", None, 1, "s1"),
        ],
    )


def test_postal_code_conflicts(run):
    locations = [
        ("1", None),
        ("1", "S"),
        ("2", "A"),
        *[("2", "Z")] * 3,
        ("3", "S"),
        ("", "A"),
        ("", "B"),
    ]
    expected = [
        ("1", None, None, None, 1, 0.5, "S", None, None),
        ("2", "A", None, None, 1, 0.25, "Z", None, None),
    ]
    assert_rows(
        run(
            "postal_code_conflicts",
            ev_registration=records("postal_code state", *locations),
        ),
        expected,
    )


def test_registration_column_profile(run):
    rows = records("make", *zip(["b", "b", "é😀", "é😀", "", None]))
    profile = run("registration_column_profile", ev_registration=rows).filter(
        "column_name in ('make', 'model')"
    )
    assert_rows(
        profile,
        [
            ("make", 6, 1, 1, 3, 0, 2, "b", 2),
            ("model", 6, 6, 0, 0, None, None, None, 0),
        ],
    )


def test_row_meta_entries(run):
    valid_row = (
        "a",
        '{"rejected": {"x": 1, "y": null, "z": "\\u00e9", "x": 2.50}, "note": "n"}',
    )
    rows = records(
        "sid meta",
        valid_row,
        valid_row,
        ("b", '{"rejected": {"x": 1'),
        ("c", '{"rejected": [1]}'),
        ("d", None),
    )
    assert_rows(
        run("row_meta_entries", ev_registration=rows),
        [("a", "x", "2.50"), ("a", "y", None), ("a", "z", "é")],
    )


def test_input_rule_check(run):
    report = run(
        "input_rule_check",
        ev_registration=records(
            "sid make created_at",
            ("a", "M", "1"),
            ("a", "N", "1"),
            *[("b", "M", None)] * 2,
        ),
        registration_exports=[make_export_document(1, "2024-01-01", None)] * 3,
    )
    assert_rows(
        report.filter("not holds").drop("holds"),
        [
            ("ev_registration", "required", "created_at", 2),
            ("ev_registration", "alike", "sid", 1),
            ("registration_exports", "unique", "export_id", 1),
        ],
    )


def test_snapshot_diff_and_district_growth(run):
    fields = "sid updated_at number district miles"
    prior = [
        ("a", "1", "1", "x", "7"),
        ("b", "1", "2", "x", None),
        ("c", "1", "3", "x", "1"),
    ]
    current = [
        ("d", "9", "1", None, "7.0"),
        ("e", "10", "1", "x", "7"),
        ("f", "2", "3", "x", "1"),
    ]
    current += [("g", "1", "4", "x", None), ("h", "1", None, "y", None)]
    tables = {
        "ev_registration_prior": records(fields, *prior),
        "ev_registration": records(fields, *current),
    }
    changed = ("1", "changed", "electric_range,legislative_district", "a", "d")
    expected = [
        changed,
        ("2", "removed", None, "b", None),
        ("4", "added", None, None, "g"),
    ]
    assert_rows(run("export_snapshot_diff", **tables), expected)
    assert_rows(
        run("district_fleet_growth", **tables),
        [(None, "x", 3, 2, 1, 0, 1, 1), (None, None, 0, 1, 0, 1, 0, 0)],
    )


# Vehicle 1 moves from county N to S and back. Vehicle 2 is deleted, then reinserted in S. The last load contains a
# late-arriving update to vehicle 2's make that predates the delete, and inserts vehicle 3 at 2025-01-01 00:00.
NOV_10, NOV_15, NOV_20, DEC_05, DEC_31, JAN_01 = (
    moment(text)
    for text in (
        "2024-11-10",
        "2024-11-15",
        "2024-11-20",
        "2024-12-05",
        "2024-12-31 23:59",
        "2025-01-01",
    )
)
LOAD_DATES = [day("2024-12-01"), day("2025-01-01"), day("2025-02-01")]
SCENARIO_INPUTS = {
    "ev_registration": records(
        "number state county make", ("1", "X", "N", "A"), ("2", "X", "N", "B")
    ),
    "registration_changes": [
        *[
            make_change(
                1,
                "2024-12-01",
                str(NOV_10),
                "update",
                "1",
                state="X",
                county="S",
                make="A",
            )
        ]
        * 2,
        make_change(2, "2024-12-01", str(NOV_20), "delete", "2"),
        make_change(
            3, "2025-01-01", str(DEC_05), "insert", "2", state="X", county="S", make="A"
        ),
        make_change(
            4, "2025-01-01", str(DEC_31), "update", "1", state="X", county="N", make="A"
        ),
        make_change(
            5, "2025-02-01", str(NOV_15), "update", "2", state="X", county="N", make="C"
        ),
        make_change(6, "2025-02-01", str(JAN_01), "insert", "3", state="X", county="N"),
    ],
}
SCENARIO_EXPECTED = {
    "county_moves": [("X", "N", "X", "S", 1, 1, 0), ("X", "S", "X", "N", 1, 1, 0)],
    "month_end_fleet": [
        (day("2024-11-30"), "X", "S", 1, 1),
        (day("2024-12-31"), "X", "N", 1, 1),
        (day("2024-12-31"), "X", "S", 1, 1),
        (day("2025-01-31"), "X", "N", 2, 1),
        (day("2025-01-31"), "X", "S", 1, 1),
    ],
    "registration_history": [
        ("1", 1, "N", None, "X", None, None, NOV_10, False),
        ("1", 2, "S", None, "X", None, NOV_10, DEC_31, False),
        ("1", 3, "N", None, "X", None, DEC_31, None, True),
        ("2", 1, "N", None, "X", None, None, NOV_20, False),
        ("2", 2, "S", None, "X", None, DEC_05, None, True),
        ("3", 1, "N", None, "X", None, JAN_01, None, True),
    ],
    "vehicle_lifecycle_load": [
        ("1", None, 2, DEC_31, 0, None),
        ("2", None, 0, None, 1, None),
        ("3", JAN_01, 0, None, 0, None),
    ],
    "registrations_as_of": [
        ("1", "c4", None, "A", None, "N", None, "X", None, None, 4),
        ("2", "c3", None, "A", None, "S", None, "X", None, None, 3),
    ],
    "fleet_summary_refresh": [
        (LOAD_DATES[0], "A", 1, 0, 0),
        (LOAD_DATES[0], "B", 0, 0, 1),
        (LOAD_DATES[1], "A", 2, 1, 0),
        (LOAD_DATES[2], "A", 2, 0, 0),
        (LOAD_DATES[2], None, 1, 1, 0),
    ],
    "late_change_backfill": [
        (LOAD_DATES[0], day("2024-11-01"), 2, 2, False, 21),
        (LOAD_DATES[1], day("2024-12-01"), 2, 2, False, 27),
        (LOAD_DATES[2], day("2024-11-01"), 1, 3, True, 78),
        (LOAD_DATES[2], day("2025-01-01"), 1, 1, False, 31),
    ],
    "transient_staging_load": [
        (LOAD_DATES[0], 3, 2, 1, 2, NOV_10, NOV_20),
        (LOAD_DATES[1], 2, 2, 0, 2, DEC_05, DEC_31),
        (LOAD_DATES[2], 2, 2, 0, 2, NOV_15, JAN_01),
    ],
    "stream_county_fleet": [("X", "N", 2), ("X", "S", 1)],
}


@pytest.mark.parametrize("job", SCENARIO_EXPECTED)
def test_three_vehicle_cdc_scenario(run, job):
    assert_rows(run(job, **SCENARIO_INPUTS), SCENARIO_EXPECTED[job])
