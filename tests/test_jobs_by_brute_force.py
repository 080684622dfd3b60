"""Check jobs whose exact results cannot be expressed in SQL against pure-Python reference implementations."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from plugmart.cli import JOBS
from plugmart.schemas import ADDRESS, BUSINESS_FIELDS, INTEGER_FIELDS, RECORD_FIELDS
from tests import plain
from tests.awkward_tables import MONTH_COLUMNS, MONTHS
from tests.support import assert_rows, collect_rows, read_table_rows


def test_sales_csv_load(spark, data_dir):
    labels = {label: f"{month:%b %Y}" for label, month in plain.LABEL_MONTHS.items()}
    expected = [
        (file["file_id"], make, model, logo, labels.get(label), text)
        for file in read_table_rows(data_dir, "sales_files")
        for make, model, logo, label, text in plain.parse_sheet_cells(file["body"])
    ]
    assert_rows(JOBS["sales_csv_load"](spark, data_dir), expected)


def test_fact_restated_sales_load(spark, data_dir):
    def sum_units(cells) -> dict:
        totals = defaultdict(int)
        for outlet_id, make, model, month, text in cells:
            if month and plain.parse_integer(text) is not None:
                totals[
                    outlet_id, make or None, model or None, month
                ] += plain.parse_integer(text)
        return dict(totals)

    original = sum_units(
        (row["outlet_id"], row["make"], row["model"], month, row[name])
        for row in read_table_rows(data_dir, "ev_sales")
        for name, month in zip(MONTH_COLUMNS, MONTHS)
    )
    latest = {key: (units, None) for key, units in original.items()}
    for file in sorted(
        read_table_rows(data_dir, "sales_files"),
        key=lambda file: (file["received_at"], file["file_id"]),
    ):
        restated = sum_units(
            (file["outlet_id"], make, model, plain.LABEL_MONTHS.get(label), text)
            for make, model, _, label, text in plain.parse_sheet_cells(file["body"])
        )
        latest |= {key: (units, file["file_id"]) for key, units in restated.items()}
    expected = [
        (
            *key,
            int(f"{month:%Y%m%d}"),
            month.year,
            (month.month + 2) // 3,
            units,
            original.get((*key, month)),
            file_id,
        )
        for (*key, month), (units, file_id) in latest.items()
    ]
    result = JOBS["fact_restated_sales_load"](spark, data_dir)
    assert_rows(result.drop("model_key"), expected)
    models = collect_rows(result.select("model_key", "make", "model").distinct())
    assert (
        len({key for key, *_ in models if key})
        == len({model[1:] for model in models})
        == len(models)
    )


def test_silver_sales_load(spark, data_dir):
    months = {
        label: (month, int(f"{month:%Y%m%d}"))
        for label, month in plain.LABEL_MONTHS.items()
    }
    expected = [
        (
            file["file_id"],
            make,
            model,
            *months.get(label, (None, None)),
            plain.parse_integer(text),
        )
        for file in read_table_rows(data_dir, "sales_files")
        for make, model, _, label, text in plain.parse_sheet_cells(file["body"])
    ]
    assert_rows(JOBS["silver_sales_load"](spark, data_dir), expected)


def test_sales_file_audit(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "sales_files"):
        header, rows = plain.parse_sheet(file["body"])
        valid_rows = sum(len(row) == len(header) for row in rows)
        unknown_labels = sum(label not in plain.LABEL_MONTHS for label in header[3:])
        cells = [
            text
            for *_, label, text in plain.parse_sheet_cells(file["body"])
            if label in plain.LABEL_MONTHS
        ]
        invalid_cells = sum(
            text is not None and plain.parse_integer(text) is None for text in cells
        )
        expected.append(
            (
                file["file_id"],
                bool(header),
                valid_rows,
                len(rows) - valid_rows,
                unknown_labels,
                cells.count(None),
                invalid_cells,
            )
        )
    assert_rows(JOBS["sales_file_audit"](spark, data_dir), expected)


def test_sales_restatement_merge(spark, data_dir):
    rows = read_table_rows(data_dir, "ev_sales")
    month_by_column = dict(zip(list(rows[0])[4:], MONTHS))
    month_by_label = {
        (
            name.replace("_", " ").capitalize()
            if "_20" in name
            else name.replace("_", "-")
        ): month
        for name, month in month_by_column.items()
    }
    cells_by_file = {
        None: [
            (
                (row["outlet_id"], row["make"] or None, row["model"] or None, month),
                row[name],
            )
            for row in rows
            for name, month in month_by_column.items()
        ]
    }
    for file in sorted(
        read_table_rows(data_dir, "sales_files"),
        key=lambda file: (file["received_at"], file["file_id"]),
    ):
        cells_by_file[file["file_id"]] = [
            ((file["outlet_id"], make, model, month_by_label[label]), text)
            for make, model, _, label, text in plain.parse_sheet_cells(file["body"])
            if label in month_by_label
        ]
    expected_by_key = {}
    for file_id, cells in cells_by_file.items():
        totals = defaultdict(int)
        for key, text in cells:
            if plain.parse_integer(text) is not None:
                totals[key] += plain.parse_integer(text)
        expected_by_key |= {
            key: (*key, units, file_id) for key, units in totals.items()
        }
    assert_rows(
        JOBS["sales_restatement_merge"](spark, data_dir), expected_by_key.values()
    )


def _parse_export_records(body: str | None) -> list[list]:
    try:
        data = json.loads(body, parse_int=str, parse_float=str)["data"]
    except (TypeError, ValueError, KeyError):
        return []
    return (
        data
        if isinstance(data, list) and all(isinstance(record, list) for record in data)
        else []
    )


def test_warehouse_full_load(spark, data_dir):
    records = [
        {
            name: (
                plain.parse_integer(str(value))
                if name in INTEGER_FIELDS
                else repr(value)
            )
            for name, value in zip(RECORD_FIELDS, record)
        }
        for document in read_table_rows(data_dir, "registration_exports")
        for record in _parse_export_records(document["body"])
        if len(record) == 28
    ]

    def count_distinct(columns: str) -> int:
        return len(
            {tuple(record[name] for name in columns.split()) for record in records}
        )

    row_counts = {
        "day": 3654,
        "week": 525,
        "month": 121,
        "ev_registration": len(records),
    }
    location_cols = "county city state postal_code counties congressional_districts legislative_district vehicle_location"
    car_cols = "make model model_year electric_vehicle_type clean_alternative_fuel_vehicle_eligibility"
    expected = [
        (layer, *table_count)
        for layer in ("bronze", "silver")
        for table_count in row_counts.items()
    ] + [
        (
            "bronze",
            "ev_sales",
            sum(
                len(plain.parse_sheet_cells(file["body"]))
                for file in read_table_rows(data_dir, "sales_files")
            ),
        ),
        ("gold", "fact_registration", len(records)),
        ("gold", "dim_location", count_distinct(location_cols)),
        (
            "gold",
            "dim_car",
            count_distinct(f"{car_cols} electric_range base_msrp vin dol_vehicle_id"),
        ),
    ]
    assert_rows(JOBS["warehouse_full_load"](spark, data_dir), expected)


def test_model_name_matching(spark, data_dir):
    def normalize_name(make, model):
        return (
            f"{plain.clean(make)} {plain.clean(model)}"
            if plain.clean(make) and plain.clean(model)
            else None
        )

    registration_counts = Counter(
        normalize_name(row["make"], row["model"])
        for row in read_table_rows(data_dir, "ev_registration")
    )
    expected = []
    for make_model in {
        (row["make"], row["model"]) for row in read_table_rows(data_dir, "ev_sales")
    }:
        name = normalize_name(*make_model)
        candidates = [
            other
            for other in registration_counts
            if name and other and abs(len(other) - len(name)) <= 2
        ]
        scored = [
            (plain.edit_distance(name, other), -registration_counts[other], other)
            for other in candidates
        ]
        distance, _, best_match = min(scored, default=(3, 0, None))
        expected.append(
            (*make_model, best_match, distance, registration_counts[best_match])
            if distance <= 2
            else (*make_model, None, None, None)
        )
    assert_rows(JOBS["model_name_matching"](spark, data_dir), expected)


def test_dim_address_incremental(spark, data_dir):
    first_loads = {
        tuple(row[name] for name in ADDRESS): None
        for row in read_table_rows(data_dir, "ev_registration")
    }
    for row in sorted(
        read_table_rows(data_dir, "registration_changes"),
        key=lambda row: row["load_date"],
    ):
        if row["op"] != "delete":
            first_loads.setdefault(
                tuple(row[name] for name in ADDRESS), row["load_date"]
            )
    result = JOBS["dim_address_incremental"](spark, data_dir)
    assert_rows(
        result.drop("address_key"),
        [(*address, load_date) for address, load_date in first_loads.items()],
    )
    keys, load_dates = zip(
        *sorted(collect_rows(result.select("address_key", "first_load")))
    )
    assert keys[0] > 0 and len(set(keys)) == len(keys)
    assert list(load_dates) == sorted(
        load_dates, key=lambda load_date: str(load_date or "")
    )


def test_export_change_feed(spark, data_dir):
    def get_latest_records(table: str) -> dict:
        records = sorted(
            read_table_rows(data_dir, table),
            key=lambda row: (row["updated_at"], row["sid"]),
        )
        return {
            row["dol_vehicle_id"]: row
            for row in records
            if row["dol_vehicle_id"] is not None
        }

    prior = get_latest_records("ev_registration_prior")
    current = get_latest_records("ev_registration")
    expected = [
        (
            "delete",
            row | dict.fromkeys(BUSINESS_FIELDS) | {"dol_vehicle_id": vehicle_id},
        )
        for vehicle_id, row in prior.items()
        if vehicle_id not in current
    ]
    for vehicle_id, row in current.items():
        if vehicle_id not in prior:
            expected.append(("insert", row))
        elif any(row[name] != prior[vehicle_id][name] for name in BUSINESS_FIELDS):
            expected.append(("update", row))
    result = JOBS["export_change_feed"](spark, data_dir)
    change_dates = date(2024, 7, 1), datetime(2024, 7, 1)
    assert_rows(
        result.drop("change_id"),
        [(*change_dates, op, *row.values()) for op, row in expected],
    )
    assert len(set(collect_rows(result.select("change_id")))) == len(expected)
