"""Synthetic input tables for the tests, with deliberately corrupted text in every column.

Values are drawn from small pools, so ties, duplicates, nulls and key skew are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plugmart.functions.months import format_sheet_label
from plugmart.schemas import BUSINESS_FIELDS, RECORD_FIELDS

MONTHS = [date(year, month, 1) for year in range(2012, 2020) for month in range(1, 13)]
LABELS = [format_sheet_label(month) for month in MONTHS]
MONTH_COLUMNS = [label.lower().replace("-", "_").replace(" ", "_") for label in LABELS]

INTEGERS = [
    None,
    "",
    "0",
    "7",
    " 7 ",
    "07",
    "7.0",
    "12.5",
    "12.",
    ".5",
    "+215",
    "-2",
    "-0.5",
    "1e3",
    "n/a",
    "1,204",
]
INTEGERS += [
    "2147483647",
    "2147483648",
    "70000",
    "\t30\n",
    "\x0b31",
    "\x0132",
    "٣",
    "250",
    "31",
]
NAMES = [
    None,
    "",
    " ",
    "Alba",
    "ALBA",
    " alba\t",
    "Albe",
    "Älba",
    'A, "b"',
    "two\nlines",
    "Ａ",
    "\U0001f697",
    "a:b",
]
POINTS = [
    "-120.1 40.2",
    "-120.10 40.2",
    "-120.11 40.21",
    "-120.25 40.25",
    "-0.1 -0.1",
    "0 0",
]
POINTS += [
    "179.99 10",
    "-179.99 10",
    "180 90",
    "-20 89.99",
    "181 0",
    "40.2 -120.1",
    "1e1 2",
    "1  2",
    "1. 2",
]
SECONDS = [
    "1577836799",
    "1577836800",
    "1704067199",
    "1704067200",
    "1735516800",
    "1893542399",
    "1893542400",
]
SECONDS += [
    "1609459200",
    "1570000000",
    "999999999",
    "abc",
    "",
    "12345678901",
    " 1600000000",
]
METAS = [
    None,
    "{ }",
    '{"rejected": {}}',
    '{"rejected": ',
    '{"rejected": [1], "note": "list"}',
]
METAS += ['[{"rejected": {"a": 1}}]']
METAS += [
    '{"rejected": {"a": 1, "b": null, "a": "x\\"y", "": 12.5}}',
    '{"rejected": {"a": true}} and more',
]

VALUE_POOLS = {
    "created_at": SECONDS,
    "updated_at": ["1700000000", "1700000001", "999"],
    "created_meta": [None],
    "meta": METAS,
    "state": [None, "", "XA", "XB"],
    "county": [None, "", "North", "north", "Ａ", "\U0001f697"],
    "city": [None, "Alba", "Älba"],
    "postal_code": [
        None,
        "",
        "12345-0412",
        "12345\n",
        *[f"{code:05d}" for code in range(12)],
    ],
    "model_year": [
        None,
        "",
        "MY21",
        "2011",
        "2012",
        "2013",
        "2013.0",
        "2019",
        "2021",
        "2147483647",
    ],
    "electric_vehicle_type": [None, "BEV", "PHEV"],
    "clean_alternative_fuel_vehicle_eligibility": [None, "", "yes", "no"],
    "electric_range": INTEGERS,
    "base_msrp": INTEGERS,
    "congressional_districts": INTEGERS,
    "legislative_district_boundary": INTEGERS,
    "legislative_district": [None, "1", "2"],
    "vehicle_location": [
        None,
        "",
        "POINT EMPTY",
        "POINT (1 2)\n",
        *[f"POINT ({point})" for point in POINTS],
    ],
    "electric_utility": [
        None,
        "",
        "|",
        "A",
        "A|",
        "A|A",
        "A||B",
        "A|||B",
        "B| A |C||A",
        "|B",
        "a|\tA",
    ],
}


def _generate_record(rng: random.Random, sid: str) -> dict:
    record = {name: rng.choice(VALUE_POOLS.get(name, NAMES)) for name in RECORD_FIELDS}
    vehicle_id = (
        "hot" if rng.random() < 1 / 3 else rng.choice([None, "", *map(str, range(90))])
    )
    postal_code = record["postal_code"]
    tract = (
        str(int(postal_code) + rng.choice([0, int(postal_code) % 4 > 0]))
        if postal_code and postal_code.isdigit()
        else "0"
    )
    identifiers = {"sid": sid, "id": sid, "position": "0", "dol_vehicle_id": vehicle_id}
    return (
        record
        | identifiers
        | {"census_tract_2020": rng.choice([None, "", tract, tract, tract])}
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rng.sample(
        rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
    )


def _generate_registrations(rng: random.Random) -> tuple[list, list]:
    current = [_generate_record(rng, f"s{i}") for i in range(240)]
    current += [record | {"sid": record["sid"] + "again"} for record in current[:10]]
    prior = [
        record | rng.choice([{}, {}, {"county": "moved"}, {"state": None, "vin": ""}])
        for record in current[:150]
    ]
    prior += [
        _generate_record(rng, f"s{i}") | {"dol_vehicle_id": f"old{i}"}
        for i in range(230, 250)
    ]
    return _with_duplicates(rng, prior), _with_duplicates(rng, current)


def _generate_changes(rng: random.Random) -> list:
    change_times = [
        datetime(2024, 7, 31, 23, 59, 59, 999999),
        datetime(2024, 8, 1),
        datetime(2024, 9, 29, 2, 30),
    ]
    change_times += [
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
        datetime(2025, 3, 5),
        datetime(2019, 12, 31),
    ]
    load_dates = [
        date(2024, 8, 1),
        date(2024, 10, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(2025, 2, 2),
    ]
    rows = []
    for change_id in rng.sample(range(-50, 1000), 300):
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        record = _generate_record(rng, f"s{rng.randrange(230, 3000)}")
        if op == "delete":
            record |= {
                name: None
                for name in BUSINESS_FIELDS
                if name != "dol_vehicle_id" and rng.random() < 0.8
            }
        time_fields = {
            "load_date": rng.choice(load_dates),
            "changed_at": rng.choice(change_times),
        }
        rows.append({"change_id": change_id, **time_fields, "op": op, **record})
    null_key_delete = {
        "change_id": 1000,
        "load_date": date(2024, 9, 1),
        "op": "delete",
        "dol_vehicle_id": None,
    }
    return _with_duplicates(rng, [*rows, rows[0] | null_key_delete])


def _generate_column_description(
    rng: random.Random, field_name: str | None, source_columns: list
) -> dict:
    parameters = rng.choice(
        [None, {"region": rng.choice([None, "r1", "r2"]), "primary_key": "k"}]
    )
    strategy = {
        "source_columns": source_columns,
        "type": rng.choice([None, "region"]),
        "parameters": parameters,
    }
    strategies_without_sources = [None, strategy, strategy | {"source_columns": None}]
    return {
        "id": rng.choice(["-1", "7"]),
        "name": rng.choice(NAMES),
        "fieldName": field_name,
        "flags": rng.choice(
            [None, [], ["hidden"], [None], ["derived", "hidden", "hidden"]]
        ),
        "computationStrategy": (
            strategy if source_columns else rng.choice(strategies_without_sources)
        ),
        "format": rng.choice([None, {"align": None}, {"align": "left"}]),
    }


def _generate_dataset_columns(rng: random.Random) -> list:
    names = [None, "", *"abcdefgh"]
    random_lineage = [
        {"dataset_id": dataset_id}
        | _generate_column_description(
            rng, rng.choice(names), rng.choices([*names, "z"], k=rng.randrange(3))
        )
        for dataset_id in range(6)
        for _ in range(dataset_id * 3 + 1)
    ]
    cyclic_lineage = [
        {"dataset_id": 9}
        | _generate_column_description(rng, f"f{i}", [f"f{(i + 1) % 11}"])
        for i in range(11)
    ]
    return _with_duplicates(rng, [*random_lineage, *cyclic_lineage, {"dataset_id": 10}])


def _generate_exports(rng: random.Random) -> list:
    fields = list(RECORD_FIELDS)
    layouts = [
        fields,
        fields[::-1],
        fields[:-1],
        ["added", *fields],
        [None, "vin", *fields[2:]],
        [],
    ]
    values = [
        *NAMES,
        7,
        -1,
        12.5,
        True,
        {"kind": "withheld", "codes": [1, 7]},
        [],
        "12.50",
        'say "1.50", \\',
    ]
    bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"error": true}',
        '{"data": []}',
        '{"data": [[1], 5]}',
    ]
    bodies += [
        '{"data": [null]}',
        '{"data": "[[1]]"}',
        '{"meta": {"view": {"columns": 5}}, "data": [[]]}',
    ]
    for layout in layouts * 2:
        widths = [28, 28, len(layout), len(layout), 27, 29, 0]
        data = [
            (
                [rng.choice([None, 1, "1", "s1", "s2", "s3"])]
                + rng.choices(values, k=30)
            )[:width]
            for width in widths
        ]
        columns = [
            _generate_column_description(
                rng, name, rng.choices(fields, k=rng.randrange(3))
            )
            | {"position": 3}
            for name in layout
        ]
        columns[1:2] = rng.choice([columns[1:2], columns[1:2], [5], [None]])
        meta = rng.choice([{"view": {"columns": columns}}] * 5 + ["none"])
        bodies.append(
            json.dumps(
                {"meta": meta, "data": data + data[:1]}, indent=rng.choice([None, 1])
            )
        )
    bodies += [
        bodies[-1],
        bodies[-1][:-2],
        bodies[-1] + "x",
        bodies[-1] * 2,
        f"[{bodies[-1]}]",
    ]
    return [
        {
            "export_id": export_id,
            "fetched_at": datetime(2024, 1, 1) + timedelta(days=rng.randrange(6)),
            "body": body,
        }
        for export_id, body in enumerate(bodies)
    ]


def _generate_sales(rng: random.Random) -> list:
    cells = [cell for cell in INTEGERS if cell != "70000"] + [None] * 10
    rows = [
        {
            "outlet_id": rng.randrange(3),
            "make": rng.choice(NAMES),
            "model": rng.choice(NAMES[:5]),
        }
        | {"logo": rng.choice(NAMES)}
        | {name: rng.choice(cells) for name in MONTH_COLUMNS}
        for _ in range(40)
    ]
    return _with_duplicates(
        rng, [*rows, {"outlet_id": 5, "make": "Silent", "model": "Never"}]
    )


def _generate_sales_files(rng: random.Random) -> list:
    def format_csv_line(fields: list) -> str:
        texts = [field or "" for field in fields]
        quote_flags = [
            bool(set(text) & set('",\r\n')) or rng.random() < 0.1 for text in texts
        ]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if quote else text
            for text, quote in zip(texts, quote_flags)
        )

    labels = [
        *LABELS[:4],
        "janv 2012",
        "Feb-12",
        "feb 2012",
        "janv-20",
        "Dec 1999",
        "Q1, 2020",
        "",
        "oct-20 ",
    ]
    bodies = [
        None,
        "",
        "\n",
        "Make,Model",
        "Make,Model,Logo",
        "Make,Model,Logo\na,b,c\n",
        "Brand,Name,Logo,janv-12\na,b,c,1",
    ]
    bodies += [
        "Make,Model,Logos,janv-12\na,b,c,1",
        'Make,Model,Logo,janv-12\na,"b,c,1\n',
        '\nMake,Model,Logo\n""\n \n',
    ]
    for _ in range(14):
        header = ["Make", "Model", "Logo", *rng.choices(labels, k=8)]
        names = [*NAMES[:5], *NAMES[8:10], "a\r\nb"]
        lines = [
            format_csv_line(
                rng.choices(names, k=3)
                + rng.choices(INTEGERS, k=rng.choice([8, 8, 8, 7, 9]))
            )
            for _ in range(8)
        ]
        line_ending = rng.choice(["\n", "\r\n"])
        bodies.append(
            line_ending.join([format_csv_line(header), *lines, "", lines[0]])
            + rng.choice(["", line_ending])
        )
    return [
        {
            "file_id": file_id,
            "outlet_id": rng.randrange(2),
            "received_at": datetime(2021, 1, rng.randint(1, 3)),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def _schemas() -> dict[str, list]:
    def string_fields(*names: str) -> list:
        return [(name, pa.string()) for name in names]

    int64 = pa.int64()
    timestamp = pa.timestamp("us")
    string_list = pa.list_(pa.string())
    strategy_fields = [
        ("source_columns", string_list),
        *string_fields("type"),
        ("parameters", pa.struct(string_fields("region", "primary_key"))),
    ]
    return {
        "ev_registration_prior": string_fields(*RECORD_FIELDS),
        "ev_registration": string_fields(*RECORD_FIELDS),
        "registration_changes": [
            ("change_id", int64),
            ("load_date", pa.date32()),
            ("changed_at", timestamp),
        ]
        + string_fields("op", *RECORD_FIELDS),
        "registration_exports": [
            ("export_id", int64),
            ("fetched_at", timestamp),
            *string_fields("body"),
        ],
        "dataset_columns": [
            ("dataset_id", int64),
            ("flags", string_list),
            ("format", pa.struct(string_fields("align"))),
        ]
        + [("computationStrategy", pa.struct(strategy_fields))]
        + string_fields(
            "id",
            "name",
            "dataTypeName",
            "description",
            "fieldName",
            "position",
            "renderTypeName",
            "tableColumnId",
        ),
        "ev_sales": [
            ("outlet_id", int64),
            *string_fields("make", "model", "logo", *MONTH_COLUMNS),
        ],
        "sales_files": [
            ("file_id", int64),
            ("outlet_id", int64),
            ("received_at", timestamp),
            *string_fields("body"),
        ],
    }


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all seven input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, fields in _schemas().items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write(output_dir: Path, seed: int = 1) -> str:
    """Write all seven input tables with generated edge-case rows and return the directory path."""
    rng = random.Random(seed)
    table_rows = [
        *_generate_registrations(rng),
        _generate_changes(rng),
        _generate_exports(rng),
        _generate_dataset_columns(rng),
        _generate_sales(rng),
        _generate_sales_files(rng),
    ]
    return write_tables(output_dir, **dict(zip(_schemas(), table_rows)))
