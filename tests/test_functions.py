"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from plugmart.functions import csv_text, dates, json_text, keys, months, points, text
from tests import plain
from tests.support import evaluate, create_dataframe, collect_rows, settings


def assert_expression_cases(spark, column_fn, cases: dict, value_type: str = "string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, list(cases), value_type))) == cases
    )


def random_texts(alphabet, count=3000, longest=7):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(longest + 1)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_int(spark, ansi):
    valid = {
        "12.5": 12,
        "12.": 12,
        " 7 ": 7,
        "+215": 215,
        "-0.9": 0,
        "007": 7,
        "-2147483648": -(2**31),
        "0" * 30: 0,
    }
    invalid = dict.fromkeys(
        [None, "", ".5", "1e3", "2147483648", "1,204", "- 1", "٣", "\xa07", "\x017"]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_cases(spark, text.to_int, valid | invalid)
        assert_expression_cases(
            spark,
            text.to_int,
            {
                value: plain.parse_integer(value)
                for value in random_texts("0123999+-. \n\x0be\x00")
            },
        )


def test_to_positive_int(spark):
    assert_expression_cases(
        spark,
        text.to_positive_int,
        {"1": 1, "0": None, "0.9": None, "-1": None, "x": None, None: None},
    )


def test_clean_is_idempotent(spark):
    cases = {
        value: plain.clean(value)
        for value in [None, *random_texts("aÉéß \t\n\x0b\x0c\r\xa0")]
    }
    assert_expression_cases(spark, text.clean, cases)
    assert_expression_cases(spark, lambda value: text.clean(text.clean(value)), cases)


def test_utility_lists(spark):
    first_two = {
        "A|B||C": ["A", "B"],
        "A||B": ["A", "B"],
        "A|||B": ["A", ""],
        "A|": ["A", ""],
        "": ["", None],
    }
    assert_expression_cases(
        spark,
        lambda value: F.array(text.utility_at(value, 0), text.utility_at(value, 1)),
        first_two,
    )
    assert_expression_cases(
        spark,
        text.utility_names,
        {"B| A |||a|A|": ["B", "A", "a"], " | ": [], None: None},
    )


def test_epoch_date_returns_utc_date(spark):
    valid = {
        "0": date(1970, 1, 1),
        "1577836799": date(2019, 12, 31),
        "1577836800": date(2020, 1, 1),
    }
    assert_expression_cases(
        spark,
        dates.epoch_date,
        valid | dict.fromkeys([None, "", "-1", "1.0", "1\n", "12345678901"]),
    )


def test_month_labels(spark):
    invalid = dict.fromkeys(
        [
            None,
            "",
            "Janv-12",
            "feb 2012",
            "janv-1912",
            "janv-012",
            "janv_12",
            "oct-12\n",
            "Q1 2020",
        ]
    )
    assert_expression_cases(spark, months.label_month, plain.LABEL_MONTHS | invalid)
    assert_expression_cases(
        spark, months.english_label, {date(2012, 9, 1): "Sep 2012", None: None}, "date"
    )
    english_cases = {f"{month:%b %Y}": month for month in plain.LABEL_MONTHS.values()}
    assert_expression_cases(
        spark,
        months.english_month,
        english_cases | dict.fromkeys([None, "", "Q1 2020"]),
    )
    parsed_months = [
        months.parse_month_column(name) for name in ("juil_13", "Feb 2012", "make")
    ]
    assert parsed_months == [date(2013, 7, 1), date(2012, 2, 1), None]
    assert [months.format_sheet_label(date(2012, month, 1)) for month in (1, 2)] == [
        "janv-12",
        "Feb 2012",
    ]


def test_coordinates_are_both_valid_or_both_null(spark):
    invalid = dict.fromkeys(
        [
            None,
            "POINT EMPTY",
            "POINT (40 -120)",
            "POINT (181 0)",
            "POINT (1. 2)",
            "POINT (1 2)\n",
        ],
        [None] * 2,
    )
    assert_expression_cases(
        spark,
        lambda value: F.array(*points.parse_coordinates(value).values()),
        {"POINT (-180 90.0)": [-180, 90]} | invalid,
    )


def test_keys_distinguish_null_from_empty_and_preserve_field_boundaries(spark):
    values = [None, "", "-", "a", "aa", "1:a", "0:", ":"]
    pairs = create_dataframe(
        spark,
        "one string, other string",
        [(left, right) for left in values for right in values],
    )
    for key_fn in (keys.surrogate_key, keys.fingerprint, keys.checksum):
        distinct_keys = {
            value for (value,) in collect_rows(pairs.select(key_fn("one", "other")))
        }
        assert len(distinct_keys) == len(values) ** 2 and None not in distinct_keys


def _parse_json_values(body):
    return F.transform(
        json_text.parse_object(body, "v array<string>")["v"], json_text.as_written
    )


def test_json_values_preserve_original_formatting(spark):
    literals = [
        "12.50",
        "1e3",
        "-1.0E+2",
        "-0",
        "0",
        "0.10",
        "12345678.90",
        "9" * 30,
        "true",
        '{"a":[1.10,"2.0"]}',
    ]
    strings = ['say "1.50", ', "\\", "1.50", "é\n"]
    body = (
        '{"v": [' + " ,\n".join([*map(json.dumps, strings), *literals, "null"]) + "]}"
    )
    assert_expression_cases(
        spark, _parse_json_values, {body: [*strings, *literals, None]}
    )


def test_json_supports_unicode_noncharacters_and_very_long_numbers(spark):
    noncharacter_text = "\ufdd012\ufdd0"
    long_number = "9" * 1200
    assert_expression_cases(
        spark,
        _parse_json_values,
        {
            f'{{"v": ["{noncharacter_text}", 1.50]}}': [noncharacter_text, "1.50"],
            f'{{"v": [{long_number}]}}': [long_number],
        },
    )


def test_json_with_single_number_preserves_original_formatting(spark):
    number_pattern = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    literals = [
        text
        for text in random_texts("0001234579..-e", count=20_000, longest=10)
        if number_pattern.fullmatch(text)
    ]
    literals += ["-0.0", "-0.5", "999999.9", "10000000.5", "1.5E3", "0.0001"]
    assert_expression_cases(
        spark,
        _parse_json_values,
        {f'{{"v": [\n{literal}]}}': [literal] for literal in literals},
    )


def test_json_must_be_exactly_one_valid_object(spark):
    invalid = [
        '{"v": []} x',
        '{"v": []}{"v": []}',
        '{"v": []},{"v": []}',
        '{"v": []}]',
        '[{"v": []}]',
        '{"v": [',
        '{"v": [1,]}',
    ]
    invalid += [
        "{'v': []}",
        '{"v": [NaN]}',
        '{"v": [01.5]}',
        '{"v": [1.]}',
        '{"v": [], 1.5: 2}',
        '{"v": [], "x": "\n"}',
        "",
        None,
    ]
    assert_expression_cases(
        spark,
        _parse_json_values,
        dict.fromkeys(invalid) | {' {"x": {}, "v": [1]}\n': ["1"]},
    )


def test_large_inputs_are_parsed_without_truncation(spark):
    count = 200_000
    assert_expression_cases(
        spark,
        lambda body: F.size(_parse_json_values(body)),
        {json.dumps({"v": ['"' * count] + [1.5, "x", 7] * count}): 3 * count + 1},
    )
    assert_expression_cases(
        spark,
        lambda body: F.size(csv_text.csv_lines(body)),
        {'"a""b",c\n' * count + '"' + '""' * count + '"': count + 1},
    )


def test_csv_lines_and_fields(spark):
    cases = {
        'a,,"b,""c""\r\nd"\r\n\r\n\n e ,""': [["a", "", 'b,"c"\r\nd'], [" e ", ""]],
        ",\n": [["", ""]],
        "": [],
        'a,"b\n': None,
        '"a"b\n': None,
        None: None,
    }
    assert_expression_cases(
        spark,
        lambda body: F.transform(csv_text.csv_lines(body), csv_text.csv_fields),
        cases,
    )
