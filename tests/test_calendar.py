"""Tests for the day, week and month dimensions."""

from calendar import monthrange
from datetime import date, timedelta

from plugmart.operators import calendar
from plugmart.plans.layers.calendars import DAYS, extend_days
from tests.support import assert_rows, create_dataframe

ALL_DAYS = [date(2020, 1, 1) + timedelta(offset) for offset in range(3654)]


def _expected_date_attributes(day: date) -> tuple:
    suffix = (
        "th"
        if 11 <= day.day <= 13
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    week_attrs = (
        f"{day:%A}",
        day.isoweekday() % 7 + 1,
        int(day.isoweekday() > 5),
        day.isocalendar().week,
    )
    year_attrs = (
        day.month,
        f"{day:%B}",
        (day.month + 2) // 3,
        day.year,
        day.timetuple().tm_yday,
    )
    month_attrs = (
        (day.day + 6) // 7,
        day.replace(day=1),
        day.replace(day=monthrange(day.year, day.month)[1]),
    )
    return (
        day,
        int(f"{day:%Y%m%d}"),
        day.day,
        suffix,
        *week_attrs,
        *year_attrs,
        *month_attrs,
    )


def test_day_and_month_dimensions(spark):
    days = calendar.days(spark)
    assert_rows(days, map(_expected_date_attributes, ALL_DAYS))
    assert_rows(
        calendar.months(days),
        [_expected_date_attributes(day) for day in ALL_DAYS if day.day == 1],
    )


def test_week_dimension_uses_attributes_of_earliest_day(spark):
    for iso_year, expected_count in ((False, 525), (True, 523)):
        first_days = {
            (
                day.isocalendar().year if iso_year else day.year,
                day.isocalendar().week,
            ): day
            for day in ALL_DAYS[::-1]
        }
        expected = [
            (
                *week,
                day,
                int(f"{day:%Y%m%d}"),
                day.month,
                f"{day:%B}",
                (day.month + 2) // 3,
                (day.day + 6) // 7,
            )
            for week, day in first_days.items()
        ]
        assert len(expected) == expected_count
        assert_rows(
            calendar.build_week_dimension(
                calendar.days(spark).repartition(5), iso_year
            ),
            expected,
        )


def test_extend_days_extends_both_ends_and_is_idempotent(spark, warehouse):
    dates = create_dataframe(
        spark, "date date", [(date(2019, 12, 30),), (None,), (date(2030, 1, 2),)]
    )
    added_days = [date(2019, 12, 30), date(2019, 12, 31), date(2030, 1, 2)]
    assert_rows(
        extend_days(warehouse, dates), map(_expected_date_attributes, added_days)
    )
    assert_rows(extend_days(warehouse, dates), [])
    assert_rows(
        spark.table(DAYS), map(_expected_date_attributes, ALL_DAYS + added_days)
    )
