"""Test that models beat naive baselines on held-out data and produce valid output for any input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from plugmart import QualityError
from plugmart.plans.changes.history import build_county_snapshots
from plugmart.plans.models import adoption, cars, jobs, sales
from plugmart.schemas import ELIGIBILITY, string_schema
from plugmart.sources import tables
from tests import plain
from tests.awkward_tables import MONTH_COLUMNS, MONTHS
from tests.support import (
    assert_rows,
    create_dataframe,
    make_registrations,
    collect_rows,
    read_table_rows,
)


def _get_split_assignments(data_dir, get_label):
    def get_split(row):
        return (
            "score"
            if get_label(row) is None
            else "test" if row["created_at"] >= "1704067200" else "train"
        )

    return {
        (row["sid"], get_split(row), get_label(row))
        for row in read_table_rows(data_dir, "ev_registration")
    }


def test_range_regression(spark, data_dir, sample_dir):
    result = jobs.range_regression(spark, data_dir)
    assert_rows(
        result.drop("predicted"),
        _get_split_assignments(
            data_dir, lambda row: plain.parse_positive_integer(row["electric_range"])
        ),
    )
    rows = result.collect()
    assert all(math.isfinite(row.predicted) and row.predicted >= 0 for row in rows)
    if data_dir == sample_dir:
        baseline = mean(row.actual for row in rows if row.split == "train")
        test_rows = [row for row in rows if row.split == "test"]
        mae = mean(abs(row.actual - row.predicted) for row in test_rows)
        assert mae < 0.3 * mean(abs(row.actual - baseline) for row in test_rows)


def test_eligibility_classifier(spark, data_dir, sample_dir):
    result = jobs.eligibility_classifier(spark, data_dir)
    expected = _get_split_assignments(
        data_dir,
        lambda row: (
            row[ELIGIBILITY]
            if plain.parse_positive_integer(row["electric_range"])
            else None
        ),
    )
    assert_rows(result.select("sid", "split", "actual"), expected)
    rows = result.collect()
    label_counts = Counter(row.actual for row in rows if row.split == "train")
    assert all(
        row.predicted in label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    if data_dir == sample_dir:
        baseline = max(label_counts, key=label_counts.get)
        test_rows = [row for row in rows if row.split == "test"]
        assert sum(row.actual != row.predicted for row in test_rows) <= 0.7 * sum(
            row.actual != baseline for row in test_rows
        )


@pytest.mark.parametrize("model", [cars.estimate_ranges, cars.predict_eligibility])
def test_holdout_labels_do_not_leak_into_training(spark, model):
    def predict(test_range, test_label):
        train_rows = [
            {"make": make, "electric_range": miles, ELIGIBILITY: make}
            for make, miles in [("A", "30"), ("B", "300")] * 3
        ]
        test_row = {
            "make": "A",
            "created_at": cars.TEST_FROM,
            "electric_range": test_range,
            ELIGIBILITY: test_label,
        }
        return model(
            make_registrations(
                spark, *train_rows, *[test_row] * 9, {"make": "unseen"}, {}
            )
        ).drop("actual")

    assert_rows(predict("999", "B"), collect_rows(predict("5", "other")))


@pytest.mark.parametrize("model", [cars.estimate_ranges, cars.predict_eligibility])
def test_fit_raises_when_not_converged(spark, awkward_dir, monkeypatch, model):
    monkeypatch.setattr(cars, "_MOST_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        model(tables.registrations(spark, awkward_dir))


def test_classifier_rejects_high_cardinality_labels(spark):
    raw_df = make_registrations(
        spark, *[{"electric_range": "9", ELIGIBILITY: str(i)} for i in range(65)]
    )
    with pytest.raises(QualityError, match="different verdicts"):
        cars.predict_eligibility(raw_df)


def test_models_handle_one_or_zero_training_labels(spark):
    single_label_df = make_registrations(
        spark, {"electric_range": "40", ELIGIBILITY: "yes"}, {}
    )
    assert_rows(
        cars.estimate_ranges(single_label_df),
        [("s0", "train", 40, 40.0), ("s1", "score", None, 40.0)],
    )
    assert_rows(
        cars.predict_eligibility(single_label_df),
        [("s0", "train", "yes", "yes", 1.0), ("s1", "score", None, "yes", 1.0)],
    )
    unlabelled_df = make_registrations(
        spark, {"electric_range": "0", ELIGIBILITY: "yes"}
    )
    assert_rows(cars.estimate_ranges(unlabelled_df), [("s0", "score", None, None)])
    assert_rows(
        cars.predict_eligibility(unlabelled_df), [("s0", "score", None, None, None)]
    )


@pytest.mark.parametrize("areas", [1, 4, 20])
def test_charging_site_clusters(spark, data_dir, areas):
    counts = Counter(
        row["vehicle_location"] for row in read_table_rows(data_dir, "ev_registration")
    )
    points = {
        location: plain.parse_point(location)
        for location in counts
        if plain.parse_point(location)
    }
    result = collect_rows(jobs.charging_site_clusters(spark, data_dir, areas))
    assert sorted(row[:2] for row in result) == sorted(
        (location, counts[location]) for location in points
    )
    centroids = sorted({row[2:] for row in result})
    assert [cluster_id for cluster_id, *_ in centroids] == list(
        range(min(areas, len(set(points.values()))))
    )
    for location, _, _, *assigned_centroid in result:
        assert (
            math.dist(points[location], assigned_centroid)
            <= min(math.dist(points[location], centroid) for _, *centroid in centroids)
            + 1e-9
        )
    for cluster_id, *centroid in centroids:
        members = [
            points[location]
            for location, weight, cluster, *_ in result
            if cluster == cluster_id
            for _ in range(weight)
        ]
        assert math.dist(centroid, [mean(axis) for axis in zip(*members)]) <= 0.01


def test_sales_forecast(spark, data_dir, sample_dir):
    series = defaultdict(Counter)
    for record in read_table_rows(data_dir, "ev_sales"):
        units = {
            month: plain.parse_integer(record[name])
            for name, month in zip(MONTH_COLUMNS, MONTHS)
        }
        series[record["outlet_id"], record["make"], record["model"]].update(
            {m: n for m, n in units.items() if n is not None}
        )
    prior_year_units = {
        key: [units for month, units in months.items() if month.year == 2018]
        for key, months in series.items()
    }
    result = jobs.sales_forecast(spark, data_dir)
    expected = [
        (*key, month, series[key].get(month))
        for key in series
        if prior_year_units[key]
        for month in MONTHS[-12:]
    ]
    assert_rows(result.drop("forecast"), expected)
    rows = result.collect()
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    if data_dir == sample_dir:
        test_rows = [row for row in rows if row.actual is not None]
        baseline_error = sum(
            abs(row.actual - mean(prior_year_units[row[:3]])) for row in test_rows
        )
        assert (
            sum(abs(row.actual - row.forecast) for row in test_rows)
            < 0.9 * baseline_error
        )


def test_sales_forecast_excludes_target_year_from_training(spark, sample_dir):
    sales_df = tables.sales(spark, sample_dir)
    modified_df = sales_df.withColumns(
        {name: F.lit("999") for name in MONTH_COLUMNS[-12:]}
    )
    assert_rows(
        sales.forecast_sales(modified_df, 2019).drop("actual"),
        collect_rows(sales.forecast_sales(sales_df, 2019).drop("actual")),
    )


def test_sales_forecast_includes_earliest_year_in_training(spark, sample_dir):
    sales_df = tables.sales(spark, sample_dir)
    modified_df = sales_df.withColumn(MONTH_COLUMNS[0], F.lit("999"))
    january_totals = [
        sales.forecast_sales(df, 2019)
        .filter("month = '2019-01-01'")
        .agg(F.sum("forecast"))
        .first()[0]
        for df in (sales_df, modified_df)
    ]
    assert january_totals[1] > 1.5 * january_totals[0]


def test_growth_shrinkage_decreases_with_sample_size(spark):
    tripling_sales = {
        name: str(3 ** (month.year - 2012))
        for name, month in zip(MONTH_COLUMNS, MONTHS)
    }
    schema = (
        f"outlet_id long, make string, model string, {string_schema(MONTH_COLUMNS)}"
    )
    single_outlet, many_outlets = (
        sales.forecast_sales(
            create_dataframe(
                spark,
                schema,
                [{"outlet_id": n, **tripling_sales} for n in range(num_outlets)],
            ),
            2019,
        ).first()
        for num_outlets in (1, 200)
    )
    assert (
        single_outlet.actual / 3
        < single_outlet.forecast
        < single_outlet.actual / math.sqrt(3)
    )
    assert many_outlets.forecast == pytest.approx(many_outlets.actual, rel=0.03)


def test_adoption_forecast_starts_at_actual_fleet_size_and_intervals_widen(
    spark, data_dir
):
    snapshots = build_county_snapshots(
        tables.registrations(spark, data_dir), tables.changes(spark, data_dir)
    ).collect()
    last_month = max(row.month_end for row in snapshots)
    result = jobs.county_adoption_forecast(spark, data_dir)
    origin_df = result.filter("months_ahead = 0 and current_vehicles != 0").select(
        "state", "county", "lower", "upper"
    )
    assert_rows(
        origin_df,
        [
            (row.state, row.county, *[float(row.vehicles)] * 2)
            for row in snapshots
            if row.month_end == last_month
        ],
    )
    forecasts_by_county = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: row.date):
        assert 0 <= row.lower <= row.forecast <= row.upper
        forecasts_by_county[row.state, row.county].append(row)
    for series in forecasts_by_county.values():
        assert series[-1].date == date(2030, 1, 1) and [
            row.months_ahead for row in series
        ] == list(range(len(series)))
        margins = [row.upper - row.forecast for row in series if row.forecast > 0]
        assert margins == sorted(margins)


def test_adoption_prediction_intervals_cover_holdout_year(spark):
    rng = random.Random(1)
    additions, actuals = [], {}
    for county in map(str, range(300)):
        level, history = rng.uniform(50, 100), []
        for _ in range(48):
            level += rng.gauss(0, 2)
            history.append(int(level + rng.gauss(0, 6)))
        additions += [
            ("XA", county, month, added) for month, added in zip(MONTHS, history[:36])
        ]
        actuals[county] = sum(history)
    train_df = create_dataframe(
        spark, "state string, county string, month date, added long", additions
    )
    rows = (
        adoption.project_fleet(train_df, until=MONTHS[48])
        .filter("months_ahead = 12")
        .collect()
    )
    assert (
        0.75
        <= mean(row.lower <= actuals[row.county] <= row.upper for row in rows)
        <= 0.98
    )
    assert mean(abs(row.forecast / actuals[row.county] - 1) for row in rows) < 0.03


def test_county_fit_includes_earliest_months(spark):
    def get_upper_bound(early_additions: list[int]) -> float:
        history = [
            ("XA", "A", month, added)
            for month, added in zip(MONTHS, [*early_additions, *[9, 11] * 24])
        ]
        train_df = create_dataframe(
            spark, "state string, county string, month date, added long", history
        )
        return (
            adoption.project_fleet(train_df, until=MONTHS[70])
            .filter("months_ahead = 12")
            .first()
            .upper
        )

    assert get_upper_bound([10, 10, 10, 10]) != pytest.approx(
        get_upper_bound([1, 1, 1, 37])
    )


def test_adoption_prediction_intervals_cover_actuals_in_sample_backtests(
    spark, sample_dir
):
    readers = (tables.prior_registrations, tables.registrations, tables.changes)
    additions_df = adoption.compute_net_additions(
        *[read(spark, sample_dir) for read in readers]
    ).cache()
    for origin in (
        date(2022, 6, 1),
        date(2023, 6, 1),
        date(2023, 12, 1),
        date(2024, 6, 1),
    ):
        forecast_df = adoption.project_fleet(
            additions_df.filter(F.col("month") <= origin)
        )
        observed_df = additions_df.filter(
            F.col("month") <= origin.replace(year=origin.year + 1)
        )
        actuals_df = observed_df.groupBy("state", "county").agg(
            F.sum("added").alias("fleet")
        )
        rows = (
            forecast_df.filter("months_ahead = 12 and current_vehicles >= 30")
            .join(actuals_df, ["state", "county"])
            .collect()
        )
        assert (
            len(rows) > 10
            and mean(row.lower <= row.fleet <= row.upper for row in rows) >= 0.85
        )
        assert mean((row.upper - row.forecast) / row.fleet for row in rows) < (
            1 if origin.year == 2022 else 0.5
        )
