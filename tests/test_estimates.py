"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from plugmart.plans.estimates import jobs, sketches
from tests import plain
from tests.support import assert_rows, collect_rows, read_table_rows


def test_approx_distinct_vehicles(spark, data_dir):
    vehicle_ids_by_group = defaultdict(list)
    for table in ("ev_registration_prior", "ev_registration", "registration_changes"):
        for row in read_table_rows(data_dir, table):
            if row["dol_vehicle_id"] is not None and row.get("op") != "delete":
                state, county = row["state"], row["county"]
                for group in (
                    ("county", state, county),
                    ("state", state, None),
                    ("total", None, None),
                ):
                    vehicle_ids_by_group[group].append(row["dol_vehicle_id"])
    result = collect_rows(jobs.approx_distinct_vehicles(spark, data_dir))
    assert Counter(row[:4] for row in result) == Counter(
        (*group, len(ids)) for group, ids in vehicle_ids_by_group.items()
    )
    for *group, _, estimate in result:
        exact = len(set(vehicle_ids_by_group[tuple(group)]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sketches_have_bounded_size_and_deduplicate_across_sources(spark):
    df = spark.range(400_000).selectExpr(
        "'XA' as state", "'North' as county", "string(id) as dol_vehicle_id"
    )
    sketch_df = sketches.sketch_vehicles({"one": df, "other": df})
    assert sketch_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    assert all(
        abs(row.vehicles - 400_000) < 12_000
        for row in sketches.estimate_distinct_vehicles(sketch_df).collect()
    )


def test_approx_range_quantiles(spark, data_dir):
    ranges = defaultdict(list)
    for row in read_table_rows(data_dir, "ev_registration"):
        if miles := plain.parse_positive_integer(row["electric_range"]):
            ranges[row["state"], row["electric_vehicle_type"]].append(miles)
    result = collect_rows(jobs.approx_range_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in result) == Counter(
        (*group, len(values)) for group, values in ranges.items()
    )
    for state, vehicle_type, value_count, *estimates in result:
        values = ranges[state, vehicle_type]
        assert estimates == sorted(estimates) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * value_count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * value_count
            )


def test_approx_heavy_keys(spark, data_dir):
    rows = read_table_rows(data_dir, "ev_registration")
    columns = ("vin", "postal_code", "census_tract_2020")
    counts = Counter(
        (column, row[column])
        for row in rows
        for column in columns
        if row[column] is not None
    )
    result = collect_rows(jobs.approx_heavy_keys(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count >= 0.004 * len(rows)
    }
    for column, value, estimate, total in result:
        assert total == len(rows) and estimate == counts[column, value] >= 0.002 * total


def test_finds_heavy_hitters_in_long_tail_across_partitions(spark):
    value_expr = "case when id % 100 = 0 then 'spread' when id < 1011 then 'bunched' when id % 3 > 0 then string(id) end"
    df = spark.range(100_000, numPartitions=16).selectExpr(f"{value_expr} as code")
    expected = [("code", "spread", 1000, 100_000), ("code", "bunched", 1000, 100_000)]
    assert_rows(sketches.heavy_values(df, ["code"], 0.01), expected)
