"""Test operators against brute-force results, using low thresholds so small inputs exercise large-input code paths."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from plugmart.operators import quality
from plugmart.operators import closure
from plugmart.operators.closure import shortest_paths
from plugmart.operators.clustering import refine_centres
from plugmart.operators.components import connected_components
from plugmart.operators.dimensions import with_surrogate_keys
from plugmart.operators.joins import lookup_join
from plugmart.operators.proximity import neighbours_within
from plugmart.operators.quantiles import describe_distribution
from plugmart.operators.reshape import melt_months, monthly_series, period_totals
from plugmart.operators.sequences import SLICE_COLUMN, Sequences
from plugmart.operators.skew import detect_skewed_keys
from plugmart.operators.spelling import find_similar_names
from plugmart.plans.audits.rules import QualityRules, run_quality_checks
from tests import plain
from tests.support import (
    assert_rows,
    executed_plan,
    create_dataframe,
    collect_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_failed_checks_report_violations(spark):
    df = create_dataframe(
        spark, "key string, value int", [(None, 1), (None, 2), ("a", 3), ("b", 4)]
    )
    quality.expect_unique(df, None, "sample")
    with pytest.raises(
        quality.QualityError, match="sample repeats keys.*'key': None, 'count': 2"
    ):
        quality.expect_unique(df, ["key"], "sample")
    with pytest.raises(quality.QualityError, match=r"\[{'key': 'b'}\]"):
        quality.expect_members(df, df.filter("value = 3"), "key", "sample")
    with pytest.raises(quality.QualityError, match="sample has 4 rows instead of 5"):
        quality.expect_count(df.count(), 5, "sample")


def test_only_referenced_keys_require_exactly_one_dimension_row(spark):
    dim_df = create_dataframe(
        spark,
        "key string",
        [(key,) for key in (None, None, "a", "b", "b", "unused", "unused")],
    )
    fact_df = create_dataframe(
        spark, "key string", [(key,) for key in (None, "a", "a", "b", "b", "c")]
    )
    quality.expect_one_member_each(
        fact_df.filter("key is null or key = 'a'"), dim_df, "key", "sample"
    )
    with pytest.raises(
        quality.QualityError,
        match=r"\[{'key': 'b', 'members': 2}, {'key': 'c', 'members': 0}\]",
    ):
        quality.expect_one_member_each(fact_df, dim_df, "key", "sample")


def test_quality_checks_count_rule_violations(spark):
    df = create_dataframe(
        spark,
        "id int, text string",
        [(1, "a"), (1, "a"), (2, ""), (2, None), (3, None)],
    )
    assert_rows(
        run_quality_checks(
            [
                QualityRules(
                    "sample", df, required=["id", "text"], unique="id", alike="id"
                )
            ]
        ).drop("table_name"),
        [
            ("required", "id", 0, True),
            ("required", "text", 2, False),
            ("unique", "id", 2, False),
            ("alike", "id", 1, False),
        ],
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_join_distributes_hot_key_when_table_is_too_large_to_broadcast(
    spark, hot_key
):
    rows = [
        (hot_key if number % 3 == 0 else str(number % 50), number)
        for number in range(3000)
    ]
    labels = {key: f"label {key}" for key in [hot_key, *map(str, range(40))]}
    df = create_dataframe(spark, "key string, number int", rows)
    lookup_df = create_dataframe(spark, "key string, label string", labels.items())
    with settings(spark, NO_COALESCE_CONF):
        broadcast_df = lookup_join(df, lookup_df, ["key"])
        shuffled_df = lookup_join(
            df, lookup_df, ["key"], broadcast_bytes=100, heavy_rows=100
        )
        for result in (broadcast_df, shuffled_df):
            assert_rows(
                result, [(key, number, labels.get(key)) for key, number in rows]
            )
        assert "Broadcast" in executed_plan(
            broadcast_df
        ) and "Broadcast" not in executed_plan(shuffled_df)
        assert (
            max(
                Counter(
                    collect_rows(shuffled_df.select(F.spark_partition_id()))
                ).values()
            )
            < 700
        )


@pytest.mark.parametrize(
    "threshold, broadcast", [("1MB", True), ("1k", False), ("-1", False)]
)
def test_lookup_join_respects_session_broadcast_threshold(spark, threshold, broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "Broadcast"
            in executed_plan(lookup_join(spark.range(500), spark.range(100), ["id"]))
        ) == broadcast


def test_surrogate_keys_are_unique_nearly_dense_and_generated_in_parallel(spark):
    with settings(spark, NO_COALESCE_CONF):
        keys, partition_ids = zip(
            *collect_rows(
                with_surrogate_keys(spark.range(40_000), "key").select(
                    "key", F.spark_partition_id()
                )
            )
        )
    assert len(set(keys)) == 40_000 and 0 < min(keys) and max(keys) < 50_000
    assert len(set(partition_ids)) == 8 and max(Counter(partition_ids).values()) < 8_000


def test_sequences_propagate_values_across_slices_of_skewed_keys(spark):
    rng = random.Random(1)
    values_by_key = {
        key: [rng.choice([None, 1, 2, 3]) for _ in range(size)]
        for key, size in {"a": 400, "b": 60, "c": 5, "d": 1}.items()
    }
    df = create_dataframe(
        spark,
        "key string, at int, value int",
        [
            (key, *item)
            for key, values in values_by_key.items()
            for item in enumerate(values)
        ],
    )
    sequences = Sequences("key", ["at"])
    with settings(spark, NO_COALESCE_CONF):
        sliced_df = sequences.sliced(df, detect_skewed_keys(df, ["key"], heavy_rows=50))
    assert (
        max(Counter(collect_rows(sliced_df.select("key", SLICE_COLUMN))).values()) < 100
    )

    # The filter removes entire slices, so values must propagate across the gaps.
    result = sequences.with_previous(
        sliced_df.filter("at not between 100 and 299"), "previous", F.col("value")
    )
    result = sequences.with_next(result, "next", F.col("value"))
    result = sequences.with_running_sum(result, "total", F.zeroifnull("value"))
    expected = []
    for key, values in values_by_key.items():
        filtered = values[:100] + values[300:]
        expected += zip(
            [key] * len(filtered),
            filtered,
            [None, *filtered],
            [*filtered[1:], None],
            accumulate(value or 0 for value in filtered),
        )
    assert_rows(result.drop("at", SLICE_COLUMN), expected)


def test_sequences_use_plain_window_without_skewed_keys(spark):
    df = spark.range(100).selectExpr("id % 7 as key", "id")
    sequences = Sequences("key", ["id"])
    plan = executed_plan(
        sequences.with_previous(
            sequences.sliced(df, detect_skewed_keys(df, ["key"])),
            "previous",
            F.col("id"),
        )
    )
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_distribution_is_exact_across_value_buckets(spark):
    rng = random.Random(1)
    boundary_values = [
        -(2**31),
        -65537,
        -1,
        0,
        1,
        65535,
        65536,
        65537,
        10**6,
        2**31 - 1,
    ]
    groups = {
        key: sorted(rng.choices(boundary_values, k=size))
        for key, size in {None: 10, "one": 1, "two": 2, "many": 101}.items()
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    expected = [
        (key, len(values), values[0], values[-1], sum(values) / len(values))
        + tuple(
            values[math.ceil(len(values) * percentile / 100) - 1]
            for percentile in (50, 90)
        )
        for key, values in groups.items()
    ]
    assert_rows(
        describe_distribution(
            create_dataframe(spark, "key string, value int", rows),
            ["key"],
            "value",
            {"p50": 50, "p90": 90},
        ),
        expected,
    )


def test_reshaping_resolves_months_by_column_name_not_position(spark):
    rows = [(None, "1", "x"), (None, "2.5", None)]
    wide_df = create_dataframe(
        spark, "Make string, `mars-12` string, `Dec 2011` string", rows
    )
    assert_rows(monthly_series(wide_df, ["Make"]), [(None, [None, None, None, 3])])
    expected = [
        (None, month, cell)
        for row in rows
        for month, cell in zip([date(2012, 3, 1), date(2011, 12, 1)], row[1:])
    ]
    assert_rows(melt_months(wide_df, ["Make"], "cell"), expected)
    with pytest.raises(ValueError, match="names a month"):
        melt_months(wide_df.select("Make"), ["Make"], "cell")


def test_period_totals_keep_zeros_and_drop_periods_without_valid_integers(spark):
    max_int = 2**31 - 1
    rows = [
        ("a", str(max_int), str(max_int), "n/a", "1"),
        ("a", None, "1", None, "-1"),
        ("b", None, None, None, None),
    ]
    wide_df = create_dataframe(
        spark,
        "make string, janv_12 string, mars_12 string, apr_2012 string, dec_2013 string",
        rows,
    )
    expected = [("a", date(2012, 1, 1), 2 * max_int + 1), ("a", date(2013, 10, 1), 0)]
    assert_rows(period_totals(wide_df, ["make"], months=3), expected)


def test_connected_components_of_chain_star_and_pairs_across_chunks(spark):
    chain = [f"c{i:04d}" for i in range(1500)]
    star = [f"s{i}" for i in range(800)]
    components = [
        chain,
        star,
        ["", "x\x00a"],
        ["x\x00b", "x"],
        *[[f"p{i}", f"q{i}"] for i in range(50)],
    ]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *components[2:],
    ]
    with settings(
        spark,
        NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"},
    ):
        result = collect_rows(
            connected_components(
                create_dataframe(spark, "a string, b string", edges), chunk_edges=200
            )
        )
    nodes_by_component = defaultdict(list)
    for node, component in result:
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, components)
    )


def test_shortest_paths_on_a_long_cycle_with_shortcuts(spark):
    successors = {node: [(node + 1) % 70] for node in range(70)} | {
        3: [4, 9, 3],
        40: [41, 20],
    }
    expected = []
    for start in successors:
        depths, frontier, depth = {}, {start}, 0
        while (
            frontier := {end for node in frontier for end in successors[node]}
            - depths.keys()
        ):
            depth += 1
            depths |= dict.fromkeys(frontier, depth)
        expected += [(1, start, *node_depth) for node_depth in depths.items()]
    edges = [(1, start, end) for start, ends in successors.items() for end in ends] + [
        (2, 0, 50)
    ]
    assert_rows(
        shortest_paths(
            create_dataframe(spark, "g int, a int, b int", edges), "g", "a", "b"
        ),
        [*expected, (2, 0, 50, 1)],
    )


def test_path_join_distributes_hub_node_across_partitions(spark):
    edges = [(1, node, 0) for node in range(1, 201)] + [
        (1, 0, -node) for node in range(1, 201)
    ]
    edges_df = create_dataframe(spark, "g int, a int, b int", edges)
    incoming_df = edges_df.withColumnRenamed("b", "via")
    outgoing_df = edges_df.withColumnRenamed("a", "via")
    partition_sizes = Counter(
        collect_rows(
            closure._join_paths(incoming_df, outgoing_df, ["g", "via"], 1_000).select(
                F.spark_partition_id()
            )
        )
    )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 14_000
    two_hop_paths = [
        (1, start, -end, 2) for start in range(1, 201) for end in range(1, 201)
    ]
    assert_rows(
        shortest_paths(edges_df, "g", "a", "b", 1_000),
        [*[(*edge, 1) for edge in edges], *two_hop_paths],
    )


@pytest.mark.parametrize(
    "max_distance, short", [(2, 48), (2, 6), (1, 0), (3, 5), (0, 4)]
)
def test_similar_names_finds_every_pair(spark, max_distance, short):
    rng = random.Random(1)
    names, candidates = (
        {"".join(rng.choices("aé\U0001f697", k=rng.randrange(11))) for _ in range(120)}
        for _ in range(2)
    )
    pairs = [
        (name, candidate, plain.edit_distance(name, candidate))
        for name in names
        for candidate in candidates
    ]
    input_dfs = create_dataframe(spark, "name string", zip(names)), create_dataframe(
        spark, "candidate string", zip(candidates)
    )
    assert_rows(
        find_similar_names(*input_dfs, max_distance, short),
        [pair for pair in pairs if pair[2] <= max_distance],
    )


def _haversine_km(point_a, point_b):
    (lon_a, lat_a), (lon_b, lat_b) = (
        map(math.radians, point[:2]) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term), 1))
    )


@pytest.mark.parametrize(
    "radius_km, block_points", [(5, 4), (5, 512), (0.8, 16), (30_000, 16)]
)
def test_radius_search_handles_dense_areas_date_line_and_pole(
    spark, radius_km, block_points
):
    rng = random.Random(1)
    city = [(rng.gauss(-120, 0.03), rng.gauss(40, 0.03)) for _ in range(400)]
    date_line = [
        (rng.choice([-1, 1]) * rng.uniform(179.95, 180), rng.gauss(0, 0.02))
        for _ in range(60)
    ]
    pole = [(rng.uniform(-180, 180), rng.uniform(89.93, 90)) for _ in range(60)]
    points = [
        (*point, rng.randint(1, 9)) for point in city + city[:5] + date_line + pole
    ]
    neighbour_weights = [
        [other[2] for other in points if _haversine_km(point, other) <= radius_km]
        for point in points
    ]
    points_df = create_dataframe(
        spark, "longitude double, latitude double, cars long", points
    )
    with settings(spark, NO_COALESCE_CONF):
        result = neighbours_within(
            points_df, "cars", radius_km, block_points, bundle_boxes=3
        )
        assert_rows(
            result,
            [
                (*point, len(weights), sum(weights))
                for point, weights in zip(points, neighbour_weights)
            ],
        )


def test_refine_centres_reseeds_empty_clusters(spark):
    points_df = create_dataframe(
        spark,
        "x double, y double, weight long",
        [(0, 0, 3), (4, 0, 1), (100, 0, 1), (200, 0, 1)],
    )
    assert refine_centres(
        points_df, [(0.0, 0.0), (900.0, 900.0)], clusters=3, tolerance=0.001
    ) == [(1, 0), (100, 0), (200, 0)]
