"""Geospatial neighbour counts within a radius, without materializing every pair of points.

Points are converted to 3D Cartesian coordinates, so the date line and the poles need no special handling.
Nearby points are grouped into small blocks, and in dense areas blocks form a bounding box hierarchy.
Pairs of boxes entirely within the radius of each other contribute their precomputed totals. Only boundary
pairs are expanded, down to the block level, where individual points are compared. The counts are exact.
"""

import math
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.parallel import cores
from plugmart.storage.scratch import materialize

EARTH_RADIUS_KM = 6371.0
BLOCK_POINTS = 512
BOXES_PER_PARENT = 16

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_Z_ORDER_BITS = 16

# Blocks are compared in tiles of two runs of this many consecutive blocks, so one shuffled copy serves many pairs.
_RUN_BLOCKS = 64
_BOUNDARY_PAIRS_PER_TASK = 2_000


def neighbours_within(
    points: DataFrame,
    weight_col: str,
    radius_km: float,
    block_size: int = BLOCK_POINTS,
    bundle_boxes: int = BOXES_PER_PARENT,
) -> DataFrame:
    """Add the count (``nearby_points``) and total weight (``nearby_weight``) of the points within the radius.

    The radius is an inclusive great-circle distance, and each point counts as its own neighbour. Input rows
    must have ``longitude`` and ``latitude`` in degrees and an integer weight.
    """
    if radius_km <= 0:
        raise ValueError("The radius must be positive.")
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    indexed_points = materialize(
        _assign_z_order_blocks(points, chord_km, block_size), "points"
    )
    blocks = materialize(_aggregate_blocks(indexed_points, weight_col), "blocks")
    max_blocks_per_cube = (
        blocks.groupBy(*_CUBE_COLUMNS).count().agg(F.max("count")).first()[0] or 1
    )
    blocks_per_box = bundle_boxes ** int(math.log(max_blocks_per_cube, bundle_boxes))

    pairs = _filter_within_radius(
        _join_adjacent_boxes(
            _build_bounding_boxes(blocks, blocks_per_box, bundle_boxes)
        ),
        chord_km,
    )
    contained_totals = [_sum_contained_boxes(pairs, blocks, blocks_per_box)]
    while blocks_per_box > 1:
        blocks_per_box //= bundle_boxes
        pairs = _filter_within_radius(
            _expand_to_child_pairs(
                pairs, _build_bounding_boxes(blocks, blocks_per_box, bundle_boxes)
            ),
            chord_km,
        )
        contained_totals.append(_sum_contained_boxes(pairs, blocks, blocks_per_box))

    sum_exprs = [F.sum(name).alias(name) for name in ("nearby_points", "nearby_weight")]
    block_totals = (
        reduce(DataFrame.union, contained_totals)
        .groupBy(*_CUBE_COLUMNS, "block")
        .agg(*sum_exprs)
    )
    point_totals = (
        _compare_points(pairs, blocks, chord_km).groupBy("point").agg(*sum_exprs)
    )
    return (
        indexed_points.join(
            block_totals.alias("whole"), [*_CUBE_COLUMNS, "block"], "left"
        )
        .join(point_totals.alias("rim"), "point", "left")
        .select(
            *points.columns,
            (
                F.zeroifnull("whole.nearby_points") + F.zeroifnull("rim.nearby_points")
            ).alias("nearby_points"),
            (
                F.zeroifnull("whole.nearby_weight") + F.zeroifnull("rim.nearby_weight")
            ).alias("nearby_weight"),
        )
    )


def _assign_z_order_blocks(
    points: DataFrame, chord_km: float, block_size: int
) -> DataFrame:
    """Assign point and block IDs along a Z-order curve within grid cubes of side ``chord_km``."""
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    coords = {
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_KM,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_KM,
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }
    grid_coords = {
        f"step_{axis}": F.floor(F.col(axis) / chord_km * (1 << _Z_ORDER_BITS))
        for axis in _AXES
    }
    cube_coords = {
        cube: F.shiftright(grid_col, _Z_ORDER_BITS)
        for cube, grid_col in zip(_CUBE_COLUMNS, grid_coords)
    }
    interleaved_bits = [
        f"shiftleft({grid_col} & {1 << bit}, {2 * bit + axis_index})"
        for axis_index, grid_col in enumerate(grid_coords)
        for bit in range(_Z_ORDER_BITS)
    ]
    sort_cols = [*_CUBE_COLUMNS, "curve", *points.columns]
    return (
        points.withColumns(coords)
        .withColumns(grid_coords)
        .withColumns({**cube_coords, "curve": F.expr(" | ".join(interleaved_bits))})
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("point", F.monotonically_increasing_id())
        .withColumn("block", F.expr(f"point div {block_size:d}"))
        .drop("curve", *grid_coords)
    )


def _aggregate_blocks(indexed_points: DataFrame, weight_col: str) -> DataFrame:
    return indexed_points.groupBy(*_CUBE_COLUMNS, "block").agg(
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        F.count("*").alias("size"),
        F.sum(weight_col).alias("total"),
        F.collect_list(
            F.struct("point", *_AXES, F.col(weight_col).alias("weight"))
        ).alias("points"),
    )


def _box_id(blocks_per_box: int) -> Column:
    """Return the ID of a block's enclosing box, where a box spans ``blocks_per_box`` consecutive blocks of a cube."""
    return F.concat_ws(" ", *_CUBE_COLUMNS, F.expr(f"block div {blocks_per_box:d}"))


def _build_bounding_boxes(
    blocks: DataFrame, blocks_per_box: int, bundle_boxes: int
) -> DataFrame:
    return blocks.groupBy(
        _box_id(blocks_per_box).alias("box"),
        _box_id(blocks_per_box * bundle_boxes).alias("bundle"),
        *_CUBE_COLUMNS,
    ).agg(
        *[F.min(f"low_{axis}").alias(f"low_{axis}") for axis in _AXES],
        *[F.max(f"high_{axis}").alias(f"high_{axis}") for axis in _AXES],
        F.sum("size").alias("size"),
        F.sum("total").alias("total"),
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _join_adjacent_boxes(boxes: DataFrame) -> DataFrame:
    """Pair each of a cube's few top-level boxes with those in the same cube and the 26 adjacent cubes."""
    offsets = ", ".join(
        f"array{offset}" for offset in product((-1, 0, 1), repeat=len(_AXES))
    )
    is_adjacent = " and ".join(
        f"{cube} + step[{axis}] = other_{cube}"
        for axis, cube in enumerate(_CUBE_COLUMNS)
    )
    return boxes.selectExpr("*", f"explode(array({offsets})) as step").join(
        _with_other_prefix(boxes), F.expr(is_adjacent)
    )


def _filter_boundary_pairs(pairs: DataFrame) -> DataFrame:
    """Return the box pairs that are not entirely within the radius and need refinement."""
    return pairs.filter(~F.col("whole")).select("box", "other_box")


def _num_partitions_for(boundary_pairs: DataFrame) -> int:
    """Derive the partition count from the number of pairs, not their size, as each is small but compute-heavy."""
    return max(
        cores(boundary_pairs.sparkSession),
        boundary_pairs.count() // _BOUNDARY_PAIRS_PER_TASK,
    )


def _expand_to_child_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each boundary pair of parent boxes into all pairs of their child boxes."""
    boundary_pairs = _filter_boundary_pairs(pairs)
    parent_pairs = boundary_pairs.repartition(
        _num_partitions_for(boundary_pairs), "other_box"
    ).toDF("bundle", "other_bundle")
    return parent_pairs.join(_with_other_prefix(child_boxes), "other_bundle").join(
        child_boxes, "bundle"
    )


def _filter_within_radius(pairs: DataFrame, chord_km: float) -> DataFrame:
    """Keep box pairs whose points may be within the radius of each other, setting ``whole`` if all of them are."""

    def is_within_radius(bound: str, opposite: str) -> Column:
        gaps = [
            f"greatest({bound}_{a} - other_{opposite}_{a}, other_{bound}_{a} - {opposite}_{a}, 0)"
            for a in _AXES
        ]
        return F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= chord_km**2

    candidates = pairs.filter(is_within_radius("low", "high")).withColumn(
        "whole", is_within_radius("high", "low")
    )
    return materialize(
        candidates.select("box", "other_box", "other_size", "other_total", "whole"),
        "boxes",
    )


def _sum_contained_boxes(
    pairs: DataFrame, blocks: DataFrame, blocks_per_box: int
) -> DataFrame:
    """For each block, sum the point counts and weights of boxes entirely within the radius of its enclosing box."""
    return (
        pairs.filter("whole")
        .groupBy("box")
        .agg(
            F.sum("other_size").alias("nearby_points"),
            F.sum("other_total").alias("nearby_weight"),
        )
        .join(blocks.withColumn("box", _box_id(blocks_per_box)), "box")
        .select(*_CUBE_COLUMNS, "block", "nearby_points", "nearby_weight")
    )


def _compare_points(pairs: DataFrame, blocks: DataFrame, chord_km: float) -> DataFrame:
    """Compute per-point neighbour counts and weights for the boundary pairs of blocks.

    Distance is symmetric, so each pair of blocks is compared once and the totals of both are updated.
    """

    def count_neighbours(tile_pairs: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        point_lists = tile_blocks["points"].combine_chunks()
        point_ids, *coords, weights = (
            field.to_numpy() for field in point_lists.flatten().flatten()
        )
        end_offsets = np.cumsum(point_lists.value_lengths()).tolist()
        slices = dict(
            zip(
                tile_blocks["box"].to_pylist(),
                map(slice, [0, *end_offsets], end_offsets),
            )
        )
        vectors = np.column_stack(coords)
        measures = np.column_stack([np.ones(len(weights)), weights])
        totals = np.zeros(measures.shape, np.int64)
        for box, other_box in zip(
            tile_pairs["box"].to_pylist(), tile_pairs["other_box"].to_pylist()
        ):
            # Shift to a local origin: squared distances from a matrix product are only precise for short vectors.
            left, right = (
                vectors[slices[box_id]] - vectors[slices[box].start]
                for box_id in (box, other_box)
            )
            partial_sq_dist = left @ (-2 * right.T)
            partial_sq_dist += (right**2).sum(axis=1)
            in_radius = np.less_equal(
                partial_sq_dist,
                (chord_km**2 - (left**2).sum(axis=1))[:, None],
                out=partial_sq_dist,
            )
            totals[slices[box]] += (in_radius @ measures[slices[other_box]]).astype(
                np.int64
            )
            if box != other_box:
                totals[slices[other_box]] += (
                    in_radius.T @ measures[slices[box]]
                ).astype(np.int64)
        has_neighbours = totals[:, 0] > 0
        return pa.table(
            [point_ids[has_neighbours], *totals[has_neighbours].T],
            ["point", "nearby_points", "nearby_weight"],
        )

    def get_run_id(box_col: str) -> Column:
        return F.expr(
            f"bigint(substring_index({box_col}, ' ', -1)) div {_RUN_BLOCKS:d}"
        )

    tile_keys = {"run": get_run_id("box"), "other_run": get_run_id("other_box")}
    boundary_pairs = (
        _filter_boundary_pairs(pairs)
        .withColumns(tile_keys)
        .filter("run < other_run or run = other_run and box <= other_box")
    )
    required_boxes = boundary_pairs.select(
        *tile_keys, F.explode(F.array("box", "other_box")).alias("box")
    ).distinct()
    tile_points = required_boxes.join(
        blocks.select(_box_id(1).alias("box"), "points"), "box"
    ).toDF("box", "row", "column", "points")
    num_partitions = _num_partitions_for(boundary_pairs)
    tiles = boundary_pairs.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
    tiles = tiles.cogroup(
        tile_points.repartition(num_partitions, "row", "column").groupBy(
            "row", "column"
        )
    )
    return tiles.applyInArrow(
        count_neighbours, "point long, nearby_points long, nearby_weight long"
    )
