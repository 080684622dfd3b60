"""Transitive closure of a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.parallel import get_shuffle_partitions
from plugmart.storage.scratch import materialize

PATHS_PER_SALT = 100_000

# Maximum number of hub nodes to salt. Any other node produces less than 0.1% of the joined paths.
_MAX_HUBS = 1_000


def _join_paths(
    prefixes: DataFrame, suffixes: DataFrame, join_keys: list[str], paths_per_salt: int
) -> DataFrame | None:
    """Join each path prefix to the suffixes that start at its end node. Return None if nothing matches.

    A node's join output is its prefix count times its suffix count, which can be huge even for small inputs. To
    handle this skew, a hub's prefixes are salted in proportion to that product and its suffixes replicated per salt.
    """
    node_hash = F.xxhash64(*join_keys)
    endpoints = prefixes.select(
        node_hash.alias("node"), F.lit(True).alias("is_head")
    ).union(suffixes.select(node_hash, F.lit(False)))
    num_prefixes = F.count_if("is_head")
    num_suffixes = F.count_if(~F.col("is_head"))
    required_salts = F.least(
        F.ceil(num_prefixes * (num_suffixes / paths_per_salt)), num_prefixes
    ).alias("salts")
    top_nodes = (
        endpoints.groupBy("node")
        .agg(required_salts)
        .filter("salts > 0")
        .orderBy(F.desc("salts"))
        .take(_MAX_HUBS)
    )
    hubs = [hub for hub in top_nodes if hub.salts > 1]
    if not hubs:
        return prefixes.join(suffixes, join_keys) if top_nodes else None
    num_salts = F.coalesce(
        F.create_map(*[F.lit(value).cast("long") for hub in hubs for value in hub])[
            node_hash
        ],
        F.lit(1),
    )
    salted_df = prefixes.withColumn(
        "salt", F.pmod(F.xxhash64(*prefixes.columns), num_salts)
    )
    replicated_df = suffixes.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Fix the partition count, or AQE would coalesce these partitions based on their small input size.
    num_partitions = max(
        get_shuffle_partitions(prefixes.sparkSession),
        sum(hub.salts for hub in hubs) // 100,
    )
    return salted_df.repartition(num_partitions, *join_keys, "salt").join(
        replicated_df.repartition(num_partitions, *join_keys, "salt"),
        [*join_keys, "salt"],
    )


def shortest_paths(
    edges: DataFrame,
    graph_col: str,
    src_col: str,
    dst_col: str,
    paths_per_salt: int = PATHS_PER_SALT,
) -> DataFrame:
    """Return all node pairs connected by one or more edges in each graph, with the shortest path length as ``depth``.

    Uses path doubling: once all pairs up to depth d are known, any new pair up to depth 2d is a path of exactly
    depth d followed by a known path. Each iteration materializes only the newly discovered pairs.
    """
    pair_keys = [graph_col, src_col, dst_col]
    known_paths = new_paths = materialize(
        edges.select(*pair_keys).distinct().withColumn("depth", F.lit(1)), "paths"
    )
    max_depth = 1
    while True:
        prefixes = new_paths.filter(F.col("depth") == max_depth).select(
            graph_col, src_col, F.col(dst_col).alias("via")
        )
        paths = _join_paths(
            prefixes,
            known_paths.withColumnRenamed(src_col, "via"),
            [graph_col, "via"],
            paths_per_salt,
        )
        if paths is None:
            return known_paths
        extended_paths = paths.groupBy(*pair_keys).agg(
            (F.min("depth") + max_depth).alias("depth")
        )
        new_paths = materialize(
            extended_paths.join(known_paths, pair_keys, "left_anti"), "paths"
        )
        known_paths = known_paths.unionByName(new_paths)
        max_depth *= 2
