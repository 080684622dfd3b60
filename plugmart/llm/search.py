"""Exact maximum inner product search (MIPS).

Vectors are partitioned into size-bounded shards, each indexed as an M-tree in a materialized table. Queries are
partitioned into blocks. Each (shard, block) pair is searched within a task, and the per-shard top k are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from plugmart.llm.mtree import PAGE_ENTRIES, TreeEntries, TopKSearch, bulk_load
from plugmart.llm.steps import stored
from plugmart.parallel import get_shuffle_partitions

# Average number of values per vector shard or query block.
VALUES_PER_SHARD = 1 << 20
VALUES_PER_BLOCK = 1 << 19

# Per-vector overhead, counted in values on top of its components.
_VALUES_PER_VECTOR = 32


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    ).eqNullSafe(True)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null for an invalid vector."""
    return F.when(
        is_valid_vector(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def _partition_vectors(
    df: DataFrame, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors, materialized and assigned a ``part``, and the partition count.

    Duplicates are spread across partitions like any other rows.
    """
    is_integral = isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    ).select(
        F.col("vec_id").cast("long"),
        F.col("embedding")
        .cast("array<long>" if is_integral else "array<double>")
        .alias("vector"),
        F.xxhash64(F.monotonically_increasing_id()).alias("part"),
    )
    valid_df = stored(valid_df, "vectors")
    num_partitions = (
        1
        + (valid_df.agg(F.sum(F.size("vector") + _VALUES_PER_VECTOR)).first()[0] or 0)
        // values_per_partition
    )
    return (
        valid_df.withColumn("part", F.pmod("part", F.lit(num_partitions)).cast("int")),
        num_partitions,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def build_index(
    vectors: DataFrame,
    shard_numbers: int = VALUES_PER_SHARD,
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Build M-trees over ``vec_id`` and ``embedding``, returning a table of entries that can be saved and reused.

    Rows with a null ID, a null vector, or a null or non-finite component are skipped.
    """
    if page_entries < 2:
        raise ValueError("A page must hold at least two entries.")

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        tree = bulk_load(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_entries
        )
        count, width = tree.vector.shape
        vector_lists = pa.ListArray.from_arrays(
            np.arange(count + 1, dtype=np.int32) * width, tree.vector.ravel()
        )
        return pa.table(
            {
                "shard": pa.repeat(key[0], count),
                **tree._replace(vector=vector_lists)._asdict(),
            }
        )

    sharded_df, _ = _partition_vectors(vectors, shard_numbers)
    schema = (
        "shard int, page long, child_page long, radius double, parent_distance double, vec_id long, lift double, "
        f"vector {sharded_df.schema['vector'].dataType.simpleString()}"
    )
    return stored(sharded_df.groupBy("part").applyInArrow(build_tree, schema), "mtree")


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_numbers: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` matches per query (``vec_id``, ``embedding``).

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the inner product; if both
    sides hold integers it is a long, exact unless it overflows. Ties are broken by ascending ``vec_id``, and a query
    with fewer than ``k`` candidates returns fewer rows. ``skip_own`` excludes candidates with the query's own ID.

    Shorter vectors are zero-padded, and queries are validated like indexed rows. Duplicate candidates are ranked
    separately, duplicate queries are deduplicated, and different queries with the same ID share one ranking.
    Other columns are ignored.
    """
    query_df, num_blocks = _partition_vectors(
        queries.select("vec_id", "embedding").distinct(), block_numbers
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (index, query_df)
    )
    score_type, dtype = ("long", np.int64) if is_integral else ("double", np.float64)

    def search_tile(entries: pa.Table, block: pa.Table) -> pa.Table:
        matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)
        if len(entries) and len(block):
            entries = entries.sort_by("page")
            vectors = _to_matrix(entries["vector"]).astype(dtype)
            tree = TreeEntries(
                *[entries[name].to_numpy() for name in TreeEntries._fields[:-1]],
                vectors,
            )
            query_vectors = _to_matrix(block["vector"], vectors.shape[1]).astype(dtype)
            matches = TopKSearch(
                tree, block["vec_id"].to_numpy(), query_vectors, k, skip_own
            ).run()
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    def group_by_tile(df: DataFrame):
        # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing by size.
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), "shard", "block"
        ).groupBy("shard", "block")

    trees_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_df = query_df.withColumnRenamed("part", "block")
    query_df = query_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
    )
    candidates_df = (
        group_by_tile(trees_df)
        .cogroup(group_by_tile(query_df))
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
