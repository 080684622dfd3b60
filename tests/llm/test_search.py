"""Test that M-tree search matches brute-force scoring and prunes most comparisons where possible."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plugmart.llm import queries
from plugmart.llm.mtree import TopKSearch, bulk_load
from plugmart.llm.search import build_index, quantize, top_k
from tests.llm.texts import read_query_sql
from tests.support import assert_matches_sql, assert_rows, create_dataframe


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scored = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((vectors @ vectors[query_id]).tolist())
        )
        neighbors = [(vec_id, -score) for score, vec_id in scored if vec_id != query_id]
        results += [
            (query_id, rank, *neighbor)
            for rank, neighbor in enumerate(neighbors[:k], 1)
        ]
    return results


def test_bounds_prune_most_comparisons_and_preserve_exact_top_k():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 6))[np.arange(6000) % 40] + rng.integers(
        -5, 5, (6000, 6)
    )
    query_ids = range(0, 6000, 77)
    search = TopKSearch(
        bulk_load(np.arange(6000), vectors, 12),
        np.array(query_ids),
        vectors[query_ids],
        4,
        skip_own=True,
    )
    actual = sorted(zip(*[column.tolist() for column in search.run()]))
    assert actual == sorted(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, 4)
    )
    assert search.comparisons < 0.2 * len(query_ids) * len(vectors)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_with_ties_matches_brute_force_across_shards_and_blocks(spark, kind):
    vectors = np.random.default_rng(1).integers(-2, 3, (900, 4)) * (
        1 if kind == "long" else 0.25
    )
    vectors[::3] = vectors[0]
    embeddings = create_dataframe(
        spark, f"vec_id long, embedding array<{kind}>", enumerate(vectors.tolist())
    )
    index = build_index(embeddings, shard_numbers=8_000, page_entries=5)
    actual = top_k(index, embeddings.filter("vec_id % 10 = 0"), 6, block_numbers=1_500)
    assert_rows(actual, brute_force_top_k(vectors, range(0, 900, 10), 6))


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [0.5, -0.3]),
        (0, [0.5, -0.3]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        *invalid_rows,
    ]
    vectors = create_dataframe(
        spark, "vec_id long, embedding array<float>", rows
    ).withColumn("score", F.lit("clash"))
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding"), 4))
    index = build_index(vectors)
    query_vectors = vectors.filter("vec_id = 0 or vec_id > 3")
    assert_rows(
        top_k(index, query_vectors, 5),
        [(0, 1, 1, 8), (0, 2, 1, 8), (0, 3, 2, 0), (0, 4, 3, -8)],
    )
    assert_rows(top_k(index, query_vectors, 1, skip_own=False), [(0, 1, 0, 8)])
    assert_rows(top_k(index, query_vectors.filter("false"), 5), [])
    assert_rows(top_k(build_index(vectors.filter("false")), query_vectors, 5), [])


def test_corpus_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        read_query_sql(queries.nearest_embeddings),
        sample_dir,
    )
