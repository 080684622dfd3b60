"""Test that the Jaccard join finds the same clusters as a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plugmart.llm import jaccard, queries
from plugmart.llm.jaccard import find_near_duplicate_groups, drop_near_duplicates
from plugmart.llm.shingles import build_bitmaps, overlap, shingle_sets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_fuzz_texts,
    create_documents,
    random_text,
    read_query_sql,
    random_words,
)
from tests.support import assert_matches_sql, assert_rows, create_dataframe


def reference_shingles(text: str | None, width: int = 5) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_clusters(texts: list, width: int, threshold: Fraction) -> list[tuple]:
    sets, groups = [reference_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and groups[i] != groups[j]
            and len(left & right) >= threshold * len(left | right)
        ):
            target_group, source_group = sorted([groups[i], groups[j]])
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return [(doc_id, len(sets[doc_id]), group) for doc_id, group in enumerate(groups)]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate synthetic near-duplicates: chains of edited copies, shared passages and prefixes of increasing length."""
    passage, texts = random_words(rng, 90), []
    for length in (4, 12, 35, 66, 70, 130, 260):
        variants = [random_words(rng, length)]
        for _ in range(35):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(0, 1 + length // 35),
                    passage[:3],
                )
            )
        texts += variants
    texts += [passage + random_words(rng, rng.randint(0, 30)) for _ in range(50)]
    prefix_source = random_words(rng, 300)
    texts += [prefix_source[: int(5 * 1.2**step)] for step in range(23)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_shingle_set_sizes_match_reference():
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_fuzz_texts(300)
        + ["A b c d e a B c d e", "É é É é É é"]
    )
    assert [len(shingles) for shingles in shingle_sets(pa.array(texts), 5)] == [
        len(reference_shingles(text)) for text in texts
    ]


def test_bitmap_bound_never_underestimates_overlap():
    sets = shingle_sets(pa.array(generate_near_duplicates(random.Random(0))[:120]), 5)
    for (left, left_bitmap), (right, right_bitmap) in combinations(
        zip(sets, build_bitmaps(sets, 128)), 2
    ):
        assert 2 * overlap(left, right) <= len(left) + len(right) - int(
            np.bitwise_count(left_bitmap ^ right_bitmap).sum()
        )


@pytest.mark.parametrize(
    "width, threshold, sizes",
    [
        (5, "0.8", {}),
        (5, "0.8", {"slice_bytes": 15_000, "range_postings": 3_000}),
        (2, "0.4", {"slice_bytes": 30_000}),
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, width, threshold, sizes):
    texts = generate_near_duplicates(random.Random(len(sizes))) + EDGE_CASE_TEXTS * 2
    groups = find_near_duplicate_groups(
        create_documents(spark, texts).coalesce(2), width, float(threshold), **sizes
    )
    assert_rows(groups, brute_force_clusters(texts, width, Fraction(threshold)))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(0)
    words = random_words(rng, 9)
    long_text = random_text(rng, 200_000)
    unrelated_text = random_text(rng, 30)
    rows = [
        (-5, " ".join(words), 5, -5),
        (2**62, " ".join(words[:8]).upper(), 4, -5),
        (3, " ".join(words[:7]), 3, 3),
        (None, " ".join(words), 5, None),
        (10, long_text, 199_996, 10),
        (11, long_text + " more", 199_997, 10),
        (11, long_text + " more", 199_997, 10),
        (11, unrelated_text, 26, 10),
        (11, None, 0, 10),
        (12, unrelated_text, 26, 10),
    ]
    docs = create_dataframe(
        spark, "doc_id long, text string", [row[:2] for row in rows]
    ).withColumn("component_id", F.lit("mine"))
    assert_rows(
        find_near_duplicate_groups(docs),
        [(doc_id, size, group) for doc_id, _, size, group in rows],
    )
    expected_docs = [
        (doc_id, text, "mine") for doc_id, text, _, group in rows if doc_id == group
    ]
    assert_rows(drop_near_duplicates(docs.union(docs)), expected_docs)


def test_connects_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    base_text = random_text(random.Random(0), 60)
    captured_tiles = []
    original_links_within = jaccard._links_within
    monkeypatch.setattr(
        jaccard,
        "_links_within",
        lambda tiles, *args: captured_tiles.append(tiles)
        or original_links_within(tiles, *args),
    )
    groups = find_near_duplicate_groups(
        create_documents(spark, [f"{base_text} {n % 1500}" for n in range(3000)]),
        slice_bytes=100_000,
    )
    assert_rows(groups.select("component_id").distinct(), [(0,)])
    assert sum(tiles.count() for tiles in captured_tiles) < 3200
    assert (
        captured_tiles[0].groupBy("tile").count().agg(F.max("count")).first()[0] < 100
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicate_groups(create_documents(spark, [])), [])


def test_corpus_query_matches_reference_sql(spark, sample_dir):
    query = queries.near_duplicate_documents
    assert_matches_sql(query(spark, sample_dir), read_query_sql(query), sample_dir)
