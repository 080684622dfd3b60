"""Test that q-gram filtering with banded alignment matches brute-force alignment exactly."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plugmart.llm import queries
from plugmart.llm.decontamination import MatchConfig, decontaminate, find_leaks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    edit_distance,
    create_documents,
    random_text,
)
from tests.support import assert_rows, create_dataframe, read_table_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def normalize_text(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force_leaks(texts: list, items: list, config: MatchConfig) -> list[tuple]:
    leaks = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            passages = config.passages(normalize_text(item))
            distances = [
                edit_distance(passage, normalize_text(text), anywhere=True)
                for passage in passages
            ]
            if match_distances := [
                edits
                for edits, passage in zip(distances, passages)
                if edits <= config.edits(len(passage))
            ]:
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        min(match_distances),
                        len(match_distances),
                        len(match_distances) / len(passages),
                    )
                )
    return leaks


@pytest.mark.parametrize(
    "matching, block_chars",
    [(MatchConfig(), 10_000), (MatchConfig(40, 25, 0.2, 8), 200)],
)
def test_find_leaks_matches_brute_force(spark, matching, block_chars):
    # Inject synthetic items with edit counts around the match threshold, including at the start and end of a text.
    rng, alphabet = random.Random(block_chars), "abcd"
    items = [random_text(rng, count, alphabet) for count in (1, 4, 5, 8, 14, 22)]
    texts = list(EDGE_CASE_TEXTS)
    for item in items * 12:
        leak = apply_random_edits(
            rng,
            item,
            rng.randint(0, 1 + int(1.6 * matching.error_rate * len(item))),
            alphabet,
        )
        texts.append(
            "".join(
                [
                    random_text(rng, rng.randint(0, 2)),
                    *leak,
                    random_text(rng, rng.randint(0, 2)),
                ]
            )
        )
    actual = find_leaks(
        create_documents(spark, texts),
        create_dataframe(spark, BENCHMARK_SCHEMA, enumerate(items)),
        matching,
        block_chars,
    )
    expected = brute_force_leaks(texts, items, matching)
    assert 20 < len(expected) and any(edits > 3 for _, _, edits, _, _ in expected)
    assert_rows(actual, expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    item = "What is the made-up answer to this invented question"
    repetitive_item = "ha " * 26
    reformatted_item = item.upper().replace(" ", ",\n")
    long_text = random_text(rng, 100_000) + item
    texts = [None, reformatted_item, item[:26], item[26:], long_text, "ha " * 60_000]
    docs = create_documents(spark, texts).withColumn("leaks", F.lit("mine")).coalesce(1)
    benchmark = create_dataframe(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, item),
            (1, item),
            (None, repetitive_item),
            (2, None),
            (3, ""),
            (4, "what is"),
        ],
    )
    expected_leaks = [(1, 1, 0), (4, 1, 0), (5, None, 0)]
    assert_rows(
        find_leaks(docs, benchmark).select("doc_id", "item_id", "edits"), expected_leaks
    )
    duplicated_docs = docs.union(docs).filter("doc_id < 4")
    assert_rows(
        decontaminate(duplicated_docs, benchmark, block_chars=100),
        [(n, texts[n], "mine") for n in (0, 2, 3)] * 2,
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        find_leaks(
            create_documents(spark, []),
            create_dataframe(spark, BENCHMARK_SCHEMA, [(1, "word " * 9)]),
        ),
        [],
    )
    assert_rows(
        decontaminate(
            create_documents(spark, ["text"]),
            create_dataframe(spark, BENCHMARK_SCHEMA, []),
        ),
        [(0, "text")],
    )


def test_corpus_query_finds_all_verbatim_leaks_with_few_extra_matches(
    spark, sample_dir
):
    docs = read_table_rows(sample_dir, "documents")
    items = read_table_rows(sample_dir, "benchmark")
    verbatim = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    detected = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert verbatim and verbatim <= detected and len(detected) <= 1.2 * len(verbatim)
