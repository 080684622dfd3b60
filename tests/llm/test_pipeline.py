"""Test that each corpus pipeline stage removes only the content it targets."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import DOCUMENTS_SCHEMA, byte_tokenizer, random_text
from tests.support import assert_rows, create_dataframe


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows: list[tuple], benchmark_items: list[str]):
        conflicting_columns = {
            name: F.lit("mine")
            for name in ("score", "row", "n_lines", "component_id", "leaks")
        }
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows).withColumns(
            conflicting_columns
        ).write.parquet(f"{tmp_path}/documents.parquet")
        create_dataframe(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_applies_every_stage_and_keeps_clean_documents(run):
    # Synthetic documents; each flawed one has a single defect for a stage to detect.
    rng = random.Random(0)
    first, second, third, footer, benchmark_item, long_text = (
        random_text(rng, size) for size in (90, 90, 90, 9, 20, 30_000)
    )
    texts = {
        1: f"{first}\n{footer}",
        2: "1234 !!!",
        3: None,
        4: "",
        5: f"{second}\n{footer}x",
        6: f"{first}\n{footer}",
        7: f"{second} and more",
        8: f"{random_text(rng, 50)} {benchmark_item}",
        9: long_text,
        None: third,
    }
    rows = [
        (doc_id, text, "xx" if doc_id == 1 else None, None, None)
        for doc_id, text in texts.items()
    ]
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    expected = []
    for doc_id, text in {1: texts[1], 5: second, 9: long_text, None: third}.items():
        token_ids = tokenizer.encode(text).ids
        expected.append(
            (
                doc_id,
                "xx" if doc_id == 1 else None,
                None,
                len(text),
                *["mine"] * 5,
                len(token_ids),
                token_ids,
                True,
            )
        )
    assert_rows(run([*rows, rows[0]], [benchmark_item]), expected)


def test_handles_empty_corpus(run):
    assert_rows(run([], []), [])
