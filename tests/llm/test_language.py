"""Test language mixture estimation and classification accuracy on held-out documents."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from plugmart.llm import queries
from plugmart.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents, random_text
from tests.support import assert_rows, create_dataframe, read_table_rows

# Three synthetic languages with overlapping alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "fghijklm", "cc": "lmnopqré"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, random_text(rng, 2000, alphabet))
        for lang, alphabet in LETTERS.items()
        for _ in range(5)
    ]
    return fit_language_model(
        create_dataframe(
            spark,
            "lang string, text string",
            [*rows, (None, "zzz"), ("aa", None), ("aa", "")],
        )
    )


def generate_mixed_language_text(**word_counts: int) -> str:
    return " ".join(
        random_text(random.Random(1), count, LETTERS[lang])
        for lang, count in word_counts.items()
    )


def predict_languages(spark, model, texts: list) -> list:
    docs = create_documents(spark, texts).withColumn("score", F.lit("clash"))
    return identify_languages(docs, model).orderBy("doc_id").collect()


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, model):
    texts = [
        generate_mixed_language_text(aa=300, bb=700),
        generate_mixed_language_text(aa=200, bb=300, cc=500),
        generate_mixed_language_text(aa=500, cc=1),
        generate_mixed_language_text(cc=9).upper(),
    ]
    expected = [
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "bb": 0.3, "aa": 0.2},
        {"aa": 1.0},
        {"cc": 1.0},
    ]
    for row, shares in zip(
        predict_languages(spark, model, texts), expected, strict=True
    ):
        assert [language.lang for language in row.languages] == list(shares)
        assert dict(row.languages) == pytest.approx(shares, abs=0.02)
        assert (row.lang_pred, row.score) == (
            row.languages[0].lang,
            pytest.approx(row.languages[0].share),
        )


def test_long_text_is_not_truncated(spark, model):
    assert (
        predict_languages(
            spark, model, [generate_mixed_language_text(aa=60_000, cc=90_000)]
        )[0].lang_pred
        == "cc"
    )


def test_prediction_is_independent_of_other_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 34",
        "fg",
        generate_mixed_language_text(aa=5, bb=5),
    ]
    single_partition_rows = (
        identify_languages(create_documents(spark, texts * 2).coalesce(1), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row, expected in zip(
        texts * 2, single_partition_rows, predict_languages(spark, model, texts) * 2
    ):
        assert (row.lang_pred, row.score) == (
            expected.lang_pred,
            pytest.approx(expected.score),
        )
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, text or "")))
            == (row.score == 0)
        )
        assert 0 <= row.score <= 1


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = fit_language_model(
        create_dataframe(spark, "lang string, text string", [])
    )
    assert [
        (row.lang_pred, row.score)
        for row in predict_languages(spark, untrained_model, ["abc"])
    ] == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_dataframe(
            spark,
            "lang string, text string",
            [("y", "same words"), ("x", "same words")],
        )
    )
    (row,) = predict_languages(spark, tied_model, ["same"])
    assert (row.lang_pred, row.score) == ("x", pytest.approx(0.5))


def test_filter_returns_matching_rows_unchanged(spark, model):
    texts = [
        generate_mixed_language_text(aa=50),
        generate_mixed_language_text(bb=50),
        generate_mixed_language_text(aa=50, bb=50, cc=50),
        "42",
        None,
    ]
    docs = create_documents(spark, texts).withColumns(
        {"score": F.lit("mine"), "row": F.lit(1)}
    )
    assert_rows(
        filter_by_language(docs, model),
        [(0, texts[0], "mine", 1), (1, texts[1], "mine", 1)],
    )
    assert_rows(filter_by_language(docs, model, wanted=["bb"]).select("doc_id"), [(1,)])


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
