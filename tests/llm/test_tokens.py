"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from plugmart.llm import bpe, corpus, queries
from plugmart.llm.byte_level import ByteLevelVocabulary
from plugmart.llm.pair_index import MergeRules, merge_words
from plugmart.llm.token_counts import count_tokens, find_single_token_strings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    byte_tokenizer,
    generate_fuzz_texts,
    create_documents,
    piece_tokenizer,
)
from tests.support import assert_rows, executed_plan, create_dataframe, read_table_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *generate_fuzz_texts(3000),
    "long " * 30_000,
    "x" * 20_001,
]


def reference_token_ids(texts: list, path: str | None = None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path or byte_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_repeated_symbols_merge_left_to_right_within_word_boundaries():
    rules = MergeRules(np.array([[0, 0, 1], [1, 0, 2]]), 3)
    tokens, offsets = merge_words(rules, np.zeros(8, int), np.array([0, 5, 6, 8]))
    assert tokens.tolist() == [1, 2, 0, 1] and offsets.tolist() == [0, 2, 3, 4]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="rank after"):
        MergeRules(np.array([[1, 0, 2], [0, 0, 1]]), 3)
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary(corpus.get_tokenizer_path("word_bpe_49k.json"))


def test_encode_matches_reference_and_round_trips(spark):
    docs = create_documents(spark, TEXTS).withColumns(
        {"n_tokens": F.lit("clash"), "a.b": F.lit(7)}
    )
    encoded = bpe.encode(docs, byte_tokenizer())
    assert_rows(
        encoded,
        [
            (doc_id, TEXTS[doc_id], 7, len(ids), ids)
            for doc_id, ids in enumerate(reference_token_ids(TEXTS))
        ],
    )
    decoded = bpe.decode(encoded.select("doc_id", "token_ids"), byte_tokenizer()).drop(
        "token_ids"
    )
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text in enumerate(TEXTS)])


def test_decode_matches_reference_for_arbitrary_ids():
    token_ids = (
        np.random.default_rng(0).choice([*range(300), 50256, 60000], (500, 6)).tolist()
    )
    decode = ByteLevelVocabulary(byte_tokenizer()).decode
    expected = Tokenizer.from_file(byte_tokenizer()).decode_batch(
        token_ids, skip_special_tokens=False
    )
    assert decode(pa.array(token_ids)).to_pylist() == expected
    assert decode(pa.array([None, [], [None, 64, -1]])).to_pylist() == ["", "", "a"]


def test_token_counts_match_reference_tokenizers(spark):
    docs = create_documents(spark, TEXTS).withColumn("over_limit", F.lit("clash"))
    piece_ids = SentencePieceProcessor(model_file=piece_tokenizer()).encode(
        [text or "" for text in TEXTS]
    )
    for path, encoded in (piece_tokenizer(), piece_ids), (
        byte_tokenizer(),
        reference_token_ids(TEXTS),
    ):
        counts_df = count_tokens(docs, path, limit=9).select(
            "doc_id", "n_bytes", "n_tokens", "over_limit"
        )
        byte_lengths = [len((text or "").encode()) for text in TEXTS]
        assert_rows(
            counts_df,
            [
                (doc_id, byte_lengths[doc_id], len(ids), len(ids) > 9)
                for doc_id, ids in enumerate(encoded)
            ],
        )


def test_single_token_fast_path_skips_tokens_unreachable_by_merges(spark, tmp_path):
    symbols = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE(
            {symbol: token_id for token_id, symbol in enumerate(symbols)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "small.json"))
    single_token_strings = find_single_token_strings(
        ByteLevelVocabulary(path)
    ).to_pylist()
    assert b"ab" in single_token_strings and b"abc" not in single_token_strings
    counts_df = count_tokens(create_documents(spark, ["ab", "abc"]), path).select(
        "doc_id", "n_tokens", "n_whole"
    )
    assert_rows(counts_df, [(0, 1, 1), (1, 2, 0)])


def test_handles_empty_input_and_null_or_empty_text(spark):
    for texts in [], [None, ""]:
        docs = create_documents(spark, texts)
        assert_rows(
            count_tokens(docs, piece_tokenizer()).select("n_tokens"),
            [(0,)] * len(texts),
        )
        packed = bpe.round_trip(docs, byte_tokenizer(), packed=True).select(
            "token_ids", "decoded"
        )
        assert_rows(packed, [(b"", "")] * len(texts))


def test_invalid_utf8_is_replaced_and_filter_does_not_reevaluate_udf(spark):
    docs = create_dataframe(spark, "text binary", [(b"a\xff",)]).select(
        F.col("text").cast("string")
    )
    assert bpe.round_trip(docs, byte_tokenizer()).first().decoded == "a\ufffd"
    plan = executed_plan(count_tokens(docs, piece_tokenizer()).filter("n_tokens > 0"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_corpus_queries_match_reference_tokenizers(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    texts = [doc["text"] for doc in docs]

    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    digests = [
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(doc["text"].encode()),
        )
        for doc, ids in zip(docs, reference_token_ids(texts))
    ]
    assert_rows(queries.token_round_trip(spark, sample_dir), digests)
    piece_ids = SentencePieceProcessor(model_file=piece_tokenizer()).encode(texts)
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 4096)
        for doc, ids in zip(docs, piece_ids)
    ]
    assert_rows(
        queries.document_token_counts(spark, sample_dir).drop("n_whole"), counts
    )
