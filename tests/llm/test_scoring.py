"""Test that the attention model is causal, normalized and trainable, and that the unigram baseline is exact."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plugmart.llm import lockstep, pair_index, queries, scoring
from plugmart.llm.attention import Network, NetworkConfig
from plugmart.llm.byte_level import ByteLevelVocabulary
from plugmart.llm.scoring import TrainingSchedule, fit_scoring_model, score_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    byte_tokenizer,
    create_documents,
    random_text,
)
from tests.support import assert_rows, read_table_rows

END_TOKEN_ID = 6


@pytest.fixture
def network() -> Network:
    small_network = Network(
        np.array([9, 0, 4, 30, 2, 1, 5]),
        NetworkConfig(width=4, hidden=5, window=6, overlap=2),
    )
    small_network.parameters = np.random.default_rng(0).normal(
        0, 0.5, len(small_network.parameters)
    )
    return small_network


def reference_log10_prob(network: Network, context: list[int], token: int) -> float:
    """Compute a token's log10 probability given its context, without batching, masking or shared computation."""
    weights, tree = network.weights, network.tree
    embeddings = weights.embedding[context]
    attention = np.exp(
        embeddings @ (embeddings[-1] @ weights.query_key)
        + weights.distance_bias[: len(context)][::-1]
    )
    attended = embeddings[-1] + attention / attention.sum() @ embeddings @ weights.value
    output = attended + np.maximum(attended @ weights.expand, 0) @ weights.contract
    log_prob = 0.0
    while token < len(tree.fork):
        logit = (
            tree.side[token] * (output @ weights.choice[tree.fork[token]])
            + tree.log_odds[token]
        )
        log_prob = log_prob - math.log10(1 + math.exp(-logit))
        token = tree.tokens + tree.fork[token]
    return log_prob


def reference_baseline(training_texts: list, texts: list) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), "end"]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()

    def log10_prob(token) -> float:
        return math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))

    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(map(log10_prob, tokens)),
        )
        for tokens in map(tokenize, texts)
    ]


def test_next_token_probabilities_sum_to_one(network):
    assert sum(
        10 ** reference_log10_prob(network, [END_TOKEN_ID, 3, 0], token)
        for token in range(7)
    ) == pytest.approx(1)


def test_overlapping_windows_score_each_token_once_with_causal_context(network):
    sequences = [
        np.random.default_rng(size).integers(0, END_TOKEN_ID, size).tolist()
        for size in (0, 1, 3, 4, 5, 23)
    ]
    scores = network.log10_probabilities(
        np.array(sum(sequences, [])), np.cumsum([0, *map(len, sequences)])
    )
    for sequence, score in zip(sequences, scores, strict=True):
        padded = [END_TOKEN_ID] * 3 + sequence + [END_TOKEN_ID]
        contexts = [
            padded[position - position % 4 : position + 3]
            for position in range(len(sequence) + 1)
        ]
        assert score == pytest.approx(
            sum(
                reference_log10_prob(network, *pair)
                for pair in zip(contexts, padded[3:])
            )
        )


def test_gradient_matches_finite_differences(network):
    token_ids = np.random.default_rng(1).integers(0, END_TOKEN_ID, 15)
    offsets = np.array([0, 9, 15])
    windows = network.windows(token_ids, offsets)
    gradient = np.zeros(len(network.parameters))
    gradient.put(*network.gradient(windows.tokens, windows.is_scored))
    base_log_prob = network.log10_probabilities(token_ids, offsets).sum()
    for i, analytic_grad in enumerate(gradient):
        network.parameters[i] += 1e-7
        numeric_grad = (
            (base_log_prob - network.log10_probabilities(token_ids, offsets).sum())
            * math.log(10)
            / 1e-7
        )
        network.parameters[i] -= 1e-7
        assert analytic_grad == pytest.approx(numeric_grad, abs=1e-4)


def test_lockstep_merge_matches_pair_index_merge():
    rng = random.Random(0)
    vocabulary = ByteLevelVocabulary(byte_tokenizer())
    # Synthetic inputs: runs of identical pairs, and random bytes that may not be valid UTF-8.
    alphabets = [b"a", b"=-", b"01", b" etaoinshr", "é漢".encode(), range(256)]
    words = [
        bytes(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in [*range(1, 70), 500] * 5
    ]
    for batch in [], [b"a"], [b"a" * 65], words, vocabulary.strings.to_pylist():
        pieces = pa.array(batch, pa.binary())
        assert vocabulary.merge(pieces, lockstep.merge_words).equals(
            vocabulary.merge(pieces)
        )


def test_encodes_short_words_without_per_rank_merges(monkeypatch):
    vocabulary = ByteLevelVocabulary(byte_tokenizer())
    words = random_text(random.Random(0), 2000).split()
    expected = vocabulary.merge(pa.array([f" {word}" for word in words], pa.binary()))
    monkeypatch.setattr(
        pair_index._PairIndex,
        "apply_lowest_rank",
        lambda _: pytest.fail("Merged rank by rank."),
    )
    assert scoring._encode_words(vocabulary, pa.array(words)).equals(expected)


def test_training_on_multiple_shards_learns_word_order(spark):
    rng = random.Random(0)
    cycle = "one two three four five six seven".split()
    texts = [
        " ".join((cycle * 60)[rng.randrange(7) : rng.randrange(200, 400)])
        for _ in range(300)
    ]
    model = fit_scoring_model(
        create_documents(spark, texts),
        byte_tokenizer(),
        schedule=TrainingSchedule(2, 150_000),
    )
    scored = score_texts(
        create_documents(spark, [" ".join(cycle * 9), " ".join(cycle[::-1] * 9)]), model
    )
    forward_row, reversed_row = scored.orderBy("doc_id").collect()
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < forward_row.base_score < 4 * forward_row.score < 0


def test_handles_edge_case_rows_and_rare_words(spark):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(random.Random(0), 300, "abc"),
    ]
    texts = [*EDGE_CASE_TEXTS, "A", "A", random_text(random.Random(1), 50_000, "abC")]
    model = fit_scoring_model(
        create_documents(spark, training_texts),
        byte_tokenizer(),
        schedule=TrainingSchedule(cycles=1),
    )
    scored = score_texts(
        create_documents(spark, texts).withColumns(
            {"score": F.lit("x"), "rare": F.lit(1)}
        ),
        model,
        10,
    )
    expected = [
        (doc_id, 1, *row)
        for doc_id, row in enumerate(reference_baseline(training_texts, texts))
    ]
    assert_rows(scored.filter("score < 0 and score > -1e9").drop("score"), expected)
    assert_rows(score_texts(create_documents(spark, []), model), [])


def test_untrained_model_is_uniform_over_subwords(spark):
    model = fit_scoring_model(
        create_documents(spark, []),
        byte_tokenizer(),
        schedule=TrainingSchedule(cycles=1),
    )
    row = score_texts(create_documents(spark, ["the"]), model).first()
    assert row[1:] == (2, 0, 0, 0.0, pytest.approx(-2 * math.log10(50_258)))


def test_corpus_query_matches_reference_baseline_and_generalizes(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    texts = [doc["text"] for doc in docs]
    baseline = reference_baseline(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    scored = queries.document_likelihoods(spark, sample_dir)
    assert_rows(
        scored.drop("score"),
        [
            (doc["doc_id"], is_held_out, *row)
            for doc, is_held_out, row in zip(docs, held_out, baseline)
        ],
    )
    per_token_scores = dict(
        scored.groupBy("held_out")
        .agg(F.median(F.col("score") / F.col("n_tokens")))
        .collect()
    )
    assert (
        per_token_scores[True] == pytest.approx(per_token_scores[False], rel=0.05)
        and per_token_scores[True] > -5
    )
