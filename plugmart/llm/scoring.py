"""Text likelihood scoring with a self-attention model and a word unigram baseline.

Both models treat a text as a sequence of ASCII-lowercased words followed by an end token.

Word and subword counts cover all training documents. The network trains on the same documents in cycles: each task
takes gradient steps on a size-bounded shard, and the parameter updates are averaged. Scoring does not shuffle text.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.llm import lockstep
from plugmart.llm.attention import Network, NetworkConfig
from plugmart.llm.batches import (
    hash_words,
    limit_arrow_batch_size,
    find_sorted_indices,
    iter_slices,
    split_words,
    segment_sums,
    map_text_batches,
)
from plugmart.llm.byte_level import ByteLevelVocabulary
from plugmart.llm.columns import sanitize_text, unpack_row, pack_row
from plugmart.llm.steps import collect_most_common, stored

# Counts for up to this many of the most common words are broadcast, so those words cannot skew the join.
# All other words are looked up by that join.
MAX_COMMON_WORDS = 1 << 19

# Subword IDs are precomputed for common words up to this size.
_COMMON_WORD_BYTES = 24

# Additive smoothing pseudocount, applied to every word and to one extra out-of-vocabulary entry.
_PRIOR = 0.5

# Words are never empty, so the empty string can serve as the end-of-text token.
_END_TOKEN = ""

_SLICE_BYTES = 4 << 20
_MAX_PENDING_COUNTS = 800_000


@dataclass(frozen=True)
class TrainingSchedule:
    """Schedule for one epoch over the training text, split into ``cycles``.

    Each cycle is partitioned into shards of up to about ``lot_bytes``, so the shard count grows with the corpus.
    The ``learning_rate`` decays to zero over the cycles.
    """

    cycles: int = 4
    lot_bytes: int = 4 << 20
    learning_rate: float = 0.04


@dataclass(frozen=True)
class ScoringModel:
    """A trained ``network``, its ``vocabulary`` and a materialized table of training word counts."""

    word_counts: DataFrame
    vocabulary: ByteLevelVocabulary
    network: Network


def _count_words(train_df: DataFrame) -> DataFrame:
    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(counts).group_by("word", use_threads=False)
        return by_word.aggregate([("count", "sum")]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(pa.table({"word": [_END_TOKEN], "count": [len(batch)]}))
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                words = split_words(batch["text"][chunk].cast(pa.string()))
                pending.append(
                    pa.table(
                        {"word": words.distinct, "count": np.bincount(words.places)}
                    )
                )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts = (
        limit_arrow_batch_size(train_df)
        .select(sanitize_text().alias("text"))
        .mapInArrow(count_partition, "word string, count_sum long")
    )
    return partial_counts.groupBy("word").agg(F.sum("count_sum").alias("count"))


def _encode_words(vocabulary: ByteLevelVocabulary, words: pa.Array) -> pa.ListArray:
    """Encode each word independently into subword IDs, with a leading space."""
    prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ").cast(
        pa.binary()
    )
    return vocabulary.merge(prefixed, lockstep.merge_words)


def _flatten_ids(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.values.to_numpy(), ids.offsets.to_numpy()


def _count_subwords(
    word_counts: DataFrame, vocabulary: ByteLevelVocabulary
) -> np.ndarray:
    """Count each subword ID in the training text. The last element is the end token count."""
    end_id = len(vocabulary.strings)

    def count_batches(batches: list[pa.RecordBatch]) -> np.ndarray:
        words, counts = pa.concat_batches(batches).columns
        is_end = pc.equal(words, _END_TOKEN).to_numpy(zero_copy_only=False)
        ids = _encode_words(vocabulary, words)
        counts = counts.to_numpy()
        id_counts = np.bincount(
            ids.values.to_numpy(),
            np.repeat(counts * ~is_end, ids.value_lengths()),
            end_id,
        )
        return np.append(id_counts, counts[is_end].sum()).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, pending = np.zeros(end_id + 1, np.int64), []
        for batch in batches:
            pending.append(batch)
            if (
                sum(pending_batch.nbytes for pending_batch in pending)
                > _SLICE_BYTES // 2
            ):
                totals, pending = totals + count_batches(pending), []
        totals += count_batches(pending) if pending else 0
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    subword_counts = (
        word_counts.mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        subword_counts["id"].to_numpy(),
        subword_counts["sum(count)"].to_numpy(),
        end_id + 1,
    )


def _train_cycle(
    network: Network,
    vocabulary: ByteLevelVocabulary,
    texts: DataFrame,
    num_shards: int,
    learning_rates: list,
) -> None:
    """Train a copy of the network on each shard, then apply the mean of each parameter's nonzero updates."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := [batch["text"].cast(pa.string()) for batch in batches]:
            replica = copy.copy(network)
            replica.parameters = network.parameters.copy()
            words = split_words(pa.concat_arrays(shard).sort())
            pa.default_memory_pool().release_unused()
            replica.train(
                *_flatten_ids(words.expand(_encode_words(vocabulary, words.distinct))),
                *learning_rates,
            )
            deltas = replica.parameters - network.parameters
            yield pa.record_batch(
                {"place": np.flatnonzero(deltas), "change": deltas[deltas != 0]}
            )

    # Deduplicate so that one repeated text cannot fill a shard. Each shard runs as a separate task.
    sharded_df = texts.distinct().repartitionById(
        num_shards,
        F.pmod(F.xxhash64(F.lit("lot"), "text"), F.lit(num_shards)).cast("int"),
    )
    mean_deltas = (
        sharded_df.mapInArrow(train_partition, "place long, change float")
        .groupBy("place")
        .avg("change")
        .toArrow()
    )
    network.parameters[mean_deltas["place"].to_numpy()] += mean_deltas[
        "avg(change)"
    ].to_numpy()


def fit_scoring_model(
    train_df: DataFrame,
    tokenizer_path: str,
    config: NetworkConfig = NetworkConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> ScoringModel:
    """Fit on the ``text`` column. Null text is treated as empty; with no rows, all subwords are equally likely."""
    vocabulary = ByteLevelVocabulary(tokenizer_path)
    word_counts = stored(_count_words(train_df), "word-counts")
    network = Network(_count_subwords(word_counts, vocabulary), config)
    text_bytes = (
        word_counts.agg(F.sum((F.octet_length("word") + 1) * F.col("count"))).first()[0]
        or 0
    )
    num_shards = 1 + text_bytes // (schedule.cycles * schedule.lot_bytes)
    learning_rates = np.linspace(
        schedule.learning_rate, 0, schedule.cycles + 1
    ).tolist()
    for cycle in range(schedule.cycles):
        cycle_df = train_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(schedule.cycles)) == cycle
        )
        _train_cycle(
            network,
            vocabulary,
            cycle_df.select(sanitize_text().alias("text")),
            num_shards,
            learning_rates[cycle : cycle + 2],
        )
    return ScoringModel(word_counts, vocabulary, network)


class _CommonWords:
    """Lookup table of the most common training words, sorted by ``hashes``. Index -1 represents any other word."""

    def __init__(self, model: ScoringModel, max_words: int):
        short_word = F.when(
            F.octet_length("word") <= _COMMON_WORD_BYTES, F.col("word")
        ).alias("word")
        words = model.word_counts.select(
            F.xxhash64("word").alias("hash"), "count", short_word
        )
        table = collect_most_common(words, "count", max_words).sort_by("hash")
        self.hashes = table["hash"].to_numpy()
        # A word's gain is its log10 probability ratio relative to an out-of-vocabulary word.
        self.gains = np.append(np.log10(1 + table["count"].to_numpy() / _PRIOR), 0)
        self._is_split = np.append(table["word"].is_valid().to_numpy(), False)
        self._vocabulary = model.vocabulary
        short_words = table["word"].fill_null("").combine_chunks()
        encoded = [
            _encode_words(model.vocabulary, short_words[chunk])
            for chunk in iter_slices(short_words, _SLICE_BYTES // 2)
        ]
        self._ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def subwords(self, words: pa.Array, indices: np.ndarray) -> pa.ListArray:
        """Return subword IDs for the words at these lookup indices, encoding only those not precomputed."""
        is_cached = self._is_split[indices]
        parts = [
            _encode_words(self._vocabulary, words.filter(~is_cached)),
            self._ids.take(indices[is_cached]),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_cached, kind="stable"), kind="stable")
        )


def score_texts(
    docs: DataFrame, model: ScoringModel, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with ``score``, its log10 probability under the network.

    ``n_tokens`` counts the words plus one end token, and ``n_known`` counts those seen in training.
    ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over all tokens in the text, where c is the token's
    training count, N is the number of training tokens (``train_tokens``) and V is the number of distinct ones.

    Null or empty text is scored as a single end token. Texts are never truncated, each input row produces one
    output row, and output columns overwrite existing columns of the same name.
    """
    word, count = F.col("word"), F.col("count")
    totals = model.word_counts.agg(
        F.sum(count), F.count("*"), F.max(F.when(word == _END_TOKEN, count))
    ).first()
    train_tokens, vocabulary_size, end_count = (total or 0 for total in totals)
    counts_df = model.word_counts.select(F.xxhash64(word).alias("hash"), count)
    common = _CommonWords(model, max_common_words)
    network = model.network

    def score_batch(texts: pa.Array) -> list:
        words = split_words(texts)
        # Arrow would otherwise retain the memory used for splitting, which NumPy needs from here on.
        pa.default_memory_pool().release_unused()
        hashes = hash_words(words.distinct)
        indices = find_sorted_indices(common.hashes, hashes)
        rare_positions = np.flatnonzero((indices < 0)[words.places])
        return [
            np.diff(words.bounds),
            segment_sums(common.gains[indices][words.places], words.bounds),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, words.bounds),
                hashes[words.places[rare_positions]],
            ),
            network.log10_probabilities(
                *_flatten_ids(words.expand(common.subwords(words.distinct, indices)))
            ),
        ]

    schema = "n_words long, common_gain double, rare array<long>, score double"
    scored_df = map_text_batches(
        docs.select(pack_row(docs, "text"), "text"), schema, score_batch, _SLICE_BYTES
    ).drop("text")
    scored_df = stored(
        scored_df.withColumn("row_number", F.monotonically_increasing_id()), "scores"
    )
    # Only words that were rare in training can be hot keys here, and Spark splits this join's skewed partitions.
    rare_stats_df = (
        scored_df.select("row_number", F.explode("rare").alias("hash"))
        .join(counts_df, "hash")
        .groupBy("row_number")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + count / _PRIOR)).alias("rare_gain"),
        )
    )
    joined_df = scored_df.withColumn("rare", F.size("rare")).join(
        rare_stats_df, "row_number", "left"
    )
    num_tokens = F.col("n_words") + 1
    gain = (
        F.col("common_gain")
        + F.zeroifnull("rare_gain")
        + math.log10(1 + end_count / _PRIOR)
    )
    return unpack_row(
        joined_df,
        n_tokens=num_tokens,
        n_known=F.col("n_words")
        - F.col("rare")
        + F.zeroifnull("rare_known")
        + int(end_count > 0),
        train_tokens=F.lit(train_tokens).cast("long"),
        base_score=gain
        + num_tokens
        * math.log10(_PRIOR / (train_tokens + _PRIOR * (vocabulary_size + 1))),
        score=F.col("score"),
    )
