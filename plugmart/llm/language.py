"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed character n-grams, and a word's likelihood is derived from
its n-grams. Each document is modelled as a mixture of languages. Expectation-maximisation (EM) estimates their
proportions, and a language is added only if it improves the log likelihood by more than a penalty.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.llm.batches import (
    alphabet,
    sizes_to_offsets,
    normalize_characters,
    limit_arrow_batch_size,
    run_starts,
    iter_slices,
    segment_sums,
    map_text_batches,
)
from plugmart.llm.columns import sanitize_text, unpack_row, pack_row

UNDETERMINED = "und"

# Together with the number of buckets, this caps the model size at 128 MB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_GRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Fraction of each language's probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.01

# Floor on a word's likelihood relative to its most likely language, since names and loanwords occur in any language.
_MIN_LIKELIHOOD = 1e-3

_TOLERANCE = 1e-3
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of every n-gram bucket for each of the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def _word_bounds(characters: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(characters == 0) + 1)


def _gram_buckets(
    characters: np.ndarray, word_bounds: np.ndarray
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield bounded chunks of words with, for each n-gram length, the bucket of the n-gram ending at each character.

    N-grams never extend before the start of their word.
    """
    for start, end in pairwise(
        [*run_starts(word_bounds[:-1] // _SLICE_BYTES).tolist(), len(word_bounds) - 1]
    ):
        chunk = characters[word_bounds[start] : word_bounds[end]]
        in_same_word = np.roll(chunk, 1) > 0
        hashes = [(chunk + np.uint32(1)) * _HASH_MULTIPLIER]
        for length in range(2, _MAX_GRAM_LENGTH + 1):
            hashes.append(
                (
                    np.roll(hashes[-1], 1) * in_same_word
                    + chunk
                    + np.uint32(length << 24)
                )
                * _HASH_MULTIPLIER
            )
        yield slice(start, end), [
            (hashed >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
            for hashed in hashes
        ]


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model by counting the n-grams in the full ``text`` of every row with a non-null ``lang``.

    Counts are pre-aggregated in each task, so the shuffled and collected data is bounded by the model size.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    languages = sorted(
        row.lang for row in rows.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")
    letters = alphabet()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_BUCKETS), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                texts = batch["text"].filter(labels == label).cast(pa.string())
                for chunk in iter_slices(texts):
                    characters, _ = normalize_characters(texts[chunk], letters)
                    for _, buckets_by_length in _gram_buckets(
                        characters, _word_bounds(characters)
                    ):
                        counts[label] += np.bincount(
                            np.concatenate(buckets_by_length), minlength=_NUM_BUCKETS
                        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "grams": counts.ravel()[cells]})

    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    partial_counts = (
        limit_arrow_batch_size(rows)
        .select(label.alias("label"), "text")
        .mapInArrow(count_ngrams, "cell long, grams long")
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.put(totals["cell"].to_numpy(), totals["grams"].to_numpy())
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        languages, np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_BUCKETS)
    )


def _word_likelihoods(
    model: LanguageModel, characters: np.ndarray, word_bounds: np.ndarray
) -> np.ndarray:
    """Return a (languages, words) matrix of likelihoods, relative to each word's most likely language."""
    log_probs = np.empty((len(model.languages), len(word_bounds) - 1), np.float32)
    for words, (unigram_buckets, *higher_order_buckets) in _gram_buckets(
        characters, word_bounds
    ):
        for row, bucket_log_probs in zip(log_probs, model.log_probabilities):
            char_log_probs = bucket_log_probs.take(unigram_buckets)
            for buckets in higher_order_buckets:
                char_log_probs += bucket_log_probs.take(buckets)
            row[words] = np.add.reduceat(
                char_log_probs, word_bounds[words] - word_bounds[words.start]
            )
    # N-grams of different lengths cover the same characters, so average over the lengths to avoid double counting.
    return np.exp(
        np.maximum(
            (log_probs - log_probs.max(axis=0)) / _MAX_GRAM_LENGTH,
            np.float32(np.log(_MIN_LIKELIHOOD)),
        )
    )


def _fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence per document, returning the allowed languages' proportions and the log likelihood."""
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_docs = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    while len(active_docs):
        counts = word_counts[active_docs]
        joint = (
            np.repeat(proportions[:, active_docs], counts, axis=1) * active_likelihoods
        )
        updated = (
            np.add.reduceat(
                joint / joint.sum(axis=0), sizes_to_offsets(counts)[:-1], axis=1
            )
            / counts
        )
        unconverged = (
            np.abs(updated - proportions[:, active_docs]).max(axis=0) > _TOLERANCE
        )
        proportions[:, active_docs] = updated
        if not unconverged.all():
            active_docs = active_docs[unconverged]
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, counts), axis=1
            )
    mixture_likelihoods = (
        np.repeat(proportions, word_counts, axis=1) * likelihoods
    ).sum(axis=0)
    return proportions, segment_sums(
        np.log(mixture_likelihoods), sizes_to_offsets(word_counts)
    )


def _select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, word_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions of each document's best language set and its single-language log likelihoods.

    Languages are added in descending order of their proportion in the full mixture of all languages. That mixture's
    log likelihood is an upper bound for any subset, so the search stops for a document once even that bound cannot
    offset the penalty for one more language.
    """
    single_language_scores = segment_sums(
        np.log(likelihoods), sizes_to_offsets(word_counts)
    )
    best_proportions = np.eye(len(likelihoods))[
        :, single_language_scores.argmax(axis=0)
    ]
    best_scores = single_language_scores.max(axis=0)
    full_mixture, upper_bound = _fit_mixtures(
        likelihoods, word_counts, np.ones(single_language_scores.shape, bool)
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    penalty = (
        -np.log(_MIN_LIKELIHOOD) + np.log(word_counts) / 2 + word_penalty * word_counts
    )
    for num_extra in range(1, len(likelihoods)):
        can_improve = upper_bound - num_extra * penalty > best_scores
        if not can_improve.any():
            break
        docs = np.flatnonzero(can_improve)
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        proportions, scores = _fit_mixtures(
            active_likelihoods, word_counts[docs], ranks[:, docs] <= num_extra
        )
        scores -= num_extra * penalty[docs]
        improved = scores > best_scores[docs]
        best_proportions[:, docs[improved]], best_scores[docs[improved]] = (
            proportions[:, improved],
            scores[improved],
        )
    return best_proportions, single_language_scores


def identify_languages(
    docs: DataFrame, model: LanguageModel, word_penalty: float = 0.02
) -> DataFrame:
    """Add the ``languages`` detected in each row's full ``text``, with their shares of its words in descending order.

    ``lang_pred`` is the language with the largest share, with ties broken alphabetically. Its ``score``, from 0 to 1,
    is its share times its probability against the languages that were not selected. Each additional language must
    improve the log likelihood by ``word_penalty`` per word of the document, on top of the usual parameter penalty.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Returns one row per input row. Output columns overwrite existing columns with the same name.
    """
    letters = alphabet()
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list:
        characters, text_bounds = normalize_characters(texts, letters)
        word_bounds = _word_bounds(characters)
        word_counts = np.diff(np.searchsorted(word_bounds, text_bounds))
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        shares = np.zeros((len(texts), len(model.languages)))
        if model.languages and (has_words := word_counts > 0).any():
            likelihoods = _word_likelihoods(model, characters, word_bounds)
            proportions, single_language_scores = _select_mixtures(
                likelihoods, word_counts[has_words], word_penalty
            )
            shares[has_words], predictions[has_words] = (
                proportions.T,
                proportions.argmax(axis=0),
            )
            log_ratios = single_language_scores - np.take_along_axis(
                single_language_scores, predictions[None, has_words], axis=0
            )
            log_normalizer = np.logaddexp.reduce(
                log_ratios, axis=0, where=proportions == 0, initial=0
            )
            scores[has_words] = np.minimum(proportions.max(axis=0), 1) * np.exp(
                -log_normalizer
            )
        rows, selected = np.nonzero(shares)
        order = np.lexsort([-shares[rows, selected], rows])
        entries = pa.StructArray.from_arrays(
            [labels.take(selected), shares[rows, selected]], ["lang", "share"]
        )
        mixtures = pa.ListArray.from_arrays(
            sizes_to_offsets(np.count_nonzero(shares, axis=1)), entries.take(order)
        )
        return [labels.take(predictions), scores, mixtures]

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return map_text_batches(docs, schema, predict_batch, _SLICE_BYTES)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is determined, scores at least ``min_score`` and is in ``wanted``.

    Any language is accepted by default. Rows are returned unchanged.
    """
    predictions = identify_languages(docs.select(pack_row(docs), "text"), model)
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    if wanted is not None:
        is_accepted &= F.col("lang_pred").isin(list(wanted))
    return unpack_row(predictions.filter(is_accepted))
