"""Detect benchmark contamination in documents by approximate substring matching.

Benchmark items are split into overlapping passages. By the q-gram lemma, a substring within ``k`` edits of a
passage of ``m`` characters shares at least ``m - q + 1 - k * q`` of its q-grams, and those lie on ``k + 1``
adjacent diagonals. Tasks count the shared q-grams in every such band, keep the bands that reach the bound,
and align only those. The filter has no false negatives, and no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.llm.batches import (
    alphabet,
    sizes_to_offsets,
    normalize_characters,
    concat_ranges,
    run_starts,
    map_text_batches,
)
from plugmart.llm.columns import sanitize_text, unpack_row, pack_row
from plugmart.llm.steps import stored

# The benchmark is processed in blocks of about this many characters, which bounds the index size in each task.
BLOCK_CHARS = 1_000_000

_MAX_GRAM_LENGTH = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PAD_CHARACTER = np.uint32(0xFFFFFFFF)
_HITS_PER_BATCH = 2_000_000
_BANDS_PER_BATCH = 8_192
_SLICE_BYTES = 1 << 18
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, edits: int, n_passages: int, coverage: double>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for a leak: a passage of an item matches with at most ``error_rate`` edits per character.

    Matching is case-insensitive, and runs of non-alphanumeric characters collapse to one space. Passages are
    ``passage_chars`` long, start every ``stride`` characters, and the last ends at the item's end. A shorter item is
    one passage. Items with fewer than ``least_chars`` are ignored, since they could match any text by chance.
    """

    passage_chars: int = 80
    stride: int = 20
    error_rate: float = 0.075
    least_chars: int = 20

    def __post_init__(self):
        if (
            not 0 <= self.error_rate <= 0.25
            or not 0 < self.least_chars <= self.passage_chars
            or self.stride < 1
        ):
            raise ValueError(
                "The error rate must be from 0 to 0.25, and all lengths positive."
            )

    def edits(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return int(length * self.error_rate + 1e-9)

    def gram_length(self, length: int) -> int:
        """Return a q for which the lemma guarantees at least one shared q-gram for a passage of this length."""
        return min(_MAX_GRAM_LENGTH, length // (self.edits(length) + 1))

    def passages(self, item: np.ndarray) -> list[np.ndarray]:
        """Split an item's characters into sliding-window passages."""
        if len(item) < self.least_chars:
            return []
        last_start = max(len(item) - self.passage_chars, 0)
        return [
            item[start : start + self.passage_chars]
            for start in [*range(0, last_start, self.stride), last_start]
        ]


def _gram_hashes(characters: np.ndarray, gram_length: int) -> np.ndarray:
    """Hash the q-gram at each position along the last axis. Collisions can only cause false positives."""
    n_positions = max(characters.shape[-1] - gram_length + 1, 0)
    hashes = np.zeros((*characters.shape[:-1], n_positions), np.uint32)
    for offset in range(gram_length):
        hashes += characters[..., offset : offset + n_positions]
        hashes *= _HASH_MULTIPLIER
    return hashes


class _PassageIndex:
    """A positional inverted index of the q-grams in passages that use the same q."""

    def __init__(
        self,
        items: list[int],
        passages: list[np.ndarray],
        gram_length: int,
        config: MatchConfig,
    ):
        self.items = np.array(items)
        self.gram_length = gram_length
        self.lengths = np.array([len(passage) for passage in passages])
        self.budgets = np.array([config.edits(length) for length in self.lengths])
        self.least_hits = self.lengths + 1 - (self.budgets + 1) * gram_length
        self.characters = np.zeros((len(passages), self.lengths.max()), np.uint32)
        self.characters[np.arange(self.lengths.max()) < self.lengths[:, None]] = (
            np.concatenate(passages)
        )

        hashes = _gram_hashes(self.characters, gram_length)
        passage, offset = np.nonzero(
            np.arange(hashes.shape[1]) + gram_length <= self.lengths[:, None]
        )
        hashes = hashes[passage, offset]
        order = np.argsort(hashes)
        bits = min((32 * len(hashes)).bit_length(), 23)
        self.shift = np.uint32(32 - bits)
        self.bucket_bounds = sizes_to_offsets(
            np.bincount(hashes >> self.shift, minlength=1 << bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.bucket_bounds) > 0
        self.hashes = hashes[order]
        # Adding a text position gives a packed hit: the passage in the high 32 bits, the diagonal in the low 32.
        self.origins = ((passage << 32) - offset)[order]

    def _bands(self, hashes: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the lowest hit of every band that reaches the lemma's bound, for the q-grams in ``[start, end)``."""
        buckets = (hashes[start:end] >> self.shift).astype(np.intp)
        positions = np.flatnonzero(self.is_used.take(buckets))
        buckets = buckets[positions]
        bucket_starts = self.bucket_bounds[buckets]
        sizes = self.bucket_bounds[buckets + 1] - bucket_starts
        max_span = int((self.lengths + self.budgets).max())
        if sizes.sum() > _HITS_PER_BATCH and end - start > 4 * max_span:
            yield from self._bands(hashes, start, (start + end) // 2 + max_span)
            yield from self._bands(hashes, (start + end) // 2, end)
            return
        entries = concat_ranges(bucket_starts, sizes)
        positions = np.repeat(positions + start, sizes)
        hits = np.sort(
            (self.origins[entries] + positions)[
                self.hashes[entries] == hashes[positions]
            ]
        )
        band_starts = run_starts(hits)
        passages = hits[band_starts] >> 32
        last_required = band_starts + self.least_hits[passages] - 1
        band_widths = hits.take(last_required, mode="clip") - hits[band_starts]
        yield hits[
            band_starts[
                (last_required < len(hits)) & (band_widths <= self.budgets[passages])
            ]
        ]

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute each passage's banded edit distance around its diagonal, filling all DP tables row by row."""
        radius = int(self.budgets.max())
        band_offsets = np.arange(2 * radius + 1, dtype=np.int32)[:, None]
        patterns = self.characters[passages].T
        lengths = self.lengths[passages]
        windows = text.take(
            diagonals + np.arange(-radius, len(patterns) + radius)[:, None], mode="clip"
        )
        costs = np.zeros((len(band_offsets), len(passages)), np.int32)
        for row, character in enumerate(patterns):
            updated = costs + (windows[row : row + len(band_offsets)] != character)
            np.minimum(updated[:-1], costs[1:] + 1, out=updated[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(updated - band_offsets) + band_offsets,
                costs,
            )
        return costs.min(axis=0)

    def search(self, text: np.ndarray, offsets: np.ndarray) -> Iterator[pd.DataFrame]:
        """Yield the verified matches in concatenated texts, as ``row``, ``item``, ``passage`` and ``edits``."""
        hashes = _gram_hashes(text, self.gram_length)
        for bands in self._bands(hashes, offsets[0], len(hashes)):
            for start in range(0, len(bands), _BANDS_PER_BATCH):
                passages, diagonals = np.divmod(
                    bands[start : start + _BANDS_PER_BATCH], 1 << 32
                )
                edits = self._align(text, passages, diagonals)
                if (is_match := edits <= self.budgets[passages]).any():
                    rows = (
                        np.searchsorted(
                            offsets, diagonals + self.lengths[passages] // 2, "right"
                        )
                        - 1
                    )
                    candidates = {
                        "row": rows,
                        "item": self.items[passages],
                        "passage": passages,
                        "edits": edits,
                    }
                    yield pd.DataFrame(candidates)[is_match].drop_duplicates()


class _BenchmarkBlock:
    """A size-bounded subset of the benchmark, indexed for matching."""

    def __init__(self, items: list, config: MatchConfig):
        self.letters = alphabet(with_digits=True)
        self.gap = config.passage_chars
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        characters, offsets = normalize_characters(
            pa.array([item.text for item in items], pa.string()), self.letters
        )
        by_item = [
            config.passages(characters[start:end][:-1])
            for start, end in zip(offsets, offsets[1:])
        ]
        self.passage_counts = np.array([len(passages) for passages in by_item])
        entries = [
            (config.gram_length(len(p)), item, p)
            for item, passages in enumerate(by_item)
            for p in passages
        ]
        entries.sort(key=lambda entry: entry[0])
        self.indexes = []
        for gram_length, group in groupby(entries, key=lambda entry: entry[0]):
            _, item_indices, passages = zip(*group)
            self.indexes.append(
                _PassageIndex(item_indices, passages, gram_length, config)
            )

    def __call__(self, texts: pa.Array) -> list:
        """Return the leaks in each text."""
        characters, offsets = normalize_characters(texts, self.letters)
        # Separate texts with a passage's length of non-matching padding so that no match spans two texts.
        characters[offsets[1:][np.diff(offsets) > 0] - 1] = _PAD_CHARACTER
        text = np.insert(characters, np.repeat(offsets, self.gap), _PAD_CHARACTER)
        offsets = offsets + self.gap * np.arange(1, len(offsets) + 1)
        leaks = [[] for _ in range(len(texts))]
        if matches := [
            batch for index in self.indexes for batch in index.search(text, offsets)
        ]:
            for (row, item), group in pd.concat(matches).groupby(["row", "item"]):
                n_passages = group["passage"].nunique()
                coverage = n_passages / self.passage_counts[item]
                leaks[row].append(
                    (
                        self.item_ids[item].as_py(),
                        group["edits"].min(),
                        n_passages,
                        coverage,
                    )
                )
        return [leaks]


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the benchmark and yield one block at a time. Always yields at least one block."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    n_blocks = (
        1 + (items.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // block_chars
    )
    for block_idx in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        yield _BenchmarkBlock(block_items.distinct().collect(), config)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where a passage of the item matches anywhere in ``text``.

    ``edits`` is the edit distance of the closest passage, ``n_passages`` the number of the item's passages matched,
    and ``coverage`` the fraction matched. Null and empty texts match nothing on either side, and null ids pass
    through. Duplicate documents are each reported, items are deduplicated, and other columns are ignored.
    """
    leak_dfs = []
    for block in _iter_benchmark_blocks(benchmark, config, block_chars):
        if leak_dfs:
            leak_dfs[-1] = stored(leak_dfs[-1], "leaks")
        annotated_df = map_text_batches(
            docs.select("doc_id", "text"), _LEAKS_SCHEMA, block, _SLICE_BYTES
        )
        leak_dfs.append(annotated_df.select("doc_id", F.inline("leaks")))
    return reduce(DataFrame.union, leak_dfs)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, and return the rest unchanged."""
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, config, block_chars)
    ):
        if block_idx:
            docs = stored(docs, "decontaminated")
        annotated_df = map_text_batches(
            docs.select(pack_row(docs), "text"), _LEAKS_SCHEMA, block, _SLICE_BYTES
        )
        docs = unpack_row(annotated_df.where(F.size("leaks") == 0))
    return docs
