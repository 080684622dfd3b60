"""Vectorized byte pair encoding (BPE) for many short words, applying each word's next merge in the same step.

Produces the same tokens as ``pair_index``. That module needs one iteration per merge rank that occurs, of which
there are thousands, whereas this one needs one per word length.
"""

import numpy as np

from plugmart.llm import pair_index
from plugmart.llm.batches import sizes_to_offsets, concat_ranges
from plugmart.llm.pair_index import MergeRules

# The cost is quadratic in word length, so longer words fall back to the pair index.
_MAX_WORD_LENGTH = 64

_SLOT_BITS = 20


class _MergeRankTable:
    """Hash table from symbol pairs to merge ranks. Falls back to searching the rules only for slots with collisions."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.pairs = np.append(rules.pair(*rules.rules.T[:2]), -1)
        self.no_rule = len(rules.rules)
        self.shared = len(rules.rules) + 1
        self.table = np.full(
            1 << _SLOT_BITS, self.no_rule, np.min_scalar_type(self.shared)
        )
        slots = self._slots(self.pairs[:-1])
        ranks = np.arange(len(rules.rules))
        self.table[slots] = ranks
        self.table[slots[self.table[slots] != ranks]] = self.shared

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - _SLOT_BITS)).view(
            np.int64
        )

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self.rules.pair(left, right)
        entries = self.table.take(self._slots(pairs))
        ranks = np.where(
            self.pairs.take(entries, mode="clip") == pairs, entries, self.no_rule
        )
        collisions = np.flatnonzero(entries == self.shared)
        matched, matched_ranks = self.rules.ranks(pairs[collisions])
        ranks[collisions[matched]] = matched_ranks
        return ranks


def _delete_at_indices(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the matrix with one element removed from each column, at the row given by ``indices``."""
    result = matrix[1:] - matrix[:-1]
    result *= np.arange(len(result), dtype=np.int8)[:, None] >= indices.astype(np.int8)
    result += matrix[:-1]
    return result


def merge_words(
    rules: MergeRules, symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words given as base symbols, returning the tokens and per-word token offsets.

    Words of equal length form the columns of a matrix. Each merge shortens a word by one symbol and moves it to the
    matrix for the next shorter length.
    """
    symbols, merged_ids = (
        ids.astype(np.min_scalar_type(rules.no_symbol))
        for ids in (symbols, rules.rules[:, 2])
    )
    rank_table = _MergeRankTable(rules)
    sizes = np.diff(bounds)
    tokens = np.full_like(symbols, rules.no_symbol)
    long_words = np.flatnonzero(sizes > _MAX_WORD_LENGTH)
    ids, id_bounds = pair_index.merge_words(
        rules,
        symbols[concat_ranges(bounds[long_words], sizes[long_words])],
        sizes_to_offsets(sizes[long_words]),
    )
    tokens[concat_ranges(bounds[long_words], np.diff(id_bounds))] = ids

    max_size = min(sizes.max(initial=1), _MAX_WORD_LENGTH)
    no_merge_key = rank_table.no_rule * _MAX_WORD_LENGTH
    starts = bounds[:0]
    words = symbols[:0].reshape(max_size, 0)
    ranks = rank_table.table[:0].reshape(max_size - 1, 0)
    for size in range(max_size, 0, -1):
        rows = np.arange(size, dtype=np.int32)[:, None]
        new_starts = bounds.take(np.flatnonzero(sizes == size))
        new_words = symbols.take(new_starts + rows)
        starts = np.append(starts, new_starts)
        words = np.hstack([words, new_words])
        ranks = np.hstack(
            [
                ranks,
                rank_table.of(new_words[:-1].ravel(), new_words[1:].ravel()).reshape(
                    new_words[1:].shape
                ),
            ]
        )
        # Break rank ties by position, so the leftmost pair is merged first.
        min_keys = (ranks * np.int32(_MAX_WORD_LENGTH) + rows[:-1]).min(
            axis=0, initial=no_merge_key
        )
        is_done = min_keys >= no_merge_key
        tokens[starts[is_done] + rows] = words.compress(is_done, axis=1)

        active = np.flatnonzero(~is_done)
        min_keys = min_keys.take(active).astype(np.intp)
        starts = starts.take(active)
        min_ranks = min_keys // _MAX_WORD_LENGTH
        positions = min_keys - min_ranks * _MAX_WORD_LENGTH
        words = _delete_at_indices(words.take(active, axis=1), positions)
        ranks = _delete_at_indices(ranks.take(active, axis=1), positions)
        merged = merged_ids.take(min_ranks)
        row_stride = len(active)
        flat_indices = positions * row_stride + np.arange(row_stride)
        words.ravel()[flat_indices] = merged
        has_left = np.flatnonzero(positions > 0)
        has_right = np.flatnonzero(positions < size - 2)
        left_pair_indices = flat_indices.take(has_left) - row_stride
        right_pair_indices = flat_indices.take(has_right)
        ranks.ravel()[left_pair_indices] = rank_table.of(
            words.take(left_pair_indices), merged.take(has_left)
        )
        ranks.ravel()[right_pair_indices] = rank_table.of(
            merged.take(has_right), words.take(right_pair_indices + row_stride)
        )
    token_indices = np.flatnonzero(tokens != rules.no_symbol)
    return tokens.take(token_indices).astype(np.int32), np.searchsorted(
        token_indices, bounds
    )
