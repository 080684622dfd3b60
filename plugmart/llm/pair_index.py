"""Vectorized BPE merging over a batch of words, using an inverted index from symbol pairs to positions."""

import heapq

import numpy as np

from plugmart.llm.batches import run_starts


class MergeRules:
    """A vocabulary's (left, right, merged) merge rules, ordered by rank."""

    def __init__(self, rules: np.ndarray, vocabulary_size: int):
        self.rules = rules
        self.no_symbol = vocabulary_size
        last_producer_rank = np.full(vocabulary_size, -1)
        np.maximum.at(last_producer_rank, rules[:, 2], np.arange(len(rules)))
        if (last_producer_rank[rules[:, :2]] >= np.arange(len(rules))[:, None]).any():
            raise ValueError(
                "Every merge must rank after the merges that make its two parts."
            )
        pair_keys = self.pair(rules[:, 0], rules[:, 1])
        self._ranks = np.argsort(pair_keys)
        # Append a sentinel so the binary search stays in bounds for pairs without a rule.
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode each symbol pair as a single integer key."""
        return left.astype(np.int64) * (self.no_symbol + 1) + right

    def ranks(self, pair_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the pairs that have a merge rule, and the ranks of those rules."""
        indices = np.searchsorted(self._pairs, pair_keys)
        matched = np.flatnonzero(self._pairs[indices] == pair_keys)
        return matched, self._ranks[indices[matched]]


class _PairIndex:
    """Words stored as doubly linked lists of symbols, with candidate pair positions indexed by merge rank.

    Deletion is lazy: entries invalidated by a merge stay in the index and are filtered out when their rank
    is processed. All linked lists end at a shared sentinel position that holds no symbol.
    """

    def __init__(self, rules: MergeRules, symbols: np.ndarray, bounds: np.ndarray):
        sentinel = len(symbols)
        self.rules = rules
        self.symbols = np.append(symbols, rules.no_symbol).astype(np.int32)
        self.next = np.arange(1, sentinel + 2)
        self.previous = np.arange(-1, sentinel)
        self.next[bounds[1:] - 1] = self.next[sentinel] = self.previous[bounds[:-1]] = (
            sentinel
        )
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(np.flatnonzero(self.next != sentinel))

    def _enter(self, positions: np.ndarray) -> None:
        pair_keys = self.rules.pair(
            self.symbols[positions], self.symbols[self.next[positions]]
        )
        order = pair_keys.argsort()
        pair_keys = pair_keys[order]
        positions = positions[order]
        starts = run_starts(pair_keys)
        matched_runs, ranks = self.rules.ranks(pair_keys[starts])
        bounds = [*starts.tolist(), len(pair_keys)]
        for run, rank in zip(matched_runs.tolist(), ranks.tolist()):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[bounds[run] : bounds[run + 1]])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical symbols, keeping every other pair from the left."""
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(self.previous[positions] == np.roll(positions, 1), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def apply_lowest_rank(self) -> None:
        """Merge all occurrences of the pair with the lowest active rank, and index the resulting pairs."""
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self.rules.rules[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self.next[positions]
        successors = self.next[right_positions]
        self.symbols[positions], self.symbols[right_positions] = (
            merged,
            self.rules.no_symbol,
        )
        self.next[positions], self.previous[successors] = successors, positions
        self._enter(np.concatenate([self.previous[positions], positions]))


def merge_words(
    rules: MergeRules, symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty words given as base symbols. Return the tokens and per-word offsets."""
    index = _PairIndex(rules, symbols, bounds)
    while index.active_ranks:
        index.apply_lowest_rank()
    remaining = np.flatnonzero(index.symbols != rules.no_symbol)
    return index.symbols[remaining], np.searchsorted(remaining, bounds)
