"""A small causal self-attention language model in NumPy, which tasks train and apply.

One attention head with a learned bias for each distance and one feed-forward layer, both residual, turn the
tokens before a position into a vector. The next token's probability is a product of binary choices down a
Huffman tree of the corpus's token counts, so it costs about as many dot products as the token has bits, and
still sums to one over the whole vocabulary. An untrained network is thereby the unigram model of those counts.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plugmart.llm.batches import sizes_to_offsets, run_starts, segment_sums

_LOGIT_LIMIT = np.float32(30)
_SCORING_BATCH_SIZE = 1024

# A pass of training takes this many steps, unless its batches would then have fewer or more windows than these.
_STEPS = 300
_TRAINING_BATCH_SIZE_RANGE = (16, 512)


@dataclass(frozen=True)
class NetworkConfig:
    """The sizes of a network. Each ``window`` of tokens repeats the last ``overlap`` of the one before as context."""

    width: int = 16
    hidden: int = 32
    window: int = 24
    overlap: int = 8

    @property
    def stride(self) -> int:
        """How many tokens a window scores."""
        return self.window - self.overlap


class HuffmanTree:
    """A Huffman tree over all tokens. Tokens are the first nodes, and each fork is numbered after its branches."""

    def __init__(self, counts: np.ndarray):
        self.tokens = len(counts)
        branches = 2 * self.tokens - 2
        self.fork = np.zeros(branches, np.intp)
        self.side = np.zeros(branches, np.float32)
        self.log_odds = np.zeros(branches, np.float32)
        heap = sorted(zip((counts + 0.5).tolist(), range(self.tokens)))
        for fork in range(self.tokens - 1):
            (light, left), (heavy, right) = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (light + heavy, self.tokens + fork))
            for branch, side, odds in (left, -1, light / heavy), (
                right,
                1,
                heavy / light,
            ):
                self.fork[branch], self.side[branch], self.log_odds[branch] = (
                    fork,
                    side,
                    odds,
                )
        np.log(self.log_odds, out=self.log_odds)
        depths = [0] * (branches + 1)
        for branch, fork in reversed(list(enumerate(self.fork.tolist()))):
            depths[branch] = depths[self.tokens + fork] + 1
        self.depth = np.array(depths[: self.tokens], np.int8)

    def deepest_first(self, tokens: np.ndarray) -> np.ndarray:
        """The order in which ``climb`` wants the tokens. Deeper forks were made earlier, so their numbers give it.

        At every step of the climb, the tokens that are at the same fork are then neighbours.
        """
        return np.argsort(
            self.fork[tokens].astype(np.min_scalar_type(self.tokens)), kind="stable"
        )

    def climb(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Step by step towards the root: the branches and forks of the leading tokens that are still on their way."""
        branches = tokens
        for on_the_way in np.cumsum(np.bincount(self.depth[tokens])[::-1])[::-1][
            1:
        ].tolist():
            branches = branches[:on_the_way]
            forks = self.fork.take(branches)
            yield branches, forks
            branches = forks + self.tokens


class Weights(NamedTuple):
    """The weights of a network by name. The first two have a row for each token and each fork of the tree."""

    embedding: np.ndarray
    choice: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    contract: np.ndarray


class Windows(NamedTuple):
    """Rows of ``window + 1`` tokens, of whose last ``stride`` the marked ones are scored; ``bounds`` are by text."""

    tokens: np.ndarray
    is_scored: np.ndarray
    bounds: np.ndarray


class _ForwardCache(NamedTuple):
    """The steps of a forward pass, as the backward pass needs them."""

    seen: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    totals: np.ndarray
    attended: np.ndarray
    inner: np.ndarray
    output: np.ndarray


class Network:
    """The model. Its last token marks the end of a text, and stands for the nothing before its start."""

    def __init__(self, counts: np.ndarray, shape: NetworkConfig = NetworkConfig()):
        self.tree = HuffmanTree(counts)
        self.shape = shape
        width = shape.width
        self.sizes = Weights(
            embedding=(len(counts), width),
            choice=(len(counts) - 1, width),
            query_key=(width, width),
            distance_bias=(shape.window,),
            value=(width, width),
            expand=(width, shape.hidden),
            contract=(shape.hidden, width),
        )
        self.offsets = sizes_to_offsets([prod(size) for size in self.sizes])
        self.parameters = (
            np.random.default_rng(0).normal(0, 0.2, self.offsets[-1]).astype(np.float32)
        )
        self.weights.choice[:] = 0
        self.weights.distance_bias[:] = -np.log1p(np.arange(shape.window))
        self.distances = np.arange(shape.overlap, shape.window)[:, None] - np.arange(
            shape.window
        )

    @property
    def weights(self) -> Weights:
        """Views of the one flat array of ``parameters``."""
        return Weights(
            *map(np.reshape, np.split(self.parameters, self.offsets[1:-1]), self.sizes)
        )

    def windows(self, ids: np.ndarray, bounds: np.ndarray) -> Windows:
        """Overlapping windows in which every token of every text, and then its end, is scored exactly once."""
        stride = self.shape.stride
        lead = self.shape.overlap + 1
        scored = np.diff(bounds) + 1
        counts = -(-scored // stride)
        window_bounds = sizes_to_offsets(counts)
        starts = sizes_to_offsets(lead + counts * stride)
        stream = np.full(
            starts[-1] + self.shape.window + 1, self.tree.tokens - 1, np.int32
        )
        for start, first, last in zip(
            (starts + lead).tolist(), bounds.tolist(), bounds[1:].tolist()
        ):
            stream[start : start + last - first] = ids[first:last]
        done = (
            np.arange(window_bounds[-1]) - np.repeat(window_bounds[:-1], counts)
        ) * stride
        tokens = sliding_window_view(stream, self.shape.window + 1)[
            np.repeat(starts[:-1], counts) + done
        ]
        return Windows(
            tokens,
            np.arange(stride) < (np.repeat(scored, counts) - done)[:, None],
            window_bounds,
        )

    def _forward(
        self, weights: Weights, tokens: np.ndarray, projected: tuple | None = None
    ) -> _ForwardCache:
        """With a single head, the query and key projections are one matrix, and so are the value and output ones.

        While the weights stand still, the queries and values of all tokens can be ``projected`` once and looked up.
        """
        width = self.shape.width
        inputs = tokens[:, :-1].astype(np.intp)
        seen = weights.embedding.take(inputs, axis=0)
        own = seen[:, self.shape.overlap :].reshape(-1, width)
        if projected:
            queries = projected[0].take(inputs[:, self.shape.overlap :], axis=0)
            values = projected[1].take(inputs, 0)
        else:
            queries = (own @ weights.query_key).reshape(len(tokens), -1, width)
            values = (seen.reshape(-1, width) @ weights.value).reshape(seen.shape)
        attention = queries @ seen.transpose(0, 2, 1)
        np.exp(
            attention.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=attention), out=attention
        )
        # The mask: a position gives no weight at all to those after it.
        attention *= np.exp(weights.distance_bias)[self.distances] * (
            self.distances >= 0
        )
        totals = (
            attention.reshape(len(own), -1) @ np.ones(self.shape.window, own.dtype)
        )[:, None]
        attended = (attention @ values).reshape(-1, width)
        attended /= totals
        attended += own
        inner = attended @ weights.expand
        inner.clip(0, np.inf, out=inner)
        output = inner @ weights.contract
        output += attended
        return _ForwardCache(
            seen, own, queries, values, attention, totals, attended, inner, output
        )

    def _targets(
        self, tokens: np.ndarray, is_scored: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The scored positions of a batch and their tokens, in the order for climbing the tree."""
        positions = np.flatnonzero(is_scored)
        targets = tokens[:, -self.shape.stride :].ravel()[positions].astype(np.intp)
        order = self.tree.deepest_first(targets)
        return positions[order], targets[order]

    def _odds_against(self, branches: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """The odds against each branch: those of the counts, moved by the network's logits, which are used up."""
        logits -= self.tree.log_odds.take(branches)
        return np.exp(np.minimum(logits, _LOGIT_LIMIT, out=logits), out=logits)

    def log10_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log10 probability of each text's tokens and its end."""
        windows = self.windows(ids, bounds)
        weights = self.weights
        against = weights.choice[self.tree.fork] * -self.tree.side[:, None]
        projected = (
            weights.embedding @ weights.query_key,
            weights.embedding @ weights.value,
        )
        by_window = np.zeros(len(windows.tokens))
        for start in range(0, len(by_window), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            tokens = windows.tokens[batch]
            positions, targets = self._targets(tokens, windows.is_scored[batch])
            outputs = self._forward(weights, tokens, projected).output.take(
                positions, axis=0
            )
            inverse = np.ones(len(targets))
            for branches, _ in self.tree.climb(targets):
                logits = np.einsum(
                    "ij,ij->i", outputs[: len(branches)], against.take(branches, axis=0)
                )
                inverse[: len(branches)] *= 1 + self._odds_against(branches, logits)
            by_window[batch] = np.bincount(
                positions // self.shape.stride, -np.log10(inverse), len(tokens)
            )
        return segment_sums(by_window, windows.bounds)

    def gradient(
        self, tokens: np.ndarray, is_scored: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places of the parameters that a batch touches, and the slope of its negative log likelihood at each."""
        weights, width = self.weights, self.shape.width
        steps = self._forward(weights, tokens)
        positions, targets = self._targets(tokens, is_scored)
        outputs = steps.output.take(positions, axis=0)
        by_target = np.zeros_like(outputs)
        columns = outputs.T.copy()
        used_forks = []
        by_fork = []
        for branches, forks in self.tree.climb(targets):
            climbing, starts = len(forks), run_starts(forks)
            choices = weights.choice.take(forks, axis=0)
            away = -self.tree.side.take(branches)
            odds = self._odds_against(
                branches, np.einsum("ij,ij->i", outputs[:climbing], choices) * away
            )
            slope = away * odds / (1 + odds)
            by_target[:climbing] += np.einsum("i,ij->ij", slope, choices)
            used_forks.append(forks[starts])
            by_fork.append(
                np.add.reduceat(columns[:, :climbing] * slope, starts, axis=1).T
            )

        by_output = np.zeros_like(steps.output)
        by_output[positions] = by_target
        by_inner = (by_output @ weights.contract.T) * (steps.inner > 0)
        by_attended = by_output + by_inner @ weights.expand.T
        by_context = by_attended.reshape(steps.queries.shape)
        shares = steps.attention / steps.totals.reshape(len(tokens), -1, 1)
        by_share = by_context @ steps.values.transpose(0, 2, 1)
        by_share -= np.einsum("ijk,ijk->ij", by_share, shares)[..., None]
        by_logit = by_share * shares
        by_query = (by_logit @ steps.seen).reshape(-1, width)
        by_value = (shares.transpose(0, 2, 1) @ by_context).reshape(-1, width)
        by_seen = by_logit.transpose(0, 2, 1) @ steps.queries
        by_seen += (by_value @ weights.value.T).reshape(by_seen.shape)
        by_seen[:, self.shape.overlap :] += (
            by_attended + by_query @ weights.query_key.T
        ).reshape(by_context.shape)

        # The rows of the forks follow those of the tokens, so both tables are summed up as one.
        used_rows = np.concatenate(
            [tokens[:, :-1].ravel(), self.tree.tokens + np.concatenate(used_forks)]
        )
        rows, which = np.unique(used_rows, return_inverse=True)
        by_use = np.concatenate([by_seen.reshape(-1, width), *by_fork])
        slopes = [
            np.bincount(
                (which[:, None] * width + np.arange(width)).ravel(), by_use.ravel()
            ),
            steps.own.T @ by_query,
            np.bincount(
                np.maximum(self.distances, 0).ravel(), by_logit.sum(axis=0).ravel()
            ),
            steps.seen.reshape(-1, width).T @ by_value,
            steps.attended.T @ by_inner,
            steps.inner.T @ by_output,
        ]
        places = np.append(
            rows[:, None] * width + np.arange(width),
            np.arange(self.offsets[2], self.offsets[-1]),
        )
        return places, np.concatenate(slopes, axis=None, dtype=self.parameters.dtype)

    def train(
        self, ids: np.ndarray, bounds: np.ndarray, first_rate: float, last_rate: float
    ) -> None:
        """One pass of Adam over the shuffled windows of the texts. A step moves only the parameters that it touches."""
        windows = self.windows(ids, bounds)
        order = np.random.default_rng(len(ids)).permutation(len(windows.tokens))
        batches = np.array_split(
            order,
            -(
                -len(order)
                // np.clip(len(order) // _STEPS, *_TRAINING_BATCH_SIZE_RANGE)
            ),
        )
        mean, square, weight = np.zeros((3, len(self.parameters)), np.float32)
        for batch, rate in zip(
            batches, np.linspace(first_rate, last_rate, len(batches)).tolist()
        ):
            places, slopes = self.gradient(
                windows.tokens[batch], windows.is_scored[batch]
            )
            mean[places] = new_mean = 0.9 * mean[places] + 0.1 * slopes
            square[places] = new_square = 0.99 * square[places] + 0.01 * slopes * slopes
            weight[places] = new_weight = 0.99 * weight[places] + 0.01
            self.parameters[places] -= (
                rate * new_mean / (np.sqrt(new_square / new_weight) + 1e-6)
            )
