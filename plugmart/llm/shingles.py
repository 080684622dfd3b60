"""Word shingling and Jaccard comparison of shingle sets within a size-bounded tile."""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa

from plugmart.llm.batches import hash_words, run_starts, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with at least one but fewer than ``shingle_size`` words yields a single shingle.
    """
    unique_words, word_indices, bounds = split_words(texts)
    # Zero-pad each text so shingles cannot span two texts and a short text still fills one shingle.
    word_hashes = np.insert(
        hash_words(unique_words).view(np.uint64)[word_indices],
        np.repeat(bounds[1:], shingle_size),
        0,
    )
    shingles = np.zeros(max(len(word_hashes) - shingle_size, 0), np.uint64)
    for offset in range(shingle_size):
        shingles += word_hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    sets = []
    for text_idx, (start, num_words) in enumerate(
        zip(bounds.tolist(), np.diff(bounds).tolist())
    ):
        start += text_idx * shingle_size
        sorted_hashes = np.sort(
            shingles[
                start : start + max(num_words - shingle_size + 1, min(num_words, 1))
            ].view(np.int64)
        )
        sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return sets


def build_bitmaps(sets: list[np.ndarray], num_bits: int) -> np.ndarray:
    """Build a parity bitmap per set, as a row of 64-bit words in which each shingle toggles one bit.

    Shared shingles cancel when two rows are XORed, so the popcount is a lower bound on the symmetric difference size.
    """
    bitmaps = [
        np.packbits(np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1)
        for shingles in sets
    ]
    return np.stack(bitmaps).view(np.uint64)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def merge_similar_groups(
    sets: list[np.ndarray], groups: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the groups of non-empty sets whose Jaccard similarity meets the threshold, keeping the lower group ID.

    Sets are processed in power-of-two size buckets, each with its own bitmap width. A set's candidates are the
    smaller sets that pass the length filter and are not yet in its group. Bitmap popcounts give an upper bound on
    each overlap, and candidates that could still meet the threshold are verified exactly, largest margin first.
    """
    order = np.argsort([len(shingles) for shingles in sets], kind="stable")
    sets, groups = [sets[idx] for idx in order], groups[order]
    sizes = np.array([len(shingles) for shingles in sets])
    first_candidate = np.searchsorted(
        sizes, [ceil(size * threshold) for size in sizes.tolist()]
    )
    overlap_ratio = threshold / (1 + threshold)
    bucket_starts = run_starts(np.frexp(sizes)[1]).tolist()
    for start, end in zip(bucket_starts, [*bucket_starts[1:], len(sets)]):
        base = first_candidate[start]
        signatures = build_bitmaps(
            sets[base:end], max(64, 2 << len(sets[start]).bit_length())
        )
        for probe in range(start, end):
            candidates = first_candidate[probe] + np.flatnonzero(
                groups[first_candidate[probe] : probe] != groups[probe]
            )
            size_sums = sizes[candidates] + sizes[probe]
            min_overlap = -(
                -size_sums * overlap_ratio.numerator // overlap_ratio.denominator
            )
            hamming = np.bitwise_count(
                signatures[candidates - base] ^ signatures[probe - base]
            ).sum(axis=1, dtype=np.int64)
            margin = (size_sums - hamming) // 2 - min_overlap
            while len(candidates) and margin[best := margin.argmax()] >= 0:
                margin[best] = -1
                if overlap(sets[candidates[best]], sets[probe]) >= min_overlap[best]:
                    target_group, source_group = sorted(
                        groups[[probe, candidates[best]]]
                    )
                    groups[groups == source_group] = target_group
                    margin[groups[candidates] == target_group] = -1
    return groups[np.argsort(order)]
