"""Prefix-filter blocking: any two documents with enough shingles in common are assigned to a common block.

Shingles are ordered globally by document frequency, rarest first. The overlap of two documents lies entirely at or
after their first common shingle. So a document only needs the blocks of shingles where the remaining suffix of its
set, whose length is the ``reach``, is long enough. A shingle's blocking key, or ``anchor``, is the lowest id of the
documents that contain it, so that the many shingles of one passage map to a single block.

Postings are shuffled as compressed batches, at little more than four bytes per posting. Frequent shingles are
detected first and spread across tasks to avoid skew.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise
from math import gcd
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.llm.batches import (
    sizes_to_offsets,
    find_sorted_indices,
    run_starts,
    iter_slices,
    map_text_batches,
)
from plugmart.llm.columns import sanitize_text
from plugmart.llm.shingles import shingle_sets
from plugmart.llm.steps import collect_most_common

# Shingles are hash-partitioned into ranges for counting, with about this many postings in each.
POSTINGS_PER_RANGE = 1_000_000

_SLICE_BYTES = 2 << 20

# A shingle is frequent if it occurs in this many documents of one slice. Only the most frequent are broadcast; the
# others are counted like any shingle, so these settings affect load balancing but never the result.
_DOC_FREQUENCY_THRESHOLD = 8
_MAX_FREQUENT_SHINGLES = 1 << 18

_PACKED_SCHEMA = "address long, contents array<binary>"
_MEMBERS_SCHEMA = "doc_id long, n_shingles long, n_bytes long, anchor long, reach long, typicality double, is_home boolean"


class _FrequentShingles(NamedTuple):
    """Sorted shingles, each with its level (the bit length of its document frequency) and its anchor."""

    shingles: np.ndarray
    levels: np.ndarray
    anchors: np.ndarray


def compute_shingle_stats(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``n_shingles``, ``n_bytes`` and the ``frequent`` shingles first seen in each ``doc_id`` of a slice."""

    def compute_batch_stats(texts: pa.Array) -> list:
        sets = shingle_sets(texts, shingle_size)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        sorted_shingles = np.sort(shingles)
        starts = run_starts(sorted_shingles)
        doc_freqs = np.diff(starts, append=len(sorted_shingles))
        is_frequent = doc_freqs >= _DOC_FREQUENCY_THRESHOLD
        frequent_idx = find_sorted_indices(
            sorted_shingles[starts[is_frequent]], shingles
        )
        positions = np.flatnonzero(frequent_idx >= 0)
        first_positions = np.sort(
            positions[np.unique(frequent_idx[positions], return_index=True)[1]]
        )
        frequent = pa.StructArray.from_arrays(
            [
                shingles[first_positions],
                doc_freqs[is_frequent][frequent_idx[first_positions]],
            ],
            ["shingle", "holders"],
        )
        return [
            sizes,
            pa.ListArray.from_arrays(
                np.searchsorted(first_positions, sizes_to_offsets(sizes)), frequent
            ),
        ]

    texts = docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text"
    )
    schema = "n_shingles long, frequent array<struct<shingle: long, holders: long>>"
    return map_text_batches(texts, schema, compute_batch_stats, _SLICE_BYTES).drop(
        "text"
    )


def _frequency_level(doc_freqs: np.ndarray) -> np.ndarray:
    return np.frexp(doc_freqs)[1].astype(np.uint8)


def _collect_frequent_shingles(doc_stats: DataFrame) -> _FrequentShingles:
    shingles = (
        doc_stats.select("doc_id", F.inline("frequent"))
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.coalesce(F.min("doc_id"), F.lit(0)).alias("anchor"),
        )
    )
    table = collect_most_common(shingles, "holders", _MAX_FREQUENT_SHINGLES).sort_by(
        "shingle"
    )
    return _FrequentShingles(
        table["shingle"].to_numpy(),
        _frequency_level(table["holders"].to_numpy()),
        table["anchor"].to_numpy(),
    )


def _pack_records(
    shuffle_keys: np.ndarray, doc_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one compressed row per shuffle key. Ids are delta-encoded, so they compress very well."""
    order = np.argsort(
        shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max(initial=0))),
        kind="stable",
    )
    shuffle_keys, doc_ids, *columns = (
        column[order] for column in (shuffle_keys, doc_ids, *columns)
    )
    starts = run_starts(shuffle_keys)
    compress = zstandard.ZstdCompressor(1).compress
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    spans = pairwise([*starts.tolist(), len(shuffle_keys)])
    contents = [
        [compress(column[start:end]) for column in (deltas, *columns)]
        for start, end in spans
    ]
    return pa.record_batch(
        {
            "address": shuffle_keys[starts],
            "contents": pa.array(contents, pa.list_(pa.binary())),
        }
    )


def _unpack_records(packed: pa.Table, *dtypes: type) -> list[np.ndarray]:
    """Decompress all packed rows and return the document ids followed by the remaining columns."""
    decompress = zstandard.ZstdDecompressor().decompress
    unpacked = []
    for contents in packed["contents"].to_pylist():
        deltas, *columns = (
            np.frombuffer(decompress(buf), dtype)
            for buf, dtype in zip(contents, (np.int64, *dtypes))
        )
        unpacked.append((np.cumsum(deltas), *columns))
    return [np.concatenate(chunks) for chunks in zip(*unpacked)]


def _build_postings(
    docs: DataFrame, shingle_size: int, n_ranges: int, frequent: _FrequentShingles
) -> DataFrame:
    """Build packed (document, key) postings. Half of a shingle's hash selects the range, and the rest is its key.

    Key collisions overestimate a shingle's frequency, which can only assign a document to more blocks. A frequent
    shingle is instead partitioned by document id, to an ``address`` beyond the ranges, and keyed by its index.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                sets = shingle_sets(
                    batch["text"][row_slice].cast(pa.string()), shingle_size
                )
                shingles = np.concatenate(sets)
                doc_ids = np.repeat(
                    batch["doc_id"][row_slice].to_numpy(),
                    [len(shingle_set) for shingle_set in sets],
                )
                frequent_idx = find_sorted_indices(frequent.shingles, shingles)
                shuffle_keys = np.where(
                    frequent_idx < 0,
                    (shingles >> 32) % n_ranges,
                    n_ranges + doc_ids % n_ranges,
                )
                yield _pack_records(
                    shuffle_keys,
                    doc_ids,
                    np.where(frequent_idx < 0, shingles, frequent_idx).astype(
                        np.uint32
                    ),
                )

    return (
        docs.dropna(subset="doc_id")
        .select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(emit_postings, _PACKED_SCHEMA)
    )


def _count_shared_shingles(
    postings: DataFrame, n_ranges: int, frequent: _FrequentShingles
) -> DataFrame:
    """Count each document's shared shingles per level and anchor, packed for a shuffle by document id."""

    def count_range(group_key: tuple, packed: pa.Table) -> pa.Table:
        doc_ids, keys = _unpack_records(packed, np.uint32)
        if group_key[0].as_py() >= n_ranges:
            levels = frequent.levels[keys]
            anchors = frequent.anchors[keys]
        else:
            by_key = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
            is_duplicate = np.diff(by_key >> 31) == 0
            by_key = by_key[
                np.append(is_duplicate, False) | np.append(False, is_duplicate)
            ]
            doc_ids = doc_ids[by_key & ((1 << 31) - 1)]
            starts = run_starts(by_key >> 31)
            doc_freqs = np.diff(starts, append=len(by_key))
            levels = np.repeat(_frequency_level(doc_freqs), doc_freqs)
            anchors = np.minimum.reduceat(doc_ids, starts).repeat(doc_freqs)
        counts = pa.table({"doc_id": doc_ids, "level": levels, "anchor": anchors})
        counts = counts.group_by(counts.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        columns = [column.to_numpy() for column in counts.sort_by("doc_id").columns]
        return pa.table(_pack_records(columns[0] % n_ranges, *columns))

    return postings.groupBy("address").applyInArrow(count_range, _PACKED_SCHEMA)


def assign_blocks(
    docs: DataFrame,
    doc_stats: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    postings_per_range: int = POSTINGS_PER_RANGE,
) -> DataFrame:
    """Return one row per document in ``doc_stats`` and assigned block, with the ``anchor`` and ``reach``.

    Most documents have too many unique shingles to be assigned to any block. ``is_home`` flags the block with which
    a document shares the most shingles, and ``typicality`` is the mean frequency level of its shingles.
    """

    def build_memberships(packed: pa.Table, sizes: pa.Table) -> pa.Table:
        columns = (
            _unpack_records(packed, np.uint8, np.int64, np.int64)
            if len(packed)
            else [np.empty(0, np.int64)] * 4
        )
        counts = pd.DataFrame(
            dict(zip(["doc_id", "level", "anchor", "shared"], columns))
        )
        counts = (
            counts.groupby(["doc_id", "level", "anchor"], as_index=False)
            .sum()
            .iloc[::-1]
        )
        counts = counts.assign(
            reach=counts.groupby("doc_id")["shared"].cumsum(),
            levels=(counts["level"] * counts["shared"])
            .groupby(counts["doc_id"])
            .transform("sum"),
        )
        members = (
            counts.groupby(["doc_id", "anchor"], as_index=False)
            .agg({"reach": "max", "shared": "sum", "levels": "first"})
            .merge(sizes.to_pandas())
            .loc[
                lambda pdf: pdf["reach"] * threshold.denominator
                >= pdf["n_shingles"] * threshold.numerator
            ]
            .sort_values("shared", ascending=False, kind="stable")
            .assign(typicality=lambda pdf: pdf["levels"] / pdf["n_shingles"])
            .assign(is_home=lambda pdf: ~pdf.duplicated("doc_id"))
        )
        return pa.Table.from_pandas(
            members.drop(columns=["shared", "levels", "address"]), preserve_index=False
        )

    n_postings = doc_stats.agg(F.sum("n_shingles")).first()[0] or 0
    # Documents are partitioned by id modulo n_ranges, so keep it coprime with common id strides to avoid skew.
    n_ranges = next(
        n for n in count(1 + n_postings // postings_per_range) if gcd(n, 30) == 1
    )
    frequent = _collect_frequent_shingles(doc_stats)
    shared = _count_shared_shingles(
        _build_postings(docs, shingle_size, n_ranges, frequent), n_ranges, frequent
    )
    sizes = (
        doc_stats.drop("frequent")
        .dropna()
        .distinct()
        .withColumn("address", F.pmod("doc_id", F.lit(n_ranges)))
    )
    return (
        shared.groupBy("address")
        .cogroup(sizes.groupBy("address"))
        .applyInArrow(build_memberships, _MEMBERS_SCHEMA)
    )
