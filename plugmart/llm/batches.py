"""Vectorized text processing with NumPy, applied to each partition in size-limited slices.

The texts in a slice are concatenated into flat arrays and delimited by *offsets*: item ``i`` spans the elements
from ``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plugmart.llm.columns import quoted_col, sanitize_text

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

# Per-row overhead, so empty texts still count toward the slice size.
_BYTES_PER_ROW = 16


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """The rows, in a session that hands texts to Python in small batches, unless it has chosen a size itself.

    A batch is held several times over outside the executor's heap, and Spark's own limit is eight times as high.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, str(_BATCH_BYTES)))
    return df


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of about ``slice_bytes``. Texts are never split, so a large one can exceed that."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    total = ends.max(initial=0) + 1
    for start, end in pairwise(
        [*run_starts(ends * round(total / slice_bytes) // total).tolist(), len(texts)]
    ):
        yield slice(start, end)
    # Arrow's pool would otherwise retain this memory, even while the worker is idle between tasks.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    docs: DataFrame,
    schema: str,
    batch_fn: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names. Does not shuffle.

    ``batch_fn`` receives a null-free slice of the ``text`` column and returns one array per output column.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                values = batch_fn(texts[row_slice].cast(pa.string()))
                arrays = [
                    pa.array(value, field.type)
                    for value, field in zip(values, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_col = F.arrow_udf(process_batches, output_schema)(sanitize_text())
    passthrough_cols = [
        quoted_col(name) for name in docs.drop(*output_schema.names).columns
    ]
    # Wrap the UDF in a generator so filters on its output do not re-evaluate it.
    return limit_arrow_batch_size(docs).select(
        *passthrough_cols, F.inline(F.array(result_col))
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(
        (*values.shape[:-1], len(non_empty)),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with their offsets."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array backed by ``data``. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Pieces(NamedTuple):
    """Dictionary-encoded words or pre-tokens. ``places`` indexes ``distinct``; ``bounds`` holds per-text offsets."""

    distinct: pa.Array
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def starting_at(
        cls, is_start: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> "Pieces":
        """Split the buffer before each byte flagged in ``is_start``. The first byte of each text must be flagged."""
        starts = np.flatnonzero(is_start)
        return cls.of(
            from_byte_buffer(data, np.append(starts, len(data))),
            np.searchsorted(starts, offsets),
        )

    def expand(self, piece_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct piece, concatenate the lists for each text's pieces."""
        gathered = piece_lists.take(self.places)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.bounds), gathered.values
        )


def split_words(texts: pa.Array) -> Pieces:
    """Lowercase ASCII letters and split on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return Pieces.of(
        words.filter(is_word),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, matching Spark's ``xxhash64``."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh64_intdigest(word, 42) for word in word_bytes], np.uint64
    ).view(np.int64)


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)


def alphabet(with_digits: bool = False) -> np.ndarray:
    """Build a code point lookup table that lowercases letters, optionally keeps digits, and maps the rest to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    lookup = code_points * (np.strings.isalnum if with_digits else np.strings.isalpha)(
        characters
    )
    uppercase = np.flatnonzero(np.strings.isupper(characters) & (lookup > 0))
    lookup[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return lookup


def normalize_characters(
    texts: pa.Array, lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts with an ``alphabet`` table. Return the code points, with one 0 after each word, and offsets."""
    terminated = pc.binary_join_element_wise(texts, "", " ")
    characters = lookup.take(
        np.frombuffer(
            str(to_byte_buffer(terminated)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
    )
    keep_mask = characters > 0
    keep_mask[1:] |= characters[:-1] > 0
    indices = np.flatnonzero(keep_mask)
    return characters.take(indices), np.searchsorted(
        indices, sizes_to_offsets(pc.utf8_length(terminated).to_numpy())
    )
