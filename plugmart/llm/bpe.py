"""Encode texts to token ids and decode them with a byte-level BPE vocabulary.

Each task processes its partition in blocks. It indexes the positions of each symbol pair in a block's distinct
pre-tokens, and applies the matching merges in ascending rank order, each to all its positions at once
(``pair_index``). No shuffle is needed.

All three functions treat a null text as empty (no tokens), never truncate a text, return one row per input row,
and overwrite any existing column that has the name of an output column.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmart.llm.batches import from_byte_buffer, map_text_batches
from plugmart.llm.byte_level import ByteLevelVocabulary

# Larger blocks amortize the fixed cost per merge rank, but a block takes about thirty times its size in memory.
BLOCK_BYTES = 4 << 20


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` and add the ``n_tokens`` and ``token_ids`` columns. No BOS or EOS token is added."""
    vocabulary = ByteLevelVocabulary(tokenizer_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        return [ids.value_lengths(), ids]

    return map_text_batches(
        docs, "n_tokens long, token_ids array<int>", encode_batch, BLOCK_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    vocabulary = ByteLevelVocabulary(tokenizer_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("text", F.arrow_udf(decode_batch, "string")("token_ids"))


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return from_byte_buffer(
        ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * ids.offsets.to_numpy()
    )


def round_trip(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Encode and decode ``text`` in a single pass, adding ``n_tokens``, ``token_ids`` and ``decoded``.

    If ``packed`` is set, ids use the binary format of training shards: unsigned 32-bit integers, little-endian.
    """
    vocabulary = ByteLevelVocabulary(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        return [
            ids.value_lengths(),
            _pack_token_ids(ids) if packed else ids,
            vocabulary.decode(ids),
        ]

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return map_text_batches(docs, schema, round_trip_batch, BLOCK_BYTES)
