"""Token counting with a fast path that skips BPE merging for single-token words.

Before the job starts, each vocabulary string is encoded separately to find those that yield exactly one token.
Vocabulary membership alone does not guarantee this, since the merge order may produce a different segmentation.
Tasks split texts into pre-tokens that no merge can cross, count one for each known single-token string, and
deduplicate the rest before merging them.
"""

import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plugmart.llm.batches import Pieces, to_byte_buffer, segment_sums, map_text_batches
from plugmart.llm.bpe import BLOCK_BYTES
from plugmart.llm.byte_level import ByteLevelVocabulary

CONTEXT_TOKENS = 4096

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class PieceVocabulary:
    """A SentencePiece model that prepends a space to the text and applies no other normalization."""

    def __init__(self, path: str):
        model = self._model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        piece_ids = range(model.get_piece_size())
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in piece_ids
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        ]
        probe_text = "a  " + "".join(
            map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
        )
        if model.normalize(probe_text) != _SPACE_MARKER + probe_text.replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(
                "Only SentencePiece models that do not normalize their text are supported."
            )
        if any(re.search("[^ ] ", piece) for piece in pieces) or " " not in pieces:
            raise ValueError("The model's pieces can cross from one word to the next.")
        self.strings = pa.array(pieces).cast(pa.binary())

    def pre_tokens(self, texts: pa.Array) -> Pieces:
        """Split texts into pre-tokens, each a run of spaces and the following word.

        No piece contains a space after a non-space character, so none can cross a pre-token boundary.
        """
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARKER, " "), " "
        )
        data, bounds = to_byte_buffer(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[bounds] = True
        return Pieces.starting_at(is_start[:-1], data, bounds)

    def merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count. Strings without a leading space are not pre-tokens and get zero."""
        # The model adds the leading space itself, except for empty text.
        words = pc.binary_replace_slice(pre_tokens, 0, 1, b"").to_numpy(
            zero_copy_only=False
        )
        is_pre_token = pc.starts_with(pre_tokens, " ").to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        lengths[is_pre_token] = [
            len(ids) or 1
            for ids in self._model.encode(list(words[is_pre_token]), num_threads=1)
        ]
        return lengths


def load_vocabulary(path: str) -> PieceVocabulary | ByteLevelVocabulary:
    """Load a vocabulary from a SentencePiece ``.model`` file or a ``tokenizers`` ``.json`` file."""
    return (
        PieceVocabulary(path) if path.endswith(".model") else ByteLevelVocabulary(path)
    )


def find_single_token_strings(
    vocabulary: PieceVocabulary | ByteLevelVocabulary,
) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token when used as a pre-token."""
    strings = vocabulary.strings.filter(
        pc.greater(pc.binary_length(vocabulary.strings), 0)
    )
    return strings.filter(vocabulary.merged_lengths(strings) == 1)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row's full ``text``.

    ``n_whole`` is the number of tokens counted by the fast path. Counts match the tokenizer's own library,
    excluding BOS and EOS tokens. Null text is treated as empty and counts as zero. Each input row produces one
    output row regardless of length or duplication, and output columns overwrite existing columns of the same name.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    single_token_strings = find_single_token_strings(vocabulary)

    def count_batch(texts: pa.Array) -> list:
        unique_pre_tokens, indices, bounds = vocabulary.pre_tokens(texts)
        is_single_token = pc.is_in(unique_pre_tokens, single_token_strings).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(unique_pre_tokens), np.int32)
        lengths[~is_single_token] = vocabulary.merged_lengths(
            unique_pre_tokens.filter(~is_single_token)
        )
        return [
            pc.binary_length(texts),
            segment_sums(lengths[indices], bounds),
            segment_sums(is_single_token[indices], bounds),
        ]

    counts_df = map_text_batches(
        docs, "n_bytes long, n_tokens long, n_whole long", count_batch, BLOCK_BYTES
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
