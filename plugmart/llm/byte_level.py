"""A byte-level BPE vocabulary loaded from a ``tokenizers`` file, vectorized over batches of texts."""

import json
import re
import sys
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from plugmart.llm.batches import (
    Pieces,
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    concat_ranges,
)
from plugmart.llm.pair_index import MergeRules, merge_words

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)

# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: printable bytes to themselves, the rest to U+0100 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(placeholders)) for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *[
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ],
        *[
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalizing, prefixes or word-end marks is supported."
        )


class ByteLevelVocabulary:
    """Encodes and decodes like the ``tokenizers`` library. Added tokens found in a text encode to their own ids."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        byte_chars = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in self._added.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self.strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        rules = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        self._rules = MergeRules(rules.reshape(-1, 3), len(self.strings))
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def _kinds_of_points(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` once per new character to match its Unicode version."""
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            probes = {"a": _LETTER, "1": _DIGIT, "!": _SIGN, "\n": _SPACE}
            matches = (
                kind
                for probe, kind in probes.items()
                if len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches)
        return self._kinds[code_points]

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        kinds = self._kinds_of_points(np.arange(256))[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            str(data[non_ascii], "utf-8").encode("utf-32-le"), np.uint32
        )
        kinds[non_ascii] = np.repeat(
            self._kinds_of_points(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return kinds

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        text_spans = (
            pairwise(offsets.tolist()) if self._added and pattern.search(data) else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def pre_tokens(self, texts: pa.Array) -> Pieces:
        """Split texts into pre-tokens, which no token crosses: added tokens, contractions and character-class runs.

        The last whitespace character before another run is its own pre-token, or joins that run if it is a space.
        """
        data, offsets = to_byte_buffer(texts)
        kinds = self._kinds_of_bytes(data)
        spans = self._added_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[spans.ravel()] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]

        last_spaces = np.flatnonzero(
            (kinds == _SPACE) & is_start[1:] & ~is_boundary[1:]
        )
        is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + i]]
                matches = matches[data[matches + i] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
        return Pieces.starting_at(is_start[:-1], data, offsets)

    def merge(
        self, pre_tokens: pa.Array, merge_fn: Callable = merge_words
    ) -> pa.ListArray:
        """Return the token ids of each non-empty pre-token. The default ``merge_fn`` uses the pair index."""
        data, offsets = to_byte_buffer(pre_tokens)
        symbols = self._byte_ids[data]
        sizes = np.diff(offsets)
        added_idx = (
            pc.index_in(pre_tokens, pa.array(self._added, pre_tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        if (is_added := added_idx >= 0).any():
            symbols[offsets[:-1][is_added]] = np.array(list(self._added.values()))[
                added_idx[is_added]
            ]
            sizes[is_added] = 1
            symbols = symbols[concat_ranges(offsets[:-1], sizes)]
            offsets = sizes_to_offsets(sizes)
        ids, offsets = merge_fn(self._rules, symbols, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token after merging."""
        return self.merge(pre_tokens).value_lengths().to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Pre-tokens are deduplicated before merging."""
        pieces = self.pre_tokens(texts)
        return pieces.expand(self.merge(pieces.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.strings))
        )
        data, token_offsets = to_byte_buffer(
            self.strings.take(pc.if_else(is_known, flat_ids, None))
        )
        joined = from_byte_buffer(
            data,
            token_offsets[
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode("utf-8", "replace") for text in joined.to_pylist()],
            pa.string(),
        )
