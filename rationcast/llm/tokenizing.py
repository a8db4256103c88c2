"""Tokenize text with the `tokenizers` library, caching results to avoid re-encoding repeated words.

Byte-level BPE never merges across pre-tokens, and a pre-token always starts at the last whitespace before a
visible character. Splitting there yields *segments* whose concatenated token ids exactly match those of the
full text. Most segments repeat, so each Python worker keeps a bounded cache of them.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rationcast.llm.arrays import (
    BinaryStack,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from rationcast.llm.words import WHITESPACE, byte_class, hash_spans, in_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text to encode per call. Must be large enough to amortize the fixed per-call overhead.
ENCODING_BLOCK_BYTES = 4 << 20

# Size limit of each worker's segment cache. An entry takes about 50 bytes.
REMEMBERED_BYTES = 64 << 20

_SLOTS = 1 << 22
_SEGMENTS_WORTH_A_COPY = 1000
_SEGMENTS_PER_STRING = 64
_STRINGS_PER_CALL = 256

# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + bytes([0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    Tasks receive the definition itself, so the file only needs to exist on the driver.
    """
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to a folder with {DEFAULT_TOKENIZER}"
            )
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(tokenizer_file).read_text(encoding="utf-8")


@dataclass(frozen=True)
class Segments:
    """Token ids for a block of texts, grouped by segment.

    Text `i` consists of the segments `text_offsets[i]:text_offsets[i + 1]`. `byte_offsets` and `id_offsets` hold
    each segment's start offset into the block's bytes and token ids.
    """

    ids: np.ndarray
    byte_offsets: np.ndarray
    id_offsets: np.ndarray
    text_offsets: np.ndarray


def _supports_segmentation(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose output is unaffected by segmentation."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Encodes full texts without adding special tokens. If segmentation is unsupported, each text is one segment."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_segmented = _supports_segmentation(json.loads(definition))

        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        unsafe_lead_bytes = _WHITESPACE_LEAD_BYTES
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            unsafe_lead_bytes += token.content.encode()[:1]
        self._space = byte_class(WHITESPACE)
        self._visible = byte_class(
            bytes(byte for byte in range(256) if byte not in unsafe_lead_bytes)
        )
        self._known = BinaryStack(b"")
        self._known_ids = BinaryStack(b"")
        self._slots = np.zeros(_SLOTS, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and each text's offset into them."""
        segments = self.segments(texts)
        offsets = segments.id_offsets[segments.text_offsets]
        return np.insert(segments.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def segments(self, texts: pa.Array) -> Segments:
        """Split texts into segments and encode them. `texts` must not contain nulls."""
        data, text_starts = get_bytes_and_offsets(texts)
        if not self._is_segmented:
            ids, id_offsets = self._ask_library(texts)
            return Segments(ids, text_starts, id_offsets, np.arange(len(texts) + 1))

        is_boundary = self._safe_cuts(data)
        is_boundary[text_starts - 1] = (
            False  # The lookahead from a text's last byte reads into the next text.
        )
        is_boundary[text_starts] = True
        byte_offsets = np.flatnonzero(is_boundary)
        id_bytes, id_byte_offsets = get_bytes_and_offsets(
            self._recall(data, byte_offsets)
        )
        text_offsets = np.searchsorted(byte_offsets, text_starts)
        return Segments(
            id_bytes.view("<u4"), byte_offsets, id_byte_offsets >> 2, text_offsets
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length `len(data) + 1` marking split points: whitespace followed by a visible character."""
        padded = data.tobytes() + b"\0\0"
        return in_class(padded, self._space)[:-1] & in_class(padded, self._visible)[1:]

    def _recall(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each segment's token ids as bytes. Cache lookups compare segment bytes to detect hash collisions."""
        segments = to_binary_array(data, offsets)
        if len(segments) < _SEGMENTS_WORTH_A_COPY:
            return self._encode_new(segments)
        slots = hash_spans(data.tobytes(), offsets[:-1], offsets[1:]).view(np.int64) & (
            _SLOTS - 1
        )
        cache_indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._known.values.take(cache_indices), segments)
        ).to_numpy()
        new_segments = segments.take(misses).dictionary_encode()
        new_ids = self._encode_new(new_segments.dictionary)

        self._slots[slots[misses]] = cache_indices[misses] = (
            len(self._known.values) + new_segments.indices.to_numpy()
        )
        self._known.extend(new_segments.dictionary)
        self._known_ids.extend(new_ids)
        ids = self._known_ids.values.take(cache_indices)
        while (
            self._known.values.nbytes + self._known_ids.values.nbytes > REMEMBERED_BYTES
        ):
            # Frequent segments tend to be cached first, so evict the newest entries when the cache is full.
            n_retained = max(len(self._known.values) * 3 // 4, 1)
            self._slots[self._slots >= n_retained] = 0
            self._known.keep(n_retained)
            self._known_ids.keep(n_retained)
        return ids

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Encode segments in concatenated groups, then split the ids by segment using the token byte lengths."""
        if len(segments) == 0:
            return segments
        data, offsets = get_bytes_and_offsets(segments)
        is_group_start = ~self._safe_cuts(data)[offsets]
        is_group_start[:-1] |= np.diff(offsets) == 1
        is_group_start[::_SEGMENTS_PER_STRING] = True
        ids, _ = self._ask_library(
            to_binary_array(data, offsets[is_group_start]).cast(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, "<u4")], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            batch = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder, single-threaded by default as Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
