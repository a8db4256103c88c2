"""Compute 64-bit hashes of the words and word shingles in a block of texts, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rationcast.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
)

WHITESPACE = b" \t\n\v\f\r"

# Small enough to keep a chunk's arrays in the CPU cache.
_SPANS_PER_CHUNK = 1 << 15

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a 256-entry byte membership lookup table for `in_class`."""
    return bytes(byte in members for byte in range(256))


def in_class(data: bytes, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.translate(lookup_table), bool)


NON_ASCII = bytes(range(128, 256))
NON_SPACE = byte_class(bytes(byte for byte in range(256) if byte not in WHITESPACE))
ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode() + NON_ASCII)
CHARACTER_START = byte_class(bytes(range(128)) + bytes(range(192, 256)))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span `data[start:end]`, reading eight bytes at a time."""
    u64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    chunks = (
        slice(start, start + _SPANS_PER_CHUNK)
        for start in range(0, len(starts) + 1, _SPANS_PER_CHUNK)
    )
    return np.concatenate(
        [_hash_span_chunk(u64_view, starts[chunk], ends[chunk]) for chunk in chunks]
    )


def _hash_span_chunk(
    u64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    lengths = ends - starts
    hashes = (
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64) * _ODD_MULTIPLIER

    long_span_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_span_idx] - 1) >> 3
    offsets = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks) << 3
    span_idx = np.repeat(long_span_idx, n_extra_blocks)
    blocks = (
        u64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    blocks = splitmix64_finalize(blocks + offsets.view(np.uint64) * _ODD_MULTIPLIER)
    hashes[long_span_idx] += np.add.reduceat(
        blocks, lengths_to_offsets(n_extra_blocks)[:-1]
    )
    return splitmix64_finalize(hashes)


@dataclass(frozen=True)
class Shingles:
    """Word n-grams in text order. The shingles of text `i` are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    first_words: np.ndarray
    last_words: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a block of texts. The words of text `i` are at `offsets[i]:offsets[i + 1]`.

    `data` holds the texts, each followed by a newline; `text_offsets`, `starts` and `ends` are byte offsets into it.
    Hashes are case-insensitive for ASCII letters.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_class: bytes = NON_SPACE) -> "Words":
        """Split texts into maximal runs of bytes in `word_byte_class`. `texts` must not contain nulls."""
        empty_string = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        view, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty_string, newline)
        )
        data = view.tobytes()
        boundaries = np.flatnonzero(
            np.diff(in_class(data, word_byte_class), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        hashes = hash_spans(data.lower(), starts, ends)
        return cls(
            data,
            text_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_offsets),
        )

    def shingles(self, width: int) -> Shingles:
        """Return all `width`-word shingles, including duplicates. A shorter text with any words yields one shingle."""
        n_words = np.diff(self.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        offsets = lengths_to_offsets(n_shingles)
        first_words = concat_ranges(self.offsets[:-1], n_shingles)
        last_words = first_words + np.repeat(np.minimum(n_words, width) - 1, n_shingles)

        hashes = self.hashes[first_words]
        for step in range(1, width):
            next_hashes = self.hashes.take(first_words + step, mode="clip")
            next_hashes[offsets[:-1][(n_words > 0) & (n_words <= step)]] = 0
            hashes *= _ODD_MULTIPLIER
            hashes += next_hashes
        return Shingles(splitmix64_finalize(hashes), first_words, last_words, offsets)
