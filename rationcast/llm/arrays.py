"""Ragged arrays in NumPy: many short lists stored as one flat array plus the start offset of each list."""

import struct

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Header for compressed integers: element count and bytes per element.
_HEADER = struct.Struct("<QB")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integers. NumPy sorts integers of up to 16 bits in linear time."""
    return np.argsort(downcast_unsigned(values), kind="stable")


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd. Byte shuffling (low bytes first) groups similar bytes together."""
    values = downcast_unsigned(values)
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
    )
    return _HEADER.pack(len(values), values.itemsize) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def decompress(value: pa.Scalar, dtype: DTypeLike = np.int64) -> np.ndarray:
    """Decode a binary value produced by `compress` into an integer array."""
    buffer = value.as_buffer()
    count, itemsize = _HEADER.unpack_from(buffer)
    byte_planes = np.frombuffer(
        pa.decompress(buffer[_HEADER.size :], count * itemsize, "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(itemsize, count), axis=1)
        .ravel()
        .view(f"u{itemsize}")
        .astype(dtype)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view and the value offsets of a string or binary array. The array must not contain nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per list, sharing memory with `values`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at offset `start` and return the buffer, reallocating it if it is too small."""
    end = start + len(values)
    if end > len(buffer):
        buffer, prefix = np.empty(2 * end, buffer.dtype), buffer[:start]
        buffer[:start] = prefix
    buffer[start:end] = values
    return buffer


class BinaryStack:
    """A stack of binary `values`, resized in place to avoid the full copy made by concatenating Arrow arrays."""

    def __init__(self, first: bytes):
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(1, np.int32)
        self.keep(0)
        self.extend(pa.array([first]))

    def extend(self, new_values: pa.Array) -> None:
        """Append `new_values`, which must not contain nulls."""
        (data, offsets), n_values = get_bytes_and_offsets(new_values), len(self.values)
        n_bytes = int(self._offsets[n_values])
        self._offsets = _write_to_buffer(
            self._offsets,
            n_values,
            pa.array(n_bytes + offsets).cast(pa.int32()).to_numpy(),
        )
        self._data = _write_to_buffer(self._data, n_bytes, data)
        self.keep(n_values + len(new_values))

    def keep(self, n_values: int) -> None:
        """Truncate to the first `n_values` values. Later appends overwrite the dropped values."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        self.values = pa.Array.from_buffers(pa.binary(), n_values, buffers)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class HashLookup:
    """Looks up 64-bit hashes in a sorted array. A prefilter on the low bits skips the binary search for most misses."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        self._low_bits = (32 << len(sorted_hashes).bit_length()) - 1
        self._occurs = np.zeros(self._low_bits + 1, bool)
        self._occurs[sorted_hashes.view(np.int64) & self._low_bits] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `hashes` and their positions in the sorted array."""
        candidates = np.flatnonzero(
            self._occurs[hashes.view(np.int64) & self._low_bits]
        )
        positions = np.minimum(
            np.searchsorted(self._hashes, hashes[candidates]), len(self._hashes) - 1
        )
        is_match = self._hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
