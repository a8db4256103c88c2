"""Candidate generation, filtering and verification within one bounded-size tile of the grouped prefix join."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rationcast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from rationcast.llm.shingle_sets import Similarity

_WORDS_PER_CHUNK = 1 << 18


class _TokenBitMatrix:
    """A bit matrix with one row per sorted token array and one column per token shared by two or more arrays."""

    def __init__(self, sets: Sequence[np.ndarray]):
        offsets = lengths_to_offsets(np.array([len(token_set) for token_set in sets]))
        tokens, columns, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared_indices = np.flatnonzero(counts[columns] > 1)
        rows = parent_indices(offsets)[shared_indices]
        columns = (np.cumsum(counts > 1) - 1)[columns[shared_indices]]
        self.tokens = tokens[counts > 1]
        self._cells = rows * len(self.tokens) + columns
        self._places = shared_indices
        self._bits = np.zeros((len(sets), len(self.tokens) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bits,
            (rows, columns >> 6),
            np.uint64(1) << (columns & 63).view(np.uint64),
        )

    def _common(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        chunk_size = _WORDS_PER_CHUNK // self._bits.shape[1] + 1
        for start in range(0, max(len(left), 1), chunk_size):
            yield self._bits[left[start : start + chunk_size]] & self._bits[
                right[start : start + chunk_size]
            ]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of distinct rows."""
        return np.concatenate(
            [
                np.bitwise_count(bits).sum(1, np.int64)
                for bits in self._common(left, right)
            ]
        )

    def first_common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the column index of the smallest common token for each pair of distinct rows, or -1 if none."""
        columns = []
        for bits in self._common(left, right):
            word_indices = (bits != 0).argmax(axis=1)
            words = bits[np.arange(len(bits)), word_indices]
            trailing_zeros = np.bitwise_count(~words & (words - np.uint64(1)))
            columns.append(np.where(words != 0, 64 * word_indices + trailing_zeros, -1))
        return np.concatenate(columns)

    def places(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Map each (row, column) entry to its index in the concatenated token arrays."""
        return self._places[
            np.searchsorted(self._cells, rows * len(self.tokens) + columns)
        ]


class PrefixGroup(NamedTuple):
    """A group of sets with the same size and prefix.

    Holds the shared prefix `tokens`, their `positions` in the prefix, and a mask of those `owned` by the current block.
    """

    size: int
    is_mixed: bool
    tokens: np.ndarray
    positions: np.ndarray
    owned: np.ndarray


def find_candidate_pairs(
    groups: Sequence[PrefixGroup], sides: Sequence[int] | None, similarity: Similarity
) -> np.ndarray:
    """Return the group pairs that pass the size, prefix and position filters, as a (2, n) array of indices.

    A pair is kept only if the current block owns its first common token. If `sides` is given, only groups on different
    sides are paired. Otherwise, a group with multiple sets (`is_mixed`) is also paired with itself.
    """
    sizes = np.array([group.size for group in groups])
    size_mask = 100 * np.minimum.outer(
        sizes, sizes
    ) >= similarity.percent * np.maximum.outer(sizes, sizes)
    pairs = np.array(
        np.nonzero(
            np.triu(
                size_mask & np.not_equal.outer(sides, sides) if sides else size_mask, 1
            )
        )
    )
    if pairs.size:
        matrix = _TokenBitMatrix([group.tokens for group in groups])
        columns = matrix.first_common(*pairs)
        pairs = pairs[:, columns >= 0]
        token_indices = matrix.places(pairs, columns[columns >= 0])
        suffix_lengths = (
            sizes[pairs]
            - np.concatenate([group.positions for group in groups])[token_indices]
        )
        is_owned = np.concatenate([group.owned for group in groups])[token_indices[0]]
        pairs = pairs[
            :,
            is_owned
            & (suffix_lengths.min(axis=0) >= similarity.needed_overlap(*sizes[pairs])),
        ]
    mixed_indices = [
        idx
        for idx, group in enumerate(groups)
        if group.is_mixed and group.owned[0] and not sides
    ]
    return np.hstack([pairs, np.array([mixed_indices, mixed_indices], int)])


def _expand_member_pairs(
    groups: list[list[int]], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Expand group pairs into a (2, n) array of unique member pairs."""
    members = np.concatenate(groups)
    counts = np.array([len(group) for group in groups])
    offsets = lengths_to_offsets(counts)
    n_pairs = counts[left] * counts[right]
    left = np.repeat(left, n_pairs)
    right = np.repeat(right, n_pairs)
    left_positions, right_positions = np.divmod(
        concat_ranges(np.zeros_like(n_pairs), n_pairs), counts[right]
    )
    pairs = np.array([offsets[left] + left_positions, offsets[right] + right_positions])
    return members[pairs[:, pairs[0] < pairs[1]]]


def verify_candidate_pairs(
    sets: Sequence[np.ndarray],
    groups: list[list[int]],
    candidates: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Expand candidate group pairs into set pairs, and keep those that meet the similarity threshold."""
    pairs = _expand_member_pairs(groups, *candidates)
    sizes = np.array([len(token_set) for token_set in sets])
    return pairs[
        :,
        _TokenBitMatrix(sets).overlaps(*pairs)
        >= similarity.needed_overlap(*sizes[pairs]),
    ]


def label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while edges.size:
        endpoint_roots = roots[edges]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = edges[:, roots[edges[0]] != roots[edges[1]]]
    return roots
