"""Globally ordered word shingle sets, and the overlap and prefix bounds implied by a Jaccard threshold."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rationcast.llm.arrays import (
    HashLookup,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from rationcast.llm.words import Words

_HASH_BITS = 52
_LENGTH_BITS = 6
_FREQUENCY_BITS = 5


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold: sets of `shingle_words`-word shingles link if their similarity is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word or more, and percent must lie between 1 and 100"
            )

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap for two sets of these sizes to link. All the bounds accept scalars or arrays."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def needed_of_pivot(self, size, pivot_size):
        """Return the overlap with a pivot set that guarantees a link between any two sets that each reach it."""
        return -(
            -(2 * self.percent * size + (100 + self.percent) * pivot_size)
            // (2 * (100 + self.percent))
        )

    def prefix_length(self, size):
        """Return the length of the prefix that must contain the first shingle shared with any linked set."""
        return size * (100 - self.percent) // 100 + 1

    def short_prefix_length(self, size):
        """Return the tighter prefix length that applies to the smaller of two linked sets."""
        return size - self.needed_overlap(size, size) + 1


class ShingleOrder:
    """Encodes shingles as 63-bit *tokens* so that rare shingles sort first.

    From the most significant bits down, a token packs the shingle's frequency bucket, its inverted length (longer
    words are rarer) and its hash. A prefix join gives the same result under any fixed order; this one reduces
    candidate pairs between unrelated texts.
    """

    def __init__(
        self, shingle_words: int, frequencies: np.ndarray = np.zeros((2, 0), np.int64)
    ):
        """`frequencies` has two rows: ascending tokens encoded without frequency bits, and their repeat counts."""
        self._width = shingle_words
        self._recurring = HashLookup(frequencies[0])
        buckets = np.minimum(
            np.log2(frequencies[1]).astype(np.int64) + 1, (1 << _FREQUENCY_BITS) - 1
        )
        self._demotions = buckets << (_LENGTH_BITS + _HASH_BITS)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct tokens in ascending order, as a flat array and per-text offsets."""
        words = Words.of(texts)
        shingles = words.shingles(self._width)
        byte_offsets = lengths_to_offsets(words.ends - words.starts)
        lengths = (
            byte_offsets[shingles.last_words + 1] - byte_offsets[shingles.first_words]
        )
        inverted_lengths = np.maximum((1 << _LENGTH_BITS) - 1 - lengths, 0)
        tokens = inverted_lengths << _HASH_BITS | (
            shingles.hashes >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        frequent, lookup_indices = self._recurring.find(tokens)
        tokens[frequent] |= self._demotions[lookup_indices]

        for start, end in pairwise(shingles.offsets.tolist()):
            tokens[start:end].sort()
        distinct_offsets = run_offsets(tokens, parent_indices(shingles.offsets))
        return tokens[distinct_offsets[:-1]], np.searchsorted(
            distinct_offsets, shingles.offsets
        )
