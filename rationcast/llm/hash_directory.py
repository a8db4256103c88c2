"""Directory for an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the keys that share a hash prefix. Its id is a 1 bit followed by that prefix, so a new index has
only bucket 1, and bucket `b` splits into `2b` and `2b + 1`.
"""

from collections.abc import Iterable


def local_depth(bucket: int) -> int:
    """Return the length of the bucket's hash prefix in bits."""
    return bucket.bit_length() - 1


class HashDirectory:
    """Mapping from hash prefixes to buckets.

    `slots[i]` is the bucket for hashes whose first `depth` bits equal `i`. A bucket whose local depth is less than
    `depth` spans multiple slots.
    """

    def __init__(self, buckets: Iterable[int] = (1,)):
        buckets = list(buckets)
        self.depth = max(map(local_depth, buckets))
        self.slots = [0] * (1 << self.depth)
        for bucket in buckets:
            self._point_to(bucket)

    @property
    def buckets(self) -> list[int]:
        """The distinct buckets, ordered by key range."""
        return list(dict.fromkeys(self.slots))

    def split(self, bucket: int) -> None:
        """Split a bucket in two, doubling the directory first if the bucket has only one slot."""
        if local_depth(bucket) == self.depth:
            self.slots = [slot_bucket for slot_bucket in self.slots for _ in range(2)]
            self.depth += 1
        self._point_to(2 * bucket)
        self._point_to(2 * bucket + 1)

    def _point_to(self, bucket: int) -> None:
        n_slots = 1 << (self.depth - local_depth(bucket))
        first_slot = bucket * n_slots - len(self.slots)
        self.slots[first_slot : first_slot + n_slots] = [bucket] * n_slots
