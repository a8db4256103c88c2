"""Segment tree for maintaining the token count of a single document."""

import numpy as np


class CountTree:
    """Segment tree in which each node stores the character and token counts of its subtree.

    Leaves cover runs of whole pre-tokens in text order and may be empty. Nodes are stored in two arrays in heap
    order: the root is at index 1, and the children of node `n` are at `2n` and `2n + 1`.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> "CountTree":
        """Build a tree from leaf counts, right-padding with empty leaves to a power of two."""
        width = 1 << max(len(leaf_chars) - 1, 0).bit_length()
        nodes = np.zeros((2, 2 * width), np.int64)
        nodes[:, width : width + len(leaf_chars)] = leaf_chars, leaf_tokens
        while width > 1:
            nodes[:, width // 2 : width] = (
                nodes[:, width : 2 * width : 2] + nodes[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(*nodes.tolist())

    @property
    def n_tokens(self) -> int:
        """The document's token count."""
        return self.tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at `position`."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(
        self, first: int, last: int, leaf_chars: list[int], leaf_tokens: list[int]
    ) -> None:
        """Replace the leaves from node `first` to node `last` (inclusive) and update their ancestors' sums.

        If the new leaves do not fit in that range, the tree is rebuilt, reusing the counts of the other leaves.
        """
        padding = last + 1 - first - len(leaf_chars)
        if padding < 0:
            nodes = list(zip(self.chars, self.tokens))
            leaves = [
                *nodes[len(nodes) // 2 : first],
                *zip(leaf_chars, leaf_tokens),
                *nodes[last + 1 :],
            ]
            rebuilt = self.over(*map(list, zip(*(leaf for leaf in leaves if leaf[0]))))
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return

        self.chars[first : last + 1] = leaf_chars + [0] * padding
        self.tokens[first : last + 1] = leaf_tokens + [0] * padding
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
