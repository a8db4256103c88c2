"""Histogram-based regression trees for large datasets, using one Spark aggregation over binned blocks per tree level.

Splits follow MLlib's rules, but training is cheaper. Each row takes at most one byte per feature instead of several
objects, and only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, chain, groupby
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from rationcast.llm.tasks import Batches, freeze_imports, map_batches
from rationcast.plans.concurrency import run_concurrently
from rationcast.sources.workspace import enable_checkpoints

# Arrow batches per block. This gives blocks of about 1 MB, which fit in the CPU cache.
_BATCHES_PER_BLOCK = 3

# Number of blocks buffered in memory to build one shared codebook.
_BLOCKS_PER_CODEBOOK = 70

# Near the root, vectorised comparisons over whole byte arrays are faster than per-row split lookups. With this many
# nodes, the child indices still fit in a byte.
_TOP_NODES = 63

# Maximum number of task histograms merged by one process. Above this, `treeReduce` uses multiple levels.
_HISTOGRAMS_AT_ONCE = 100

# Checkpoint interval, which limits how many boosting iterations are recomputed after an executor is lost.
_TREES_PER_CHECKPOINT = 20

# Forest trees trained concurrently to use otherwise idle cores. Each caches its own bootstrap sample.
_MAX_CONCURRENT_TREES = 3

# Differences between means within this tolerance are treated as floating-point error.
_ROUNDOFF_TOLERANCE = 1e-9

# Blocks are already byte arrays. A serialised storage level would compress them and decompress at every tree level.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# A tree is an array of nodes. Rows with a bin above `last_bin` go to node `left + 1`. A leaf's `left` is its own index.
NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("left", "feature", "last_bin")]
    + [(name, np.float64) for name in ("threshold", "gain", "total", "rows", "weight")]
)
_SUM_FIELDS = ("total", "rows", "weight")
_PACKED_COLUMNS = ("bins", "targets", "weights")


class Codebook(NamedTuple):
    """Lookup tables for bundled features: feature `i` is in bundle `lines[i]`, where code `c` is bin `bins[i, c]`."""

    lines: np.ndarray
    bins: np.ndarray


class Block(NamedTuple):
    """A block of training rows: codes per feature bundle, targets and weights (`None` if all weights are 1)."""

    codebook: Codebook
    codes: np.ndarray
    targets: np.ndarray
    weights: np.ndarray | None

    def bins(self, feature: int) -> np.ndarray:
        """Decode each row's bin for a feature. In a single-feature bundle, the codes are already bin indices."""
        bundle_ids, bins = self.codebook
        codes = self.codes[bundle_ids[feature]]
        if np.count_nonzero(bundle_ids == bundle_ids[feature]) == 1:
            return codes
        return np.frombuffer(bytearray(codes).translate(bins[feature]), np.uint8)


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the midpoints between distinct values, or an equal-frequency subset if there are too few bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    selected = []
    for index, midrank in enumerate((counts.cumsum() - counts / 2)[1:].tolist()):
        if midrank > (len(selected) + 1) * len(values) / bins:
            selected.append(index)
    return midpoints[selected]


def _bin_rows(
    thresholds: list[np.ndarray], bin_type: np.dtype, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_BLOCK):
        *features, targets, weights = columns = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError("Training rows must not hold null, NaN or infinite values")
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(thresholds, features)], bin_type
        )
        yield pa.record_batch(
            [[array.tobytes()] for array in (bins, targets, weights)],
            names=_PACKED_COLUMNS,
        )


def _bundle_features(bins: np.ndarray) -> tuple[Codebook, np.ndarray]:
    """Losslessly bundle binned features, adding each to the first bundle whose joint codes still fit in a byte."""
    n_codes = max(int(bins.max()) + 1, 256)
    codebook = Codebook(
        np.full(len(bins), -1),
        np.tile(np.arange(n_codes, dtype=bins.dtype), (len(bins), 1)),
    )
    bundles = []
    for feature in bins.max(axis=1).argsort(kind="stable"):
        for i, codes in enumerate(bundles if bins.itemsize == 1 else []):
            pairs = codes * np.intp(n_codes)
            pairs += bins[feature]
            is_seen = np.bincount(pairs) > 0
            if len(seen := np.flatnonzero(is_seen)) <= n_codes:
                bundles[i] = (is_seen.cumsum() - 1).astype(bins.dtype).take(pairs)
                codebook.bins[codebook.lines == i, : len(seen)] = codebook.bins[
                    codebook.lines == i
                ][:, seen // n_codes]
                codebook.lines[feature], codebook.bins[feature, : len(seen)] = (
                    i,
                    seen % n_codes,
                )
                break
        else:
            codebook.lines[feature] = len(bundles)
            bundles.append(bins[feature])
    # Unused codes must still map to a valid bin.
    np.minimum(codebook.bins, bins.max(axis=1, keepdims=True), out=codebook.bins)
    return codebook, np.array(bundles)


def _build_blocks(bin_type: np.dtype, rows: Iterable[Row]) -> Iterator[Block]:
    for chunk in batched(rows, _BLOCKS_PER_CODEBOOK):
        sizes = [np.frombuffer(row.targets).size for row in chunk]
        bins = [
            np.frombuffer(row.bins, bin_type).reshape(-1, size)
            for row, size in zip(chunk, sizes)
        ]
        codebook, codes = _bundle_features(np.hstack(bins))
        for row, part in zip(chunk, np.split(codes, np.cumsum(sizes), axis=1)):
            weights = np.frombuffer(row.weights)
            yield Block(
                codebook,
                part.copy(),
                np.frombuffer(row.targets),
                None if (weights == 1).all() else weights,
            )


def _traverse_top_nodes(tree: np.ndarray, block: Block) -> np.ndarray:
    """Return each row's node index after applying the splits of the first `_TOP_NODES` nodes."""
    nodes = np.zeros(len(block.targets), np.uint8)
    get_bins = cache(block.bins)
    for node, (left, feature, last_bin, *_) in enumerate(tree[:_TOP_NODES].tolist()):
        if left != node:
            offsets = (get_bins(feature) > last_bin).view(np.uint8)
            offsets += left - node
            offsets *= (nodes == node).view(np.uint8)
            nodes += offsets
    return nodes.astype(np.intp)


def _find_leaf_indices(tree: np.ndarray, block: Block) -> np.ndarray:
    """Return the leaf index for each row."""
    (bundle_ids, bins), nodes, left_children = (
        block.codebook,
        _traverse_top_nodes(tree, block),
        tree["left"].copy(),
    )
    pending = np.arange(_TOP_NODES, len(tree))
    while len(pending := pending[left_children[pending] != pending]):
        code_indices = (bundle_ids[tree["feature"]] * len(nodes)).take(nodes)
        code_indices += np.arange(len(nodes))
        lookup_indices = (tree["feature"] * bins.shape[1]).take(nodes)
        lookup_indices += block.codes.take(code_indices)
        goes_right = bins.take(lookup_indices) > tree["last_bin"].astype(
            bins.dtype
        ).take(nodes)
        nodes = left_children.take(nodes)
        nodes += goes_right
        pending = np.concatenate([left_children[pending], left_children[pending] + 1])
    return nodes


def _build_code_histograms(
    tree: np.ndarray, nodes: np.ndarray, blocks: Iterator[Block]
) -> tuple[Codebook, np.ndarray]:
    """Aggregate `_SUM_FIELDS` by bundle, node and code for blocks that share a codebook."""
    first_block = next(blocks)
    shape = len(first_block.codes), len(nodes), first_block.codebook.bins.shape[1]
    node_offsets = np.full(len(tree), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * shape[2]
    # Pack the target sum and row count into a complex number to accumulate both in one pass.
    sums, extra_weights = (
        np.zeros((shape[0], shape[1] * shape[2]), dtype) for dtype in (complex, float)
    )
    for block in chain([first_block], blocks):
        row_offsets = np.intp(0)
        if len(tree) > 1:
            row_offsets = node_offsets.take(_find_leaf_indices(tree, block))
            row_indices = np.flatnonzero(row_offsets >= 0)
            block = _take_rows(block, row_indices)
            row_offsets = row_offsets.take(row_indices)
        # Without the view, `add.at` falls back to its slow path for unpickled arrays.
        extra = None if block.weights is None else block.weights.view(float) - 1
        values = (
            block.targets if extra is None else block.targets * block.weights
        ) + 1j
        for bundle_id, codes in enumerate(block.codes):
            indices = row_offsets + codes
            np.add.at(sums[bundle_id], indices, values)
            if extra is not None:
                np.add.at(extra_weights[bundle_id], indices, extra)
    return first_block.codebook, np.array(
        [sums.real, sums.imag, sums.imag + extra_weights]
    ).reshape(-1, *shape)


def _build_partition_histograms(
    tree: np.ndarray, nodes: np.ndarray, starts: np.ndarray, blocks: Iterable[Block]
) -> Iterator:
    """Aggregate a partition's `_SUM_FIELDS` by node and bin. The bins of feature `i` begin at offset `starts[i]`."""
    freeze_imports()
    for _, group in groupby(
        blocks, lambda block: [array.tobytes() for array in block.codebook]
    ):
        (bundle_ids, bins), by_code = _build_code_histograms(tree, nodes, group)
        indices = (
            (starts[:-1, None] + bins)[:, None]
            + starts[-1] * np.arange(len(nodes))[:, None]
        ).ravel()
        by_bin = [
            np.bincount(indices, sums[bundle_ids].ravel(), len(nodes) * starts[-1])
            for sums in by_code
        ]
        yield np.reshape(by_bin, (len(_SUM_FIELDS), len(nodes), -1))


def _take_rows(block: Block, rows: np.ndarray) -> Block:
    codebook, *arrays = block
    return Block(
        codebook,
        *(None if array is None else array.take(rows, axis=-1) for array in arrays),
    )


def _compute_residuals(tree: np.ndarray, step: float, block: Block) -> Block:
    freeze_imports()
    return block._replace(
        targets=block.targets
        - (step * tree["total"] / tree["weight"]).take(_find_leaf_indices(tree, block))
    )


def _bootstrap(seed: int, partition: int, blocks: Iterable[Block]) -> Iterator[Block]:
    rng = np.random.default_rng([seed, partition])
    for block in blocks:
        n_rows = len(block.targets)
        yield _take_rows(block, np.repeat(np.arange(n_rows), rng.poisson(1, n_rows)))


def _create_leaves(first: int, sums: np.ndarray) -> np.ndarray:
    leaves = np.zeros(sums.shape[1], NODE_DTYPE)
    # Cast to the unsigned bin type, -1 wraps to the maximum value, so every row stays at the leaf.
    leaves["left"], leaves["last_bin"] = first + np.arange(len(leaves)), -1
    leaves["total"], leaves["rows"], leaves["weight"] = sums
    return leaves


def _find_best_splits(
    histograms: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split on one feature: the squared error reduction, last left bin and child sums."""
    left = histograms.cumsum(axis=2)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left[0] / left[2]
        mean_diff = np.abs(left_mean - right[0] / right[2])
        is_valid = (np.minimum(left[1], right[1]) >= min_leaf_rows) & (
            mean_diff > _ROUNDOFF_TOLERANCE * (1 + np.abs(left_mean))
        )
        gains = np.where(
            is_valid, mean_diff * mean_diff * left[2] * right[2] / left[2, :, -1:], 0
        )
    nodes = np.arange(len(gains))
    best_bins = gains.argmax(axis=1)
    return (
        gains[nodes, best_bins],
        best_bins,
        np.stack([left[:, nodes, best_bins].T, right[:, nodes, best_bins].T], axis=1),
    )


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data as an RDD of blocks, with per-feature bin thresholds and tree size limits."""

    spark: SparkSession
    blocks: RDD
    thresholds: list[np.ndarray]
    depth: int
    min_leaf_rows: int
    noise: np.random.Generator

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        n_rows: int,
        bins: int,
        depth: int,
        min_leaf_rows: int,
        seed: int,
    ) -> "BinnedRows":
        """Bin a DataFrame of doubles (features, then target and weight). As in MLlib, thresholds come from a sample."""
        fraction = min(max(bins * bins, 10_000) / n_rows, 1.0)
        sample = train_df.sample(fraction, seed).toArrow()
        thresholds = [
            _compute_bin_thresholds(column.to_numpy(), bins)
            for column in sample.columns[:-2]
        ]
        bin_type = np.min_scalar_type(bins - 1)
        schema = ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
        packed_df = map_batches(
            train_df, partial(_bin_rows, thresholds, bin_type), schema
        )
        blocks = packed_df.rdd.mapPartitions(partial(_build_blocks, bin_type))
        return cls(
            train_df.sparkSession,
            blocks,
            thresholds,
            depth,
            min_leaf_rows,
            np.random.default_rng(abs(seed)),
        )

    def boost(
        self, n_trees: int, learning_rate: float, feature_share: float
    ) -> list[np.ndarray]:
        """Fit the first tree to the targets and later trees to the squared error gradient (twice the residual)."""
        blocks = self._cache(self.blocks, checkpoint=True)
        trees = []
        prev_blocks = blocks
        try:
            while True:
                tree = self._grow(blocks, feature_share, self.noise)
                factor, step = (2, 2 * learning_rate) if trees else (1, 1)
                trees.append(tree.copy())
                trees[-1]["total"] *= factor
                trees[-1]["gain"] *= factor * factor
                if len(trees) >= n_trees:
                    return trees
                if prev_blocks is not blocks:
                    prev_blocks.unpersist()
                should_checkpoint = len(trees) % _TREES_PER_CHECKPOINT == 0
                prev_blocks, blocks = blocks, self._cache(
                    blocks.map(partial(_compute_residuals, tree, step)),
                    should_checkpoint,
                )
        finally:
            prev_blocks.unpersist()
            blocks.unpersist()

    def bag(self, n_trees: int) -> list[np.ndarray]:
        """Fit each tree on its own bootstrap sample, considering all features at every split."""
        blocks = self._cache(self.blocks, checkpoint=True)
        rngs = self.noise.spawn(n_trees)

        def fit_tree(rng: np.random.Generator) -> np.ndarray:
            sampled_blocks = self._cache(
                blocks.mapPartitionsWithIndex(
                    partial(_bootstrap, rng.integers(1 << 62))
                )
            )
            try:
                return self._grow(sampled_blocks, 1, rng)
            finally:
                sampled_blocks.unpersist()

        try:
            blocks.count()
            rng_batches = batched(rngs, math.ceil(n_trees / _MAX_CONCURRENT_TREES))
            return sum(
                run_concurrently(
                    self.spark, lambda batch: list(map(fit_tree, batch)), rng_batches
                ),
                [],
            )
        finally:
            blocks.unpersist()

    def _cache(self, blocks: RDD, checkpoint: bool = False) -> RDD:
        if checkpoint:
            enable_checkpoints(self.spark)
            blocks.checkpoint()
        return blocks.persist(_STORAGE_LEVEL)

    def _grow(
        self, blocks: RDD, feature_share: float, rng: np.random.Generator
    ) -> np.ndarray:
        starts = np.cumsum([0, *(len(edges) + 1 for edges in self.thresholds)])
        reduce_depth = max(
            math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_AT_ONCE)), 1
        )

        def aggregate_histograms(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            return blocks.mapPartitions(
                partial(_build_partition_histograms, tree, nodes, starts)
            ).treeReduce(add, reduce_depth)

        histograms = aggregate_histograms(
            _create_leaves(0, np.zeros((len(_SUM_FIELDS), 1))), np.arange(1)
        )
        tree = _create_leaves(0, histograms[..., : starts[1]].sum(axis=2))
        for level in range(1, self.depth + 1):
            parents, children = self._split(
                tree, np.split(histograms, starts[1:-1], axis=2), feature_share, rng
            )
            tree = np.concatenate([tree, children])
            if level == self.depth or not len(parents):
                break
            smaller_children = 2 * np.arange(len(parents)) + children["rows"].reshape(
                -1, 2
            ).argmin(axis=1)
            child_histograms = aggregate_histograms(
                tree, children["left"][smaller_children]
            )
            histograms = np.repeat(histograms[:, parents] - child_histograms, 2, axis=1)
            histograms[:, smaller_children] = child_histograms
        return tree

    def _split(
        self,
        tree: np.ndarray,
        histograms: list[np.ndarray],
        feature_share: float,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split last-level nodes with positive gain in place. Return their indices in that level and their children."""
        gains, last_bins, child_sums = map(
            np.array,
            zip(*(_find_best_splits(hist, self.min_leaf_rows) for hist in histograms)),
        )
        gains[
            rng.random(gains.shape).argsort(axis=0)
            >= math.ceil(feature_share * len(gains))
        ] = 0
        parents = np.flatnonzero(gains.max(axis=0) > 0)
        features = gains.argmax(axis=0)[parents]
        level = tree[-gains.shape[1] :]
        level["left"][parents] = len(tree) + 2 * np.arange(len(parents))
        level["feature"][parents], level["gain"][parents] = (
            features,
            gains[features, parents],
        )
        level["last_bin"][parents] = last_bins = last_bins[features, parents]
        level["threshold"][parents] = [
            self.thresholds[feature][last_bin]
            for feature, last_bin in zip(features, last_bins)
        ]
        return parents, _create_leaves(
            len(tree), child_sums[features, parents].reshape(-1, len(_SUM_FIELDS)).T
        )
