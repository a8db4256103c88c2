"""Resolve large near-duplicate clusters with one comparison per member instead of one per pair.

For any set P, sets A and B share at least `|A & P| + |B & P| - |P|` shingles. Sets that overlap enough with a
*pivot* P are therefore pairwise linked. They form a *core*, whose links can be counted without enumerating pairs.
If only connected components are needed, a core can be larger: the pivot is one of the sets, and the core contains
every set linked to it.

The result is correct for any pivot, because pairs that are not in the same core are still compared. A good pivot
leaves few such pairs, so it is computed from a small sample of the cluster's members.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rationcast.llm.arrays import sums
from rationcast.llm.shingle_sets import ShingleOrder, Similarity
from rationcast.llm.tasks import Batches, map_batches, iter_text_blocks
from rationcast.operators.joins import join_lookup

# Maximum members sampled per pivot. Fewer are sampled if they would far exceed the shingle budget.
_PIVOT_SAMPLE_SIZE = 31
_PIVOT_SAMPLE_SHINGLES = 1 << 17


@dataclass(frozen=True)
class CoreRule:
    """Pivot selection and core membership rule. Members are pairwise linked if `all_linked`, else only connected."""

    similarity: Similarity
    all_linked: bool

    def pivot(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the tokens in a majority of the sampled sets if `all_linked`, else the most representative set."""
        unique_tokens, inverse, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        vote_margins = 2 * counts - (len(offsets) - 1)
        if self.all_linked:
            return unique_tokens[vote_margins > 0]
        best_idx = sums(vote_margins[inverse], offsets).argmax()
        return tokens[offsets[best_idx] : offsets[best_idx + 1]]

    def admits(self, tokens: np.ndarray, pivot: np.ndarray) -> bool:
        """Return whether a set belongs to the pivot's core."""
        overlap = len(np.intersect1d(tokens, pivot, assume_unique=True))
        min_overlap = (
            self.similarity.needed_of_pivot
            if self.all_linked
            else self.similarity.needed_overlap
        )
        return overlap >= min_overlap(len(tokens), len(pivot))


def _compute_pivots(rule: CoreRule, batches: Batches) -> Iterator[pa.RecordBatch]:
    order = ShingleOrder(rule.similarity.shingle_words)
    for batch in batches:
        for row_idx, sample_texts in enumerate(batch["voters"]):
            pivot = rule.pivot(*order.sets(sample_texts.values))
            yield pa.record_batch(
                {"cluster": batch["cluster"][row_idx : row_idx + 1], "pivot": [pivot]}
            )


def _filter_core_members(rule: CoreRule, batches: Batches) -> Iterator[pa.RecordBatch]:
    order = ShingleOrder(rule.similarity.shingle_words)
    for block in iter_text_blocks(batches):
        tokens, offsets = order.sets(block["text"])
        pivots = (pivot.values.to_numpy() for pivot in block["pivot"])
        core_members = block.filter(
            pa.array(map(rule.admits, np.split(tokens, offsets[1:-1]), pivots))
        )
        yield pa.record_batch(
            {"set_key": core_members["set_key"], "core": core_members["cluster"]}
        )


def find_cores(members: DataFrame, rule: CoreRule) -> DataFrame:
    """Return `set_key` and `core` for the `members` (`set_key`, `cluster`, `n_shingles`, `text`) that are in a core.

    Each cluster has at most one core, identified by the cluster id. Each task forwards only its small local sample,
    and the comparisons with the pivot are distributed across tasks, however large the cluster is.
    """
    row_number = F.row_number().over(Window.partitionBy("cluster").orderBy("set_key"))
    sample = members.withColumn("place", row_number).filter(
        F.col("place") <= _PIVOT_SAMPLE_SIZE
    )
    sample = sample.filter(
        (F.col("place") - 1) * F.col("n_shingles") < _PIVOT_SAMPLE_SHINGLES
    )
    cluster_samples = sample.groupBy("cluster").agg(
        F.sort_array(F.collect_list("text")).alias("voters")
    )
    pivots = map_batches(
        cluster_samples,
        partial(_compute_pivots, rule),
        "cluster long, pivot array<long>",
    )

    # Sets much smaller than the pivot cannot be in its core, so drop them to avoid sending the pivot with their rows.
    candidates = join_lookup(members, pivots, ["cluster"], "inner")
    candidates = candidates.filter(
        100 * F.col("n_shingles")
        >= rule.similarity.percent * F.size("pivot").cast("long")
    )
    return map_batches(
        candidates, partial(_filter_core_members, rule), "set_key binary, core long"
    )


def build_core_forests(sets: DataFrame) -> DataFrame:
    """Return an edge from each core member (`one`) to its core's minimum key (`other`), with intra-core `n_links`."""
    members = sets.filter(F.col("core").isNotNull())
    cores = members.groupBy("core").agg(
        F.min("set_key").alias("other"), F.sum("copies").alias("documents")
    )
    return join_lookup(members, cores, ["core"], "inner").select(
        F.col("set_key").alias("one"),
        "other",
        (F.col("documents") - F.col("copies")).alias("n_links"),
    )
