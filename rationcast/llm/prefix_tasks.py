"""Executor-side batch functions for the grouped prefix join. `prefix_join` partitions their input."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast

from rationcast.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from rationcast.llm.prefix_tiles import (
    PrefixGroup,
    find_candidate_pairs,
    label_components,
    verify_candidate_pairs,
)
from rationcast.llm.shingle_sets import ShingleOrder, Similarity
from rationcast.llm.tasks import Batches, iter_text_blocks

# Shingles that repeat within a text block of this size sort last. The size only affects performance.
_FREQUENCY_BLOCK_BYTES = 4 << 20

TOKEN_FREQUENCY_SCHEMA = "token long, repeats long"
SKETCH_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, n_shingles long, set_key binary, group long, "
    "prefix array<long>, short_prefix long"
)
CANDIDATE_GROUP_SCHEMA = "group long, block long"
FOREST_SCHEMA = "one binary, other binary, n_links long"

GROUP_COLUMNS = ("group", "n_shingles", "is_mixed")

_NO_CORE = -1


class _Tile(NamedTuple):
    block: int
    number: int
    is_two_sided: bool


class _TileGroup(NamedTuple):
    """A prefix group assigned to one side of a tile."""

    tile: _Tile
    side: int
    group_id: int
    group: PrefixGroup


class _TileShingleSet(NamedTuple):
    key: bytes
    copies: int
    core: int
    tokens: np.ndarray
    seat: _TileGroup


def count_recurrences(shingle_words: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield `TOKEN_FREQUENCY_SCHEMA` batches: each repeated shingle's document frequency per chunk, minus one."""
    order = ShingleOrder(shingle_words)
    for chunk in iter_text_blocks(batches, _FREQUENCY_BLOCK_BYTES):
        tokens = np.sort(
            np.concatenate(
                [order.sets(block["text"])[0] for block in iter_text_blocks([chunk])]
            )
        )
        offsets = run_offsets(tokens)
        repeats = np.diff(offsets) - 1
        yield pa.record_batch(
            {
                "token": tokens[offsets[:-1][repeats > 0]],
                "repeats": repeats[repeats > 0],
            }
        )


def sketch_texts(
    recurring: Broadcast, similarity: Similarity, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield `SKETCH_SCHEMA` batches: each text's shingle count, prefix, and hash keys for its set and group."""
    order = ShingleOrder(similarity.shingle_words, recurring.value)
    for block in iter_text_blocks(batches):
        tokens, offsets = order.sets(block["text"])
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(similarity.prefix_length(sizes), sizes)
        sets = [tokens[start:end] for start, end in pairwise(offsets.tolist())]
        group_ids = [
            xxhash.xxh3_64_intdigest(s[:n], seed=len(s)) >> 1
            for s, n in zip(sets, prefix_lengths.tolist())
        ]
        yield pa.record_batch(
            {
                "row_key": block["row_key"],
                "n_shingles": sizes,
                "set_key": list(map(xxhash.xxh3_128_digest, sets)),
                "group": group_ids,
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths),
                    tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                ),
                "short_prefix": similarity.short_prefix_length(sizes),
            }
        )


def _iter_tile_groups(batch: pa.RecordBatch) -> Iterator[_TileGroup]:
    tokens, positions, blocks = (
        field.to_numpy() for field in batch["shared"].values.flatten()
    )
    spans = (
        slice(*bounds)
        for bounds in pairwise(batch["shared"].offsets.to_numpy().tolist())
    )
    columns = (
        batch[name].to_pylist()
        for name in ("block", "tile", "slice", "partner", *GROUP_COLUMNS)
    )
    for span, block, tile_id, side, other_side, group_id, size, is_mixed in zip(
        spans, *columns
    ):
        group = PrefixGroup(
            size, is_mixed, tokens[span], positions[span], blocks[span] == block
        )
        yield _TileGroup(
            _Tile(block, tile_id, side != other_side), side, group_id, group
        )


def _to_record_batches(
    rows: Iterable[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 10_000):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), list(column_names))


def _find_tile_candidates(
    tile: _Tile, tile_groups: list[_TileGroup], similarity: Similarity
) -> Iterator[tuple]:
    sides = (
        [tile_group.side for tile_group in tile_groups] if tile.is_two_sided else None
    )
    pairs = find_candidate_pairs(
        [tile_group.group for tile_group in tile_groups], sides, similarity
    )
    return (
        (tile_groups[idx].group_id, tile.block)
        for idx in np.flatnonzero(np.bincount(pairs.ravel()))
    )


def filter_tiles(similarity: Similarity, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield `CANDIDATE_GROUP_SCHEMA` batches of the groups that have a candidate pair in their tile.

    Input rows must be sorted by tile.
    """
    tiles = groupby(
        chain.from_iterable(map(_iter_tile_groups, batches)),
        lambda tile_group: tile_group.tile,
    )
    rows = (
        row
        for tile, tile_groups in tiles
        for row in _find_tile_candidates(tile, list(tile_groups), similarity)
    )
    return _to_record_batches(rows, "group", "block")


def _iter_tile_sets(order: ShingleOrder, batches: Batches) -> Iterator[_TileShingleSet]:
    for batch in iter_text_blocks(batches):
        tokens, offsets = order.sets(batch["text"])
        keys = batch["set_key"].to_pylist()
        doc_counts = batch["copies"].to_pylist()
        cores = batch["core"].fill_null(_NO_CORE).to_pylist()
        yield from map(
            _TileShingleSet,
            keys,
            doc_counts,
            cores,
            np.split(tokens, offsets[1:-1]),
            _iter_tile_groups(batch),
        )


def _build_tile_forest(
    tile: _Tile, sets: Iterable[_TileShingleSet], similarity: Similarity
) -> Iterator[tuple]:
    sets = sorted(sets, key=lambda s: s.key)
    members = defaultdict(list)
    for idx, s in enumerate(sets):
        members[s.seat.side, s.seat.group_id].append(idx)
    sides = [side for side, _ in members] if tile.is_two_sided else None
    candidates = find_candidate_pairs(
        [sets[indices[0]].seat.group for indices in members.values()], sides, similarity
    )

    links = verify_candidate_pairs(
        [s.tokens for s in sets], list(members.values()), candidates, similarity
    )
    cores = np.array([s.core for s in sets])[links]
    links = links[:, (cores[0] != cores[1]) | (cores[0] == _NO_CORE)]
    roots = label_components(len(sets), links)
    n_links = np.zeros(len(sets), np.int64)
    np.add.at(
        n_links, links.ravel(), np.array([s.copies for s in sets])[links[::-1].ravel()]
    )
    return (
        (sets[idx].key, sets[roots[idx]].key, n_links[idx])
        for idx in np.flatnonzero(n_links)
    )


def verify_tiles(
    recurring: Broadcast, similarity: Similarity, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs and yield `FOREST_SCHEMA` batches.

    Each row holds a linked set, the minimum set key of its component within the tile, and its link count excluding
    intra-core links.
    """
    sets = _iter_tile_sets(
        ShingleOrder(similarity.shingle_words, recurring.value), batches
    )
    tiles = groupby(sets, lambda s: s.seat.tile)
    rows = (
        row
        for tile, members in tiles
        for row in _build_tile_forest(tile, members, similarity)
    )
    return _to_record_batches(rows, "one", "other", "n_links")
