"""An exact Jaccard self-join on word shingles by grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

1. Deduplicate documents into distinct shingle *sets*. Sets with the same size and prefix form a *group*.
2. Build an inverted index of the group prefixes. A token shared by two or more sets is assigned to the *block* of its
   lowest group id, so near-duplicates, which share many tokens, are colocated in a few blocks.
3. In a large block, sets that are provably linked to each other form a *core* (see `pivot_cores`) and are then paired
   only with sets outside it. The same applies to a block's *fringe*: groups whose tokens in that block occur too late
   in their prefixes for them to link to each other, such as pages with the same boilerplate.
4. Split each block into *tiles* of bounded size, and filter each tile's group pairs by size and by the position of
   the first common token. Only the block that owns that token processes a pair, which prevents double counting.
5. Expand the remaining candidate groups into their sets, then fetch their texts and tile them again to compute the
   exact shingle overlap.
6. Tiles and cores emit a spanning forest and a link count per set, never the pairs. Spark merges the forests.
"""

from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.llm import prefix_tasks as tasks
from rationcast.llm.pivot_cores import CoreRule, build_core_forests, find_cores
from rationcast.llm.prefix_tasks import GROUP_COLUMNS
from rationcast.llm.shingle_sets import Similarity
from rationcast.llm.tables import (
    deduplicate_rows,
    document_text,
    select_rows_by_key,
    eager_shuffle_cleanup,
    row_key,
)
from rationcast.llm.tasks import map_batches
from rationcast.operators.components import connected_components
from rationcast.operators.joins import join_lookup
from rationcast.sources.workspace import scratch_table, store

# Approximate number of shingles per slice. A tile compares two slices of a block.
SLICE_SHINGLES = 1 << 18

# Fixed cost added to each member's shingle count. Bounds the number of members, and therefore pairs, per tile.
_MEMBER_OVERHEAD_SHINGLES = 512

# Maximum number of frequent shingles to broadcast. Any order gives the same result, so this only affects performance.
_MAX_FREQUENT_SHINGLES = 500_000


def _find_frequent_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build the token frequency table for `ShingleOrder` from all texts."""
    partial_counts = map_batches(
        texts.select("text"),
        partial(tasks.count_recurrences, shingle_words),
        tasks.TOKEN_FREQUENCY_SCHEMA,
    )
    with scratch_table(
        partial_counts.groupBy("token").agg(F.sum("repeats").alias("repeats"))
    ) as frequencies:
        bucket = F.floor(F.log2("repeats"))
        histogram = sorted(frequencies.groupBy(bucket).count().collect(), reverse=True)
        n_buckets = np.searchsorted(
            np.cumsum([count for _, count in histogram]),
            _MAX_FREQUENT_SHINGLES,
            side="right",
        )
        frequent = (
            frequencies.filter(bucket.isin([b for b, _ in histogram[:n_buckets]]))
            .toArrow()
            .sort_by("token")
        )
    return np.array([column.to_numpy() for column in frequent.columns], np.int64)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per set, with its row count (`copies`) and minimum row key (`first`). Null ids sort last."""
    min_key = F.min(
        F.struct(F.col("row_key.doc_id").isNull().alias("is_nameless"), "row_key")
    )
    return sketches.groupBy("set_key", "group", "n_shingles").agg(
        F.count("*").alias("copies"), min_key.alias("first")
    )


def _find_shared_prefix_groups(sketches: DataFrame) -> DataFrame:
    """Return the groups that have `shared` prefix tokens, with each token's prefix `position` and owning `block`."""
    set_hash = F.xxhash64("set_key")
    groups = sketches.groupBy("group", "n_shingles", "short_prefix", "prefix")
    groups = groups.agg((F.min(set_hash) < F.max(set_hash)).alias("is_mixed"))
    postings = groups.select(
        *GROUP_COLUMNS,
        "short_prefix",
        F.posexplode("prefix").alias("position", "token"),
    )

    has_multiple_sets = (F.min("group") < F.max("group")) | F.max("is_mixed")
    is_shared = has_multiple_sets & F.max(F.col("position") < F.col("short_prefix"))
    tokens = postings.groupBy("token").agg(
        F.min("group").alias("block"), is_shared.alias("is_shared")
    )
    shared_postings = join_lookup(
        postings,
        tokens.filter("is_shared").select("token", "block"),
        ["token"],
        "inner",
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("token", "position", "block")))
    return shared_postings.groupBy(*GROUP_COLUMNS, "short_prefix").agg(
        sorted_tokens.alias("shared")
    )


def _load(n_shingles: Column, slice_shingles: int) -> Column:
    """Return a member's load on a slice: its shingle count plus a fixed overhead, capped at the slice size."""
    return F.least(n_shingles + _MEMBER_OVERHEAD_SHINGLES, F.lit(slice_shingles))


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Return one row per group and `block`, with `is_fringe` set if the block owns no token in its short prefix."""
    short_prefix_tokens = F.filter(
        "shared", lambda token: token["position"] < F.col("short_prefix")
    )
    inner_blocks = F.array_distinct(short_prefix_tokens["block"])
    all_blocks = F.array_distinct("shared.block")
    blocks = groups.select(
        "group",
        F.size("shared").alias("n_shared"),
        inner_blocks.alias("inner"),
        all_blocks.alias("block"),
    )
    members = blocks.withColumn("block", F.explode("block"))
    return members.withColumn(
        "is_fringe", ~F.array_contains("inner", F.col("block"))
    ).drop("inner")


def _assign_clusters(
    sets: DataFrame, groups: DataFrame, slice_shingles: int
) -> DataFrame:
    """Return the sets in blocks larger than one slice, using each set's largest block as its `cluster`."""
    members = sets.join(_assign_blocks(groups), "group")
    blocks = members.groupBy("block").agg(
        F.sum(_load(F.col("n_shingles"), slice_shingles)).alias("load")
    )
    members = join_lookup(
        members, blocks.filter(F.col("load") > slice_shingles), ["block"], "inner"
    )
    largest_block = F.max(F.struct("load", "block"))["block"]
    return members.groupBy("set_key", "n_shingles", "first.row_key").agg(
        largest_block.alias("cluster")
    )


def _join_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Join members to their texts, keeping one row per set. The corpus is not shuffled if `members` is small."""
    row_number = F.row_number().over(Window.partitionBy("set_key").orderBy("cluster"))
    return (
        texts.join(members, "row_key")
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place", "row_key")
    )


def _assign_slices(
    members: DataFrame, key: str, n_shingles: Column, slice_shingles: int
) -> DataFrame:
    """Return the assignments (`seats`) per `key`: its slice in each block and the range of slices to compare it with.

    A block's largest core occupies the first slices and its fringe the last. Neither needs comparing with itself.
    """
    load = _load(n_shingles, slice_shingles)
    fringe_load = F.when(F.col("is_fringe"), load).otherwise(0)
    loads = members.groupBy("block", "core").agg(
        F.sum(load).alias("load"), F.sum(fringe_load).alias("fringe")
    )
    largest_core = F.max(
        F.when(F.col("core").isNotNull(), F.struct("load", "core", "fringe"))
    )
    core_total = F.zeroifnull(largest_core["load"])
    fringe_total = F.sum("fringe") - F.zeroifnull(largest_core["fringe"])
    n_core, n_open, n_fringe = (
        F.ceil(total / slice_shingles)
        for total in (
            core_total,
            F.sum("load") - core_total - fringe_total,
            fringe_total,
        )
    )
    blocks = loads.groupBy("block").agg(
        largest_core["core"].alias("main_core"),
        n_core.alias("core_end"),
        (n_core + n_open).alias("open_end"),
        (n_core + n_open + n_fringe).alias("end"),
    )

    def assign_slice(
        slice_range: tuple[Column, Column], partner_range: tuple[Column, Column]
    ) -> Column:
        slice_id = slice_range[0] + F.pmod(
            F.xxhash64(key), slice_range[1] - slice_range[0]
        )
        return F.struct(
            "block",
            slice_id.alias("slice"),
            partner_range[0].alias("meets_from"),
            partner_range[1].alias("meets_end"),
        )

    start = F.lit(0).cast("long")
    core_end = F.col("core_end")
    open_end = F.col("open_end")
    end = F.col("end")
    assignment = (
        F.when(
            F.col("core") == F.col("main_core"),
            assign_slice(slice_range=(start, core_end), partner_range=(core_end, end)),
        )
        .when(
            F.col("is_fringe"),
            assign_slice(slice_range=(open_end, end), partner_range=(start, open_end)),
        )
        .otherwise(
            assign_slice(slice_range=(core_end, open_end), partner_range=(start, end))
        )
    )
    assigned = join_lookup(members, blocks, ["block"], "inner").select(
        key, assignment.alias("seat")
    )
    assigned = assigned.filter(F.col("seat.meets_from") < F.col("seat.meets_end"))
    return assigned.groupBy(key).agg(F.collect_list("seat").alias("seats"))


def _tiled(seated: DataFrame) -> DataFrame:
    """Replicate each row to every tile of its assigned slices, then repartition and sort by block and tile."""
    partner_slice = F.explode(F.sequence("meets_from", F.col("meets_end") - 1))
    df = (
        seated.select("*", F.inline("seats"))
        .withColumn("partner", partner_slice)
        .drop("seats", "meets_from", "meets_end")
    )
    low = F.least("slice", "partner")
    high = F.greatest("slice", "partner")
    df = df.withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
    return df.repartition("block", "tile").sortWithinPartitions("block", "tile")


def _find_candidate_groups(
    sets: DataFrame, groups: DataFrame, similarity: Similarity, slice_shingles: int
) -> DataFrame:
    """Return the `_assign_blocks` rows that have a candidate pair in their block.

    A group belongs to a core only if all its sets do.
    """
    has_one_core = (F.count("core") == F.count("*")) & (F.min("core") == F.max("core"))
    cores = (
        sets.groupBy("group")
        .agg(F.when(has_one_core, F.min("core")).alias("core"))
        .dropna()
    )
    members = _assign_blocks(groups)
    assignments = _assign_slices(
        members.join(cores, "group", "left"), "group", F.col("n_shared"), slice_shingles
    )
    tiles = _tiled(groups.join(assignments, "group"))
    candidate_groups = map_batches(
        tiles, partial(tasks.filter_tiles, similarity), tasks.CANDIDATE_GROUP_SCHEMA
    )
    return members.join(candidate_groups.distinct(), ["group", "block"])


def _assign_texts_to_tiles(
    documents: DataFrame,
    sets: DataFrame,
    groups: DataFrame,
    candidate_groups: DataFrame,
    slice_shingles: int,
) -> DataFrame:
    """Fetch one text per set in the candidate groups and distribute the texts across tiles."""
    assignments = _assign_slices(
        sets.join(candidate_groups, "group"),
        "set_key",
        F.col("n_shingles"),
        slice_shingles,
    )
    candidate_sets = sets.join(groups, ["group", "n_shingles"]).join(
        assignments, "set_key"
    )
    candidate_sets = candidate_sets.withColumn("row_key", F.col("first.row_key"))
    texts = (
        deduplicate_rows(documents.select("doc_id", "text"))
        .select("row_key", "row.text")
        .join(candidate_sets, "row_key")
    )
    columns = (*GROUP_COLUMNS, "shared", "seats", "set_key", "copies", "core")
    return _tiled(texts.select(*columns, document_text().alias("text")))


def _build_document_results(
    sketches: DataFrame, sets: DataFrame, forests: DataFrame
) -> DataFrame:
    link_counts = forests.groupBy(F.col("one").alias("set_key")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(forests).withColumnRenamed("node", "set_key")
    linked = store(
        sets.select("set_key", "first")
        .join(components, "set_key")
        .join(link_counts, "set_key"),
        "linked-sets",
    )
    canonical_keys = linked.groupBy("component").agg(F.min("first").alias("head"))
    sets = sets.join(
        join_lookup(linked, canonical_keys, ["component"]).select(
            "set_key", "head", "n_links"
        ),
        "set_key",
        "left",
    )
    sets = sets.select(
        "set_key",
        F.coalesce("head.row_key", "first.row_key").alias("head"),
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
    )
    canonical_key = F.coalesce("head", "row_key")
    return join_lookup(sketches, sets, ["set_key"]).select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (canonical_key == F.col("row_key")).alias("is_head"),
        "row_key",
    )


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    slice_shingles: int = SLICE_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link all document pairs whose shingle sets meet the similarity threshold, and find the connected components.

    Words are split on ASCII whitespace and are case-insensitive for A-Z. A text shorter than the shingle width yields
    a single shingle of all its words. Shingles are compared by length and a 52-bit hash.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its component), `n_links`
    (the number of other rows it links to; only with `count_links`), `is_head` (whether it supplies the component id)
    and `row_key`. Exact duplicates are compared as a single document, and close members of a large cluster need one
    comparison each. Less similar members are compared with all the others, across many tasks; disabling `count_links`
    reduces their number.

    Null or blank texts have no shingles and no links. The threshold is inclusive. A component id is null only if the
    component has no non-null id, and duplicate rows link to each other. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = documents.select(row_key().alias("row_key"), document_text().alias("text"))
    frequencies = documents.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, similarity.shingle_words)
    )
    with eager_shuffle_cleanup(documents.sparkSession), ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(df))

        sketches = materialize(
            map_batches(
                texts,
                partial(tasks.sketch_texts, frequencies, similarity),
                tasks.SKETCH_SCHEMA,
            )
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        sets, groups = materialize(_deduplicate_sets(non_empty)), materialize(
            _find_shared_prefix_groups(non_empty)
        )
        with scratch_table(
            _join_member_texts(
                texts, materialize(_assign_clusters(sets, groups, slice_shingles))
            )
        ) as members:
            sets = materialize(
                sets.join(
                    find_cores(members, CoreRule(similarity, count_links)),
                    "set_key",
                    "left",
                )
            )

        candidate_groups = materialize(
            _find_candidate_groups(sets, groups, similarity, slice_shingles)
        )
        tiles = _assign_texts_to_tiles(
            documents, sets, groups, candidate_groups, slice_shingles
        )
        forests = map_batches(
            tiles,
            partial(tasks.verify_tiles, frequencies, similarity),
            tasks.FOREST_SCHEMA,
        )
        results = _build_document_results(
            sketches, sets, materialize(forests.unionByName(build_core_forests(sets)))
        )
        return store(results if count_links else results.drop("n_links"), "near-copies")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns."""
    return select_rows_by_key(
        documents,
        find_near_duplicates(documents, similarity, count_links=False).filter(
            "is_head"
        ),
    )
