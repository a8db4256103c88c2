import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rationcast.llm import prefix_join, queries
from rationcast.llm.arrays import lengths_to_offsets
from rationcast.llm.pivot_cores import CoreRule
from rationcast.llm.prefix_join import find_near_duplicates
from rationcast.llm.prefix_tiles import (
    PrefixGroup,
    find_candidate_pairs,
    label_components,
    verify_candidate_pairs,
)
from rationcast.llm.shingle_sets import Similarity
from rationcast.operators.components import connected_components
from tests.compare import assert_same_rows
from tests.llm.samples import (
    build_corpus_df,
    document,
    lowercase_ascii,
    read_generated_rows,
    edge_case_documents,
    prose,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(rows: list[dict], similarity: Similarity) -> list[tuple]:
    width = similarity.shingle_words
    sizes = []
    postings = defaultdict(list)
    for index, words in enumerate(
        split_words(lowercase_ascii(row["text"])) for row in rows
    ):
        shingles = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        sizes.append(len(shingles))
        for shingle in shingles:
            postings[shingle].append(index)

    components = [{index} for index in range(len(rows))]
    n_links = Counter()
    for (left, right), overlap in Counter(
        pair for indices in postings.values() for pair in combinations(indices, 2)
    ).items():
        if 100 * overlap >= similarity.percent * (sizes[left] + sizes[right] - overlap):
            n_links.update((left, right))
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    component_ids = [
        min({rows[member]["doc_id"] for member in indices} - {None}, default=None)
        for indices in components
    ]
    return [
        (row["doc_id"], sizes[n], component_ids[n], n_links[n])
        for n, row in enumerate(rows)
    ]


def near_duplicate_documents() -> list[dict]:
    """Return a near-duplicate cluster around the threshold, a chain, many exact duplicates and a shared passage."""
    rng = random.Random(8)
    base_words = split_words(prose(50, 140))
    chain_words = split_words(prose(51, 400))
    texts = [
        " ".join(word if rng.random() > 0.01 else "a" for word in base_words)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    texts += [prose(52)] * 100 + [
        f"{prose(53, 90)} {prose(seed, seed % 20)}" for seed in range(60)
    ]
    rng.shuffle(texts)
    return [document(100 + n, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_tiles_find_each_similar_pair_exactly_once(percent):
    rng = random.Random(percent)
    similarity = Similarity(percent=percent)
    sets = sorted(
        {
            tuple(n for n in range(rng.choice([6, 24, 150])) if rng.random() > 0.06)
            for _ in range(150)
        }
    )
    expected = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if 100 * len({*sets[left]} & {*sets[right]})
        >= percent * len({*sets[left], *sets[right]})
    ]

    # Partition tokens into two blocks by parity, with two slices per block.
    actual = []
    for block, slices in product((0, 1), ({0}, {1}, {0, 1})):
        members = defaultdict(list)
        for set_id, tokens in enumerate(sets):
            if set_id % 2 in slices:
                members[
                    set_id % 2,
                    len(tokens),
                    tokens[: similarity.prefix_length(len(tokens))],
                ].append(set_id)
        groups = [
            PrefixGroup(
                size,
                len(set_ids) > 1,
                np.array(prefix),
                np.arange(len(prefix)),
                np.array(prefix) % 2 == block,
            )
            for (_, size, prefix), set_ids in members.items()
        ]
        candidates = find_candidate_pairs(
            groups,
            [side for side, *_ in members] if len(slices) == 2 else None,
            similarity,
        )
        edges = verify_candidate_pairs(
            list(map(np.array, sets)), list(members.values()), candidates, similarity
        )
        actual += [tuple(sorted(pair)) for pair in edges.T.tolist()]
    assert sorted(actual) == expected


@pytest.mark.parametrize("percent", [1, 50, 80, 90, 100])
def test_required_pivot_overlap_guarantees_pairwise_similarity(percent):
    similarity = Similarity(percent=percent)
    size, other_size, pivot_size = np.ogrid[1:80, 1:80, 0:80]
    overlap_sum = similarity.needed_of_pivot(
        size, pivot_size
    ) + similarity.needed_of_pivot(other_size, pivot_size)
    assert (
        overlap_sum - pivot_size >= similarity.needed_overlap(size, other_size)
    ).all()


def test_pivot_is_consensus_set_or_nearest_member():
    shingle_sets = [[0, 1, 2, 7], [0, 1, 3, 8], [1, 2, 3], [0, 2, 3, 9], [20, 21]]
    flattened = np.concatenate(shingle_sets), lengths_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    assert CoreRule(Similarity(), all_linked=True).pivot(*flattened).tolist() == [
        0,
        1,
        2,
        3,
    ]
    assert CoreRule(Similarity(), all_linked=False).pivot(*flattened).tolist() == [
        1,
        2,
        3,
    ]


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows the join assigns to tiles, first for filtering and then for verification."""
    original_tiled, counts = prefix_join._tiled, []

    def record_row_count(df):
        counts.append(original_tiled(df).count())
        return original_tiled(df)

    monkeypatch.setattr(prefix_join, "_tiled", record_row_count)
    return counts


def test_pages_sharing_boilerplate_match_boilerplate_only_page_but_not_each_other(
    spark, tile_rows
):
    boilerplate = prose(61, 104)
    pages = [
        document(n, " ".join([boilerplate, *(f"own{n}x{k}" for k in range(20))]))
        for n in range(1, 601)
    ]
    result_df = find_near_duplicates(
        build_corpus_df(spark, [document(0, boilerplate), *pages]), slice_shingles=6000
    )
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 600, 1), (0, 1, 600)]
    )
    assert max(tile_rows) < 2 * len(pages)


def test_dense_near_duplicate_cluster_skips_tiling(spark, tile_rows):
    base = split_words(prose(60, 200))
    rows = [
        document(n, " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]]))
        for n in range(3000)
    ]
    result_df = find_near_duplicates(
        build_corpus_df(spark, rows), queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert_same_rows(
        result_df.groupBy("component_id", "n_links").count(), [(0, 2999, 3000)]
    )
    assert tile_rows == [0, 0]


def test_label_components_on_small_graph():
    edges = np.array([[6, 5, 4, 1], [5, 4, 0, 3]])
    assert label_components(7, edges).tolist() == [0, 1, 2, 1, 0, 0, 0]


def test_connected_components_on_two_long_paths(spark):
    edges_df = spark.range(60).select(
        F.col("id").alias("one"), (F.col("id") + 2).alias("other")
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == [
        list(range(0, 62, 2)),
        list(range(1, 62, 2)),
    ]


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), queries.NEAR_DUPLICATE_SIMILARITY],
    ids=["five words", "three words"],
)
def test_near_duplicates_and_edge_cases_match_brute_force_across_tiles(
    spark, similarity
):
    letters = [chr(n) for n in range(97, 97 + similarity.shingle_words + 9)]
    suffix_letters = letters[10 - similarity.percent // 10 :]
    threshold_pair = [
        document(90, " ".join(letters)),
        document(91, " ".join(suffix_letters)),
    ]
    rows = near_duplicate_documents() + edge_case_documents() + threshold_pair
    expected = brute_force_components(rows, similarity)
    assert expected[-1][2:] == (90, 1)
    assert_same_rows(
        find_near_duplicates(
            build_corpus_df(spark, rows), similarity, slice_shingles=9000
        ).select(*RESULT_COLUMNS),
        expected,
    )


def test_components_are_unchanged_when_count_links_is_disabled(spark):
    rows = near_duplicate_documents() + edge_case_documents()
    result_df = find_near_duplicates(
        build_corpus_df(spark, rows), slice_shingles=3000, count_links=False
    )
    assert "n_links" not in result_df.columns
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS[:3]),
        [row[:3] for row in brute_force_components(rows, Similarity())],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(build_corpus_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_data):
    expected = brute_force_components(
        read_generated_rows(medium_data), queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert_same_rows(queries.near_copies(spark, medium_data), expected)
