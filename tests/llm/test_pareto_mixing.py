from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from rationcast.llm import queries
from rationcast.llm.pareto_mixing import MixSettings, SourceMix, assign_cyclic_weights
from rationcast.llm.tables import with_running_totals
from rationcast.sources.workspace import create_small_df
from tests.builders import settings
from tests.compare import assert_same_rows
from tests.llm.samples import (
    build_corpus_df,
    document,
    read_generated_rows,
    edge_case_documents,
    uses_python_worker,
    split_words,
)


def reference_capped_targets(rows: list[dict]) -> dict:
    """Cap each source's target at twice its size, redistributing the remaining budget until none exceeds its cap."""
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        targets = {
            source: capped.get(source, scale * weights[source]) for source in sizes
        }
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped


def group_by_source(allocations_df) -> dict:
    groups = defaultdict(list)
    for row in allocations_df.collect():
        groups[row.source].append(row)
    return groups


def build_weights_df(spark, **weights):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return create_small_df(spark, rows, "source string, weight double")


def test_query_approximates_each_target_with_fixed_size_sample(spark, medium_data):
    rows = read_generated_rows(medium_data)
    allocations_df = queries.pareto_mix(spark, medium_data)
    targets = reference_capped_targets(rows)
    assert not uses_python_worker(allocations_df)
    sizes = [(row["doc_id"], len(split_words(row["text"]))) for row in rows]
    assert_same_rows(allocations_df.select("doc_id", "size"), sizes)

    for source, group in group_by_source(allocations_df).items():
        size = sum(row.size for row in group)
        full_epochs = int(targets[source] / size)
        assert {row.source_size for row in group} == {size} and group[
            0
        ].target == pytest.approx(targets[source])
        assert all(
            row.copies in (full_epochs, min(full_epochs + 1, 2))
            and row.taken == row.copies * row.size
            for row in group
        )
        assert sum(row.copies - full_epochs for row in group) == round(
            sum(row.inclusion_probability for row in group)
        )
        assert sum(
            (full_epochs + row.inclusion_probability) * row.size for row in group
        ) == pytest.approx(targets[source])
        assert sum(row.taken for row in group) == pytest.approx(
            targets[source], rel=0.03
        )


def test_sampling_rates_match_inclusion_probabilities(spark):
    rows = [document(n, "word " * (1, 4, 16)[n % 3]) for n in range(6000)] + [
        document(-1, "word " * 900)
    ]
    mix = SourceMix(
        build_corpus_df(spark, rows),
        build_weights_df(spark, web=1.0),
        MixSettings(budget=0.5),
    )
    rates_df = (
        mix.allocations()
        .groupBy("size")
        .agg(F.avg("copies"), F.avg("inclusion_probability"))
        .orderBy("size")
    )
    _, sampling_rates, probabilities = zip(*rates_df.collect())
    assert probabilities == pytest.approx(
        [probabilities[0], 2 * probabilities[0], 4 * probabilities[0], 1]
    )
    assert sampling_rates == pytest.approx(probabilities, abs=0.03)


def test_allocates_all_edge_case_rows_deterministically(spark):
    rows = edge_case_documents() + [
        document(100 + n, "word " * (400 + n), source="web") for n in range(150)
    ]

    def build_mix(documents_df):
        return SourceMix(documents_df, assign_cyclic_weights(documents_df, (3, 1, 2)))

    mix = build_mix(build_corpus_df(spark, rows))
    targets = reference_capped_targets(rows)
    expected = [
        (row["doc_id"], len(split_words(row["text"])), targets[row["source"]])
        for row in rows
    ]
    assert_same_rows(mix.allocations().select("doc_id", "size", "target"), expected)
    assert_same_rows(
        build_mix(build_corpus_df(spark, rows[::-1]).repartition(3)).allocations(),
        mix.allocations(),
    )

    sampled_df = mix.documents()
    assert sampled_df.columns == build_corpus_df(spark, []).columns
    expected_copies = [
        (row.doc_id, "my copies")
        for row in mix.allocations().collect()
        for _ in range(row.copies)
    ]
    assert_same_rows(sampled_df.select("doc_id", "copies"), expected_copies)


def test_source_without_positive_weight_gets_no_allocation_despite_unused_budget(spark):
    rows = [
        document(n, "a b c", source)
        for n, source in enumerate(["web", "zero", "negative", "unlisted"])
    ]
    mix = SourceMix(
        build_corpus_df(spark, rows),
        build_weights_df(spark, web=0.3, zero=0.0, negative=-1.0, absent=5.0),
    )
    assert_same_rows(
        mix.allocations().filter("target > 0 OR taken > 0").select("source", "taken"),
        [("web", 6)],
    )


def test_empty_input_returns_empty_mix(spark):
    mix = SourceMix(
        build_corpus_df(spark, []),
        assign_cyclic_weights(build_corpus_df(spark, []), (1,)),
    )
    assert mix.allocations().isEmpty() and mix.documents().isEmpty()


def test_running_totals_carry_across_range_partitions_of_large_group(spark):
    df = spark.range(900).select(
        F.when(F.col("id") % 9 == 0, "small").alias("key"), "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_totals(
            df, [F.desc("id")], {"total": F.col("id")}, per=["key"]
        ).select("id", "total")
        groups = (
            [n for n in reversed(range(900)) if (n % 9 == 0) == is_small]
            for is_small in (True, False)
        )
        assert_same_rows(
            totals_df, [pair for ids in groups for pair in zip(ids, accumulate(ids))]
        )
