"""The low-quality texts in this module are deliberately corrupted test data."""

import random
from collections import Counter

from rationcast.llm import queries
from rationcast.llm.adaptive_rules import (
    METRIC_COLUMNS,
    AdaptiveRules,
    evaluate_quality_rules,
    fit_thresholds,
    compute_text_metrics,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    build_corpus_df,
    document,
    read_generated_rows,
    edge_case_documents,
    prose,
    uses_python_worker,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measured_plainly(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeats = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeats > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_metrics_match_reference_for_edge_cases_and_repetitive_text(spark):
    rng = random.Random(6)
    repeated = "a b c d e f g h i " * 2
    texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "<b>\r\n", " \n"], [9, 4, 2, 1, 1], k=n)
        )
        for n in range(200)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        repeated + prose(1, 42),
        repeated + prose(1, 41),
        prose(1, 19),
        prose(1, 20),
    ]
    rows = edge_case_documents() + [
        document(100 + n, text) for n, text in enumerate(texts)
    ]
    result_df = evaluate_quality_rules(build_corpus_df(spark, rows))
    assert_same_rows(result_df.select(*BASE_COLUMNS), map(measured_plainly, rows))
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_ngrams_differing_in_any_word_are_not_counted_as_repeats(spark):
    ngram = "a b c d e f g h"
    variants = [ngram.replace(word, "x") for word in ngram.split()] + [
        "a bc d d e f g h",
        ngram,
    ]
    rows = [document(n, f"{ngram} y {variant}") for n, variant in enumerate(variants)]
    repeats_df = compute_text_metrics(build_corpus_df(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert_same_rows(
        repeats_df,
        [(n, 16 if variant == ngram else 0) for n, variant in enumerate(variants)],
    )


def test_same_text_is_rejected_in_prose_groups_and_kept_in_table_groups(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace(" ", "| ")

    rows = [document(100 + n, prose(n), "web") for n in range(400)]
    rows += [document(600 + n, make_table_text(n), None) for n in range(60)]
    rows += [document(700 + n, make_table_text(n), "web", "xx") for n in range(60)]
    group_keys = [
        ("web", "en"),
        (None, "en"),
        ("rare", "en"),
        ("rare", "xx"),
        ("rare", None),
    ]
    rows += [
        document(n, make_table_text(0), *group_key)
        for n, group_key in enumerate(group_keys)
    ]

    result_df = evaluate_quality_rules(build_corpus_df(spark, rows))
    failed, passed = (False, ["symbols"]), (True, [])
    assert_same_rows(
        result_df.filter("doc_id < 100 OR NOT kept").select(
            "doc_id", "scope", "kept", "broken_rules"
        ),
        [
            (0, "source", *failed),
            (1, "source", *passed),
            (2, "lang", *failed),
            (3, "lang", *passed),
            (4, "corpus", *failed),
        ],
    )


def test_each_rule_rejects_its_target_defect(spark):
    bad_text_by_rule = {
        "word_length": prose(1, 90)
        .replace("a ", "a")
        .replace("e ", "e")
        .replace("i ", "i"),
        "symbols": prose(2).replace(" ", "# "),
        "duplicate_lines": "\nmenu\n".join(prose(seed, 3) for seed in range(20)),
        "repeated_words": f"{prose(3, 100)} {prose(4, 500)} {prose(3, 100)}",
        "shouting": prose(5).upper(),
        "echoed_words": " ".join(
            word for word in split_words(prose(6, 20)) for _ in range(3)
        ),
    }
    rows = [
        document(n, text)
        for n, text in enumerate([*bad_text_by_rule.values(), *map(prose, range(100))])
    ]
    rejected_df = (
        evaluate_quality_rules(build_corpus_df(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "base_failed", "broken_rules")
    )
    assert_same_rows(
        rejected_df, [(n, False, [rule]) for n, rule in enumerate(bad_text_by_rule)]
    )


def test_sketches_merged_across_partitions_approximate_group_quartiles(spark):
    zero_metrics = [
        f"0 AS {name}"
        for name in METRIC_COLUMNS
        if name not in ("n_words", "word_chars")
    ]
    metrics_df = spark.range(0, 100_000, 1, 16).selectExpr(
        "'en' AS lang",
        "'web' AS source",
        "false AS base_failed",
        "1 AS n_words",
        "id AS word_chars",
        *zero_metrics,
    )
    for group in fit_thresholds(metrics_df, AdaptiveRules(fence=0)).collect():
        low, high = group.limits.word_length
        assert abs(low - 25_000) <= 50 and abs(high - 75_000) <= 50


def test_zero_iqr_threshold_widens_for_typical_tail_but_not_outliers(spark):
    symbol_counts = {
        "plain": [0] * 100,
        "forum": [0] * 82 + [6] * 18,
        "spam": [0] * 78 + [40] * 22,
    }
    rows = [
        (source, count) for source, counts in symbol_counts.items() for count in counts
    ]
    zero_metrics = [
        f"0 AS {name}"
        for name in METRIC_COLUMNS
        if name not in ("n_words", "n_symbols")
    ]
    metrics_df = spark.createDataFrame(rows, "source string, n_symbols long")
    metrics_df = metrics_df.selectExpr(
        "*", "'en' AS lang", "false AS base_failed", "100 AS n_words", *zero_metrics
    )
    thresholds_df = (
        fit_thresholds(metrics_df)
        .filter("scope = 'source'")
        .selectExpr("source", "round(limits.symbols.high, 6)")
    )
    assert_same_rows(thresholds_df, [("plain", 0.09), ("forum", 0.18), ("spam", 0.09)])


def test_handles_empty_input_and_all_rows_failing_base_rules(spark):
    assert evaluate_quality_rules(build_corpus_df(spark, [])).isEmpty()
    assert_same_rows(
        evaluate_quality_rules(build_corpus_df(spark, [document(1, "short")])).select(
            "kept"
        ),
        [(False,)],
    )
    assert not uses_python_worker(
        compute_text_metrics(
            build_corpus_df(spark, edge_case_documents()).repartition(2)
        )
    )


def test_query_matches_reference_metrics_and_labels(spark, medium_data):
    result_df = queries.quality_verdicts(spark, medium_data)
    assert_same_rows(
        result_df.select(*BASE_COLUMNS),
        map(measured_plainly, read_generated_rows(medium_data)),
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_generated_rows(medium_data, "labels")
    }
    confusion = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in result_df.filter("NOT base_failed").collect()
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )
