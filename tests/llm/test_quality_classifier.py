"""The low-quality texts in this module are deliberately corrupted test data."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rationcast.llm import quality_classifier, queries
from rationcast.llm.boosted_trees import TreeSettings, fit_trees
from rationcast.llm.quality_classifier import QualityClassifier
from rationcast.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from rationcast.sources.workspace import create_small_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    build_corpus_df,
    document,
    read_generated_rows,
    edge_case_documents,
    prose,
)


def build_labels_df(spark, pairs):
    rows = [
        {"doc_id": doc_id, "quality": quality, "label": "mine"}
        for doc_id, quality in pairs
    ]
    return create_small_df(spark, rows, "doc_id long, quality int, label string")


def labelled_rows() -> list[dict]:
    """Return documents with normal prose for even IDs and uppercase text for odd IDs."""
    return [
        document(n, prose(n).upper() if n % 2 else prose(n)) for n in range(100, 200)
    ]


def test_text_statistics_match_hand_computed_values():
    matrix = compute_text_statistics(
        pa.array(["", "Go go 42 #é.\n \nGo go 42 #é.\nend", "end", " \n"])
    )
    expected = {
        "n_bytes": 33,
        "n_words": 9,
        "n_lines": 3,
        "upper_share": 2 / 33,
        "digit_share": 4 / 33,
        "punctuation_share": 2 / 33,
        "symbol_share": 2 / 33,
        "non_ascii_share": 4 / 33,
        "mean_word_bytes": 23 / 9,
        "word_bytes_deviation": np.std([2, 2, 2, 4, 2, 2, 2, 4, 3]),
        "short_word_share": 7 / 9,
        "letter_word_share": 5 / 9,
        "sentence_end_share": 2 / 9,
        "distinct_word_share": 4 / 9,
        "word_entropy": -sum(n / 9 * math.log2(n / 9) for n in (4, 2, 2, 1)),
        "stutter_share": 2 / 9,
        "distinct_trigram_share": 5 / 7,
        "words_per_line": 3,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert dict(zip(STATISTIC_NAMES, matrix[1].tolist())) == pytest.approx(expected)
    assert not matrix[0].any() and not compute_text_statistics(pa.array([""])).any()
    assert (matrix[2] == compute_text_statistics(pa.array(["end"]))[0]).all()


def test_distinct_word_share_is_stable_across_text_lengths():
    ratios = compute_text_statistics(pa.array([prose(1, 200), prose(1, 50_000)]))[
        :, STATISTIC_NAMES.index("distinct_word_share")
    ]
    assert ratios[1] == pytest.approx(ratios[0], abs=0.05)


def test_trees_learn_interaction_and_vectorized_traversal_matches_reference():
    rows = np.random.default_rng(0).random((3000, 4), np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    model = fit_trees(rows[:2000], labels[:2000], TreeSettings(trees=30, depth=3))
    assert np.mean((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def predict_row(row) -> float:
        score = model.base_score
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            score += leaves[node - len(features)]
        return 1 / (1 + math.exp(-score))

    assert model.probabilities(rows[:50]) == pytest.approx(
        list(map(predict_row, rows[:50]))
    )


def test_reloaded_model_scores_edge_case_rows_by_text_only(spark, tmp_path):
    edge_case_labels = [(None, 1), (3, 1), (3, 0), (9, None), (10, 0), (999, 0)]
    documents_df = build_corpus_df(spark, labelled_rows() + edge_case_documents())
    fitted_model = QualityClassifier.fit(
        documents_df,
        build_labels_df(
            spark, [(n, 1 - n % 2) for n in range(100, 200)] + edge_case_labels
        ),
    )
    fitted_model.save(spark, str(tmp_path / "model.json"))
    loaded_model = QualityClassifier.load(spark, str(tmp_path / "model.json"))

    rows = edge_case_documents() + [
        document(1, prose(900)),
        document(2, prose(900).upper()),
    ]
    scores = fitted_model.trees.probabilities(
        compute_text_statistics(pa.array([row["text"] or "" for row in rows]))
    ).tolist()
    assert scores[-1] < 0.1 < 0.9 < scores[-2]
    expected = [
        (row["doc_id"], score, int(score >= 0.3)) for row, score in zip(rows, scores)
    ]
    assert_same_rows(loaded_model.score(build_corpus_df(spark, rows)), expected)
    accepted_df = build_corpus_df(
        spark, [row for row, score in zip(rows, scores) if score >= 0.3]
    )
    assert_same_rows(loaded_model.accepted(build_corpus_df(spark, rows)), accepted_df)


def test_training_sample_is_capped_and_independent_of_row_order_and_duplicates(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        quality_classifier, "fit_trees", lambda rows, *_: samples.append(rows)
    )
    for rows in (labelled_rows(), labelled_rows()[::-1] * 2):
        QualityClassifier.fit(
            build_corpus_df(spark, rows),
            build_labels_df(spark, [(n, 1) for n in range(3000)]),
            max_training_rows=30,
        )
    assert len(samples[0]) == 30 and (samples[0] == samples[1]).all()


def test_score_is_one_half_without_training_data(spark):
    model = QualityClassifier.fit(
        build_corpus_df(spark, []), build_labels_df(spark, [])
    )
    assert model.score(build_corpus_df(spark, [])).isEmpty()
    assert_same_rows(
        model.score(build_corpus_df(spark, [document(1, None)])), [(1, 0.5, 1)]
    )


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_generated_rows(medium_data, "labels")
    }
    scored = queries.quality_scores(spark, medium_data).collect()
    assert sorted(row.doc_id for row in scored) == sorted(
        row["doc_id"] for row in read_generated_rows(medium_data)
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in scored
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean(is_correct) >= 0.9

    holdout_ids = {row.doc_id for row in scored if row.held_out}
    flipped_labels = [
        {"doc_id": doc_id, "quality": quality ^ (doc_id in holdout_ids)}
        for doc_id, quality in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_data}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored, tolerance=0)
