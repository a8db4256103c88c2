"""Tests for histogram-based tree training on binned blocks, used for large datasets."""

import gc

import numpy as np
import pyarrow as pa
import pytest

from rationcast import Boosting, Forest
from rationcast.models import histograms, load_model, save_model, trees

FEATURES = ["a", "b", "c", "fixed"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(0, [[30], [12], [3]], (3, 3000))
    quantity = a * (b > 4) + 3 * c + rng.random(3000)
    columns = {
        "id": np.arange(3000),
        "a": a,
        "b": b,
        "c": c,
        "fixed": np.ones(3000),
        "total_qty": quantity,
    }
    return spark.createDataFrame(pa.table(columns))


def use_binned_blocks(monkeypatch) -> None:
    monkeypatch.setattr(trees, "BINNED_FIT_ROWS", 1)
    monkeypatch.delattr(trees, "_fit")


def predict_quantities(model, df) -> list[float]:
    return [
        quantity
        for _, quantity in sorted(
            model.predict(df).select("id", "predicted_qty_kg").collect()
        )
    ]


def test_large_fit_uses_all_rows_without_assembling_vectors(spark, monkeypatch):
    monkeypatch.delattr(trees, "_examples")
    large_df = spark.range(1_000_000).selectExpr(
        "id", "id % 2 AS x", "double(id) AS total_qty"
    )
    model = Boosting(trees=1, depth=1).fit(large_df, ["x"])
    assert predict_quantities(model, large_df.filter("id < 2")) == [499_999, 500_000]


@pytest.mark.parametrize("scale_by", [None, "a"])
def test_binned_boosting_matches_mllib(spark, monkeypatch, tmp_path, rows, scale_by):
    learner = Boosting(
        trees=4,
        depth=4,
        min_leaf_rows=150,
        feature_share=1,
        scale_by=scale_by,
        partitions=2,
    )
    mllib_model = learner.fit(rows, FEATURES)
    use_binned_blocks(monkeypatch)
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 2)
    save_model(spark, learner.fit(rows, FEATURES), str(tmp_path / "model"))
    model = load_model(spark, str(tmp_path / "model"))
    assert predict_quantities(model, rows) == pytest.approx(
        predict_quantities(mllib_model, rows)
    )
    assert model.importances() == pytest.approx(mllib_model.importances())
    assert model.rmse_by_tree_count(rows) == pytest.approx(
        mllib_model.rmse_by_tree_count(rows)
    )


def test_model_is_independent_of_input_partitioning_and_histogram_batching(
    monkeypatch, rows
):
    use_binned_blocks(monkeypatch)
    learner = Boosting(trees=2, depth=2, feature_share=0.5, bins=8, partitions=6)
    expected = predict_quantities(learner.fit(rows, FEATURES), rows)
    monkeypatch.setattr(histograms, "_HISTOGRAMS_AT_ONCE", 3)
    assert predict_quantities(
        learner.fit(rows.repartition(3), FEATURES), rows
    ) == pytest.approx(expected)


def test_forest_averages_distinct_trees_with_accuracy_close_to_mllib(monkeypatch, rows):
    learner = Forest(trees=5, depth=5, partitions=2)
    labels = rows.toArrow().sort_by("id")["total_qty"].to_numpy()
    mllib_preds = predict_quantities(learner.fit(rows, FEATURES), rows)
    use_binned_blocks(monkeypatch)
    model = learner.fit(rows, FEATURES)
    preds = predict_quantities(model, rows)
    assert (
        np.linalg.norm(preds - labels) < 1.1 * np.linalg.norm(mllib_preds - labels)
        and max(preds) <= labels.max()
    )
    assert (
        len(
            {
                tree.toDebugString.partition("\n")[2]
                for tree in model.pipeline.stages[-1].trees
            }
        )
        == 5
    )


def test_constant_target_produces_no_splits(monkeypatch, rows):
    use_binned_blocks(monkeypatch)
    model = Boosting(trees=3, partitions=2).fit(
        rows.selectExpr("id", *FEATURES, "0.1D AS total_qty"), FEATURES
    )
    assert set(model.importances().values()) == {0} and predict_quantities(
        model, rows
    ) == pytest.approx([0.1] * 3000)


def test_fit_rejects_nan_target(monkeypatch, rows):
    use_binned_blocks(monkeypatch)
    invalid_df = rows.selectExpr(
        "id", *FEATURES, "if(id = 7, double('NaN'), total_qty) AS total_qty"
    )
    with pytest.raises(Exception, match="null, NaN or infinite"):
        Boosting(trees=1, partitions=1).fit(invalid_df, FEATURES)


def test_thresholds_produce_equal_frequency_bins():
    assert histograms._compute_bin_thresholds(np.arange(100.0), 4).tolist() == [
        24.5,
        49.5,
        74.5,
    ]


def test_correlated_features_are_bundled_losslessly_into_one_byte():
    month, amount, size = np.random.default_rng(1).integers(
        0, [[24], [255], [9]], (3, 20_000)
    )
    bins = np.array([month, amount, month % 12, month // 3 % 4, size], np.uint8)
    block = histograms.Block(*histograms._bundle_features(bins), np.zeros(20_000), None)
    assert block.codes.nbytes == 2 * 20_000
    assert np.array_equal([block.bins(feature) for feature in range(5)], bins)


@pytest.mark.parametrize("bins", [255, 300])
def test_deep_trees_with_multiple_codebooks_match_mllib(spark, monkeypatch, bins):
    rng = np.random.default_rng(2)
    a, b, c = rng.integers(0, [[30], [12], [3]], (3, 40_000))
    columns = {
        "id": np.arange(40_000),
        "a": a,
        "b": b,
        "c": c,
        "total_qty": a + 2 * b + 7 * c + rng.random(40_000),
    }
    large_df = spark.createDataFrame(pa.table(columns))
    learner = Boosting(2, depth=8, feature_share=1, bins=bins)
    expected = predict_quantities(learner.fit(large_df, ["a", "b", "c"]), large_df)
    use_binned_blocks(monkeypatch)
    assert predict_quantities(
        learner.fit(large_df, ["a", "b", "c"]), large_df
    ) == pytest.approx(expected)


def test_binned_fit_uses_few_partitions_of_bounded_size():
    assert trees.num_binned_partitions(20_000_000) == 12
    assert all(
        10**power / trees.num_binned_partitions(10**power) <= 2_000_000
        for power in range(6, 12)
    )


def test_histogram_worker_excludes_imported_objects_from_gc(spark):
    def count_frozen_objects(_):
        list(
            histograms._build_partition_histograms(
                np.zeros(1, histograms.NODE_DTYPE), np.arange(1), np.arange(2), []
            )
        )
        return gc.get_freeze_count()

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_frozen_objects).collect()[0]
        > 10_000
    )
