"""Test how training data for tree models is partitioned across the cluster."""

import threading
from collections import defaultdict
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from rationcast import Boosting, Forest
from rationcast.models import trees
from rationcast.plans.concurrency import run_concurrently


def training_rows(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id", "id % 7 AS x", "double(id % 7) AS total_qty"
    )


@pytest.fixture
def task_rows(monkeypatch) -> list[int]:
    """Record the row count of each training partition in the most recent fit."""
    row_counts = []
    original_materialize = trees.materialize

    def materialize_spy(df):
        train_df = original_materialize(df)
        row_counts[:] = [
            count
            for _, count in train_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return train_df

    monkeypatch.setattr(trees, "materialize", materialize_spy)
    return row_counts


@pytest.mark.parametrize("learner", [Boosting, Forest])
def test_training_partition_count_scales_with_row_count(spark, task_rows, learner):
    learner(trees=1, depth=1).fit(training_rows(spark, 480_000), ["x"])
    assert (len(task_rows), sum(task_rows)) == (6, 480_000)


@pytest.mark.parametrize(
    ("learner", "regressor"),
    [(Boosting, "GBTRegressor"), (Forest, "RandomForestRegressor")],
)
def test_large_fit_sorts_rows_within_partitions(spark, monkeypatch, learner, regressor):
    values_by_partition = defaultdict(list)

    def fake_fit(_, train_df):
        for partition_id, vector in train_df.select(
            F.spark_partition_id(), "feature_vector"
        ).collect():
            values_by_partition[partition_id].append(vector[0])

    monkeypatch.setattr(trees, "FEW_TASK_ROWS", 100)
    monkeypatch.setattr(getattr(trees, regressor), "fit", fake_fit)
    learner().fit(training_rows(spark, 700), ["x"])
    assert sorted(sum(values_by_partition.values(), [])) == sorted(
        n % 7 for n in range(700)
    )
    assert all(values == sorted(values) for values in values_by_partition.values())


@pytest.mark.parametrize(("partitions", "n_tasks"), [(None, 4), (3, 3)])
def test_small_fit_uses_default_or_configured_partition_count(
    spark, task_rows, partitions, n_tasks
):
    Boosting(trees=1, depth=1, partitions=partitions).fit(
        training_rows(spark, 100), ["x"]
    )
    assert len(task_rows) == n_tasks


@pytest.mark.parametrize("n_rows", [10**power for power in range(5, 11)])
def test_rows_per_partition_are_bounded(n_rows):
    assert n_rows / trees.num_training_partitions(n_rows) <= 500_000


@pytest.mark.parametrize(("max_task_rows", "overlap"), [(1, False), (10_000, True)])
def test_fits_run_sequentially_only_when_they_saturate_cluster(
    spark, monkeypatch, max_task_rows, overlap
):
    fit_barrier = threading.Barrier(2, timeout=60 if overlap else 3)

    def fake_fit(*_):
        with suppress(threading.BrokenBarrierError):
            fit_barrier.wait()

    monkeypatch.setattr(trees, "MAX_TASK_ROWS", max_task_rows)
    monkeypatch.setattr(trees.GBTRegressor, "fit", fake_fit)
    run_concurrently(
        spark,
        lambda learner: learner.fit(training_rows(spark, 5000), ["x"]),
        [Boosting()] * 2,
    )
    assert fit_barrier.broken != overlap
