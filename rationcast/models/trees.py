"""Distributed gradient-boosted trees and random forests, trained with MLlib or, for large datasets, binned blocks."""

import math
import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import PREDICTED, QUANTITY
from rationcast.errors import NoTrainingRowsError
from rationcast.functions.numbers import clip_at_zero
from rationcast.models.ensembles import build_ensemble_model
from rationcast.models.histograms import BinnedRows
from rationcast.sources import files
from rationcast.sources.workspace import materialize

# Training rows per task. Smaller tasks spend much of their time sending histograms; larger ones cause memory pressure.
FEW_TASK_ROWS = 80_000
MAX_TASK_ROWS = 500_000

# Row count at which training switches to binned blocks. These are cheaper per row, but starting Python tasks for
# every tree level adds overhead, so binned training uses fewer, larger partitions.
BINNED_FIT_ROWS = 1_000_000
MAX_BINNED_TASK_ROWS = 2_000_000
BINNED_PARTITION_STEP = 12

# Each tree level waits for its last task, so large fits add partitions in steps divisible by common core counts.
MIN_PARTITIONS = 4
PARTITION_STEP = 24

# Histogram memory limit per random forest task. MLlib's 256 MB default exhausts executors with little memory per core.
HISTOGRAM_MB = 32

# Added to every target scale so that entities with no recent collections can still be forecast. Roughly one
# household's monthly ration.
SMALLEST_SCALE_KG = 35.0

# Ensures that fits which saturate the cluster run one at a time. Otherwise they would evict each other's cached data.
_LARGE_FIT_LOCK = threading.Lock()

_SCALE_FILE = "scale_by.json"
_FEATURES_COL = "feature_vector"
_COLUMN_PARAMS = {
    "featuresCol": _FEATURES_COL,
    "labelCol": "target",
    "weightCol": "weight",
    "predictionCol": PREDICTED,
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble, its input features and an optional feature that scales its predictions."""

    features: tuple[str, ...]
    pipeline: PipelineModel
    scale_by: str | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted_qty_kg` column, clipped at 0."""
        predicted = clip_at_zero(_target_scale(self.scale_by) * F.col(PREDICTED))
        return self.pipeline.transform(df).select(
            *df.columns, predicted.alias(PREDICTED)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, in descending order with ties broken by name."""
        scores = zip(
            self.features,
            self.pipeline.stages[-1].featureImportances.toArray().tolist(),
        )
        return dict(sorted(scores, key=lambda item: (-item[1], item[0])))

    def rmse_by_tree_count(self, df: DataFrame) -> dict[int, float]:
        """Compute the unclipped RMSE after each boosting iteration in a single pass. Boosted models only."""
        assembler, ensemble = self.pipeline.stages
        losses = ensemble.evaluateEachIteration(
            _examples(df, assembler, self.scale_by), "squared"
        )
        return {n_trees: math.sqrt(mse) for n_trees, mse in enumerate(losses, start=1)}

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the trees; see `save_model`."""
        self.pipeline.write().session(spark).save(path)
        if self.scale_by:
            files.write_json(spark, f"{path}/{_SCALE_FILE}", self.scale_by)

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, features: tuple[str, ...]
    ) -> "TreeModel":
        """Read the trees; see `load_model`."""
        scale_file = f"{path}/{_SCALE_FILE}"
        scale_by = (
            files.read_json(spark, scale_file)
            if files.exists(spark, scale_file)
            else None
        )
        return cls(features, PipelineModel.read().session(spark).load(path), scale_by)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss and per-node feature subsampling.

    `rate` is MLlib's step size. MLlib gives the first tree full weight, and its gradient includes a factor of 2,
    so at 0.1 each subsequent tree corrects 20% of the remaining residual.

    A leaf predicts a constant quantity, so the few largest entities would all get the same forecast. If `scale_by`
    names a feature in kilograms, a leaf instead predicts a multiplier for each row's value of that feature.
    """

    trees: int = 100
    rate: float = 0.1
    depth: int = 6
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    seed: int = 42
    bins: int = 255
    scale_by: str | None = None
    partitions: int | None = None

    def fit(self, df: DataFrame, features: Sequence[str]) -> TreeModel:
        """Fit a model to predict `total_qty`. Every row must have all features."""
        regressor = GBTRegressor(
            lossType="squared",
            maxIter=self.trees,
            stepSize=self.rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
            maxBins=self.bins,
            **_COLUMN_PARAMS,
        )
        if (n_rows := df.count()) < BINNED_FIT_ROWS:
            return _fit(regressor, df, n_rows, features, self.partitions, self.scale_by)
        trees = _build_binned_rows(self, df, n_rows, features, self.scale_by).boost(
            self.trees, self.rate, self.feature_share
        )
        weights = [1.0] + [self.rate] * (len(trees) - 1)
        ensemble = build_ensemble_model(
            df.sparkSession,
            GBTRegressionModel,
            regressor,
            trees,
            weights,
            len(features),
        )
        return _build_tree_model(features, ensemble, self.scale_by)


@dataclass(frozen=True)
class Forest:
    """A random forest that considers all features at every split."""

    trees: int = 100
    depth: int = 10
    min_leaf_rows: int = 5
    seed: int = 42
    bins: int = 32
    partitions: int | None = None

    def fit(self, df: DataFrame, features: Sequence[str]) -> TreeModel:
        """Fit a model to predict `total_qty`. Every row must have all features."""
        regressor = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            maxMemoryInMB=HISTOGRAM_MB,
            seed=self.seed,
            maxBins=self.bins,
            **_COLUMN_PARAMS,
        )
        if (n_rows := df.count()) < BINNED_FIT_ROWS:
            return _fit(regressor, df, n_rows, features, self.partitions)
        trees = _build_binned_rows(self, df, n_rows, features).bag(self.trees)
        weights = [1.0] * self.trees
        ensemble = build_ensemble_model(
            df.sparkSession,
            RandomForestRegressionModel,
            regressor,
            trees,
            weights,
            len(features),
        )
        return _build_tree_model(features, ensemble)


def _target_scale(scale_by: str | None) -> Column:
    return F.abs(scale_by) + SMALLEST_SCALE_KG if scale_by else F.lit(1.0)


def _target_and_weight(scale_by: str | None) -> tuple[Column, Column]:
    """Return the scaled target and a sample weight that makes its squared error equal to that in kilograms."""
    scale = _target_scale(scale_by)
    return (F.col(QUANTITY) / scale).alias("target"), (scale * scale).alias("weight")


def _examples(
    df: DataFrame, assembler: VectorAssembler, scale_by: str | None
) -> DataFrame:
    return assembler.transform(df).select(_FEATURES_COL, *_target_and_weight(scale_by))


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=_FEATURES_COL)


def _build_tree_model(
    features: Sequence[str], ensemble: Model, scale_by: str | None = None
) -> TreeModel:
    return TreeModel(
        tuple(features), PipelineModel([_build_assembler(features), ensemble]), scale_by
    )


def num_training_partitions(n_rows: int) -> int:
    """Return the partition count for `n_rows` training rows, used unless the estimator sets `partitions`.

    MLlib samples per partition for binning and bootstrapping, so the count depends on data size, never cluster size.
    """
    steps = math.ceil(n_rows / (PARTITION_STEP * MAX_TASK_ROWS))
    return max(MIN_PARTITIONS, min(n_rows // FEW_TASK_ROWS, steps * PARTITION_STEP))


def num_binned_partitions(n_rows: int) -> int:
    """Return the default partition count for training on binned blocks; see `num_training_partitions`."""
    steps = math.ceil(n_rows / (BINNED_PARTITION_STEP * MAX_BINNED_TASK_ROWS))
    return max(
        MIN_PARTITIONS,
        min(math.ceil(n_rows / MAX_TASK_ROWS), steps * BINNED_PARTITION_STEP),
    )


def _get_key_and_value_columns(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    value_cols = [*features, QUANTITY]
    return [
        name for name in df.columns if name not in value_cols
    ] or value_cols, value_cols


def _build_binned_rows(
    estimator: Boosting | Forest,
    df: DataFrame,
    n_rows: int,
    features: Sequence[str],
    scale_by: str | None = None,
) -> BinnedRows:
    """Convert the training data to binned blocks. As in `_fit`, partitioning and order depend only on row values."""
    key_cols, value_cols = _get_key_and_value_columns(df, features)
    partitions = estimator.partitions or num_binned_partitions(n_rows)
    sorted_df = df.repartition(partitions, *key_cols).sortWithinPartitions(
        F.xxhash64(*key_cols), *value_cols
    )
    train_df = sorted_df.select(
        *(sorted_df[f"`{name}`"].cast("double") for name in features),
        *_target_and_weight(scale_by),
    )
    return BinnedRows.of(
        train_df,
        n_rows,
        estimator.bins,
        estimator.depth,
        estimator.min_leaf_rows,
        estimator.seed,
    )


def _fit(
    regressor: Estimator,
    df: DataFrame,
    n_rows: int,
    features: Sequence[str],
    partitions: int | None,
    scale_by: str | None = None,
) -> TreeModel:
    """Repartition and sort the training data in one shuffle, then fit the regressor.

    MLlib samples by row position, so partitioning and order depend only on row values. This makes the model
    reproducible across storage layouts and clusters. The checkpoint is the recovery point if an executor is lost.

    Every tree level scans all rows. Large datasets are sorted by feature values for CPU cache locality: adjacent
    rows take the same branches and update the same histograms.
    """
    if not n_rows:
        raise NoTrainingRowsError()
    partitions = partitions or num_training_partitions(n_rows)
    key_cols, value_cols = _get_key_and_value_columns(df, features)
    sort_cols = (
        [*value_cols, *key_cols]
        if num_training_partitions(n_rows) > MIN_PARTITIONS
        else [*key_cols, *value_cols]
    )
    sorted_df = df.repartition(partitions, *key_cols).sortWithinPartitions(*sort_cols)
    train_df = materialize(_examples(sorted_df, _build_assembler(features), scale_by))
    saturates_cluster = (
        n_rows > df.sparkSession.sparkContext.defaultParallelism * MAX_TASK_ROWS
    )
    with _LARGE_FIT_LOCK if saturates_cluster else nullcontext():
        ensemble = regressor.fit(train_df)
    return _build_tree_model(features, ensemble, scale_by)
