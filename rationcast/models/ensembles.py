"""Trees that were grown from histograms as MLlib models, so that all tree models score and are saved alike."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession

from rationcast.sources import files
from rationcast.sources.workspace import shared_folder, create_small_df

# A node as MLlib saves it. Nothing reads the variance within a node, so squares are not summed and stay unknown.
_NODE_DATA_SQL = """struct(
    int(id) AS id,
    coalesce(try_divide(total, weight), 0D) AS prediction,
    double('NaN') AS impurity,
    array(weight, total, double('NaN')) AS impurityStats,
    bigint(`rows`) AS rawCount,
    if(`left` = id, -1D, gain / weight) AS gain,
    int(if(`left` = id, -1, `left`)) AS leftChild,
    int(if(`left` = id, -1, `left` + 1)) AS rightChild,
    struct(int(feature) AS featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
) AS nodeData"""


def build_ensemble_model(
    spark: SparkSession,
    kind: type[Model],
    regressor: Estimator,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    n_features: int,
) -> Model:
    """The model of that `kind` with the regressor's settings and these weighted arrays of `histograms.NODE`."""
    settings = {
        param.name: value for param, value in regressor.extractParamMap().items()
    }

    def metadata(model: type[Model], params: dict) -> str:
        about = {
            "class": f"org.apache.spark.ml.regression.{model.__name__}",
            "uid": regressor.uid,
            "timestamp": 0,
        }
        sizes = {"numFeatures": n_features, "numTrees": len(trees)}
        return json.dumps(
            about
            | sizes
            | {"sparkVersion": spark.version, "paramMap": params, "defaultParamMap": {}}
        )

    nodes = np.concatenate(trees)
    sizes = [len(tree) for tree in trees]
    numbers = {
        "tree": np.repeat(np.arange(len(trees)), sizes),
        "id": np.concatenate([np.arange(n) for n in sizes]),
    }
    node_rows = spark.createDataFrame(
        pa.table(numbers | {name: nodes[name].copy() for name in nodes.dtype.names})
    )
    about_tree = metadata(DecisionTreeRegressionModel, {})
    tree_rows = [
        {"treeID": n, "metadata": about_tree, "weights": weight}
        for n, weight in enumerate(weights)
    ]
    tree_rows = create_small_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    with files.temporary_folder(spark, f"{shared_folder(spark)}/rationcast") as folder:
        files.write_bytes(
            spark,
            f"{folder}/model/metadata/part-00000",
            metadata(kind, settings).encode(),
        )
        tree_rows.write.parquet(f"{folder}/model/treesMetadata")
        node_rows.selectExpr("int(tree) AS treeID", _NODE_DATA_SQL).write.parquet(
            f"{folder}/model/data"
        )
        return kind.read().session(spark).load(f"{folder}/model")
