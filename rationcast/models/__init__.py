"""Regression models. A single model is fitted across all entities of a level.

A *learner* holds a model type's hyperparameters. Its `fit` returns a *model* that can score rows and be saved.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rationcast.domain import CARD, get_level_keys
from rationcast.errors import MissingModelError
from rationcast.models.ridge import Ridge, RidgeModel
from rationcast.models.trees import Boosting, Forest, TreeModel
from rationcast.sources import files

Learner = Boosting | Forest | Ridge
Model = TreeModel | RidgeModel

DEFAULT_MODEL_TYPE = "gradient_boosting"
MODEL_TYPES: dict[str, Learner] = {
    "gradient_boosting": Boosting(),
    "random_forest": Forest(),
    "linear": Ridge(),
}

# Unlike households, shops and commodities vary in size by three orders of magnitude, so their boosted trees use
# values scaled by each entity's rolling mean.
SCALED_MODEL_TYPES = MODEL_TYPES | {
    "gradient_boosting": Boosting(scale_by="rolling_mean_6m")
}

_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (TreeModel, RidgeModel)
}


def resolve_learner(
    learner: str | Learner, level: str | Sequence[str] = "card"
) -> Learner:
    """Resolve a model type name to the level's default learner. Learner instances are returned unchanged."""
    if isinstance(learner, Learner):
        return learner
    if learner not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model type {learner!r}; choose one of {', '.join(MODEL_TYPES)}"
        )
    return (MODEL_TYPES if CARD in get_level_keys(level) else SCALED_MODEL_TYPES)[
        learner
    ]


def save_model(
    spark: SparkSession, model: Model, path: str, level: str = "card"
) -> None:
    """Atomically save a model with its level, feature list and scaling."""
    with files.publishing(spark, path) as staging_path:
        model.write(spark, f"{staging_path}/parameters")
        metadata = {
            "kind": type(model).__name__,
            "level": level,
            "features": model.features,
        }
        files.write_json(spark, f"{staging_path}/model.json", metadata)


def load_model(spark: SparkSession, path: str, level: str = "card") -> Model:
    """Load a model saved by `save_model`. Reject a level mismatch, which would otherwise go undetected in scoring."""
    if not files.exists(spark, f"{path}/model.json"):
        raise MissingModelError(f"No trained model at {path}; train and save one first")
    metadata = files.read_json(spark, f"{path}/model.json")
    if metadata["level"] != level:
        raise MissingModelError(
            f"The model at {path} was trained at level {metadata['level']}, not {level}"
        )
    return _MODEL_CLASSES[metadata["kind"]].read(
        spark, f"{path}/parameters", tuple(metadata["features"])
    )
