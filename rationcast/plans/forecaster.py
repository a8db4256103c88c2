"""Build a level's feature table once and reuse it for training, evaluation and forecasting."""

from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.domain import (
    MONTH,
    PREDICTED,
    PREDICTION_MONTH,
    QUANTITY,
    get_level_keys,
)
from rationcast.functions.metrics import error_metrics
from rationcast.functions.months import MonthSpan, format_month
from rationcast.functions.numbers import clip_at_zero
from rationcast.models import DEFAULT_MODEL_TYPE, Learner, Model, resolve_learner
from rationcast.operators.baselines import BASELINE_FEATURES
from rationcast.operators.features import (
    BASE_FEATURES,
    SPLIT,
    feature_names,
    build_feature_table,
    get_scoring_rows,
    with_split,
)
from rationcast.operators.panel import month_span
from rationcast.sources.tables import Inputs
from rationcast.sources.workspace import materialize, scratch_table


class HoldoutScores(NamedTuple):
    """Evaluation metrics for the holdout month."""

    num_train: int
    num_test: int
    actual_kg: float
    mae: float
    rmse: float
    mape: float | None
    r2: float | None


class Forecaster:
    """Trains on all but the last month, evaluates on the last month, and forecasts the next.

        with Forecaster(inputs, "fps") as forecaster:
            model = forecaster.train("gradient_boosting")
            scores = forecaster.evaluate(model)
            forecast = forecaster.predict(model)

    By default the forecast is the prediction for the last month's feature row, labelled with the next month.
    The last month's own quantities, which may be incomplete, are not used. With `advance`, a feature row is built
    and scored for the next month, so the last month's quantities and the next month's seasonality are included.

    The feature table is persisted to shared storage until the `with` block exits. Models and forecasts stay valid.
    """

    def __init__(
        self,
        inputs: Inputs,
        level: str | Sequence[str] = "card",
        *,
        households: bool = True,
        advance: bool = False
    ) -> None:
        self.keys = get_level_keys(level)
        self.features = feature_names(self.keys, households)
        self.span = month_span(inputs.transactions)
        self._scored_month = self.span.from_last(int(advance))
        features_df = build_feature_table(
            inputs, self.keys, households, self.span.extended(int(advance))
        )
        is_needed = F.col(SPLIT).isNotNull() | (F.col(MONTH) == self._scored_month)
        self._rows = self._unstored = with_split(
            features_df, self.features, self.span
        ).filter(is_needed)
        self._cleanup = ExitStack()

    def __enter__(self) -> "Forecaster":
        self._rows = self._cleanup.enter_context(
            scratch_table(self._unstored, partition_by=[SPLIT])
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows = self._unstored
        self._cleanup.close()

    def training_rows(self) -> DataFrame:
        """Return the rows before the last month that have no missing features."""
        return self._rows.filter(F.col(SPLIT) == "train").drop(SPLIT)

    def test_rows(self) -> DataFrame:
        """Return the rows in the last month that have no missing features."""
        return self._rows.filter(F.col(SPLIT) == "test").drop(SPLIT)

    def train(self, learner: str | Learner = DEFAULT_MODEL_TYPE) -> Model:
        """Fit a model, given a model type name or a configured learner."""
        return resolve_learner(learner, self.keys).fit(
            self.training_rows(), self.features
        )

    def evaluate(self, model: Model) -> HoldoutScores:
        """Evaluate a model on the holdout month."""
        metrics_df = model.predict(self.test_rows()).select(
            self.training_rows().select(F.count("*")).scalar(),
            F.count("*"),
            F.sum(QUANTITY),
            *error_metrics(QUANTITY, PREDICTED),
        )
        return HoldoutScores(*metrics_df.collect()[0])

    def evaluate_baselines(self) -> dict[str, dict[str, float | None]]:
        """Return error metrics for the last-value and three-month rolling mean baselines on the same holdout rows."""
        forecasts = {
            name: clip_at_zero(F.col(BASELINE_FEATURES[name]))
            for name in ("last_value", "rolling_mean")
        }
        predictions_df = (
            self.test_rows()
            .withColumns(forecasts)
            .unpivot(QUANTITY, list(forecasts), "model", PREDICTED)
        )
        metrics_df = predictions_df.groupBy("model").agg(
            F.struct(*error_metrics(QUANTITY, PREDICTED))
        )
        return {name: scores.asDict() for name, scores in metrics_df.collect()}

    def predict(self, model: Model, keep: Sequence[str] = ()) -> DataFrame:
        """Return next month's forecast for every entity, including the feature columns listed in `keep`."""
        candidates_df = self._rows.filter(~F.col(SPLIT).eqNullSafe("train"))
        predictions_df = model.predict(
            get_scoring_rows(candidates_df, model.features, self._scored_month)
        )
        return materialize(_as_forecast(predictions_df, [*self.keys, *keep], self.span))


def forecast_with(
    model: Model, inputs: Inputs, level: str | Sequence[str] = "card"
) -> DataFrame:
    """Forecast from any history with a previously fitted model, without training or persisting anything."""
    keys = get_level_keys(level)
    span = month_span(inputs.transactions)
    features_df = build_feature_table(
        inputs,
        keys,
        households=not set(model.features) <= set(BASE_FEATURES),
        span=span,
    )
    return _as_forecast(
        model.predict(get_scoring_rows(features_df, model.features, span.from_last())),
        keys,
        span,
    )


def _as_forecast(
    predictions_df: DataFrame, columns: Sequence[str], span: MonthSpan
) -> DataFrame:
    return predictions_df.select(
        *columns, PREDICTED, format_month(span.from_last(1)).alias(PREDICTION_MONTH)
    )
