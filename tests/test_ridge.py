"""Test ridge-based queries against a least-squares reference with features computed per series."""

from collections import defaultdict

import pytest

from rationcast import Forecaster, Inputs, Ridge, load_model, save_model
from rationcast.errors import MissingModelError
from rationcast.functions.months import shift_month
from rationcast.queries import features_sql, forecasting, loading_sql
from tests.brute_force import LeastSquaresRidge, base_features, error_metrics
from tests.builders import edge_case_tables, lines, monthly_lines, write_data_folder
from tests.compare import assert_same_rows, connect, fetch_sql_rows


class CardHistories:
    """Monthly quantities per card, loaded from a SQL query that returns a dense panel."""

    def __init__(
        self, data_dir: str, sql: str = features_sql.CARD_MONTHLY_PANEL
    ) -> None:
        rows = sorted(fetch_sql_rows(data_dir, sql))
        self.first = rows[0][1]
        self.quantities = defaultdict(list)
        for card, _, quantity, *_ in rows:
            self.quantities[card].append(quantity)
        self.last = len(rows) // len(self.quantities) - 1

    def month(self, month_index: int):
        return shift_month(self.first, month_index)

    def features(self, month_index: int) -> list:
        return [
            base_features(series[:month_index], self.month(month_index).month)
            for series in self.quantities.values()
        ]

    def actuals(self, month_index: int) -> list:
        return [series[month_index] for series in self.quantities.values()]

    def fit_before(self, month_index: int) -> LeastSquaresRidge:
        train_months = range(6, month_index)
        return LeastSquaresRidge(
            sum(map(self.features, train_months), []),
            sum(map(self.actuals, train_months), []),
        )


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, small_data, tmp_path):
    return (
        small_data
        if request.param == "generated"
        else write_data_folder(tmp_path, **edge_case_tables())
    )


def test_card_forecast_coefficients_and_errors_by_type(spark, data_dir):
    features_pdf = connect(data_dir).execute(features_sql.CARD_FEATURE_TABLE).df()
    feature_cols = list(features_pdf.columns[3:])
    last_month = features_pdf.allotment_yearmonth.max()
    train_pdf = features_pdf[features_pdf.allotment_yearmonth < last_month].dropna()
    latest_pdf = features_pdf[features_pdf.allotment_yearmonth == last_month]
    model = LeastSquaresRidge(train_pdf[feature_cols], train_pdf.total_qty)

    prediction_month = f"{shift_month(last_month, 1):%Y-%m}"
    expected = [
        (card, predicted, prediction_month)
        for card, predicted in zip(
            latest_pdf.card_no, model.predict(latest_pdf[feature_cols].fillna(0))
        )
    ]
    assert_same_rows(forecasting.ridge_forecast(spark, data_dir), expected)
    assert_same_rows(
        forecasting.ridge_coefficients(spark, data_dir),
        [
            *zip(feature_cols, model.means, model.deviations, model.weights),
            ("intercept", None, None, model.intercept),
        ],
    )
    results_by_type = [
        (
            ("A", "PH", "S")[code],
            group_pdf.total_qty,
            model.predict(group_pdf[feature_cols]),
        )
        for code, group_pdf in latest_pdf.dropna().groupby("card_type_encoded")
    ]
    assert_same_rows(
        forecasting.ridge_errors_by_card_type(spark, data_dir),
        [
            (
                card_type,
                len(predicted),
                predicted.sum(),
                actual.sum(),
                *error_metrics(actual, predicted),
            )
            for card_type, actual, predicted in results_by_type
        ],
    )


def test_walk_forward_matches_six_independent_fits(spark, data_dir):
    histories = CardHistories(data_dir)
    num_cards = len(histories.quantities)
    expected = []
    for n in range(histories.last - 5, histories.last + 1):
        predicted = histories.fit_before(n).predict(histories.features(n))
        expected.append(
            (
                histories.month(n),
                (n - 6) * num_cards,
                num_cards,
                *error_metrics(histories.actuals(n), predicted),
            )
        )
    assert_same_rows(forecasting.ridge_walk_forward(spark, data_dir), expected)


def test_recursive_forecast_uses_prior_predictions_as_inputs(spark, data_dir):
    histories, expected = CardHistories(data_dir), []
    model = histories.fit_before(histories.last)
    for horizon in (1, 2, 3):
        for card, predicted in zip(
            histories.quantities,
            model.predict(histories.features(histories.last + horizon)),
        ):
            histories.quantities[card].append(predicted)
            expected.append(
                (
                    card,
                    horizon,
                    predicted,
                    f"{histories.month(histories.last + horizon):%Y-%m}",
                )
            )
    assert_same_rows(forecasting.recursive_ridge_forecast(spark, data_dir), expected)


def test_saved_model_scores_new_batches_without_retraining(spark, data_dir):
    original = CardHistories(data_dir)
    merged = CardHistories(data_dir, loading_sql.MERGE_MONTHLY_PANEL)
    predictions = original.fit_before(original.last).predict(
        merged.features(merged.last)
    )
    expected = [
        (card, predicted, f"{merged.month(merged.last + 1):%Y-%m}")
        for card, predicted in zip(merged.quantities, predictions)
    ]
    assert_same_rows(forecasting.rescore_with_saved_model(spark, data_dir), expected)


def test_constant_features_have_zero_weight_and_model_round_trips(spark, tmp_path):
    single_training_month_rows = [
        row for n in range(1, 8) for row in monthly_lines(f"C{n}", [0.1 * n] * 8)
    ]
    with Forecaster(
        Inputs(lines(spark, single_training_month_rows)), households=False
    ) as forecaster:
        model = forecaster.train(Ridge())
    weights = dict(zip(model.features, model.weights))
    assert weights["lag_1"] > 0
    assert [
        weights[name]
        for name in ("month_sin", "month_cos", "rolling_std_6m", "activity_rate")
    ] == [0] * 4
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model
    with pytest.raises(MissingModelError, match="trained at level card"):
        load_model(spark, str(tmp_path / "model"), "fps")


def test_load_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(MissingModelError):
        load_model(spark, str(tmp_path))
