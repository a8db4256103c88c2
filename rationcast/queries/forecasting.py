"""Model training, forecasting and model evaluation queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import CARD, PREDICTION_MONTH
from rationcast.models import Ridge, save_model
from rationcast.operators.features import feature_names, training_rows
from rationcast.plans import studies
from rationcast.plans.forecast import (
    ForecastSettings,
    forecast_and_report,
    forecast_inputs,
    rescore,
    run_forecast,
    update_and_forecast,
)
from rationcast.plans.forecaster import Forecaster
from rationcast.plans.ingest import DeliveryStore
from rationcast.sources import tables
from rationcast.sources.schemas import typed_transactions
from rationcast.sources.workspace import create_small_df, new_work_folder

logger = logging.getLogger(__name__)


def _run(
    spark: SparkSession,
    data_dir: str,
    level: str,
    model_type: str = "gradient_boosting",
) -> DataFrame:
    predictions_dir = new_work_folder(spark, "predictions")
    return run_forecast(
        spark, data_dir, level, None, predictions_dir, ForecastSettings(model_type)
    ).forecast


def forecast_run_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: train boosted trees, evaluate on the last month and save next month's forecast per card."""
    return _run(spark, data_dir, "card")


def forecast_run_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shop-level model and save next month's demand forecast."""
    return _run(spark, data_dir, "fps")


def forecast_run_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a commodity-level model and save next month's demand forecast."""
    return _run(spark, data_dir, "commodity")


def forecast_run_shop_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shop-commodity model and save next month's demand forecast."""
    return _run(spark, data_dir, "fps_commodity")


def forecast_run_card_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a card-commodity model (the finest grain) with household features and save the forecast."""
    return _run(spark, data_dir, "card_commodity")


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per card with ridge regression, which trains in a single pass."""
    return _run(spark, data_dir, "card", "linear")


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per card with a random forest, whose predictions never exceed the largest training target."""
    return _run(spark, data_dir, "card", "random_forest")


def forecast_run_from_csv(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest another region's raw CSV files, train a card-level model and save the forecast."""
    work_dir = state_dir or new_work_folder(spark, "region")
    store = DeliveryStore(spark, f"{work_dir}/loaded")
    store.load_table(tables.read_table(spark, data_dir, tables.CSV_FILES_TABLE))
    return forecast_inputs(
        store.inputs(), predictions_dir=f"{work_dir}/predictions"
    ).forecast


def append_and_reforecast(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run the monthly update: append new batches to the stored history, retrain and save a new forecast."""
    work_dir = state_dir or new_work_folder(spark, "update")
    return update_and_forecast(
        spark, data_dir, f"{work_dir}/history", f"{work_dir}/predictions"
    ).forecast


def forecast_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, save its forecast and report, and return the breakdown by shop and card type."""
    work_dir = new_work_folder(spark, "forecast")
    inputs = tables.read_inputs(spark, data_dir)
    run, report = forecast_and_report(
        inputs, None, f"{work_dir}/predictions", f"{work_dir}/reports"
    )
    if report is None:
        raise RuntimeError(
            f"There is no report to show; it can be rerun from the forecast at {run.path}"
        )
    month = run.summary["forecast"][PREDICTION_MONTH]
    return report.views["shop_card_type_breakdown"].withColumn(
        PREDICTION_MONTH, F.lit(month)
    )


def true_next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per card from next-month feature rows, to capture the latest collections and seasonality."""
    with Forecaster(tables.read_inputs(spark, data_dir), advance=True) as forecaster:
        model = forecaster.train()
        logger.info("Held-out month: %s", forecaster.evaluate(model))
        return forecaster.predict(model, keep=["lag_1"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the card-level gradient boosting model."""
    with Forecaster(tables.read_inputs(spark, data_dir)) as forecaster:
        scores = forecaster.train().importances()
    rows = [
        {"feature": name, "importance": scores[name], "rank_no": rank}
        for rank, name in enumerate(scores, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, rank_no int"
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the card-level ridge model and return each feature's scaling parameters and coefficient."""
    train_df = training_rows(tables.read_inputs(spark, data_dir), [CARD])
    return Ridge().fit(train_df, feature_names([CARD])).coefficients(spark)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics for gradient boosting, random forest and ridge on the same card-level data."""
    return studies.compare_models(tables.read_inputs(spark, data_dir))


def multi_level_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy at the card, shop and shop-commodity levels, and save all three forecasts."""
    return studies.compare_levels(
        tables.read_inputs(spark, data_dir), new_work_folder(spark, "predictions")
    )


def boosting_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depths, rates and tree counts ranked on an earlier month; the best is then tested on the last."""
    return studies.tune_boosting(tables.read_inputs(spark, data_dir))


def ridge_errors_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the card-level ridge model's forecast bias per card type in the holdout month."""
    return studies.errors_by_card_type(tables.read_inputs(spark, data_dir))


def ridge_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation over the last six months to check whether accuracy is stable."""
    return studies.walk_forward(tables.read_transactions(spark, data_dir))


def recursive_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of demand per card by recursively feeding ridge predictions back in as history."""
    return studies.project_ridge(tables.read_transactions(spark, data_dir))


def rescore_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a ridge model fitted on the history, reload it, and forecast with new transactions without retraining."""
    work_dir = new_work_folder(spark, "rescore")
    history = tables.read_inputs(spark, data_dir, households=False)
    model = Ridge().fit(
        training_rows(history, [CARD], households=False),
        feature_names([CARD], households=False),
    )
    save_model(spark, model, f"{work_dir}/model")

    new_transactions = typed_transactions(
        tables.read_table(spark, data_dir, tables.NEW_TRANSACTIONS_TABLE)
    )
    updated_inputs = tables.Inputs(history.transactions.unionByName(new_transactions))
    return rescore(
        updated_inputs, f"{work_dir}/model", "card", f"{work_dir}/predictions"
    )
