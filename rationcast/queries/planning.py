"""Baseline forecasts, plus supply planning and evaluation queries over saved forecasts."""

from pyspark.sql import DataFrame, SparkSession

from rationcast.domain import CARD, KG, LEVELS, PREDICTION_MONTH, SHOP, get_level_keys
from rationcast.operators import baselines, forecasts, hierarchy, lifecycle
from rationcast.sources.tables import (
    read_cards,
    read_latest_forecast,
    read_previous_forecast,
    read_saved_forecasts,
    read_transactions,
)


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per card with the last-value and three-month rolling mean baselines."""
    return baselines.forecast_baselines(read_transactions(spark, data_dir), [CARD])


def baseline_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both baselines on the holdout month as a benchmark for trained models."""
    return baselines.evaluate_baselines_on_holdout(
        read_transactions(spark, data_dir), [CARD]
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four card-level baselines over every past month to compare their accuracy across seasons."""
    return baselines.backtest(read_transactions(spark, data_dir), [CARD])


def recursive_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next six months of demand per shop and commodity, for transport and storage planning."""
    return baselines.project_rolling_mean(
        read_transactions(spark, data_dir), LEVELS["fps_commodity"]
    )


def shop_demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's kilograms per shop bottom-up, by summing its cards' three-month rolling means."""
    transactions = read_transactions(spark, data_dir)
    cards = read_cards(spark, data_dir)
    card_totals = hierarchy.with_card_type(
        baselines.rolling_means_with_shop(transactions), cards
    )
    shop_totals = hierarchy.with_card_average(
        hierarchy.subtotals(card_totals, SHOP, PREDICTION_MONTH)
    )
    return shop_totals.select(SHOP, KG, "num_cards", "avg_per_card", PREDICTION_MONTH)


def procurement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next month's procurement per card type and status (current, dormant, never active or new)."""
    return lifecycle.procurement_by_status(
        read_transactions(spark, data_dir), read_cards(spark, data_dir)
    )


def shop_commodity_supply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest card forecast into kilograms to supply per shop and commodity."""
    return forecasts.build_supply_plan(
        read_latest_forecast(spark, data_dir), read_transactions(spark, data_dir)
    )


def forecast_by_used_shop(
    spark: SparkSession, data_dir: str, level: str = "fps"
) -> DataFrame:
    """Estimate an upper bound on each shop's demand from the latest forecast of every card it has ever served."""
    forecast = read_latest_forecast(spark, data_dir)
    return forecasts.attribute_to_level(
        forecast, read_transactions(spark, data_dir), [CARD], get_level_keys(level)
    )


def direct_vs_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's direct forecast with the bottom-up sum of its cards' forecasts."""
    card_totals = hierarchy.build_enriched_totals(
        read_latest_forecast(spark, data_dir),
        read_cards(spark, data_dir),
        read_transactions(spark, data_dir),
    )
    return forecasts.compare_to_bottom_up(
        read_latest_forecast(spark, data_dir, "fps"), card_totals
    )


def saved_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved card forecast against actuals."""
    runs = read_saved_forecasts(spark, data_dir)
    return forecasts.evaluate_saved_runs(
        runs, read_transactions(spark, data_dir), [CARD]
    )


def saved_shop_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved shop forecast against actuals."""
    runs = read_saved_forecasts(spark, data_dir, "fps")
    return forecasts.evaluate_saved_runs(
        runs, read_transactions(spark, data_dir), [SHOP]
    )


def shop_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock required per shop and commodity for a 95% monthly service level."""
    return baselines.compute_stock_levels(
        read_transactions(spark, data_dir), LEVELS["fps_commodity"]
    )


def reconciled_card_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest card forecast top-down so that it sums to the latest shop forecast."""
    card_forecast, shop_forecast = (
        read_latest_forecast(spark, data_dir, level) for level in ("card", "fps")
    )
    return forecasts.reconcile_top_down(
        card_forecast, shop_forecast, read_transactions(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each shop's demand change between the last two card forecasts, for amending existing orders."""
    latest = read_latest_forecast(spark, data_dir)
    previous = read_previous_forecast(spark, data_dir)
    return forecasts.revisions_by_shop(
        latest, previous, read_transactions(spark, data_dir)
    )
