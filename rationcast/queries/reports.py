"""Report views of the latest saved card forecast."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import CARD
from rationcast.errors import MissingForecastError
from rationcast.operators import forecasts, hierarchy
from rationcast.operators.summaries import history_by_month
from rationcast.plans.report import check_consistency, write_report
from rationcast.sources.tables import (
    FORECAST_TABLES,
    read_cards,
    read_latest_forecast,
    read_saved_forecasts,
    read_transactions,
)
from rationcast.sources.workspace import materialize, new_work_folder


def _read_report_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_latest_forecast(spark, data_dir),
        read_cards(spark, data_dir),
        read_transactions(spark, data_dir),
    )


def _load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.build_enriched_totals(*_read_report_inputs(spark, data_dir))


def _load_totals_without_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    card_totals = hierarchy.aggregate_by_card(read_latest_forecast(spark, data_dir))
    return hierarchy.with_card_type(card_totals, read_cards(spark, data_dir))


def _build_reconciled_view(
    build_view: Callable[[DataFrame], DataFrame], totals: DataFrame
) -> DataFrame:
    totals = materialize(totals)
    view = build_view(totals)
    hierarchy.require_reconciled(hierarchy.reconcile(totals, {"view_sum": view}))
    return view


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile and write the five report views, and return their totals in one DataFrame."""
    if read_saved_forecasts(spark, data_dir).isEmpty():
        raise MissingForecastError(f"No card forecast has been saved in {data_dir}")
    return write_report(
        *_read_report_inputs(spark, data_dir), new_work_folder(spark, "reports")
    ).stacked()


def forecast_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card forecasts enriched with card type and shop for drill-down. See also `known_shop_cards`."""
    return hierarchy.build_master_table(*_read_report_inputs(spark, data_dir))


def known_shop_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched card forecasts that have a known shop."""
    return hierarchy.filter_known_shops(forecast_master(spark, data_dir)).drop(
        "has_known_shop"
    )


def master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecast cards and those with a known shop, per card type and overall."""
    return hierarchy.shop_coverage(_load_totals(spark, data_dir))


def overall_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grand total, card and shop counts, and averages as one typed row."""
    return hierarchy.overall_summary(_load_totals(spark, data_dir))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view 1: the grand total, card and shop counts, and averages as labelled rows."""
    return hierarchy.labelled_overall_summary(_load_totals(spark, data_dir))


def card_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view 2: quantity, card count and share per card type. Raise unless it sums to the grand total."""
    return _build_reconciled_view(
        hierarchy.by_card_type, _load_totals_without_shops(spark, data_dir)
    )


def shop_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view 3: quantity and card count per shop. Raise unless it sums to the grand total."""
    return _build_reconciled_view(hierarchy.by_shop, _load_totals(spark, data_dir))


def shop_card_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view 4: quantity and card count per shop and card type. Raise unless it sums to the grand total."""
    return _build_reconciled_view(
        hierarchy.by_shop_and_card_type, _load_totals(spark, data_dir)
    )


def shop_card_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the forecast into a matrix of shops by official card types, with row and column totals."""
    return hierarchy.with_totals_row(
        hierarchy.shop_matrix(_load_totals(spark, data_dir))
    )


def verify_consistency(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that views 2 to 4 match the grand total and that the enrichment joins did not inflate it."""
    forecast, cards, transactions = _read_report_inputs(spark, data_dir)
    return check_consistency(
        materialize(hierarchy.build_enriched_totals(forecast, cards, transactions)),
        forecast,
        strict,
    )


def cross_check_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each card type column of the shop matrix sums to its total in view 2."""
    totals = materialize(_load_totals(spark, data_dir))
    return hierarchy.cross_check_card_types(
        hierarchy.shop_matrix(totals), hierarchy.by_card_type(totals)
    )


def top_card_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest card forecasts."""
    return forecasts.top_forecasts(read_latest_forecast(spark, data_dir), [CARD])


def top_shops_with_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 shops by forecast quantity, plus one row aggregating the rest."""
    return hierarchy.top_shops(_load_totals(spark, data_dir))


def top_shop_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 rows of the shop matrix by quantity, plus the totals row for all shops."""
    return hierarchy.top_shops_with_totals(
        hierarchy.shop_matrix(_load_totals(spark, data_dir))
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the monthly history and the forecast month into one time series."""
    history = history_by_month(read_transactions(spark, data_dir))
    return hierarchy.combine_history_and_forecast(
        history, _load_totals_without_shops(spark, data_dir)
    )


def saved_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction month, entity count, total and mean of every saved card and shop forecast run."""
    summaries = (
        forecasts.summarise_forecast(
            read_saved_forecasts(spark, data_dir, level), "saved_at"
        ).select(F.lit(level).alias("level"), "*")
        for level in FORECAST_TABLES
    )
    return reduce(DataFrame.unionByName, summaries)
