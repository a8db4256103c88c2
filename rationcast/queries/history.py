"""Analytical queries over the transaction history by month, commodity, shop and card."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rationcast.domain import CARD, COMMODITY, DORMANT_AFTER_MONTHS, MONTH
from rationcast.functions.labels import commodity_name
from rationcast.operators import (
    entitlements,
    households,
    lifecycle,
    linked_cards,
    missed_months,
    shops,
    sketches,
    summaries,
)
from rationcast.plans.segments import save_segment_statistics
from rationcast.sources.tables import read_cards, read_members, read_transactions
from rationcast.sources.workspace import materialize, new_work_folder

logger = logging.getLogger(__name__)


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total kilograms, transaction counts and card counts per month (report view 5)."""
    return summaries.history_by_month(read_transactions(spark, data_dir))


def qty_by_card_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean and count of quantities per shop-recorded card category."""
    return summaries.quantity_by(read_transactions(spark, data_dir), "card_category")


def qty_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean and count of quantities per commodity, with the commodity name."""
    totals = summaries.quantity_by(read_transactions(spark, data_dir), COMMODITY)
    return totals.select(
        COMMODITY,
        commodity_name(F.col(COMMODITY)).alias("commodity_name"),
        *totals.columns[1:],
    )


def card_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (card, card type) pairs in the card register."""
    return households.distinct_card_types(read_cards(spark, data_dir))


def txn_with_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the registered card type onto each transaction line, keeping the shop-recorded category."""
    return households.attach_card_type(
        read_transactions(spark, data_dir).drop(MONTH), read_cards(spark, data_dir)
    )


def card_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction lines per registered card type, including lines with no matching type."""
    return summaries.lines_per_card_type(
        read_transactions(spark, data_dir), read_cards(spark, data_dir)
    )


def card_type_monthly_stats(
    spark: SparkSession, data_dir: str, card_type: str = "A"
) -> DataFrame:
    """Save and return the mean, median and standard deviation of monthly consumption for a card type (default A)."""
    path = f"{new_work_folder(spark, 'statistics')}/card_type_statistics.csv"
    return save_segment_statistics(
        read_transactions(spark, data_dir), read_cards(spark, data_dir), path, card_type
    )


def collection_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize early and late collections per allotment month, and count multi-month transactions."""
    return summaries.timing_of_collections(read_transactions(spark, data_dir))


def latest_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's most recently used shop, to which its forecast is allocated."""
    return shops.latest_shops(read_transactions(spark, data_dir))


def shop_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card transitions by origin and destination shop to track shifts in demand."""
    return shops.count_shop_transitions(read_transactions(spark, data_dir))


def new_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered cards with no transactions."""
    return lifecycle.find_unused_cards(
        read_cards(spark, data_dir), read_transactions(spark, data_dir)
    )


def cold_start_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly demand for cards with no history from cards of the same type and household size."""
    transactions = read_transactions(spark, data_dir)
    cards = read_cards(spark, data_dir)
    estimates = materialize(lifecycle.cold_start_estimates(transactions, cards))
    logger.info(
        "%d registered cards have no history", estimates.select(CARD).distinct().count()
    )
    return estimates


def inactive_cards(
    spark: SparkSession, data_dir: str, threshold: int = DORMANT_AFTER_MONTHS
) -> DataFrame:
    """Return cards that have been inactive for at least `threshold` months (default three)."""
    return lifecycle.find_dormant_cards(read_transactions(spark, data_dir), threshold)


def inactivity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive periods of at least three months, to distinguish seasonal migration from churn."""
    return lifecycle.find_inactivity_spells(read_transactions(spark, data_dir))


def card_lifecycle_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-time, continuing, returning and lapsed cards per month."""
    return lifecycle.monthly_lifecycle_flows(read_transactions(spark, data_dir))


def missed_month_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify missed card-months as system gap, idle shop, paused or stopped, to identify unmet demand."""
    return missed_months.classify_missed_months(read_transactions(spark, data_dir))


def entitlement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly consumption per card type and commodity, and regress it on household size."""
    return entitlements.estimate_entitlements(
        read_transactions(spark, data_dir), read_cards(spark, data_dir)
    )


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cards that share members, with each card's total quantity."""
    return linked_cards.find_linked_card_groups(
        read_members(spark, data_dir), read_transactions(spark, data_dir)
    )


def approx_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly history with approximate distinct counts, for when exact counts are too expensive."""
    return sketches.estimated_history(read_transactions(spark, data_dir))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate lower, median and upper quantiles of monthly consumption per card type."""
    return sketches.estimated_quantiles(
        read_transactions(spark, data_dir), read_cards(spark, data_dir)
    )


def approx_shop_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct card count per shop over a rolling three-month window."""
    return sketches.estimated_active_cards(read_transactions(spark, data_dir))
