"""Monthly panels and the features built on them."""

from pyspark.sql import DataFrame, SparkSession

from rationcast.domain import (
    CARD,
    CARD_TYPE,
    LEVELS,
    MONTH,
    QUANTITY,
    SHOP,
    get_level_keys,
)
from rationcast.operators import features, panel
from rationcast.operators.households import (
    HOUSEHOLD_FEATURES,
    attach_household_features,
    aggregate_demographics,
)
from rationcast.plans.studies import export_training_sets
from rationcast.sources.tables import (
    read_cards,
    read_inputs,
    read_members,
    read_transactions,
)
from rationcast.sources.workspace import new_work_folder


def _card_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.quantity_panel(read_transactions(spark, data_dir), [CARD])


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kilograms, transaction counts and commodity counts per card and observed month."""
    return panel.monthly_consumption(
        panel.filter_dated_rows(read_transactions(spark, data_dir)), [CARD]
    )


def card_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card and month of the history, filling missing months with zeros."""
    return panel.consumption_panel(read_transactions(spark, data_dir), [CARD])


def shop_commodity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observed shop-commodity pair and month of the history, for supply planning."""
    return panel.consumption_panel(
        read_transactions(spark, data_dir), LEVELS["fps_commodity"]
    )


def card_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's quantity lagged by 1, 2, 3, 6 and 12 months, and its year-over-year change."""
    return _card_panel(spark, data_dir).withColumns(features.lag_features([CARD]))


def card_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling level and volatility features over each card's previous three and six months."""
    return _card_panel(spark, data_dir).withColumns(features.rolling_features([CARD]))


def card_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's collection frequency and volume prior to each month."""
    return _card_panel(spark, data_dir).withColumns(features.activity_features([CARD]))


def shop_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly demand with calendar and seasonal features."""
    return panel.quantity_panel(read_transactions(spark, data_dir), [SHOP]).withColumns(
        features.calendar_features()
    )


def household_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate members into household size, ages, gender mix and age bands per card."""
    return aggregate_demographics(read_members(spark, data_dir))


def panel_with_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card panel enriched with each card's demographics, type and registered size."""
    members = read_members(spark, data_dir)
    cards = read_cards(spark, data_dir)
    enriched_df = attach_household_features(
        _card_panel(spark, data_dir), members, cards
    )
    return enriched_df.select(CARD, MONTH, QUANTITY, CARD_TYPE, *HOUSEHOLD_FEATURES)


def card_feature_table(
    spark: SparkSession, data_dir: str, level: str = "card", households: bool = True
) -> DataFrame:
    """Build the feature table, by default at card level: monthly quantity and all 25 features."""
    return features.build_feature_table(
        read_inputs(spark, data_dir, households), get_level_keys(level), households
    )


def shop_commodity_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop-commodity feature table: monthly quantity and the 17 base features, without household features."""
    return card_feature_table(spark, data_dir, "fps_commodity", households=False)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the card-level training and test sets, and return the split assigned to each card-month."""
    splits_df = export_training_sets(
        read_inputs(spark, data_dir), new_work_folder(spark, "training-sets")
    )
    return splits_df.select(CARD, MONTH, QUANTITY, features.SPLIT)


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring input for a card-level model: each card's latest feature row, with nulls filled with 0."""
    inputs = read_inputs(spark, data_dir)
    span = panel.month_span(inputs.transactions)
    features_df = features.build_feature_table(inputs, [CARD], span=span)
    return features.get_scoring_rows(
        features_df, features.feature_names([CARD]), span.from_last()
    )
