"""Estimate entitlements per card type from the quantities actually issued, rather than the official rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.domain import CARD, CARD_TYPE, COMMODITY, HOUSEHOLD_SIZE, QUANTITY
from rationcast.functions.numbers import finite_or_null
from rationcast.operators.panel import filter_dated_rows, monthly_totals


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)


def estimate_entitlements(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute mean monthly kilograms and a linear regression on household size, per card type and commodity.

    Each month in which a card collected a commodity is one observation per distinct type and positive size
    registered for that card. The regression columns are null if household size is constant, and `r2` is also
    null if quantity is constant.
    """
    profiles = (
        cards.filter(F.col(HOUSEHOLD_SIZE) > 0)
        .select(CARD, CARD_TYPE, HOUSEHOLD_SIZE)
        .dropna()
        .distinct()
    )
    monthly_quantities = monthly_totals(
        filter_dated_rows(transactions), [CARD, COMMODITY]
    ).filter(F.col(QUANTITY) > 0)
    can_fit = _has_multiple_values(HOUSEHOLD_SIZE)
    regression_cols = (QUANTITY, HOUSEHOLD_SIZE)
    return (
        monthly_quantities.join(profiles, CARD)
        .groupBy(CARD_TYPE, COMMODITY)
        .agg(
            F.count("*").alias("num_observations"),
            F.count_distinct(CARD).alias("num_cards"),
            F.avg(QUANTITY).alias("kg_per_card"),
            finite_or_null(F.sum(QUANTITY) / F.sum(HOUSEHOLD_SIZE)).alias(
                "kg_per_member"
            ),
            F.when(can_fit, finite_or_null(F.regr_intercept(*regression_cols))).alias(
                "base_kg"
            ),
            F.when(can_fit, finite_or_null(F.regr_slope(*regression_cols))).alias(
                "kg_per_extra_member"
            ),
            F.when(
                can_fit & _has_multiple_values(QUANTITY),
                finite_or_null(F.regr_r2(*regression_cols)),
            ).alias("r2"),
        )
    )
