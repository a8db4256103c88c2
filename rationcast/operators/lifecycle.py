"""Card lifecycle analysis: new, dormant and returning cards.

These operators use only the months in which a card has transactions. Inactive months are inferred from the
gaps between them, which avoids building the dense panel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.domain import (
    CARD,
    CARD_TYPE,
    DEFAULT_CARD_TYPE,
    DORMANT_AFTER_MONTHS,
    HOUSEHOLD_SIZE,
    MONTH,
    QUANTITY,
)
from rationcast.functions.months import MonthSpan, calendar_months_between
from rationcast.functions.numbers import sum_or_zero
from rationcast.operators.baselines import trailing_mean
from rationcast.operators.features import series_window
from rationcast.operators.joins import join_lookup
from rationcast.operators.panel import (
    filter_dated_rows,
    filter_entity_rows,
    month_span,
    monthly_totals,
)
from rationcast.sources.workspace import materialize

PROFILE_COLUMNS = [CARD_TYPE, HOUSEHOLD_SIZE]


def last_active_month() -> Column:
    """Return an aggregate expression for the latest month with a positive monthly total."""
    return F.max(F.when(F.col(QUANTITY) > 0, F.col(MONTH)))


def _active_months(transactions: DataFrame) -> DataFrame:
    return monthly_totals(filter_dated_rows(transactions), [CARD]).filter(
        F.col(QUANTITY) > 0
    )


def find_dormant_cards(
    transactions: DataFrame, threshold: int = DORMANT_AFTER_MONTHS
) -> DataFrame:
    """Find cards last active at least `threshold` months before the history ends, excluding never-active cards."""
    return (
        _active_months(transactions)
        .groupBy(CARD)
        .agg(last_active_month().alias("last_active_month"))
        .withColumn(
            "months_inactive",
            calendar_months_between(
                month_span(transactions).from_last(), "last_active_month"
            ),
        )
        .filter(F.col("months_inactive") >= threshold)
    )


def find_inactivity_spells(
    transactions: DataFrame, threshold: int = DORMANT_AFTER_MONTHS
) -> DataFrame:
    """Find runs of at least `threshold` inactive months after an active month, and flag whether activity resumed."""
    next_active = F.col("next_active")
    end_exclusive = F.coalesce(next_active, month_span(transactions).from_last(1))
    return (
        _active_months(transactions)
        .withColumn("next_active", F.lead(MONTH).over(series_window([CARD])))
        .select(
            CARD,
            F.add_months(MONTH, 1).alias("first_month"),
            F.add_months(end_exclusive, -1).alias("last_month"),
            (calendar_months_between(end_exclusive, MONTH) - 1).alias("num_months"),
            next_active.isNotNull().alias("resumed"),
        )
        .filter(F.col("num_months") >= threshold)
    )


def monthly_lifecycle_flows(transactions: DataFrame) -> DataFrame:
    """Count active cards (first-time, continuing and returning) and lapsed cards per month."""
    span = month_span(transactions)
    gap = F.col("gap")
    active_counts = (
        _active_months(transactions)
        .withColumn("previous", F.lag(MONTH).over(series_window([CARD])))
        .withColumn("gap", calendar_months_between(MONTH, "previous"))
        .groupBy(MONTH, "gap")
        .count()
    )
    # Emit each count for its own month (age 0) and again for the next month as the prior-month count (age 1).
    # The calendar fills in months with no activity.
    offset_counts = active_counts.withColumn(
        "age", F.explode(F.lit([0, 1]))
    ).withColumn(MONTH, F.add_months(MONTH, "age"))
    calendar = transactions.sparkSession.range(0, len(span), 1, 1).select(
        span.from_first(F.col("id").cast("int")).alias(MONTH)
    )

    def count_cards(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    is_current_month = F.col("age") == 0
    return (
        offset_counts.filter(F.col(MONTH) <= span.from_last())
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(MONTH)
        .agg(
            count_cards(is_current_month).alias("num_active"),
            count_cards(is_current_month & gap.isNull()).alias("num_first"),
            count_cards(is_current_month & (gap == 1)).alias("num_continuing"),
            count_cards(is_current_month & (gap > 1)).alias("num_returning"),
            (
                count_cards(~is_current_month)
                - count_cards(is_current_month & (gap == 1))
            ).alias("num_lapsed"),
        )
    )


def find_unused_cards(cards: DataFrame, used_cards: DataFrame) -> DataFrame:
    """Return the card, type and household size of register rows whose card is not in `used_cards`."""
    registered = filter_entity_rows(cards, [CARD]).select(CARD, *PROFILE_COLUMNS)
    return join_lookup(
        registered, used_cards.select(CARD).distinct(), [CARD], "left_anti"
    )


def _monthly_mean(value_col: str, span: MonthSpan) -> Column:
    """Return an aggregate expression for the mean over all months in `span`, or null if the span is empty.

    Months without transactions count as 0.
    """
    return F.try_divide(
        sum_or_zero(F.when(F.col(MONTH).isNotNull(), F.col(value_col))),
        F.lit(len(span)),
    )


def _with_profiles(per_card: DataFrame, cards: DataFrame) -> DataFrame:
    """Join each card to its distinct (type, size) profiles, with the register row count of each in `entries`."""
    profiles = cards.groupBy(CARD, *PROFILE_COLUMNS).agg(F.count("*").alias("entries"))
    return per_card.join(profiles, CARD, "left").fillna({"entries": 1})


def _estimate_unused(per_card: DataFrame, cards: DataFrame) -> DataFrame:
    """Impute `estimated_qty` for unused cards from the `monthly_mean` of cards in use."""
    by_profile = (
        _with_profiles(per_card, cards)
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            F.sum(F.col("monthly_mean") * F.col("entries")).alias("kg"),
            F.sum("entries").alias("entries"),
        )
    )
    by_profile = materialize(by_profile)
    weighted_mean = F.sum("kg") / F.sum("entries")
    return (
        find_unused_cards(cards, per_card)
        .join(
            by_profile.groupBy(*PROFILE_COLUMNS).agg(
                weighted_mean.alias("same_profile")
            ),
            PROFILE_COLUMNS,
            "left",
        )
        .join(
            by_profile.groupBy(CARD_TYPE).agg(weighted_mean.alias("same_type")),
            CARD_TYPE,
            "left",
        )
        .withColumn(
            "estimated_qty",
            F.coalesce(
                "same_profile", "same_type", by_profile.select(weighted_mean).scalar()
            ),
        )
        .select(CARD, *PROFILE_COLUMNS, "estimated_qty")
    )


def cold_start_estimates(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Estimate monthly demand for registered cards with no transactions.

    Use the mean of cards with the same type and size, falling back to the card type mean, then the overall mean.
    """
    monthly_mean = _monthly_mean("qty", month_span(transactions)).alias("monthly_mean")
    return _estimate_unused(
        materialize(
            filter_entity_rows(transactions, [CARD]).groupBy(CARD).agg(monthly_mean)
        ),
        cards,
    )


def procurement_by_status(
    transactions: DataFrame, cards: DataFrame, threshold: int = DORMANT_AFTER_MONTHS
) -> DataFrame:
    """Estimate next month's kilograms per card type and status: `current`, `inactive`, `never_active` or `new`.

    Existing cards use their trailing three-month mean, and new cards use their cold-start estimate.
    """
    span = month_span(transactions)
    months_inactive = calendar_months_between(span.from_last(), last_active_month())
    status = F.when(months_inactive >= threshold, "inactive").when(
        months_inactive < threshold, "current"
    )
    per_card = materialize(
        monthly_totals(transactions, [CARD])
        .groupBy(CARD)
        .agg(
            status.otherwise("never_active").alias("status"),
            trailing_mean(QUANTITY, span).alias("worth"),
            _monthly_mean(QUANTITY, span).alias("monthly_mean"),
        )
    )
    existing_cards = _with_profiles(per_card, cards).select(
        CARD_TYPE, "status", "worth", "entries"
    )
    new_cards = _estimate_unused(per_card, cards).select(
        CARD_TYPE,
        F.lit("new").alias("status"),
        F.col("estimated_qty").alias("worth"),
        F.lit(1).alias("entries"),
    )
    return (
        existing_cards.unionByName(new_cards)
        .filter(F.lit(bool(span)) & F.col("worth").isNotNull())
        .fillna({CARD_TYPE: DEFAULT_CARD_TYPE})
        .groupBy(CARD_TYPE, "status")
        .agg(
            F.sum("entries").alias("num_cards"),
            F.sum(F.col("worth") * F.col("entries")).alias("total_qty_kg"),
        )
    )
