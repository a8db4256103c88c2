"""Classify missed collection months by cause and estimate the potential unmet demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rationcast.domain import CARD, MONTH, QUANTITY, SHOP, UNKNOWN_SHOP
from rationcast.functions.months import MonthSpan, calendar_months_between
from rationcast.functions.numbers import net_sum
from rationcast.operators.features import series_window
from rationcast.operators.lifecycle import last_active_month
from rationcast.operators.panel import (
    filter_dated_rows,
    filter_entity_rows,
    month_span,
    fill_unknown_shop,
)
from rationcast.operators.shops import latest_visit_time, latest_visit
from rationcast.sources.workspace import store


def _find_missed_months(card_months: DataFrame, span: MonthSpan) -> DataFrame:
    """Return each inactive month after a card's first active one, forward-filling shop and `usual_kg` from prior months.

    Each month with transactions is exploded into the missed months up to the next such month, which avoids
    building the dense panel.
    """
    window = series_window([CARD])
    is_active = F.col(QUANTITY) > 0
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    last_missed_month = F.lead(F.add_months(MONTH, -is_active.cast("int"))).over(window)
    gaps = card_months.select(
        MONTH,
        F.max("visit").over(cumulative_window)[SHOP].alias(SHOP),
        F.avg(F.when(is_active, F.col(QUANTITY)))
        .over(cumulative_window)
        .alias("usual_kg"),
        (last_active_month().over(Window.partitionBy(CARD)) > F.col(MONTH)).alias(
            "resumes"
        ),
        calendar_months_between(
            F.coalesce(last_missed_month, span.from_last()), MONTH
        ).alias("n_misses"),
    )
    return (
        fill_unknown_shop(
            gaps.filter(F.col("usual_kg").isNotNull() & (F.col("n_misses") > 0))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(1), "n_misses")))
        .withColumn(MONTH, F.add_months(MONTH, "offset"))
    )


def classify_missed_months(transactions: DataFrame) -> DataFrame:
    """Count cards that missed a month and sum their usual kilograms, per shop, month and cause.

    The first matching cause is assigned:

    - `system_gap`: no card was active that month.
    - `shop_idle`: the card's shop issued nothing that month.
    - `paused`: the card was active again later.
    - `stopped`: the card was never active again.
    """
    agg_exprs = (
        net_sum("qty").alias("qty"),
        F.max("qty").alias("largest"),
        latest_visit_time(),
    )
    visits = store(
        filter_dated_rows(transactions).groupBy(CARD, MONTH, SHOP).agg(*agg_exprs),
        "visits",
    )
    card_months = filter_entity_rows(visits, [CARD]).groupBy(CARD, MONTH)
    card_months = card_months.agg(
        net_sum("qty").alias(QUANTITY), latest_visit().alias("visit")
    )
    active_months = (
        card_months.filter(F.col(QUANTITY) > 0).select(F.collect_set(MONTH)).scalar()
    )
    active_shops = (
        visits.filter(F.col("largest") > 0)
        .select(SHOP, MONTH, F.lit(True).alias("is_busy"))
        .distinct()
    )

    cause = (
        F.when(~F.array_contains(active_months, F.col(MONTH)), "system_gap")
        .when((F.col(SHOP) != UNKNOWN_SHOP) & F.col("is_busy").isNull(), "shop_idle")
        .when(F.col("resumes"), "paused")
        .otherwise("stopped")
    )
    return (
        _find_missed_months(card_months, month_span(visits))
        .groupBy(SHOP, MONTH, "resumes")
        .agg(F.count("*").alias("num_cards"), F.sum("usual_kg").alias("missed_kg"))
        .join(active_shops, [SHOP, MONTH], "left")
        .withColumn("cause", cause)
        .groupBy(SHOP, MONTH, "cause")
        .agg(
            F.sum("num_cards").alias("num_cards"), F.sum("missed_kg").alias("missed_kg")
        )
    )
